"""The layered models: staging, clean, gold and mart, as pure DataFrame functions.

    export rows -> stg_timesheets -> cells -> candidates -> clean_timesheet
    clean_timesheet + clean lookups -> fact_timesheet -> compliance
    clean_timesheet -> dim_employees, dim_employees_latest

Each function takes DataFrames and returns a DataFrame; reading and storing
happen in :mod:`workhours.sources` and :mod:`workhours.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours import functions as fx
from workhours.functions.columns import ADMIN_PROJECT_NAME
from workhours.operators.dedup import keep_preferred, preferred_order
from workhours.operators.joins import left_lookup
from workhours.operators.reshape import deal_out, drop_superseded, pack_weeks, unpack_weeks, unpivot_weeks
from workhours.operators.scoring import DEFAULT_POLICY, Policy, apply_rules, weekly_sums
from workhours.schemas import (
    CLEAN_COLUMNS,
    ENTRY_KEY,
    FACT_COLUMNS,
    STAGED_DESCRIPTIVE,
    STAGED_WEEK_COLUMN,
    staged_week_name,
    week_columns,
)


def stg_timesheets(export_rows: DataFrame, with_source: bool = False) -> DataFrame:
    """Staged exports: 11 descriptive columns, then the week columns as ``week_05_jan``.

    ``category`` and ``year`` come from the file name (second and last "_"
    token of its stem); ``ingested_at`` is the file's landing time. Week
    columns are found by pattern, in the order the export carries them.
    With ``with_source`` the path of the export file is kept as a last column.
    """
    weeks = week_columns(export_rows.columns)
    cols = [
        F.col("organization").cast("string").alias("organization"),
        F.col("manager").cast("string").alias("manager_name"),
        F.col("employee_id").cast("string").alias("employee_id"),
        F.col("employee_name").cast("string").alias("employee_name"),
        fx.category_token("source_file").alias("category"),
        F.col("landed_at").cast("timestamp_ntz").alias("ingested_at"),
        F.col("project_number").cast("string").alias("project_number"),
        F.col("task_number").cast("string").alias("task_number"),
        F.col("org_level_4_name").cast("string").alias("org_level_4_name"),
        F.col("grand_total").cast("string").alias("grand_total"),
        fx.year_token("source_file").alias("year"),
    ]
    cols += [F.col(w).cast("string").alias(staged_week_name(w)) for w in weeks]
    if with_source:
        cols.append(F.col("source_file"))
    return export_rows.select(*cols)


def staged_weeks(stg: DataFrame) -> list[str]:
    return [c for c in stg.columns if STAGED_WEEK_COLUMN.match(c)]


def unpivot_export_cells(stg: DataFrame) -> DataFrame:
    """One row per staged row and week column, before any filter; blank cells kept."""
    ids = [c for c in STAGED_DESCRIPTIVE] + (["source_file"] if "source_file" in stg.columns else [])
    return unpivot_weeks(stg, ids, staged_weeks(stg), "week_label", "hours")


def row_filter():
    """Rows that can hold entries: not a summary row, and not a submitted-file row
    without a project (an employee's subtotal line). Tests the raw values."""
    return (F.col("org_level_4_name") != "Grand Total") & ~(
        F.coalesce(F.col("category") == "full", F.lit(False)) & F.col("project_number").isNull()
    )


def candidate_filter():
    """Cells that can become entries: :func:`row_filter` and a non-blank cell."""
    return row_filter() & F.col("hours").isNotNull()


# Wide rows that one task can take if most of their cells go before the unpivot.
MOST_REDUCED_ROWS_PER_TASK = 1_500_000


def entry_candidates(stg: DataFrame, hours_scale: int = 0, lineage: bool = False, by_employee: bool = False, latest_of=None) -> DataFrame:
    """Filtered, normalised cells before keeping one row per entry key.

    Filters test the raw values. Rules that depend only on the row (cost
    centre, state, project and task codes) run once per wide row, before the
    52-way unpivot; the week date comes from the label's literal month and
    day (see :func:`workhours.functions.columns.week_date_of`). With ``lineage`` the raw cell, week label, project and
    task numbers and (when staged with it) the source file follow the clean
    columns.

    ``by_employee`` is for callers that go on to group the candidates by keys
    with the employee among them. The wide rows are then dealt out by employee
    before the unpivot: about a tenth as many rows are shuffled, once for all
    later steps. If they go on to keep the latest candidate per entry key, and per
    value of the columns ``latest_of`` (none: an empty list), candidates that a later
    landing replaces are left out before the unpivot as well.
    """
    weeks = staged_weeks(stg)
    extra = ["project_number", "task_number"] if lineage else []
    if lineage and "source_file" in stg.columns:
        extra.append("source_file")
    # The row's columns travel through the unpivot as one struct, so that it
    # copies one value per output row, and its generated code stays small enough
    # to compile and be JIT-compiled.
    row = F.struct(
        fx.cost_center("organization").alias("cost_center"),
        F.col("manager_name"),
        F.col("employee_name"),
        fx.category_state("category").alias("category"),
        F.col("ingested_at"),
        fx.project_code("project_number").alias("project_code"),
        fx.task_code("project_number", "task_number").alias("task_code"),
        *[F.col(c) for c in extra],
    )
    rows = stg.filter(row_filter()).select("employee_id", row.alias("r"), "year", pack_weeks(weeks).alias("cells"))
    if latest_of is not None:
        rows = deal_out(rows, "employee_id", rows=stg.count(), most=MOST_REDUCED_ROWS_PER_TASK)
        same = [F.col(c) for c in ("employee_id", "year", "r.project_code", "r.task_code")]
        rows = drop_superseded(rows, "cells", [*same, *latest_of], F.col("r.ingested_at"))
    elif by_employee:
        rows = deal_out(rows, "employee_id", rows=stg.count())
    cells = unpack_weeks(rows, "cells", weeks, "week_label", "cell")
    cols = [
        *[F.col(c if c == "employee_id" else f"r.{c}").alias(c) for c in CLEAN_COLUMNS[:8]],
        fx.week_date_of("week_label", "year").alias("week_date"),
        fx.parse_hours("cell", hours_scale).alias("hours"),
    ]
    if lineage:
        cols += [F.col("week_label"), F.col("cell"), *[F.col(f"r.{c}").alias(c) for c in extra]]
    return cells.select(*cols)


def entry_preference():
    """Order in which candidates of one entry key are preferred: latest ingest; then
    submitted, draft, missing; then more hours; then smaller cost centre, manager
    and name; nulls last throughout."""
    return preferred_order(
        [
            ("ingested_at", "desc"),
            (fx.category_rank("category"), "asc"),
            ("hours", "desc"),
            ("cost_center", "asc"),
            ("manager_name", "asc"),
            ("employee_name", "asc"),
        ]
    )


def clean_from_candidates(candidates: DataFrame) -> DataFrame:
    return keep_preferred(candidates.select(*CLEAN_COLUMNS), list(ENTRY_KEY), entry_preference())


def clean_timesheet(stg: DataFrame, hours_scale: int = 0) -> DataFrame:
    """One entry per employee, week, project and task: the preferred candidate."""
    return clean_from_candidates(entry_candidates(stg, hours_scale, latest_of=[]))


def clean_project_codes(bronze: DataFrame) -> DataFrame:
    """Project lookup as text, unchanged: no trimming, case change or deduplication."""
    return bronze.select(
        F.col("project_code").cast("string").alias("project_code"),
        F.col("project_name").cast("string").alias("project_name"),
    )


def clean_task_codes(bronze: DataFrame) -> DataFrame:
    """Task lookup as text, unchanged."""
    return bronze.select(
        F.col("task_code").cast("string").alias("task_code"),
        F.col("cpx_opx").cast("string").alias("cpx_opx"),
    )


def fact_timesheet(entries: DataFrame, projects: DataFrame, tasks: DataFrame, keep=()) -> DataFrame:
    """Entries with project name and Capex/Opex class, and hours that count as project hours.

    Columns of the entries named in ``keep`` come last.

    Both lookups are broadcast after a size check, so the entries are never
    shuffled here and keep whatever partitioning they had.
    """
    joined = left_lookup(entries, clean_project_codes(projects), "project_code")
    joined = left_lookup(joined, clean_task_codes(tasks), "task_code")
    project_hours = F.when(
        F.col("project_name").isNotNull() & (F.col("project_name") != ADMIN_PROJECT_NAME), F.col("hours")
    )
    return joined.select(
        *[c for c in FACT_COLUMNS if c != "project_hours"], project_hours.alias("project_hours"), *keep
    )


def compliance(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The mart: one scored row per employee-week."""
    return apply_rules(weekly_sums(fact), policy)


def dim_employees(entries: DataFrame) -> DataFrame:
    """Each distinct (id, name, manager, cost centre) seen; an id may repeat."""
    return entries.select("employee_id", "employee_name", "manager_name", "cost_center").distinct()


def dim_employees_latest(entries: DataFrame) -> DataFrame:
    """One row per employee id with the attributes of its most recent entry.

    Most recent means the latest ``ingested_at``, then the latest week; ties go
    to the smallest manager, cost centre and name, nulls last. The pick is an
    aggregate (``min`` of a sort-key struct), reduced map-side before the
    shuffle, so an employee with many entries costs one row per map task.
    """
    pick = F.struct(
        F.col("ingested_at").isNull().alias("k0"),
        F.negative(F.unix_micros(F.col("ingested_at").cast("timestamp"))).alias("k1"),
        F.col("week_date").isNull().alias("k2"),
        F.negative(F.unix_date(F.col("week_date"))).alias("k3"),
        F.col("manager_name").isNull().alias("k4"),
        F.col("manager_name").alias("k5"),
        F.col("cost_center").isNull().alias("k6"),
        F.col("cost_center").alias("k7"),
        F.col("employee_name").isNull().alias("k8"),
        F.col("employee_name").alias("k9"),
    )
    # The null id is dropped after the aggregate, so the entries' plan stays
    # identical to the mart's and Spark reuses its shuffle when both are read.
    return (
        entries.groupBy("employee_id")
        .agg(
            F.min(pick).alias("p"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
        .filter(F.col("employee_id").isNotNull())
        .select(
            "employee_id",
            F.col("p.k9").alias("employee_name"),
            F.col("p.k5").alias("manager_name"),
            F.col("p.k7").alias("cost_center"),
            "first_week",
            "last_week",
        )
    )


def build_mart(
    export_rows: DataFrame,
    projects: DataFrame,
    tasks: DataFrame,
    hours_scale: int = 0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Export rows and lookups straight to the compliance mart."""
    entries = clean_timesheet(stg_timesheets(export_rows), hours_scale)
    return compliance(fact_timesheet(entries, projects, tasks), policy)


def marts_by_unit(export_rows: DataFrame, projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """The compliance mart of every business unit, built from the rows of its own files only, with its ``unit``."""
    staged = stg_timesheets(export_rows, with_source=True)
    candidates = entry_candidates(staged, lineage=True, latest_of=[fx.unit("r.source_file")]).select(*CLEAN_COLUMNS, fx.unit("source_file").alias("unit"))
    entries = keep_preferred(candidates, ["unit", *ENTRY_KEY], entry_preference())
    fact = fact_timesheet(entries, projects, tasks, keep=("unit",))
    return apply_rules(weekly_sums(fact, ("unit", "employee_id", "week_date")), keep=("unit",))
