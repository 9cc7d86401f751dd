"""Findings about the raw exports and the candidates before deduplication.

These reports explain why the clean tables look the way they do: cells that
are not numbers, keys that several files carry, files that land out of order,
headers that drift, summary rows that do not add up, and revisions of a cell
over successive ingests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workhours import functions as fx
from workhours.operators.joins import bounded_broadcast
from workhours.operators.reshape import deal_out, pack_weeks
from workhours.schemas import ENTRY_KEY, EXPECTED_FIXED_HEADERS, week_columns


def unparseable_hours_cells(candidates: DataFrame) -> DataFrame:
    """Kept cells whose text is not a number, so their hours end up null (one row per candidate)."""
    return candidates.filter(F.col("hours").isNull() & F.col("cell").isNotNull()).select(
        "source_file", "employee_id", "project_number", "task_number", "week_label", "cell"
    )


def duplicate_entry_keys(candidates: DataFrame) -> DataFrame:
    """Entry keys carried by more than one candidate, with their ingest times and distinct hours.

    A key's ingest times and hours are few, so sets of them are merged on the
    map side; two distinct counts would shuffle every candidate twice.
    """
    return (
        candidates.groupBy(*ENTRY_KEY)
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.size(F.collect_set("ingested_at")).cast("bigint").alias("ingests"),
            F.size(F.collect_set("hours")).cast("bigint").alias("hour_values"),
        )
        .filter(F.col("candidates") > 1)
    )


def unexpected_category_tokens(stg: DataFrame) -> DataFrame:
    """Category tokens other than full, missing and saved (null included), with rows and files."""
    odd = stg.filter(~F.coalesce(F.col("category").isin("full", "missing", "saved"), F.lit(False)))
    return odd.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files")
    )


def landed_row_counts(export_rows: DataFrame) -> DataFrame:
    """Rows per landed export file, summary, subtotal and repeated lines included."""
    return export_rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )


def file_name_tags(export_files: DataFrame) -> DataFrame:
    """Category and year each file name carries, and whether the name follows the convention."""
    token = fx.category_token("source_file")
    year = fx.year_token("source_file")
    state = fx.category_state(token)
    return export_files.select(
        "source_file",
        fx.file_name("source_file").alias("name"),
        token.alias("category_token"),
        year.alias("year"),
        state.alias("category"),
        (state.isNotNull() & year.isNotNull()).alias("valid"),
    )


def header_drift(export_files: DataFrame, year: int = 2026) -> DataFrame:
    """Per file: column count, week columns, absent fixed columns and whether weeks are in order."""
    cols = F.split(F.col("header"), ",")
    weeks = F.filter(cols, lambda x: x.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}$"))
    dates = F.transform(weeks, lambda x: F.try_to_date(F.concat(x, F.lit(f"-{year}")), "d-MMM-yyyy"))
    fixed = F.array(*[F.lit(h) for h in EXPECTED_FIXED_HEADERS])
    missing = F.array_join(F.filter(fixed, lambda f: ~F.array_contains(cols, f)), ",")
    in_order = F.coalesce(dates == F.array_sort(dates), F.lit(False))
    return export_files.select(
        "source_file",
        F.size(cols).alias("n_columns"),
        F.size(weeks).alias("week_columns"),
        missing.alias("missing_fixed"),
        in_order.alias("weeks_in_order"),
    )


def out_of_order_files(export_files: DataFrame) -> DataFrame:
    """Files that landed after some file of a later pull of the same unit.

    Each unit's pulls are reduced to (pull date, first landing) pairs, kept as
    one small array per unit, so a file is compared with the unit's pulls
    without pairing it with every other file.
    """
    files = export_files.select(
        "source_file",
        fx.unit("source_file").alias("unit"),
        fx.pull_date("source_file").alias("pull_date"),
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    pulls = (
        files.filter(F.col("pull_date").isNotNull())
        .groupBy("unit", "pull_date")
        .agg(F.min("landed_at").alias("first_landed"))
        .groupBy("unit")
        .agg(F.collect_list(F.struct("pull_date", "first_landed")).alias("pulls"))
    )
    joined = files.join(pulls, on="unit", how="left")
    later = F.size(
        F.filter(
            "pulls",
            lambda p: (p["pull_date"] > F.col("pull_date")) & (p["first_landed"] < F.col("landed_at")),
        )
    )
    return (
        joined.filter(F.col("pull_date").isNotNull())
        .select("source_file", "pull_date", "landed_at", later.cast("int").alias("later_pulls"))
        .filter(F.col("later_pulls") > 0)
    )


def export_total_reconciliation(export_rows: DataFrame) -> DataFrame:
    """Each file's summary row against the sum of its detail rows, week by week.

    Subtotal rows (no project, in a file that has projects) are neither
    summary nor detail. Cells are first reduced per (file, week, kind of row),
    so a large file never has to sit in one task; the per-file "has projects"
    flag is joined in only at that reduced level.
    """
    weeks = week_columns(export_rows.columns)
    kind = (
        F.when(F.col("org_level_4_name") == "Grand Total", F.lit("summary"))
        .when(F.col("project_number").isNull(), F.lit("no_project"))
        .otherwise(F.lit("project"))
    )
    cells = (
        export_rows.select("source_file", kind.alias("kind"), *weeks)
        .unpivot(["source_file", "kind"], weeks, "week_label", "cell")
        .filter(F.col("cell").isNotNull())
        .withColumn("value", fx.plain_decimal("cell", 2))
    )
    per = cells.groupBy("source_file", "week_label").agg(
        F.max(F.when(F.col("kind") == "summary", F.col("value"))).alias("summary_hours"),
        F.count_if(F.col("kind") == "summary").alias("n_summary"),
        F.sum(F.when(F.col("kind") == "project", F.col("value"))).alias("project_sum"),
        F.count_if(F.col("kind") == "project").alias("n_project"),
        F.sum(F.when(F.col("kind") == "no_project", F.col("value"))).alias("plain_sum"),
        F.count_if(F.col("kind") == "no_project").alias("n_plain"),
    )
    has_projects = export_rows.groupBy("source_file").agg(
        F.max(F.col("project_number").isNotNull()).alias("has_projects")
    )
    j = per.join(bounded_broadcast(has_projects), on="source_file", how="left")
    detail = F.when(
        F.col("has_projects"), F.col("project_sum")
    ).otherwise(
        F.when(
            F.col("project_sum").isNull() & F.col("plain_sum").isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col("project_sum"), F.lit(0)) + F.coalesce(F.col("plain_sum"), F.lit(0)))
    ).cast("decimal(28,2)")
    n_detail = F.when(F.col("has_projects"), F.col("n_project")).otherwise(F.col("n_project") + F.col("n_plain"))
    out = j.filter((F.col("n_summary") > 0) | (n_detail > 0)).select(
        "source_file",
        "week_label",
        F.col("summary_hours").cast("decimal(28,2)").alias("summary_hours"),
        detail.alias("detail_hours"),
    )
    return out.withColumn(
        "matches",
        F.coalesce(F.col("summary_hours") == F.col("detail_hours"), F.lit(False)),
    )


def duplicate_export_lines(export_rows: DataFrame) -> DataFrame:
    """Groups of identical landed rows (nulls equal) with two or more copies.

    Each row is shuffled once, as the columns reported and a digest of all its columns instead of the columns
    themselves. The digest is the SHA-256 of the row as JSON, which keeps nulls and the ends of values apart, with a
    second hash over the values' bytes.
    """
    cols = export_rows.columns
    digest = [
        F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])), 256)).alias("_digest"),
        F.xxhash64(*cols).alias("_hash"),
    ]
    shown = ["source_file", "employee_id", "project_number", "task_number"]
    groups = export_rows.select(*shown, *digest).groupBy(*shown, "_digest", "_hash").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where("copies > 1").select(*shown, "copies")


def submission_status_by_pull(candidates: DataFrame) -> DataFrame:
    """Per pull date and state: distinct employee-weeks, candidate cells and hours."""
    return candidates.groupBy(fx.pull_date("source_file").alias("pull_date"), "category").agg(
        F.count_distinct(F.struct("employee_id", "week_date")).alias("employee_weeks"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("hours").alias("hours"),
    )


def submission_lag(candidates: DataFrame) -> DataFrame:
    """Days from the end of each week (its Sunday) to the first landing of submitted hours."""
    first = (
        candidates.filter(F.col("category") == "submitted")
        .groupBy("employee_id", "week_date")
        .agg(F.min("ingested_at").alias("first_submitted_at"))
    )
    return first.withColumn(
        "lag_days",
        F.date_diff(F.to_date("first_submitted_at"), F.date_add("week_date", 6)).cast("int"),
    )


def cell_revisions(candidates: DataFrame) -> DataFrame:
    """Entry keys whose preferred hours changed from one of their ingests to the next.

    Candidates are first reduced to one per (key, ingest time) by the clean
    table's preference; each key's window then holds one row per ingest time,
    which is bounded by the number of files that carry it.
    """
    pick = F.struct(
        fx.category_rank("category").alias("k0"),
        F.col("hours").isNull().alias("k1"),
        F.negative(F.col("hours")).alias("k2"),
        F.col("cost_center").isNull().alias("k3"),
        F.col("cost_center").alias("k4"),
        F.col("manager_name").isNull().alias("k5"),
        F.col("manager_name").alias("k6"),
        F.col("employee_name").isNull().alias("k7"),
        F.col("employee_name").alias("k8"),
        F.col("hours").alias("hours"),
    )
    per_time = candidates.groupBy(*ENTRY_KEY, "ingested_at").agg(F.min(pick).alias("p")).select(
        *ENTRY_KEY, "ingested_at", F.col("p.hours").alias("hours")
    )
    w = Window.partitionBy(*ENTRY_KEY).orderBy("ingested_at")
    with_prev = per_time.withColumn("old_hours", F.lag("hours").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    changed = with_prev.filter((F.col("_n") > 1) & ~F.col("old_hours").eqNullSafe(F.col("hours")))
    return changed.select(
        *ENTRY_KEY,
        F.col("ingested_at").alias("changed_at"),
        "old_hours",
        F.col("hours").alias("new_hours"),
    )


def employee_history(stg: DataFrame) -> DataFrame:
    """Versioned employee attributes: a new version whenever name, manager or cost centre change.

    Each ingest time first yields one attribute set per employee (the
    smallest, nulls last), so each employee's window holds one row per
    ingest time that carries it.
    """
    rows = stg.filter(
        F.col("employee_id").isNotNull() & ~F.coalesce(F.col("org_level_4_name") == "Grand Total", F.lit(False))
    ).select(
        "employee_id",
        "ingested_at",
        "employee_name",
        "manager_name",
        fx.cost_center("organization").alias("cost_center"),
    )
    pick = F.struct(
        F.col("employee_name").isNull().alias("k0"),
        F.col("employee_name").alias("employee_name"),
        F.col("manager_name").isNull().alias("k1"),
        F.col("manager_name").alias("manager_name"),
        F.col("cost_center").isNull().alias("k2"),
        F.col("cost_center").alias("cost_center"),
    )
    per_time = rows.groupBy("employee_id", "ingested_at").agg(F.min(pick).alias("a")).select(
        "employee_id",
        "ingested_at",
        F.col("a.employee_name").alias("employee_name"),
        F.col("a.manager_name").alias("manager_name"),
        F.col("a.cost_center").alias("cost_center"),
    )
    w = Window.partitionBy("employee_id").orderBy("ingested_at")
    same = F.lit(True)
    for c in ("employee_name", "manager_name", "cost_center"):
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = per_time.withColumn("_n", F.row_number().over(w)).withColumn(
        "_new", (F.col("_n") == 1) | ~same
    )
    versions = starts.filter("_new")
    wv = Window.partitionBy("employee_id").orderBy("ingested_at")
    return versions.select(
        "employee_id",
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(wv).alias("valid_to"),
        "employee_name",
        "manager_name",
        "cost_center",
    )


def snapshot_diff_counts(export_rows: DataFrame) -> DataFrame:
    """Cells added, removed, changed and unchanged between consecutive full exports of a unit.

    A cell is keyed by (employee, project, task, week column) and its value is
    the set of texts its file carries for that key. Wide rows are dealt out by
    employee once; each stands beside the rows of the same project and task in
    the unit's next pull, and their cells are compared as lists.
    """
    full = export_rows.filter(
        (fx.category_token("source_file") == "full")
        & ~F.coalesce(F.col("org_level_4_name") == "Grand Total", F.lit(False))
        & F.col("project_number").isNotNull()
    ).select(
        fx.unit("source_file").alias("unit"),
        fx.pull_date("source_file").alias("pull_date"),
        "employee_id",
        "project_number",
        "task_number",
        pack_weeks(week_columns(export_rows.columns)).alias("cells"),
    )
    order = Window.partitionBy("unit").orderBy("pull_date")
    pulls = full.select("unit", "pull_date").distinct().select(
        "*", F.lag("pull_date").over(order).alias("prev_pull"), F.lead("pull_date").over(order).alias("next_pull")
    )
    rows = deal_out(full, "employee_id", rows=export_rows.count()).join(bounded_broadcast(pulls), on=["unit", "pull_date"])
    none = F.lit(None).cast("array<string>")
    as_new = F.struct(F.when(F.col("prev_pull").isNotNull(), F.col("pull_date")).alias("at"), F.col("cells").alias("new"), none.alias("old"))
    as_old = F.struct(F.col("next_pull").alias("at"), none.alias("new"), F.col("cells").alias("old"))
    key = ["unit", "employee_id", "project_number", "task_number"]
    sides = rows.select(*key, F.inline(F.array(as_new, as_old))).where(F.col("at").isNotNull())
    pairs = sides.groupBy(*key, "at").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("new", "old")])
    weeks = lambda cells: F.array_distinct(F.transform(cells, lambda c: F.left(c, F.lit(1))))
    differing = weeks(F.concat(F.array_except("new", "old"), F.array_except("old", "new")))
    compared = pairs.select("unit", "at", weeks("new").alias("new"), weeks("old").alias("old"), differing.alias("differing")).select(
        "unit",
        "at",
        F.size(F.array_except("new", "old")).alias("added"),
        F.size(F.array_except("old", "new")).alias("removed"),
        F.size(F.array_intersect("new", "old")).alias("in_both"),
        F.size(F.array_intersect(F.array_intersect("new", "old"), "differing")).alias("changed"),
    )
    counts = compared.groupBy("unit", F.col("at").alias("pull_date")).agg(
        F.sum("added").alias("added"),
        F.sum("removed").alias("removed"),
        F.sum("changed").alias("changed"),
        F.sum(F.col("in_both") - F.col("changed")).alias("unchanged"),
    )
    return (
        pulls.where(F.col("prev_pull").isNotNull())
        .select("unit", "pull_date")
        .join(counts, on=["unit", "pull_date"], how="left")
        .select(
            "unit",
            "pull_date",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
        )
    )


def late_submission_share(candidates: DataFrame, grace_days: int = 7) -> DataFrame:
    """Per week: employee-weeks with submitted hours, how many first landed more than
    ``grace_days`` after the week's Sunday, and that share."""
    lag = submission_lag(candidates)
    return (
        lag.groupBy("week_date")
        .agg(
            F.count(F.lit(1)).alias("employee_weeks"),
            F.count_if(F.col("lag_days") > grace_days).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("employee_weeks"))
    )
