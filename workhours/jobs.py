"""Runnable jobs: each takes a session and the folder holding the landed tables.

The model jobs store their result as a table in its layer's namespace and
return the stored table; report jobs build their inputs in the same plan and
return the report. Every job reads the whole tables it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workhours.operators.scoring import Policy
from workhours.plans import corrections, diagnostics, history, models, month_close, pipeline, publication, quality, reports
from workhours.sinks.warehouse import materialize_table, scratch_table
from workhours.sources import tables


def _stg(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    return models.stg_timesheets(tables.export_rows(spark, root), with_source=with_source)


def _entries(spark: SparkSession, root: str, hours_scale: int = 0) -> DataFrame:
    return models.clean_timesheet(_stg(spark, root), hours_scale)


def _fact(spark: SparkSession, root: str, hours_scale: int = 0) -> DataFrame:
    return models.fact_timesheet(
        _entries(spark, root, hours_scale), tables.project_codes(spark, root), tables.task_codes(spark, root)
    )


def _mart(spark: SparkSession, root: str, hours_scale: int = 0) -> DataFrame:
    return models.compliance(_fact(spark, root, hours_scale))


def stg_timesheets(spark: SparkSession, root: str) -> DataFrame:
    """Staged export rows, exposed as a view."""
    df = _stg(spark, root)
    df.createOrReplaceTempView("stg_timesheets")
    return df


def unpivot_export_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every staged row as 52 week rows, blank cells kept."""
    return models.unpivot_export_cells(_stg(spark, root))


def clean_timesheet(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``silver.clean_timesheet``."""
    return materialize_table(_entries(spark, root), "clean_timesheet", "silver")


def clean_project_codes(spark: SparkSession, root: str) -> DataFrame:
    """Store the project lookup as ``silver.clean_project_codes``."""
    return materialize_table(
        models.clean_project_codes(tables.project_codes(spark, root)), "clean_project_codes", "silver"
    )


def clean_task_codes(spark: SparkSession, root: str) -> DataFrame:
    """Store the task lookup as ``silver.clean_task_codes``."""
    return materialize_table(models.clean_task_codes(tables.task_codes(spark, root)), "clean_task_codes", "silver")


def fact_timesheet(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``gold.fact_timesheet``."""
    return materialize_table(_fact(spark, root), "fact_timesheet", "gold")


def dim_employees(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``gold.dim_employees``."""
    return materialize_table(models.dim_employees(_entries(spark, root)), "dim_employees", "gold")


def dim_employees_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per employee with the attributes of the latest entry."""
    return models.dim_employees_latest(_entries(spark, root))


def compliance(spark: SparkSession, root: str) -> DataFrame:
    """Build and store ``mart.compliance`` (hours rounded to whole hours)."""
    return materialize_table(_mart(spark, root), "compliance", "mart")


def compliance_plan(spark: SparkSession, root: str) -> DataFrame:
    """The mart as one plan from the landed tables, without storing it."""
    return _mart(spark, root)


def compliance_exact_hours(spark: SparkSession, root: str) -> DataFrame:
    """The mart with hours kept to two decimals, so 37.5-hour leave weeks count."""
    return _mart(spark, root, hours_scale=2)


# --- shared inputs of the reports ---------------------------------------------------------------


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_employees_latest(_entries(spark, root))


def _mart_and_latest(spark: SparkSession, root: str):
    """The mart and the latest employee dimension over one copy of the clean entries.

    Both read the entries, so they are deduplicated once and written to the
    session's checkpoint folder instead of being deduplicated twice.
    """
    entries = scratch_table(_entries(spark, root), "entries")
    fact = models.fact_timesheet(entries, tables.project_codes(spark, root), tables.task_codes(spark, root))
    return models.compliance(fact), models.dim_employees_latest(entries)


def _candidates(spark: SparkSession, root: str, lineage: bool = False) -> DataFrame:
    """Candidates with their ``lineage``, or dealt out by employee for reports on entry keys."""
    return models.entry_candidates(_stg(spark, root, with_source=lineage), 0, lineage=lineage, by_employee=not lineage)


def _lookups(spark: SparkSession, root: str):
    return tables.project_codes(spark, root), tables.task_codes(spark, root)


# --- compliance KPIs and reports ----------------------------------------------------------------


def kpi_team_compliance(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_team_compliance(*_mart_and_latest(spark, root))


def kpi_cost_center_compliance(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_cost_center_compliance(*_mart_and_latest(spark, root))


def kpi_employee_compliance(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_employee_compliance(_mart(spark, root))


def kpi_capex_opex_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_capex_opex_trend(_mart(spark, root))


def kpi_submission_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_submission_status(_fact(spark, root))


def kpi_admin_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_admin_distribution(_mart(spark, root))


def kpi_score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_score_breakdown(_mart(spark, root))


def team_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.team_rollup(*_mart_and_latest(spark, root))


def rolling_team_compliance(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_team_compliance(*_mart_and_latest(spark, root))


def rule_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.rule_failure_counts(_mart(spark, root))


def top_overtime_employees(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_overtime_employees(_mart(spark, root))


def compliance_with_team(spark: SparkSession, root: str) -> DataFrame:
    return reports.compliance_with_team(*_mart_and_latest(spark, root))


# Thresholds of the alternative policy the what-if report scores against.
WHAT_IF_POLICY = Policy(min_hours=36, max_hours=42, capex_min=0.05, capex_max=0.50, opex_min=0.50, opex_max=0.95, admin_max=20)


def compliance_custom_policy(spark: SparkSession, root: str) -> DataFrame:
    return reports.compliance_custom_policy(_mart(spark, root), WHAT_IF_POLICY)


def _employee_kpi_and_latest(spark: SparkSession, root: str):
    mart, latest = _mart_and_latest(spark, root)
    return reports.kpi_employee_compliance(mart), latest


def employee_rank_in_cost_center(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_rank_in_cost_center(*_employee_kpi_and_latest(spark, root))


def audit_sample(spark: SparkSession, root: str) -> DataFrame:
    return reports.audit_sample(*_mart_and_latest(spark, root))


def open_timecards(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_timecards(*_mart_and_latest(spark, root))


def manager_chase_top(spark: SparkSession, root: str) -> DataFrame:
    return reports.manager_chase_top(reports.open_timecards(*_mart_and_latest(spark, root)))


def capex_by_project_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.capex_by_project_month(_fact(spark, root))


def capex_hours_by_employee_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.capex_hours_by_employee_month(_fact(spark, root))


def cost_center_capex_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_center_capex_summary(_fact(spark, root))


def hours_by_project_week(spark: SparkSession, root: str) -> DataFrame:
    return reports.hours_by_project_week(_fact(spark, root))


def approx_distinct_employees_per_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_employees_per_project(_fact(spark, root))


def approx_weekly_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_weekly_hours_quantiles(*_mart_and_latest(spark, root))


def noncompliance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.noncompliance_streaks(_mart(spark, root))


def absent_weeks(spark: SparkSession, root: str) -> DataFrame:
    return reports.absent_weeks(*_mart_and_latest(spark, root))


def leave_calendar(spark: SparkSession, root: str) -> DataFrame:
    return reports.leave_calendar(_mart(spark, root))


def weekly_hours_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_hours_outliers(_mart(spark, root))


def noncompliance_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.noncompliance_forecast(_mart(spark, root))


def dim_employee_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.dim_employee_conflicts(models.dim_employees(_entries(spark, root)))


def orphan_codes(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_codes(_fact(spark, root), *_lookups(spark, root))


def repeated_lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_lookup_codes(*_lookups(spark, root))


def lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookup_conflicts(*_lookups(spark, root))


# --- findings on the raw exports -------------------------------------------------------------------


def unparseable_hours_cells(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.unparseable_hours_cells(_candidates(spark, root, lineage=True))


def duplicate_entry_keys(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_entry_keys(_candidates(spark, root))


def unexpected_category_tokens(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.unexpected_category_tokens(_stg(spark, root, with_source=True))


def landed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.landed_row_counts(tables.export_rows(spark, root))


def file_name_tags(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.file_name_tags(tables.export_files(spark, root))


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.header_drift(tables.export_files(spark, root))


def out_of_order_files(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.out_of_order_files(tables.export_files(spark, root))


def export_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.export_total_reconciliation(tables.export_rows(spark, root))


def duplicate_export_lines(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_export_lines(tables.export_rows(spark, root))


def submission_status_by_pull(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.submission_status_by_pull(_candidates(spark, root, lineage=True))


def submission_lag(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.submission_lag(_candidates(spark, root))


def cell_revisions(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.cell_revisions(_candidates(spark, root))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.employee_history(_stg(spark, root))


def snapshot_diff_counts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.snapshot_diff_counts(tables.export_rows(spark, root))


# --- the mart at earlier times ---------------------------------------------------------------------

# Moment the point-in-time mart is rebuilt for.
AS_OF = "2026-07-01 00:00:00"


def compliance_as_of(spark: SparkSession, root: str) -> DataFrame:
    rows = history.rows_as_of(tables.export_rows(spark, root), AS_OF)
    return models.build_mart(rows, *_lookups(spark, root))


def compliance_latest_pull(spark: SparkSession, root: str) -> DataFrame:
    rows = history.rows_of_latest_pull(tables.export_rows(spark, root))
    return models.build_mart(rows, *_lookups(spark, root))


def score_changes_between_pulls(spark: SparkSession, root: str) -> DataFrame:
    return history.score_changes_between_pulls(tables.export_rows(spark, root), *_lookups(spark, root))


def replay_pulls_scores(spark: SparkSession, root: str) -> DataFrame:
    return history.replay_pulls_scores(tables.export_rows(spark, root), *_lookups(spark, root))


# --- checks and the checked build -------------------------------------------------------------------


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the 30 declared checks on models built from the landed tables."""
    return quality.quality_report(tables.export_rows(spark, root), *_lookups(spark, root))


def transform_build(spark: SparkSession, root: str) -> DataFrame:
    """Build, store and check every model in order, skipping those downstream of a failure."""
    return quality.transform_build(spark, tables.export_rows(spark, root), *_lookups(spark, root))


def reload_lookup_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty both bronze lookup tables, reload each from its landed Parquet file, and list their rows."""
    projects = tables.project_codes(spark, root)
    tasks = tables.task_codes(spark, root)
    bronze_projects = pipeline.reload_lookup(spark, projects, projects.schema, "project_codes")
    bronze_tasks = pipeline.reload_lookup(spark, tasks, tasks.schema, "task_codes")
    return pipeline.lookup_rows(bronze_projects, bronze_tasks)


def late_submission_share(spark: SparkSession, root: str) -> DataFrame:
    """Per week, the share of employee-weeks whose submitted hours first landed over a week late."""
    return diagnostics.late_submission_share(_candidates(spark, root))


def model_editions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six models that are published, by name, each worked out once and stored."""
    projects, tasks = _lookups(spark, root)
    entries = scratch_table(_entries(spark, root), "entries")
    fact = scratch_table(models.fact_timesheet(entries, projects, tasks), "fact")
    return {
        "clean_timesheet": entries,
        "clean_project_codes": scratch_table(models.clean_project_codes(projects), "projects"),
        "clean_task_codes": scratch_table(models.clean_task_codes(tasks), "tasks"),
        "fact_timesheet": fact,
        "dim_employees": scratch_table(models.dim_employees(entries), "employees"),
        "compliance": scratch_table(models.compliance(fact), "mart"),
    }


def publish_models(spark: SparkSession, root: str, place: str) -> DataFrame:
    """Publish the six models as Parquet below ``place``, in place of the last edition, and return their totals."""
    return publication.publish(model_editions(spark, root), place, stored=True)


def _capex_movements(spark: SparkSession, root: str) -> DataFrame:
    return month_close.capex_movements(tables.export_rows(spark, root), *_lookups(spark, root))


def capex_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Corrections of Capex hours to post for months that were closed."""
    return month_close.capex_restatements(_capex_movements(spark, root))


def capex_accrual_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Capex hours that late timesheets are expected to bring, per cost centre and month, as estimated at its close."""
    return month_close.capex_accrual_estimate(scratch_table(_capex_movements(spark, root), "capex_movements"))


def weekly_compliance_trend_by_unit(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_compliance_trend_by_unit(models.marts_by_unit(tables.export_rows(spark, root), *_lookups(spark, root)))


def settled_open_weeks(spark: SparkSession, root: str) -> DataFrame:
    mart, latest = _mart_and_latest(spark, root)
    return reports.settled_open_weeks(mart, compliance_latest_pull(spark, root), latest)


def lookalike_keys(spark: SparkSession, root: str) -> DataFrame:
    return reports.lookalike_keys(_entries(spark, root), *_lookups(spark, root))


def repair_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Store both lookups repaired, and list the employee-weeks that score differently with them."""
    projects, tasks = _lookups(spark, root)
    better_projects = materialize_table(corrections.repaired_projects(projects), "repaired_project_codes", "silver")
    better_tasks = materialize_table(corrections.repaired_tasks(tasks), "repaired_task_codes", "silver")
    entries = scratch_table(_entries(spark, root), "entries")
    before = models.compliance(models.fact_timesheet(entries, projects, tasks))
    after = models.compliance(models.fact_timesheet(entries, better_projects, better_tasks))
    return corrections.repaired_scores(before, after)


# The pull that the withdrawal job takes back.
FAULTY_PULL = "2026-07-20"


def withdraw_pull(spark: SparkSession, root: str, pull: str = FAULTY_PULL) -> DataFrame:
    """Take back a pull from all stored models and later rebuilds, and list the employee-weeks that change."""
    rows, lookups = tables.export_rows(spark, root), _lookups(spark, root)
    before = scratch_table(models.build_mart(rows, *lookups), "mart_before")
    return corrections.withdrawal_changes(before, pipeline.withdraw(rows, *lookups, pull, root)["compliance"])
