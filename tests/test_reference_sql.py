"""Every job with reference SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck_for, duck_rows, spark_rows

from workhours import jobs
from workhours.plans import diagnostics_sql, history_sql, models_sql, quality_sql, reports_sql

SQL_MODULES = (models_sql, reports_sql, diagnostics_sql, history_sql, quality_sql)


def _cases():
    out = []
    for m in SQL_MODULES:
        for const in sorted(dir(m)):
            if const.endswith("_SQL") and const != "MART_COLUMNS_SQL":
                out.append((const[:-4].lower(), getattr(m, const)))
    return out


CASES = _cases()
# The odd tables (nulls, repeated rows and keys) are run for the models and the trickier reports.
ODD = {
    "clean_timesheet",
    "fact_timesheet",
    "compliance",
    "compliance_exact_hours",
    "dim_employees",
    "dim_employees_latest",
    "quality_report",
    "score_changes_between_pulls",
    "noncompliance_streaks",
    "employee_history",
    "cell_revisions",
    "export_total_reconciliation",
    "snapshot_diff_counts",
}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small_tables(spark, data_dir, name, sql):
    root = f"{data_dir}/sf0.001"
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(root), sql, df.columns), name)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in ODD], ids=[c[0] for c in CASES if c[0] in ODD])
def test_odd_tables(spark, data_dir, name, sql):
    root = f"{data_dir}/odd"
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(spark_rows(df), duck_rows(duck_for(root), sql, df.columns), name)
