"""The hand-made export gives the hand-computed mart, through both the table path and the CSV path."""

from __future__ import annotations

import os
from decimal import Decimal

import golden
import pytest

from workhours.plans import models


def _as_expected(df):
    out = []
    for r in df.select(*golden.MART_COLUMNS).collect():
        row = []
        for c in golden.MART_COLUMNS:
            v = r[c]
            if c == "week_date":
                v = v.isoformat()
            elif isinstance(v, Decimal):
                v = v.normalize() if v != v.to_integral_value() else int(v)
            elif isinstance(v, float):
                v = round(v, 6)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=str)


def _want(scale):
    rows = []
    for r in golden.expected_mart(scale):
        rows.append(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r))
    return sorted(rows, key=str)


@pytest.mark.parametrize("scale", [0, 2])
def test_mart_from_landed_rows(spark, scale):
    projects, tasks = golden.lookups(spark)
    mart = models.build_mart(golden.export_rows(spark), projects, tasks, hours_scale=scale)
    assert _as_expected(mart) == _want(scale)


def test_sizes_along_the_way(spark):
    rows = golden.export_rows(spark)
    stg = models.stg_timesheets(rows)
    assert stg.count() == 21
    cands = models.entry_candidates(stg)
    assert cands.count() == 31
    clean = models.clean_timesheet(stg)
    assert clean.count() == 28
    assert models.dim_employees(clean).count() == 7


def test_reordering_rows_changes_nothing(spark):
    projects, tasks = golden.lookups(spark)
    rows = golden.export_rows(spark)
    shuffled = rows.orderBy(__import__("pyspark.sql.functions", fromlist=["rand"]).rand(7)).repartition(5)
    assert _as_expected(models.build_mart(shuffled, projects, tasks)) == _want(0)


def test_status_sums_add_up(spark):
    projects, tasks = golden.lookups(spark)
    mart = models.build_mart(golden.export_rows(spark), projects, tasks).collect()
    for r in mart:
        parts = r["submitted_hours"] + r["not_submitted_hours"] + r["created_not_submitted_hours"]
        assert parts == r["total_hours"]
