"""Stated properties of the layout reports on the landed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from workhours import jobs
from workhours.sources import tables


def test_unpivot_gives_52_rows_per_staged_row(spark, data_dir):
    root = f"{data_dir}/odd"
    cells = jobs.unpivot_export_cells(spark, root)
    assert cells.count() == 52 * tables.export_rows(spark, root).count()
    assert cells.select("week_label").distinct().count() == 52


def test_header_drift_sees_reversed_weeks_and_missing_project_columns(spark, data_dir):
    drift = {r["source_file"]: r for r in jobs.header_drift(spark, f"{data_dir}/sf0.001").collect()}
    for path, r in drift.items():
        assert r["week_columns"] == 52
        if "_saved_" in path:
            assert r["weeks_in_order"] is False and r["missing_fixed"] == ""
        elif "_missing_" in path:
            assert r["weeks_in_order"] is True and r["missing_fixed"] == "Project Number,Task Number"
        else:
            assert r["weeks_in_order"] is True and r["missing_fixed"] == ""


def test_file_name_tags_flag_the_adjustment_files(spark, data_dir):
    tags = jobs.file_name_tags(spark, f"{data_dir}/sf0.001")
    odd = tags.filter(~F.col("valid")).collect()
    assert odd and all(r["category_token"] == "adjust" and r["year"] == 2026 for r in odd)
    assert tags.filter(F.col("valid")).count() == tags.count() - len(odd)
