"""Tables that are replaced, published or kept up to date, with runs that break off."""

from __future__ import annotations

import os

import golden
import pytest

from workhours.plans import models, publication
from workhours.session import checkpoint_root, local_path
from workhours.sinks import warehouse
from workhours.sinks.published import sink_parquet


def test_a_place_holds_exactly_the_last_edition(spark, scratch):
    place = f"{scratch}/out"
    sink_parquet(spark.range(1000).selectExpr("id", "'old' as gone").repartition(7), place)
    sink_parquet(spark.sql("select 1 as b union all select 1"), place)
    assert spark.read.parquet(place).columns == ["b"] and [r.b for r in spark.read.parquet(place).collect()] == [1, 1]
    sink_parquet(spark.read.parquet(place).selectExpr("b + 1 as b"), place)  # an edition made from the last one
    assert [r.b for r in spark.read.parquet(place).collect()] == [2, 2]
    sink_parquet(spark.sql("select 1 as b where false"), place)
    assert spark.read.parquet(place).count() == 0


def test_other_files_are_never_replaced(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("keep")
    with pytest.raises(ValueError, match="no Parquet file"):
        sink_parquet(spark.range(1), scratch)
    assert os.path.exists(os.path.join(scratch, "notes.txt"))


def test_control_totals(spark, scratch):
    entries = models.clean_timesheet(models.stg_timesheets(golden.export_rows(spark)))
    for _ in range(2):
        totals = publication.publish({"clean_timesheet": entries, "lookup": spark.range(3)}, scratch)
    got = {r.model: (r.rows, str(r.first_week), str(r.last_week), r.hours and int(r.hours)) for r in totals.collect()}
    assert got == {"clean_timesheet": (28, "2026-01-05", "2026-01-12", 550), "lookup": (3, "None", "None", None)}


def test_stored_editions_are_published_without_another_copy(spark, scratch):
    copies = os.path.join(local_path(checkpoint_root(spark)), "edition")
    count = lambda: len(os.listdir(copies)) if os.path.exists(copies) else 0
    stored, before = warehouse.scratch_table(spark.range(5), "numbers"), count()
    for _ in range(2):
        totals = publication.publish({"numbers": stored}, f"{scratch}/out", stored=True)
    assert [(r.model, r.rows) for r in totals.collect()] == [("numbers", 5)]
    assert count() == before
    publication.publish({"numbers": spark.range(5)}, f"{scratch}/out")
    assert count() == before + 1
