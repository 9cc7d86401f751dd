"""Wide rows are dealt out by employee once, before they become one row per cell."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workhours.operators.reshape import UNSORTED_PARTS, deal_out, drop_superseded, pack_weeks, unpack_weeks
from workhours.plans import diagnostics, models

SCHEMA = (
    "source_file string, landed_at timestamp_ntz, organization string, manager string, employee_id string, employee_name string,"
    " org_level_4_name string, project_number string, task_number string, wk_5_jan string, wk_12_jan string, grand_total string"
)


def _exports(spark):
    """Two exports of one row, made up for the test: the second week's hours change."""
    row = lambda day, second: (
        f"u/pull-2026-02-0{day}/hours_full_year_2026.csv", datetime(2026, 2, day), "O:C1_X", "M", "E1", "N", "L4", "P-1", "T", "8", second, "16"
    )
    return spark.createDataFrame([row(1, "8"), row(2, "7")], SCHEMA)


def _staged(spark):
    return models.stg_timesheets(_exports(spark))


def test_packed_cells_keep_their_text_and_week(spark):
    weeks = [f"w{i}" for i in range(53)]
    texts = ["", " 8 ", "1,5", "0", 'a"b', "é€", None] + [None] * 45 + ["last"]
    wide = spark.createDataFrame([(1, *texts)], "id int, " + ", ".join(f"{w} string" for w in weeks))
    long = unpack_weeks(wide.select("id", pack_weeks(weeks).alias("cells")), "cells", weeks, "week", "cell")
    assert sorted(map(tuple, long.collect())) == sorted((1, w, t) for w, t in zip(weeks, texts) if t is not None)


def test_a_high_default_does_not_make_tasks_sort_what_they_deal_out(spark):
    """Beyond that many parts, each task sorts its rows before it writes them, and spills what doesn't fit in memory."""
    default = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(UNSORTED_PARTS + 40))
    try:
        parts = lambda rows, most: deal_out(spark.range(9), "id", rows=rows, most=most).rdd.getNumPartitions()
        assert parts(9, 100) == UNSORTED_PARTS
        assert parts(100_000, 100) == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", default)


def test_revisions_shuffle_wide_rows_only(spark):
    revisions = diagnostics.cell_revisions(models.entry_candidates(_staged(spark), by_employee=True))
    assert [(str(r["week_date"]), int(r["old_hours"]), int(r["new_hours"])) for r in revisions.collect()] == [("2026-01-12", 8, 7)]
    plan = revisions._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Exchange ") == 1
    assert final.index("Generate ") < final.index("Exchange ")


def test_clean_entries_shuffle_wide_rows_only(spark):
    entries = models.clean_timesheet(_staged(spark))
    assert sorted(int(r["hours"]) for r in entries.collect()) == [7, 8]
    final = entries._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange ") == 1


def test_cells_that_a_later_row_fills_are_dropped(spark):
    """Wide rows made up for the test; those of one moment don't replace each other, nor do those of another key."""
    weeks = [f"w{i}" for i in range(70)]
    wide = lambda key, day, cells: (key, day and datetime(2026, 2, day), *[cells.get(i) for i in range(70)])
    rows = [wide("a", 1, {0: "1", 1: "2", 69: "3"}), wide("a", 2, {0: "4"}), wide("a", 2, {0: "5"}), wide("a", None, {0: "6", 2: "7"}), wide("b", 1, {0: "8"}), wide(None, 1, {0: "9"})]
    df = spark.createDataFrame(rows, "key string, landed timestamp_ntz, " + ", ".join(f"{w} string" for w in weeks))
    left = drop_superseded(df.select("key", "landed", pack_weeks(weeks).alias("cells")), "cells", [F.col("key")], F.col("landed"))
    cells = unpack_weeks(left, "cells", weeks, "week", "cell").select("key", "week", "cell").collect()
    assert {tuple(r) for r in cells} == {("a", "w1", "2"), ("a", "w69", "3"), ("a", "w0", "4"), ("a", "w0", "5"), ("a", "w2", "7"), ("b", "w0", "8"), (None, "w0", "9")}


def test_clean_entries_unpivot_only_the_latest_cells(spark):
    assert models.entry_candidates(_staged(spark), by_employee=True).count() == 4
    assert models.entry_candidates(_staged(spark), latest_of=[]).count() == 2


def test_snapshot_differences_shuffle_no_single_cells(spark):
    counts = diagnostics.snapshot_diff_counts(_exports(spark))
    assert [tuple(r)[2:] for r in counts.collect()] == [(0, 0, 1, 1)]
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_repeated_lines_are_found_with_one_narrow_shuffle(spark):
    """Lines made up for the test: one twice, and two that differ only in where a value ends or is null."""
    line = _exports(spark).limit(1)
    others = [line.withColumns({"manager": F.lit(m), "employee_name": F.lit(n)}) for m, n in (("a", "bc"), ("ab", "c"), ("", None), (None, ""))]
    repeated = diagnostics.duplicate_export_lines(reduce(DataFrame.unionByName, [line, line, *others]))
    assert [tuple(r) for r in repeated.collect()] == [("u/pull-2026-02-01/hours_full_year_2026.csv", "E1", "P-1", "T", 2)]
    plan = diagnostics.duplicate_export_lines(_exports(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan
