"""Queries without an exact answer, checked against brute force or held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from workhours import jobs
from workhours.plans import reports
from workhours.sinks.warehouse import scratch_table


def test_distinct_employee_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    fact = jobs._fact(spark, root)
    exact = {r["project_code"]: r["n"] for r in fact.groupBy("project_code").agg(F.count_distinct("employee_id").alias("n")).collect()}
    est = {r["project_code"]: r["employees_estimate"] for r in reports.approx_distinct_employees_per_project(fact).collect()}
    assert exact.keys() == est.keys()
    for k, n in exact.items():
        if n == 0:
            assert est[k] == 0
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_fall_within_the_rank_bound(spark, data_dir):
    root = f"{data_dir}/odd"
    mart, latest = jobs._mart(spark, root), jobs._latest(spark, root)
    got = {r["cost_center"]: r for r in reports.approx_weekly_hours_quantiles(mart, latest).collect()}
    values = {}
    for r in reports.with_team(mart.filter(F.col("total_hours").isNotNull()), latest, ("cost_center",)).collect():
        values.setdefault(r["cost_center"], []).append(float(r["total_hours"]))
    for cc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cc]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[cc][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} of {cc} is not a value of the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_audit_sample_is_repeatable_and_near_two_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    mart, latest = jobs._mart(spark, root), jobs._latest(spark, root)
    a = reports.audit_sample(mart, latest).collect()
    b = reports.audit_sample(mart.repartition(3), latest).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    keys = [(r["employee_id"], r["week_date"]) for r in a]
    assert len(keys) == len(set(keys))
    sizes = {}
    for r in reports.with_team(mart, latest, ("cost_center",)).groupBy("cost_center").count().collect():
        sizes[r["cost_center"]] = r["count"]
    kept = {}
    for r in a:
        kept[r["cost_center"]] = kept.get(r["cost_center"], 0) + 1
    p = 0.02
    for cc, n in sizes.items():
        assert abs(kept.get(cc, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_forecast_beats_the_overall_rate_on_held_out_weeks(spark, data_dir):
    mart = jobs._mart(spark, f"{data_dir}/sf0.01").filter(F.col("employee_id").isNotNull())
    latest_first = Window.partitionBy("employee_id").orderBy(F.desc("week_date"))
    mart = scratch_table(mart.withColumn("back", F.row_number().over(latest_first)), "forecast_test")
    rows = mart.select("employee_id", "back", (F.col("is_compliant") < 2).alias("bad")).collect()
    forecast = overall = 0.0
    # Each of the last four weeks is forecast from the weeks before it; a single one has too few employees to tell.
    for back in (1, 2, 3, 4):
        pred = {r["employee_id"]: r["p_noncompliant"] for r in reports.noncompliance_forecast(mart.filter(F.col("back") > back)).collect()}
        before = [r["bad"] for r in rows if r["back"] > back]
        base = sum(before) / len(before)
        held = [r for r in rows if r["back"] == back and r["employee_id"] in pred]
        forecast += sum((pred[r["employee_id"]] - r["bad"]) ** 2 for r in held)
        overall += sum((base - r["bad"]) ** 2 for r in held)
        assert len({round(p, 6) for p in pred.values()}) > 3
    assert forecast < overall


def test_forecast_follows_the_employee(spark):
    # Made-up employees: half always book right, half never do, and one has a single week.
    rows = [(f"{e:03}", date(2026, 1, 5) + timedelta(weeks=w), 2 * (e % 2)) for e in range(40) for w in range(12)]
    mart = spark.createDataFrame([*rows, ("single", date(2026, 1, 5), 1)], "employee_id string, week_date date, is_compliant int")
    got = {r["employee_id"]: r for r in reports.noncompliance_forecast(mart).collect()}
    assert len(got) == 41
    assert all(got[f"{e:03}"]["p_noncompliant"] < 0.2 for e in range(1, 40, 2))
    assert all(got[f"{e:03}"]["p_noncompliant"] > 0.8 for e in range(0, 40, 2))
    assert got["single"]["next_week"] == date(2026, 1, 12) and 0 < got["single"]["p_noncompliant"] < 1
    assert reports.noncompliance_forecast(mart.limit(0)).count() == 0
