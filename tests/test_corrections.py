"""Reports that compare marts, and corrections of lookups and pulls, on made-up exports."""

from __future__ import annotations

import made_exports

from workhours.plans import  models, reports


def path(unit, pull, kind="full"):
    return f"{unit}/pull-{pull}/hours_{kind}_2026.csv"


WEEK = lambda hours: {"wk_5_jan": hours}
ROWS = [
    (path("u1", "2026-02-02"), "2026-02-02T09:00:00", "E1", "P-100", "T1", WEEK("10")),
    (path("u1", "2026-02-02"), "2026-02-02T09:00:00", "E1", "P-100", "T2", WEEK("30")),
    (path("u2", "2026-02-02"), "2026-02-02T10:00:00", "E1", "P-100", "T2", WEEK("5")),  # the same person in another unit
    (path("u1", "2026-02-02", "missing"), "2026-02-02T09:00:00", "E2", None, None, WEEK("40")),
    (path("u1", "2026-03-02"), "2026-03-02T09:00:00", "E2", "P-100", "T2", WEEK("40")),
    (path("u1", "2026-03-02", "missing"), "2026-03-02T09:00:00", "E3", None, None, WEEK("40")),
]


def test_every_unit_has_its_own_mart(spark):
    marts = models.marts_by_unit(made_exports.exports(spark, ROWS), *made_exports.lookups(spark))
    got = {(r.unit, str(r.week_date)): (r.employee_weeks, r.compliant, round(r.rate, 3)) for r in reports.weekly_compliance_trend_by_unit(marts).collect()}
    assert got == {("u1", "2026-01-05"): (3, 1, 0.333), ("u2", "2026-01-05"): (1, 0, 0.0)}


def test_lookalike_keys(spark):
    rows = [(path("u", "2026-02-02"), "2026-02-02T09:00:00", e, p, t, WEEK("8")) for e, p, t in [("e1", "P-100", "T1"), ("E1 ", "P-100", "t1"), ("E1 ", "P-300", "T1"), ("É", "admin", "T1"), ("é", "ADMIN", "T9")]]
    projects, tasks = made_exports.lookups(spark, [("100", "Alpha"), (" 100", "Alpha"), ("ADMIN", "x"), ("ADMIN", "x"), (None, "n")], [("T1", "Capex"), ("T9", "Opex")])
    got = {tuple(r)[:5] + (r.hours and int(r.hours),) for r in reports.lookalike_keys(models.clean_timesheet(models.stg_timesheets(made_exports.exports(spark, rows))), projects, tasks).collect()}
    assert got == {
        ("employee", "e1", "e1", None, 1, 8),
        ("employee", "E1 ", "e1", None, 2, 16),
        ("project", "100", "100", True, 2, 16),
        ("project", " 100", "100", True, 0, None),
        ("task", "T1", "t1", True, 3, 24),
        ("task", "t1", "t1", False, 1, 8),
    }
