"""Hours at the close of a month, hand-computed on a few made-up exports."""

from __future__ import annotations

import made_exports
from pyspark.sql import functions as F

FULL, SAVED = "unit-01/pull-x/hours_full_2026.csv", "unit-01/pull-x/hours_saved_2026.csv"

# January closes on 1 March, February on 1 April.
ROWS = [
    (FULL, "2026-02-02T09:00:00", "E1", "P-100", "T1", {"wk_5_jan": "8", "wk_2_feb": None}),
    (FULL, "2026-02-28T23:59:59", "E2", "P-100", "T1", {"wk_5_jan": "5"}),
    (FULL, "2026-03-01T00:00:00", "E3", "P-100", "T1", {"wk_5_jan": "7", "wk_2_feb": "3"}),  # just too late for January
    (FULL, "2026-03-02T09:00:00", "E1", "P-100", "T1", {"wk_5_jan": "8", "wk_2_feb": "4"}),  # repeats January unchanged
    (FULL, "2026-02-02T09:00:00", "E4", "P-200", "T1", {"wk_5_jan": "6"}),
    (FULL, "2026-05-02T09:00:00", "E4", "P-200", "T1", {"wk_5_jan": "2"}),  # hours taken back
    (FULL, "2026-02-02T09:00:00", "E5", "P-200", "T2", {"wk_5_jan": "9"}),  # Opex
    (FULL, "2026-05-02T09:00:00", "E5", "P-200", "T2", {"wk_5_jan": "1", "wk_6_apr": "8"}),
    (FULL, "2026-05-02T09:00:00", "E6", "P-100", "T1", {"wk_6_apr": "8"}),  # April isn't closed
    (FULL, "2026-02-02T09:00:00", "E7", "P-100", "T1", {"wk_5_jan": "4"}, "CC2"),
    (FULL, "2026-05-02T09:00:00", "E7", "P-100", "T1", {"wk_5_jan": "4"}, "CC3"),  # the same hours, in another cost centre
]


def test_estimates_come_closer_than_the_closed_hours(spark, data_dir):
    from workhours import jobs

    rows = jobs.capex_accrual_estimate(spark, f"{data_dir}/sf0.01").where(F.col("month").between("2026-04-01", "2026-11-01")).collect()
    off = lambda column: sum(abs(float(r[column]) - float(r["current_hours"])) for r in rows)
    assert 0 < off("estimate") < 0.9 * off("closed_hours")
