"""Laws of the point-in-time marts and of the incremental merge."""

from __future__ import annotations

from workhours import jobs


def test_last_replay_state_equals_the_score_breakdown(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    replay = jobs.replay_pulls_scores(spark, root)
    last = replay.agg({"as_of": "max"}).collect()[0][0]
    final = {r["is_compliant"]: r["employee_weeks"] for r in replay.filter(replay.as_of == last).collect()}
    breakdown = {r["is_compliant"]: r["employee_weeks"] for r in jobs.kpi_score_breakdown(spark, root).collect()}
    assert final == breakdown
