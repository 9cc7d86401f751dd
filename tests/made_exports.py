"""Export rows made up for a test, from short descriptions."""

from __future__ import annotations

from datetime import datetime

PROJECTS = [("100", "Alpha"), ("200", "Beta"), ("ADMIN", "Global Admin")]
TASKS = [("T1", "Capex"), ("T2", "Opex")]


def lookups(spark, projects=PROJECTS, tasks=TASKS):
    return spark.createDataFrame(projects, "project_code string, project_name string"), spark.createDataFrame(tasks, "task_code string, cpx_opx string")


def exports(spark, rows):
    """Landed rows from (file, landed, employee, project, task, {week: hours}[, cost centre]) tuples."""
    weeks = list(dict.fromkeys(w for r in rows for w in r[5]))
    fixed = "source_file string, landed_at timestamp_ntz, organization string, manager string, employee_id string, employee_name string, org_level_4_name string, project_number string, task_number string, grand_total string"
    made = [
        (r[0], datetime.fromisoformat(r[1]), f"O:{r[6] if len(r) > 6 else 'CC1'}_X", "M1", r[2], "N", "Unit", r[3], r[4], None, *[r[5].get(w) for w in weeks])
        for r in rows
    ]
    return spark.createDataFrame(made, fixed + "".join(f", {w} string" for w in weeks))
