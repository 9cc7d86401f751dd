"""Reference SQL (DuckDB dialect) for the quality report: one SELECT per declared check."""

from __future__ import annotations

from workhours.plans.models_sql import with_models
from workhours.plans.quality import DECLARED_CHECKS

# Model CTE (see ``models_sql``) that holds each model's rows.
MODEL_RELATIONS = {
    "stg_timesheets": "stg",
    "clean_timesheet": "clean",
    "clean_project_codes": "project_codes",
    "clean_task_codes": "task_codes",
    "fact_timesheet": "fact",
    "dim_employees": "(SELECT DISTINCT employee_id, employee_name, manager_name, cost_center FROM clean)",
    "compliance": "mart",
}


def _lit(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


def _violations(check) -> str:
    rel = MODEL_RELATIONS[check.model]
    c = check.columns[0]
    if check.kind == "not_null":
        return f"SELECT count(*) FROM {rel} WHERE {c} IS NULL"
    if check.kind == "accepted_values":
        values = ", ".join(_lit(v) for v in check.values)
        return f"SELECT count(*) FROM {rel} WHERE {c} IS NOT NULL AND {c} NOT IN ({values})"
    if check.kind == "unique":
        return f"SELECT count(*) FROM (SELECT {c} FROM {rel} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    if check.kind == "unique_combination":
        cols = ", ".join(check.columns)
        return f"SELECT count(*) FROM (SELECT {cols} FROM {rel} GROUP BY {cols} HAVING count(*) > 1)"
    if check.kind == "relationships":
        parent = MODEL_RELATIONS[check.parent]
        return (
            f"SELECT count(*) FROM {rel} x WHERE x.{c} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{check.parent_column} = x.{c})"
        )
    raise ValueError(check.kind)


QUALITY_REPORT_SQL = with_models(
    "\nUNION ALL\n".join(
        f"SELECT '{c.model}' AS model, '{c.kind}' AS \"check\", '{c.columns_text}' AS columns, "
        f"CAST(({_violations(c)}) AS BIGINT) AS failures"
        for c in DECLARED_CHECKS
    )
)
