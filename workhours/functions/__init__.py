"""Column-level rules of the timesheet pipeline, as built-in Spark expressions."""

from workhours.functions.columns import (
    ADMIN_PROJECT_NAME,
    LEAVE_TASK,
    category_rank,
    category_state,
    category_token,
    cost_center,
    file_name,
    file_stem,
    flag,
    is_plain_number,
    parse_hours,
    plain_decimal,
    project_code,
    pull_date,
    task_code,
    unit,
    week_date_of,
    year_token,
)

__all__ = [
    "ADMIN_PROJECT_NAME",
    "LEAVE_TASK",
    "category_rank",
    "category_state",
    "category_token",
    "cost_center",
    "file_name",
    "file_stem",
    "flag",
    "is_plain_number",
    "parse_hours",
    "plain_decimal",
    "project_code",
    "pull_date",
    "task_code",
    "unit",
    "week_date_of",
    "year_token",
]
