"""Reference SQL (DuckDB dialect) for the layered models, used to test the Spark plans.

The queries read views named after the landed tables (``export_rows``,
``project_codes``, ``task_codes``) and restate each model's rules
independently of the DataFrame code.
"""

from __future__ import annotations

# A cell is a number when, outer spaces removed, it is a plain signed decimal.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _hours(cell: str, scale: int) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({cell}), {_NUMBER}) "
        f"THEN CAST(TRY_CAST(trim({cell}) AS DECIMAL({16 + scale},{scale})) AS DECIMAL(18,2)) END"
    )


def model_ctes(hours_scale: int = 0, rows: str = "export_rows", extra: str | None = None) -> str:
    """CTEs stg, cells, cand, clean, fact and mart over the view ``rows``.

    With ``extra`` (a column of ``rows``), every model is built separately per
    value of that column: it joins the entry key and the employee-week key.
    """
    x = f"{extra}, " if extra else ""
    return f"""
stg_src AS (
    SELECT *, regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', '') AS _stem
    FROM {rows}
),
stg AS (
    SELECT organization, manager AS manager_name, employee_id, employee_name,
        CASE WHEN strpos(_stem, '_') > 0 THEN split_part(_stem, '_', 2) END AS category,
        CAST(landed_at AS TIMESTAMP) AS ingested_at,
        project_number, task_number, org_level_4_name, grand_total,
        CASE WHEN regexp_full_match(regexp_extract(_stem, '([^_]*)$', 1), '[0-9]+')
             THEN TRY_CAST(regexp_extract(_stem, '([^_]*)$', 1) AS BIGINT) END AS year,
        source_file, {x}
        COLUMNS('^wk_')
    FROM stg_src
),
cells AS (
    SELECT * EXCLUDE (wk),
        'week_' || lpad(split_part(wk, '_', 2), 2, '0') || '_' || split_part(wk, '_', 3) AS week_label
    FROM (UNPIVOT stg ON COLUMNS('^wk_') INTO NAME wk VALUE hours)
),
cand AS (
    SELECT
        split_part(split_part(organization, ':', 2), '_', 1) AS cost_center,
        manager_name, employee_id, employee_name,
        CASE category WHEN 'full' THEN 'submitted' WHEN 'missing' THEN 'not_submitted'
             WHEN 'saved' THEN 'created_not_submitted' END AS category,
        ingested_at,
        CASE WHEN project_number <> 'ADMIN' THEN split_part(project_number, '-', 2) ELSE project_number END
            AS project_code,
        CASE WHEN project_number = 'ADMIN' AND task_number = '1C' THEN '1C - Admin & Mgt'
             WHEN project_number = 'ADMIN' AND task_number = '1D' THEN '1D - Leave & Absences'
             ELSE task_number END AS task_code,
        CAST(try_strptime(split_part(week_label, '_', 2) || '-' || split_part(week_label, '_', 3) || '-'
             || CAST(year AS VARCHAR), '%d-%b-%Y') AS DATE) AS week_date,
        {_hours('hours', hours_scale)} AS hours,
        week_label, hours AS cell, project_number, task_number, {x} source_file
    FROM cells
    WHERE org_level_4_name <> 'Grand Total'
      AND hours IS NOT NULL
      AND NOT (coalesce(category = 'full', false) AND project_number IS NULL)
),
clean AS (
    SELECT {x} cost_center, manager_name, employee_id, employee_name, category, ingested_at,
        project_code, task_code, week_date, hours
    FROM cand
    QUALIFY row_number() OVER (
        PARTITION BY {x} employee_id, week_date, project_code, task_code
        ORDER BY ingested_at DESC NULLS LAST,
            CASE category WHEN 'submitted' THEN 0 WHEN 'created_not_submitted' THEN 1
                 WHEN 'not_submitted' THEN 2 ELSE 3 END,
            hours DESC NULLS LAST, cost_center ASC NULLS LAST, manager_name ASC NULLS LAST,
            employee_name ASC NULLS LAST) = 1
),
fact AS (
    SELECT {"c." + x if extra else ""} c.cost_center, c.employee_id, c.category, c.project_code, p.project_name, c.task_code,
        t.cpx_opx, c.week_date, c.hours,
        CASE WHEN p.project_name IS NOT NULL AND p.project_name <> 'Global Admin' THEN c.hours END
            AS project_hours
    FROM clean c
    LEFT JOIN project_codes p ON c.project_code = p.project_code
    LEFT JOIN task_codes t ON c.task_code = t.task_code
),
sums AS (
    SELECT {x} employee_id, week_date,
        CAST(sum(hours) AS DECIMAL(28,2)) AS total_hours,
        CAST(sum(project_hours) AS DECIMAL(28,2)) AS total_project_hours,
        CAST(sum(CASE WHEN project_name = 'Global Admin' THEN hours ELSE 0 END) AS DECIMAL(28,2)) AS admin_hours,
        CAST(sum(CASE WHEN cpx_opx = 'Capex' THEN project_hours ELSE 0 END) AS DECIMAL(28,2)) AS capex_hours,
        CAST(sum(CASE WHEN cpx_opx = 'Opex' THEN project_hours ELSE 0 END) AS DECIMAL(28,2)) AS opex_hours,
        CAST(sum(CASE WHEN task_code = '1D - Leave & Absences' THEN hours ELSE 0 END) AS DECIMAL(28,2))
            AS leave_hours,
        CAST(sum(CASE WHEN category = 'submitted' THEN hours ELSE 0 END) AS DECIMAL(28,2)) AS submitted_hours,
        CAST(sum(CASE WHEN category = 'not_submitted' THEN hours ELSE 0 END) AS DECIMAL(28,2))
            AS not_submitted_hours,
        CAST(sum(CASE WHEN category = 'created_not_submitted' THEN hours ELSE 0 END) AS DECIMAL(28,2))
            AS created_not_submitted_hours
    FROM fact
    GROUP BY {x} employee_id, week_date
),
ratios AS (
    SELECT *,
        CAST(CASE WHEN total_project_hours > 0 THEN round(capex_hours / total_project_hours, 6) ELSE 0 END
            AS DOUBLE) AS capex_ratio,
        CAST(CASE WHEN total_project_hours > 0 THEN round(opex_hours / total_project_hours, 6) ELSE 0 END
            AS DOUBLE) AS opex_ratio,
        CASE WHEN leave_hours IN (37.5, 40) THEN 1 ELSE 0 END AS is_leave_week,
        CASE WHEN created_not_submitted_hours <> 0 OR not_submitted_hours <> 0 THEN 1 ELSE 0 END
            AS has_non_submitted
    FROM sums
),
flags AS (
    SELECT *,
        CASE WHEN total_hours BETWEEN 35 AND 41 AND has_non_submitted = 0 THEN 1 ELSE 0 END AS time_ok,
        CASE WHEN is_leave_week = 1 THEN 1
             WHEN capex_ratio BETWEEN 0.10 AND 0.40 AND opex_ratio BETWEEN 0.60 AND 0.90 THEN 1
             ELSE 0 END AS mix_ok,
        CASE WHEN admin_hours <= 30 AND has_non_submitted = 0 THEN 1 ELSE 0 END AS admin_ok
    FROM ratios
),
mart AS (
    SELECT *,
        CASE WHEN has_non_submitted = 1 THEN 0
             WHEN time_ok = 1 AND mix_ok = 1 AND admin_ok = 1 THEN 2 ELSE 1 END AS is_compliant
    FROM flags
),
latest_emp AS (
    SELECT employee_id, employee_name, manager_name, cost_center, first_week, last_week
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY employee_id
                ORDER BY ingested_at DESC NULLS LAST, week_date DESC NULLS LAST, manager_name ASC NULLS LAST,
                    cost_center ASC NULLS LAST, employee_name ASC NULLS LAST) AS ord,
            min(week_date) OVER (PARTITION BY employee_id) AS first_week,
            max(week_date) OVER (PARTITION BY employee_id) AS last_week
        FROM clean WHERE employee_id IS NOT NULL)
    WHERE ord = 1
),
stg_cells AS (
    SELECT * EXCLUDE (source_file) FROM stg
)"""


def with_models(select: str, hours_scale: int = 0, rows: str = "export_rows", extra: str | None = None) -> str:
    """A full query: the model CTEs followed by ``select``."""
    return f"WITH {model_ctes(hours_scale, rows, extra)}\n{select}"


MART_COLUMNS_SQL = (
    "employee_id, week_date, total_hours, total_project_hours, admin_hours, capex_hours, opex_hours, "
    "leave_hours, submitted_hours, not_submitted_hours, created_not_submitted_hours, capex_ratio, opex_ratio, "
    "is_leave_week, has_non_submitted, time_ok, mix_ok, admin_ok, is_compliant"
)

UNPIVOT_EXPORT_CELLS_SQL = with_models(
    "SELECT organization, manager_name, employee_id, employee_name, category, ingested_at, project_number, "
    "task_number, org_level_4_name, grand_total, year, "
    "'week_' || lpad(split_part(wk, '_', 2), 2, '0') || '_' || split_part(wk, '_', 3) AS week_label, hours "
    "FROM (SELECT * FROM stg_cells UNPIVOT INCLUDE NULLS (hours FOR wk IN (COLUMNS('^wk_'))))"
)
CLEAN_TIMESHEET_SQL = with_models("SELECT * FROM clean")
CLEAN_PROJECT_CODES_SQL = "SELECT project_code, project_name FROM project_codes"
CLEAN_TASK_CODES_SQL = "SELECT task_code, cpx_opx FROM task_codes"
FACT_TIMESHEET_SQL = with_models("SELECT * FROM fact")
DIM_EMPLOYEES_SQL = with_models("SELECT DISTINCT employee_id, employee_name, manager_name, cost_center FROM clean")
DIM_EMPLOYEES_LATEST_SQL = with_models("SELECT * FROM latest_emp")
COMPLIANCE_SQL = with_models(f"SELECT {MART_COLUMNS_SQL} FROM mart")
COMPLIANCE_EXACT_HOURS_SQL = with_models(f"SELECT {MART_COLUMNS_SQL} FROM mart", hours_scale=2)


def _staged_week_aliases(year: int = 2026) -> str:
    from workhours.schemas import MONTHS, mondays

    return ", ".join(
        f"wk_{d.day}_{MONTHS[d.month - 1]} AS week_{d.day:02d}_{MONTHS[d.month - 1]}" for d in mondays(year)
    )


STG_TIMESHEETS_SQL = with_models(
    "SELECT organization, manager_name, employee_id, employee_name, category, ingested_at, project_number, "
    f"task_number, org_level_4_name, grand_total, year, {_staged_week_aliases()} FROM stg"
)
