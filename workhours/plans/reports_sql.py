"""Reference SQL (DuckDB dialect) for the reports, restating each one over the model CTEs."""

from __future__ import annotations

from workhours.plans.models_sql import with_models

_TEAM = "mart m LEFT JOIN latest_emp e ON m.employee_id = e.employee_id"


def _rate(keys: str) -> str:
    return with_models(
        f"SELECT {keys}, count(*) AS employee_weeks, count_if(is_compliant = 2) AS compliant, "
        f"count_if(is_compliant = 2) / count(*) AS rate FROM (SELECT m.*, e.manager_name, e.cost_center FROM {_TEAM}) "
        f"GROUP BY {keys}"
    )


KPI_TEAM_COMPLIANCE_SQL = _rate("week_date, manager_name")
KPI_COST_CENTER_COMPLIANCE_SQL = _rate("week_date, cost_center")

KPI_EMPLOYEE_COMPLIANCE_SQL = with_models(
    "SELECT employee_id, count(*) AS weeks, count_if(is_compliant = 0) AS score_0, "
    "count_if(is_compliant = 1) AS score_1, count_if(is_compliant = 2) AS compliant, "
    "count_if(is_compliant = 2) / count(*) AS rate FROM mart GROUP BY employee_id"
)

KPI_CAPEX_OPEX_TREND_SQL = with_models(
    "SELECT week_date, capex_hours, opex_hours, project_hours, "
    "CASE WHEN project_hours <> 0 THEN CAST(capex_hours AS DOUBLE) / CAST(project_hours AS DOUBLE) END AS capex_share, "
    "CASE WHEN project_hours <> 0 THEN CAST(opex_hours AS DOUBLE) / CAST(project_hours AS DOUBLE) END AS opex_share "
    "FROM (SELECT week_date, sum(capex_hours) AS capex_hours, sum(opex_hours) AS opex_hours, "
    "sum(total_project_hours) AS project_hours FROM mart GROUP BY week_date)"
)

KPI_SUBMISSION_STATUS_SQL = with_models(
    "SELECT week_date, category, count(*) AS rows, sum(hours) AS hours, count(DISTINCT employee_id) AS employees "
    "FROM fact GROUP BY week_date, category"
)

KPI_ADMIN_DISTRIBUTION_SQL = with_models(
    "SELECT CAST(floor(admin_hours / 5) * 5 AS BIGINT) AS bucket_start, count(*) AS employee_weeks "
    "FROM mart GROUP BY 1"
)

KPI_SCORE_BREAKDOWN_SQL = with_models(
    "SELECT is_compliant, count(*) AS employee_weeks, count(*) / (SELECT count(*) FROM mart) AS share "
    "FROM mart GROUP BY is_compliant"
)

TEAM_ROLLUP_SQL = with_models(
    "SELECT CASE grouping(cost_center, manager_name) WHEN 0 THEN 'team' WHEN 1 THEN 'cost_center' ELSE 'all' END "
    "AS level, cost_center, manager_name, count(*) AS employee_weeks, count_if(is_compliant = 2) AS compliant, "
    f"sum(total_hours) AS total_hours FROM (SELECT m.*, e.manager_name, e.cost_center FROM {_TEAM}) "
    "GROUP BY ROLLUP (cost_center, manager_name)"
)

ROLLING_TEAM_COMPLIANCE_SQL = with_models(
    "SELECT manager_name, week_date, "
    "sum(n) OVER w AS employee_weeks, sum(c) OVER w AS compliant, sum(c) OVER w / sum(n) OVER w AS rate "
    "FROM (SELECT manager_name, week_date, count(*) AS n, count_if(is_compliant = 2) AS c "
    f"FROM (SELECT m.*, e.manager_name FROM {_TEAM}) GROUP BY manager_name, week_date) "
    "WINDOW w AS (PARTITION BY manager_name ORDER BY week_date "
    "RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)"
)

RULE_FAILURE_COUNTS_SQL = with_models(
    "SELECT week_date, count(*) AS employee_weeks, count_if(time_ok = 0) AS time_fail, "
    "count_if(mix_ok = 0) AS mix_fail, count_if(admin_ok = 0) AS admin_fail, "
    "count_if(has_non_submitted = 1) AS non_submitted, count_if(is_leave_week = 1) AS leave_weeks "
    "FROM mart GROUP BY week_date"
)

TOP_OVERTIME_EMPLOYEES_SQL = with_models(
    "SELECT rank, employee_id, overtime_hours, weeks_over FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY overtime_hours DESC, employee_id) AS INTEGER) AS rank, * FROM ("
    "SELECT employee_id, CAST(sum(total_hours - 41) AS DECIMAL(38,2)) AS overtime_hours, count(*) AS weeks_over "
    "FROM mart WHERE employee_id IS NOT NULL AND total_hours > 41 GROUP BY employee_id)) WHERE rank <= 50"
)

COMPLIANCE_WITH_TEAM_SQL = with_models(f"SELECT m.*, e.employee_name, e.manager_name, e.cost_center FROM {_TEAM}")

COMPLIANCE_CUSTOM_POLICY_SQL = with_models(
    "SELECT employee_id, week_date, time_ok, mix_ok, admin_ok, new_score AS is_compliant, "
    "new_score <> old_score AS changed FROM ("
    "SELECT *, CASE WHEN has_non_submitted = 1 THEN 0 WHEN time_ok = 1 AND mix_ok = 1 AND admin_ok = 1 THEN 2 "
    "ELSE 1 END AS new_score FROM ("
    "SELECT employee_id, week_date, has_non_submitted, is_compliant AS old_score, "
    "CASE WHEN total_hours BETWEEN 36 AND 42 AND has_non_submitted = 0 THEN 1 ELSE 0 END AS time_ok, "
    "CASE WHEN is_leave_week = 1 THEN 1 WHEN capex_ratio BETWEEN 0.05 AND 0.50 AND opex_ratio BETWEEN 0.50 AND 0.95 "
    "THEN 1 ELSE 0 END AS mix_ok, "
    "CASE WHEN admin_hours <= 20 AND has_non_submitted = 0 THEN 1 ELSE 0 END AS admin_ok FROM mart))"
)

EMPLOYEE_RANK_IN_COST_CENTER_SQL = with_models(
    "SELECT e.cost_center, k.employee_id, k.rate, "
    "CAST(rank() OVER (PARTITION BY e.cost_center ORDER BY k.rate DESC) AS INTEGER) AS rank, "
    "count(*) OVER (PARTITION BY e.cost_center) AS employees_in_center "
    "FROM (SELECT employee_id, count_if(is_compliant = 2) / count(*) AS rate FROM mart "
    "WHERE employee_id IS NOT NULL GROUP BY employee_id) k LEFT JOIN latest_emp e ON k.employee_id = e.employee_id"
)

OPEN_TIMECARDS_SQL = with_models(
    "SELECT m.employee_id, m.week_date, e.manager_name, e.cost_center, m.not_submitted_hours, "
    f"m.created_not_submitted_hours FROM {_TEAM} WHERE m.has_non_submitted = 1"
)

MANAGER_CHASE_TOP_SQL = with_models(
    "SELECT rank, manager_name, open_weeks, employees FROM ("
    "SELECT CAST(row_number() OVER (ORDER BY open_weeks DESC, manager_name ASC NULLS LAST) AS INTEGER) AS rank, * "
    "FROM (SELECT e.manager_name, count(*) AS open_weeks, count(DISTINCT m.employee_id) AS employees "
    f"FROM {_TEAM} WHERE m.has_non_submitted = 1 GROUP BY e.manager_name)) WHERE rank <= 20"
)

CAPEX_BY_PROJECT_MONTH_SQL = with_models(
    "SELECT project_code, project_name, CAST(date_trunc('month', week_date) AS DATE) AS month, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx = 'Capex'), 0) AS DECIMAL(28,2)) AS capex_hours, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx = 'Opex'), 0) AS DECIMAL(28,2)) AS opex_hours, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx IS NULL OR cpx_opx NOT IN ('Capex', 'Opex')), 0) "
    "AS DECIMAL(28,2)) AS unclassed_hours, count(DISTINCT employee_id) AS employees "
    "FROM fact WHERE project_hours IS NOT NULL GROUP BY 1, 2, 3"
)

CAPEX_HOURS_BY_EMPLOYEE_MONTH_SQL = with_models(
    "SELECT employee_id, CAST(date_trunc('month', week_date) AS DATE) AS month, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx = 'Capex'), 0) AS DECIMAL(28,2)) AS capex_hours, "
    "CAST(sum(project_hours) AS DECIMAL(28,2)) AS project_hours, CAST(sum(hours) AS DECIMAL(28,2)) AS hours "
    "FROM fact WHERE employee_id IS NOT NULL GROUP BY 1, 2"
)

COST_CENTER_CAPEX_SUMMARY_SQL = with_models(
    "SELECT *, CASE WHEN project_hours <> 0 THEN CAST(capex_hours AS DOUBLE) / CAST(project_hours AS DOUBLE) END "
    "AS capex_share FROM (SELECT cost_center, "
    "CAST(year(week_date) AS VARCHAR) || '-Q' || CAST(quarter(week_date) AS VARCHAR) AS quarter, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx = 'Capex'), 0) AS DECIMAL(28,2)) AS capex_hours, "
    "CAST(coalesce(sum(project_hours) FILTER (WHERE cpx_opx = 'Opex'), 0) AS DECIMAL(28,2)) AS opex_hours, "
    "CAST(sum(project_hours) AS DECIMAL(28,2)) AS project_hours FROM fact GROUP BY 1, 2)"
)

HOURS_BY_PROJECT_WEEK_SQL = with_models(
    "SELECT project_code, week_date, CAST(sum(hours) AS DECIMAL(28,2)) AS hours, "
    "CAST(sum(project_hours) AS DECIMAL(28,2)) AS project_hours, count(DISTINCT employee_id) AS employees "
    "FROM fact GROUP BY 1, 2"
)

NONCOMPLIANCE_STREAKS_SQL = with_models(
    "SELECT employee_id, min(week_date) AS start_week, max(week_date) AS end_week, "
    "CAST(count(*) AS INTEGER) AS weeks, CAST(count_if(is_compliant = 0) AS INTEGER) AS zero_weeks FROM ("
    "SELECT *, sum(st) OVER (PARTITION BY employee_id ORDER BY week_date ROWS UNBOUNDED PRECEDING) AS run FROM ("
    "SELECT *, CASE WHEN is_compliant < 2 AND NOT (coalesce(lag(is_compliant) OVER w < 2, false) "
    "AND week_date - lag(week_date) OVER w = 7) THEN 1 ELSE 0 END AS st "
    "FROM mart WHERE employee_id IS NOT NULL AND week_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY employee_id ORDER BY week_date))) WHERE is_compliant < 2 GROUP BY employee_id, run"
)

ABSENT_WEEKS_SQL = with_models(
    "SELECT s.employee_id, s.week_date FROM (SELECT employee_id, "
    "CAST(unnest(generate_series(CAST(first_week AS TIMESTAMP), CAST(last_week AS TIMESTAMP), INTERVAL 7 DAY)) "
    "AS DATE) AS week_date FROM latest_emp WHERE first_week IS NOT NULL AND last_week IS NOT NULL) s "
    "ANTI JOIN mart m ON s.employee_id = m.employee_id AND s.week_date = m.week_date"
)

LEAVE_CALENDAR_SQL = with_models(
    "SELECT employee_id, CAST(sum(leave_hours) AS DECIMAL(38,2)) AS leave_hours, "
    "count_if(is_leave_week = 1) AS full_leave_weeks, "
    "count_if(leave_hours > 0 AND is_leave_week = 0) AS partial_leave_weeks FROM mart "
    "WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count_if(leave_hours > 0) > 0"
)

WEEKLY_HOURS_OUTLIERS_SQL = with_models(
    "SELECT employee_id, week_date, total_hours, median_hours, mad FROM ("
    "SELECT *, median(dist) OVER (PARTITION BY employee_id) AS mad FROM ("
    "SELECT *, abs(CAST(total_hours AS DOUBLE) - median_hours) AS dist FROM ("
    "SELECT employee_id, week_date, total_hours, "
    "median(CAST(total_hours AS DOUBLE)) OVER (PARTITION BY employee_id) AS median_hours "
    "FROM mart WHERE employee_id IS NOT NULL AND total_hours IS NOT NULL))) "
    "WHERE CASE WHEN mad > 0 THEN dist > 3 * mad ELSE dist > 8 END"
)

DIM_EMPLOYEE_CONFLICTS_SQL = with_models(
    "SELECT employee_id, count(*) AS versions, count(DISTINCT manager_name) AS managers, "
    "count(DISTINCT cost_center) AS cost_centers, count(DISTINCT employee_name) AS names FROM ("
    "SELECT DISTINCT employee_id, employee_name, manager_name, cost_center FROM clean) "
    "WHERE employee_id IS NOT NULL GROUP BY employee_id HAVING count(*) > 1"
)

ORPHAN_CODES_SQL = with_models(
    "SELECT 'project' AS kind, project_code AS code, count(*) AS rows, CAST(sum(hours) AS DECIMAL(28,2)) AS hours, "
    "count(DISTINCT employee_id) AS employees FROM fact WHERE project_code IS NOT NULL AND project_code NOT IN "
    "(SELECT project_code FROM project_codes WHERE project_code IS NOT NULL) GROUP BY project_code "
    "UNION ALL SELECT 'task', task_code, count(*), CAST(sum(hours) AS DECIMAL(28,2)), count(DISTINCT employee_id) "
    "FROM fact WHERE task_code IS NOT NULL AND task_code NOT IN "
    "(SELECT task_code FROM task_codes WHERE task_code IS NOT NULL) GROUP BY task_code"
)

REPEATED_LOOKUP_CODES_SQL = (
    "SELECT 'project' AS lookup, project_code AS code, count(*) AS rows, count(DISTINCT project_name) AS values "
    "FROM project_codes WHERE project_code IS NOT NULL GROUP BY project_code HAVING count(*) > 1 "
    "UNION ALL SELECT 'task', task_code, count(*), count(DISTINCT cpx_opx) FROM task_codes "
    "WHERE task_code IS NOT NULL GROUP BY task_code HAVING count(*) > 1"
)

LOOKUP_CONFLICTS_SQL = (
    "SELECT 'name_shared' AS kind, project_name AS subject, count(DISTINCT project_code) AS count "
    "FROM project_codes WHERE project_name IS NOT NULL GROUP BY project_name HAVING count(DISTINCT project_code) >= 2 "
    "UNION ALL SELECT 'project_values', project_code, count(DISTINCT project_name) FROM project_codes "
    "GROUP BY project_code HAVING count(DISTINCT project_name) >= 2 "
    "UNION ALL SELECT 'task_values', task_code, count(DISTINCT cpx_opx) FROM task_codes "
    "GROUP BY task_code HAVING count(DISTINCT cpx_opx) >= 2"
)
