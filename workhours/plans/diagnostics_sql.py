"""Reference SQL (DuckDB dialect) for the findings on raw exports and candidates."""

from __future__ import annotations

from workhours.plans.models_sql import with_models

# A cell is a number when, outer spaces removed, it is a plain signed decimal.
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
_VALUE = f"CASE WHEN regexp_full_match(trim(cell), {_NUMBER}) THEN TRY_CAST(trim(cell) AS DECIMAL(18,2)) END"
_PULL = "TRY_CAST(nullif(regexp_extract(source_file, '(^|/)pull-([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)"
_STEM = "regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\\.csv$', '')"

UNPARSEABLE_HOURS_CELLS_SQL = with_models(
    "SELECT source_file, employee_id, project_number, task_number, week_label, cell FROM cand "
    "WHERE hours IS NULL AND cell IS NOT NULL"
)

DUPLICATE_ENTRY_KEYS_SQL = with_models(
    "SELECT employee_id, week_date, project_code, task_code, count(*) AS candidates, "
    "count(DISTINCT ingested_at) AS ingests, count(DISTINCT hours) AS hour_values FROM cand "
    "GROUP BY ALL HAVING count(*) > 1"
)

UNEXPECTED_CATEGORY_TOKENS_SQL = with_models(
    "SELECT category, count(*) AS rows, count(DISTINCT source_file) AS files FROM stg "
    "WHERE category IS NULL OR category NOT IN ('full', 'missing', 'saved') GROUP BY category"
)

LANDED_ROW_COUNTS_SQL = (
    "SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows FROM export_rows GROUP BY source_file"
)

FILE_NAME_TAGS_SQL = (
    "SELECT source_file, name, category_token, year, category, category IS NOT NULL AND year IS NOT NULL AS valid "
    "FROM (SELECT *, CASE category_token WHEN 'full' THEN 'submitted' WHEN 'missing' THEN 'not_submitted' "
    "WHEN 'saved' THEN 'created_not_submitted' END AS category FROM ("
    "SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS name, "
    f"CASE WHEN strpos({_STEM}, '_') > 0 THEN split_part({_STEM}, '_', 2) END AS category_token, "
    f"CASE WHEN regexp_full_match(regexp_extract({_STEM}, '([^_]*)$', 1), '[0-9]+') "
    f"THEN TRY_CAST(regexp_extract({_STEM}, '([^_]*)$', 1) AS BIGINT) END AS year FROM export_files))"
)

HEADER_DRIFT_SQL = (
    "SELECT source_file, CAST(len(cols) AS INTEGER) AS n_columns, CAST(len(weeks) AS INTEGER) AS week_columns, "
    "array_to_string(list_filter(['Organization', 'Manager', 'Employee ID', 'Employee Name', 'Org Level 4 Name', "
    "'Project Number', 'Task Number', 'Grand Total'], lambda f: NOT list_contains(cols, f)), ',') AS missing_fixed, "
    "coalesce(dates = list_sort(dates), false) AS weeks_in_order FROM ("
    "SELECT *, list_transform(weeks, lambda x: CAST(try_strptime(x || '-2026', '%d-%b-%Y') AS DATE)) AS dates FROM ("
    "SELECT *, list_filter(cols, lambda x: regexp_full_match(x, '[0-9]{1,2}-[A-Za-z]{3}')) AS weeks FROM ("
    "SELECT source_file, string_split(header, ',') AS cols FROM export_files)))"
)

OUT_OF_ORDER_FILES_SQL = (
    "WITH f AS (SELECT source_file, split_part(source_file, '/', 1) AS unit, "
    f"{_PULL} AS pull_date, CAST(landed_at AS TIMESTAMP) AS landed_at FROM export_files) "
    "SELECT a.source_file, a.pull_date, a.landed_at, CAST(count(DISTINCT b.pull_date) AS INTEGER) AS later_pulls "
    "FROM f a JOIN f b ON a.unit = b.unit AND b.pull_date > a.pull_date AND b.landed_at < a.landed_at "
    "GROUP BY a.source_file, a.pull_date, a.landed_at"
)

EXPORT_TOTAL_RECONCILIATION_SQL = (
    "WITH hp AS (SELECT source_file, bool_or(project_number IS NOT NULL) AS has_projects FROM export_rows "
    "GROUP BY source_file), "
    "c AS (SELECT source_file, wk AS week_label, cell, "
    "CASE WHEN org_level_4_name = 'Grand Total' THEN 'summary' "
    "WHEN project_number IS NULL AND has_projects THEN 'subtotal' ELSE 'detail' END AS kind, "
    f"{_VALUE} AS value FROM (SELECT * FROM (SELECT r.*, hp.has_projects FROM export_rows r JOIN hp USING (source_file)) "
    "UNPIVOT (cell FOR wk IN (COLUMNS('^wk_'))))) "
    "SELECT source_file, week_label, CAST(max(value) FILTER (WHERE kind = 'summary') AS DECIMAL(28,2)) AS summary_hours, "
    "CAST(sum(value) FILTER (WHERE kind = 'detail') AS DECIMAL(28,2)) AS detail_hours, "
    "coalesce(max(value) FILTER (WHERE kind = 'summary') = sum(value) FILTER (WHERE kind = 'detail'), false) "
    "AS matches FROM c GROUP BY source_file, week_label "
    "HAVING count_if(kind = 'summary') > 0 OR count_if(kind = 'detail') > 0"
)

DUPLICATE_EXPORT_LINES_SQL = (
    "SELECT source_file, employee_id, project_number, task_number, copies FROM ("
    "SELECT *, count(*) AS copies FROM export_rows GROUP BY ALL) WHERE copies > 1"
)

SUBMISSION_STATUS_BY_PULL_SQL = with_models(
    f"SELECT {_PULL} AS pull_date, category, count(DISTINCT (employee_id, week_date)) AS employee_weeks, "
    "count(*) AS cells, CAST(sum(hours) AS DECIMAL(28,2)) AS hours FROM cand GROUP BY 1, 2"
)

SUBMISSION_LAG_SQL = with_models(
    "SELECT employee_id, week_date, first_submitted_at, "
    "CAST(CAST(first_submitted_at AS DATE) - (week_date + 6) AS INTEGER) AS lag_days FROM ("
    "SELECT employee_id, week_date, min(ingested_at) AS first_submitted_at FROM cand "
    "WHERE category = 'submitted' GROUP BY employee_id, week_date)"
)

CELL_REVISIONS_SQL = with_models(
    "SELECT employee_id, week_date, project_code, task_code, ingested_at AS changed_at, old_hours, "
    "hours AS new_hours FROM ("
    "SELECT *, lag(hours) OVER k AS old_hours, row_number() OVER k AS n FROM ("
    "SELECT employee_id, week_date, project_code, task_code, ingested_at, hours FROM cand "
    "QUALIFY row_number() OVER (PARTITION BY employee_id, week_date, project_code, task_code, ingested_at "
    "ORDER BY CASE category WHEN 'submitted' THEN 0 WHEN 'created_not_submitted' THEN 1 "
    "WHEN 'not_submitted' THEN 2 ELSE 3 END, hours DESC NULLS LAST, cost_center ASC NULLS LAST, "
    "manager_name ASC NULLS LAST, employee_name ASC NULLS LAST) = 1) "
    "WINDOW k AS (PARTITION BY employee_id, week_date, project_code, task_code ORDER BY ingested_at)) "
    "WHERE n > 1 AND old_hours IS DISTINCT FROM hours"
)

EMPLOYEE_HISTORY_SQL = with_models(
    "SELECT employee_id, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY employee_id "
    "ORDER BY ingested_at) AS valid_to, employee_name, manager_name, cost_center FROM ("
    "SELECT *, row_number() OVER w AS n, lag(employee_name) OVER w AS pn, lag(manager_name) OVER w AS pm, "
    "lag(cost_center) OVER w AS pc FROM ("
    "SELECT employee_id, ingested_at, employee_name, manager_name, cost_center FROM ("
    "SELECT employee_id, ingested_at, employee_name, manager_name, "
    "split_part(split_part(organization, ':', 2), '_', 1) AS cost_center FROM stg "
    "WHERE employee_id IS NOT NULL AND org_level_4_name IS DISTINCT FROM 'Grand Total') "
    "QUALIFY row_number() OVER (PARTITION BY employee_id, ingested_at ORDER BY employee_name ASC NULLS LAST, "
    "manager_name ASC NULLS LAST, cost_center ASC NULLS LAST) = 1) "
    "WINDOW w AS (PARTITION BY employee_id ORDER BY ingested_at)) "
    "WHERE n = 1 OR pn IS DISTINCT FROM employee_name OR pm IS DISTINCT FROM manager_name "
    "OR pc IS DISTINCT FROM cost_center"
)

SNAPSHOT_DIFF_COUNTS_SQL = (
    "WITH f AS (SELECT split_part(source_file, '/', 1) AS unit, "
    f"{_PULL} AS pull_date, employee_id, project_number, task_number, COLUMNS('^wk_') FROM export_rows "
    f"WHERE split_part({_STEM}, '_', 2) = 'full' AND strpos({_STEM}, '_') > 0 "
    "AND org_level_4_name IS DISTINCT FROM 'Grand Total' AND project_number IS NOT NULL), "
    "cells AS (SELECT unit, pull_date, employee_id, project_number, task_number, wk, "
    "list_sort(list_distinct(list(cell))) AS texts FROM (SELECT * FROM f UNPIVOT (cell FOR wk IN (COLUMNS('^wk_')))) "
    "GROUP BY ALL), "
    "pulls AS (SELECT unit, pull_date, lag(pull_date) OVER (PARTITION BY unit ORDER BY pull_date) AS prev_pull "
    "FROM (SELECT DISTINCT unit, pull_date FROM f)), "
    "pairs AS (SELECT * FROM pulls WHERE prev_pull IS NOT NULL), "
    "cur AS (SELECT c.* FROM cells c JOIN pairs p USING (unit, pull_date)), "
    "prev AS (SELECT c.unit, p.pull_date, c.employee_id, c.project_number, c.task_number, c.wk, c.texts "
    "FROM cells c JOIN pairs p ON c.unit = p.unit AND c.pull_date = p.prev_pull), "
    "j AS (SELECT coalesce(a.unit, b.unit) AS unit, coalesce(a.pull_date, b.pull_date) AS pull_date, "
    "a.texts AS texts, b.texts AS old_texts FROM cur a FULL OUTER JOIN prev b ON a.unit = b.unit "
    "AND a.pull_date = b.pull_date AND a.employee_id IS NOT DISTINCT FROM b.employee_id "
    "AND a.project_number IS NOT DISTINCT FROM b.project_number AND a.task_number IS NOT DISTINCT FROM b.task_number "
    "AND a.wk = b.wk) "
    "SELECT p.unit, p.pull_date, coalesce(count_if(j.old_texts IS NULL AND j.texts IS NOT NULL), 0) AS added, "
    "coalesce(count_if(j.texts IS NULL AND j.old_texts IS NOT NULL), 0) AS removed, "
    "coalesce(count_if(j.texts <> j.old_texts), 0) AS changed, "
    "coalesce(count_if(j.texts = j.old_texts), 0) AS unchanged "
    "FROM pairs p LEFT JOIN j ON p.unit = j.unit AND p.pull_date = j.pull_date GROUP BY p.unit, p.pull_date"
)

LATE_SUBMISSION_SHARE_SQL = with_models(
    "SELECT week_date, count(*) AS employee_weeks, count_if(lag_days > 7) AS late, "
    "count_if(lag_days > 7) / count(*) AS late_share FROM ("
    "SELECT employee_id, week_date, "
    "CAST(CAST(min(ingested_at) AS DATE) - (week_date + 6) AS INTEGER) AS lag_days FROM cand "
    "WHERE category = 'submitted' GROUP BY employee_id, week_date) GROUP BY week_date"
)
