"""Reference SQL (DuckDB dialect) for the mart at earlier times.

These restate the point-in-time marts the brute-force way: every checkpoint
gets its own copy of the visible rows and its own full rebuild of the models.
"""

from __future__ import annotations

from workhours.plans.models_sql import MART_COLUMNS_SQL, with_models

_PULL = "TRY_CAST(nullif(regexp_extract(source_file, '(^|/)pull-([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), '') AS DATE)"

COMPLIANCE_AS_OF_SQL = with_models(
    f"SELECT {MART_COLUMNS_SQL} FROM mart",
    rows="(SELECT * FROM export_rows WHERE landed_at <= TIMESTAMP '2026-07-01 00:00:00')",
)

COMPLIANCE_LATEST_PULL_SQL = with_models(
    f"SELECT {MART_COLUMNS_SQL} FROM mart",
    rows=f"(SELECT * FROM export_rows WHERE {_PULL} = (SELECT max({_PULL}) FROM export_rows))",
)

SCORE_CHANGES_BETWEEN_PULLS_SQL = with_models(
    "SELECT cp AS checkpoint, employee_id, week_date, prev AS previous_score, is_compliant AS score FROM ("
    "SELECT *, lag(is_compliant) OVER (PARTITION BY employee_id, week_date ORDER BY cp) AS prev FROM mart) "
    "WHERE prev IS NULL OR prev <> is_compliant",
    rows=(
        f"(SELECT r.*, c.cp FROM export_rows r JOIN (SELECT DISTINCT {_PULL} AS cp FROM export_rows "
        f"WHERE {_PULL} IS NOT NULL) c ON r.landed_at < c.cp + INTERVAL 1 DAY)"
    ),
    extra="cp",
)

REPLAY_PULLS_SCORES_SQL = with_models(
    "SELECT cp AS as_of, is_compliant, count(*) AS employee_weeks FROM mart GROUP BY cp, is_compliant",
    rows=(
        "(SELECT r.*, c.cp FROM export_rows r JOIN (SELECT DISTINCT CAST(landed_at AS TIMESTAMP) AS cp "
        "FROM export_rows) c ON r.landed_at <= c.cp)"
    ),
    extra="cp",
)
