"""A small hand-made export (made up for the tests) with its expected mart.

Two batches of files for two weeks: a draft file whose week columns are in
reverse order, a missing-timecard file without project columns, an employee
subtotal row, a summary row, a row without a department, a leave week and an
admin-heavy week.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

B1 = datetime(2026, 1, 19, 9, 0, 0)
B2 = datetime(2026, 1, 26, 9, 0, 0)

FULL_HEADER = "Organization,Manager,Employee ID,Employee Name,Org Level 4 Name,Project Number,Task Number,5-Jan,12-Jan,Grand Total"

FILES = {
    ("batch1/hours_full_2026.csv", B1): FULL_HEADER
    + """
O:CC1_X,M1,E01,N1,Unit,PRJ-100,T1,10,4,14
O:CC1_X,M1,E01,N1,Unit,PRJ-100,T2,30,36,66
O:CC1_X,M1,E01,N1,Unit,,,40,40,80
O:CC1_X,M1,E02,N2,Unit,PRJ-100,T1,14,17,31
O:CC1_X,M1,E02,N2,Unit,PRJ-200-B,T2,21,24,45
O:CC1_X,M1,E03,N3,Unit,PRJ-100,T1,8,10,18
O:CC1_X,M1,E03,N3,Unit,PRJ-100,T2,26,32,58
O:CC2_X,M2,E04,N4,Unit,ADMIN,1D,40,37.5,77.5
O:CC2_X,M2,E05,N5,Unit,ADMIN,1C,30,31,61
O:CC2_X,M2,E05,N5,Unit,PRJ-200,T1,2,2,4
O:CC2_X,M2,E05,N5,Unit,PRJ-200,T2,8,7,15
O:CC2_X,M2,E06,N6,Unit,PRJ-100,T1,10,,10
O:CC2_X,M2,E08,N8,,PRJ-100,T1,40,40,80
,,,,Grand Total,PRJ-100,T1,279,280.5,559.5
""",
    ("batch1/hours_saved_2026.csv", B1): """Organization,Manager,Employee ID,Employee Name,Org Level 4 Name,Project Number,Task Number,12-Jan,5-Jan,Grand Total
O:CC2_X,M2,E06,N6,Unit,PRJ-100,T1,9,12,21
O:CC2_X,M2,E06,N6,Unit,PRJ-100,T2,20,30,50
""",
    ("batch1/hours_missing_2026.csv", B1): """Organization,Manager,Employee ID,Employee Name,Org Level 4 Name,5-Jan,12-Jan,Grand Total
O:CC2_X,M2,E07,N7,Unit,40,0,40
""",
    ("batch2/hours_full_2026.csv", B2): FULL_HEADER
    + """
O:CC2_X,M2,E06,N6,Unit,PRJ-100,T1,,10,10
O:CC2_X,M2,E06,N6,Unit,PRJ-100,T2,,30,30
O:CC2_X,M2,E07,N7,Unit,PRJ-100,T1,10,,10
O:CC2_X,M2,E07,N7,Unit,PRJ-100,T2,30,,30
""",
}

PROJECTS = [("100", "Alpha"), ("200", "Beta"), ("ADMIN", "Global Admin")]
TASKS = [("T1", "Capex"), ("T2", "Opex"), ("1C - Admin & Mgt", "Opex"), ("1D - Leave & Absences", "Opex")]

# employee, week, total, project hours, admin, capex_ratio, leave week, non-submitted, time, mix, admin, score
MART = [
    ("E01", "2026-01-05", 40, 40, 0, 0.25, 0, 0, 1, 1, 1, 2),
    ("E01", "2026-01-12", 40, 40, 0, 0.1, 0, 0, 1, 1, 1, 2),
    ("E02", "2026-01-05", 35, 35, 0, 0.4, 0, 0, 1, 1, 1, 2),
    ("E02", "2026-01-12", 41, 41, 0, 0.414634, 0, 0, 1, 0, 1, 1),
    ("E03", "2026-01-05", 34, 34, 0, 0.235294, 0, 0, 0, 1, 1, 1),
    ("E03", "2026-01-12", 42, 42, 0, 0.238095, 0, 0, 0, 1, 1, 1),
    ("E04", "2026-01-05", 40, None, 40, 0, 1, 0, 1, 1, 0, 1),
    ("E04", "2026-01-12", 38, None, 38, 0, 0, 0, 1, 0, 0, 1),
    ("E05", "2026-01-05", 40, 10, 30, 0.2, 0, 0, 1, 1, 1, 2),
    ("E05", "2026-01-12", 40, 9, 31, 0.222222, 0, 0, 1, 1, 0, 1),
    ("E06", "2026-01-05", 40, 40, 0, 0.25, 0, 1, 0, 1, 0, 0),
    ("E06", "2026-01-12", 40, 40, 0, 0.25, 0, 0, 1, 1, 1, 2),
    ("E07", "2026-01-05", 80, 40, 0, 0.25, 0, 1, 0, 1, 0, 0),
    ("E07", "2026-01-12", 0, None, 0, 0, 0, 0, 0, 0, 1, 1),
]

MART_COLUMNS = (
    "employee_id", "week_date", "total_hours", "total_project_hours", "admin_hours", "capex_ratio",
    "is_leave_week", "has_non_submitted", "time_ok", "mix_ok", "admin_ok", "is_compliant",
)


def expected_mart(hours_scale: int = 0):
    rows = []
    for r in MART:
        r = list(r)
        if hours_scale == 2 and r[0] == "E04" and r[1] == "2026-01-12":
            r[2], r[4], r[6], r[9] = Decimal("37.5"), Decimal("37.5"), 1, 1
        rows.append(tuple(_norm(v) for v in r))
    return rows


def _norm(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def export_rows(spark):
    """The hand-made files in the landed layout (one row per CSV line, names conformed)."""
    import csv
    import io

    from workhours.schemas import conform_header

    records = []
    columns = ["source_file", "landed_at"]
    for (path, ts), text in FILES.items():
        lines = list(csv.reader(io.StringIO(text.strip())))
        header = [conform_header(h) for h in lines[0]]
        for c in header:
            if c not in columns:
                columns.append(c)
        for line in lines[1:]:
            rec = {"source_file": path, "landed_at": ts}
            rec.update({h: (v if v != "" else None) for h, v in zip(header, line)})
            records.append(rec)
    data = [tuple(rec.get(c) for c in columns) for rec in records]
    schema = ", ".join(["source_file string", "landed_at timestamp_ntz"] + [f"`{c}` string" for c in columns[2:]])
    return spark.createDataFrame(data, schema)


def lookups(spark):
    return (
        spark.createDataFrame(PROJECTS, "project_code string, project_name string"),
        spark.createDataFrame(TASKS, "task_code string, cpx_opx string"),
    )
