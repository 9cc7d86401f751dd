"""Column layouts of the export files, the staged table and every model.

Week columns are found by pattern rather than listed, so an export for any
year (52 or 53 Mondays) stages the same way.
"""

from __future__ import annotations

import re
from datetime import date, timedelta

# Raw CSV header names of the descriptive export columns, with the conformed
# (lower case, non-alphanumeric runs as "_") name each one lands under.
EXPORT_FIXED_HEADERS = {
    "Organization": "organization",
    "Manager": "manager",
    "Employee ID": "employee_id",
    "Employee Name": "employee_name",
    "Org Level 4 Name": "org_level_4_name",
    "Project Number": "project_number",
    "Task Number": "task_number",
    "Grand Total": "grand_total",
}

# The fixed columns a well-formed export header carries, in the order reports list them.
EXPECTED_FIXED_HEADERS = (
    "Organization",
    "Manager",
    "Employee ID",
    "Employee Name",
    "Org Level 4 Name",
    "Project Number",
    "Task Number",
    "Grand Total",
)

# A raw week header such as "5-Jan"; its landed form "wk_5_jan"; its staged form "week_05_jan".
RAW_WEEK_HEADER = re.compile(r"^(\d{1,2})-([A-Za-z]{3})$")
LANDED_WEEK_COLUMN = re.compile(r"^wk_(\d{1,2})_([a-z]{3})$")
STAGED_WEEK_COLUMN = re.compile(r"^week_(\d{2})_([a-z]{3})$")

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Descriptive columns of the staged table, in output order; the week columns follow.
STAGED_DESCRIPTIVE = (
    "organization",
    "manager_name",
    "employee_id",
    "employee_name",
    "category",
    "ingested_at",
    "project_number",
    "task_number",
    "org_level_4_name",
    "grand_total",
    "year",
)

# Category tokens of export file names and the submission state each one means.
CATEGORY_STATES = {
    "full": "submitted",
    "missing": "not_submitted",
    "saved": "created_not_submitted",
}

# Entry key of the clean timesheet.
ENTRY_KEY = ("employee_id", "week_date", "project_code", "task_code")

CLEAN_COLUMNS = (
    "cost_center",
    "manager_name",
    "employee_id",
    "employee_name",
    "category",
    "ingested_at",
    "project_code",
    "task_code",
    "week_date",
    "hours",
)

FACT_COLUMNS = (
    "cost_center",
    "employee_id",
    "category",
    "project_code",
    "project_name",
    "task_code",
    "cpx_opx",
    "week_date",
    "hours",
    "project_hours",
)

COMPLIANCE_SUMS = (
    "total_hours",
    "total_project_hours",
    "admin_hours",
    "capex_hours",
    "opex_hours",
    "leave_hours",
    "submitted_hours",
    "not_submitted_hours",
    "created_not_submitted_hours",
)

COMPLIANCE_FLAGS = ("is_leave_week", "has_non_submitted", "time_ok", "mix_ok", "admin_ok")

COMPLIANCE_COLUMNS = (
    ("employee_id", "week_date")
    + COMPLIANCE_SUMS
    + ("capex_ratio", "opex_ratio")
    + COMPLIANCE_FLAGS
    + ("is_compliant",)
)


def conform_header(name: str) -> str:
    """Landed column name of a raw CSV header: lower case, other runs as "_", weeks as "wk_"."""
    text = name.strip()
    if RAW_WEEK_HEADER.match(text):
        day, mon = RAW_WEEK_HEADER.match(text).groups()
        return f"wk_{int(day)}_{mon.lower()}"
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


def staged_week_name(landed: str) -> str | None:
    """Staged name ("week_05_jan") of a landed week column ("wk_5_jan"), else None."""
    m = LANDED_WEEK_COLUMN.match(landed)
    if not m:
        return None
    return f"week_{int(m.group(1)):02d}_{m.group(2)}"


def week_columns(columns) -> list[str]:
    """Landed week columns among ``columns``, in their given order."""
    return [c for c in columns if LANDED_WEEK_COLUMN.match(c)]


def week_label_order(label: str, year: int = 2026) -> date | None:
    """Calendar date a raw or staged week label names in ``year``; None if invalid."""
    m = RAW_WEEK_HEADER.match(label) or LANDED_WEEK_COLUMN.match(label) or STAGED_WEEK_COLUMN.match(label)
    if not m:
        return None
    day, mon = int(m.group(1)), m.group(2).lower()
    if mon not in MONTHS:
        return None
    try:
        return date(year, MONTHS.index(mon) + 1, day)
    except ValueError:
        return None


def mondays(year: int) -> list[date]:
    """Every Monday of ``year``: the weeks a full-year export carries."""
    first = date(year, 1, 1)
    first += timedelta(days=(7 - first.weekday()) % 7)
    out = []
    while first.year == year:
        out.append(first)
        first += timedelta(days=7)
    return out


def raw_week_header(d: date) -> str:
    """Raw CSV label of a week, as exported: "5-Jan"."""
    return f"{d.day}-{MONTHS[d.month - 1].capitalize()}"
