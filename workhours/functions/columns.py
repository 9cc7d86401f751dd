"""Column expressions for the timesheet rules.

Every function returns a built-in Spark ``Column``: the rules run inside
whole-stage codegen, with no Python in the row path. Text comparisons are
exact (case and spaces count), as the exports are compared downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workhours.schemas import CATEGORY_STATES, MONTHS

# A cell counts as a number when, outer spaces removed, it is a plain decimal
# with an optional sign: no thousands separators, exponents or other text.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Project number that is kept whole; task codes under it get their long names.
ADMIN_PROJECT = "ADMIN"
ADMIN_TASK_NAMES = {"1C": "1C - Admin & Mgt", "1D": "1D - Leave & Absences"}
LEAVE_TASK = "1D - Leave & Absences"
ADMIN_PROJECT_NAME = "Global Admin"

# Rank of each submission state when several rows of one ingest compete for an entry key.
CATEGORY_PREFERENCE = {"submitted": 0, "created_not_submitted": 1, "not_submitted": 2}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path) -> Column:
    """Part of a path after its last "/"."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path) -> Column:
    """File name without a trailing ".csv"."""
    name = file_name(path)
    return F.when(F.endswith(name, F.lit(".csv")), F.left(name, F.length(name) - 4)).otherwise(name)


def category_token(path) -> Column:
    """Second "_"-separated token of the file stem; null when the stem has no "_"."""
    stem = file_stem(path)
    return F.when(F.instr(stem, "_") > 0, F.split_part(stem, F.lit("_"), F.lit(2)))


def year_token(path) -> Column:
    """Last "_"-separated token of the file stem as a whole number; null if not numeric."""
    last = F.substring_index(file_stem(path), "_", -1)
    return F.when(last.rlike(r"^[0-9]+$"), last.try_cast("bigint"))


def category_state(token) -> Column:
    """Submission state a category token means; null for any other token."""
    t = _col(token)
    expr = None
    for tok, state in CATEGORY_STATES.items():
        expr = F.when(t == tok, state) if expr is None else expr.when(t == tok, state)
    return expr


def category_rank(state) -> Column:
    """0 for submitted, 1 for draft, 2 for missing, 3 for anything else (null included)."""
    s = _col(state)
    expr = None
    for name, rank in CATEGORY_PREFERENCE.items():
        expr = F.when(s == name, rank) if expr is None else expr.when(s == name, rank)
    return expr.otherwise(3)


def pull_date(path) -> Column:
    """Date D of the "pull-D" folder in an export path; null when there is none."""
    d = F.regexp_extract(_col(path), r"(^|/)pull-([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)", 2)
    return F.try_to_date(F.nullif(d, F.lit("")), "yyyy-MM-dd")


def unit(path) -> Column:
    """First folder of an export path: the business unit that produced the file."""
    return F.split_part(_col(path), F.lit("/"), F.lit(1))


def cost_center(organization) -> Column:
    """Text after the first ":" of the organization, cut at a next ":" and then at the first "_"."""
    return F.split_part(F.split_part(_col(organization), F.lit(":"), F.lit(2)), F.lit("_"), F.lit(1))


def project_code(project_number) -> Column:
    """"ADMIN" and null pass through; any other number becomes its second "-" field."""
    p = _col(project_number)
    return F.when(p != ADMIN_PROJECT, F.split_part(p, F.lit("-"), F.lit(2))).otherwise(p)


def task_code(project_number, task_number) -> Column:
    """Under project "ADMIN", the short admin and leave codes get their lookup names."""
    p, t = _col(project_number), _col(task_number)
    expr = None
    for short, long in ADMIN_TASK_NAMES.items():
        cond = (p == ADMIN_PROJECT) & (t == short)
        expr = F.when(cond, long) if expr is None else expr.when(cond, long)
    return expr.otherwise(t)


def week_date_of(week_label, year) -> Column:
    """Date of a staged week label ("week_05_jan") in the row's year; null if no such date.

    Staged labels have a fixed layout, so day and month are read by position
    and the date is built arithmetically: no text is parsed as a date per row.
    """
    label, y = _col(week_label), _col(year)
    day = F.substring(label, 6, 2).try_cast("int")
    month = (F.instr(F.lit("".join(MONTHS)), F.substring(label, 9, 3)) + 2) / 3
    valid_month = (F.length(label) == 11) & (month >= 1) & (month % 1 == 0)
    first = F.make_date(y.cast("int"), month.cast("int"), F.lit(1))
    ok = y.between(1, 9999) & valid_month & day.between(1, 31)
    safe_first = F.when(ok, first)
    in_month = day <= F.dayofmonth(F.last_day(safe_first))
    return F.when(ok & in_month, F.date_add(safe_first, day - 1))


def is_plain_number(cell) -> Column:
    """True when the cell, outer spaces removed, is a plain signed decimal."""
    return F.trim(_col(cell)).rlike(PLAIN_DECIMAL)


def parse_hours(cell, hours_scale: int = 0) -> Column:
    """Hours of a cell as decimal(18,2), rounded half away from zero to ``hours_scale`` places.

    Text that is not a plain decimal gives null. The cast to a decimal of the
    target scale does the rounding, so no intermediate rounding happens.
    """
    if not 0 <= hours_scale <= 2:
        raise ValueError("hours_scale must be 0, 1 or 2")
    trimmed = F.trim(_col(cell))
    parsed = trimmed.try_cast(f"decimal({16 + hours_scale},{hours_scale})")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), parsed).cast("decimal(18,2)")


def plain_decimal(cell, scale: int = 2) -> Column:
    """Value of a cell that is a plain signed decimal, at ``scale`` places; null otherwise."""
    trimmed = F.trim(_col(cell))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(f"decimal({16 + scale},{scale})"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
