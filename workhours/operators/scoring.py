"""Weekly sums and the compliance rules that score an employee-week 0, 1 or 2."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workhours.functions.columns import ADMIN_PROJECT_NAME, LEAVE_TASK, flag
from workhours.schemas import COMPLIANCE_COLUMNS


@dataclass(frozen=True)
class Policy:
    """Thresholds of the compliance rules; every bound is inclusive."""

    min_hours: float = 35
    max_hours: float = 41
    capex_min: float = 0.10
    capex_max: float = 0.40
    opex_min: float = 0.60
    opex_max: float = 0.90
    admin_max: float = 30
    leave_week_hours: tuple = (37.5, 40)


DEFAULT_POLICY = Policy()


def _dec(v) -> Column:
    """A threshold as an exact decimal literal, so 37.5 never compares as a float."""
    return F.lit(v).cast("decimal(10,2)")


def sum_terms() -> list[tuple[str, Column]]:
    """Each mart sum and the per-row term it adds up (conditional terms are 0 for other rows)."""
    h, ph = F.col("hours"), F.col("project_hours")
    zero = F.lit(0)
    return [
        ("total_hours", h),
        ("total_project_hours", ph),
        ("admin_hours", F.when(F.col("project_name") == ADMIN_PROJECT_NAME, h).otherwise(zero)),
        ("capex_hours", F.when(F.col("cpx_opx") == "Capex", ph).otherwise(zero)),
        ("opex_hours", F.when(F.col("cpx_opx") == "Opex", ph).otherwise(zero)),
        ("leave_hours", F.when(F.col("task_code") == LEAVE_TASK, h).otherwise(zero)),
        ("submitted_hours", F.when(F.col("category") == "submitted", h).otherwise(zero)),
        ("not_submitted_hours", F.when(F.col("category") == "not_submitted", h).otherwise(zero)),
        ("created_not_submitted_hours", F.when(F.col("category") == "created_not_submitted", h).otherwise(zero)),
    ]


def weekly_sums(fact: DataFrame, keys=("employee_id", "week_date")) -> DataFrame:
    """The nine hour sums of each employee-week in one aggregate.

    Plain sums are null when nothing counts; conditional sums add 0 for the
    other rows, so they are null only when a matching row has null hours.
    The aggregate is partial on the map side, so a hot employee-week is
    reduced before the shuffle.
    """
    return fact.groupBy(*keys).agg(*[F.sum(term).alias(name) for name, term in sum_terms()])


def mix_ratio(part: Column, total: Column) -> Column:
    """``part / total`` rounded to 6 places when total is above 0, else 0, as a double."""
    return F.when(total > 0, F.round(part / total, 6)).otherwise(F.lit(0)).cast("double")


def rule_flags(weekly: DataFrame, policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """time_ok, mix_ok, admin_ok and is_compliant given ratios, is_leave_week and has_non_submitted."""
    ok = F.col("has_non_submitted") == 0
    time_ok = flag(F.col("total_hours").between(_dec(policy.min_hours), _dec(policy.max_hours)) & ok)
    mix_ok = (
        F.when(F.col("is_leave_week") == 1, F.lit(1))
        .when(
            F.col("capex_ratio").between(policy.capex_min, policy.capex_max)
            & F.col("opex_ratio").between(policy.opex_min, policy.opex_max),
            F.lit(1),
        )
        .otherwise(F.lit(0))
    )
    admin_ok = flag((F.col("admin_hours") <= _dec(policy.admin_max)) & ok)
    return [time_ok.alias("time_ok"), mix_ok.alias("mix_ok"), admin_ok.alias("admin_ok")]


def score(has_non_submitted: Column, time_ok: Column, mix_ok: Column, admin_ok: Column) -> Column:
    """0 with open hours; 2 when the hours, mix and admin rules all hold; else 1."""
    return (
        F.when(has_non_submitted == 1, F.lit(0))
        .when((time_ok == 1) & (mix_ok == 1) & (admin_ok == 1), F.lit(2))
        .otherwise(F.lit(1))
    )


def apply_rules(weekly: DataFrame, policy: Policy = DEFAULT_POLICY, keep=()) -> DataFrame:
    """Ratios, flags and score on top of :func:`weekly_sums`, in the mart's column order.

    Columns named in ``keep`` are carried after the mart columns.
    """
    leave = [_dec(v) for v in policy.leave_week_hours]
    with_ratios = weekly.select(
        "*",
        mix_ratio(F.col("capex_hours"), F.col("total_project_hours")).alias("capex_ratio"),
        mix_ratio(F.col("opex_hours"), F.col("total_project_hours")).alias("opex_ratio"),
        flag(F.col("leave_hours").isin(*leave)).alias("is_leave_week"),
        flag((F.col("created_not_submitted_hours") != 0) | (F.col("not_submitted_hours") != 0)).alias(
            "has_non_submitted"
        ),
    )
    flagged = with_ratios.select("*", *rule_flags(with_ratios, policy))
    scored = flagged.withColumn(
        "is_compliant", score(F.col("has_non_submitted"), F.col("time_ok"), F.col("mix_ok"), F.col("admin_ok"))
    )
    return scored.select(*COMPLIANCE_COLUMNS, *keep)
