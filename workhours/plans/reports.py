"""Reports on the mart, the fact table and the employee dimension.

Every report is a pure function of model DataFrames. Grouping keys are chosen
so that no single task ever holds an unbounded group: the mart has one row per
employee-week, so any per-employee window holds at most one row per week, and
per-team or per-cost-centre figures are computed by partial aggregation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workhours.functions.columns import flag
from workhours.operators.joins import bounded_broadcast
from workhours.operators.scoring import Policy, rule_flags, score
from workhours.sinks.warehouse import scratch_table

TEAM_COLUMNS = ("manager_name", "cost_center")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when the denominator is null or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def with_team(mart: DataFrame, latest: DataFrame, columns=TEAM_COLUMNS) -> DataFrame:
    """Mart rows with the employee's current attributes from the latest dimension (null when absent).

    The dimension has one row per employee; adaptive execution broadcasts it
    at run time when it is small and shuffles it otherwise.
    """
    dim = latest.select("employee_id", *columns)
    return mart.join(dim, on="employee_id", how="left")


# --- compliance KPIs -------------------------------------------------------------------------


def compliance_rate(mart: DataFrame, keys) -> DataFrame:
    """Employee-weeks, those scoring 2, and their share, per group of ``keys``."""
    return (
        mart.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("employee_weeks"), F.count_if(F.col("is_compliant") == 2).alias("compliant"))
        .withColumn("rate", F.col("compliant") / F.col("employee_weeks"))
    )


def kpi_team_compliance(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Weekly share of employee-weeks scoring 2 per manager's team."""
    return compliance_rate(with_team(mart, latest), ["week_date", "manager_name"])


def kpi_cost_center_compliance(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Weekly share of employee-weeks scoring 2 per cost centre."""
    return compliance_rate(with_team(mart, latest), ["week_date", "cost_center"])


def kpi_employee_compliance(mart: DataFrame) -> DataFrame:
    """Per employee: recorded weeks, weeks scoring 0, 1 and 2, and the share scoring 2."""
    s = F.col("is_compliant")
    return (
        mart.groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            F.count_if(s == 0).alias("score_0"),
            F.count_if(s == 1).alias("score_1"),
            F.count_if(s == 2).alias("compliant"),
        )
        .withColumn("rate", F.col("compliant") / F.col("weeks"))
    )


def kpi_capex_opex_trend(mart: DataFrame) -> DataFrame:
    """Per week: Capex, Opex and project hours, and the two shares as a ratio of sums."""
    agg = mart.groupBy("week_date").agg(
        F.sum("capex_hours").alias("capex_hours"),
        F.sum("opex_hours").alias("opex_hours"),
        F.sum("total_project_hours").alias("project_hours"),
    )
    return agg.select(
        "week_date",
        "capex_hours",
        "opex_hours",
        "project_hours",
        _ratio(F.col("capex_hours"), F.col("project_hours")).alias("capex_share"),
        _ratio(F.col("opex_hours"), F.col("project_hours")).alias("opex_share"),
    )


def kpi_submission_status(fact: DataFrame) -> DataFrame:
    """Per week and submission state: fact rows, hours and distinct employees."""
    return fact.groupBy("week_date", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("hours").alias("hours"),
        F.count_distinct("employee_id").alias("employees"),
    )


def kpi_admin_distribution(mart: DataFrame, width: int = 5) -> DataFrame:
    """Employee-weeks per bucket of admin hours ``[k*width, (k+1)*width)``; null is its own bucket."""
    bucket = (F.floor(F.col("admin_hours") / F.lit(width)) * F.lit(width)).cast("bigint")
    return mart.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("employee_weeks"))


def kpi_score_breakdown(mart: DataFrame) -> DataFrame:
    """Employee-weeks per score and their share of all mart rows."""
    counts = mart.groupBy("is_compliant").agg(F.count(F.lit(1)).alias("employee_weeks"))
    # At most three rows reach this window: one per score.
    total = F.sum("employee_weeks").over(Window.partitionBy())
    return counts.withColumn("share", F.col("employee_weeks") / total)


def team_rollup(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Employee-weeks, compliant weeks and hours per team, per cost centre and overall."""
    rolled = (
        with_team(mart, latest)
        .rollup("cost_center", "manager_name")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("employee_weeks"),
            F.count_if(F.col("is_compliant") == 2).alias("compliant"),
            F.sum("total_hours").alias("total_hours"),
        )
    )
    level = F.when(F.col("_g") == 0, "team").when(F.col("_g") == 1, "cost_center").otherwise("all")
    return rolled.select(
        level.alias("level"), "cost_center", "manager_name", "employee_weeks", "compliant", "total_hours"
    )


def rolling_team_compliance(mart: DataFrame, latest: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing ``weeks``-week compliance rate per manager's team, at each week the team has rows.

    Teams are first reduced to one row per week, so each window partition
    holds at most one row per week of the team.
    """
    weekly = compliance_rate(with_team(mart, latest), ["manager_name", "week_date"]).drop("rate")
    w = (
        Window.partitionBy("manager_name")
        .orderBy(F.unix_date(F.col("week_date")))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return weekly.select(
        "manager_name",
        "week_date",
        F.sum("employee_weeks").over(w).alias("employee_weeks"),
        F.sum("compliant").over(w).alias("compliant"),
    ).withColumn("rate", F.col("compliant") / F.col("employee_weeks"))


def rule_failure_counts(mart: DataFrame) -> DataFrame:
    """Per week: employee-weeks and how many fail each rule."""
    return mart.groupBy("week_date").agg(
        F.count(F.lit(1)).alias("employee_weeks"),
        F.count_if(F.col("time_ok") == 0).alias("time_fail"),
        F.count_if(F.col("mix_ok") == 0).alias("mix_fail"),
        F.count_if(F.col("admin_ok") == 0).alias("admin_fail"),
        F.count_if(F.col("has_non_submitted") == 1).alias("non_submitted"),
        F.count_if(F.col("is_leave_week") == 1).alias("leave_weeks"),
    )


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps k rows),
    so only k rows per task are ever merged; the rank window then sees k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_overtime_employees(mart: DataFrame, k: int = 50, max_hours: int = 41) -> DataFrame:
    """The ``k`` employees with most hours above ``max_hours`` per week over all their weeks."""
    over = mart.filter(F.col("employee_id").isNotNull() & (F.col("total_hours") > max_hours))
    per = over.groupBy("employee_id").agg(
        F.sum(F.col("total_hours") - F.lit(max_hours)).cast("decimal(38,2)").alias("overtime_hours"),
        F.count(F.lit(1)).alias("weeks_over"),
    )
    ranked = top_k(per, k, [F.col("overtime_hours").desc(), F.col("employee_id").asc()])
    return ranked.select("rank", "employee_id", "overtime_hours", "weeks_over")


def compliance_with_team(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Every mart row with the employee's current name, manager and cost centre."""
    return with_team(mart, latest, ("employee_name", "manager_name", "cost_center"))


def compliance_custom_policy(mart: DataFrame, policy: Policy) -> DataFrame:
    """Re-score each mart row under ``policy``; ``changed`` marks a different score."""
    flags = mart.select("*", *[c.alias(f"new_{c_name}") for c_name, c in _rule_cols(mart, policy)])
    new_score = score(
        F.col("has_non_submitted"), F.col("new_time_ok"), F.col("new_mix_ok"), F.col("new_admin_ok")
    )
    return flags.select(
        "employee_id",
        "week_date",
        F.col("new_time_ok").alias("time_ok"),
        F.col("new_mix_ok").alias("mix_ok"),
        F.col("new_admin_ok").alias("admin_ok"),
        new_score.alias("is_compliant"),
        (new_score != F.col("is_compliant")).alias("changed"),
    )


def _rule_cols(mart: DataFrame, policy: Policy):
    cols = rule_flags(mart, policy)
    return list(zip(("time_ok", "mix_ok", "admin_ok"), [c for c in cols]))


def employee_rank_in_cost_center(employee_kpi: DataFrame, latest: DataFrame) -> DataFrame:
    """Rank of each employee's compliance rate within its cost centre (ties share a rank).

    A cost centre can be very large, so employees are not ranked in one
    window: rates are counted per (cost centre, rate) first, the rank of each
    rate comes from a running sum over those counts, and employees get it back
    by an equi-join on (cost centre, rate).
    """
    emp = employee_kpi.filter(F.col("employee_id").isNotNull()).join(
        latest.select("employee_id", "cost_center"), on="employee_id", how="left"
    )
    per_rate = emp.groupBy("cost_center", "rate").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.partitionBy("cost_center").orderBy(F.col("rate").desc_nulls_last())
    ranks = per_rate.select(
        F.col("cost_center").alias("_cc"),
        F.col("rate").alias("_rate"),
        (F.sum("n").over(higher.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n") + 1)
        .cast("int")
        .alias("rank"),
        F.sum("n").over(Window.partitionBy("cost_center")).alias("employees_in_center"),
    )
    joined = emp.join(
        ranks,
        on=[F.col("cost_center").eqNullSafe(F.col("_cc")), F.col("rate").eqNullSafe(F.col("_rate"))],
        how="inner",
    )
    return joined.select("cost_center", "employee_id", "rate", "rank", "employees_in_center")


def audit_sample(mart: DataFrame, latest: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Each mart row kept independently with probability ``fraction``, stratified by cost centre.

    The draw is a hash of (seed, employee, week) mapped to [0, 1): the same seed
    gives the same sample whatever the partitioning, and every stratum gets
    its own independent Bernoulli draws.
    """
    u = (F.xxhash64(F.lit(seed), F.col("employee_id"), F.col("week_date")).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(
        float(1 << 53)
    )
    picked = with_team(mart, latest, ("cost_center",)).filter(u < F.lit(fraction))
    return picked.select("employee_id", "week_date", "cost_center", "is_compliant")


def open_timecards(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Employee-weeks that still carry missing or draft hours, with the responsible manager."""
    open_weeks = mart.filter(F.col("has_non_submitted") == 1)
    return with_team(open_weeks, latest).select(
        "employee_id",
        "week_date",
        "manager_name",
        "cost_center",
        "not_submitted_hours",
        "created_not_submitted_hours",
    )


def manager_chase_top(open_cards: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` managers with most open employee-weeks; ties by manager name, null last."""
    per = open_cards.groupBy("manager_name").agg(
        F.count(F.lit(1)).alias("open_weeks"), F.count_distinct("employee_id").alias("employees")
    )
    ranked = top_k(per, k, [F.col("open_weeks").desc(), F.col("manager_name").asc_nulls_last()])
    return ranked.select("rank", "manager_name", "open_weeks", "employees")


# --- hours and cost reports -------------------------------------------------------------------


def _class_sum(cls: str) -> Column:
    """Project hours of one Capex/Opex class; 0 when nothing counts."""
    return F.coalesce(F.sum(F.when(F.col("cpx_opx") == cls, F.col("project_hours"))), F.lit(0)).cast(
        "decimal(28,2)"
    )


def capex_by_project_month(fact: DataFrame) -> DataFrame:
    """Capex, Opex and unclassed project hours and distinct employees per project and month."""
    classed = F.col("cpx_opx").isin("Capex", "Opex")
    return (
        fact.filter(F.col("project_hours").isNotNull())
        .groupBy("project_code", "project_name", F.trunc("week_date", "month").alias("month"))
        .agg(
            _class_sum("Capex").alias("capex_hours"),
            _class_sum("Opex").alias("opex_hours"),
            F.coalesce(
                F.sum(F.when(~F.coalesce(classed, F.lit(False)), F.col("project_hours"))), F.lit(0)
            )
            .cast("decimal(28,2)")
            .alias("unclassed_hours"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def capex_hours_by_employee_month(fact: DataFrame) -> DataFrame:
    """Capex hours, project hours and hours per employee and calendar month."""
    return (
        fact.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id", F.trunc("week_date", "month").alias("month"))
        .agg(
            _class_sum("Capex").alias("capex_hours"),
            F.sum("project_hours").alias("project_hours"),
            F.sum("hours").alias("hours"),
        )
    )


def cost_center_capex_summary(fact: DataFrame) -> DataFrame:
    """Quarterly Capex/Opex split of project hours per cost centre."""
    quarter = F.concat(F.year("week_date").cast("string"), F.lit("-Q"), F.quarter("week_date").cast("string"))
    agg = fact.groupBy("cost_center", quarter.alias("quarter")).agg(
        _class_sum("Capex").alias("capex_hours"),
        _class_sum("Opex").alias("opex_hours"),
        F.sum("project_hours").alias("project_hours"),
    )
    return agg.withColumn("capex_share", _ratio(F.col("capex_hours"), F.col("project_hours")))


def hours_by_project_week(fact: DataFrame) -> DataFrame:
    """Weekly burn per project: hours, project hours and distinct employees."""
    return fact.groupBy("project_code", "week_date").agg(
        F.sum("hours").alias("hours"),
        F.sum("project_hours").alias("project_hours"),
        F.count_distinct("employee_id").alias("employees"),
    )


def approx_distinct_employees_per_project(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees per project code (about 1% standard error)."""
    return fact.groupBy("project_code").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("employees_estimate")
    )


def approx_weekly_hours_quantiles(mart: DataFrame, latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly hours per cost centre (mergeable sketches)."""
    q = F.percentile_approx("total_hours", [0.5, 0.9, 0.99], accuracy)
    agg = (
        with_team(mart.filter(F.col("total_hours").isNotNull()), latest, ("cost_center",))
        .groupBy("cost_center")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return agg.select(
        "cost_center",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


# --- per-employee patterns --------------------------------------------------------------------


def noncompliance_streaks(mart: DataFrame) -> DataFrame:
    """Runs of consecutive weeks (7 days apart) in which an employee scored below 2.

    A week without a mart row, or a week scoring 2, ends a run. Each
    employee's window holds at most one row per week.
    """
    # Rows without a week are dropped only after the window: a filter on the
    # week here would be pushed into the cell extraction under the mart and
    # evaluated on every cell. Null weeks sort first, so they never sit
    # between two dated weeks.
    rows = mart.filter(F.col("employee_id").isNotNull()).select("employee_id", "week_date", "is_compliant")
    w = Window.partitionBy("employee_id").orderBy("week_date")
    dated = F.col("week_date").isNotNull()
    bad = (F.col("is_compliant") < 2) & dated
    prev_bad = F.lag(F.col("is_compliant") < 2).over(w)
    prev_date = F.lag("week_date").over(w)
    continues = F.coalesce(prev_bad & prev_date.isNotNull() & (F.date_diff(F.col("week_date"), prev_date) == 7), F.lit(False))
    marked = rows.withColumn("_start", flag(bad & ~continues))
    runs = marked.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).filter(bad)
    return runs.groupBy("employee_id", "_run").agg(
        F.min("week_date").alias("start_week"),
        F.max("week_date").alias("end_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.count_if(F.col("is_compliant") == 0).cast("int").alias("zero_weeks"),
    ).drop("_run")


def absent_weeks(mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Weeks between an employee's first and last week that have no mart row."""
    span = latest.filter(F.col("first_week").isNotNull() & F.col("last_week").isNotNull()).select(
        "employee_id",
        F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week_date"),
    )
    present = mart.select("employee_id", "week_date")
    return span.join(present, on=["employee_id", "week_date"], how="left_anti")


def leave_calendar(mart: DataFrame) -> DataFrame:
    """Per employee with any leave: leave hours, full leave weeks and partial leave weeks."""
    leave = F.col("leave_hours")
    return (
        mart.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.sum(leave).cast("decimal(38,2)").alias("leave_hours"),
            F.count_if(F.col("is_leave_week") == 1).alias("full_leave_weeks"),
            F.count_if((leave > 0) & (F.col("is_leave_week") == 0)).alias("partial_leave_weeks"),
            F.count_if(leave > 0).alias("_any"),
        )
        .filter(F.col("_any") > 0)
        .drop("_any")
    )


def weekly_hours_outliers(mart: DataFrame, k: float = 3.0, flat_limit: float = 8.0) -> DataFrame:
    """Weeks whose total strays more than ``k`` median absolute deviations from the employee's median.

    When the deviation is 0 (a very regular employee), a distance above
    ``flat_limit`` hours counts. Each employee's window holds one row per week.
    """
    rows = mart.filter(F.col("employee_id").isNotNull() & F.col("total_hours").isNotNull()).select(
        "employee_id", "week_date", "total_hours"
    )
    w = Window.partitionBy("employee_id")
    with_med = rows.withColumn("median_hours", F.median(F.col("total_hours").cast("double")).over(w))
    dist = F.abs(F.col("total_hours").cast("double") - F.col("median_hours"))
    with_mad = with_med.withColumn("_dist", dist).withColumn("mad", F.median("_dist").over(w))
    outlier = F.when(F.col("mad") > 0, F.col("_dist") > F.lit(k) * F.col("mad")).otherwise(
        F.col("_dist") > F.lit(flat_limit)
    )
    return with_mad.filter(outlier).select("employee_id", "week_date", "total_hours", "median_hours", "mad")


# How many weeks of an employee's own history the rate of similar weeks counts for; None means that rate alone.
FORECAST_STRENGTHS = (0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, None)
RECENT_WEEKS = 4
SIMILAR_WEEKS_PRIOR = 50.0  # weeks that the overall rate counts for in the rate of similar weeks


def _rates_of_similar_weeks(counts, weeks: str, bad: str) -> Column:
    """The share of weeks followed by one below 2, by the week's score and the recent weeks below 2."""
    total = sum(r[weeks] for r in counts)
    overall = (sum(r[bad] or 0 for r in counts) + 1) / (total + 2)
    rate = F.lit(overall)
    for r in counts:
        similar = F.col("score").eqNullSafe(F.lit(r["score"])) & (F.col("recent_bad") == r["recent_bad"])
        share = ((r[bad] or 0) + SIMILAR_WEEKS_PRIOR * overall) / (r[weeks] + SIMILAR_WEEKS_PRIOR)
        rate = F.when(similar, F.lit(share)).otherwise(rate)
    return rate


def noncompliance_forecast(mart: DataFrame, strengths=FORECAST_STRENGTHS) -> DataFrame:
    """Chance that each employee's next week scores 0 or 1, from the latest weeks and the whole history.

    Weeks are similar when they have the same score and as many of the last
    four weeks scored below 2. The share of similar weeks, over all employees,
    that were followed by a week below 2 is combined with the employee's own
    share: p = (bad weeks + m * rate) / (weeks + m). The strength m is the one
    that best predicts every employee's latest week from the weeks before it;
    the rates it is tuned with leave the latest weeks out. Only the counts of
    similar weeks, at most 20 rows, and the strengths' scores reach the driver.
    """
    # Undated rows are left out after the window: a filter on the week below it
    # would be pushed into the cell extraction under the mart.
    dated = F.col("week_date").isNotNull()
    rows = mart.filter(F.col("employee_id").isNotNull()).select(
        "employee_id",
        "week_date",
        F.when(dated, F.col("is_compliant")).alias("score"),
        F.when(dated, flag(F.col("is_compliant") < 2)).alias("bad"),
        F.when(dated, flag(F.col("is_compliant") == 0)).alias("zero"),
    )
    order = Window.partitionBy("employee_id").orderBy("week_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = rows.select(
        "employee_id",
        "week_date",
        "score",
        F.sum("bad").over(order.rowsBetween(1 - RECENT_WEEKS, Window.currentRow)).alias("recent_bad"),
        F.count("bad").over(so_far).alias("weeks"),
        F.sum("bad").over(so_far).alias("bad_weeks"),
        F.sum("zero").over(so_far).alias("zero_weeks"),
        F.lead("bad").over(order).alias("next_bad"),
        F.lead("bad", 2).over(order).isNull().alias("next_is_latest"),
    ).filter(dated)
    states = scratch_table(states, "forecast_states")

    earlier = ~F.col("next_is_latest")
    counts = (
        states.filter(F.col("next_bad").isNotNull())
        .groupBy("score", "recent_bad")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("next_bad").alias("bad"),
            F.count_if(earlier).alias("n_earlier"),
            F.sum(F.when(earlier, F.col("next_bad"))).alias("bad_earlier"),
        )
        .orderBy("score", "recent_bad")
        .collect()
    )

    def chance(rate: Column, m: float | None) -> Column:
        return rate if m is None else (F.col("bad_weeks") + m * rate) / (F.col("weeks") + F.lit(m))

    latest = states.filter(F.col("next_is_latest") & F.col("next_bad").isNotNull())
    latest = latest.withColumn("rate", _rates_of_similar_weeks(counts, "n_earlier", "bad_earlier"))
    errors = latest.agg(*[F.avg(F.pow(chance(F.col("rate"), m) - F.col("next_bad"), 2)) for m in strengths]).first()
    strength = strengths[-1] if errors[0] is None else strengths[min(range(len(strengths)), key=lambda i: errors[i])]

    p = F.col("p_noncompliant")
    return (
        states.filter(F.col("next_bad").isNull())
        .withColumn("rate", _rates_of_similar_weeks(counts, "n", "bad"))
        .withColumn("p_noncompliant", chance(F.col("rate"), strength).cast("double"))
        .select(
            "employee_id",
            F.col("week_date").alias("last_week"),
            F.date_add("week_date", 7).alias("next_week"),
            F.col("weeks").alias("weeks_observed"),
            F.col("score").alias("last_score"),
            (F.col("bad_weeks") / F.col("weeks")).cast("double").alias("history_rate"),
            "p_noncompliant",
            (F.col("zero_weeks") / F.col("weeks")).cast("double").alias("zero_share"),
            (p >= 0.5).alias("predicted_noncompliant"),
            F.lit(strength).cast("double").alias("prior_strength"),
        )
    )


# --- dimension and lookup findings --------------------------------------------------------------


def dim_employee_conflicts(dim: DataFrame) -> DataFrame:
    """Employee ids with more than one dimension row, and how their versions differ."""
    return (
        dim.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("manager_name").alias("managers"),
            F.count_distinct("cost_center").alias("cost_centers"),
            F.count_distinct("employee_name").alias("names"),
        )
        .filter(F.col("versions") > 1)
    )


def orphan_codes(fact: DataFrame, projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Project and task codes in the fact table that no lookup row carries, with their hours.

    Both kinds are marked in one pass over the fact table, and only rows with an orphan go on.
    """

    def mark(rows: DataFrame, lookup: DataFrame, code: str) -> DataFrame:
        known = lookup.select(code).distinct().withColumn(f"{code}_known", F.lit(True))
        return rows.join(bounded_broadcast(known), on=code, how="left")

    def orphan(kind: str, code: str) -> Column:
        unknown = F.col(code).isNotNull() & F.col(f"{code}_known").isNull()
        return F.when(unknown, F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code")))

    rows = fact.select("project_code", "task_code", "hours", "employee_id")
    marked = mark(mark(rows, projects, "project_code"), tasks, "task_code")
    found = F.array_compact(F.array(orphan("project", "project_code"), orphan("task", "task_code")))
    return (
        marked.select("hours", "employee_id", F.inline(found))
        .groupBy("kind", "code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("hours").alias("hours"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )


def repeated_lookup_codes(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Lookup codes listed more than once, with their row count and distinct values."""

    def repeats(kind: str, df: DataFrame, code: str, value: str) -> DataFrame:
        return (
            df.filter(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(value).alias("values"))
            .filter(F.col("rows") > 1)
            .select(F.lit(kind).alias("lookup"), "code", "rows", "values")
        )

    return repeats("project", projects, "project_code", "project_name").unionByName(
        repeats("task", tasks, "task_code", "cpx_opx")
    )


def lookup_conflicts(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Names shared by several project codes, and codes whose rows disagree on name or class."""
    shared = (
        projects.filter(F.col("project_name").isNotNull())
        .groupBy(F.col("project_name").alias("subject"))
        .agg(F.count_distinct("project_code").alias("count"))
        .filter(F.col("count") >= 2)
        .select(F.lit("name_shared").alias("kind"), "subject", "count")
    )

    def disagreements(kind: str, df: DataFrame, code: str, value: str) -> DataFrame:
        return (
            df.groupBy(F.col(code).alias("subject"))
            .agg(F.count_distinct(value).alias("count"))
            .filter(F.col("count") >= 2)
            .select(F.lit(kind).alias("kind"), "subject", "count")
        )

    return shared.unionByName(disagreements("project_values", projects, "project_code", "project_name")).unionByName(
        disagreements("task_values", tasks, "task_code", "cpx_opx")
    )


def weekly_compliance_trend_by_unit(marts: DataFrame) -> DataFrame:
    """Weekly share of fully compliant employee-weeks per business unit, from every unit's own mart."""
    counted = marts.groupBy("unit", "week_date").agg(
        F.count(F.lit(1)).alias("employee_weeks"), F.count_if(F.col("is_compliant") == 2).alias("compliant")
    )
    return counted.withColumn("rate", F.col("compliant").cast("double") / F.col("employee_weeks"))


def settled_open_weeks(mart: DataFrame, latest_pull: DataFrame, latest: DataFrame) -> DataFrame:
    """Employee-weeks with open hours in the mart that the newest pull shows as settled, so nobody need be chased."""
    week = ("employee_id", "week_date")
    now = latest_pull.where(F.col("has_non_submitted") == 0).select(
        F.col("employee_id").alias("_id"), F.col("week_date").alias("_week"), F.col("is_compliant").alias("latest_score")
    )
    still_open = mart.where(F.col("has_non_submitted") == 1).select(*week, "not_submitted_hours", "created_not_submitted_hours")
    settled = still_open.join(now, F.col("employee_id").eqNullSafe(F.col("_id")) & F.col("week_date").eqNullSafe(F.col("_week")))
    named = settled.join(latest.select("employee_id", "manager_name"), "employee_id", "left")
    return named.select(*week, "manager_name", "not_submitted_hours", "created_not_submitted_hours", "latest_score")


def normal_form(value) -> Column:
    """A key without outer spaces and with A to Z in lower case; all else unchanged."""
    return F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)


def lookalike_keys(entries: DataFrame, projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Employee ids, project codes and task codes that differ only by case or outer spaces from another one.

    All three kinds are counted in one pass over the entries and meet the lookups' codes in one index of keys,
    grouped by their normal form.
    """
    key = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
    kinds = F.array(key("employee", "employee_id"), key("project", "project_code"), key("task", "task_code"))
    booked = entries.select("hours", F.inline(kinds)).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("entries"), F.sum("hours").alias("hours"))
    in_use = booked.withColumn("listed", F.lit(False))
    listed = lambda kind, df, column: df.select(
        F.lit(kind).alias("kind"), F.col(column).alias("value"), F.lit(0).cast("bigint").alias("entries"), F.lit(None).cast("decimal(28,2)").alias("hours"), F.lit(True).alias("listed")
    )
    every = in_use.unionByName(listed("project", projects, "project_code")).unionByName(listed("task", tasks, "task_code"))
    keys = every.where(F.col("value").isNotNull()).groupBy("kind", "value").agg(
        F.sum("entries").alias("entries"), F.sum("hours").cast("decimal(28,2)").alias("hours"), F.bool_or("listed").alias("listed")
    )
    alike = Window.partitionBy("kind", "normal_form")  # the few ways in which one key is written
    found = keys.withColumn("normal_form", normal_form(F.col("value"))).withColumn("spellings", F.count(F.lit(1)).over(alike))
    in_lookup = F.when(F.col("kind") != "employee", F.col("listed")).alias("in_lookup")
    return found.where("spellings > 1").select("kind", "value", "normal_form", in_lookup, "entries", "hours")
