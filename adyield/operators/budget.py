"""Next month's budget: baseline, proposed split, scenarios, constraint flags, sensitivity.

Every historical figure is aggregated from the campaign-day fact table in the
same plan; the caller supplies only the plan table (channel, proposed share,
ROAS haircut and optional share limits).  A plan has one row per channel, so
all joins here broadcast tables bounded by the channel vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import flag, ratio_nonzero

MONTHS = 7
#: Spend bounds relative to current spend, and the margin realisation factor.
MIN_SPEND_FACTOR = 0.5
MAX_SPEND_FACTOR = 3.0
MARGIN_REALISATION = 0.75
#: Scenario names and revenue/margin multipliers, in report order.
SCENARIOS = (("baseline", 1.0), ("base", 1.0), ("best", 1.2), ("worst", 0.8))


def monthly_baseline(fcd: DataFrame, months: int = MONTHS) -> DataFrame:
    """Total spend, revenue and margin, and each divided by ``months``."""
    t = fcd.agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_spend"),
                F.coalesce(F.sum("attributed_revenue"), F.lit(0.0)).alias("total_revenue"),
                F.coalesce(F.sum("attributed_margin"), F.lit(0.0)).alias("total_margin"))
    return t.select("total_spend", "total_revenue", "total_margin",
                    (F.col("total_spend") / months).alias("monthly_spend"),
                    (F.col("total_revenue") / months).alias("monthly_revenue"),
                    (F.col("total_margin") / months).alias("monthly_margin"))


def monthly_baseline_from_channels(profitability: DataFrame, months: int = MONTHS) -> DataFrame:
    """:func:`monthly_baseline` computed from per-channel totals (the same sums, one level up).

    Used when the channel table is already in the plan, so the campaign-day
    facts are read once.
    """
    t = profitability.agg(F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"),
                          F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
                          F.coalesce(F.sum("total_margin"), F.lit(0.0)).alias("total_margin"))
    return t.select("total_spend", "total_revenue", "total_margin",
                    (F.col("total_spend") / months).alias("monthly_spend"),
                    (F.col("total_revenue") / months).alias("monthly_revenue"),
                    (F.col("total_margin") / months).alias("monthly_margin"))


REALLOCATION_COLUMNS = ("channel", "current_share_pct", "proposed_share_pct", "current_spend",
                        "proposed_spend", "min_spend", "max_spend", "roas", "margin_roas",
                        "assumed_roas", "proj_revenue")


def budget_reallocation(plan: DataFrame, profitability: DataFrame,
                        baseline: DataFrame) -> DataFrame:
    """Per plan channel: current and proposed spend, bounds, haircut ROAS and projected revenue."""
    hist = profitability.select("channel", F.col("spend_share_pct").alias("_share"),
                                "roas", "margin_roas")
    budget = baseline.select(F.col("monthly_spend").alias("_budget"))
    rows = plan.join(F.broadcast(hist), "channel", "left").crossJoin(F.broadcast(budget))
    current = F.coalesce("_share", F.lit(0.0))
    out = rows.select(
        "channel", current.alias("current_share_pct"), "proposed_share_pct",
        (current / 100.0 * F.col("_budget")).alias("current_spend"),
        (F.col("proposed_share_pct") / 100.0 * F.col("_budget")).alias("proposed_spend"),
        "roas", "margin_roas",
        (F.col("roas") * (1.0 - F.col("roas_haircut"))).alias("assumed_roas"))
    return out.select(
        "channel", "current_share_pct", "proposed_share_pct", "current_spend", "proposed_spend",
        (MIN_SPEND_FACTOR * F.col("current_spend")).alias("min_spend"),
        (MAX_SPEND_FACTOR * F.col("current_spend")).alias("max_spend"),
        "roas", "margin_roas", "assumed_roas",
        (F.col("proposed_spend") * F.col("assumed_roas")).alias("proj_revenue"))


def budget_scenarios(reallocation: DataFrame, baseline: DataFrame) -> DataFrame:
    """Baseline, base, best and worst monthly revenue and margin with % change on baseline."""
    spark = reallocation.sparkSession
    proj = reallocation.agg(
        F.coalesce(F.sum("proj_revenue"), F.lit(0.0)).alias("_rev"),
        F.coalesce(F.sum(F.col("proposed_spend") * F.col("margin_roas") * MARGIN_REALISATION),
                   F.lit(0.0)).alias("_mar"))
    factors = spark.createDataFrame([(n, f, i) for i, (n, f) in enumerate(SCENARIOS)],
                                    "scenario string, factor double, _ord int")
    base = baseline.select("monthly_revenue", "monthly_margin")
    rows = factors.crossJoin(proj).crossJoin(base)
    is_base = F.col("scenario") == "baseline"
    revenue = F.when(is_base, F.col("monthly_revenue")).otherwise(F.col("factor") * F.col("_rev"))
    margin = F.when(is_base, F.col("monthly_margin")).otherwise(F.col("factor") * F.col("_mar"))
    out = rows.select("scenario", "factor", "_ord", "monthly_revenue", "monthly_margin",
                      revenue.alias("revenue"), margin.alias("margin"))
    return out.orderBy("_ord").select(
        "scenario", "factor", "revenue",
        F.when(~is_base, ratio_nonzero(100.0 * (F.col("revenue") - F.col("monthly_revenue")),
                                       "monthly_revenue")).alias("revenue_change_pct"),
        "margin",
        F.when(~is_base, ratio_nonzero(100.0 * (F.col("margin") - F.col("monthly_margin")),
                                       "monthly_margin")).alias("margin_change_pct"))


def budget_constraints(reallocation: DataFrame, plan: DataFrame) -> DataFrame:
    """Per plan channel: flags for spend-bound and share-limit breaches, and the plan's share total."""
    total = plan.agg(F.sum("proposed_share_pct").alias("plan_share_total"))
    limits = plan.select("channel", "min_share_pct", "max_share_pct")
    rows = reallocation.select("channel", "proposed_share_pct", "proposed_spend", "min_spend",
                               "max_spend") \
        .join(limits, "channel", "left").crossJoin(F.broadcast(total))
    below_spend = flag(F.col("proposed_spend") < F.col("min_spend"))
    above_spend = flag(F.col("proposed_spend") > F.col("max_spend"))
    below_share = flag(F.col("min_share_pct").isNotNull() &
                       (F.col("proposed_share_pct") < F.col("min_share_pct")))
    above_share = flag(F.col("max_share_pct").isNotNull() &
                       (F.col("proposed_share_pct") > F.col("max_share_pct")))
    out = rows.select("channel", "proposed_share_pct", "min_share_pct", "max_share_pct",
                      "proposed_spend", "min_spend", "max_spend",
                      below_spend.alias("below_min_spend"), above_spend.alias("above_max_spend"),
                      below_share.alias("below_min_share"), above_share.alias("above_max_share"),
                      "plan_share_total")
    any_breach = flag((F.col("below_min_spend") + F.col("above_max_spend") +
                       F.col("below_min_share") + F.col("above_max_share")) > 0)
    return out.withColumn("any_breach", any_breach).select(
        "channel", "proposed_share_pct", "min_share_pct", "max_share_pct", "proposed_spend",
        "min_spend", "max_spend", "below_min_spend", "above_max_spend", "below_min_share",
        "above_max_share", "any_breach", "plan_share_total")


def budget_sensitivity(reallocation: DataFrame, shock_pct: float = 10.0) -> DataFrame:
    """Revenue change when one channel's conversion rate or cost per click moves by +-shock_pct."""
    spark = reallocation.sparkSession
    total = reallocation.agg(F.coalesce(F.sum("proj_revenue"), F.lit(0.0)).alias("_total"))
    shocks = spark.createDataFrame(
        [(d, s) for d in ("cvr", "cpc") for s in (-float(shock_pct), float(shock_pct))],
        "driver string, shock_pct double")
    rows = reallocation.select("channel", "proj_revenue").crossJoin(shocks) \
        .crossJoin(F.broadcast(total))
    change = F.when(F.col("driver") == "cvr", F.col("proj_revenue") * F.col("shock_pct") / 100.0) \
        .otherwise(F.col("proj_revenue") * (1.0 / (1.0 + F.col("shock_pct") / 100.0) - 1.0))
    return rows.select("channel", "driver", "shock_pct", change.alias("revenue_change"),
                       (F.col("_total") + change).alias("total_revenue"))
