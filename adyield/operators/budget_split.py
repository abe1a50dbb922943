"""The split of next month's budget over campaigns that earns the most margin.

Limits exist per campaign, per channel and for the whole budget, each nested in
the next.  For such limits, pouring money into the best campaigns first is
optimal: first what each channel must get, then the rest.  Every pouring is
a running sum over the campaign table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import ratio_nonzero
from adyield.operators.budget import MARGIN_REALISATION, MAX_SPEND_FACTOR, MIN_SPEND_FACTOR, MONTHS

#: Part of the budget by which a limit may be missed, for rounding.
TOLERANCE = 1e-9


def poured(amount: Column, room: Column, order) -> Column:
    """What each row gets of ``amount`` when rows are filled up to ``room`` one after the other."""
    earlier = F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return F.least(room, F.greatest(amount - earlier, F.lit(0.0)))


def optimal_split(fcd: DataFrame, plan: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per campaign: current spend, margin per rupee, best spend and the margin it is projected to earn.

    The best spend is 0.5 to 3 times the current one, adds up to the monthly
    budget, and keeps each channel within its least and greatest share in
    ``plan``; of equally good splits, lower campaign ids get more.  It is null
    everywhere if no split meets all limits.
    """
    campaigns = fcd.groupBy("campaign_id").agg(
        F.min_by("channel", F.struct("date", "channel")).alias("channel"),
        F.sum("spend").alias("spend"), F.sum("attributed_margin").alias("margin"))
    limits = plan.select(F.col("channel"), F.coalesce("min_share_pct", F.lit(0.0)).alias("least_pct"), F.col("max_share_pct").alias("most_pct"),
                         F.lit(1).alias("planned"))
    # A planned channel without campaigns stays as a row of its own, so that a least share it can't use is noticed.
    rows = campaigns.join(limits, "channel", "full")
    every, channel = Window.partitionBy(), Window.partitionBy("channel")
    best = [F.desc("margin_roas"), F.asc("campaign_id")]
    x = rows.select("campaign_id", "channel", (F.coalesce("spend", F.lit(0.0)) / months).alias("current_spend"),
                    F.coalesce(ratio_nonzero("margin", "spend"), F.lit(0.0)).alias("margin_roas"), "least_pct", "most_pct") \
        .withColumn("budget", F.sum("current_spend").over(every)) \
        .withColumn("least", F.coalesce(F.col("least_pct") / 100.0 * F.col("budget"), F.lit(0.0))) \
        .withColumn("most", F.coalesce(F.col("most_pct") / 100.0 * F.col("budget"), F.lit(float("inf")))) \
        .withColumn("low", MIN_SPEND_FACTOR * F.col("current_spend")) \
        .withColumn("span", (MAX_SPEND_FACTOR - MIN_SPEND_FACTOR) * F.col("current_spend"))
    x = x.withColumn("due", poured(F.col("least") - F.sum("low").over(channel), F.col("span"), channel.orderBy(*best))) \
        .withColumn("base", F.col("low") + F.col("due")).withColumn("left", F.col("span") - F.col("due"))
    x = x.withColumn("in_channel", F.sum("base").over(channel)) \
        .withColumn("room", poured(F.col("most") - F.col("in_channel"), F.col("left"), channel.orderBy(*best)))
    x = x.withColumn("extra", poured(F.col("budget") - F.sum("base").over(every), F.col("room"), every.orderBy(*best)))
    slack = TOLERANCE * F.col("budget")
    met = (F.col("in_channel") >= F.col("least") - slack) & (F.col("in_channel") <= F.col("most") + slack) \
        & (F.abs(F.sum(F.col("base") + F.col("extra")).over(every) - F.col("budget")) <= slack)
    return x.withColumn("met", F.min(met).over(every)) \
        .withColumn("optimal_spend", F.when(F.col("met"), F.col("base") + F.col("extra"))) \
        .where(F.col("campaign_id").isNotNull()) \
        .select("campaign_id", "channel", "current_spend", "margin_roas", "optimal_spend",
                (F.col("optimal_spend") * F.col("margin_roas") * MARGIN_REALISATION).alias("projected_margin"))


def split_per_channel(split: DataFrame) -> DataFrame:
    """Current and best spend per channel, and whether any split meets all limits."""
    return split.groupBy("channel").agg(F.sum("current_spend").alias("current_spend"), F.sum("optimal_spend").alias("optimal_spend"),
                                        (F.count("optimal_spend") > 0).alias("limits_met"))
