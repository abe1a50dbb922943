"""Cohort retention and campaign-day anomalies.

Both reduce the data before any window: cohort retention works on one row
per (user, week) of activity, so even a user with a third of all sessions
contributes at most one row per week; anomalies work on campaign-day rows,
whose count per campaign is bounded by the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import flag, ratio_nonzero, week_start
from adyield.operators.cleaning import UNKNOWN

#: Trailing window (spend days of the campaign) and threshold of the anomaly score.
ANOMALY_TRAILING_DAYS = 14
ANOMALY_Z = 3.0


def cohort_retention(clean_sessions: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per first-visit week and week offset: cohort size, active users, buyers, revenue, rates.

    A user's cohort is the Monday-start week of their first session; anonymous
    sessions (``'Unknown'``) are not a person and are left out.  ``active_users``
    counts cohort members with a session in the offset week, ``buyers`` those
    with an order placed in it (orders of known buyers only), ``revenue`` their
    gross order value that week.
    """
    known = clean_sessions.where(F.col("user_id") != UNKNOWN)
    weeks = known.select("user_id", week_start(F.to_date("session_ts")).alias("week")).distinct()
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = weeks.join(cohort, "user_id") \
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")) \
        .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    buys = clean_orders.where(F.col("user_id") != UNKNOWN) \
        .groupBy("user_id", week_start(F.to_date("order_ts")).alias("week")) \
        .agg(F.sum("gross_amount").alias("revenue")) \
        .join(cohort, "user_id") \
        .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")) \
        .groupBy("cohort_week", "week_offset").agg(
            F.count(F.lit(1)).alias("buyers"), F.sum("revenue").alias("revenue"))
    grid = active.join(buys, ["cohort_week", "week_offset"], "full") \
        .join(sizes, "cohort_week")
    return grid.select(
        "cohort_week", "week_offset", "cohort_users",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        ratio_nonzero(F.coalesce("active_users", F.lit(0)), "cohort_users").alias("retention_rate"),
        ratio_nonzero(F.coalesce("buyers", F.lit(0)), "cohort_users").alias("buyer_rate"))


def campaign_daily_anomalies(fcd: DataFrame, trailing: int = ANOMALY_TRAILING_DAYS,
                             z_limit: float = ANOMALY_Z) -> DataFrame:
    """Every campaign-day with its attributed revenue against the campaign's trailing mean.

    ``trailing_mean`` and ``trailing_std`` (sample) cover up to ``trailing``
    preceding spend days of the same campaign; ``z_score`` is null while
    fewer than two precede or the deviation is 0; ``anomaly`` is 1 when
    ``|z_score| > z_limit``.
    """
    per_day = fcd.groupBy("campaign_id", "date").agg(
        F.min("channel").alias("channel"), F.sum("spend").alias("spend"),
        F.sum("attributed_revenue").alias("attributed_revenue"))
    w = Window.partitionBy("campaign_id").orderBy("date").rowsBetween(-trailing, -1)
    out = per_day.withColumn("trailing_mean", F.avg("attributed_revenue").over(w)) \
        .withColumn("trailing_std", F.stddev_samp("attributed_revenue").over(w)) \
        .withColumn("z_score", F.when(F.col("trailing_std") > 0,
                                      (F.col("attributed_revenue") - F.col("trailing_mean"))
                                      / F.col("trailing_std")))
    return out.withColumn("anomaly", flag(F.abs("z_score") > z_limit)).select(
        "date", "campaign_id", "channel", "spend", "attributed_revenue", "trailing_mean",
        "trailing_std", "z_score", "anomaly")
