"""Planning a pause of one channel in one region, and knowing when a day's figures are final."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a pause, and of the blocks of history it is compared with.
BLOCK_DAYS = 28


def tier_days(facts: DataFrame, channel: str = "paid_social") -> DataFrame:
    """Revenue per city tier and day, and the part that came through ``channel``."""
    return facts.groupBy("city_tier", "session_date").agg(
        F.sum("gross_amount").alias("revenue"),
        F.sum(F.when(F.col("channel") == channel, F.col("gross_amount")).otherwise(0.0)).alias("channel_revenue"))


def holdout_test_plan(daily: DataFrame) -> DataFrame:
    """Per city tier: how much its revenue wavers against the other tiers, and how much a pause would take away.

    ``daily`` is the result of :func:`tier_days`, best written first, since it is read
    several times.  Whole blocks of 28 days are compared with the block before.
    """
    span = daily.agg(F.min("session_date").alias("first"), F.max("session_date").alias("last")) \
        .select("first", F.floor((F.datediff("last", "first") + 1) / BLOCK_DAYS).cast("int").alias("blocks"))
    tiers = daily.where(F.col("city_tier").isNotNull())
    grid = tiers.select("city_tier").distinct().crossJoin(F.broadcast(span)) \
        .select("city_tier", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)).alias("block"))
    sums = tiers.crossJoin(F.broadcast(span)) \
        .withColumn("block", F.floor(F.datediff("session_date", "first") / BLOCK_DAYS).cast("int")).where("block < blocks") \
        .groupBy("city_tier", "block").agg(F.sum("revenue").alias("revenue"), F.sum("channel_revenue").alias("channel_revenue"))
    filled = grid.join(sums, ["city_tier", "block"], "left").fillna(0.0, ["revenue", "channel_revenue"])
    others = F.sum("revenue").over(Window.partitionBy("block")) - F.col("revenue")
    order = Window.partitionBy("city_tier").orderBy("block")
    compared = filled.withColumn("others", others) \
        .withColumn("revenue_before", F.lag("revenue").over(order)).withColumn("others_before", F.lag("others").over(order))
    usable = (F.col("revenue_before") != 0) & (F.col("others") != 0) & (F.col("others_before") != 0)
    change = 100.0 * (F.col("revenue") / F.col("revenue_before") / (F.col("others") / F.col("others_before")) - 1.0)
    return compared.withColumn("change", F.when(usable, change)).groupBy("city_tier").agg(
        F.count("change").alias("blocks_compared"), F.stddev_samp("change").alias("noise_pct"),
        F.when(F.sum("revenue") != 0, 100.0 * F.sum("channel_revenue") / F.sum("revenue")).alias("paid_social_pct")) \
        .withColumn("signal_to_noise", F.when(F.col("noise_pct") != 0, F.col("paid_social_pct") / F.col("noise_pct")))


def holdout_readout(daily: DataFrame, tier: str, first_day) -> DataFrame:
    """One row on a pause of 28 days from ``first_day`` in ``tier``: the revenue it cost, and what was to be expected.

    ``daily`` is the result of :func:`tier_days`.  The other tiers say what the
    tier would have earned: its revenue per rupee of theirs is taken from the
    whole blocks of 28 days before the pause.  ``attributed_revenue`` is the loss that
    last-touch attribution predicts in the same way, ``incremental_pct`` the part of it that was really lost.
    """
    own, start = F.col("city_tier") == tier, F.lit(first_day).cast("date")
    earliest = daily.agg(F.min("session_date").alias("earliest"))
    blocks = daily.where(F.col("city_tier").isNotNull()).withColumn("block", F.floor(F.datediff("session_date", start) / BLOCK_DAYS).cast("int")) \
        .where("block <= 0").groupBy("block").agg(
            F.sum(F.when(own, F.col("revenue")).otherwise(0.0)).alias("t"), F.sum(F.when(own, F.col("channel_revenue")).otherwise(0.0)).alias("p"),
            F.sum(F.when(own, 0.0).otherwise(F.col("revenue"))).alias("o"))
    before = (F.col("block") < 0) & (F.col("o") != 0) & (F.date_add(start, F.col("block") * BLOCK_DAYS) >= F.col("earliest"))
    ratio, part = (F.when(before, F.col(c) / F.col("o")) for c in ("t", "p"))
    sums = blocks.crossJoin(F.broadcast(earliest)).agg(
        F.count(ratio).alias("m"), F.avg(ratio).alias("ratio"), F.stddev_samp(ratio).alias("spread"), F.avg(part).alias("part"),
        *[F.coalesce(F.sum(F.when(F.col("block") == 0, F.col(c))), F.lit(0.0)).alias(c) for c in ("t", "o")])
    lost, attributed = F.col("o") * F.col("ratio") - F.col("t"), F.col("o") * F.col("part")
    return sums.select(
        F.lit(tier).alias("city_tier"), (F.col("o") * F.col("ratio")).alias("expected_revenue"), F.col("t").alias("actual_revenue"), lost.alias("lost_revenue"),
        F.when(F.col("m") >= 2, F.abs("o") * F.col("spread") * F.sqrt(1 + 1 / F.col("m"))).alias("lost_error"), attributed.alias("attributed_revenue"),
        F.when(attributed != 0, 100.0 * lost / attributed).alias("incremental_pct"))


def report_completeness(clean_sessions: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Percentage of sessions, orders and revenue known after each number of days since the session.

    ``first_orders`` holds the earliest copy of each order with ``ingested_at``.
    An order is known once both it and its session have arrived; orders without
    a session count nowhere.
    """
    sessions = clean_sessions.select("session_id", F.to_date("session_ts").alias("day"), F.col("ingested_at").alias("known"))
    orders = sessions.join(first_orders.select("session_id", "gross_amount", "ingested_at"), "session_id") \
        .withColumn("known", F.greatest("known", "ingested_at"))
    waited = F.greatest(F.datediff(F.to_date("known"), "day"), F.lit(0)).alias("days_waited")
    arrived = sessions.select(waited, F.lit(1).alias("sessions"), F.lit(0).alias("orders"), F.lit(0.0).alias("revenue")) \
        .unionByName(orders.select(waited, F.lit(0).alias("sessions"), F.lit(1).alias("orders"), F.col("gross_amount").alias("revenue")))
    measures = ("sessions", "orders", "revenue")
    by_delay = arrived.groupBy("days_waited").agg(*[F.sum(c).alias(c) for c in measures])
    days = by_delay.agg(F.max("days_waited").alias("longest")) \
        .select(F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("days_waited"))
    # One row per day of delay from here on.
    so_far = Window.orderBy("days_waited").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("days_waited").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = days.join(by_delay, "days_waited", "left").select("days_waited", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in measures])
    return summed.select("days_waited", *[F.when(F.last(c).over(whole) != 0, 100.0 * (F.col(c) / F.last(c).over(whole))).alias(f"{c}_pct")
                                          for c in measures])
