"""Weekly watches: why revenue moved, and whether a channel's visitors are getting tired of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import flag, week_start

#: Drops below this many standard deviations a week don't add to a channel's score.
ALLOWANCE = 0.5
#: Score above which a drop is flagged as lasting.
LIMIT = 5.0


def _effects(before: tuple[Column, ...], after: tuple[Column, ...]) -> list[Column]:
    """What each of three factors adds to their product, averaged over the six orders in which they can change."""
    out = []
    for k in range(3):
        i, j = (x for x in range(3) if x != k)
        beside = (before[i] * before[j] + after[i] * after[j]) / 3 + (before[i] * after[j] + after[i] * before[j]) / 6
        out.append((after[k] - before[k]) * beside)
    return out


def revenue_change_explained(fcd: DataFrame, prior_weeks: int = 4) -> DataFrame:
    """Per week and channel: the change in revenue on the mean of the weeks before, split over its causes.

    Revenue is visits times conversion times order value.  The three effects
    add up to ``revenue_change``, also where a week has no visits or orders: a
    rate without a value then takes that of the other period.  Every channel has a row in
    every week but the first.
    """
    sums = {"visits": "attributed_sessions", "orders": "attributed_orders", "revenue": "attributed_revenue"}
    weekly = fcd.groupBy("channel", week_start("date").alias("week_start")).agg(*[F.sum(c).cast("double").alias(n) for n, c in sums.items()])
    # Both sides are bounded by the number of channels and of weeks.
    grid = weekly.select(F.col("channel").alias("c")).distinct().crossJoin(weekly.select(F.col("week_start").alias("w")).distinct())
    same = F.col("c").eqNullSafe(F.col("channel")) & (F.col("w") == F.col("week_start"))
    full = grid.join(weekly, same, "left").select(F.col("c").alias("channel"), F.col("w").alias("week_start"), *[F.coalesce(n, F.lit(0.0)).alias(n) for n in sums])
    ordered = Window.partitionBy("channel").orderBy("week_start")
    full = full.withColumns({f"old_{n}": F.avg(n).over(ordered.rowsBetween(-prior_weeks, -1)) for n in sums}).where(F.col("old_visits").isNotNull())

    def rates(of: str, by: str) -> tuple[Column, Column]:
        old, new = (F.when(F.col(p + by) != 0, F.col(p + of) / F.col(p + by)) for p in ("old_", ""))
        return F.coalesce(old, new, F.lit(0.0)), F.coalesce(new, old, F.lit(0.0))

    (old_conversion, conversion), (old_value, value) = rates("orders", "visits"), rates("revenue", "orders")
    effects = _effects((F.col("old_visits"), old_conversion, old_value), (F.col("visits"), conversion, value))
    return full.select("week_start", "channel", (F.col("revenue") - F.col("old_revenue")).alias("revenue_change"),
                       *[e.alias(n) for e, n in zip(effects, ("visits_effect", "conversion_effect", "order_value_effect"), strict=True)])


def channel_fatigue_watch(sessions_with_orders: DataFrame, allowance: float = ALLOWANCE, limit: float = LIMIT) -> DataFrame:
    """Per channel and week: conversion against all earlier weeks, and a score that grows while it stays low.

    Each week's rate is compared with that of all weeks before by a test of two
    proportions.  The score adds up by how many standard deviations a week is
    lower, less ``allowance``, and never falls below 0: chance swings cancel
    out, a lasting drop crosses ``limit``.  Input is the session facts; sessions
    without a channel are left out.
    """
    visits = sessions_with_orders.where(F.col("channel").isNotNull()) \
        .groupBy("session_id", "channel", week_start("session_date").alias("week_start")).agg(F.max("purchase_flag").alias("bought"))
    weekly = visits.groupBy("channel", "week_start").agg(F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("long").alias("buying_sessions"))
    order = Window.partitionBy("channel").orderBy("week_start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weekly = weekly.withColumns({f"all_{c}": F.sum(c).over(so_far) for c in ("sessions", "buying_sessions")})
    n, bought, every = F.col("sessions"), F.col("buying_sessions"), F.col("all_sessions")
    earlier, rate, p = every - n, bought / n, F.col("all_buying_sessions") / every
    earlier_rate = F.when(earlier > 0, (F.col("all_buying_sessions") - bought) / earlier)
    error = F.sqrt(p * (1 - p) * (1 / n + F.when(earlier > 0, 1 / earlier)))
    scored = weekly.withColumns({"conversion_rate": rate, "earlier_rate": earlier_rate,
                                 "step": F.coalesce(F.when(error > 0, (earlier_rate - rate) / error), F.lit(0.0)) - allowance})
    # A sum that restarts at 0 is the plain sum less its lowest value so far.
    scored = scored.withColumn("sum", F.sum("step").over(so_far))
    score = F.col("sum") - F.least(F.min("sum").over(so_far), F.lit(0.0))
    return scored.withColumn("drop_score", score).select(
        "channel", "week_start", "sessions", "buying_sessions", "conversion_rate", "earlier_rate", "drop_score",
        flag(F.col("drop_score") > limit).alias("fatigue_flag"))
