"""Attribution and the three fact tables.

Last-touch attribution credits an order to the session it was placed in
(an equi-join on ``session_id``).  The fact tables are:

* ``fact_sessions``: one row per session and matched order;
* ``fact_campaign_daily``: one row per clean spend row with the sessions,
  orders, revenue and margin attributed to its campaign and day;
* ``fact_channel_daily``: one row per day and channel with calendar
  controls and a promotion flag.

The session fact table is assembled in layers (:func:`attribute_orders`,
:func:`flag_first_visits`, :func:`attach_user_profile`) so that reports
needing only some of its columns skip the joins they do not need.  Every
layer keeps one row per (session, order): the user table has one row per
user_id, so the profile join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import day_of_week, flag, ratio_pos, zero_if_null

#: Revenue spike multiplier and trailing window (rows) of the derived promotion flag.
PROMO_MULTIPLIER = 1.5
PROMO_TRAILING_DAYS = 7

SESSION_COLUMNS = ("session_id", "user_id", "session_ts", "device", "channel", "campaign_id")
ORDER_MEASURES = ("gross_amount", "discount_amount", "net_amount", "true_margin")


def attribute_orders(clean_sessions: DataFrame, orders_with_margin: DataFrame) -> DataFrame:
    """Sessions left-joined to the orders placed in them.

    One row per session and matched order, else one row with null
    ``order_id``.  Unmatched measures become 0, ``purchase_flag`` marks a
    match and ``session_date`` is the calendar date of ``session_ts``.
    Orders whose session never arrived appear nowhere.
    """
    orders = orders_with_margin.where(F.col("session_id").isNotNull()) \
        .select("session_id", "order_id", *ORDER_MEASURES)
    joined = clean_sessions.select(*SESSION_COLUMNS).join(orders, "session_id", "left")
    return joined.select(
        *SESSION_COLUMNS, "order_id",
        *[zero_if_null(c).cast("double").alias(c) for c in ORDER_MEASURES],
        flag(F.col("order_id").isNotNull()).alias("purchase_flag"),
        F.to_date("session_ts").alias("session_date"))


def first_visits(clean_sessions: DataFrame) -> DataFrame:
    """Per user_id, the earliest session timestamp (a partial aggregate, skew-safe)."""
    return clean_sessions.groupBy("user_id").agg(F.min("session_ts").alias("session_ts")) \
        .withColumn("_first", F.lit(1))


def flag_first_visits(attributed: DataFrame, clean_sessions: DataFrame) -> DataFrame:
    """Add ``is_new_user``: 1 when the session starts at its user's earliest timestamp.

    Ties all count, and every ``'Unknown'`` session belongs to one user.  The
    flag is a join on ``(user_id, session_ts)`` against the per-user minimum,
    not a window partitioned by user: a user holding a large share of all
    sessions then spreads over many shuffle partitions instead of one.
    """
    return attributed.join(first_visits(clean_sessions), ["user_id", "session_ts"], "left") \
        .withColumn("is_new_user", flag(F.col("_first") == 1)).drop("_first")


def attach_user_profile(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add signup_date, city_tier, segment and preferred_device by user_id."""
    profile = users.select("user_id", "signup_date", "city_tier", "segment", "preferred_device")
    return df.join(profile, "user_id", "left")


FACT_SESSIONS_COLUMNS = (
    "session_id", "user_id", "session_ts", "device", "channel", "campaign_id", "order_id",
    "gross_amount", "discount_amount", "net_amount", "true_margin", "purchase_flag",
    "signup_date", "city_tier", "segment", "preferred_device", "is_new_user", "session_date",
    "discount_rate")


def fact_sessions(clean_sessions: DataFrame, orders_with_margin: DataFrame,
                  users: DataFrame) -> DataFrame:
    """The session fact table: attribution, first-visit flag, buyer profile, discount rate."""
    attributed = attribute_orders(clean_sessions, orders_with_margin)
    flagged = flag_first_visits(attributed, clean_sessions)
    profiled = attach_user_profile(flagged, users)
    return profiled.withColumn(
        "discount_rate",
        F.when(F.col("gross_amount") > 0, F.col("discount_amount") / F.col("gross_amount"))
         .otherwise(F.lit(0.0))).select(*FACT_SESSIONS_COLUMNS)


def campaign_sessions_daily(attributed: DataFrame) -> DataFrame:
    """Sessions with a campaign summed per (session_date, campaign_id), whatever their channel."""
    return attributed.where(F.col("campaign_id").isNotNull()) \
        .groupBy("session_date", "campaign_id").agg(
            F.count("*").alias("attributed_sessions"),
            F.sum("purchase_flag").cast("long").alias("attributed_orders"),
            F.sum("gross_amount").alias("attributed_revenue"),
            F.sum("true_margin").alias("attributed_margin"))


FCD_COLUMNS = ("date", "campaign_id", "channel", "spend", "impressions", "clicks", "promo_flag",
               "attributed_sessions", "attributed_orders", "attributed_revenue",
               "attributed_margin", "roas", "cpc", "ctr", "cvr", "cac_proxy")


def fact_campaign_daily(attributed: DataFrame, clean_spend: DataFrame) -> DataFrame:
    """One row per clean spend row with its campaign-day attribution and unit KPIs.

    ``attributed`` is :func:`attribute_orders` output (or the full session
    fact table).  The per-campaign-day totals are computed before the join,
    so the join runs on one row per campaign-day.  Campaign-days without a
    spend row are dropped; spend rows without sessions get zeros.
    """
    daily = campaign_sessions_daily(attributed) \
        .withColumnRenamed("session_date", "date")
    joined = clean_spend.join(daily, ["date", "campaign_id"], "left")
    filled = joined.select(
        "date", "campaign_id", "channel", "spend", "impressions", "clicks", "promo_flag",
        zero_if_null("attributed_sessions").cast("long").alias("attributed_sessions"),
        zero_if_null("attributed_orders").cast("long").alias("attributed_orders"),
        zero_if_null("attributed_revenue").cast("double").alias("attributed_revenue"),
        zero_if_null("attributed_margin").cast("double").alias("attributed_margin"))
    return filled.select(
        *FCD_COLUMNS[:11],
        ratio_pos("attributed_revenue", "spend").alias("roas"),
        ratio_pos("spend", "clicks").alias("cpc"),
        ratio_pos("clicks", "impressions").alias("ctr"),
        ratio_pos("attributed_orders", "attributed_sessions").alias("cvr"),
        ratio_pos("spend", "attributed_orders").alias("cac_proxy"))


def _spike_flags(daily: DataFrame, multiplier: float = PROMO_MULTIPLIER,
                 trailing: int = PROMO_TRAILING_DAYS) -> DataFrame:
    """Add the trailing mean of ``total_daily_rev`` over preceding dates and the spike flag."""
    w = Window.orderBy("date").rowsBetween(-trailing, -1)
    return daily.withColumn("rolling_7d_avg", F.avg("total_daily_rev").over(w)) \
        .withColumn("promo_flag",
                    flag(F.col("total_daily_rev") > multiplier * F.col("rolling_7d_avg")))


def promo_days(fcd: DataFrame, multiplier: float = PROMO_MULTIPLIER,
               trailing: int = PROMO_TRAILING_DAYS) -> DataFrame:
    """Per date: attributed revenue, mean of up to ``trailing`` preceding dates, spike flag.

    The rolling window runs over the day table (one row per date), whose size
    is bounded by the length of the history, never by the data volume.
    """
    daily = fcd.groupBy("date").agg(F.sum("attributed_revenue").alias("total_daily_rev"))
    return _spike_flags(daily, multiplier, trailing)


FCHD_COLUMNS = ("date", "channel", "total_spend", "total_impressions", "total_clicks",
                "attributed_orders", "attributed_revenue", "attributed_margin", "day_of_week",
                "week_index", "promo_flag", "roas")


def fact_channel_daily(fcd: DataFrame, promo: str = "derived") -> DataFrame:
    """One row per (date, channel) with sums, calendar controls, promotion flag and ROAS.

    ``promo="derived"`` flags dates whose attributed revenue exceeds 1.5x the
    trailing seven-date mean (see :func:`promo_days`); ``promo="source"``
    takes the ad platforms' own flag (maximum per date and channel).
    """
    per = fcd.groupBy("date", "channel").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("attributed_orders").cast("long").alias("attributed_orders"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
        F.sum("attributed_margin").alias("attributed_margin"),
        F.max("promo_flag").alias("source_promo"))
    # The first date and the daily revenue for the promotion flag come from the
    # per-(date, channel) sums themselves, so every branch shares one aggregate.
    first_day = per.agg(F.min("date").alias("_d0"))
    per_days = per.crossJoin(F.broadcast(first_day)) \
        .withColumn("day_of_week", day_of_week("date")) \
        .withColumn("week_index", F.floor(F.datediff("date", "_d0") / 7).cast("int"))
    if promo == "source":
        per_days = per_days.withColumn("promo_flag", F.col("source_promo").cast("int"))
    elif promo == "derived":
        flags = _spike_flags(per.groupBy("date").agg(
            F.sum("attributed_revenue").alias("total_daily_rev"))).select("date", "promo_flag")
        per_days = per_days.join(F.broadcast(flags), "date", "left")
    else:
        raise ValueError("promo must be 'derived' or 'source'")
    per = per_days
    return per.withColumn("roas", ratio_pos("attributed_revenue", "total_spend")) \
        .select(*FCHD_COLUMNS)
