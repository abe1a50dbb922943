"""Channel, campaign, weekly, segment and category reports.

Ratios are ratios of sums.  Shares over all result rows use an unpartitioned
window only after the data is reduced to one row per channel, campaign,
category, tier or segment, so the window sees a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import ratio_nonzero, round_half_even, week_start
from adyield.functions.quantiles import exact_percentiles

#: Campaigns above this spend percentile and below this ROAS count as wasteful.
WASTE_SPEND_QUANTILE = 0.75
WASTE_ROAS_LIMIT = 1.0


def _share(c: str) -> F.Column:
    total = F.sum(c).over(Window.partitionBy())
    return F.when(total != 0, 100.0 * F.col(c) / total)


# ---------------------------------------------------------------- channels

def channel_performance(fcd: DataFrame) -> DataFrame:
    """Per channel: spend, attributed revenue and orders, and ROAS."""
    return fcd.groupBy("channel").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("attributed_revenue").alias("total_revenue"),
        F.sum("attributed_orders").cast("long").alias("total_orders"),
    ).withColumn("roas", ratio_nonzero("total_revenue", "total_spend"))


def channel_profitability(fcd: DataFrame) -> DataFrame:
    """Per channel: spend, orders, revenue, margin, ROAS, margin ROAS, CAC proxy and shares."""
    per = fcd.groupBy("channel").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("attributed_orders").cast("long").alias("total_orders"),
        F.sum("attributed_revenue").alias("total_revenue"),
        F.sum("attributed_margin").alias("total_margin"))
    return per.select(
        "channel", "total_spend", "total_orders", "total_revenue", "total_margin",
        ratio_nonzero("total_revenue", "total_spend").alias("roas"),
        ratio_nonzero("total_margin", "total_spend").alias("margin_roas"),
        ratio_nonzero("total_spend", "total_orders").alias("cac_proxy"),
        _share("total_spend").alias("spend_share_pct"),
        _share("total_margin").alias("margin_share_pct"))


def true_cac(profitability: DataFrame, sessions_flagged: DataFrame) -> DataFrame:
    """Channel spend per distinct first-visit user brought by the session's channel.

    ``sessions_flagged`` carries ``is_new_user`` and ``channel`` (the session
    fact table or its attribution layer).  The distinct count is a two-level
    aggregate, so a dominant user id does not pile onto one task.
    """
    new_users = sessions_flagged.where((F.col("is_new_user") == 1) & F.col("channel").isNotNull()) \
        .groupBy("channel").agg(F.countDistinct("user_id").alias("new_users"))
    return profitability.select("channel", "total_spend") \
        .join(new_users, "channel", "left") \
        .select("channel", "total_spend", "new_users",
                ratio_nonzero("total_spend", "new_users").alias("true_cac"))


def channel_conversion(fact_sess: DataFrame) -> DataFrame:
    """Per non-null channel: distinct sessions, orders and conversion rate."""
    return fact_sess.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.sum("purchase_flag").cast("long").alias("orders"),
    ).withColumn("conversion_rate", ratio_nonzero("orders", "sessions"))


def device_channel(fact_sess: DataFrame) -> DataFrame:
    """Per (device, channel): sessions, orders, revenue and conversion rate."""
    return fact_sess.where(F.col("channel").isNotNull()).groupBy("device", "channel").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.sum("purchase_flag").cast("long").alias("orders"),
        F.sum("gross_amount").alias("revenue"),
    ).withColumn("conversion_rate", ratio_nonzero("orders", "sessions"))


def blended_vs_attributed(clean_orders: DataFrame, fcd: DataFrame) -> DataFrame:
    """All order revenue and attributed revenue per rupee of spend, and the gap.

    Total spend is read from the campaign-day facts, which hold exactly one
    row per clean spend row, so the facts are scanned once for both sums.
    """
    gross = clean_orders.agg(F.sum("gross_amount").alias("total_gross_revenue"))
    facts_sums = fcd.agg(F.sum("attributed_revenue").alias("total_attributed_revenue"),
                         F.sum("spend").alias("total_spend"))
    one = gross.crossJoin(facts_sums)
    return one.select(
        F.coalesce("total_gross_revenue", F.lit(0.0)).alias("total_gross_revenue"),
        F.coalesce("total_attributed_revenue", F.lit(0.0)).alias("total_attributed_revenue"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
    ).select("*",
             ratio_nonzero("total_gross_revenue", "total_spend").alias("blended_roas"),
             ratio_nonzero("total_attributed_revenue", "total_spend").alias("attributed_roas"),
             (F.col("total_gross_revenue") - F.col("total_attributed_revenue"))
             .alias("unattributed_gap"))


#: How a month is written in the folders of partitioned fact tables.
MONTH = "yyyy-MM"


def in_date_range(fcd: DataFrame, from_date=None, to_date=None, column: str = "date") -> DataFrame:
    """Rows whose date lies in ``[from_date, to_date]`` (either bound optional, both inclusive).

    A plain filter, so it reaches the Parquet scan of a written fact table; one
    that is partitioned by ``month`` is read only in the months of the range.
    """
    rows = fcd
    for bound, holds in ((from_date, Column.__ge__), (to_date, Column.__le__)):
        if bound is not None and "month" in fcd.columns:
            rows = rows.where(holds(F.col("month"), F.date_format(F.lit(bound).cast("date"), MONTH)))
    if from_date is not None:
        rows = rows.where(F.col(column) >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.where(F.col(column) <= F.lit(to_date).cast("date"))
    return rows


def executive_kpis(fcd: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """One-row summary of spend, sessions, orders, revenue and margin, optionally for a date range."""
    rows = in_date_range(fcd, from_date, to_date)
    sums = rows.agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum("attributed_sessions"), F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce(F.sum("attributed_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("attributed_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("attributed_margin"), F.lit(0.0)).alias("total_margin"))
    return sums.select(
        "*",
        ratio_nonzero("total_revenue", "total_spend").alias("roas"),
        ratio_nonzero("total_margin", "total_spend").alias("margin_roas"),
        ratio_nonzero("total_orders", "total_sessions").alias("cvr"),
        ratio_nonzero("total_spend", "total_orders").alias("cac_proxy"))


# --------------------------------------------------------------- campaigns

def _campaign_totals(fcd: DataFrame) -> DataFrame:
    return fcd.groupBy("campaign_id").agg(
        F.min_by("channel", F.struct("date", "channel")).alias("channel"),
        F.sum("spend").alias("total_spend"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("attributed_sessions").cast("long").alias("total_sessions"),
        F.sum("attributed_orders").cast("long").alias("total_orders"),
        F.sum("attributed_revenue").alias("total_revenue"))


def campaign_summary(fcd: DataFrame) -> DataFrame:
    """Per campaign: first channel by (date, channel), spend, revenue, orders and ROAS."""
    return _campaign_totals(fcd).select(
        "campaign_id", "channel", "total_spend", "total_revenue", "total_orders",
        ratio_nonzero("total_revenue", "total_spend").alias("roas"))


CAMPAIGN_FUNNEL_COLUMNS = ("campaign_id", "channel", "total_spend", "total_clicks",
                           "total_sessions", "total_orders", "total_revenue", "roas", "cpc",
                           "cvr", "aov")


def campaign_funnel(fcd: DataFrame) -> DataFrame:
    """Per campaign: clicks, sessions, orders, revenue, ROAS, cost per click, conversion, order value."""
    return _campaign_totals(fcd).select(
        "campaign_id", "channel", "total_spend", "total_clicks", "total_sessions",
        "total_orders", "total_revenue",
        ratio_nonzero("total_revenue", "total_spend").alias("roas"),
        ratio_nonzero("total_spend", "total_clicks").alias("cpc"),
        ratio_nonzero("total_orders", "total_sessions").alias("cvr"),
        ratio_nonzero("total_revenue", "total_orders").alias("aov"))


def wasteful_campaigns(funnel: DataFrame, quantile: float = WASTE_SPEND_QUANTILE,
                       roas_limit: float = WASTE_ROAS_LIMIT) -> DataFrame:
    """Campaigns spending above the exact spend percentile with ROAS below the limit."""
    cut = exact_percentiles(funnel, "total_spend", [quantile], names=["_cut"]).select("_cut")
    return funnel.join(F.broadcast(cut), F.lit(True), "inner") \
        .where((F.col("total_spend") > F.col("_cut")) & (F.col("roas") < roas_limit)) \
        .select(*CAMPAIGN_FUNNEL_COLUMNS)


def wasted_spend_share(wasteful: DataFrame, funnel: DataFrame) -> DataFrame:
    """One row: spend of the wasteful campaigns, all spend, and the fraction."""
    wasted = wasteful.agg(F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("wasted_spend"))
    total = funnel.agg(F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"))
    return wasted.crossJoin(total).select(
        "wasted_spend", "total_spend",
        ratio_nonzero("wasted_spend", "total_spend").alias("wasted_share"))


def spend_inefficiency(wasteful: DataFrame, funnel: DataFrame) -> DataFrame:
    """Wasteful campaigns with their shares of all spend and revenue (2 dp) and unit costs."""
    totals = funnel.agg(F.sum("total_spend").alias("_all_spend"),
                        F.sum("total_revenue").alias("_all_revenue"))
    return wasteful.crossJoin(F.broadcast(totals)).select(
        "campaign_id", "channel",
        round_half_even(ratio_nonzero(100.0 * F.col("total_spend"), "_all_spend"), 2)
        .alias("spend_share_pct"),
        round_half_even(ratio_nonzero(100.0 * F.col("total_revenue"), "_all_revenue"), 2)
        .alias("revenue_share_pct"),
        "roas",
        ratio_nonzero("total_spend", "total_orders").alias("cac_proxy"),
        "cvr", "cpc")


def top_k(df: DataFrame, k: int, order_cols, tie_col: str) -> DataFrame:
    """First ``k`` rows by ``order_cols`` then ``tie_col``, with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``k`` before one small merge).
    """
    ordered = df.orderBy(*order_cols, F.col(tie_col).asc()).limit(k)
    w = Window.orderBy(*order_cols, F.col(tie_col).asc())
    return ordered.withColumn("rank", F.row_number().over(w)) \
        .select("rank", *df.columns)


def top_campaigns_by_spend(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, k, [F.col("total_spend").desc()], "campaign_id")


def top_campaigns_by_revenue(summary: DataFrame, k: int = 5) -> DataFrame:
    return top_k(summary, k, [F.col("total_revenue").desc()], "campaign_id")


def worst_campaigns_by_roas(funnel: DataFrame, k: int = 10) -> DataFrame:
    return top_k(funnel, k, [F.col("roas").asc_nulls_last()], "campaign_id")


def best_campaign_day(fcd: DataFrame) -> DataFrame:
    """The campaign-day with the highest non-null ROAS; ties to earliest date, smallest campaign."""
    return fcd.where(F.col("roas").isNotNull()) \
        .orderBy(F.col("roas").desc(), F.col("date").asc(), F.col("campaign_id").asc()) \
        .limit(1) \
        .select("date", "campaign_id", "channel", "spend", "attributed_orders",
                "attributed_revenue", "roas")


# ----------------------------------------------------------------- orders

def with_contribution_margin(margin: DataFrame) -> DataFrame:
    """Add ``contribution_margin = net_amount - total_product_cost`` (null without lines)."""
    return margin.withColumn("contribution_margin",
                             F.col("net_amount") - F.col("total_product_cost"))


def top_margin_orders(margin: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` orders with the highest net contribution margin."""
    ranked = with_contribution_margin(margin).where(F.col("contribution_margin").isNotNull()) \
        .select("order_id", "gross_amount", "net_amount", "total_product_cost",
                "contribution_margin", "net_gt_gross_flag")
    return top_k(ranked, k, [F.col("contribution_margin").desc()], "order_id")


LINE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "cost", "category",
                "product_cost", "product_revenue")


def top_order_lines(margin: DataFrame, enriched_lines: DataFrame) -> DataFrame:
    """All lines (copies included) of the order ranked first by net contribution margin."""
    top = top_margin_orders(margin, 1).select("order_id")
    return enriched_lines.join(F.broadcast(top), "order_id", "left_semi").select(*LINE_COLUMNS)


def order_lookup(margin: DataFrame, enriched_lines: DataFrame, order_id: str) -> DataFrame:
    """One order by exact id: one row per line, or one row with null line fields."""
    order = margin.where(F.col("order_id") == F.lit(order_id)) \
        .select("order_id", "order_ts", "gross_amount", "net_amount", "true_margin")
    lines = enriched_lines.where(F.col("order_id") == F.lit(order_id)) \
        .select("order_id", "product_id", "quantity", "unit_price", "product_revenue")
    return order.join(lines, "order_id", "left").select(
        "order_id", "order_ts", "gross_amount", "net_amount", "true_margin", "product_id",
        "quantity", "unit_price", "product_revenue")


def daily_order_revenue(clean_orders: DataFrame) -> DataFrame:
    """Per order date: gross revenue and count of all clean orders, attributed or not."""
    return clean_orders.groupBy(F.to_date("order_ts").alias("order_date")).agg(
        F.sum("gross_amount").alias("daily_revenue"),
        F.count("*").alias("orders"))


# ------------------------------------------------------------- categories

def _category_lines(enriched_lines: DataFrame) -> DataFrame:
    return enriched_lines.where(F.col("category").isNotNull())


def category_margin(enriched_lines: DataFrame) -> DataFrame:
    """Per category: line revenue, cost (known costs only), margin and margin fraction."""
    per = _category_lines(enriched_lines).groupBy("category").agg(
        F.sum("product_revenue").alias("total_revenue"),
        F.coalesce(F.sum("product_cost"), F.lit(0.0)).alias("total_cost"))
    return per.withColumn("margin", F.col("total_revenue") - F.col("total_cost")) \
        .withColumn("margin_fraction", ratio_nonzero("margin", "total_revenue"))


def category_performance(enriched_lines: DataFrame) -> DataFrame:
    """Per category: revenue, cost, margin, margin % and revenue share % (1 dp), distinct orders."""
    per = _category_lines(enriched_lines).groupBy("category").agg(
        F.sum("product_revenue").alias("total_revenue"),
        F.coalesce(F.sum("product_cost"), F.lit(0.0)).alias("total_cost"),
        F.countDistinct("order_id").alias("order_count"))
    per = per.withColumn("margin", F.col("total_revenue") - F.col("total_cost"))
    return per.select(
        "category", "total_revenue", "total_cost", "margin",
        round_half_even(ratio_nonzero(100.0 * F.col("margin"), "total_revenue"), 1)
        .alias("margin_pct"),
        round_half_even(_share("total_revenue"), 1).alias("revenue_share_pct"),
        "order_count")


# ------------------------------------------------------- users and buyers

def new_vs_returning(sessions_flagged: DataFrame) -> DataFrame:
    """Two rows, new and returning: sessions, orders, CVR %, revenue and order value."""
    per = sessions_flagged.groupBy(
        F.when(F.col("is_new_user") == 1, F.lit("New Users"))
         .otherwise(F.lit("Returning Users")).alias("user_type")).agg(
        F.count("*").alias("sessions"),
        F.sum("purchase_flag").cast("long").alias("orders"),
        F.sum("gross_amount").alias("revenue"))
    spark = sessions_flagged.sparkSession
    labels = spark.createDataFrame([("New Users",), ("Returning Users",)], "user_type string")
    both = labels.join(F.broadcast(per), "user_type", "left")
    sessions = F.coalesce("sessions", F.lit(0)).cast("long")
    orders = F.coalesce("orders", F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0.0))
    return both.select(
        "user_type", sessions.alias("sessions"), orders.alias("orders"),
        round_half_even(F.when(sessions > 0, 100.0 * orders / sessions), 2).alias("cvr_pct"),
        round_half_even(revenue, 0).alias("total_revenue"),
        round_half_even(revenue / F.greatest(orders, F.lit(1)), 0).alias("aov"))


def buyer_performance(margin: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Orders, revenue, margin and order value by a buyer attribute (city_tier or segment).

    Orders whose user is unknown or lacks the attribute are left out, also
    from the share total.
    """
    buyers = margin.join(users.select("user_id", key), "user_id", "inner") \
        .where(F.col(key).isNotNull())
    per = buyers.groupBy(key).agg(
        F.count("*").alias("orders"),
        F.sum("gross_amount").alias("total_revenue"),
        F.coalesce(F.sum("true_margin"), F.lit(0.0)).alias("total_margin"),
        F.avg("gross_amount").alias("aov"))
    return per.select(
        key, "orders", "total_revenue", "total_margin", "aov",
        round_half_even(_share("total_revenue"), 1).alias("revenue_share_pct"),
        round_half_even(ratio_nonzero(100.0 * F.col("total_margin"), "total_revenue"), 1)
        .alias("margin_pct"))


# ------------------------------------------------------------------ weekly

def _weekly(fcd: DataFrame) -> DataFrame:
    return fcd.groupBy(week_start("date").alias("week_start")).agg(
        F.sum("spend").alias("total_spend"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("clicks").cast("long").alias("total_clicks"),
        F.sum("attributed_sessions").cast("long").alias("attributed_sessions"),
        F.sum("attributed_orders").cast("long").alias("attributed_orders"),
        F.sum("attributed_revenue").alias("attributed_revenue"),
        F.sum("attributed_margin").alias("attributed_margin"))


def weekly_kpis(fcd: DataFrame) -> DataFrame:
    """Per Monday-start week: spend, sessions, orders, revenue, conversion, revenue/session, ROAS."""
    w = _weekly(fcd)
    return w.select(
        "week_start", F.col("total_spend").alias("spend"),
        F.col("attributed_sessions").alias("sessions"),
        F.col("attributed_orders").alias("orders"),
        F.col("attributed_revenue").alias("revenue"),
        ratio_nonzero("attributed_orders", "attributed_sessions").alias("conversion_rate"),
        ratio_nonzero("attributed_revenue", "attributed_sessions").alias("revenue_per_session"),
        ratio_nonzero("attributed_revenue", "total_spend").alias("roas"))


def weekly_kpis_extended(fcd: DataFrame) -> DataFrame:
    """Seven weekly totals plus ROAS, margin ROAS and rounded conversion, CTR, CPC, AOV, revenue/session."""
    w = _weekly(fcd)
    return w.select(
        "week_start", "total_spend", "total_impressions", "total_clicks", "attributed_sessions",
        "attributed_orders", "attributed_revenue", "attributed_margin",
        ratio_nonzero("attributed_revenue", "total_spend").alias("roas"),
        ratio_nonzero("attributed_margin", "total_spend").alias("margin_roas"),
        round_half_even(ratio_nonzero(100.0 * F.col("attributed_orders"), "attributed_sessions"), 2)
        .alias("conversion_rate_pct"),
        round_half_even(ratio_nonzero(100.0 * F.col("total_clicks"), "total_impressions"), 3)
        .alias("ctr_pct"),
        round_half_even(ratio_nonzero("total_spend", "total_clicks"), 2).alias("cpc"),
        round_half_even(ratio_nonzero("attributed_revenue", "attributed_orders"), 0).alias("aov"),
        round_half_even(ratio_nonzero("attributed_revenue", "attributed_sessions"), 2)
        .alias("revenue_per_session"))


def weekly_margin_roas(fcd: DataFrame) -> DataFrame:
    """Per week: spend, revenue, margin and margin ROAS."""
    w = _weekly(fcd)
    return w.select(
        "week_start", "total_spend", F.col("attributed_revenue").alias("total_revenue"),
        F.col("attributed_margin").alias("total_margin"),
        ratio_nonzero("attributed_margin", "total_spend").alias("margin_roas"))


def weekly_anomalies(weekly: DataFrame, prior_weeks: int = 4) -> DataFrame:
    """Each week's revenue against the mean of up to ``prior_weeks`` preceding weeks.

    The window runs over the week table (one row per week present).
    """
    w = Window.orderBy("week_start").rowsBetween(-prior_weeks, -1)
    return weekly.select("week_start", "total_revenue") \
        .withColumn("prior_4wk_avg", F.avg("total_revenue").over(w)) \
        .withColumn("uplift_pct", ratio_nonzero(
            100.0 * (F.col("total_revenue") - F.col("prior_4wk_avg")), "prior_4wk_avg"))


def spend_pivot(clean_spend: DataFrame, channels=None) -> DataFrame:
    """One row per date, one ``spend_<channel>`` column per channel in name order, gaps 0.

    ``channels`` defaults to the distinct channel labels of the data (a small
    set: the channel vocabulary, not the data volume).
    """
    if channels is None:
        found = clean_spend.select("channel").distinct().collect()  # they become column names
        channels = sorted(r[0] for r in found if r[0] is not None)
    pivoted = clean_spend.groupBy("date").pivot("channel", list(channels)).agg(F.sum("spend"))
    return pivoted.select("date", *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"spend_{c}")
                                    for c in channels])


def campaign_days_by_device(fcd: DataFrame, attributed: DataFrame) -> DataFrame:
    """The campaign-day facts divided by the device of the sessions attributed to them.

    Spend, impressions and clicks, which the platforms don't report by device,
    are divided like the sessions; without sessions they go to ``unknown``.  Over all
    devices each figure sums to that of ``fcd``.
    """
    bought = {"attributed_sessions": F.count(F.lit(1)), "attributed_orders": F.sum("purchase_flag").cast("long"),
              "attributed_revenue": F.sum("gross_amount"), "attributed_margin": F.sum("true_margin")}
    devices = attributed.where(F.col("campaign_id").isNotNull()).groupBy(F.col("session_date").alias("date"), "campaign_id", "device") \
        .agg(*[c.alias(f"own_{n}") for n, c in bought.items()])
    platform = ("spend", "impressions", "clicks")
    share = F.coalesce(F.col("own_attributed_sessions") / F.when(F.col("attributed_sessions") > 0, F.col("attributed_sessions")), F.lit(1.0))
    parts = fcd.select("date", "campaign_id", "channel", *platform, "attributed_sessions").join(devices, ["date", "campaign_id"], "left")
    return parts.groupBy("date", "campaign_id", "channel", F.coalesce("device", F.lit("unknown")).alias("device")).agg(
        *[F.sum(F.col(c) * share).alias(c) for c in platform], *[F.coalesce(F.sum(f"own_{n}"), F.lit(0)).alias(n) for n in bought])
