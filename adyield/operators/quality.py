"""Profiling, reconciliation and validation of the raw and cleaned tables.

Each check returns a small DataFrame computed in one distributed aggregate
per table; nothing is printed or collected.  Per-column counts are produced
as one wide aggregate and then unpivoted, so a table is scanned once however
many columns it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import normalize_label
from adyield.functions.quantiles import exact_percentiles
from adyield.session import materialize, stored


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_column_counts(df: DataFrame, name: str, count_expr, value_name: str) -> DataFrame:
    """Unpivot one wide aggregate into (table_name, column_name, row_count, value)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[count_expr(c).alias(f"_c{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("v"))
                      for i, c in enumerate(cols)])
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                       F.posexplode(pairs).alias("ordinal", "p")) \
        .select("table_name", "ordinal", F.col("p.column_name").alias("column_name"),
                "row_count", F.col("p.v").cast("long").alias(value_name))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): type as read, row count and non-null count."""
    frames = []
    for name, df in tables.items():
        counts = _per_column_counts(df, name, lambda c: F.count(F.col(f"`{c}`")), "non_null_count")
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        type_col = F.element_at(F.create_map(*[x for c, t in types.items()
                                               for x in (F.lit(c), F.lit(t))]),
                                F.col("column_name"))
        frames.append(counts.select("table_name", "column_name", type_col.alias("data_type"),
                                    "row_count", "non_null_count"))
    return _union_all(frames)


#: Key that key deduplication uses per table; None = whole-row dedup; absent = none.
DEDUP_KEYS = {"web_sessions": "session_id", "shop_orders": "order_id", "ad_spend_daily": None}


def _repeated_rows(df: DataFrame) -> DataFrame:
    """One row with ``duplicate_rows``, the rows that equal an earlier one.

    Only 64-bit digests of the rows are shuffled at first; whole rows are
    compared where a digest occurs more than once.
    """
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    shared = stored(df.select(digest.alias("_digest")).groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "digests")
    different = df.withColumn("_digest", digest).join(shared.select("_digest"), "_digest", "left_semi").distinct()
    return shared.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_all")).crossJoin(different.agg(F.count(F.lit(1)).alias("_different"))) \
        .select((F.col("_all") - F.col("_different")).cast("long").alias("duplicate_rows"))


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, fully repeated rows, and rows the cleaning step removes."""
    frames = []
    for name, df in tables.items():
        key = DEDUP_KEYS.get(name)
        base = df.agg(F.count(F.lit(1)).alias("row_count"), *([F.countDistinct(key).alias("_keys")] if key else []))
        removed = F.col("row_count") - F.col("_keys") if key else F.col("duplicate_rows") if name in DEDUP_KEYS else F.lit(None)
        frames.append(base.crossJoin(_repeated_rows(df)).select(F.lit(name).alias("table_name"), "row_count", "duplicate_rows",
                                                                removed.cast("long").alias("removed_by_dedup")))
    return _union_all(frames)


def null_counts(stages: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per (stage, table, column): the number of nulls."""
    frames = []
    for stage, name, df in stages:
        counts = _per_column_counts(df, name, lambda c: F.count_if(F.col(f"`{c}`").isNull()),
                                    "null_count")
        frames.append(counts.select(F.lit(stage).alias("stage"), "table_name", "column_name",
                                    "null_count"))
    return _union_all(frames)


def distinct_channels(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source and exact channel label (null included): the number of rows carrying it."""
    return _union_all([df.groupBy("channel").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("source"), "channel", "rows")
                       for name, df in sources.items()])


def flag_value_counts(flags: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (flag, value 0/1): rows carrying that value, zero counts included.

    Flags read from the same DataFrame are counted in one aggregate over it.
    """
    groups: list[tuple[DataFrame, list[tuple[str, str]]]] = []
    for flag_name, df, col in flags:
        for g in groups:
            if g[0] is df:
                g[1].append((flag_name, col))
                break
        else:
            groups.append((df, [(flag_name, col)]))
    frames = []
    for df, pairs in groups:
        one = df.agg(*[F.count_if(F.col(c) == v).alias(f"_{i}_{v}")
                       for i, (_, c) in enumerate(pairs) for v in (0, 1)])
        cells = [F.struct(F.lit(name).alias("flag_name"), F.lit(v).alias("flag_value"),
                          F.col(f"_{i}_{v}").alias("row_count"))
                 for i, (name, _) in enumerate(pairs) for v in (0, 1)]
        frames.append(one.select(F.explode(F.array(*cells)).alias("x")).select(
            F.col("x.flag_name").alias("flag_name"), F.col("x.flag_value").cast("int").alias("flag_value"),
            F.col("x.row_count").cast("long").alias("row_count")))
    return _union_all(frames)


def describe_measures(sources: list[tuple[DataFrame, list[tuple[str, str]]]]) -> DataFrame:
    """Per measure: count, mean, sample std, min, exact quartiles, max over non-null values.

    ``sources`` pairs each DataFrame with its ``(measure name, column)``
    list.  Each source is read once and unpivoted into (measure, value) rows,
    so several measures of one table share one scan; the stacked table is
    persisted for the call and summarised by one grouped aggregate plus one
    distributed exact-percentile pass.  The result (one row per measure, in
    the given order) is computed eagerly, like a report.
    """
    spark = sources[0][0].sparkSession
    parts = []
    for df, pairs in sources:
        wide = df.select(*[F.col(c).cast("double").alias(m) for m, c in pairs])
        parts.append(wide.unpivot([], [m for m, _ in pairs], "measure", "value"))
    stacked = _union_all(parts).where(F.col("value").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        basic = stacked.groupBy("measure").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        quartiles = exact_percentiles(stacked, "value", [0.25, 0.5, 0.75], by=["measure"], names=["p25", "p50", "p75"], kept=True).drop("n")
        order = spark.createDataFrame([(k, m) for k, m in enumerate(m for _, pairs in sources for m, _ in pairs)], "k int, measure string")
        return materialize(order.join(basic, "measure", "left").join(quartiles, "measure", "left").orderBy("k").select(
            "measure", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"))
    finally:
        stacked.unpersist()


def amount_identity(clean_orders: DataFrame) -> DataFrame:
    """Orders with a discount: count, sum of |gross - discount - net|, and mismatches above 0.005."""
    checked = clean_orders.where(F.col("discount_amount").isNotNull()) \
        .select(F.abs(F.col("gross_amount") - F.col("discount_amount") - F.col("net_amount"))
                .alias("d"))
    return checked.agg(F.count(F.lit(1)).alias("orders_checked"),
                       F.coalesce(F.sum("d"), F.lit(0.0)).alias("abs_diff_sum"),
                       F.count_if(F.col("d") > 0.005).alias("mismatched_orders"))


def line_revenue_check(clean_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines: count, sum of |gross - line revenue|, and mismatches above 0.005."""
    rev = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("line_revenue"))
    checked = clean_orders.select("order_id", "gross_amount").join(rev, "order_id", "inner") \
        .select(F.abs(F.col("gross_amount") - F.col("line_revenue")).alias("d"))
    return checked.agg(F.count(F.lit(1)).alias("orders_checked"),
                       F.coalesce(F.sum("d"), F.lit(0.0)).alias("abs_diff_sum"),
                       F.count_if(F.col("d") > 0.005).alias("mismatched_orders"))


def max_orders_per_session(clean_orders: DataFrame) -> DataFrame:
    """Largest number of clean orders sharing one session, and sessions with two or more."""
    per = clean_orders.where(F.col("session_id").isNotNull()) \
        .groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("max_orders"),
                   F.count_if(F.col("n") >= 2).alias("sessions_with_multiple_orders"))


def margin_conservation(fact_sess: DataFrame, margin: DataFrame) -> DataFrame:
    """Total margin on the session facts against total order margin, and the difference."""
    s = fact_sess.agg(F.coalesce(F.sum("true_margin"), F.lit(0.0)).alias("session_margin_total"))
    o = margin.agg(F.coalesce(F.sum("true_margin"), F.lit(0.0)).alias("order_margin_total"))
    return s.crossJoin(o).withColumn(
        "difference", F.col("order_margin_total") - F.col("session_margin_total"))


def missing_cost_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """All lines, lines without a known cost, and lines whose product is unknown."""
    cat = products.select("product_id", "cost", F.lit(1).alias("_known"))
    joined = lines.select("product_id").join(cat, "product_id", "left")
    return joined.agg(F.count(F.lit(1)).alias("total_lines"),
                      F.count_if(F.col("cost").isNull()).alias("missing_cost_lines"),
                      F.count_if(F.col("_known").isNull()).alias("unknown_product_lines"))


def raw_input_validation(raw: dict[str, DataFrame]) -> DataFrame:
    """Count each known defect per raw table; no row is removed or altered.

    Lookups against other tables (unknown campaign, orphan session, unknown
    order or product) are left-semi/anti style joins on the distinct keys of
    the looked-up table, so their cost scales with the data.
    """
    ws, so, ol = raw["web_sessions"], raw["shop_orders"], raw["order_lines"]
    ads, products, campaigns = raw["ad_spend_daily"], raw["products"], raw["campaigns"]

    def unnormalised(c):
        return F.col(c).isNotNull() & (F.col(c) != normalize_label(c))

    def keyset(df, col, flag_name):
        return df.select(F.col(col).alias("_k")).distinct().withColumn(flag_name, F.lit(1))

    camp_keys = keyset(campaigns, "campaign_id", "_camp")
    ws_rows = ws.join(camp_keys, ws["campaign_id"] == camp_keys["_k"], "left")
    ws_counts = ws_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("session_id").alias("keys"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("device").isNull()).alias("null_device"),
        F.count_if(unnormalised("channel")).alias("unnormalised_channel"),
        F.count_if(F.col("campaign_id").isNotNull() & F.col("_camp").isNull())
        .alias("unknown_campaign"))
    ws_out = ws_counts.select(
        F.lit("web_sessions").alias("table_name"), F.col("rows").alias("rows_checked"),
        F.posexplode(F.array(
            F.struct(F.lit("duplicate_key").alias("rule"), (F.col("rows") - F.col("keys")).alias("v")),
            F.struct(F.lit("null_user_id").alias("rule"), F.col("null_user_id").alias("v")),
            F.struct(F.lit("null_device").alias("rule"), F.col("null_device").alias("v")),
            F.struct(F.lit("unnormalised_channel").alias("rule"), F.col("unnormalised_channel").alias("v")),
            F.struct(F.lit("unknown_campaign").alias("rule"), F.col("unknown_campaign").alias("v")))).alias("i", "x"))

    sess_keys = keyset(ws, "session_id", "_sess")
    so_rows = so.join(sess_keys, so["session_id"] == sess_keys["_k"], "left")
    so_counts = so_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_id").alias("keys"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("net_amount") > F.col("gross_amount")).alias("net_gt_gross"),
        F.count_if(F.col("_sess").isNull()).alias("orphan_session"))
    so_out = so_counts.select(
        F.lit("shop_orders").alias("table_name"), F.col("rows").alias("rows_checked"),
        F.posexplode(F.array(
            F.struct(F.lit("duplicate_key").alias("rule"), (F.col("rows") - F.col("keys")).alias("v")),
            F.struct(F.lit("null_user_id").alias("rule"), F.col("null_user_id").alias("v")),
            F.struct(F.lit("net_gt_gross").alias("rule"), F.col("net_gt_gross").alias("v")),
            F.struct(F.lit("orphan_session").alias("rule"), F.col("orphan_session").alias("v")))).alias("i", "x"))

    order_keys = keyset(so, "order_id", "_ord")
    prod_keys = keyset(products, "product_id", "_prod")
    ol_rows = ol.join(order_keys, ol["order_id"] == order_keys["_k"], "left").drop("_k") \
        .join(prod_keys, F.col("product_id") == prod_keys["_k"], "left")
    ol_counts = ol_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_ord").isNull()).alias("unknown_order"),
        F.count_if(F.col("_prod").isNull()).alias("unknown_product"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_quantity"))
    ol_out = ol_counts.select(
        F.lit("order_lines").alias("table_name"), F.col("rows").alias("rows_checked"),
        F.posexplode(F.array(
            F.struct(F.lit("unknown_order").alias("rule"), F.col("unknown_order").alias("v")),
            F.struct(F.lit("unknown_product").alias("rule"), F.col("unknown_product").alias("v")),
            F.struct(F.lit("non_positive_quantity").alias("rule"), F.col("non_positive_quantity").alias("v"))))
        .alias("i", "x"))

    ads7 = ads.select("date", "campaign_id", "channel", "spend", "impressions", "clicks",
                      "promo_flag")
    ads_counts = ads7.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_if(unnormalised("channel")).alias("unnormalised_channel")) \
        .crossJoin(ads7.distinct().agg(F.count(F.lit(1)).alias("distinct_rows")))
    ads_out = ads_counts.select(
        F.lit("ad_spend_daily").alias("table_name"), F.col("rows").alias("rows_checked"),
        F.posexplode(F.array(
            F.struct(F.lit("duplicate_row").alias("rule"),
                     (F.col("rows") - F.col("distinct_rows")).alias("v")),
            F.struct(F.lit("unnormalised_channel").alias("rule"), F.col("unnormalised_channel").alias("v"))))
        .alias("i", "x"))

    return _union_all([
        f.select("table_name", F.col("x.rule").alias("rule"),
                 F.col("x.v").cast("long").alias("violations"),
                 F.col("rows_checked").cast("long").alias("rows_checked"))
        for f in (ws_out, so_out, ol_out, ads_out)])
