"""Order cost and contribution margin from the line items and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.columns import flag
from adyield.functions.quantiles import approx_percentiles, exact_percentiles

#: Interquartile fence multiplier for high-margin outliers: Q3 + 3 * (Q3 - Q1).
OUTLIER_IQR_FACTOR = 3.0


def enrich_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line (copies included) with its product's cost and category.

    ``product_cost`` is null when the product is unknown or has no cost.
    The catalogue join is left to the planner: it broadcasts the catalogue
    when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    catalogue = products.select("product_id", "cost", "category")
    return lines.join(catalogue, "product_id", "left").select(
        "order_id", "product_id", "quantity", "unit_price", "cost", "category",
        (F.col("quantity") * F.col("cost")).alias("product_cost"),
        (F.col("quantity") * F.col("unit_price")).alias("product_revenue"))


def order_costs(enriched_lines: DataFrame) -> DataFrame:
    """Per order: summed product cost (0 when every line cost is null) and line revenue."""
    return enriched_lines.groupBy("order_id").agg(
        F.coalesce(F.sum("product_cost"), F.lit(0.0)).alias("total_product_cost"),
        F.sum("product_revenue").alias("line_revenue"))


def margin_fence(orders_with_margin: DataFrame, method: str = "exact") -> DataFrame:
    """One row: q1, q3 of non-null ``true_margin`` and the fence ``q3 + 3 (q3 - q1)``.

    ``method="exact"`` interpolates the exact percentiles (distributed, see
    :mod:`adyield.functions.quantiles`); ``"approx"`` uses a one-pass sketch.
    """
    fn = exact_percentiles if method == "exact" else approx_percentiles
    q = fn(orders_with_margin, "true_margin", [0.25, 0.75], names=["q1", "q3"])
    return q.select("q1", "q3",
                    (F.col("q3") + OUTLIER_IQR_FACTOR * (F.col("q3") - F.col("q1"))).alias("fence"))


def orders_with_margin(clean_orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders with ``total_product_cost`` and ``true_margin`` (lazy, no outlier flag).

    ``total_product_cost`` is null for an order without lines, so its
    ``true_margin`` is null too.  The per-order cost is aggregated before the
    join, so the join sees one row per order on both sides.
    """
    costs = order_costs(enrich_lines(lines, products)).select("order_id", "total_product_cost")
    return clean_orders.join(costs, "order_id", "left") \
        .withColumn("true_margin", F.col("gross_amount") - F.col("total_product_cost"))


ORDER_MARGIN_COLUMNS = (
    "order_id", "session_id", "user_id", "order_ts", "gross_amount", "discount_amount",
    "net_amount", "net_gt_gross_flag", "total_product_cost", "true_margin", "margin_outlier_flag")


def flag_margin_outliers(with_margin: DataFrame, method: str = "exact") -> DataFrame:
    """Add ``margin_outlier_flag``: 1 when ``true_margin`` exceeds the interquartile fence.

    The fence is computed first (like a scalar subquery) and joined as a
    one-row table; a left join keeps every order even when no margin is
    known and the fence is empty.
    """
    fence = margin_fence(with_margin, method).select("fence")
    return with_margin.join(F.broadcast(fence), F.lit(True), "left") \
        .withColumn("margin_outlier_flag", flag(F.col("true_margin") > F.col("fence"))) \
        .select(*ORDER_MARGIN_COLUMNS)


def order_margin(clean_orders: DataFrame, lines: DataFrame, products: DataFrame,
                 method: str = "exact") -> DataFrame:
    """Clean orders with product cost, margin on gross and the outlier flag."""
    return flag_margin_outliers(orders_with_margin(clean_orders, lines, products), method)
