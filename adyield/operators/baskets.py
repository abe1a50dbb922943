"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bundle_candidates(clean_orders: DataFrame, lines: DataFrame, clean_sessions: DataFrame,
                      channel: str = "paid_social") -> DataFrame:
    """Per pair of products with common orders: support, confidence both ways, lift, and orders won by ``channel``.

    A product counts once per order, and only with a positive quantity.  Pairs
    come from a join of each order's products with themselves, so an order with
    very many products is split like any skewed join key instead of being
    gathered in one row.
    """
    won = clean_sessions.where(F.col("channel") == channel).select("session_id", F.lit(1).alias("won"))
    orders = clean_orders.select("order_id", "session_id").join(won, "session_id", "left") \
        .select("order_id", F.coalesce("won", F.lit(0)).alias("won"))
    baskets = lines.where("quantity > 0").select("order_id", "product_id").distinct().join(orders, "order_id")
    size = baskets.agg(F.countDistinct("order_id").alias("all_orders"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = baskets.select("order_id", "won", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("orders_together"), F.sum("won").alias("paid_social_orders"))
    together, n_a, n_b = F.col("orders_together"), F.col("n_a"), F.col("n_b")
    return pairs.join(bought.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a") \
        .join(bought.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b") \
        .crossJoin(F.broadcast(size)).select(
            "product_a", "product_b", "orders_together", (100.0 * together / F.col("all_orders")).alias("support_pct"),
            (together / n_a).alias("confidence_ab"), (together / n_b).alias("confidence_ba"),
            (together.cast("double") * F.col("all_orders") / (n_a.cast("double") * n_b)).alias("lift"), "paid_social_orders")
