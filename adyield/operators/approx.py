"""Approximate summaries for data too large for exact answers.

Each is a single partial/final aggregate with a bounded sketch per group:
Greenwald-Khanna quantile summaries (``percentile_approx``) and HyperLogLog++
distinct counts (``approx_count_distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.quantiles import approx_percentiles
from adyield.operators.margin import OUTLIER_IQR_FACTOR
from adyield.session import materialize

#: Rank accuracy of quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
#: Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_margin_quartiles(margin: DataFrame) -> DataFrame:
    """Sketch quartiles of order margin, the fence from them, and orders above it."""
    q = approx_percentiles(margin, "true_margin", [0.25, 0.75], names=["q1", "q3"],
                           accuracy=QUANTILE_ACCURACY)
    # Written once, so that the count uses the very quartiles that are returned.
    q = materialize(q.select("q1", "q3",
                             (F.col("q3") + OUTLIER_IQR_FACTOR * (F.col("q3") - F.col("q1"))).alias("fence")))
    counted = margin.select("true_margin").join(F.broadcast(q.select("fence")), F.lit(True), "inner") \
        .agg(F.count_if(F.col("true_margin") > F.col("fence")).alias("outlier_count"))
    return q.crossJoin(counted).select("q1", "q3", "fence", "outlier_count")


def approx_channel_daily_reach(clean_sessions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (session date, channel): exact sessions and estimated distinct users."""
    return clean_sessions.where(F.col("channel").isNotNull()) \
        .groupBy(F.to_date("session_ts").alias("session_date"), "channel").agg(
            F.count(F.lit(1)).alias("sessions"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))


def approx_segment_order_value_quantiles(clean_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per customer segment as stored: exact order count, sketch median and 90th percentile of gross."""
    buyers = clean_orders.select("user_id", "gross_amount") \
        .join(users.select("user_id", "segment"), "user_id", "inner") \
        .where(F.col("segment").isNotNull())
    q = approx_percentiles(buyers, "gross_amount", [0.5, 0.9], by=["segment"],
                           names=["p50", "p90"], accuracy=QUANTILE_ACCURACY)
    return q.select("segment", F.col("n").alias("orders"), "p50", "p90")
