"""Continuous last-touch attribution per campaign-day.

Raw sessions and orders arrive as streams, in either order.  A micro-batch keeps
the first arrivals of both, finds the sessions that are new or got new orders,
and writes what these add to their campaign-day.  As in the campaign-day facts, a
session counts once for each of its orders, and once without any.  The output
is an append-only log of additions per (session_date, campaign_id), with a
folder for each batch that a repeated run of the batch replaces.

:func:`attribution_totals` sums the log, so the totals are exact whatever
the arrival order, and a restart from the checkpoint neither loses nor
double-counts anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adyield.streaming.sessions import read_arrivals, start, write_batch, write_first_arrivals, written_before

ORDER_COLUMNS = ("order_id", "session_id", "gross_amount", "ingested_at")


def dedup_orders_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """The earliest arrival of each order id, written to ``sink_dir``."""
    return start(read_arrivals(spark, source_dir, "shop_orders", max_files).select(*ORDER_COLUMNS),
                 lambda arrivals, batch_id: write_first_arrivals(arrivals, "order_id", sink_dir, batch_id) and None, checkpoint_dir, available_now)


def additions(old_sessions: DataFrame, new_sessions: DataFrame, old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """What new sessions and orders add to the sessions, orders and revenue of each campaign-day."""
    touched = new_sessions.select("session_id").union(new_orders.select("session_id")).distinct()

    def marked(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False))).join(touched, "session_id", "left_semi")

    amount = F.coalesce("gross_amount", F.lit(0.0))
    orders = marked(old_orders, new_orders).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("old").alias("n_old"), F.sum(amount).alias("revenue"),
        F.sum(F.when(F.col("old"), amount).otherwise(0.0)).alias("revenue_old"))
    joined = marked(old_sessions, new_sessions).where("campaign_id IS NOT NULL").join(orders, "session_id", "left").fillna(0)

    def added(now, before):
        return F.sum(now - F.when(F.col("old"), before).otherwise(0))

    return joined.groupBy("session_date", "campaign_id").agg(
        added(F.greatest("n", F.lit(1)), F.greatest("n_old", F.lit(1))).alias("d_sessions"),
        added(F.col("n"), F.col("n_old")).alias("d_orders"), added(F.col("revenue"), F.col("revenue_old")).alias("d_revenue"))


def start_campaign_attribution(spark: SparkSession, sessions_dir: str, orders_dir: str,
                               sink_dir: str, checkpoint_dir: str,
                               available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start attribution over the folders where raw sessions and orders arrive.

    What has arrived is kept below ``checkpoint_dir``, to which the sink belongs.
    """
    known = {kind: os.path.join(checkpoint_dir, "arrived", kind) for kind in ("sessions", "orders")}

    def attribute(events: DataFrame, batch_id: int) -> None:
        events = events.persist()
        new, old = {}, {}
        for kind, key in (("sessions", "session_id"), ("orders", "order_id")):
            columns = ["session_id", "session_date", "campaign_id", "ingested_at"] if kind == "sessions" else list(ORDER_COLUMNS)
            arrivals = events.where(F.col("kind") == kind).select(*columns)
            new[kind] = write_first_arrivals(arrivals, key, known[kind], batch_id)
            old[kind] = written_before(events.sparkSession, known[kind], arrivals.schema, batch_id)
        write_batch(additions(old["sessions"], new["sessions"], old["orders"], new["orders"]), sink_dir, batch_id)
        events.unpersist()

    sessions = read_arrivals(spark, sessions_dir, "web_sessions", max_files) \
        .select(F.lit("sessions").alias("kind"), "session_id", "ingested_at", F.to_date("session_ts").alias("session_date"), "campaign_id")
    orders = read_arrivals(spark, orders_dir, "shop_orders", max_files).select(F.lit("orders").alias("kind"), *ORDER_COLUMNS)
    return start(sessions.unionByName(orders, allowMissingColumns=True), attribute, checkpoint_dir, available_now)


def attribution_totals(deltas: DataFrame) -> DataFrame:
    """Current totals per (session_date, campaign_id) from the delta log."""
    return deltas.groupBy("session_date", "campaign_id").agg(
        F.sum("d_sessions").cast("long").alias("attributed_sessions"),
        F.sum("d_orders").cast("long").alias("attributed_orders"),
        F.coalesce(F.sum("d_revenue"), F.lit(0.0)).alias("attributed_revenue")) \
        .where(F.col("attributed_sessions") > 0)
