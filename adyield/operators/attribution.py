"""Multi-touch attribution: share each order's credit across the buyer's earlier sessions.

Four models are reported per session channel, side by side:

* **last touch**: the session the order was placed in (as in the fact tables);
* **first touch**: the buyer's earliest session;
* **linear**: an equal share to every session of the buyer that started at
  or before the order;
* **time decay**: a share to each of these sessions that halves with every
  ``HALF_LIFE_DAYS`` between it and the order.

Orders whose buyer is anonymous (``'Unknown'``) or has no session before the
order fall back to their purchase session; an order whose session never
arrived is credited to a null channel, so every model's revenue sums to the
revenue of all clean orders.

Shared credit never forms (session, order) pairs, which would be quadratic
for a heavy user.  An order's share count ``k`` (sessions of the buyer at or
before it) and a session's credit (the sum of ``1 / k`` over the buyer's
later orders) are running sums along the buyer's timeline, computed in two
levels: per (user, time bucket) totals with a running sum across the
user's buckets (at most one row per bucket of history), then a running sum
inside each bucket.  A user holding a large share of all rows is therefore
spread over many (user, bucket) tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.operators.cleaning import UNKNOWN
from adyield.session import materialize

#: Width of the time buckets of the two-level running sums, in seconds.
BUCKET_SECONDS = 3600
#: Days after which a session's share of an order halves under time decay.
HALF_LIFE_DAYS = 7.0


def _events(sessions: DataFrame, orders: DataFrame, bucket_seconds: int) -> DataFrame:
    """Known users' sessions (kind 0) and orders (kind 1) on one timeline."""
    known_s = sessions.where(F.col("user_id") != UNKNOWN).select(
        "user_id", F.col("session_ts").alias("ts"), F.lit(0).alias("kind"),
        "session_id", "channel", F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("double").alias("gross_amount"))
    known_o = orders.where(F.col("user_id") != UNKNOWN).select(
        "user_id", F.col("order_ts").alias("ts"), F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("session_id"), F.lit(None).cast("string").alias("channel"),
        "order_id", "gross_amount")
    ev = known_s.unionByName(known_o)
    # Seconds since 1970-01-01 of the zone-less timestamp, computed without any time zone.
    seconds = (F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
               + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts"))
    return ev.withColumn("bucket", F.floor(seconds / bucket_seconds).cast("long"))


def _with_weights(ev: DataFrame, half_life_days: float) -> DataFrame:
    """Adds ``weight``: how much a session counts under time decay, doubling with every half-life since the first event.

    Only ratios matter.  A history may be about a thousand half-lives long.
    """
    first = ev.agg(F.min("ts").cast("date").alias("_first"))
    days = F.datediff("ts", "_first") + (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")) / 86400.0
    return ev.crossJoin(F.broadcast(first)).withColumn("weight", F.when(F.col("kind") == 0, F.pow(F.lit(2.0), days / half_life_days)).otherwise(0.0)).drop("_first")


def _order_share_counts(ev: DataFrame) -> DataFrame:
    """Per known order: k = the buyer's sessions at or before it (sessions first on ties), and their summed weights."""
    counted = {"k": F.when(F.col("kind") == 0, 1).otherwise(0), "weights": F.col("weight")}
    per_bucket = ev.groupBy("user_id", "bucket").agg(*[F.sum(c).alias(f"b_{n}") for n, c in counted.items()])
    across = Window.partitionBy("user_id").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("user_id", "bucket", *[F.coalesce(F.sum(f"b_{n}").over(across), F.lit(0)).alias(f"before_{n}") for n in counted])
    inside = Window.partitionBy("user_id", "bucket").orderBy("ts", "kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    ranked = ev.withColumns({f"in_{n}": F.sum(c).over(inside) for n, c in counted.items()})
    return ranked.where(F.col("kind") == 1).join(offsets, ["user_id", "bucket"]) \
        .select("order_id", "user_id", "ts", "bucket", "gross_amount", *[(F.col(f"before_{n}") + F.col(f"in_{n}")).alias(n) for n in counted])


def _session_credit(ev: DataFrame, shares: DataFrame) -> DataFrame:
    """Per known session: its part of the buyer's orders at or after it and of their revenue, in equal and in decaying shares."""
    credits = {"linear_orders": 1.0 / F.col("k"), "linear_revenue": F.col("gross_amount") / F.col("k"),
               "decay_orders": 1.0 / F.col("weights"), "decay_revenue": F.col("gross_amount") / F.col("weights")}
    placed = shares.where(F.col("k") > 0).select("user_id", "ts", F.lit(1).alias("kind"), "bucket", *[c.alias(n) for n, c in credits.items()])
    sess = ev.where(F.col("kind") == 0).select("user_id", "ts", "kind", "bucket", "channel", "weight", *[F.lit(0.0).alias(n) for n in credits])
    line = sess.unionByName(placed, allowMissingColumns=True)
    # Every bucket on the timeline, sessions-only buckets included (their sums are 0).
    per_bucket = line.groupBy("user_id", "bucket").agg(*[F.sum(n).alias(n) for n in credits])
    later = Window.partitionBy("user_id").orderBy("bucket") \
        .rowsBetween(1, Window.unboundedFollowing)
    offsets = per_bucket.select("user_id", "bucket", *[F.coalesce(F.sum(n).over(later), F.lit(0.0)).alias(f"after_{n}") for n in credits])
    inside = Window.partitionBy("user_id", "bucket").orderBy("ts", "kind") \
        .rowsBetween(0, Window.unboundedFollowing)
    suffix = line.withColumns({n: F.sum(n).over(inside) for n in credits}).where(F.col("kind") == 0).join(offsets, ["user_id", "bucket"])
    return suffix.select("channel", *[((F.col(n) + F.col(f"after_{n}")) * (F.col("weight") if n.startswith("decay") else 1.0)).alias(n) for n in credits])


def multi_touch_attribution(clean_sessions: DataFrame, clean_orders: DataFrame,
                            bucket_seconds: int = BUCKET_SECONDS, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Per session channel: orders and revenue credited by last-touch, first-touch, linear and time-decay models.

    The inputs are read several times, the timeline of visits and orders is written once.
    """
    orders = clean_orders.select("order_id", "session_id", "user_id", "order_ts",
                                 F.coalesce("gross_amount", F.lit(0.0)).alias("gross_amount"))
    sessions = clean_sessions.select("session_id", "user_id", "session_ts", "channel")
    ev = _with_weights(materialize(_events(sessions, orders, bucket_seconds)), half_life_days)
    shares = materialize(_order_share_counts(ev))

    # Last touch: the purchase session's channel; null when the session never arrived.
    purchase = orders.join(sessions.select("session_id", F.col("channel").alias("p_channel"),
                                           F.lit(1).alias("p_found")), "session_id", "left")
    with_k = purchase.join(shares.select("order_id", "k"), "order_id", "left") \
        .withColumn("k", F.coalesce("k", F.lit(0)))
    fallback = with_k.where(F.col("k") == 0)
    multi = with_k.where(F.col("k") > 0)

    last = purchase.groupBy(F.col("p_channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("last_touch_orders"), F.sum("gross_amount").alias("last_touch_revenue"))

    firsts = sessions.where(F.col("user_id") != UNKNOWN).groupBy("user_id").agg(
        F.min_by("channel", F.struct("session_ts", "session_id")).alias("f_channel"))
    first_multi = multi.join(firsts, "user_id").select(F.col("f_channel").alias("channel"), "gross_amount")
    first_all = first_multi.unionByName(fallback.select(F.col("p_channel").alias("channel"), "gross_amount"))
    first = first_all.groupBy("channel").agg(
        F.count(F.lit(1)).alias("first_touch_orders"), F.sum("gross_amount").alias("first_touch_revenue"))

    shared = ("linear_orders", "linear_revenue", "decay_orders", "decay_revenue")
    alone = fallback.select(F.col("p_channel").alias("channel"), *[(F.lit(1.0) if n.endswith("orders") else F.col("gross_amount")).alias(n) for n in shared])
    split = _session_credit(ev, shares).unionByName(alone).groupBy("channel").agg(*[F.sum(n).alias(n) for n in shared])

    # One group per channel, a null channel included (grouping keeps null as one key).
    cols = ("last_touch_orders", "last_touch_revenue", "first_touch_orders", "first_touch_revenue",
            *shared)

    def widen(df):
        return df.select("channel", *[(F.col(c) if c in df.columns else F.lit(0)).cast(
            "long" if c.endswith("touch_orders") else "double").alias(c) for c in cols])

    stacked = widen(last).unionByName(widen(first)).unionByName(widen(split))
    return stacked.groupBy("channel").agg(*[F.sum(c).alias(c) for c in cols])
