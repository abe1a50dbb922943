"""Cleaning of the raw inputs.

Sessions and orders arrive more than once (exact copies and later re-sends);
the earliest-ingested row of each key wins.  The dedup is a
``row_number() == 1`` window, which Spark plans with a partial group limit
before the shuffle, so copies are dropped map-side and a key with very many
copies never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.functions.columns import flag, normalize_label

UNKNOWN = "Unknown"


def keep_earliest(df: DataFrame, keys: Sequence[str], order_by: str = "ingested_at") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by``.

    Rows tied on ``order_by`` must be identical for the choice to be
    deterministic; the inputs guarantee that.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id with filled and normalised labels.

    A missing user becomes ``'Unknown'``; a missing device becomes
    ``'Unknown'`` and is then lower-cased like every device and channel, so
    it reads ``'unknown'``.  A missing channel stays null.  Extra input
    columns pass through.
    """
    first = keep_earliest(sessions, ["session_id"])
    out = first.withColumn("user_id", F.coalesce(F.col("user_id"), F.lit(UNKNOWN))) \
        .withColumn("device", normalize_label(F.coalesce(F.col("device"), F.lit(UNKNOWN)))) \
        .withColumn("channel", normalize_label("channel"))
    return out


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id, buyer filled with ``'Unknown'``, net-above-gross flagged (kept)."""
    first = keep_earliest(orders, ["order_id"])
    cols = [c for c in first.columns if c != "ingested_at"]
    return first.withColumn("user_id", F.coalesce(F.col("user_id"), F.lit(UNKNOWN))) \
        .withColumn("net_gt_gross_flag", flag(F.col("net_amount") > F.col("gross_amount"))) \
        .select(*cols, "net_gt_gross_flag")


AD_SPEND_COLUMNS = ("date", "campaign_id", "channel", "spend", "impressions", "clicks", "promo_flag")


def clean_ad_spend(spend: DataFrame) -> DataFrame:
    """Drop rows identical in all seven columns, then normalise the channel label.

    The channel is compared as stored during the dedup, so copies that only
    differ in case or padding both survive; the spend table has no key.
    """
    distinct = spend.select(*AD_SPEND_COLUMNS).dropDuplicates()
    return distinct.withColumn("channel", normalize_label("channel"))
