"""Channel credit from the order in which users visit through channels.

Every user's sessions are cut into journeys that end with an order or with the
user's last session.  Counting the steps between channels gives a Markov chain,
and a channel's credit is the share of orders that would be lost if each visit
through it ended the journey.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.operators.cleaning import UNKNOWN
from adyield.session import materialize

#: Ends of a journey, and its start, are steps without a channel.
START, ORDER, NONE = "start", "order", "none"


def journey_steps(visits: DataFrame) -> DataFrame:
    """Number of steps from one state to the next: ``kind``, ``source``, ``target``, ``steps``.

    ``visits`` has one row per session with ``user_id``, ``session_ts``,
    ``session_id``, ``channel`` and ``orders``.  ``kind`` is 'start' for a step
    into a channel that begins a journey, 'visit' between two channels, and
    'order' or 'none' for an end.  Sessions are ordered within a user's day, and
    the days are then joined by their last sessions, so that a user with very
    many sessions is spread over days instead of filling one task.
    """
    here = F.struct("session_ts", "session_id", "channel", (F.col("orders") > 0).alias("ordered"))
    by_day = Window.partitionBy("user_id", "day").orderBy("session_ts", "session_id")
    days = visits.select("user_id", F.to_date("session_ts").alias("day"), here.alias("here"), "session_ts", "session_id")
    within = days.withColumn("before", F.lag("here").over(by_day)).where(F.col("before").isNotNull()).select("before", "here")
    ends = days.groupBy("user_id", "day").agg(F.min("here").alias("here"), F.max("here").alias("last"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    ends = ends.withColumn("before", F.lag("last").over(by_user)).withColumn("final", F.lead("day").over(by_user).isNull())

    def step(kind, source, target):
        return F.struct(kind.alias("kind"), source.alias("source"), target.alias("target"))

    fresh = F.col("before").isNull() | F.col("before.ordered")
    entry = step(F.when(fresh, START).otherwise("visit"), F.when(~fresh, F.col("before.channel")), F.col("here.channel"))
    no_channel = F.lit(None).cast("string")
    given_up = F.col("final") & ~F.col("last.ordered")
    steps = within.select(entry.alias("step")) \
        .unionByName(ends.select(entry.alias("step"))) \
        .unionByName(ends.where(given_up).select(step(F.lit(NONE), F.col("last.channel"), no_channel).alias("step"))) \
        .unionByName(visits.where("orders > 0").select(step(F.lit(ORDER), F.col("channel"), no_channel).alias("step")))
    return steps.groupBy("step").agg(F.count(F.lit(1)).alias("steps")).select("step.*", "steps")


def removal_effects(steps: list[tuple]) -> dict[str, float | None]:
    """Per channel, the fraction of orders lost when every step into it ends the journey.

    ``steps`` are the rows of :func:`journey_steps`, at most one for each pair of
    channels.  What is lost is the chance of ever visiting the channel times
    the chance of an order from there on.
    """
    channels = sorted({c for _, source, target, _ in steps for c in (source, target) if c is not None})
    at = {c: k for k, c in enumerate(channels)}
    start, ordered, leaving = (np.zeros(len(at)) for _ in range(3))
    moves = np.zeros((len(at), len(at)))
    for kind, source, target, n in steps:
        if kind == START:
            start[at[target]] += n
            continue
        leaving[at[source]] += n
        if kind == ORDER:
            ordered[at[source]] += n
        elif kind != NONE:
            moves[at[source], at[target]] += n
    if not ordered.any():
        return dict.fromkeys(channels)
    visits = np.linalg.inv(np.eye(len(at)) - moves / leaving[:, None])  # expected visits to each channel from each other
    wins = visits @ (ordered / leaving)
    reach = start / start.sum() @ visits / np.diag(visits)
    return dict(zip(channels, (reach * wins / (start / start.sum() @ wins)).tolist()))


def data_driven_attribution(clean_sessions: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Per channel: removal effect, its share of all effects, and that share of all matched orders and revenue.

    Sessions without a channel or a known user take no part.  Without matched
    orders all four figures are null.
    """
    per_session = clean_orders.where(F.col("session_id").isNotNull()).groupBy("session_id") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_amount").alias("revenue"))
    visits = materialize(clean_sessions.where(F.col("channel").isNotNull() & (F.col("user_id") != UNKNOWN))
                         .select("user_id", "session_ts", "session_id", "channel")
                         .join(per_session, "session_id", "left").fillna(0, ["orders"]).fillna(0.0, ["revenue"]))
    effects = removal_effects([tuple(r) for r in journey_steps(visits).collect()])  # bounded by pairs of channels
    whole = sum(e or 0.0 for e in effects.values())
    rows = [(c, e, e / whole if whole else None) for c, e in effects.items()]
    shares = clean_sessions.sparkSession.createDataFrame(rows, "channel string, removal_effect double, credit_share double")
    totals = visits.agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    return shares.crossJoin(F.broadcast(totals)).select(
        "channel", "removal_effect", "credit_share", (F.col("credit_share") * F.col("orders")).alias("credited_orders"),
        (F.col("credit_share") * F.col("revenue")).alias("credited_revenue"))
