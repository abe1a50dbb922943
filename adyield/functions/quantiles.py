"""Exact and approximate percentiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in a single buffer.  :func:`exact_percentiles` instead finds the values at the
two ranks around ``p * (n - 1)`` with distributed passes over the value
column (persisted once, one double per row):

1. per group, ``n`` and a bracket ``[lo, hi]`` from ``percentile_approx`` whose
   rank-error bound puts the target ranks inside it (a group smaller than
   the sketch accuracy uses its whole value range);
2. the exact count of values below ``lo``, and the distinct values inside the
   bracket with their multiplicities (a partial aggregate, so a value held by
   a third of all rows collapses to one row before the shuffle);
3. a cumulative count over the bracket's few distinct values, ordered, to
   read off the values at the target ranks and interpolate linearly.

If a bracket ever misses its rank, that group is redone over its full value
range, so the answer is always exact.  The passes run when the function is
called and leave small scratch tables, so plans that use the result stay small.
Everything is kept in tables by group: nothing but a count reaches the driver,
however many groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.session import stored

#: Rank accuracy asked of ``percentile_approx`` for brackets: error <= n / ACCURACY.
ACCURACY = 20000


def _prob_name(p: float) -> str:
    return f"p{round(p * 100):02d}" if abs(p * 100 - round(p * 100)) < 1e-9 else f"p{p}"


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      names: Sequence[str] | None = None, kept: bool = False) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per group ``by``.

    Null values are ignored; null is a group.  Returns one row per group that has at least one
    value: the ``by`` columns, ``n``, and one column per probability (named by
    ``names`` or ``p25``-style) holding the value at position ``p * (n - 1)``
    of the group's sorted values, interpolated linearly.  The values are read
    several times and persisted for it, unless the caller has ``kept`` them.
    """
    names = list(names) if names else [_prob_name(p) for p in probs]
    group = F.struct(*[F.col(c).alias(f"b{k}") for k, c in enumerate(by)]) if by else F.lit(0)
    vals = df.where(F.col(value).isNotNull()).select(group.alias("g"), F.col(value).cast("double").alias("v"))
    if not kept:
        vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The sketch's rank error is at most n / ACCURACY; interpolation needs ranks
        # up to one below p * n.  A margin of 4 n / ACCURACY covers both once
        # n >= ACCURACY; smaller groups simply use their full value range.
        eps = 4.0 / ACCURACY
        stats = vals.groupBy("g").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
            F.percentile_approx("v", [max(0.0, p - eps) for p in probs], ACCURACY).alias("lo"),
            F.percentile_approx("v", [min(1.0, p + eps) for p in probs], ACCURACY).alias("hi"))
        small = F.col("n") < ACCURACY
        wanted = F.array(*[F.struct(
            F.lit(k).alias("k"), (F.lit(float(p)) * (F.col("n") - 1)).alias("pos"),
            F.when(small | F.lit(p <= eps), F.col("vmin")).otherwise(F.col("lo")[k]).alias("lo"),
            F.when(small | F.lit(p >= 1 - eps), F.col("vmax")).otherwise(F.col("hi")[k]).alias("hi")) for k, p in enumerate(probs)])
        # Read from files, their size is known: the planner broadcasts few targets and splits hot groups otherwise.
        targets = stored(stats.select("g", "n", "vmin", "vmax", F.explode(wanted).alias("t")).select("g", "n", "vmin", "vmax", "t.*"), "ranks")
        found = stored(_pick(vals, targets), "rank-values")
        if found.count() < targets.count():
            missed = targets.join(found, ["g", "k"], "left_anti").withColumns({"lo": F.col("vmin"), "hi": F.col("vmax")})
            found = found.unionByName(stored(_pick(vals, missed), "rank-values"))
    finally:
        if not kept:
            vals.unpersist()
    between = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    wide = targets.join(found, ["g", "k"]).groupBy("g").agg(
        F.first("n").alias("n"), *[F.max(F.when(F.col("k") == k, between)).alias(f"q{k}") for k in range(len(probs))])
    return wide.select(*[F.col("g")[f"b{k}"].alias(c) for k, c in enumerate(by)], "n", *[F.col(f"q{k}").alias(c) for k, c in enumerate(names)])


def _pick(vals: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows ``(g, k, v_lo, v_hi)``: the values at the ranks around ``pos``, for targets whose bracket holds both.

    One grouped count over the bracket, where every value below ``lo``
    collapses into a single "below" row per target, then a cumulative count
    over each target's few rows.
    """
    joined = vals.join(targets.select("g", "k", "pos", "lo", "hi"), "g")
    below = F.col("v") < F.col("lo")
    counts = joined.where(F.col("v") <= F.col("hi")) \
        .select("g", "k", "pos", below.alias("below"), F.when(~below, F.col("v")).alias("v")) \
        .groupBy("g", "k", "pos", "below", "v").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("g", "k").orderBy(F.col("below").desc(), F.col("v").asc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("last_rank", F.sum("cnt").over(w) - 1) \
        .withColumn("first_rank", F.col("last_rank") - F.col("cnt") + 1)

    def at(rank):
        return F.max(F.when(~F.col("below") & rank.between(F.col("first_rank"), F.col("last_rank")), F.col("v")))

    return ranked.groupBy("g", "k").agg(at(F.floor("pos")).alias("v_lo"), at(F.ceil("pos")).alias("v_hi")) \
        .where("v_lo IS NOT NULL AND v_hi IS NOT NULL")


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                       by: Sequence[str] = (), names: Sequence[str] | None = None,
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles with rank error at most ``n / accuracy`` (one pass, bounded memory)."""
    names = list(names) if names else [_prob_name(p) for p in probs]
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
