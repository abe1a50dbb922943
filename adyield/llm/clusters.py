"""Groups of similar items from shared bucket keys, without listing the pairs of a group.

1. ``bucket_stars`` ties every item of a bucket to the bucket's smallest id.
2. ``components`` turns ties into groups, each named by its smallest id.
3. ``comparison_tasks`` cuts the groups into tasks of bounded size, in which the
   caller compares the items exactly.

Ids are compared as 64-bit integers.

One key may hold a large share of all rows.  Such rows are only ever joined
with a table that was written before: adaptive execution splits a hot key of a
join if both sides come straight from a shuffle, but not beside an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.session import materialize, stored

PAIR = "a bigint, b bigint"


def bucket_stars(keys: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of each bucket's smallest id and every other id in it.

    ``keys`` has the columns ``id`` and ``key``.  Buckets with one id give nothing;
    a key that many ids share is reduced before the shuffle and split by the join.
    """
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    return keys.join(stored(shared, "shared-keys"), "key").where("a < id").select("a", F.col("id").alias("b")).distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one partition's pairs: ties each id to the smallest one it reaches here."""
    top: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := top.setdefault(x, x)) != x:
            top[x] = x = top[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
        if len(top) > 500_000:
            yield _pairs((find(x), x) for x in list(top))
            top = {}
    yield _pairs((find(x), x) for x in list(top))


def _pairs(found: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*((a, b) for a, b in found if a != b), strict=True) if (found := [p for p in found if p[0] != p[1]]) else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def components(pairs: DataFrame) -> DataFrame:
    """Each id of the pairs (a, b) with ``component``, the smallest id it reaches.

    Every partition first joins its own pairs by union-find.  Then, in rounds,
    all neighbours of an id are tied to the smallest of them, larger ids first
    and then smaller ones, until nothing changes; a group of any shape and size
    becomes a star in a number of rounds that grows with the logarithm of its
    size, and each round is written to the checkpoint folder.
    """
    ties = materialize(pairs.mapInArrow(_forest, PAIR).distinct())
    seen = None
    while True:
        both = ties.select("a", "b").union(ties.select(F.col("b"), F.col("a"))).toDF("u", "v")
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        larger = stored(both.where("v > u").join(least, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct(), "larger")
        least = stored(larger.groupBy("b").agg(F.min("a").alias("m")), "least")
        smaller = larger.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("x"))
        ties = materialize(smaller.where("m < x").select(F.col("m").alias("a"), F.col("x").alias("b")).distinct())
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    own = ties.select(F.col("a").alias("id")).distinct()
    return ties.select(F.col("b").alias("id"), F.col("a").alias("component")) \
        .union(own.select("id", F.col("id").alias("component")))


def comparison_tasks(members: DataFrame, limit: int) -> DataFrame:
    """``members`` (id, component, weight) with the tasks (``component``, ``i``, ``j``) each one has to appear in.

    A group that weighs up to ``limit`` is one task.  A heavier one is cut into
    blocks of about half that weight, and each pair of blocks ``i < j`` and each
    block alone, ``i = j``, is a task: every pair of items meets, and no task
    grows with its group.  ``block`` is the item's own.
    """
    weighed = stored(members.groupBy("component").agg(F.sum("weight").alias("all")), "weights")
    blocks = F.when(F.col("all") <= limit, 1).otherwise(F.ceil(F.col("all") * 2 / limit)).cast("int")
    return members.join(weighed, "component").withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")) \
        .select("id", "component", "i", "j", "block")
