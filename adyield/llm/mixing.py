"""Mixing sources to target weights by Poisson replication.

Each document appears as often as a Poisson draw says whose mean is its
source's target repetition rate.  The draw inverts the distribution at a number
hashed from the seed and the document's id, so it needs no state, comes out
the same when a task runs again, and doesn't depend on partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.names import others, unused
from adyield.session import stored


def unit_hash(*of: Column) -> Column:
    """A number in [0, 1) from the hash of ``of``."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... far enough for the rest to be below any hash's resolution.

    Terms are added as logarithms, so that large means don't underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20)
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1).cast("bigint"), last), start, step, lambda acc: acc["cdf"])


def repetition_rates(docs: DataFrame, flatten: float, epochs: float, source: str = "source") -> DataFrame:
    """Per source: ``documents``, ``weight`` (target share of the mixture) and ``rate`` (mean copies of a document).

    A source of n documents weighs n ** ``flatten``: 1 keeps the shares as they
    are, 0 makes all sources equal.  ``epochs`` is the size of the mixture in
    multiples of the input.  Null is a source of its own.
    """
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents")) \
        .withColumn("part", F.pow("documents", F.lit(flatten)))
    totals = counts.agg(F.sum("documents").alias("all"), F.sum("part").alias("parts"))
    return counts.crossJoin(totals).withColumn("weight", F.col("part") / F.col("parts")) \
        .withColumn("rate", F.col("weight") * F.col("all") * epochs / F.col("documents")) \
        .select("source", "documents", "weight", "rate")


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0, id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """Every document as often as its Poisson draw says, in one global random order.

    ``rates`` has ``source`` and ``rate``; documents of a source without a rate
    are left out.  ``copy`` numbers a document's copies from 1 and replaces a
    column of that name.  Rows that repeat an id draw the same count each.
    """
    key, cdf, drawn, copies, order = unused(docs, "key", "cdf", "drawn", "copies", "order")
    # Read again, its size is known: the planner broadcasts a small table and splits hot sources otherwise.
    steps = stored(rates.where("rate > 0").select(F.struct("source").alias(key), poisson_steps(F.col("rate")).alias(cdf)), "rates")
    return docs.withColumn(key, F.struct(F.col(source).alias("source"))).withColumn(drawn, unit_hash(F.lit(seed), F.col(id_column))) \
        .join(steps, key).withColumn(copies, F.size(F.filter(cdf, lambda p: p <= F.col(drawn)))).where(F.col(copies) > 0) \
        .select(*others(docs, "copy"), F.explode(F.sequence(F.lit(1), F.col(copies))).alias("copy")) \
        .withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(id_column), "copy")) \
        .repartition(order).sortWithinPartitions(order).drop(order)
