"""Near-duplicate vectors by random-hyperplane hashing in several tables.

Vectors on the same sides of all hyperplanes of a table share a bucket there.
Within each bucket all vectors are compared by exact cosines, and only links
confirmed so join into components.  A component's vectors are then compared
with each other once more, which counts every link of each.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from adyield.llm.batches import batched
from adyield.llm.clusters import PAIR, comparison_tasks, components
from adyield.llm.shingles import mixed
from adyield.session import materialize

#: Vectors that evenly filled buckets hold at most; more vectors get more hyperplanes instead.
BUCKET_VECTORS = 512
#: Largest chance that a pair at the least cosine shares no bucket, whatever the number of vectors.
MISSED = 1e-4
#: Vectors compared in one task at most; larger buckets and components are compared in blocks.
TASK_VECTORS = 2000


@lru_cache(maxsize=4)
def _planes(dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, count))


def layout(count: int, least: float) -> tuple[int, int]:
    """Tables, and hyperplanes in each, for ``count`` vectors: the more planes split a pair, the more tables try it."""
    bits = max(0, math.ceil(math.log2(max(1, count) / BUCKET_VECTORS)))
    shared = (1 - math.acos(least) / math.pi) ** bits
    return (1 if shared >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log1p(-shared))), bits


def table_keys(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """One bucket key per table for each row of ``vectors``."""
    sides = (vectors @ _planes(vectors.shape[1], tables * bits) > 0).reshape(len(vectors), tables, bits)
    bucket = sides @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
    names = np.uint64(vectors.shape[1]) << np.uint64(32) | np.arange(tables, dtype=np.uint64)
    return mixed(mixed(names) + bucket).view(np.int64)


def unit_vectors(vectors: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """``rows`` vectors of one length, each divided by its norm, which may exceed the range of numbers."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    unit = flat.flatten().to_numpy().astype(np.float64).reshape(rows, -1)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def link_vectors(unit: np.ndarray, least: float) -> np.ndarray:
    """For each unit vector, the first position it reaches by cosines of at least ``least``."""
    near = np.concatenate([unit[k : k + 500] @ unit.T >= least for k in range(0, len(unit), 500)])
    group, free = np.arange(len(unit)), np.ones(len(unit), bool)
    for first in np.flatnonzero(near.sum(axis=1) > 1).tolist():
        queue = [first] if free[first] else []
        free[first] = False
        while queue:
            linked = np.flatnonzero(near[queue.pop()] & free)
            group[linked], free[linked] = first, False
            queue += linked.tolist()
    return group


def near_vectors(vectors: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``id_column``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, and ``kept`` marks it.  A
    vector that is null, zero, or has a null or non-finite component is linked
    with nothing, and neither are vectors of different lengths.  Rows that
    repeat an id count as rows of their own in ``n_links``.
    """
    single = vectors.schema[vector].dataType.elementType == FloatType()
    v = F.transform(vector, lambda x: x.cast("float" if single else "double"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = materialize(vectors.select(F.col(id_column).cast("bigint").alias("id"), v.alias("v"))
                       .withColumn("v", F.when(sound, F.col("v"))))
    # Equal vectors are one item from here on.
    items = materialize(rows.where("v IS NOT NULL AND id IS NOT NULL").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    tables, bits = layout(items.count(), least)

    def make():
        def keys(batch: pa.Array) -> pa.Array:
            out: list = [None] * len(batch)
            sizes = batch.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                values = unit_vectors(batch.take(pa.array(own)), len(own))
                for begin in range(0, len(own), 500):
                    for k, found in zip(own[begin : begin + 500], table_keys(values[begin : begin + 500], tables, bits), strict=True):
                        out[k] = found
            return pa.array(out, pa.list_(pa.int64()))
        return keys

    def link(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        first = link_vectors(unit_vectors(group["v"], len(ids)), least)
        other = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[first[other]], "b": ids[other]})

    def count(group: pa.Table) -> pa.Table:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        unit = unit_vectors(group["v"], len(ids))
        alone = group["i"][0].as_py() == group["j"][0].as_py()
        links = np.zeros(len(ids), np.int64)
        for k in range(0, len(ids), 500):
            near = unit[k : k + 500] @ unit.T >= least
            # Pairs within a block belong to the task of that block alone.
            near &= (block[k : k + 500, None] == block) == alone
            near[np.arange(len(near)), np.arange(k, k + len(near))] = False
            links[k : k + 500] = near @ copies
        return pa.table({"id": ids, "links": links})

    def tasks(members: DataFrame) -> GroupedData:
        placed = comparison_tasks(members.withColumn("weight", F.lit(1)), TASK_VECTORS)
        return placed.join(items, "id").withColumn("size", F.size("v")).groupBy("component", "i", "j", "size")

    buckets = items.select("id", F.explode(batched(make, "array<bigint>")("v")).alias("component"))
    groups = components(tasks(buckets).applyInArrow(link, PAIR))
    links = tasks(groups).applyInArrow(count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))
    named = items.join(links, "id", "left").join(groups, "id", "left") \
        .select("v", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "v", "left") \
        .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.col("component_id") == F.col(id_column))
