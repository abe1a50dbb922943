"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Documents with equal shingle sets form a class first, so that copies cost one
row each from then on.  Classes that share a band of their signatures fall
into one bucket, buckets chain into candidate groups, and within a group the
full shingle sets decide: a breadth-first search links documents only by a
confirmed similarity, and compares none that are linked already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adyield.llm.batches import batched, texts
from adyield.llm.clusters import PAIR, bucket_stars, comparison_tasks, components
from adyield.llm.names import others, unused
from adyield.llm.shingles import described, set_hash, shingle_set
from adyield.session import materialize, stored

#: Shingles held by one comparison task; larger groups are compared in blocks.
TASK_SHINGLES = 2_000_000
DESCRIBED = "struct<n:bigint,hash:binary,bands:array<bigint>>"


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first position it is linked with, directly or through others.

    Two sets are linked if their common elements are at least ``percent`` of all
    their elements.  A set that has found its group is taken out, so that a
    dense group costs little more than one comparison for each member.
    """
    sizes = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(element.max() + 1, bool)
    group, rest, flat = np.arange(len(sets)), np.arange(len(sets)), element
    while len(rest):
        queue = [rest[0]]
        rest, flat = rest[1:], flat[sizes[rest[0]]:]
        while queue and len(rest):
            k = queue.pop()
            own = element[starts[k] : starts[k + 1]]
            marked[own] = True
            begins = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            common = np.add.reduceat(marked[flat], begins, dtype=np.int64)
            marked[own] = False
            linked = 100 * common >= percent * (sizes[k] + sizes[rest] - common)
            if linked.any():
                group[rest[linked]] = group[k]
                queue += rest[linked].tolist()
                flat, rest = flat[np.repeat(~linked, sizes[rest])], rest[~linked]
    return group


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per id: ``id_column``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased and split at white space.  Documents are linked if
    ``percent`` of all their distinct shingles are common to both;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the document that has it.  A text with fewer words than a shingle is one
    shingle; one without words, or null, is linked with nothing.  Of rows that
    repeat an id, the one with the fewest shingles counts, then the one with the
    smallest hash of them.  Rows without an id get no row.
    """
    base = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")

    def make():
        def apply(batch: pa.Array) -> pa.Array:
            n, hashes, bands = zip(*described(texts(batch), shingle_words), strict=True) if len(batch) else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(hashes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["n", "hash", "bands"])
        return apply

    rows = materialize(base.select("id", batched(make, DESCRIBED)("text").alias("d"))
                       .groupBy("id").agg(F.min("d").alias("d")).select("id", "d.*"))
    classes = rows.where("n > 0").groupBy("hash").agg(F.min(F.struct("id", "n", "bands")).alias("d")).select("hash", "d.*")
    candidates = components(bucket_stars(classes.select("id", F.explode("bands").alias("key"))))
    weighed = candidates.join(rows.select("id", F.col("n").alias("weight")), "id")

    def compare(group: pa.Table) -> pa.Table:
        sets: dict[int, np.ndarray] = {}
        for k, doc in zip(group["id"].to_pylist(), texts(group["text"]), strict=True):
            new = shingle_set(doc, shingle_words)
            sets[k] = min(sets.get(k, new), new, key=lambda s: (len(s), set_hash(s)))
        ids = np.array(sorted(sets))
        linked = link_sets([sets[k] for k in ids.tolist()], percent)
        other = np.flatnonzero(linked != np.arange(len(ids)))
        return pa.table({"a": ids[linked[other]], "b": ids[other]})

    tasks = comparison_tasks(weighed, TASK_SHINGLES).join(base, "id").select("component", "i", "j", "id", "text")
    # Written before they are joined: one task would otherwise run two Python workers, and hold the memory of both.
    linked = stored(tasks.groupBy("component", "i", "j").applyInArrow(compare, PAIR), "links")
    links = components(linked)
    named = classes.select("hash", "id").join(links, "id", "left").select("hash", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "hash", "left") \
        .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.col("component_id") == F.col(id_column))


def keep_one_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                  id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that :func:`near_duplicates` marks as kept, with their columns unchanged.

    Of rows that repeat an id the one with the smallest text stays; rows without
    an id all stay.
    """
    copies = near_duplicates(docs, shingle_words, percent, id_column, text).where("NOT kept").select(id_column)
    place, = unused(docs, "place")
    first = F.row_number().over(Window.partitionBy(id_column).orderBy(text))
    rest = docs.where(F.col(id_column).isNotNull()).join(copies, id_column, "left_anti") \
        .withColumn(place, first).where(F.col(place) == 1).select(*others(docs))
    return rest.unionByName(docs.where(F.col(id_column).isNull()))
