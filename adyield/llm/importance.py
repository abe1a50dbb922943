"""A quality classifier by importance resampling.

Two generative n-gram models, one of good labelled text and one of the raw
corpus, give each document a log importance weight: how much more likely it is
as good text than as raw text.  Both models predict a byte from the three
before it, so the weight judges how text goes on, not which language it is in.
Adding Gumbel noise and keeping the k largest draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.functions.quantiles import exact_percentiles
from adyield.llm.batches import batched, texts
from adyield.llm.mixing import unit_hash
from adyield.session import materialize

#: Hash buckets of the three bytes before, and of the byte that follows them.
BEFORE_BITS, NEXT_BITS = 10, 6
GRAMS = 1 << BEFORE_BITS + NEXT_BITS
#: Labelled documents of each label that models and cut learn from at most, those with the least hashes.
LABELLED = 20_000
#: How much good text must follow a context to outweigh the raw model's prediction there.
PRIOR = 1000


def grams(text: str | None) -> tuple[np.ndarray, int, int]:
    """The buckets of all byte 4-grams, and how many words repeat and don't repeat the one before."""
    data = (text or "").encode()
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) > 3:
        spread = np.uint32(2654435761)
        before = (b[:-3] | b[1:-2] << 8 | b[2:-1] << 16) * spread >> np.uint32(32 - BEFORE_BITS)
        b = before << np.uint32(NEXT_BITS) | b[3:] * spread >> np.uint32(32 - NEXT_BITS)
    else:
        b = b[:0]
    found = data.split()
    again = sum(map(eq, found, found[1:]))
    return b, again, max(0, len(found) - 1) - again


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one partition added up: bucket, count in all text, count in good text."""
    count = np.zeros((2, GRAMS + 2), np.int64)
    for batch in batches:
        for text, good in zip(texts(batch["text"]), batch["good"].to_pylist(), strict=True):
            buckets, again, other = grams(text)
            own = np.append(np.bincount(buckets, minlength=GRAMS), [again, other])
            count[0] += own
            if good:
                count[1] += own
    full = np.flatnonzero(count[0])
    yield pa.record_batch([pa.array(full), pa.array(count[0][full]), pa.array(count[1][full])], ["bucket", "raw", "good"])


def log_ratios(marked: DataFrame) -> np.ndarray:
    """ln P(next | before, good text) - ln P(next | before, raw text) for each bucket.

    ``marked`` has ``text`` and ``good``.  Where good text says little, its model
    follows the raw one and the ratio is near 0.
    """
    rows = marked.mapInArrow(_histogram, "bucket bigint, raw bigint, good bigint") \
        .groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect()  # a row per bucket at most
    count = np.zeros((2, GRAMS + 2))
    for bucket, *n in rows:
        count[:, bucket] = n

    def conditional(raw: np.ndarray, good: np.ndarray) -> np.ndarray:
        raw = (raw + 0.01) / (raw + 0.01).sum(axis=-1, keepdims=True)
        return np.log((good + PRIOR * raw) / (good.sum(axis=-1, keepdims=True) + PRIOR) / raw)

    by_context = count[:, :GRAMS].reshape(2, -1, 1 << NEXT_BITS)
    return np.append(conditional(*by_context).ravel(), conditional(*count[:, GRAMS:]))


def weigh(docs: DataFrame, ratios: np.ndarray, text: str = "text", into: str = "log_weight") -> DataFrame:
    """Adds each document's log importance weight; a text without n-grams or word pairs weighs 0."""
    def weight(doc: str | None) -> float:
        buckets, again, other = grams(doc)
        return float(ratios[buckets].sum() + again * ratios[-2] + other * ratios[-1])

    def make():
        return lambda batch: pa.array([weight(t) for t in texts(batch)], pa.float64())

    return docs.withColumn(into, batched(make, "double")(F.col(text)))


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that tells the two sets apart with the fewest errors, midway in its gap; 0 if one is empty."""
    if not len(good) or not len(bad):
        return 0.0
    at = np.unique(np.concatenate([good, bad]))
    wrong = np.searchsorted(np.sort(good), at) + len(bad) - np.searchsorted(np.sort(bad), at)
    k = int(np.argmin(wrong))
    return float(at[k] if k == 0 else (at[k - 1] + at[k]) / 2)


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0,
             id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``k`` documents drawn by importance, with ``log_weight`` and ``sample_key`` added.

    ``labels`` has ``id_column`` and a boolean ``good``; up to ``LABELLED`` rows of
    either value are used, null ones never.  Without ``k``, the draw is as large
    as the number of documents that weigh more than the cut that best tells good
    labelled text from bad.  Repeated rows have equal keys; if the last place
    falls among them, all of them stay.  An empty table gives an empty result.
    """
    def some(good: bool) -> DataFrame:
        return labels.where(F.col("good") == good).where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.first("good").alias("_good")) \
            .orderBy(F.xxhash64(id_column), id_column).limit(LABELLED)

    known = F.broadcast(some(True).union(some(False)).dropDuplicates([id_column]))
    marked = docs.select(id_column, F.col(text).alias("text")).join(known, id_column, "left").withColumnRenamed("_good", "good")
    ratios = log_ratios(marked.select("text", "good"))

    def keyed(rows: DataFrame, text: str) -> DataFrame:
        noise = -F.log(-F.log(unit_hash(F.lit(seed), F.col(id_column)) + F.lit(2.0 ** -54)))
        return weigh(rows, ratios, text).withColumn("sample_key", F.col("log_weight") + noise)

    keys = materialize(keyed(marked, "text").select("log_weight", "sample_key", "good"))
    n = keys.count()
    if k is None:
        sample = keys.where("good IS NOT NULL").select("log_weight", "good").toPandas()  # labelled rows, bounded above
        cut = best_cut(*(sample["log_weight"][sample["good"] == g].to_numpy() for g in (True, False)))
        k = keys.where(F.col("log_weight") >= cut).count()
    if k >= n:
        return keyed(docs, text)
    if k <= 0:
        return keyed(docs, text).where("false")
    last = exact_percentiles(keys, "sample_key", [(n - k - 0.5) / (n - 1)], names=["key"]).first()["key"]
    return keyed(docs, text).where(F.col("sample_key") >= last)
