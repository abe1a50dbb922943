"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters gets a hash, and every ``WINDOW`` neighbouring
hashes leave their least one, the rightmost of equals, with its position.  Two
texts that share a passage of at least ``GRAM + WINDOW - 1`` characters share a
fingerprint entry for it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from adyield.llm import names
from adyield.llm.batches import batched, texts
from adyield.llm.shingles import mixed

#: Both are powers of two, since hashes and minima grow by doubling.  They are small so that short texts
#: share entries too: a common passage of 23 characters is enough.
GRAM, WINDOW = 8, 16
#: Rows whose fingerprints are held at once; these are longer than the texts.
ROWS = 500
#: Characters handled at once; positions are kept modulo this.
SEGMENT = 1 << 24
POSITION = np.uint64(SEGMENT - 1)


def winnow(text: str | None) -> np.ndarray:
    """The fingerprint's entries in order of position: 40 bits of hash, then 24 bits of position.

    A text shorter than ``GRAM`` has one entry for all of it, an empty or null one none.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    parts, step = [], SEGMENT - GRAM - WINDOW
    for begin in range(0, max(1, len(chars) - GRAM - WINDOW + 2), step):
        parts.append(_segment(chars[begin : begin + SEGMENT - 2], begin))
    found = np.concatenate(parts)
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found  # two segments may name one entry


def _segment(chars: np.ndarray, begin: int) -> np.ndarray:
    h = chars.astype(np.uint64) + np.uint64(1)
    if not len(h):
        return h
    width, power = 1, 0x9E3779B97F4A7C15
    while width < GRAM and len(h) > width:
        h = h[:-width] * np.uint64(power) + h[width:]
        width, power = 2 * width, power * power % (1 << 64)
    if width < GRAM:  # short: fold what is left into one hash
        folded = np.uint64(len(chars))
        for x in h:
            folded = mixed(np.array([folded ^ x]))[0]
        h = np.array([folded])
    places = np.arange(len(h), dtype=np.uint64)
    # Of equal hashes the rightmost must be the least, so positions count down.
    least = (mixed(h) & ~POSITION) | (POSITION - places)
    width = 1
    while width < WINDOW and len(least) > 1:
        shift = min(width, len(least) - 1)
        least = np.minimum(least[:-shift], least[shift:])
        width *= 2
    least = least[np.append(True, least[1:] != least[:-1])]
    return (least & ~POSITION) | (POSITION - (least & POSITION) + np.uint64(begin)) & POSITION


def printed(found: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits an entry, ten of hash and six of position."""
    return found.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two fingerprints' distinct hashes that both have, whatever their positions; 1 if both are empty."""
    a, b = (np.unique(x >> np.uint64(24)) for x in (a, b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    every = len(a) + len(b) - common
    return common / every if every else 1.0


def fingerprints(docs: DataFrame, text: str, others: Sequence[str] = (), shown: Sequence[str] = ()) -> DataFrame:
    """Replaces texts by ``fingerprint``, that of ``text``, and what it has in common with those of ``others``.

    ``likeness`` has a number from 0 to 1 for each of ``others``, and
    ``other_fingerprints`` the fingerprints of those that ``shown`` names.  The
    columns of the texts go, all others stay.  One call for all texts of a row
    takes one Python process a task, and rows don't wait for it in memory.  A
    null text is an empty one.
    """
    columns = [text, *others]
    kept = docs.select(*names.others(docs, *columns, "fingerprint", "other_fingerprints", "likeness"))
    results = [*kept.columns, "fingerprint", "other_fingerprints", "likeness"]

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = lru_cache(maxsize=4)(winnow)  # in a sorted table, the text beside a row is often the next row's own
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part, own, seen, near = batch.slice(begin, ROWS), [], [], []
                for row in zip(*(texts(part.column(k)) for k in range(len(columns))), strict=True):
                    found = [entries(t) for t in row]
                    own.append(printed(found[0]))
                    seen.append([printed(f) for c, f in zip(columns, found, strict=True) if c in shown])
                    near.append([likeness(found[0], f) for f in found[1:]])
                yield pa.record_batch([*part.columns[len(columns):], pa.array(own, pa.string()), pa.array(seen, pa.list_(pa.string())),
                                       pa.array(near, pa.list_(pa.float64()))], results)

    schema = StructType([*kept.schema, *StructType().add("fingerprint", "string").add("other_fingerprints", ArrayType(StringType())).add("likeness", ArrayType(DoubleType()))])
    given = [F.col(names.quoted(c)).alias(free) for c, free in zip(columns, names.unused(docs, *(f"text{k}" for k in range(len(columns)))), strict=True)]
    return docs.select(*given, *map(names.quoted, kept.columns)).mapInArrow(one, schema)


def with_next(docs: DataFrame, parts: int, id_column: str = "doc_id", text: str = "text", into: str = "next_text") -> DataFrame:
    """Adds the text of the next document in descending order of id; the first follows the last.

    Ids are cut into ``parts`` ranges, and each range also gets the first document
    of the range after it, so that ranges are read independently.  Rows without
    an id come last, rows that repeat an id in order of their texts.
    """
    key, at, following = names.unused(docs, "key", "at", "following")
    keyed = docs.withColumn(key, F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))))
    found = keyed.agg(F.percentile_approx(key, [k / parts for k in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    bounds = np.unique(np.array(found, np.int64))

    def part(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, ids)

    heads = keyed.select(key, batched(lambda: lambda ids: pa.array(part(ids.to_numpy())), "bigint")(key).alias("p")) \
        .groupBy("p").agg(F.max(key)).orderBy("p").collect()  # a row per range
    after = {top: heads[(k + 1) % len(heads)]["p"] for k, (_, top) in enumerate(heads)}

    def make():
        def ranges(ids: pa.Array) -> pa.Array:
            ids = ids.to_numpy()
            return pa.array([[(int(p), False), (after[i], True)] if i in after else [(int(p), False)] for i, p in zip(ids.tolist(), part(ids), strict=True)],
                            pa.list_(pa.struct([("p", pa.int64()), ("ahead", pa.bool_())])))
        return ranges

    order = Window.partitionBy(f"{at}.p").orderBy(f"{at}.ahead", F.desc(key), text)
    return keyed.withColumn(at, F.explode(batched(make, "array<struct<p:bigint,ahead:boolean>>")(key))) \
        .withColumn(following, F.lead(text).over(order)).where(~F.col(at)["ahead"]) \
        .select(*names.others(docs, into), F.col(following).alias(into))
