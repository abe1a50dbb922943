"""Ranked lexical search for a set of texts, as a pipeline of term owners.

The terms that the items ask for are dealt to ``OWNERS`` owners, rare ones to
the first.  A bundle of items visits one owner after the other, for each shard
of the documents on its own: it meets the owner's postings by a cogroup, adds
what they contribute to its sparse scores of documents, and carries these on.
Common terms come last, where the best documents are chosen at once, so scores
that nearly all documents have never travel.  All contributions are integers,
and none is left out.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from adyield.llm.batches import LOWER, texts
from adyield.session import stored

#: Bytes of a term: ASCII letters and digits, and all of other characters; A-Z in lower case.
TERM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)
OWNERS = 3
#: An owner's terms are in at most one of so many documents; the last one has the rest.
RARE = (256, 32)
#: Items of a bundle, and documents of a shard in a large corpus: their scores fill one table of a task.
BUNDLE_ITEMS, SHARD_DOCS = 200, 20_000
#: Postings handed on at once.
FLUSH = 200_000
POSTING = "row bigint, id bigint, term binary, times bigint, terms bigint"
#: What an item asks for, a score on its way, a bundle in a shard, and what leaves the last owner.
REQUEST = pa.struct({"item": pa.int64(), "term": pa.int64(), "owner": pa.int32(), "weight": pa.int64()})
SCORE = pa.struct({"item": pa.int32(), "place": pa.int32(), "score": pa.int64()})
BUNDLE = pa.schema({"bundle": pa.int32(), "shard": pa.int32(), "items": pa.list_(pa.int64()), "requests": pa.list_(REQUEST), "scores": pa.list_(SCORE)})
FOUND = pa.schema({"item": pa.int64(), "row": pa.int64(), "id": pa.int64(), "score": pa.int64()})


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A posting for each distinct term of a text, and one with an empty term for the text itself.

    Texts without terms have neither.
    """
    rows, names, terms, times, lengths = [], [], [], [], []

    def flush() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(rows, pa.int64()), pa.array(names, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.int64()),
                               pa.array(lengths, pa.int64())], ["row", "id", "term", "times", "terms"])
        for held in (rows, names, terms, times, lengths):
            held.clear()
        return out

    for batch in batches:
        for row, name, text in zip(batch["row"].to_pylist(), batch["id"].to_pylist(), texts(batch["text"]), strict=True):
            found = text.encode().translate(TERM).split() if text else []
            if found:
                counts = Counter(found)
                terms += [b"", *counts]
                times += [len(found), *counts.values()]
                for held, value in ((rows, row), (names, name), (lengths, len(found))):
                    held += [value] * (len(counts) + 1)
                if len(rows) > FLUSH:
                    yield flush()
    yield flush()


def _postings(table: DataFrame, id_column: str, text: str) -> DataFrame:
    own = table.where(F.col(id_column).isNotNull()).select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
    return own.mapInArrow(_scan, POSTING)


def _lists(values: pa.StructArray, row: dict, into: str) -> dict:
    return row | {into: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)}


def _visit(owner: int, last: bool, top: int):
    """What happens to a bundle at an owner, in one shard of the documents."""
    def visit(bundle: pa.Table, found: pa.Table) -> pa.Table:
        term, rows, names, base = (found[c].to_numpy() for c in ("term", "row", "id", "base"))
        shard = np.flatnonzero(term == 0)
        if not len(bundle) or not len(shard):
            return (FOUND if last else BUNDLE).empty_table()
        shard = shard[np.argsort(rows[shard])]
        requests, carried = (bundle[c].combine_chunks().flatten() for c in ("requests", "scores"))
        items = bundle["items"].combine_chunks().flatten().to_numpy()
        score = np.zeros((len(items), len(shard)), np.int64)
        score[carried.field("item").to_numpy(), carried.field("place").to_numpy()] = carried.field("score").to_numpy()

        here = requests.field("owner").to_numpy() == owner
        asked, weights = (requests.field(c).to_numpy()[here] for c in ("term", "weight"))
        places = np.searchsorted(items, requests.field("item").to_numpy()[here])
        order = np.argsort(term, kind="stable")
        term, base, documents = term[order], base[order], np.searchsorted(rows[shard], rows[order])
        spans = zip(places.tolist(), weights.tolist(), np.searchsorted(term, asked).tolist(), np.searchsorted(term, asked, "right").tolist(), strict=True)
        for item, weight, begin, end in spans:
            if begin < end:
                score[item, documents[begin:end]] += weight * base[begin:end]

        if last:
            held = [d[np.lexsort((rows[shard[d]], names[shard[d]], -s[d]))[:top]] for s in score for d in [_leading(s, top)]]
            item, place = np.repeat(np.arange(len(items)), [len(h) for h in held]), np.concatenate(held)
            return pa.table({"item": items[item], "row": rows[shard[place]], "id": names[shard[place]], "score": score[item, place]})
        item, place = np.nonzero(score)
        sparse = pa.StructArray.from_arrays([pa.array(item, pa.int32()), pa.array(place, pa.int32()), pa.array(score[item, place])], ["item", "place", "score"])
        columns = {c: bundle[c] for c in ("bundle", "shard", "items")}
        return pa.table(_lists(sparse, _lists(requests.filter(pa.array(~here)), columns, "requests"), "scores"))

    return visit


def _leading(score: np.ndarray, top: int) -> np.ndarray:
    """Places of all scores above 0 that aren't below the ``top``-th highest."""
    least = np.partition(score, -top)[-top] if len(score) > top else 1
    return np.flatnonzero(score >= max(1, least))


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_column: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``top`` best documents for each item: ``item_id``, ``rank`` from 1, ``id_column`` and ``score``.

    A term is a run of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased.  A term in ``df`` of N documents weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``, and adds to a document's score its
    weight times ``10^9 tf div (1000 tf + 8 m)``, where m = 25 + 75 times the
    document's length over the mean length, rounded down.  Terms that an item
    repeats count as often.  Equal scores stand in order of id, scores of 0 are left
    out, so an item may have fewer documents, or none.

    Null and empty texts match nothing and don't count as documents; nor do rows
    without an id.  Rows that repeat an id are documents of their own.  Of items
    that repeat an id the one with the smallest text counts; null is an id too.
    """
    spark = docs.sparkSession
    asked = stored(items.groupBy(F.col(item_id).alias("name")).agg(F.min(text).alias("text")).withColumn("id", F.monotonically_increasing_id()), "search-items")
    wanted = stored(_postings(asked, "id", "text").select(F.col("id").alias("item"), "term", "times"), "search-requests")
    number = F.when(F.length("term") > 0, F.monotonically_increasing_id() + 1).otherwise(0)
    terms = stored(wanted.select("term").distinct().select("term", number.alias("number")), "search-terms")
    # Read from files, the terms' size is known: the planner broadcasts a small table and splits frequent terms otherwise.
    found = stored(_postings(docs, id_column, text).join(terms, "term").select("row", "id", F.col("number").alias("term"), "times", "terms"), "search-postings")
    n, length = found.where("term = 0").agg(F.count("*"), F.sum("terms")).first()

    df = F.count("*")
    owner = F.lit(OWNERS - 1)
    for k in reversed(range(OWNERS - 1)):
        owner = F.when(df * RARE[k] <= n, k).otherwise(owner)
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * df + 1))).cast("bigint")
    owners = stored(found.where("term > 0").groupBy("term").agg(weight.alias("weight"), owner.alias("owner")), "search-owners")
    m = F.expr(f"25 + (75 * terms * {n}L) div {length or 1}L")
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // SHARD_DOCS)
    bundles = -(-asked.count() // BUNDLE_ITEMS) or 1

    def shard(row: Column) -> Column:
        return F.pmod(F.xxhash64(row), F.lit(shards)).cast("int")

    bundle = from_arrow_schema(BUNDLE)
    every = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))
    weighed = found.withColumn("m", m).withColumn("base", F.expr("(1000000000 * times) div (1000 * times + 8 * m)")) \
        .join(owners.select("term", "owner"), "term", "left") \
        .select(every.alias("bundle"), shard(F.col("row")).alias("shard"), "row", "id", "term", "base", "owner")
    requests = wanted.join(terms, "term").select("item", F.col("number").alias("term"), "times").join(owners, "term") \
        .select(F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle"),
                F.struct("item", "term", "owner", (F.col("weight") * F.col("times")).alias("weight")).alias("request"))
    state = requests.groupBy("bundle").agg(F.collect_list("request").alias("requests")) \
        .select("bundle", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.array_sort(F.array_distinct("requests.item")).alias("items"),
                "requests", F.array().cast(bundle["scores"].dataType).alias("scores"))
    for k in range(OWNERS):
        last = k == OWNERS - 1
        own = weighed.where((F.col("term") == 0) | (F.col("owner") == k)).drop("owner")
        state = state.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard")).applyInArrow(_visit(k, last, top), from_arrow_schema(FOUND) if last else bundle)

    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id", "row"))
    best = state.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(asked.select(F.col("id").alias("item"), "name"), "item") \
        .select(F.col("name").alias(item_id), "rank", F.col("id").alias(id_column), "score")
