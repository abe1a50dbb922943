"""A language model over subword lattices.

A word can be cut into vocabulary pieces in many ways.  Its probability is the
sum over all of them, each the product of its pieces' probabilities, and a
forward recursion adds them up in log space.  The vocabulary and its starting
scores come from an existing tokenizer file; how often each piece is used is
learned from the corpus, by the expected counts of one pass over its words.  In
a second score, words of the training texts are pieces of their own too, as
likely as they are frequent there.

Words and their counts grow with the corpus, so they never meet in one place:
texts are dealt into blocks, each block asks for the scores of the words it
holds, and gets those alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from adyield.llm.batches import batched, texts, words
from adyield.session import materialize

END = "\n"  # stands for the end of a text; no word contains it
#: Words of a block of texts, on average.
BLOCK_WORDS = 1_000_000
#: Distinct words a counting task holds before it passes them on.
HELD_WORDS = 200_000
#: Characters of a word whose pieces are held at once; a text without spaces is one word.
HELD_CHARACTERS = 10_000
#: Words whose lattices are summed together, and characters from which a word is summed on its own.
GROUP_WORDS, LONG_WORD = 4000, 64


class Edges(NamedTuple):
    """The pieces that fit into some words, in order of their start in the word.

    A word of n characters has n + 1 nodes; a piece leads from node ``start`` to
    node ``end``.  ``piece`` is its place in ``Lattice.prefixes``, or for a
    character outside the vocabulary the number of prefixes plus its code.
    """

    first: np.ndarray  # each word's first node
    last: np.ndarray
    offset: np.ndarray  # of each node in its word
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray


def steps(offsets: np.ndarray) -> Iterator[slice]:
    """Runs of equal values in ascending order."""
    bounds = np.flatnonzero(np.diff(offsets, prepend=-1, append=-1)).tolist()
    return map(slice, bounds, bounds[1:])


class Lattice:
    """Piece log probabilities, and sums over all segmentations of a word.

    Many words are summed together, one character of each in a step.  Their
    pieces are found by extending prefixes of pieces, so a start is given up as
    soon as no piece goes on like the word.
    """

    def __init__(self, log_p: dict[str, float]):
        self.log_p = log_p
        self.longest = max(map(len, log_p))
        self.prefixes = ["", *dict.fromkeys(p[:k] for p in log_p for k in range(1, len(p) + 1))]
        place = {p: k for k, p in enumerate(self.prefixes)}
        keys = np.array([place[p[:-1]] << 21 | ord(p[-1]) for p in self.prefixes[1:]], np.int64)
        order = np.argsort(keys)
        self.keys, self.longer = keys[order], order + 1  # a prefix and a character, and the prefix they make
        self.prefix_log_p = np.array([log_p.get(p, np.nan) for p in self.prefixes])  # nan: no piece itself

    def _bytes_log_p(self, character: str) -> float:
        return sum(self.log_p.get(f"<0x{b:02X}>", -20.0) for b in character.encode())

    def all_edges(self, found: list[str]) -> Edges:
        size = np.fromiter(map(len, found), np.int64, len(found))
        codes = np.frombuffer("".join(found).encode("utf-32-le"), "<u4").astype(np.int64)
        first = np.cumsum(size + 1) - size - 1
        offset = np.arange(len(codes) + len(found)) - np.repeat(first, size + 1)
        node = np.delete(np.arange(len(offset)), first + size)  # of each character
        left = np.repeat(size, size) - offset[node]
        live, prefix, parts = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        unknown = np.ones(len(codes), bool)
        for length in range(1, self.longest + 1):
            key = prefix << 21 | codes[live + length - 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[at] == key
            live, prefix = live[fits], self.longer[at[fits]]
            whole = ~np.isnan(self.prefix_log_p[prefix])
            begin, piece = live[whole], prefix[whole]
            parts.append((node[begin], node[begin] + length, piece, self.prefix_log_p[piece]))
            if length == 1:
                unknown[begin] = False
            more = left[live] > length
            live, prefix = live[more], prefix[more]
            if not len(live):
                break
        alone = np.flatnonzero(unknown)
        distinct, which = np.unique(codes[alone], return_inverse=True)
        spelt = np.array([self._bytes_log_p(chr(c)) for c in distinct.tolist()], float)
        parts.append((node[alone], node[alone] + 1, len(self.prefixes) + codes[alone], spelt[which]))
        start, end, piece, log_p = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(offset[start], kind="stable")
        return Edges(first, first + size, offset, start[order], end[order], piece[order], log_p[order])

    @staticmethod
    def all_forward(e: Edges) -> np.ndarray:
        """Log of the summed probabilities of all segmentations up to each node."""
        total = np.full(len(e.offset), -np.inf)
        total[e.first] = 0.0
        for step in steps(e.offset[e.start]):  # pieces with equal starts in their words have different ends
            end = e.end[step]
            total[end] = np.logaddexp(total[end], total[e.start[step]] + e.log_p[step])
        return total

    def log_probabilities(self, found: list[str]) -> np.ndarray:
        """:meth:`log_probability` of each word."""
        out = np.zeros(len(found))
        short = [k for k, w in enumerate(found) if len(w) < LONG_WORD]
        for k in range(0, len(short), GROUP_WORDS):
            edges = self.all_edges([found[i] for i in short[k : k + GROUP_WORDS]])
            out[short[k : k + GROUP_WORDS]] = self.all_forward(edges)[edges.last]
        for k, w in enumerate(found):
            if len(w) >= LONG_WORD:
                out[k] = self.log_probability(w)
        return out

    def expect_all(self, found: list[str], times: list[int], into: Counter) -> None:
        """:meth:`expect` for each word."""
        short = [k for k, w in enumerate(found) if len(w) < LONG_WORD]
        for k in range(0, len(short), GROUP_WORDS):
            some = short[k : k + GROUP_WORDS]
            e = self.all_edges([found[i] for i in some])
            total, reach = self.all_forward(e), np.zeros(len(e.offset))
            reach[e.last] = [times[i] for i in some]
            order = np.argsort(e.offset[e.end], kind="stable")
            start, end = e.start[order], e.end[order]
            share = np.exp(total[start] + e.log_p[order] - total[end])
            for step in reversed(list(steps(e.offset[end]))):  # pieces with equal ends in their words have different starts
                share[step] *= reach[end[step]]
                reach[start[step]] += share[step]
            used, which = np.unique(e.piece[order], return_inverse=True)
            for piece, uses in zip(used.tolist(), np.bincount(which, share, len(used)).tolist(), strict=True):
                if piece < len(self.prefixes):
                    into[self.prefixes[piece]] += uses
                else:
                    into.update(dict.fromkeys((f"<0x{b:02X}>" for b in chr(piece - len(self.prefixes)).encode()), uses))
        for w, n in zip(found, times, strict=True):
            if len(w) >= LONG_WORD:
                self.expect(w, into, n)

    def edges(self, word: str, first: int = 1, last: int | None = None) -> Iterator[list[tuple[int, str, float]]]:
        """For each end from ``first`` to ``last``, the pieces that end there: start, piece, log probability.

        A character outside the vocabulary is spelled by its bytes.
        """
        get, longest = self.log_p.get, self.longest
        for end in range(first, (len(word) if last is None else last) + 1):
            found = [(s, p, q) for s in range(max(0, end - longest), end) if (q := get(p := word[s:end])) is not None]
            if not found or found[-1][0] != end - 1:
                found.append((end - 1, "", self._bytes_log_p(word[end - 1])))
            yield found

    def forward(self, edges: Iterable[list[tuple[int, str, float]]]) -> list[float]:
        """Log of the summed probabilities of all segmentations up to each position."""
        total = [0.0]
        for found in edges:
            if len(found) == 1:
                total.append(total[found[0][0]] + found[0][2])
            else:
                terms = [total[s] + q for s, _, q in found]
                top = max(terms)
                total.append(top + math.log(sum([math.exp(t - top) for t in terms])))
        return total

    def log_probability(self, word: str) -> float:
        return self.forward(self.edges(word))[-1]

    def expect(self, word: str, into: Counter, times: int = 1) -> None:
        """Adds how often each piece is used in ``times`` such words, weighing all segmentations."""
        held = list(self.edges(word)) if len(word) <= HELD_CHARACTERS else None
        total = self.forward(held or self.edges(word))
        reach = [0.0] * len(word) + [float(times)]  # words whose segmentation passes each position
        for last in range(len(word), 0, -HELD_CHARACTERS):
            part = held or list(self.edges(word, max(1, last - HELD_CHARACTERS + 1), last))
            for end, found in zip(range(last, 0, -1), reversed(part), strict=False):
                if reach[end]:
                    for start, piece, q in found:
                        share = reach[end] * math.exp(total[start] + q - total[end])
                        reach[start] += share
                        if piece:
                            into[piece] += share
                        else:
                            into.update(dict.fromkeys((f"<0x{b:02X}>" for b in word[start].encode()), share))


def vocabulary(model: bytes) -> dict[str, float]:
    """Piece log probabilities of a SentencePiece file's content.

    A unigram file has them as scores.  A BPE file's scores only rank its
    pieces, so the piece of rank r gets a probability in proportion to 1 / r.
    """
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    pieces = [i for i in range(loaded.get_piece_size()) if not loaded.is_control(i) and not loaded.is_unknown(i)]
    if spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.UNIGRAM:
        raw = {loaded.id_to_piece(i): loaded.get_score(i) for i in pieces}
    else:
        raw = {loaded.id_to_piece(i): -math.log(k) for k, i in enumerate(pieces, 1)}
    raw[END] = max(raw.values())
    total = math.log(sum(map(math.exp, raw.values())))
    return {p: s - total for p, s in raw.items()}


def spelled(word: bytes) -> str:
    return "▁" + word.decode() if word != END.encode() else END


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words with their occurrences in texts to learn from, and in all."""
    learned, every = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        found = list(every)
        return pa.record_batch([pa.array(found, pa.binary()), pa.array([learned[w] for w in found], pa.int64()),
                                pa.array(list(every.values()), pa.int64())], ["word", "learned", "every"])

    for batch in batches:
        for text, learn in zip(texts(batch["text"]), batch["learn"].to_pylist(), strict=True):
            found = [*words(text), END.encode()]
            every.update(found)
            if learn:
                learned.update(found)
            if len(every) > HELD_WORDS:
                yield rows()
                learned.clear()
                every.clear()
    yield rows()


def train(counts: DataFrame, prior: dict[str, float]) -> Lattice:
    """Re-estimates the pieces' probabilities from the training words of ``counts`` (word, learned).

    Added uses, one for each piece on average, follow the prior.
    """
    lattice = Lattice(prior)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = Counter()
        for batch in batches:
            lattice.expect_all(list(map(spelled, batch["word"].to_pylist())), batch["learned"].to_pylist(), uses)
        yield pa.record_batch([pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.float64())], ["piece", "uses"])

    used = dict(counts.where("learned > 0").select("word", "learned").mapInArrow(expected, "piece string, uses double")
                .groupBy("piece").agg(F.sum("uses")).collect())  # a row per piece of the vocabulary at most
    total = sum(used.values()) + len(prior)
    return Lattice({p: math.log((used.get(p, 0.0) + len(prior) * math.exp(q)) / total) for p, q in prior.items()})


def score(docs: DataFrame, learn: Column, model: bytes, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``learn``, and the log10 probabilities of its whole text.

    A text's tokens are its words, A-Z in lower case, and one end.  ``n_tokens``
    counts them, ``n_known`` those that occur in texts with ``learn``, and
    ``train_tokens`` all tokens of such texts.  ``score`` is the text's log10
    probability over all segmentations into pieces, ``mixed_score`` the same with
    each training word as a further piece, and ``base_score`` that of whole words
    with one added to each count.  Null and blank texts are an end alone.  Repeated rows each get a row.
    """
    base = docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    counts = materialize(base.select("text", "learn").mapInArrow(_count, "word binary, learned bigint, every bigint")
                         .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("every").alias("every")))
    tokens, distinct, every = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0),
                                         F.coalesce(F.sum("every"), F.lit(0))).first()
    lattice = train(counts, vocabulary(model))

    def make():
        return lambda batch: pa.array(lattice.log_probabilities(list(map(spelled, batch.to_pylist()))))

    # Logs of the word's two ways to arise: as a piece of its own, and from smaller ones, which get the share of new words.
    own, spelt = F.log(F.col("learned") / F.lit(float(tokens + distinct or 1))), F.col("spelt") + math.log((distinct or 1) / (tokens + distinct or 1))
    both = F.when(F.col("learned") == 0, spelt).otherwise(F.greatest(own, spelt) + F.log1p(F.exp(-F.abs(own - spelt))))
    scored = counts.select("word", "learned", batched(make, "double")("word").alias("spelt")) \
        .select("word", "learned", (F.col("spelt") / math.log(10)).alias("score"), (both / math.log(10)).alias("mixed"))
    blocks = 1 + every // BLOCK_WORDS
    dealt = base.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks))).repartition("block")

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = set(), None  # words of the block at hand

        def rows() -> pa.RecordBatch:
            found = list(held)
            held.clear()
            return pa.record_batch([pa.array(found, pa.binary()), pa.array([now] * len(found), pa.int64())], ["word", "block"])

        for batch in batches:
            for text, block in zip(texts(batch["text"]), batch["block"].to_pylist(), strict=True):
                if block != now or len(held) > 4 * HELD_WORDS:
                    yield rows()
                    now = block
                    held.add(END.encode())
                held.update(words(text))
        yield rows()

    wanted = dealt.sortWithinPartitions("block").mapInArrow(asked, "word binary, block bigint").join(scored, "word")
    unknown = math.log10(tokens + distinct + 1)

    def add_up(own: pa.Table, known: pa.Table) -> pa.Table:
        place = {w: k for k, w in enumerate(known["word"].to_pylist())}
        learned, lattice, mixed = (known[c].to_numpy() for c in ("learned", "score", "mixed"))
        whole = np.log10(learned + 1) - unknown
        out = []
        for doc in texts(own["text"]):
            found = [*words(doc), END.encode()]
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            out.append((len(at), int((learned[at] > 0).sum()), float(whole[at].sum()), float(lattice[at].sum()), float(mixed[at].sum())))
        n, k, b, s, m = zip(*out, strict=True) if out else ((), (), (), (), ())
        return pa.table({"id": own["id"], "learn": own["learn"], "n_tokens": pa.array(n, pa.int64()), "n_known": pa.array(k, pa.int64()),
                         "base_score": pa.array(b, pa.float64()), "score": pa.array(s, pa.float64()), "mixed_score": pa.array(m, pa.float64())})

    kind = base.schema["id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(wanted.groupBy("block")) \
        .applyInArrow(add_up, f"id {kind}, learn boolean, n_tokens bigint, n_known bigint, base_score double, score double, mixed_score double") \
        .withColumn("train_tokens", F.lit(tokens).cast("bigint")).withColumnRenamed("id", id_column)
