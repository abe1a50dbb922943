"""Byte-level BPE encoding and decoding, by proposing tokens and verifying them.

A BPE encoding is right exactly when each token encodes to itself and no two
neighbours would have been merged differently across their border.  So for
every distinct word, a greedy longest match proposes tokens, one vectorised
test checks all neighbouring pairs of a batch, and only the words that fail it
are merged step by step.

Texts are cut into words, contractions left with the word before them.  A
stretch with a character outside ``LETTERS``, ``NUMBERS``, ``SIGNS`` and
``SPACES`` is only cut before single spaces that a non-space follows, where the
split pattern of these tokenizers always starts a new word.  So all pieces encode
independently, and each task keeps the ids of the pieces it has seen.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import batched, texts

#: The split pattern of byte-level BPE tokenizers of this family.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CUT = re.compile(r" (?=\S)")
#: Common characters by their kind in that pattern, as insides of character classes.
LETTERS = (r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f\u0391-\u03a1\u03a3-\u03ce\u0400-\u0481\u048a-\u052f\u05d0-\u05ea"
           r"\u0620-\u064a\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fef\uac00-\ud7a3")
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPACES = r"\t-\r \x85\xa0\u3000"
SIGNS = (r"\x00-\x08\x0e-\x1f!-/:-@\[-`{-\x84\x86-\x9f\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7"
         r"\u2010-\u2027\u2030-\u205e\u20a0-\u20bf\u3001-\u3003\u3008-\u3011\uff01-\uff0f\uff1a-\uff20")
RARE = re.compile(f"[^{LETTERS}{NUMBERS}{SIGNS}{SPACES}]")
#: The split pattern for texts of common characters; letters with apostrophes between them stay one piece.
PIECE = re.compile(f" ?[{LETTERS}]+(?:'[{LETTERS}]+)*|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBERS}]+| ?[{SIGNS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Pieces that are surely one word.
ONE_WORD = re.compile(f" ?(?:[{LETTERS}]+|[{NUMBERS}]+|[{SIGNS}]+)|[{SPACES}]+")
#: Pieces and characters a task keeps; beyond half of that, those not used since the last such moment are dropped, which costs time only.
CACHE_PIECES, CACHE_CHARS = 500_000, 20_000_000
#: Characters of text that are cut and encoded together; a longer text is a group of its own.
GROUP_CHARS = 4_000_000
#: Bytes of a word from which a queue beats scanning all its pairs for each merge.
LONG_WORD = 100


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _byte_table(bits: dict[str, int]) -> bytes:
    """For ``bytes.translate``: the sum of the bits whose class of characters, up to U+00FF, holds the byte's number."""
    return bytes(sum(bit for found, bit in bits.items() if re.fullmatch(f"[{found}]", chr(b))) for b in range(256))


_LETTER, _NUMBER, _SIGN = "A-Za-z", "0-9", r"!-&(-/:-@\[-`{-~"
#: What a byte of UTF-8 is: letter 1, number 2, sign 4; 8 if it surely begins a character that isn't blank.  Apostrophes are none of these,
#: since contractions depend on what follows.
IS = _byte_table({_LETTER: 1, _NUMBER: 2, _SIGN: 4, _LETTER + _NUMBER + _SIGN + r"\xc3-\xe0\xe4-\xf4": 8})
#: Beside which bytes a new word begins at this one: after a letter 1, number 2 or sign 4; before a character that isn't blank 8.
STARTS = _byte_table({_NUMBER + _SIGN + r"\t-\r ": 1, _LETTER + _SIGN + r"\t-\r ": 2, _LETTER + _NUMBER + r"\t-\r ": 4, " ": 8})


class PieceCache:
    """Encodes texts piece by piece, asking ``encode_pieces`` only for pieces not seen before.

    ``added`` maps the tokenizer's added tokens to their ids; their strings are
    taken out of a text before anything else, as the tokenizer does.  Ids are
    packed as little-endian unsigned 32-bit integers.

    Many texts are cut at once where their bytes alone show that a new word
    starts.  Only distinct parts become Python strings, and only new ones are
    cut further.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], added: dict[str, int]):
        self.encode_pieces, self.added = encode_pieces, {k: np.uint32(v).tobytes() for k, v in added.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    @staticmethod
    def _cut(text: str) -> list[str]:
        if text.isascii() or not RARE.search(text):
            return PIECE.findall(text)
        head, *rest = CUT.split(text)
        return [p for part in (head, *[" " + p for p in rest]) for p in ([part] if RARE.search(part) else PIECE.findall(part))]

    def encode(self, batch: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each text; a null text has none."""
        group, chars = [], 0
        for text in batch:
            group.append(text or "")
            chars += len(group[-1])
            if chars > GROUP_CHARS:
                yield from self._encode(group)
                group, chars = [], 0
        if group:
            yield from self._encode(group)

    def _encode(self, group: list[str]) -> Iterator[bytes]:
        # Added tokens and the texts between them are parts of their own, each with a line break after it.
        parts = [self.split.split(text) if self.split else [text] for text in group]
        flat = [p.encode() for of_text in parts for p in of_text]
        data = b"\n".join([*flat, b""])
        ends = np.cumsum([len(p) + 1 for p in flat]) - 1
        starts = np.append(0, ends[:-1] + 1)
        kind, begins = (np.frombuffer(data.translate(table), np.uint8) for table in (IS, STARTS))
        border = np.zeros(len(data), bool)
        border[1:] = kind[:-1] & begins[1:] & 7
        border[:-1] |= (begins[:-1] & kind[1:] & 8) > 0
        if self.split:
            for k in np.flatnonzero([i % 2 for of_text in parts for i in range(len(of_text))]):
                border[starts[k] : ends[k]] = False
        border[starts] = border[ends] = True
        places = np.append(np.flatnonzero(border), len(data))
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        which = pieces.indices.to_numpy().copy()
        which[np.searchsorted(places, ends)] = len(distinct)  # the line breaks between parts have no ids
        ids = pa.array([*map(self.known.__getitem__, distinct), b""], pa.large_binary()).take(pa.array(which))
        _, offsets, packed = ids.buffers()
        first = np.searchsorted(places, np.append(starts[np.cumsum([0, *map(len, parts[:-1])])], len(data)))
        at = np.frombuffer(offsets, np.int64)[first].tolist()
        packed = memoryview(packed or b"")
        for begin, end in pairwise(at):
            yield bytes(packed[begin:end])

    def _learn(self, distinct: list[str]) -> None:
        if 2 * len(self.known) > CACHE_PIECES or 2 * self.chars > CACHE_CHARS:
            self.older, self.known, self.chars = self.known, {}, 0
        if not self.known:
            self.known = {"": b""} | self.added
        known, older = self.known, self.older
        missing = [p for p in distinct if p not in known]
        known.update((p, older[p]) for p in missing if p in older)
        cut = {p: self._cut(p) for p in missing if p not in known}
        parts = set().union(*cut.values()).difference(known)
        known.update((p, older[p]) for p in parts if p in older)
        new = [p for p in parts if p not in known]
        known.update(zip(new, self.encode_pieces(new), strict=True))
        known.update([(p, b"".join(map(known.__getitem__, found))) for p, found in cut.items() if p not in known])
        self.chars += sum(map(len, missing))


class ByteBPE:
    """A byte-level BPE model read from the content of a ``tokenizer.json`` file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        extra = [t for t in spec.get("added_tokens", []) if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
        if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or not before.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges")
                or model.get("dropout") or extra):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.vocab = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in self.added}
        self.longest = max(map(len, self.vocab))
        size = 1 + max([*self.vocab.values(), *self.added.values()])
        self.bytes_of = [b""] * size
        for t, i in [*self.vocab.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.bytes_of[i] = t
        self.single = [self.vocab[bytes([b])] for b in range(256)]
        self._merges(model["merges"], letters, size)

    def _merges(self, merges: list, letters: dict[str, int], size: int) -> None:
        self.size, self.merge = size, {}
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for k, pair in enumerate(merges):
            a, b = (bytes(letters[c] for c in t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            x, y, new = self.vocab[a], self.vocab[b], self.vocab[a + b]
            if self.rank[new] >= 0:
                raise ValueError("a token with two merges isn't supported")
            self.merge[x, y] = k, new
            self.rank[new], self.left[new], self.right[new] = k, x, y
        keys = np.fromiter((x * size + y for x, y in self.merge), np.int64, len(self.merge))
        order = np.argsort(keys)
        self.keys, self.key_rank = keys[order], order
        made = [new for _, new in self.merge.values()]
        fits = self.compatible(self.left[made], self.right[made], self.rank[made])
        self.whole = np.ones(size, bool)  # tokens that encode to themselves
        for new, ok in zip(made, fits, strict=True):
            self.whole[new] = ok and self.whole[self.left[new]] and self.whole[self.right[new]]

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether BPE leaves each pair of neighbours apart (until merge number ``before``).

        Undoes the merges on both sides from the last to the first; the pair
        fails if at any moment a merge across the border would have come first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), len(self.merge)) if before is None else before.copy()
        fits, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * self.size + y
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            clash = (self.keys[at] == key) & (self.key_rank[at] < limit[live])
            fits[live[clash]] = False
            rx, ry = self.rank[x], self.rank[y]
            going = ~clash & (np.maximum(rx, ry) >= 0)
            undo_left = going & (rx > ry)
            undo_right = going & ~undo_left
            i, j = live[undo_left], live[undo_right]
            # Of two equal merges the left one comes first, hence the one more on the right side.
            limit[i], a[i] = rx[undo_left], self.right[x[undo_left]]
            limit[j], b[j] = ry[undo_right] + 1, self.left[y[undo_right]]
            live = live[going]
        return fits

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match."""
        out, i, n, vocab = [], 0, len(word), self.vocab
        while i < n:
            j = min(n, i + self.longest)
            while (t := vocab.get(word[i:j])) is None:
                j -= 1
            out.append(t)
            i = j
        return out

    def merge_exactly(self, word: bytes) -> list[int]:
        """BPE by definition: always the earliest merge of the list, from the left."""
        ids = [self.single[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        never, get = (len(self.merge), -1), self.merge.get
        pairs = [get(p, never) for p in zip(ids, ids[1:], strict=False)]
        while pairs and (best := min(pairs)) is not never:
            i = pairs.index(best)
            ids[i : i + 2] = [best[1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get((ids[i - 1], ids[i]), never)
            if i < len(pairs):
                pairs[i] = get((ids[i], ids[i + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of merges, so that time grows as n log n."""
        n = len(ids)
        after, before, queue = list(range(1, n + 1)), list(range(-1, n - 1)), []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (found := self.merge.get(pair := (ids[i], ids[after[i]]))):
                heapq.heappush(queue, (found[0], i, found[1], pair))

        for i in range(n - 1):
            offer(i)
        while queue:
            _, i, new, pair = heapq.heappop(queue)
            j = after[i]
            if j < n and (ids[i], ids[j]) == pair:
                ids[i], ids[j], after[i] = new, -1, after[j]
                if after[i] < n:
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [t for t in ids if t >= 0]

    def encode_words(self, found: list[bytes]) -> list[list[int]]:
        proposed = [self.propose(w) for w in found]
        flat = np.fromiter((t for p in proposed for t in p), np.int64)
        owner = np.repeat(np.arange(len(found)), [len(p) for p in proposed])
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        bad = owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]
        for k in set(bad.tolist()) | set(owner[~self.whole[flat]].tolist()):
            proposed[k] = self.merge_exactly(found[k])
        return proposed

    def encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        split = {p: WORD.findall(p) for p in pieces if not ONE_WORD.fullmatch(p)}
        distinct = list(set(pieces).difference(split).union(*split.values()))
        ids = {w: array("I", t).tobytes() for w, t in zip(distinct, self.encode_words([w.encode() for w in distinct]), strict=True)}
        return (b"".join(map(ids.__getitem__, split[p])) if p in split else ids[p] for p in pieces)

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(content: bytes) -> ByteBPE:
    """The model, kept by a Python worker between tasks; caches of pieces end with their task and free its memory."""
    return ByteBPE(content)


def read_tokenizer(path: str) -> bytes:
    """Content of a tokenizer file on the machine that starts the job; tasks get the content, not the path."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, tokenizer: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Adds the ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Special tokens are not added; their strings inside a text become their ids.
    A null or empty text has no ids.  Rows, their repeats and all other columns
    stay as they are; a column already named ``into`` is replaced.
    """
    def make():
        model = load(tokenizer)
        cache = PieceCache(model.encode_pieces, model.added)
        return lambda batch: pa.array(cache.encode(texts(batch)), pa.binary())

    return docs.withColumn(into, batched(make, "binary")(F.col(text)))


def decode(docs: DataFrame, tokenizer: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Adds the text that the packed ids stand for, special tokens included; null ids give an empty text.

    Bytes that aren't UTF-8 become U+FFFD.
    """
    def make():
        model = load(tokenizer)
        return lambda batch: pa.array([model.decode(x or b"") for x in texts(batch)], pa.string())

    return docs.withColumn(into, batched(make, "string")(F.col(ids)))
