"""Exact token counts of whole texts, huge ones in overlapping chunks.

BPE merges pieces in one fixed order, and a merge only looks at its two
neighbours.  If the encodings of two overlapping chunks share a token at the
same place, no merge ever crossed its borders in either, so none does in the
encoding of the whole text: the left chunk's tokens up to it and the right
chunk's tokens after it are the whole text's tokens.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import batched, texts

#: Bytes of a chunk, and of the first overlap tried; texts up to one chunk are encoded at once.
CHUNK, OVERLAP = 20_000, 200


@lru_cache(maxsize=2)
def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _pieces(model: sentencepiece.SentencePieceProcessor, data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """Id, begin and end in the whole text of each token of ``data[start:end]``."""
    found = model.encode(data[start:end].decode(), return_type="proto").pieces
    return [(p.id, start + p.begin, start + p.end) for p in found]


def _character(data: bytes, at: int) -> int:
    """The start of the character that holds byte ``at``."""
    while at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count(model: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of the whole text."""
    data = text.encode()
    if len(data) <= chunk:
        return len(model.encode(text))
    total, after = 0, 0  # tokens settled, and how many of the left chunk's are among them
    begin, end = 0, _character(data, chunk)
    left = _pieces(model, data, begin, end)
    while end < len(data):
        shared, width = [], overlap
        while not shared:
            start = max(begin, _character(data, max(0, end - width)))
            to = _character(data, min(len(data), end + chunk))
            right = _pieces(model, data, start, to)
            place = {p: k for k, p in enumerate(right) if p[1] < p[2]}
            shared = [k for k in range(after, len(left)) if left[k] in place]
            if not shared and start == begin:  # the overlap is the whole left chunk
                return len(model.encode(text))
            width *= 2
        k = shared[len(shared) // 2]
        total += k + 1 - after
        begin, end, after, left = start, to, place[left[k]] + 1, right
    return total + len(left) - after


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens that the SentencePiece BPE ``model`` (a file's content) gives the whole text.

    No begin or end token is counted.  A null or empty text has none; all rows
    and other columns stay as they are, and a column named ``into`` is replaced.
    """
    def make():
        loaded = load(model)
        return lambda batch: pa.array([count(loaded, t) if t else 0 for t in texts(batch)], pa.int64())

    return docs.withColumn(into, batched(make, "bigint")(F.col(text)))
