"""Token ids in length-delimited binary records with an offset index.

A record is framed as in TFRecord files: the payload's length as 8 bytes, a
masked CRC-32C of those bytes, the payload, and a masked CRC-32C of it, all
little-endian.  The payload is one document's ids, two bytes each if the
vocabulary allows, else four.  The index, a Parquet table beside the record
files, says where each document's record starts, so that readers can take
records in any order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adyield.llm.batches import batched, texts
from adyield.llm.bpe import ONE_WORD, PieceCache, byte_letters

INDEX = "doc_id bigint, file string, part int, position bigint, start bigint, n_tokens bigint, id_bytes int"
#: Bytes whose checksum is taken in one vectorised step.
BLOCK = 4096


@lru_cache(maxsize=1)
def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32C when ``BLOCK`` - 1, ..., 1, 0 bytes follow it, and where each of these tables starts."""
    row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        row = (row >> 1) ^ np.where(row & 1, np.uint32(0x82F63B78), np.uint32(0))
    tables = np.empty((BLOCK, 256), np.uint32)
    tables[0] = row
    for k in range(1, BLOCK):
        tables[k] = row[tables[k - 1] & 0xFF] ^ (tables[k - 1] >> 8)
    return tables[::-1].ravel(), np.arange(BLOCK) * 256


def masked_crc(data: bytes) -> int:
    """CRC-32C, rotated and shifted so that checksums of checksums stay useful."""
    (tables, starts), crc = _crc_tables(), 0xFFFFFFFF
    for begin in range(0, len(data), BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - begin), begin).copy()
        head = min(4, len(block))
        block[:head] ^= np.frombuffer(struct.pack("<I", crc), np.uint8)[:head]
        kept = crc >> 8 * head if head < 4 else 0
        crc = int(np.bitwise_xor.reduce(tables.take(starts[BLOCK - len(block):] + block))) ^ kept
    crc ^= 0xFFFFFFFF
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


#: Many records have equal lengths.
@lru_cache(maxsize=1 << 14)
def length_crc(size: bytes) -> int:
    return masked_crc(size)


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", length_crc(size)), payload, struct.pack("<I", masked_crc(payload))))


def unframed(record: bytes) -> bytes:
    """The payload of a record; damage raises ValueError."""
    size, crc = struct.unpack_from("<QI", record)
    payload = record[12 : 12 + size]
    if length_crc(record[:8]) != crc or struct.pack("<I", masked_crc(payload)) != record[12 + size :]:
        raise ValueError("a record's checksum doesn't match its content")
    return payload


def piece_cache(content: bytes) -> PieceCache:
    """The tokenizers library's encoder for a file's content, asked only for pieces not seen before."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    letters, merge, token_id = {b: c for c, b in byte_letters().items()}, tokenizer.model.tokenize, attrgetter("id")

    def encode_pieces(pieces: list[str]) -> Iterator[bytes]:
        # Single words go straight to the library's merges, at a fraction of the cost of its whole encoder.
        single = [ONE_WORD.fullmatch(p) is not None for p in pieces]
        others = iter(tokenizer.encode_batch_fast([p for p, one in zip(pieces, single, strict=True) if not one], add_special_tokens=False))
        # One step writes all pieces in the vocabulary's letters; byte 255, which UTF-8 never has, parts them.
        written = b"\xff".join(map(str.encode, pieces)).decode("latin-1").translate(letters).split(letters[255])
        for piece, one in zip(written if pieces else [], single, strict=True):
            yield array("I", map(token_id, merge(piece)) if one else next(others).ids).tobytes()

    return PieceCache(encode_pieces, {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()})


@lru_cache(maxsize=1)
def worker_cache(content: bytes) -> PieceCache:
    """A cache that a Python worker keeps between tasks, since their texts share many words."""
    return piece_cache(content)


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a URI and the path in it; Spark's ``s3a`` and ``s3n`` are Arrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_records(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encodes every text, ends it with ``end_id``, and writes records in ascending order of id.

    ``tokenizer`` is the content of a byte-level BPE ``tokenizer.json``.  ``folder``
    is a URI that all executors reach.  A file's name is new for each attempt of
    a task, and only files of attempts that Spark committed are in the index, so
    lost executors and repeated tasks leave nothing that a reader would see.  A
    null or empty text is the end id alone; rows that repeat an id follow each
    other in order of their texts, rows without an id come first.
    """
    width = 2 if Tokenizer.from_buffer(tokenizer).get_vocab_size() <= 1 << 16 > end_id else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        part, cache, position, start = TaskContext.get().partitionId(), worker_cache(tokenizer), 0, 0
        name, out = f"part-{part:06d}-{uuid.uuid4().hex}.records", None
        try:
            for batch in batches:
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", buffer_size=1 << 20)
                places = []
                for ids in cache.encode(texts(batch["text"])):
                    payload = np.append(np.frombuffer(ids, "<u4"), end_id).astype(f"<u{width}")
                    places.append((position, start, len(payload)))
                    position += out.write(framed(payload.tobytes()))
                    start += len(payload)
                n = len(places)
                places = np.array(places, np.int64).reshape(n, 3)
                yield pa.record_batch([batch["doc_id"], pa.array([name] * n, pa.string()), pa.array([part] * n, pa.int32()),
                                       *map(pa.array, places.T.copy()), pa.array([width] * n, pa.int32())],
                                      ["doc_id", "file", "part", "position", "start", "n_tokens", "id_bytes"])
        finally:
            if out is not None:
                out.close()

    docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder: ``doc_id``, ``start`` (ids before it in the whole sequence), ``n_tokens``, ``token_ids``.

    Ids come packed as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    files = max(1, index.select("part").distinct().count())

    def make():
        store, root = file_store(folder)
        opened: dict[str, pa.NativeFile] = {}

        def ids(file: str, position: int, n_tokens: int, id_bytes: int) -> bytes:
            if file not in opened:
                for f in opened.values():
                    f.close()
                opened.clear()
                opened[file] = store.open_input_file(f"{root}/{file}")
            record = opened[file].read_at(16 + n_tokens * id_bytes, position)
            return np.frombuffer(unframed(record), f"<u{id_bytes}").astype("<u4").tobytes()

        return lambda places: pa.array(map(ids, *(p.to_pylist() for p in places.flatten())), pa.binary())

    # The index is small, but the records behind it aren't: each task reads one file's worth of neighbours.
    return index.join(parts, "part").repartitionByRange(files, "part", "position").sortWithinPartitions("part", "position") \
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens",
                batched(make, "binary")(F.struct("file", "position", "n_tokens", "id_bytes")).alias("token_ids"))
