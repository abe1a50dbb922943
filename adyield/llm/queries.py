"""The corpus operators applied, with production parameters, to the whole tables of a folder.

Each function takes (spark, base) and reads ``documents``, ``labels``,
``benchmark`` or ``embeddings`` from Parquet there.  Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names where the job is started.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.llm import bpe, embeddings, importance, lattice, mixing, near_dups, ranking, records, secrets, token_counts
from adyield.session import new_run_dir

#: Tokens that fit a model's context.
CONTEXT = 4096
#: The token that ends each document in the record files.
END_ID = 2
#: Every source weighs its number of documents to this power, which lifts small sources without starving large ones.
FLATTEN = 0.7


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def good_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labelled documents: good ones are of quality and not toxic, bad ones lack quality, others don't count."""
    good = F.when(F.col("quality") == 0, False).when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), True)
    return _table(spark, base, "labels").select("doc_id", good.alias("good"))


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of its ids and of the decoded text."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode(_table(spark, base, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded.drop("text"), tokenizer).select(
        "doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles at a similarity of 0.8."""
    return near_dups.near_duplicates(_table(spark, base, "documents"), shingle_words=4)


def linked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: plain finds by kind with a digest, and all spans with linked weak candidates."""
    found = secrets.find_secrets(_table(spark, base, "documents").select("doc_id", "text"))
    counts = [secrets.count_kind(F.col("plain_secrets"), k).alias(f"n_{k}") for k in secrets.PLAIN]
    return found.select("doc_id", *counts, F.sha2(F.encode(secrets.listed(F.col("plain_secrets")), "UTF-8"), 256).alias("base_sha256"),
                        secrets.listed(F.col("secrets")).alias("spans"))


def token_counts_per_document(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    counted = token_counts.count_tokens(_table(spark, base, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def token_records(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents written as binary records and read back: place, length and checksum of each."""
    target = new_run_dir(spark, "token-records")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    records.write_records(_table(spark, base, "documents"), target, _tokenizer("byte_bpe_50k.json"), END_ID)
    return records.read_records(spark, target).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def lattice_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document under models learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = lattice.score(_table(spark, base, "documents"), ~held_out, _tokenizer("piece_bpe_32k.model"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "mixed_score")


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents that importance resampling accepts as good text, with their weights."""
    drawn = importance.resample(_table(spark, base, "documents"), good_labels(spark, base))
    return drawn.select("doc_id", "log_weight", "sample_key")


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.9 or more."""
    return embeddings.near_vectors(_table(spark, base, "embeddings"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents repeated to the target weights of their sources, in one random order."""
    docs = _table(spark, base, "documents")
    return mixing.replicate(docs, mixing.repetition_rates(docs, FLATTEN, epochs=1.0))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return ranking.search(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
