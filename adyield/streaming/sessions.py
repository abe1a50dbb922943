"""Continuous session cleaning: first arrival of each session wins, forever.

Rows arrive in ``ingested_at`` order.  Every micro-batch keeps the earliest copy
of each session in it, drops those that an earlier batch has written, and writes
the rest to a folder of its own, ``batch=N``, in the sink.  There is no watermark, by
design: no row is ever dropped for lateness, and the sink itself is the memory of
what was seen, of which a batch reads only the ids.  A batch that runs again
after a failure replaces its folder, so nothing is lost or written twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adyield.operators.cleaning import clean_sessions, keep_earliest
from adyield.schemas import RAW_SCHEMAS
from adyield.sources.tables import exists


def written_before(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` have written to ``folder``."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.LongType())])).parquet(folder)
    return stored.where(stored["batch"] < batch_id).drop("batch")


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write a batch's rows, replacing those of an earlier attempt, and return the re-read rows."""
    path = os.path.join(folder, f"batch={batch_id}")
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_first_arrivals(arrivals: DataFrame, key: str, folder: str, batch_id: int) -> DataFrame:
    """Write each ``key``'s earliest row of the batch unless an earlier batch has written that key; return what is new."""
    before = written_before(arrivals.sparkSession, folder, arrivals.schema, batch_id)
    new = keep_earliest(arrivals, [key]).join(before.select(key), key, "left_anti").select(*arrivals.columns)
    return write_batch(new, folder, batch_id)


def read_arrivals(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Parquet arrivals in ``source_dir`` as a stream, oldest files first, at most ``max_files`` in one batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def start(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Run ``each`` on every micro-batch: once over everything present, or continuously."""
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_session_cleaning(spark: SparkSession, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    """Start the cleaning stream from ``source_dir`` into a Parquet sink, which belongs to its ``checkpoint_dir``.

    With ``available_now`` the query processes everything present and stops
    (a restartable backfill); otherwise it runs continuously.
    """
    def clean(arrivals: DataFrame, batch_id: int) -> None:
        write_first_arrivals(clean_sessions(arrivals), "session_id", sink_dir, batch_id)

    return start(read_arrivals(spark, source_dir, "web_sessions", max_files), clean, checkpoint_dir, available_now)
