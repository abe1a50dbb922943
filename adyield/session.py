"""Spark session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects: UTC session zone (all timestamps are zone-less
#: anyway), adaptive execution with skew-join splitting and partition
#: coalescing, no web UI, and clean-up of unreferenced checkpoints.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints written by a job are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Bytes of input files for each shuffle partition.  Sorted in memory, packed rows take many times their size on disk.
PARTITION_BYTES = 8 << 20
PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(master: str | None = None, app_name: str = "adyield",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with :data:`DEFAULT_CONF` applied.

    On a cluster, leave ``master`` unset so ``spark-submit`` decides, and size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written intermediate tables and job output.

    It is the cluster's ``spark.checkpoint.dir``, or the checkpoint folder set
    on the context.  A session on a ``local`` master that has neither gets a
    private temporary folder; on a cluster, whose machines could not read each
    other's, that is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="adyield-"))
    # The context keeps its checkpoints in a folder of its own below the one it was given.
    return (folder or os.path.dirname(context.getCheckpointDir())).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of :func:`work_dir` for one job run."""
    path = os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return the re-read DataFrame.

    Used where one result is read twice and both reads must see identical
    values (floating-point sums can differ between two evaluations), and to
    cut long lineage.  A reliable checkpoint survives the loss of executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new sub-folder of the work folder and return the re-read DataFrame.

    Like :func:`materialize`, but the planner knows the size of a table read
    from files: it broadcasts a small one and splits hot keys otherwise.  Names
    of columns only have to differ in more than case.
    """
    path = os.path.join(new_run_dir(df.sparkSession, name), "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def partitions_for(spark: SparkSession, size: int) -> Iterator[None]:
    """Run shuffles in this block with enough partitions for input files of ``size`` bytes.

    A task then sorts and joins as many rows over a large input as over a small
    one.  The session's own number of partitions is the least.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(max(int(before), size // PARTITION_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """Write ``df`` as a table in buckets of ``key`` to the work folder and return the re-read DataFrame.

    Joins and groupings by ``key`` then start without a shuffle of this side.
    Best for a result that is partitioned by ``key`` already, such as a
    deduplication: each bucket becomes one file.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    table = os.path.basename(path).replace("-", "_")
    buckets = int(spark.conf.get(PARTITIONS))
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)
