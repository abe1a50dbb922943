"""Scans and sinks.

Inputs live under one base folder, one dataset per table, each in Parquet,
headered CSV or a JSON document.  Every reader conforms the data
to the declared schema in :mod:`adyield.schemas`; Parquet scans keep column
pruning and filter pushdown because the conform step is a plain projection.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from adyield.schemas import PIPELINE_TABLES, RAW_SCHEMAS, conform
from adyield.sources.csv_records import CSV_OPTIONS, read_csv

#: Text values a CSV export may use for a missing value; they are read as null.
CSV_NULL_TOKENS = ("", "NA", "N/A", "null", "None")

_EXTENSIONS = {"parquet": ".parquet", "csv": ".csv", "json": ".json"}


class MissingInputError(FileNotFoundError):
    """A required input table is absent."""


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    return os.path.join(base, table + _EXTENSIONS[fmt])


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def found_format(spark: SparkSession, base: str, table: str) -> str | None:
    """The format in which ``base`` holds the table: Parquet before CSV before JSON, None if it is absent."""
    return next((f for f in _EXTENSIONS if exists(spark, table_path(base, table, f))), None)


def size_on_disk(spark: SparkSession, base: str, tables: Sequence[str], fmt: str | None = None) -> int:
    """Bytes of the files that hold ``tables``; an absent table has none."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    formats = {t: fmt or found_format(spark, base, t) for t in tables}
    paths = [jvm.org.apache.hadoop.fs.Path(table_path(base, t, found)) for t, found in formats.items() if found]
    return sum(p.getFileSystem(conf).getContentSummary(p).getLength() for p in paths)


def read_table(spark: SparkSession, base: str, table: str, fmt: str | None = None) -> DataFrame:
    """Read one input table and conform it to its declared schema; without ``fmt``, in the format found."""
    fmt = fmt or found_format(spark, base, table)
    if fmt is None:
        raise MissingInputError(f"missing input table under {base}: {table}")
    if fmt == "csv":
        return read_csv_table(spark, table_path(base, table, "csv"), table)
    if fmt == "json":
        return read_json_table(spark, table_path(base, table, "json"), table)
    return conform(spark.read.parquet(table_path(base, table, fmt)), table)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headered CSV export by column name.

    Quoted text may hold commas, line breaks and doubled quotes, and a large
    file is read by many tasks.
    Every column is read as text first so that the several spellings of a
    missing value in :data:`CSV_NULL_TOKENS` all become null, then cast to the
    declared type.  Malformed numbers or dates fail the job (ANSI casts).
    """
    raw = read_csv(spark, path)
    declared = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}

    def parse(c):
        text = F.col(f"`{c}`")
        if c in declared and not isinstance(declared[c], T.StringType):
            text = F.trim(text)
        text = F.when(~text.isin(*CSV_NULL_TOKENS), text)
        return (text.cast(declared[c]) if c in declared else text).alias(c)

    return conform(raw.select(*[parse(c) for c in raw.columns]), table)


def read_json_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a JSON document holding an array of records (not JSON Lines)."""
    return conform(spark.read.schema(RAW_SCHEMAS[table]).option("multiLine", True).json(path), table)


def load_raw_tables(spark: SparkSession, base: str, tables=PIPELINE_TABLES,
                    fmt: str | None = None) -> dict[str, DataFrame]:
    """Check that every table in ``tables`` exists under ``base``, then read them all.

    Raises :class:`MissingInputError` naming every absent input before any
    data is read, so a job fails before it writes anything.  Without ``fmt``,
    each table may have a format of its own.
    """
    formats = {t: fmt if fmt and exists(spark, table_path(base, t, fmt)) else None if fmt else found_format(spark, base, t)
               for t in tables}
    missing = [t for t, found in formats.items() if found is None]
    if missing:
        raise MissingInputError(f"missing input tables under {base}: {', '.join(missing)}")
    return {t: read_table(spark, base, t, found) for t, found in formats.items()}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``, replacing any earlier output there."""
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_written_table(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read what :func:`write_table` wrote; text formats take their types from ``schema``."""
    if fmt == "csv":
        types = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return read_csv(spark, path).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in types])
    return spark.read.format(fmt).load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing earlier output."""
    write_table(df, path, "csv")
