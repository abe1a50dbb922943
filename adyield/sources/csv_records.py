"""Headered CSV read in parallel, with line breaks inside quotes.

Spark splits a CSV file only where every line is a record.  A first scan counts
the quotes of each line.  Where no record spans lines, as in most files, Spark's
own reader does the rest in as many tasks as the file has splits.  Else the
number of quotes before a split, odd or even, says whether it begins inside a
value: each task joins the lines of its own records, and only what reaches over
the border of a split is put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adyield.session import stored

#: How CSV is read and written: any text keeps its value, and times keep their microseconds.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: A whole record; the end of one that began in an earlier split; the beginning of one that ends in a later
#: split; lines of a record that fills the whole split; a file's first record.
WHOLE, END, BEGINNING, MIDDLE, HEADER = range(5)
PARTS = "file string, start bigint, kind int, text string"
MIN_SPLITS = "spark.sql.files.minPartitionNum"


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records and parts of records of each split, from its lines in order."""
    at, inside, opened, first, held = None, False, False, False, []

    def rows(texts: pa.Array | list[str], kind: int) -> pa.RecordBatch:
        n = len(texts)
        return pa.record_batch([pa.array([at[0]] * n, pa.string()), pa.array([at[1]] * n, pa.int64()), pa.array([kind] * n, pa.int32()),
                                pa.array(texts, pa.string())], ["file", "start", "kind", "text"])

    for batch in batches:
        keys = list(zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True))
        borders = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]] + [len(keys)]
        for begin, end in zip(borders, borders[1:], strict=False):
            if keys[begin] != at:
                if held:
                    yield rows(["\n".join(held)], BEGINNING if opened else MIDDLE)
                at, inside, opened, held = keys[begin], batch["inside"][begin].as_py(), False, []
                first = at[1] == 0
            lines = batch["value"].slice(begin, end - begin)
            odd = np.asarray(pc.count_substring(lines, '"')) % 2
            after = (np.cumsum(odd) + inside) % 2 == 1
            before = np.append(inside, after[:-1])
            done = []
            for k in np.flatnonzero(before | after).tolist():
                opened |= not before[k]
                held.append(lines[k].as_py())
                if not after[k]:
                    if opened:
                        done.append((k, "\n".join(held)))
                    else:
                        yield rows(["\n".join(held)], END)
                    opened, held = False, []
            inside = bool(after[-1])
            alone = np.flatnonzero(~before & ~after)
            if first and (len(alone) or done):
                first = False
                if len(alone) and (not done or alone[0] < done[0][0]):
                    yield rows([lines[int(alone[0])].as_py()], HEADER)
                    alone = alone[1:]
                else:
                    yield rows([done.pop(0)[1]], HEADER)
            yield rows(lines.take(pa.array(alone)), WHOLE)
            yield rows([text for _, text in done], WHOLE)
    if held:
        yield rows(["\n".join(held)], BEGINNING if opened else MIDDLE)


def _columns(header: str) -> list[str]:
    """Column names of a header; unnamed and repeated ones get their number."""
    names = next(csv.reader([header]), [])
    return [n if n and names.count(n) == 1 else f"{n or '_c'}{k}" for k, n in enumerate(names)]


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of headered CSV files as text, by the names in the header.

    Quotes stand around values or, doubled, inside quoted ones.  A file whose
    quotes don't pair up is left to Spark's reader of whole files, one task each.
    Where records span lines, they are put together once, now, and kept as a
    scratch table; else nothing but the counts is computed here.
    """
    lines = spark.read.option("lineSep", "\n").text(path) \
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    pinned = spark.conf.get(MIN_SPLITS, None)
    # Both scans have to see the same splits, however many executors come or go.
    spark.conf.set(MIN_SPLITS, pinned or str(spark.sparkContext.defaultParallelism))
    try:
        counts = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"), F.max(quotes % 2).alias("odd"), F.max(F.col("value").rlike("\r(?!\\z)").cast("int")).alias("breaks"))
        before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # A row for each split of a file, so less than a millionth of the data.
        splits = stored(counts.withColumn("inside", before % 2 == 1), "csv-splits")
        spans, unpaired = splits.agg(F.max(F.greatest("odd", "breaks"))).first()[0], \
            splits.groupBy("file").agg(F.sum("quotes").alias("n")).where("n % 2 = 1").limit(1).count()
        if not spans or unpaired:
            return spark.read.options(**CSV_OPTIONS, multiLine=bool(unpaired)).csv(path)
        parts = stored(lines.join(F.broadcast(splits.select("file", "start", "inside")), ["file", "start"]).mapInArrow(_joined, PARTS), "csv-parts")
    finally:
        spark.conf.unset(MIN_SPLITS) if pinned is None else spark.conf.set(MIN_SPLITS, pinned)

    names = _columns(parts.where(F.col("kind") == HEADER).orderBy("file").first()["text"].removesuffix("\r"))
    order = Window.partitionBy("file").orderBy("start", "kind")
    record = F.count_if(F.col("kind") == BEGINNING).over(order)
    over_borders = parts.where(F.col("kind").isin(END, BEGINNING, MIDDLE)).withColumn("record", record).groupBy("file", "record") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "kind", "text"))), lambda p: p["text"]), "\n").alias("text"))
    records = parts.where(F.col("kind") == WHOLE).select("text").unionByName(over_borders.select("text")) \
        .select(F.regexp_replace("text", "\r\\z", "").alias("text")).where("text != ''")
    schema = ", ".join(f"c{k} string" for k in range(len(names)))
    options = {k: str(v) for k, v in CSV_OPTIONS.items() if k != "header"}
    return records.select(F.from_csv("text", F.lit(schema), options).alias("r")).select("r.*").toDF(*names)
