"""CSV with line breaks in quotes gives the same rows however the file is split."""

import csv
import random

import pytest

from adyield.session import stored
from adyield.sources.csv_records import CSV_OPTIONS, read_csv


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(key)


def written(path, rows, end):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows([["id", "note, long", "x"], *rows])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [True, False])
def test_records_over_lines_and_splits(spark, small_splits, tmp_path, end, breaks):
    rng = random.Random(3)
    pieces = ["a", "é", ",", '"', '""', " ", "word"] + (["\n", "\r\n", "\r", "\n\n"] if breaks else [])
    rows = [[str(k), "".join(rng.choices(pieces, k=rng.randint(1, 30))), rng.choice(["1", "", "z"])] for k in range(600)]
    if breaks:
        rows.insert(300, ["long", "line\n" * 3000, "over many splits"])
    (tmp_path / "t").mkdir()
    written(tmp_path / "t" / "1.csv", rows[:400], end)
    written(tmp_path / "t" / "2.csv", rows[400:], end)
    got = read_csv(spark, str(tmp_path / "t"))
    assert got.columns == ["id", "note, long", "x"]
    assert sorted([v or "" for v in r] for r in got.collect()) == sorted(rows)
    assert spark.read.text(str(tmp_path / "t")).rdd.getNumPartitions() > 10


def test_spark_writes_what_is_read(spark, tmp_path):
    """But for empty texts, which CSV doesn't tell from nulls."""
    rows = [(1, 'a "b"\n,c', None), (2, None, "x"), (3, None, "\r\n"), (4, " y ", "'")]
    spark.createDataFrame(rows, "k int, a string, b string").write.options(**CSV_OPTIONS).csv(str(tmp_path / "t"))
    assert sorted((int(r.k), r.a, r.b) for r in read_csv(spark, str(tmp_path / "t")).collect()) == rows


def test_quotes_that_do_not_pair_up_are_left_to_the_reader_of_whole_files(spark, tmp_path):
    (tmp_path / "t.csv").write_text('size,name\n5" pipe,a\n6,b\n')
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t.csv")).collect())) == [('5" pipe', "a"), ("6", "b")]


def test_scratch_tables_keep_rows(spark):
    assert sorted(r.id for r in stored(spark.range(5), "numbers").collect()) == [0, 1, 2, 3, 4]
