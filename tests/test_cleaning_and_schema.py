"""Cleaning laws on the odd tables, schema checks, and the file scans and sinks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adyield.operators import cleaning
from adyield.plans import queries
from adyield.schemas import RAW_SCHEMAS, SchemaError, conform
from adyield.sources import (MissingInputError, load_raw_tables, read_csv_table, read_json_table, read_table,
                             read_written_table, write_csv)


def test_clean_sessions_laws(spark, odd):
    raw = queries._t(spark, odd).raw("web_sessions")
    clean = cleaning.clean_sessions(raw)
    assert clean.count() == raw.select("session_id").distinct().count()
    again = cleaning.clean_sessions(clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    bad = clean.where(F.col("channel").rlike(r"(?U)[A-Z]|^\s|\s$") | F.col("device").rlike(r"(?U)[A-Z]|^\s|\s$"))
    assert bad.count() == 0
    assert clean.where(F.col("user_id").isNull() | F.col("device").isNull()).count() == 0


def test_clean_orders_laws(spark, odd):
    raw = queries._t(spark, odd).raw("shop_orders")
    clean = cleaning.clean_orders(raw)
    assert clean.count() == raw.select("order_id").distinct().count()
    assert clean.where(F.col("net_gt_gross_flag").isNull()).count() == 0


def test_dedup_result_does_not_depend_on_partitioning(spark, odd):
    raw = queries._t(spark, odd).raw("web_sessions")
    a = cleaning.clean_sessions(raw)
    b = cleaning.clean_sessions(raw.repartition(13))
    assert a.exceptAll(b).count() == 0


def test_conform_rejects_missing_and_incompatible_columns(spark):
    df = spark.createDataFrame([("x", "not a number")], "order_id string, unit_price string")
    with pytest.raises(SchemaError, match="missing column product_id"):
        conform(df, "order_lines")
    df2 = spark.createDataFrame([("o", "p", "three", 1.0)],
                                "order_id string, product_id string, quantity string, unit_price double")
    with pytest.raises(SchemaError, match="quantity"):
        conform(df2, "order_lines")


def test_conform_casts_and_passes_extra_columns(spark):
    df = spark.createDataFrame([("o", "p", 2, 3, "extra")],
                               "order_id string, product_id string, quantity int, unit_price int, note string")
    out = conform(df, "order_lines")
    assert out.dtypes == [("order_id", "string"), ("product_id", "string"), ("quantity", "bigint"),
                          ("unit_price", "double"), ("note", "string")]


def test_missing_input_fails_before_reading(spark, tmp_path):
    with pytest.raises(MissingInputError, match="shop_users"):
        load_raw_tables(spark, str(tmp_path))


def test_csv_and_json_scans(spark, tmp_path):
    # Made-up export files: one CSV with a null token and an empty field, one JSON document.
    csv = tmp_path / "order_lines.csv"
    csv.write_text("order_id,product_id,quantity,unit_price\nO1,P1,2,9.5\nO2,NA,,3\n")
    rows = read_csv_table(spark, str(csv), "order_lines").collect()
    assert rows[0].quantity == 2 and rows[0].unit_price == 9.5
    assert rows[1].product_id is None and rows[1].quantity is None
    js = tmp_path / "products.json"
    js.write_text('[{"product_id": "P1", "title": "t", "category": "Books", "brand": "b", '
                  '"list_price": 10, "cost": 6},\n {"product_id": "P2", "title": "u", '
                  '"category": null, "brand": "c", "list_price": 5, "cost": null}]')
    prod = read_json_table(spark, str(js), "products").orderBy("product_id").collect()
    assert [p.product_id for p in prod] == ["P1", "P2"] and prod[1].cost is None


def test_any_text_and_time_survives_csv(spark, tmp_path):
    texts = ["a,b", 'a "quoted" title', '15"', "back\\slash\\", "two\nlines", "two\r\nlines", "  edges  ", "'", '"', "nan", "#x", None]
    times = [dt.datetime(2025, 3, 30, 2, 30, 0, k) for k in range(len(texts))]
    rows = [(f"S{k}", t, at, "web", "email", None, t, at) for k, (t, at) in enumerate(zip(texts, times))]
    schema = RAW_SCHEMAS["web_sessions"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # this hour doesn't exist there
    try:
        write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "web_sessions.csv"))
        back = read_table(spark, str(tmp_path), "web_sessions").collect()
        assert sorted(map(tuple, back), key=lambda r: r[2]) == rows
        again = read_written_table(spark, str(tmp_path / "web_sessions.csv"), schema, "csv").collect()
        assert sorted(map(tuple, again), key=lambda r: r[2]) == rows
        zoned = spark.sql("SELECT *, timestamp'2025-07-01 12:00:00.000005 UTC' AS ingested_at FROM VALUES ('S') AS t(session_id)")
        for c in schema.fieldNames()[1:-1]:
            zoned = zoned.withColumn(c, F.lit(None).cast(schema[c].dataType))
        assert conform(zoned, "web_sessions").first().ingested_at == dt.datetime(2025, 7, 1, 12, 0, 0, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
