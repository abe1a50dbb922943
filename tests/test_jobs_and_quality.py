"""Batch jobs write what the queries return; quality checks agree with brute force."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adyield import session
from adyield.plans import jobs, queries
from adyield.plans.context import MarketingTables
from adyield.sources import MissingInputError


def test_etl_writes_the_fact_tables_and_reruns_identically(spark, sf001, tmp_path):
    out = str(tmp_path / "facts")
    first = {r.table_name: r.row_count for r in jobs.run_marketing_etl(spark, sf001, out).collect()}
    fs = spark.read.parquet(os.path.join(out, "fact_sessions"))
    assert first["fact_sessions"] == fs.count() == queries.fact_sessions(spark, sf001).count()
    fch = spark.read.parquet(os.path.join(out, "fact_channel_daily"))
    key = ["date", "channel"]
    exp = queries.fact_channel_daily(spark, sf001)
    assert fch.select(*key, "promo_flag").exceptAll(exp.select(*key, "promo_flag")).count() == 0
    second = {r.table_name: r.row_count for r in jobs.run_marketing_etl(spark, sf001, out).collect()}
    assert first == second


def test_etl_csv_output_reads_back(spark, sf001, tmp_path):
    out = str(tmp_path / "csv")
    jobs.run_marketing_etl(spark, sf001, out, output_format="csv")
    back = spark.read.option("header", True).csv(os.path.join(out, "fact_campaign_daily"))
    assert back.count() == queries.fact_campaign_daily(spark, sf001).count()


def test_etl_fails_before_writing_when_an_input_is_missing(spark, tmp_path):
    out = tmp_path / "never"
    with pytest.raises(MissingInputError):
        jobs.run_marketing_etl(spark, str(tmp_path), str(out))
    assert not out.exists()


def test_budget_planning_run_matches_the_separate_queries(spark, sf001):
    run = jobs.run_budget_planning(spark, sf001)
    a = sorted(tuple(r) for r in run["budget_scenarios"].collect())
    b = sorted(tuple(r) for r in queries.budget_scenarios(spark, sf001).collect())
    for x, y in zip(a, b):
        assert x[0] == y[0]
        assert x[2] == pytest.approx(y[2], rel=1e-9)
    assert set(run) >= {"channel_profitability", "spend_inefficiency", "budget_reallocation",
                        "budget_constraints", "budget_scenarios"}


def test_revenue_model_run(spark, sf001):
    run = jobs.run_revenue_model(spark, sf001)
    ev = run["evaluation"].collect()[0]
    assert ev.train_days + ev.test_days == queries.regression_features(spark, sf001).count()
    assert run["coefficients"].count() == 9


def _pdf(spark, base, table):
    return pd.read_parquet(os.path.join(base, table + ".parquet"))


def test_raw_input_validation_against_pandas(spark, odd):
    got = {(r.table_name, r.rule): r.violations for r in queries.raw_input_validation(spark, odd).collect()}
    ws, so = _pdf(spark, odd, "web_sessions"), _pdf(spark, odd, "shop_orders")
    ol, ads = _pdf(spark, odd, "order_lines"), _pdf(spark, odd, "ad_spend_daily")
    prods, camps = _pdf(spark, odd, "products"), _pdf(spark, odd, "campaigns")
    assert got[("web_sessions", "duplicate_key")] == len(ws) - ws.session_id.nunique()
    assert got[("web_sessions", "null_user_id")] == ws.user_id.isna().sum()
    unnorm = ws.channel.dropna().map(lambda c: c != c.lower().strip()).sum()
    assert got[("web_sessions", "unnormalised_channel")] == unnorm
    assert got[("web_sessions", "unknown_campaign")] == (
        ws.campaign_id.notna() & ~ws.campaign_id.isin(camps.campaign_id)).sum()
    assert got[("shop_orders", "orphan_session")] == (~so.session_id.isin(ws.session_id)).sum()
    assert got[("order_lines", "unknown_order")] == (~ol.order_id.isin(so.order_id)).sum()
    assert got[("order_lines", "unknown_product")] == (~ol.product_id.isin(prods.product_id)).sum()
    assert got[("ad_spend_daily", "duplicate_row")] == len(ads) - len(ads.drop_duplicates())


def test_profiles_and_counts(spark, odd):
    prof = {(r.table_name, r.column_name): r for r in queries.table_profile(spark, odd).collect()}
    assert prof[("web_sessions", "session_ts")].data_type == "timestamp_ntz"
    assert prof[("ad_spend_daily", "promo_flag")].data_type == "int"
    ws = _pdf(spark, odd, "web_sessions")
    assert prof[("web_sessions", "device")].non_null_count == ws.device.notna().sum()
    nulls = {(r.stage, r.table_name, r.column_name): r.null_count
             for r in queries.null_counts(spark, odd).collect()}
    assert nulls[("clean", "web_sessions", "user_id")] == 0
    assert nulls[("clean", "web_sessions", "device")] == 0
    assert nulls[("raw", "web_sessions", "user_id")] == ws.user_id.isna().sum()
    dup = {r.table_name: r for r in queries.duplicate_counts(spark, odd).collect()}
    assert dup["web_sessions"].removed_by_dedup == len(ws) - ws.session_id.nunique()
    assert dup["products"].removed_by_dedup is None
    flags = queries.flag_value_counts(spark, odd).collect()
    assert len(flags) == 10 and all(r.row_count >= 0 for r in flags)


def test_describe_measures(spark, sf001):
    rows = {r.measure: r for r in queries.describe_measures(spark, sf001).collect()}
    assert len(rows) == 8
    vals = [r[0] for r in queries.order_margin(spark, sf001).select("true_margin").collect() if r[0] is not None]
    s = pd.Series(vals)
    r = rows["order_true_margin"]
    assert r["count"] == len(vals)
    assert r.mean == pytest.approx(s.mean()) and r.std == pytest.approx(s.std())
    assert r.p25 == pytest.approx(s.quantile(0.25)) and r.p75 == pytest.approx(s.quantile(0.75))


def test_order_lookup_and_top_lines(spark, sf001):
    top = queries.top_margin_orders(spark, sf001, 1).collect()[0]
    lines = queries.order_lookup(spark, sf001, top.order_id).collect()
    assert lines and all(r.order_id == top.order_id for r in lines)
    assert queries.order_lookup(spark, sf001, "no such order").count() == 0
    assert queries.top_order_lines(spark, sf001).count() == len(lines)
    no_lines = queries._t(spark, sf001).margined_orders.where(F.col("total_product_cost").isNull()) \
        .select("order_id").limit(1).collect()
    if no_lines:
        rows = queries.order_lookup(spark, sf001, no_lines[0][0]).collect()
        assert len(rows) == 1 and rows[0].product_id is None


def test_etl_from_csv_exports_equals_parquet_run(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    csv_dir = str(tmp_path / "csv_in")
    from adyield.schemas import PIPELINE_TABLES
    from adyield.sources import read_table, write_csv
    for table in PIPELINE_TABLES:
        write_csv(read_table(spark, src, table), os.path.join(csv_dir, table + ".csv"))
    a = {r.table_name: r.row_count
         for r in jobs.run_marketing_etl(spark, src, str(tmp_path / "p")).collect()}
    b = {r.table_name: r.row_count
         for r in jobs.run_marketing_etl(spark, csv_dir, str(tmp_path / "c"), input_format="csv").collect()}
    assert a == b
    pa = spark.read.parquet(str(tmp_path / "p" / "fact_channel_daily"))
    pb = spark.read.parquet(str(tmp_path / "c" / "fact_channel_daily"))
    key = ["date", "channel", "attributed_orders", "promo_flag"]
    assert pa.select(key).exceptAll(pb.select(key)).count() == 0


def test_reports_over_written_facts_equal_reports_from_raw(spark, sf001, tmp_path):
    from adyield.operators import reports
    out = str(tmp_path / "facts")
    jobs.run_marketing_etl(spark, sf001, out)
    written = spark.read.parquet(os.path.join(out, "fact_campaign_daily"))
    a = {r.channel: r for r in reports.channel_profitability(written).collect()}
    b = {r.channel: r for r in queries.channel_profitability(spark, sf001).collect()}
    assert a.keys() == b.keys()
    for ch in a:
        assert a[ch].total_orders == b[ch].total_orders
        assert a[ch].margin_roas == pytest.approx(b[ch].margin_roas)


def test_mixed_input_formats_and_line_table(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "products.json").write_text('[{"product_id": "p1", "title": "15\\" case, grey", "category": "bags", "brand": "b", "list_price": 9.0, "cost": 4.0}]')
    (tmp_path / "order_lines.csv").write_text("order_id,product_id,quantity,unit_price\no1,p1,2,9.0\no1,p9,1,5.0\n")
    (tmp_path / "shop_orders.csv").write_text(
        "order_id,session_id,user_id,order_ts,gross_amount,discount_amount,net_amount,ingested_at\n"
        "o1,s1,u1,2025-01-01 10:00:00,23.0,0.0,23.0,2025-01-01 11:00:00\n")
    made = jobs.run_order_margin(spark, folder)
    assert [(r.total_product_cost, r.true_margin) for r in made["order_margin"].collect()] == [(8.0, 15.0)]
    lines = {r.product_id: (r.cost, r.category, r.product_cost, r.product_revenue) for r in made["order_lines"].collect()}
    assert lines == {"p1": (4.0, "bags", 8.0, 18.0), "p9": (None, None, None, 5.0)}


def test_tasks_do_not_grow_with_the_input(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_BYTES", 20_000)
    before = spark.conf.get(session.PARTITIONS)
    assert len(MarketingTables(spark, sf001).share_sessions().sessions.inputFiles()) > int(before)
    assert spark.conf.get(session.PARTITIONS) == before
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        days = spark.range(50_000).selectExpr("id", "date_add(DATE'2025-01-01', int(id % 90)) AS day").coalesce(1)
        written = jobs._write_and_reload(spark, days, str(tmp_path / "days"), "csv", "day")
    finally:
        for name in small:
            spark.conf.unset(name)
    assert len(written.inputFiles()) > 1 and written.exceptAll(days).count() == 0 and written.count() == 50_000
