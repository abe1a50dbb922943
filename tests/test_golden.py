"""A hand-sized case worked out by hand, covering copies, nulls, orphans and zero spend."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adyield.operators import cleaning, facts, margin, reports
from adyield.schemas import RAW_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def case(spark):
    # Made-up shop data: S1 arrives twice (the later copy differs), S3/S4 are anonymous,
    # O1 is loaded twice, O2 has net above gross, O3 has no lines, O4's session never arrives,
    # P9 is not in the catalogue, one spend row is an exact copy and one day has zero spend.
    sessions = spark.createDataFrame([
        ("S1", "U1", ts("2025-07-07 09:00"), "Mobile", " Search ", "C1", "/a", ts("2025-07-07 09:01")),
        ("S1", "U1", ts("2025-07-07 09:30"), "web", "search", "C1", "/a", ts("2025-07-07 12:00")),
        ("S2", "U1", ts("2025-07-07 09:00"), "web", "SEARCH", "C1", "/b", ts("2025-07-07 09:02")),
        ("S3", None, ts("2025-07-07 10:00"), None, "email\t", "C2", None, ts("2025-07-07 10:01")),
        ("S4", None, ts("2025-07-08 10:00"), "web", " email", "C2", "/c", ts("2025-07-08 10:01")),
        ("S5", "U2", ts("2025-07-08 11:00"), "web", "search", "C1", "/d", ts("2025-07-08 11:01")),
        ("S6", "U2", ts("2025-07-08 12:00"), "web", "organic", None, "/e", ts("2025-07-08 12:01")),
    ], RAW_SCHEMAS["web_sessions"])
    orders = spark.createDataFrame([
        ("O1", "S1", "U1", ts("2025-07-07 09:05"), 200.0, 20.0, 180.0, ts("2025-07-07 09:06")),
        ("O1", "S1", "U1", ts("2025-07-07 09:05"), 200.0, 20.0, 180.0, ts("2025-07-07 09:06")),
        ("O2", "S4", None, ts("2025-07-08 10:05"), 100.0, 0.0, 110.0, ts("2025-07-08 10:06")),
        ("O3", "S5", "U2", ts("2025-07-08 11:05"), 300.0, 30.0, 270.0, ts("2025-07-08 11:06")),
        ("O4", "S9", "U2", ts("2025-07-08 13:00"), 50.0, None, 50.0, ts("2025-07-08 13:01")),
    ], RAW_SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([("O1", "P1", 1, 100.0), ("O1", "P2", 2, 50.0),
                                   ("O2", "P9", 1, 100.0), ("O4", "P2", 1, 50.0)],
                                  RAW_SCHEMAS["order_lines"])
    products = spark.createDataFrame([("P1", "t1", "books", "a", 120.0, 60.0),
                                      ("P2", "t2", "beauty", "b", 40.0, 20.0)],
                                     RAW_SCHEMAS["products"])
    users = spark.createDataFrame([("U1", d("2025-06-01"), "1", "premium", "mobile"),
                                   ("U2", d("2025-06-15"), "2", "value", "web")],
                                  RAW_SCHEMAS["shop_users"])
    spend = spark.createDataFrame([
        (d("2025-07-07"), "C1", "Search", 100.0, 1000, 50, 0),
        (d("2025-07-07"), "C1", "Search", 100.0, 1000, 50, 0),
        (d("2025-07-07"), "C2", "email", 0.0, 0, 0, 0),
        (d("2025-07-08"), "C1", "search", 150.0, 1000, 30, 0),
        (d("2025-07-08"), "C2", "Email", 50.0, 500, 10, 0),
        (d("2025-07-09"), "C1", "search", 100.0, 800, 20, 1),
    ], RAW_SCHEMAS["ad_spend_daily"])
    cs = cleaning.clean_sessions(sessions)
    co = cleaning.clean_orders(orders)
    om = margin.order_margin(co, lines, products)
    wm = margin.orders_with_margin(co, lines, products)
    fs = facts.fact_sessions(cs, wm, users)
    fcd = facts.fact_campaign_daily(facts.attribute_orders(cs, wm), cleaning.clean_ad_spend(spend))
    return dict(cs=cs, co=co, om=om, fs=fs, fcd=fcd, spend=spend, lines=lines, products=products)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_clean_sessions(case):
    cs = by(case["cs"], "session_id")
    assert len(cs) == 6
    assert cs["S1"].device == "mobile" and cs["S1"].channel == "search"
    assert cs["S1"].session_ts == ts("2025-07-07 09:00")
    assert cs["S3"].device == "unknown" and cs["S3"].user_id == "Unknown"
    assert cs["S3"].channel == "email" and cs["S4"].channel == "email"


def test_order_margin_and_fence(case):
    om = by(case["om"], "order_id")
    assert len(om) == 4
    assert [om[o].total_product_cost for o in ("O1", "O2", "O3", "O4")] == [100.0, 0.0, None, 20.0]
    assert [om[o].true_margin for o in ("O1", "O2", "O3", "O4")] == [100.0, 100.0, None, 30.0]
    assert om["O2"].net_gt_gross_flag == 1 and om["O1"].net_gt_gross_flag == 0
    assert all(r.margin_outlier_flag == 0 for r in om.values())
    fence = margin.margin_fence(margin.orders_with_margin(case["co"], case["lines"], case["products"]))
    assert fence.collect()[0].asDict() == {"q1": 65.0, "q3": 100.0, "fence": 205.0}


def test_fact_sessions(case):
    fs = by(case["fs"], "session_id")
    assert [fs[s].is_new_user for s in ("S1", "S2", "S3", "S4", "S5", "S6")] == [1, 1, 1, 0, 1, 0]
    assert [fs[s].true_margin for s in ("S1", "S2", "S3", "S4", "S5", "S6")] == [100, 0, 0, 100, 0, 0]
    assert fs["S1"].discount_rate == pytest.approx(0.1) and fs["S2"].discount_rate == 0
    assert fs["S1"].segment == "premium" and fs["S3"].segment is None
    assert case["fs"].where(F.col("order_id") == "O4").count() == 0


def test_fact_campaign_daily(case):
    rows = {(r.date.isoformat()[5:], r.campaign_id): r for r in case["fcd"].collect()}
    assert len(rows) == 5
    r = rows[("07-07", "C1")]
    assert (r.attributed_sessions, r.attributed_orders, r.attributed_revenue, r.attributed_margin) == (2, 1, 200, 100)
    assert (r.roas, r.cpc, r.ctr, r.cvr, r.cac_proxy) == (2, 2, 0.05, 0.5, 100)
    r = rows[("07-07", "C2")]
    assert (r.attributed_sessions, r.roas, r.cpc, r.ctr, r.cvr, r.cac_proxy) == (1, None, None, None, 0, None)
    r = rows[("07-08", "C1")]
    assert (r.attributed_revenue, r.attributed_margin, r.roas, r.cpc, r.cvr, r.cac_proxy) == (300, 0, 2, 5, 1, 150)
    r = rows[("07-09", "C1")]
    assert (r.attributed_sessions, r.roas, r.cvr, r.cac_proxy) == (0, 0, None, None)
    assert r.ctr == pytest.approx(0.025)


def test_channel_reports(case):
    prof = by(reports.channel_profitability(case["fcd"]), "channel")
    assert (prof["search"].total_spend, prof["search"].total_revenue, prof["search"].total_margin) == (350, 500, 100)
    assert (prof["email"].total_spend, prof["email"].total_revenue, prof["email"].total_margin) == (50, 100, 100)
    assert sum(r.spend_share_pct for r in prof.values()) == pytest.approx(100)
    sess = facts.flag_first_visits(case["fs"].drop("is_new_user"), case["cs"])
    cac = by(reports.true_cac(reports.channel_profitability(case["fcd"]), sess), "channel")
    assert (cac["search"].new_users, cac["search"].true_cac) == (2, 175)
    assert (cac["email"].new_users, cac["email"].true_cac) == (1, 50)
    b = reports.blended_vs_attributed(case["co"], case["fcd"]).collect()[0]
    assert (b.blended_roas, b.attributed_roas, b.unattributed_gap) == (1.625, 1.5, 50)


def test_promo_flags(case):
    derived = {r.date.day: r.promo_flag for r in facts.promo_days(case["fcd"]).collect()}
    assert derived == {7: 0, 8: 1, 9: 0}
    source = {r.date.day: r.promo_flag for r in facts.fact_channel_daily(case["fcd"], "source").collect()}
    assert source == {7: 0, 8: 0, 9: 1}
    ch = facts.fact_channel_daily(case["fcd"]).collect()
    assert {(r.date.day, r.day_of_week, r.week_index) for r in ch} == {(7, 0, 0), (8, 1, 0), (9, 2, 0)}


def test_new_vs_returning_always_two_rows(case):
    sess = facts.flag_first_visits(case["fs"].drop("is_new_user"), case["cs"])
    rows = by(reports.new_vs_returning(sess.where(F.col("is_new_user") == 1)), "user_type")
    assert set(rows) == {"New Users", "Returning Users"}
    assert rows["Returning Users"].sessions == 0 and rows["Returning Users"].cvr_pct is None


def test_rounding_is_half_even_on_the_binary_value(spark):
    from adyield.functions.columns import round_half_even
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [0.12, 0.38, 2.5, 1.01]
    got0 = [r[0] for r in df.select(round_half_even("x", 0).alias("r")).collect()]
    assert got0 == [0.0, 0.0, 2.0, 1.0]


def test_date_range_and_week_label(spark, case):
    from adyield.functions.columns import week_label
    prof = by(reports.channel_profitability(reports.in_date_range(case["fcd"], "2025-07-08", "2025-07-08")),
              "channel")
    assert prof["search"].total_spend == 150 and prof["email"].total_spend == 50
    empty = reports.executive_kpis(case["fcd"], "2026-01-01", "2026-01-31").collect()[0]
    assert empty.total_spend == 0 and empty.roas is None
    df = spark.createDataFrame([(d("2025-07-03"),), (d("2025-07-06"),), (d("2025-07-07"),)], "d date")
    assert [r[0] for r in df.select(week_label("d")).collect()] == [
        "2025-06-30/2025-07-06", "2025-06-30/2025-07-06", "2025-07-07/2025-07-13"]
