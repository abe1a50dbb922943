"""A user holding a third of all sessions: results stay exact and complete."""

import datetime as dt

import pytest

from adyield.operators import attribution, cleaning, facts, margin, reports
from adyield.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up traffic: user "G" (a shared account) owns a third of 3,000 sessions and orders.
    t0 = dt.datetime(2025, 7, 1)
    rows, orders = [], []
    for i in range(3000):
        user = "G" if i % 3 == 0 else (None if i % 7 == 0 else f"U{i % 50}")
        ts = t0 + dt.timedelta(minutes=37 * i)
        rows.append((f"S{i}", user, ts, "web", ["search", "email"][i % 2], f"C{i % 4}", None, ts))
        if i % 5 == 0:
            orders.append((f"O{i}", f"S{i}", user, ts + dt.timedelta(minutes=5), 100.0 + i % 9, 0.0,
                           100.0 + i % 9, ts + dt.timedelta(minutes=6)))
    sessions = spark.createDataFrame(rows, RAW_SCHEMAS["web_sessions"]).repartition(6)
    orders = spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([], RAW_SCHEMAS["order_lines"])
    products = spark.createDataFrame([], RAW_SCHEMAS["products"])
    users = spark.createDataFrame([("G", dt.date(2025, 1, 1), "1", "Value", "web")], RAW_SCHEMAS["shop_users"])
    return cleaning.clean_sessions(sessions), cleaning.clean_orders(orders), lines, products, users


def test_fact_sessions_under_skew(spark, skewed):
    cs, co, lines, products, users = skewed
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fs = facts.fact_sessions(cs, margin.orders_with_margin(co, lines, products), users).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(fs) == 3000
    new = [r for r in fs if r.is_new_user == 1]
    assert sorted(r.user_id for r in new) == sorted({r.user_id for r in fs})
    assert sum(r.purchase_flag for r in fs) == 600
    g = [r for r in fs if r.user_id == "G"]
    assert len(g) == 1000 and all(r.segment == "Value" for r in g)


def test_true_cac_and_multi_touch_under_skew(spark, skewed):
    cs, co, lines, products, users = skewed
    wm = margin.orders_with_margin(co, lines, products)
    attributed = facts.attribute_orders(cs, wm)
    flagged = facts.flag_first_visits(attributed, cs)
    prof = spark.createDataFrame([("search", 10.0), ("email", 10.0)], "channel string, total_spend double")
    cac = {r.channel: r.new_users for r in reports.true_cac(prof, flagged).collect()}
    assert sum(cac.values()) == 52
    mt = attribution.multi_touch_attribution(cs, co).collect()
    total = sum(r.linear_revenue for r in mt)
    assert total == pytest.approx(sum(r.gross_amount for r in co.collect()))
    assert sum(r.linear_orders for r in mt) == pytest.approx(600)
