"""Multi-touch credit equals a brute-force pairwise computation, and conserves revenue."""

import datetime as dt
from collections import defaultdict

import pytest

from adyield.operators.attribution import multi_touch_attribution
from adyield.plans import queries


def brute(sessions, orders):
    sess_by_user = defaultdict(list)
    by_id = {}
    for s in sessions:
        by_id[s["session_id"]] = s
        if s["user_id"] != "Unknown":
            sess_by_user[s["user_id"]].append(s)
    res = defaultdict(lambda: [0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0])
    for o in orders:
        g = o["gross_amount"] or 0.0
        p = by_id.get(o["session_id"])
        pch = p["channel"] if p else None
        res[pch][0] += 1
        res[pch][1] += g
        prior = [s for s in sess_by_user.get(o["user_id"], []) if s["session_ts"] <= o["order_ts"]] \
            if o["user_id"] != "Unknown" else []
        if prior:
            first = min(sess_by_user[o["user_id"]], key=lambda s: (s["session_ts"], s["session_id"]))
            res[first["channel"]][2] += 1
            res[first["channel"]][3] += g
            for s in prior:
                res[s["channel"]][4] += 1 / len(prior)
                res[s["channel"]][5] += g / len(prior)
            ages = [2 ** ((s["session_ts"] - o["order_ts"]).total_seconds() / (7 * 86400)) for s in prior]
            for s, w in zip(prior, ages, strict=True):
                res[s["channel"]][6] += w / sum(ages)
                res[s["channel"]][7] += g * w / sum(ages)
        else:
            res[pch][2] += 1
            res[pch][3] += g
            res[pch][4] += 1
            res[pch][5] += g
            res[pch][6] += 1
            res[pch][7] += g
    return res


def check(df, sessions, orders):
    got = {r.channel: r for r in df.collect()}
    exp = brute(sessions, orders)
    assert set(got) == set(exp)
    for ch, e in exp.items():
        r = got[ch]
        assert (r.last_touch_orders, r.first_touch_orders) == (e[0], e[2])
        assert r.last_touch_revenue == pytest.approx(e[1])
        assert r.first_touch_revenue == pytest.approx(e[3])
        assert r.linear_orders == pytest.approx(e[4])
        assert r.linear_revenue == pytest.approx(e[5])
        assert (r.decay_orders, r.decay_revenue) == (pytest.approx(e[6], rel=1e-5), pytest.approx(e[7], rel=1e-5))


def test_hand_built_case_with_ties_and_a_heavy_user(spark):
    t0 = dt.datetime(2025, 7, 1, 10, 0)
    # Made-up visits: user H has many sessions in one hour and across days; an order shares
    # its timestamp with a session; anonymous and orphan orders fall back.
    sessions = [dict(session_id=f"H{i}", user_id="H", session_ts=t0 + dt.timedelta(minutes=7 * i),
                     channel=["search", "email", "organic"][i % 3]) for i in range(40)]
    sessions += [dict(session_id="A1", user_id="A", session_ts=t0, channel="referral"),
                 dict(session_id="A2", user_id="A", session_ts=t0 + dt.timedelta(days=2), channel=None),
                 dict(session_id="N1", user_id="Unknown", session_ts=t0, channel="email")]
    orders = [dict(order_id="o1", session_id="H3", user_id="H", order_ts=t0 + dt.timedelta(minutes=21), gross_amount=90.0),
              dict(order_id="o2", session_id="H39", user_id="H", order_ts=t0 + dt.timedelta(hours=5), gross_amount=40.0),
              dict(order_id="o3", session_id="A2", user_id="A", order_ts=t0 + dt.timedelta(days=2, minutes=5), gross_amount=10.0),
              dict(order_id="o4", session_id="N1", user_id="Unknown", order_ts=t0, gross_amount=7.0),
              dict(order_id="o5", session_id="ZZ", user_id="A", order_ts=t0 - dt.timedelta(days=1), gross_amount=3.0)]
    sdf = spark.createDataFrame(sessions, "session_id string, user_id string, session_ts timestamp_ntz, channel string")
    odf = spark.createDataFrame(orders, "order_id string, session_id string, user_id string, order_ts timestamp_ntz, gross_amount double")
    check(multi_touch_attribution(sdf, odf, bucket_seconds=3600), sessions, orders)
    check(multi_touch_attribution(sdf, odf, bucket_seconds=60), sessions, orders)


def test_real_tables_conserve_revenue_and_match_brute_force(spark, sf001):
    t = queries._t(spark, sf001)
    cs = t.sessions.select("session_id", "user_id", "session_ts", "channel")
    co = t.orders.select("order_id", "session_id", "user_id", "order_ts", "gross_amount")
    df = queries.multi_touch_attribution(spark, sf001)
    check(df, [r.asDict() for r in cs.collect()], [r.asDict() for r in co.collect()])
    total = co.groupBy().sum("gross_amount").collect()[0][0]
    rows = df.collect()
    for col in ("last_touch_revenue", "first_touch_revenue", "linear_revenue", "decay_revenue"):
        assert sum(r[col] for r in rows) == pytest.approx(total)


def test_result_does_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        a = sorted((tuple(r) for r in queries.multi_touch_attribution(spark, sf001).collect()),
                   key=lambda t: t[0] or "")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    b = sorted((tuple(r) for r in queries.multi_touch_attribution(spark, sf001).collect()),
               key=lambda t: t[0] or "")
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1] == y[1] and x[3] == y[3]
        assert x[6] == pytest.approx(y[6]) and x[5] == pytest.approx(y[5])
