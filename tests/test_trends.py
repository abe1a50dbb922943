"""Cohort retention and campaign-day anomalies equal a pandas brute force."""

import math

import pandas as pd
import pytest

from adyield.plans import queries


def test_cohort_retention_matches_pandas(spark, odd):
    t = queries._t(spark, odd)
    s = t.sessions.select("user_id", "session_ts").toPandas()
    o = t.orders.select("user_id", "order_ts", "gross_amount").toPandas()
    s = s[s.user_id != "Unknown"]
    o = o[o.user_id != "Unknown"]

    def monday(ts):
        d = pd.to_datetime(ts).dt.normalize()
        return (d - pd.to_timedelta(d.dt.weekday, unit="D")).dt.date

    s["week"] = monday(s.session_ts)
    o["week"] = monday(o.order_ts)
    cohort = s.groupby("user_id").week.min().rename("cohort")
    sizes = cohort.value_counts()
    act = s[["user_id", "week"]].drop_duplicates().join(cohort, on="user_id")
    act["off"] = [(a - b).days // 7 for a, b in zip(act.week, act.cohort)]
    active = act.groupby(["cohort", "off"]).size()
    ob = o.join(cohort, on="user_id", how="inner")
    ob["off"] = [(a - b).days // 7 for a, b in zip(ob.week, ob.cohort)]
    buyers = ob.groupby(["cohort", "off"]).user_id.nunique()
    revenue = ob.groupby(["cohort", "off"]).gross_amount.sum()
    got = {(r.cohort_week, r.week_offset): r for r in queries.cohort_retention(spark, odd).collect()}
    keys = set(active.index) | set(buyers.index)
    assert set(got) == keys
    for k in keys:
        r = got[k]
        assert r.cohort_users == sizes[k[0]]
        assert r.active_users == active.get(k, 0)
        assert r.buyers == buyers.get(k, 0)
        assert r.revenue == pytest.approx(revenue.get(k, 0.0))
        assert r.retention_rate == pytest.approx(active.get(k, 0) / sizes[k[0]])


def test_campaign_daily_anomalies_match_pandas(spark, sf001):
    fcd = queries.fact_campaign_daily(spark, sf001).select(
        "campaign_id", "date", "attributed_revenue").toPandas()
    per = fcd.groupby(["campaign_id", "date"]).attributed_revenue.sum().reset_index() \
        .sort_values(["campaign_id", "date"])
    got = {(r.campaign_id, r.date): r for r in queries.campaign_daily_anomalies(spark, sf001).collect()}
    assert len(got) == len(per)
    for cid, grp in per.groupby("campaign_id"):
        vals = list(grp.attributed_revenue)
        for i, d in enumerate(grp.date):
            prev = vals[max(0, i - 14):i]
            r = got[(cid, d)]
            if prev:
                assert r.trailing_mean == pytest.approx(sum(prev) / len(prev))
            else:
                assert r.trailing_mean is None
            if len(prev) >= 2:
                sd = pd.Series(prev).std()
                assert r.trailing_std == pytest.approx(sd, abs=1e-9)
                if sd > 0:
                    z = (vals[i] - sum(prev) / len(prev)) / sd
                    assert r.z_score == pytest.approx(z)
                    assert r.anomaly == (1 if abs(z) > 3 else 0)
            if r.z_score is None:
                assert r.anomaly == 0
    assert not math.isnan(sum(r.attributed_revenue for r in got.values()))
