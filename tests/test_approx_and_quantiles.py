"""Sketch answers stay inside their stated error; exact percentiles equal NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adyield.functions.quantiles import exact_percentiles
from adyield.plans import queries


def _bounds(sorted_vals, lo_frac, hi_frac):
    n = len(sorted_vals)
    lo = min(max(math.floor(lo_frac * n), 1), n)
    hi = min(max(math.ceil(hi_frac * n), 1), n)
    return sorted_vals[lo - 1], sorted_vals[hi - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_margin_quartiles_within_one_percent_of_rank(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    vals = sorted(r[0] for r in queries.order_margin(spark, base).select("true_margin").collect()
                  if r[0] is not None)
    row = queries.approx_margin_quartiles(spark, base).collect()[0]
    lo, hi = _bounds(vals, 0.24, 0.26)
    assert lo <= row.q1 <= hi
    lo, hi = _bounds(vals, 0.74, 0.76)
    assert lo <= row.q3 <= hi
    assert row.fence == pytest.approx(row.q3 + 3 * (row.q3 - row.q1))
    assert row.outlier_count == sum(1 for v in vals if v > row.fence)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_daily_reach_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    from pyspark.sql import functions as F
    exact = queries.clean_sessions(spark, base).where(F.col("channel").isNotNull()) \
        .groupBy(F.to_date("session_ts").alias("session_date"), "channel") \
        .agg(F.count("*").alias("n"), F.countDistinct("user_id").alias("users"))
    got = queries.approx_channel_daily_reach(spark, base)
    rows = got.join(exact, ["session_date", "channel"], "full").collect()
    assert all(r.sessions == r.n for r in rows)
    errs = [abs(r.est_users - r.users) / r.users for r in rows]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_segment_quantiles_within_bounds(spark, sf001):
    from pyspark.sql import functions as F
    t = queries._t(spark, sf001)
    buyers = t.orders.join(t.users.select("user_id", "segment"), "user_id") \
        .where(F.col("segment").isNotNull())
    by_seg = {}
    for r in buyers.select("segment", "gross_amount").collect():
        by_seg.setdefault(r.segment, []).append(r.gross_amount)
    for r in queries.approx_segment_order_value_quantiles(spark, sf001).collect():
        vals = sorted(by_seg[r.segment])
        assert r.orders == len(vals)
        lo, hi = _bounds(vals, 0.49, 0.51)
        assert lo <= r.p50 <= hi
        lo, hi = _bounds(vals, 0.89, 0.91)
        assert lo <= r.p90 <= hi


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60))
def test_exact_percentiles_equal_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    row = exact_percentiles(df, "x", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()[0]
    expected = np.percentile(np.array(values, dtype=float), [0, 25, 50, 75, 100])
    got = [row.p00, row.p25, row.p50, row.p75, row.p100]
    assert np.allclose(got, expected)


def test_exact_percentiles_per_group_with_a_dominant_value(spark):
    # Made-up groups: group 'a' has one value repeated on a third of its rows.
    rows = [("a", 7.0)] * 400 + [("a", float(i)) for i in range(800)] + [("b", float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in exact_percentiles(df, "x", [0.25, 0.9], by=["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([x for k, x in rows if k == g])
        assert got[g].p25 == pytest.approx(np.percentile(vals, 25))
        assert got[g].p90 == pytest.approx(np.percentile(vals, 90))


def test_exact_percentiles_answers_for_many_groups(spark):
    df = spark.range(24000).selectExpr("id % 12000 AS g", "double(id) AS x")
    got = exact_percentiles(df, "x", [0.5], by=["g"])
    assert got.count() == 12000
    assert got.where("p50 <> g + 6000").count() == 0


def test_percentiles_of_very_many_groups_and_a_null_group(spark):
    groups = 100_000
    table = spark.range(3 * groups).selectExpr(f"nullif(id % {groups}, 0) AS g", "CAST(id AS double) AS v")
    got = exact_percentiles(table, "v", [0.25, 0.5], by=["g"], names=["a", "b"])
    wrong = got.where(f"n != 3 OR b != coalesce(g, 0) + {groups} OR a != coalesce(g, 0) + {groups // 2}")
    assert got.count() == groups and wrong.count() == 0
