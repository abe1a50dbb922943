"""Readouts of a pause and of a new budget, and the dashboards' tables, against plain Python."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.__main__ import named_query
from adyield.operators import experiments, regression
from adyield.plans import jobs, queries

START = dt.date(2025, 7, 1)


def test_a_pause_is_read_out_against_the_other_tiers(spark):
    """Made-up revenue per day; tier 1 pauses from day 88 on, so days before 4 are in no whole block."""
    rng = np.random.default_rng(1)
    rows = [(t, START + dt.timedelta(d), float(rng.integers(50, 99)), float(rng.integers(1, 30))) for t in ("1", "2", None) for d in range(116)]
    r = experiments.holdout_readout(spark.createDataFrame(rows, "city_tier string, session_date date, revenue double, channel_revenue double"),
                                    "1", START + dt.timedelta(88)).first()
    total = lambda tier, k, b: sum(x[k] for x in rows if x[0] == tier and 4 + 28 * b <= (x[1] - START).days < 32 + 28 * b)
    ratio = [total("1", 2, b) / total("2", 2, b) for b in range(3)]
    part = np.mean([total("1", 3, b) / total("2", 2, b) for b in range(3)])
    others, own = total("2", 2, 3), total("1", 2, 3)
    lost = others * np.mean(ratio) - own
    assert list(r)[1:] == pytest.approx([others * np.mean(ratio), own, lost, others * np.std(ratio, ddof=1) * math.sqrt(4 / 3), others * part, 100 * lost / (others * part)])
    empty = experiments.holdout_readout(spark.createDataFrame(rows[:20], "city_tier string, session_date date, revenue double, channel_revenue double"), "1", START)
    assert list(empty.first())[1:] == [None, pytest.approx(sum(x[2] for x in rows[:20])), None, None, None, None]


def test_gain_of_a_new_budget_and_its_error(spark):
    """Made-up days; spend changes with the new budget."""
    rng, n, k = np.random.default_rng(2), 60, 40
    spend = rng.uniform(100, 200, n) + np.where(np.arange(n) >= k, 80, 0)
    x = np.column_stack([np.ones(n), spend, np.arange(n) % 7, np.arange(n), np.arange(n) % 5 == 0]).astype(float)
    y = x @ [50, 3, 4, 1, 20] + rng.normal(0, 30, n)
    features = spark.createDataFrame([(START + dt.timedelta(d), float(spend[d]), d % 7, d, int(d % 5 == 0), float(y[d])) for d in range(n)],
                                     "date date, spend_a double, day_of_week int, trend int, promo_flag int, daily_revenue double")
    beta, sse, *_ = np.linalg.lstsq(x[:k], y[:k], rcond=None)
    old = x[k:].copy()
    old[:, 1] = spend[:k].mean()
    inverse = np.linalg.inv(x[:k].T @ x[:k])
    rows = regression.budget_rollout(features, START + dt.timedelta(k)).orderBy("date").collect()
    assert len(rows) == n - k
    for i, r in enumerate(rows, 1):
        v = old[:i].sum(axis=0)
        assert r.baseline_revenue == pytest.approx(old[i - 1] @ beta)
        assert r.cumulative_gain == pytest.approx((y[k : k + i] - old[:i] @ beta).sum())
        assert r.gain_error == pytest.approx(math.sqrt(sse[0] / (k - 5) * (i + v @ inverse @ v)))
    assert regression.budget_rollout(features, START + dt.timedelta(3)).where("gain_error IS NOT NULL").count() == 0
    assert regression.budget_rollout(features).count() == 30


def test_devices_sum_to_the_campaign_days(spark, odd, tmp_path):
    tables = jobs.run_dashboard_extract(spark, odd, str(tmp_path))
    keys, figures = ["date", "campaign_id", "channel"], ["spend", "impressions", "clicks", "attributed_sessions", "attributed_orders", "attributed_revenue", "attributed_margin"]
    sums = [{tuple(r)[:3]: tuple(r)[3:] for r in t.groupBy(keys).agg(*[F.sum(c) for c in figures]).collect()}
            for t in (tables["campaign_days_by_device"], queries.fact_campaign_daily(spark, odd))]
    assert sums[0].keys() == sums[1].keys()
    assert all(sums[0][k] == pytest.approx(v) for k, v in sums[1].items())
    assert tables["campaign_days_by_device"].groupBy(*keys, "device").count().where("count > 1").count() == 0
    assert all(t.count() > 0 for t in tables.values())


def test_command_line_names_are_queries_and_jobs_only():
    assert all(map(named_query, ["channel_profitability", "repurchase_scoring_run", "dashboard_extract_run", "fact_sessions_incremental_merge"]))
    assert not any(map(named_query, ["", "materialize", "MarketingTables", "run_marketing_etl", "itertools", itertools.__name__]))
