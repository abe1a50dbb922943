"""Weekly watches, spend spillover, shared sessions and date ranges, against plain Python."""

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.operators import quality, regression, reports, watch
from adyield.plans import jobs, queries
from adyield.plans.context import MarketingTables

MONDAY = dt.date(2025, 6, 30)


def test_effects_add_up_to_the_change_and_equal_all_orders(spark):
    """Made-up campaign-days with weeks that lack visits, orders or a whole channel."""
    rng = random.Random(1)
    rows = []
    for week, channel in itertools.product(range(8), ("email", "search", None)):
        if (week, channel) in ((0, "email"), (3, "search")):
            continue
        visits = rng.choice([0, 5, 9])
        orders = rng.randint(0, visits) if week != 5 else 0
        rows.append((MONDAY + dt.timedelta(7 * week + rng.randint(0, 6)), channel, visits, orders, float(orders * rng.randint(50, 90))))
    fcd = spark.createDataFrame(rows, "date date, channel string, attributed_sessions long, attributed_orders long, attributed_revenue double")
    got = {((r.week_start - MONDAY).days // 7, r.channel): r for r in watch.revenue_change_explained(fcd).collect()}
    figures = {((d - MONDAY).days // 7, c): (v, o, m) for d, c, v, o, m in rows}
    assert got.keys() == set(itertools.product(range(1, 8), ("email", "search", None)))
    for (week, channel), r in got.items():
        new = figures.get((week, channel), (0, 0, 0))
        old = np.mean([figures.get((w, channel), (0, 0, 0)) for w in range(max(0, week - 4), week)], axis=0)
        share = lambda x, k: x[k + 1] / x[k] if x[k] else None
        pick = lambda a, b: a if a is not None else b if b is not None else 0
        before = [old[0], *(pick(share(old, k), share(new, k)) for k in (0, 1))]
        after = [new[0], *(pick(share(new, k), share(old, k)) for k in (0, 1))]
        effects = [0.0] * 3
        for order in itertools.permutations(range(3)):
            now = list(before)
            for k in order:
                was, now[k] = math.prod(now), after[k]
                effects[k] += (math.prod(now) - was) / 6
        assert [r.visits_effect, r.conversion_effect, r.order_value_effect] == pytest.approx(effects)
        assert r.revenue_change == pytest.approx(new[2] - old[2]) == pytest.approx(sum(effects))


def test_a_lasting_drop_is_flagged_and_steady_rates_are_not(spark):
    """Made-up visits: email converts at 10% and from week 12 on at 5%, search always at 10%."""
    rng = np.random.default_rng(2)
    weekly = {(c, w): (n := 2000, int(rng.binomial(n, 0.05 if c == "email" and w >= 12 else 0.1))) for c in ("email", "search") for w in range(20)}
    table = spark.createDataFrame([(c, w, *x) for (c, w), x in weekly.items()], "channel string, w int, n int, bought int")
    visits = table.select("channel", F.explode(F.sequence(F.lit(1), "n")).alias("k"), "w", "bought") \
        .select(F.concat_ws("-", "channel", "w", "k").alias("session_id"), "channel", F.date_add(F.lit(MONDAY), F.col("w") * 7).alias("session_date"),
                (F.col("k") <= F.col("bought")).cast("int").alias("purchase_flag"))
    visits = visits.unionByName(visits.where("purchase_flag = 1 AND k < 5")).unionByName(visits.limit(3).withColumn("channel", F.lit(None)))
    score, seen = {"email": 0.0, "search": 0.0}, {"email": (0, 0), "search": (0, 0)}
    rows = watch.channel_fatigue_watch(visits).orderBy("channel", "week_start").collect()
    assert len(rows) == len(weekly)
    for r in rows:
        week, (all_n, all_x) = (r.week_start - MONDAY).days // 7, seen[r.channel]
        n, x = weekly[r.channel, week]
        z = 0.0
        if all_n:
            p = (x + all_x) / (n + all_n)
            z = (all_x / all_n - x / n) / math.sqrt(p * (1 - p) * (1 / n + 1 / all_n))
        score[r.channel], seen[r.channel] = max(0.0, score[r.channel] + z - 0.5), (all_n + n, all_x + x)
        assert (r.sessions, r.buying_sessions, r.earlier_rate) == (n, x, pytest.approx(all_x / all_n) if all_n else None)
        assert r.drop_score == pytest.approx(score[r.channel]) and r.fatigue_flag == (r.channel == "email" and week >= 12)


def test_spillover_equals_least_squares(spark):
    """Made-up days on which social spend feeds organic visits."""
    rng = np.random.default_rng(3)
    days = 40
    spend = rng.uniform(100, 200, (days, 2))
    x = np.column_stack([np.ones(days), spend, np.arange(days) % 7, np.arange(days), np.arange(days) % 3 == 0]).astype(float)
    visits = np.column_stack([rng.integers(20, 30, days), (spend[:, 1] / 4 + rng.integers(0, 9, days)).astype(int), rng.integers(20, 30, days)])
    names = ["email", "organic", "social"]
    features = spark.createDataFrame([(MONDAY + dt.timedelta(k), *map(float, s), k % 7, k, int(k % 3 == 0), 1.0) for k, s in enumerate(spend)],
                                     "date date, spend_email double, spend_social double, day_of_week int, trend int, promo_flag int, daily_revenue double")
    sessions = spark.createDataFrame([(dt.datetime.combine(MONDAY + dt.timedelta(k), dt.time(12)), c) for k, v in enumerate(visits)
                                      for c, n in zip(names, v.tolist(), strict=True) for _ in range(n)], "session_ts timestamp_ntz, channel string")
    got = {(r.spend_channel, r.traffic_channel): r for r in regression.spend_spillover(features, sessions).collect()}
    assert len(got) == 4
    for (spending, other), r in got.items():
        rest = [k for k, n in enumerate(names) if n != spending]
        share = 100 * visits[:, names.index(other)] / visits[:, rest].sum(axis=1)
        beta, sse, *_ = np.linalg.lstsq(x, share, rcond=None)
        k = 1 + ["email", "social"].index(spending)
        scale = spend[:, k - 1].mean() / 10
        error = math.sqrt(sse[0] / (days - 6) * np.linalg.inv(x.T @ x)[k, k])
        assert (r.effect_pp, r.std_error) == (pytest.approx(beta[k] * scale), pytest.approx(error * scale))
    assert got["social", "organic"].effect_pp > 0 and got["social", "organic"].p_value < 0.01


def test_sessions_are_deduplicated_once(spark, odd):
    for plan in (MarketingTables(spark, odd).fact_sessions, MarketingTables(spark, odd).sessions_flagged):
        assert not [f for f in plan.inputFiles() if "web_sessions" in f]  # both branches read the written table


def test_a_report_on_one_month_reads_one_month(spark, odd, tmp_path, capsys):
    jobs.run_marketing_etl(spark, odd, str(tmp_path))
    fcd = jobs.read_fact_table(spark, str(tmp_path), "fact_campaign_daily")
    reports.in_date_range(fcd, "2025-09-01", "2025-09-30").explain()
    folders = re.sub(r"#\d+", "", re.search(r"PartitionFilters: \[(.*?)\]", capsys.readouterr().out)[1])
    assert "(month >= 2025-09)" in folders and "(month <= 2025-09)" in folders
    wanted = queries.executive_kpis(spark, odd, "2025-09-01", "2025-09-30").first()
    assert list(reports.executive_kpis(fcd, "2025-09-01", "2025-09-30").first()) == pytest.approx(list(wanted))


def test_duplicates_are_counted_exactly(spark):
    rows = [(k % 7, None if k % 3 else "x", float("nan") if k % 2 else -0.0) for k in range(90)] + [(99, "y", 1.0)]
    table = spark.createDataFrame(rows, "a int, `b.c` string, d double").unionByName(spark.createDataFrame([(0, "x", 0.0)], "a int, `b.c` string, d double"))
    assert quality._repeated_rows(table).first()[0] == table.count() - table.distinct().count() > 0
    assert quality._repeated_rows(table.where("a = 99")).first()[0] == 0
