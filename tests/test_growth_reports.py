"""Attribution by removal, bundles, saturation, payback, budget split and planning reports against brute force."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from statistics import stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from adyield.operators import budget_split, customers, experiments, journeys, saturation
from adyield.plans import jobs, queries
from adyield.plans.context import MarketingTables


def rows_by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_order_lines_keep_every_row(spark, odd):
    got = queries.order_line_margin(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/order_lines.parquet").count()
    assert got.where("product_revenue <> quantity * unit_price OR (cost IS NULL) <> (product_cost IS NULL)").count() == 0


def test_credit_equals_chains_with_a_channel_taken_out(spark, odd):
    t = MarketingTables(spark, odd)
    orders = defaultdict(list)
    for o in t.orders.collect():
        orders[o.session_id].append(o.gross_amount)
    users = defaultdict(list)
    for s in t.sessions.where("channel IS NOT NULL AND user_id <> 'Unknown'").collect():
        users[s.user_id].append((s.session_ts, s.session_id, s.channel))
    steps, matched = Counter(), []
    for visits in users.values():
        state = "start"
        for _, session, channel in sorted(visits):
            steps[state, channel] += 1
            state = channel
            if session in orders:
                matched += orders[session]
                steps[channel, "order"] += 1
                state = "start"
        if state != "start":
            steps[state, "none"] += 1
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(without=None):
        p = defaultdict(float, order=1.0)
        for _ in range(3000):
            new = defaultdict(float, order=1.0)
            for (a, b), n in steps.items():
                new[a] += n / leaving[a] * (0.0 if b == without else p[b])
            p = new
        return p["start"]

    channels = {c for _, c in steps} - {"order", "none"}
    effect = {c: 1 - chance(c) / chance() for c in channels}
    got = rows_by(queries.data_driven_attribution(spark, odd), "channel")
    assert {c for c, in got} == channels
    for c in channels:
        r, share = got[c,], effect[c] / sum(effect.values())
        assert (r.removal_effect, r.credit_share) == pytest.approx((effect[c], share))
        assert (r.credited_orders, r.credited_revenue) == pytest.approx((share * len(matched), share * sum(matched)))
    nothing = journeys.data_driven_attribution(t.sessions, t.orders.where("false")).collect()
    assert len(nothing) == len(channels) and all(r[1:] == (None,) * 4 for r in nothing)


def test_bundles_equal_counted_pairs(spark, odd):
    t = MarketingTables(spark, odd)
    orders = {o.order_id: o.session_id for o in t.orders.collect()}
    social = {s.session_id for s in t.sessions.where("channel = 'paid_social'").collect()}
    baskets = defaultdict(set)
    for line in t.lines.collect():
        if (line.quantity or 0) > 0 and line.order_id in orders:
            baskets[line.order_id].add(line.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    won = Counter(p for o, b in baskets.items() if orders[o] in social for p in itertools.combinations(sorted(b), 2))
    got = rows_by(queries.bundle_candidates(spark, odd), "product_a", "product_b")
    assert got.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        r = got[a, b]
        assert (r.orders_together, r.paid_social_orders) == (n, won[a, b])
        assert (r.support_pct, r.confidence_ab, r.confidence_ba, r.lift) == pytest.approx(
            (100 * n / len(baskets), n / single[a], n / single[b], n * len(baskets) / single[a] / single[b]))


def test_completeness_equals_counted_delays(spark, odd):
    t = MarketingTables(spark, odd)
    sessions = {s.session_id: s for s in t.sessions.collect()}
    first = {}
    for o in sorted(t.raw("shop_orders").collect(), key=lambda o: o.ingested_at):
        first.setdefault(o.order_id, o)
    days = lambda known, s: max(0, (known.date() - s.session_ts.date()).days)
    s_delays = [days(s.ingested_at, s) for s in sessions.values()]
    o_delays = [(days(max(o.ingested_at, sessions[o.session_id].ingested_at), sessions[o.session_id]), o.gross_amount)
                for o in first.values() if o.session_id in sessions]
    got = rows_by(queries.report_completeness(spark, odd), "days_waited")
    assert sorted(d for d, in got) == list(range(1 + max([*s_delays, *(d for d, _ in o_delays)])))
    revenue = sum(g for _, g in o_delays)
    for (d,), r in got.items():
        assert r[1:] == pytest.approx((100 * sum(x <= d for x in s_delays) / len(s_delays),
                                       100 * sum(x <= d for x, _ in o_delays) / len(o_delays),
                                       100 * sum(g for x, g in o_delays if x <= d) / revenue))
    assert got[max(got)][1:] == (100.0, 100.0, 100.0)
    assert experiments.report_completeness(t.sessions.where("false"), t.raw("shop_orders")).count() == 0


def test_pause_plan_equals_blocks_by_hand(spark, odd):
    facts = MarketingTables(spark, odd).fact_sessions.select("city_tier", "session_date", "gross_amount", "channel").collect()
    start = min(r.session_date for r in facts)
    blocks = ((max(r.session_date for r in facts) - start).days + 1) // 28
    tiers = sorted({r.city_tier for r in facts if r.city_tier is not None})
    money, social = Counter(), Counter()
    for r in facts:
        k = (r.session_date - start).days // 28
        if k < blocks and r.city_tier is not None:
            money[r.city_tier, k] += r.gross_amount
            social[r.city_tier] += r.gross_amount * (r.channel == "paid_social")
    got = rows_by(queries.holdout_test_plan(spark, odd), "city_tier")
    assert sorted(c for c, in got) == tiers
    for c in tiers:
        own = [money[c, k] for k in range(blocks)]
        others = [sum(money[x, k] for x in tiers if x != c) for k in range(blocks)]
        changes = [100 * (own[k] / own[k - 1] / (others[k] / others[k - 1]) - 1)
                   for k in range(1, blocks) if own[k - 1] and others[k] and others[k - 1]]
        share = 100 * social[c] / sum(own)
        assert got[c,][1:] == pytest.approx((len(changes), stdev(changes), share, share / stdev(changes)))


def test_payback_equals_users_followed_one_by_one(spark, odd):
    t = MarketingTables(spark, odd)
    users = defaultdict(list)
    facts = t.fact_sessions.collect()
    for r in facts:
        if r.user_id != "Unknown":
            users[r.user_id].append(r)
    last = max(r.session_date for r in facts)
    spend = {r.channel: r.total_spend for r in queries.channel_profitability(spark, odd).collect()}
    count, seen, margin = Counter(), Counter(), Counter()
    for visits in users.values():
        first = min(visits, key=lambda r: (r.session_ts, r.session_id))
        count[first.channel] += 1
        for h in customers.HORIZONS:
            end = first.session_date + dt.timedelta(h - 1)
            if end <= last:
                seen[first.channel, h] += 1
                margin[first.channel, h] += sum(r.true_margin for r in visits if r.session_date <= end)
    got = rows_by(jobs.acquisition_payback_run(spark, odd), "channel", "horizon_days")
    assert got.keys() == {(c, h) for c in count if c is not None for h in customers.HORIZONS}
    for (c, h), r in got.items():
        cac = spend[c] / count[c] if c in spend else None
        each = margin[c, h] / seen[c, h] if seen[c, h] else None
        assert (r.acquired_users, r.observed_users) == (count[c], seen[c, h])
        assert (r.cac, r.margin_per_user) == pytest.approx((cac, each))
        assert r.paid_back == (None if None in (cac, each) else int(each >= cac))


@pytest.mark.parametrize("seed", range(4))
def test_budget_split_equals_trying_every_split(spark, seed):
    """Current spends and shares are chosen so that the best split is in whole units."""
    rng = random.Random(seed)
    current, channels = [2, 4, 4, 6], ["x", "x", "y", "z"]
    returns = [rng.choice([-1, 0, 2, 3]) for _ in current]
    day = dt.date(2025, 7, 1)
    fcd = spark.createDataFrame([(f"C{k}", c, day, 7.0 * s, 7.0 * s * r) for k, (c, s, r) in enumerate(zip(channels, current, returns))],
                                "campaign_id string, channel string, date date, spend double, attributed_margin double")
    shares = {c: (6.25 * rng.randint(0, 5), rng.choice([None, 6.25 * rng.randint(5, 12)])) for c in ("x", "y")}
    plan = spark.createDataFrame([(c, *s) for c, s in shares.items()], "channel string, min_share_pct double, max_share_pct double")
    best = None
    for split in itertools.product(*[range(s // 2, 3 * s + 1) for s in current]):
        spent = Counter()
        for c, s in zip(channels, split):
            spent[c] += s
        if sum(split) == 16 and all(lo <= 6.25 * spent[c] <= (hi or 1e9) for c, (lo, hi) in shares.items()):
            best = max(best or (-1e9, ()), (sum(s * r for s, r in zip(split, returns)), split))
    got = budget_split.optimal_split(fcd, plan).orderBy("campaign_id").collect()
    assert [r.optimal_spend for r in got] == (pytest.approx(list(best[1])) if best else [None] * 4)
    unmet = plan.unionByName(spark.createDataFrame([("no campaigns", 10.0, None)], plan.schema))
    per_channel = budget_split.split_per_channel(budget_split.optimal_split(fcd, unmet)).collect()
    assert len(per_channel) == 3 and not any(r.limits_met for r in per_channel)


def test_saturation_recovers_a_curve_and_admits_what_it_cannot_tell(spark):
    rng = random.Random(3)
    days = []
    for k in range(60):
        a, b, c = (rng.uniform(0, 500) for _ in range(3))
        days.append((a, b, c, c, 7.0, k % 7, k, 0, 900 + 50 * np.log1p(a).item() - 20 * np.log1p(b).item() + 30 * np.log1p(c).item() + 2 * k))
    train = spark.createDataFrame(days, "spend_a double, spend_b double, spend_c double, spend_copy double, spend_fixed double, "
                                        "day_of_week int, trend int, promo_flag int, daily_revenue double")
    got = rows_by(saturation.saturation_curve(train), "channel", "spend_multiple")
    assert len(got) == 5 * 6
    assert got["a", 1.0].break_even_spend == pytest.approx(49, abs=6)
    assert got["b", 2.0].marginal_revenue == 0 and got["b", 2.0].fitted_revenue == got["b", 0.5].fitted_revenue
    assert all(got[c, 1.0].fitted_revenue is None for c in ("copy", "c", "fixed"))


def test_bounded_least_squares_meets_its_optimality_conditions():
    rng = np.random.default_rng(1)
    for _ in range(50):
        x = rng.standard_normal((30, 6))
        gram, target, bounded = x.T @ x / 30, rng.standard_normal(6), np.arange(6) < 4
        b = saturation.least_squares(gram, target, bounded)
        slope = target - gram @ b
        assert (b[bounded] >= 0).all() and (slope[bounded] <= 1e-8).all()
        assert np.abs(slope[(b != 0) | ~bounded]).max() < 1e-8


def test_repurchase_scores_rank_buyers_and_ignore_later_rows(spark, sf001, tmp_path):
    run = jobs.run_repurchase_scoring(spark, sf001, str(tmp_path / "model"))
    got = rows_by(run["backtest"], "user_id")
    facts = MarketingTables(spark, sf001).fact_sessions.select("user_id", "session_date", "purchase_flag")
    last = facts.agg(F.max("session_date")).first()[0]
    cut = last - dt.timedelta(30)
    early = facts.where(F.col("session_date") <= F.lit(cut))
    visits = {r.user_id: r["count"] for r in early.where("user_id <> 'Unknown'").groupBy("user_id").count().collect()}
    buyers = {r.user_id for r in facts.where((F.col("session_date") > F.lit(cut)) & (F.col("purchase_flag") == 1)).collect()}
    assert {u for u, in got} == visits.keys()
    assert all(r.bought == (u in buyers) and 0 <= r.score <= 1 for (u,), r in got.items())

    def area(value):
        pairs = [(value[b], value[n]) for b in value if b in buyers for n in value if n not in buyers]
        return sum((b > n) + (b == n) / 2 for b, n in pairs) / len(pairs)

    scores = {u: r.score for (u,), r in got.items()}
    assert area(scores) >= area(visits) - 0.05
    assert run["accuracy"].first().area_under_roc == pytest.approx(area(scores), abs=1e-3)
    assert 0.4 <= np.mean(list(scores.values())) / (len(buyers & visits.keys()) / len(visits)) <= 2.5
    day = F.lit(cut)
    again = customers.repurchase_scores(customers.fit_repurchase(early, day), customers.habits(early, day)).collect()
    assert {r.user_id: r.score for r in again} == pytest.approx(scores)
    assert (tmp_path / "model").exists() and run["scores"].where("score IS NULL").count() == 0
