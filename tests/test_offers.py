"""Email offers against a plain scoring of every product for every user."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adyield.operators import offers
from adyield.plans import jobs

DAY = dt.date(2025, 12, 1)


def made_up(spark, seed, users=40, items=60, loyal=True):
    """Purchases of invented users who, if loyal, keep to one category; some products are not in the catalogue."""
    rng = random.Random(seed)
    category = {f"p{i:02d}": f"c{i % 4}" for i in range(items)}
    rows = {}
    for u in range(users):
        own = [p for p, c in category.items() if c == f"c{u % 4}"] if loyal else list(category)
        for p in rng.sample(own, rng.randint(1, 12)) + ["gone"] * (u % 5 == 0):
            rows[f"u{u}", p] = DAY - dt.timedelta(rng.randint(-20, 90))
    rows |= {("all", p): DAY for p in category} | {("most", p): DAY for p in list(category)[4:]} | {("stranger", "gone"): DAY}
    purchases = spark.createDataFrame([(*k, d) for k, d in rows.items()], "user_id string, product_id string, first_day date")
    return rows, category, purchases, spark.createDataFrame(list(category.items()), "product_id string, category string")


@pytest.mark.parametrize("loyal", [True, False])
def test_offers_are_the_best_of_the_whole_catalogue(spark, loyal):
    rows, category, purchases, items = made_up(spark, 1, loyal=loyal)
    day = F.lit(DAY)
    prior = offers.category_prior(purchases, items, day)
    had = defaultdict(set)
    for (u, p), d in rows.items():
        if d <= DAY:
            had[u].add(p)
    buyers = Counter(p for own in had.values() for p in own if p in category)
    sold = Counter()
    for p, n in buyers.items():
        sold[category[p]] += n
    wanted = {}
    for u, own in had.items():
        taste = Counter(category[p] for p in own if p in category)
        score = {p: buyers[p] * (1 + sum(sold.values()) / (prior * sold[c]) * taste[c]) for p, c in category.items() if p not in own}
        wanted |= {(u, k): p for k, p in enumerate(sorted(score, key=lambda p: (-score[p], p))[:10], 1)}
    got = {(r.user_id, r.offer_rank): r.product_id for r in offers.offers(offers.fit_offers(purchases, items, day), purchases, day).collect()}
    assert got == wanted
    assert sum(u == "most" for u, _ in got) == 4 and not any(u == "all" for u, _ in got)
    assert sum(u == "stranger" for u, _ in got) == 10


def test_loyal_buyers_make_categories_count_more(spark):
    day = F.lit(DAY)
    loyal, mixed = (offers.category_prior(*made_up(spark, 2, loyal=loyal)[2:], day) for loyal in (True, False))
    assert loyal < mixed
    none = made_up(spark, 2)[2].limit(0)
    assert offers.category_prior(none, made_up(spark, 2)[3], day) == max(offers.PRIORS)


def test_only_products_of_known_buyers_count(spark):
    """Made-up orders: an unknown buyer, a returned line, a repeated line, a second order of the same product."""
    orders = spark.createDataFrame([("1", "a", "2025-01-05"), ("2", "a", "2025-01-02"), ("3", "Unknown", "2025-01-01"), ("4", "b", None)],
                                   "order_id string, user_id string, order_ts string").withColumn("order_ts", F.to_timestamp_ntz("order_ts"))
    lines = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("2", "x", 2), ("2", "y", 0), ("3", "x", 1), ("2", None, 1), ("9", "x", 1), ("4", "x", 1), ("1", "z", None)],
                                  "order_id string, product_id string, quantity bigint")
    assert [tuple(r) for r in offers.first_purchases(orders, lines).collect()] == [("a", "x", dt.date(2025, 1, 2))]
    items = spark.createDataFrame([("x", None), ("x", "Toys"), ("y", ""), (None, "Toys")], "product_id string, category string")
    assert dict(offers.catalogue(items).collect()) == {"x": "Toys", "y": "Unknown"}


def test_later_orders_change_no_offer_and_the_model_can_be_used_again(spark, sf001, tmp_path):
    run = jobs.run_email_offers(spark, sf001, str(tmp_path / "model"))
    tested, ahead = run["backtest"].collect(), {tuple(r) for r in run["offers"].collect()}
    assert tested and len({(r.user_id, r.offer_rank) for r in tested}) == len({(r.user_id, r.product_id) for r in tested}) == len(tested)
    assert {r.bought for r in tested} == {0, 1}

    t = jobs.MarketingTables(spark, sf001)
    purchases, items = offers.first_purchases(t.orders, t.lines), offers.catalogue(t.products)
    last = t.orders.agg(F.max(F.to_date("order_ts"))).first()[0]
    cut = last - dt.timedelta(30)
    early = purchases.where(F.col("first_day") <= F.lit(cut))
    again = offers.offers(offers.fit_offers(early, items, F.lit(cut)), early, F.lit(cut))
    assert {tuple(r) for r in again.collect()} == {tuple(r)[:3] for r in tested}
    assert {tuple(r) for r in offers.offers(spark.read.parquet(str(tmp_path / "model")), purchases, F.lit(last)).collect()} == ahead


def test_take_up_is_close_to_that_of_the_best_sellers(spark, data_root):
    """Best sellers are a strong offer where tastes differ little; learning tastes must not cost much there."""
    t = jobs.MarketingTables(spark, f"{data_root}/sf0.1")
    first = offers.first_purchases(t.orders, t.lines).toPandas()
    products = [r[0] for r in t.products.select("product_id").distinct().collect()]
    cut = t.orders.agg(F.max(F.to_date("order_ts"))).first()[0] - dt.timedelta(30)
    old, new = first[first.first_day <= cut], first[first.first_day > cut]
    count, had, since = Counter(old.product_id), old.groupby("user_id").product_id.agg(set), new.groupby("user_id").product_id.agg(set)
    best = sorted(products, key=lambda p: (-count[p], p))
    hits = sum(len(since[u].intersection([p for p in best if p not in own][:10])) for u, own in had.items() if u in since)
    assert jobs.email_offer_run(spark, f"{data_root}/sf0.1").agg(F.sum("bought")).first()[0] >= 0.8 * hits > 0
