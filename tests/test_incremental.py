"""The incremental fact_sessions store survives restarts, skips re-runs and equals a rebuild."""

import datetime as dt

import pytest

from adyield.plans import queries
from adyield.plans.incremental import FactSessionsStore, monthly_cutoffs
from adyield.schemas import RAW_SCHEMAS


def test_restart_and_rerun_give_the_full_rebuild(spark, odd, tmp_path):
    store_dir = str(tmp_path / "store")
    cutoffs = monthly_cutoffs(spark, odd)
    first = FactSessionsStore(spark, store_dir, odd)
    for c in cutoffs[:3]:
        assert first.merge_batch(c)
    assert not first.merge_batch(cutoffs[1])          # an old batch is skipped
    resumed = FactSessionsStore(spark, store_dir, odd)  # a fresh process resumes from the state
    assert resumed.state()["batch"] == 3
    for c in cutoffs[3:]:
        resumed.merge_batch(c)
    assert not resumed.merge_batch(cutoffs[-1])
    got = resumed.table()
    full = queries.fact_sessions(spark, odd)
    cols = [c for c in full.columns if c not in ("gross_amount", "discount_amount", "net_amount",
                                                 "true_margin", "discount_rate")]
    assert got.count() == full.count()
    assert got.select(cols).exceptAll(full.select(cols)).count() == 0
    assert full.select(cols).exceptAll(got.select(cols)).count() == 0
    key = ["session_id", "order_id"]
    assert got.groupBy(key).count().where("count > 1").count() == 0
    a = got.agg({"gross_amount": "sum"}).collect()[0][0]
    b = full.agg({"gross_amount": "sum"}).collect()[0][0]
    assert a == pytest.approx(b)


def at(day):
    return dt.datetime(2025, 1, day)


def put(spark, folder, **tables):
    """Replaces input tables by rows invented for the test."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_changed_inputs_between_batches_equal_a_rebuild(spark, tmp_path):
    folder, store_dir = str(tmp_path / "in"), str(tmp_path / "store")
    session = [(f"s{k}", f"u{k % 2}", at(k), "mobile", "Search", "c1", "/", at(k)) for k in (1, 2, 11, 21)]
    order = [("o1", "s1", "u1", at(11), 100.0, 0.0, 100.0, at(11)), ("o2", "s2", "u0", at(12), 80.0, 8.0, 72.0, at(12))]
    user = [("u0", dt.date(2024, 1, 1), "Tier 1", "Loyal", "mobile"), ("u1", dt.date(2024, 1, 2), "Tier 2", "New", "desktop")]
    product = [("p1", "a", "x", "b", 50.0, 30.0), ("p2", "b", "x", "b", 50.0, 10.0)]
    put(spark, folder, web_sessions=session, shop_orders=order, shop_users=user, products=product,
        order_lines=[("o1", "p1", 1, 50.0), ("o2", "p2", 2, 40.0)])

    def merged(day):
        store = FactSessionsStore(spark, store_dir, folder)
        assert store.merge_batch(f"2025-01-{day} 00:00:00")
        return sorted(map(repr, store.table().collect()))

    assert len(merged("05")) == 2                     # the first batch has no orders
    assert len(merged("15")) == 3
    put(spark, folder, products=[("p1", "a", "x", "b", 50.0, 60.0), product[1]],
        order_lines=[("o1", "p1", 1, 50.0), ("o2", "p2", 3, 40.0)], shop_users=[user[0], (*user[1][:3], "Loyal", "tablet")])
    assert merged("25") == sorted(map(repr, queries.fact_sessions(spark, folder).collect()))
    margins = {r.order_id: r.true_margin for r in FactSessionsStore(spark, store_dir, folder).table().where("order_id IS NOT NULL").collect()}
    assert margins == {"o1": 40.0, "o2": 50.0}


def test_an_interrupted_batch_is_made_good(spark, tmp_path):
    """A batch stops while it replaces months: one is gone, its cut-off isn't recorded."""
    folder, store_dir = str(tmp_path / "in"), tmp_path / "store"
    session = [(f"s{k}", f"u{k % 3}", dt.datetime(2025, 1 + k % 3, 1 + k), "mobile", "Search", "c1", "/", at(10 + k)) for k in range(12)]
    put(spark, folder, web_sessions=session, shop_orders=[("o1", "s1", "u1", at(11), 100.0, 0.0, 100.0, at(20))], order_lines=[("o1", "p1", 1, 50.0)],
        products=[("p1", "a", "x", "b", 50.0, 30.0)], shop_users=[("u0", dt.date(2024, 1, 1), "1", "Value", "mobile")])
    assert FactSessionsStore(spark, str(store_dir), folder).merge_batch("2025-01-15 00:00:00")
    last = store_dir / "batches"
    recorded = {f: f.read_bytes() for f in last.iterdir()}
    assert FactSessionsStore(spark, str(store_dir), folder).merge_batch("2025-01-25 00:00:00")
    for f in set(last.iterdir()) - set(recorded):
        f.unlink()
    for f, content in recorded.items():
        f.write_bytes(content)
    month = store_dir / "facts" / "session_month=2025-02"
    for f in month.iterdir():
        f.unlink()
    month.rmdir()
    store = FactSessionsStore(spark, str(store_dir), folder)
    assert store.state()["batch"] == 1 and store.merge_batch("2025-01-25 00:00:00")
    assert sorted(map(repr, store.table().collect())) == sorted(map(repr, queries.fact_sessions(spark, folder).collect()))


def test_unchanged_users_are_not_compared_with_stored_sessions(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "in")
    put(spark, folder, web_sessions=[(f"s{k}", f"u{k % 2}", at(k), "mobile", "Search", "c1", "/", at(k)) for k in (1, 2, 11, 12)],
        shop_orders=[("o1", "s1", "u1", at(11), 100.0, 0.0, 100.0, at(11))], order_lines=[("o1", "p1", 1, 50.0)],
        products=[("p1", "a", "x", "b", 50.0, 30.0)], shop_users=[("u0", dt.date(2024, 1, 1), "Tier 1", "Loyal", "mobile")])
    compared = []
    monkeypatch.setattr(FactSessionsStore, "_other_profiles", staticmethod(lambda old, users: compared.append(1)))
    store = FactSessionsStore(spark, str(tmp_path / "store"), folder)
    assert store.merge_batch("2025-01-05 00:00:00") and store.merge_batch("2025-01-15 00:00:00")
    assert not compared
    assert sorted(map(repr, store.table().collect())) == sorted(map(repr, queries.fact_sessions(spark, folder).collect()))
