"""Streaming cleaning and attribution over hand-built arrival batches, with a restart between."""

import datetime as dt
import os

import pytest

from adyield import streaming
from adyield.schemas import RAW_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_first_arrival_wins_and_orders_may_come_first(spark, tmp_path):
    # Made-up arrivals. Batch 1: S1 and an order O1 whose session S2 has not arrived yet.
    # Batch 2: a later re-send of S1 with another device and timestamp, S2 itself, a re-sent O1,
    # and S3 twice in the same batch (the earlier-ingested copy must win).
    s_src, o_src = str(tmp_path / "sessions"), str(tmp_path / "orders")
    sessions = [
        [("S1", "U1", ts("2025-07-01 10:00"), "Mobile", " Search", "C1", "/a", ts("2025-07-01 10:01"))],
        [("S1", "U1", ts("2025-07-01 09:40"), "web", "search", "C1", "/a", ts("2025-07-03 08:00")),
         ("S2", "U2", ts("2025-07-02 11:00"), "web", "email", "C2", "/b", ts("2025-07-02 11:05")),
         ("S3", None, ts("2025-07-02 12:00"), None, "EMAIL", "C2", "/c", ts("2025-07-02 12:09")),
         ("S3", None, ts("2025-07-02 11:55"), "web", "email", "C2", "/c", ts("2025-07-02 12:01"))],
    ]
    orders = [
        [("O1", "S2", "U2", ts("2025-07-02 11:10"), 80.0, 0.0, 80.0, ts("2025-07-02 09:00"))],
        [("O1", "S2", "U2", ts("2025-07-02 11:10"), 80.0, 0.0, 80.0, ts("2025-07-02 14:00")),
         ("O2", "S1", "U1", ts("2025-07-01 10:05"), 20.0, 0.0, 20.0, ts("2025-07-03 09:00")),
         ("O3", "S1", "U1", ts("2025-07-01 10:06"), 5.0, 0.0, 5.0, ts("2025-07-03 09:30"))],
    ]
    clean_sink, clean_ckpt = str(tmp_path / "clean"), str(tmp_path / "clean_ckpt")
    o_sink, o_ckpt = str(tmp_path / "orders_first"), str(tmp_path / "orders_ckpt")
    d_sink, d_ckpt = str(tmp_path / "deltas"), str(tmp_path / "deltas_ckpt")
    for batch in range(2):
        spark.createDataFrame(sessions[batch], RAW_SCHEMAS["web_sessions"]).coalesce(1) \
            .write.mode("append").parquet(s_src)
        spark.createDataFrame(orders[batch], RAW_SCHEMAS["shop_orders"]).coalesce(1) \
            .write.mode("append").parquet(o_src)
        # Each batch starts the queries afresh from their checkpoints (a restart).
        streaming.start_session_cleaning(spark, s_src, clean_sink, clean_ckpt).awaitTermination()
        streaming.dedup_orders_stream(spark, o_src, o_sink, o_ckpt).awaitTermination()
        streaming.start_campaign_attribution(spark, s_src, o_src, d_sink, d_ckpt).awaitTermination()

    clean = {r.session_id: r for r in spark.read.parquet(clean_sink).collect()}
    assert sorted(clean) == ["S1", "S2", "S3"]
    assert clean["S1"].device == "mobile" and clean["S1"].channel == "search"
    assert clean["S1"].session_ts == ts("2025-07-01 10:00")
    assert clean["S3"].device == "web" and clean["S3"].user_id == "Unknown"
    assert spark.read.parquet(o_sink).count() == 3

    totals = {(r.session_date.isoformat(), r.campaign_id): r
              for r in streaming.attribution_totals(spark.read.parquet(d_sink)).collect()}
    assert set(totals) == {("2025-07-01", "C1"), ("2025-07-02", "C2")}
    c1 = totals[("2025-07-01", "C1")]
    assert (c1.attributed_sessions, c1.attributed_orders, c1.attributed_revenue) == (2, 2, 25.0)
    c2 = totals[("2025-07-02", "C2")]
    assert (c2.attributed_sessions, c2.attributed_orders) == (2, 1)
    assert c2.attributed_revenue == pytest.approx(80.0)
    assert not os.path.exists(os.path.join(clean_sink, "_temporary"))


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    """Made-up arrivals in three batches; the last one's commit is taken back, as if the query had stopped before it."""
    s_src, o_src, sinks, points = str(tmp_path / "sessions"), str(tmp_path / "orders"), [tmp_path / "clean", tmp_path / "added"], [tmp_path / "c1", tmp_path / "c2"]

    def run():
        streaming.start_session_cleaning(spark, s_src, str(sinks[0]), str(points[0])).awaitTermination()
        streaming.start_campaign_attribution(spark, s_src, o_src, str(sinks[1]), str(points[1])).awaitTermination()
        clean, added = (spark.read.parquet(str(s)) for s in sinks)
        return sorted(map(repr, clean.collect())), sorted(map(repr, streaming.attribution_totals(added).collect()))

    for k in range(3):
        at = ts(f"2025-07-0{k + 1} 10:00")
        sessions = [(f"S{n}", "U", at, "web", "search", "C", "/", at) for n in range(k, k + 3)]
        spark.createDataFrame(sessions, RAW_SCHEMAS["web_sessions"]).coalesce(1).write.mode("append").parquet(s_src)
        orders = [(f"O{n}", f"S{4 - n}", "U", at, 10.0, 0.0, 10.0, at) for n in range(k, k + 2)]
        spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(o_src)
        before = run()
    for point in points:
        last = max((f for f in (point / "commits").iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
        last.unlink()
        (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == before
    assert len(before[0]) == 5 and "attributed_orders=1" in "".join(before[1])
