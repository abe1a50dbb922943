"""Laws that tie the tables together, on clean and odd data."""

import pytest
from pyspark.sql import functions as F

from adyield.plans import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0.0


def test_spend_is_equal_at_every_grain(spark, base):
    spend = total(queries.clean_ad_spend(spark, base), "spend")
    assert total(queries.fact_campaign_daily(spark, base), "spend") == pytest.approx(spend)
    assert total(queries.fact_channel_daily(spark, base), "total_spend") == pytest.approx(spend)
    assert total(queries.channel_profitability(spark, base), "total_spend") == pytest.approx(spend)
    assert total(queries.weekly_margin_roas(spark, base), "total_spend") == pytest.approx(spend)


def test_attributed_revenue_plus_gap_is_gross_revenue(spark, base):
    row = queries.blended_vs_attributed(spark, base).collect()[0]
    gross = total(queries.clean_orders(spark, base), "gross_amount")
    assert row.total_attributed_revenue + row.unattributed_gap == pytest.approx(gross)


def test_shares_sum_to_one_hundred(spark, base):
    prof = queries.channel_profitability(spark, base).collect()
    assert sum(r.spend_share_pct for r in prof) == pytest.approx(100.0)
    assert sum(r.margin_share_pct for r in prof) == pytest.approx(100.0)


def test_margin_difference_is_the_margin_of_orders_without_a_session(spark, base):
    row = queries.margin_conservation(spark, base).collect()[0]
    t = queries._t(spark, base)
    lost = t.margined_orders.join(t.sessions.select("session_id"), "session_id", "left_anti")
    assert row.difference == pytest.approx(total(lost, "true_margin"), abs=1e-6)


def test_results_do_not_depend_on_shuffle_partitions(spark, base):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in queries.fact_channel_daily(spark, base).select(
            "date", "channel", "attributed_orders", "promo_flag", "week_index").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(tuple(r) for r in queries.fact_channel_daily(spark, base).select(
            "date", "channel", "attributed_orders", "promo_flag", "week_index").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
