"""Budget arithmetic on a made-up case of five channels, worked out by hand."""

import pytest

from adyield.operators import budget


@pytest.fixture(scope="module")
def case(spark):
    # Invented figures: a month costs 1 million and brings 2 million of revenue and 0.8 million of margin.
    baseline = spark.createDataFrame(
        [(7e6, 14e6, 5.6e6, 1e6, 2e6, 8e5)],
        "total_spend double, total_revenue double, total_margin double, monthly_spend double, "
        "monthly_revenue double, monthly_margin double")
    prof = spark.createDataFrame([
        ("email", 5.0, 4.0, 2.0), ("organic", 2.0, 8.0, 4.0), ("paid_social", 40.0, 1.0, 0.4),
        ("referral", 10.0, 2.0, 0.8), ("search", 43.0, 2.5, 1.0)],
        "channel string, spend_share_pct double, roas double, margin_roas double")
    plan = spark.createDataFrame([
        ("email", 20.0, 0.25, None, 25.0), ("organic", 10.0, 0.5, None, 10.0),
        ("paid_social", 20.0, 0.0, 20.0, None), ("referral", 10.0, 0.0, None, None),
        ("search", 40.0, 0.0, 35.0, None)],
        "channel string, proposed_share_pct double, roas_haircut double, min_share_pct double, "
        "max_share_pct double")
    realloc = budget.budget_reallocation(plan, prof, baseline)
    return baseline, plan, realloc


def test_scenarios(case):
    baseline, _, realloc = case
    rows = budget.budget_scenarios(realloc, baseline).collect()
    assert [r.scenario for r in rows] == ["baseline", "base", "best", "worst"]
    got = {r.scenario: r for r in rows}
    # Revenue in thousands: 200 x 3 + 100 x 4 + 200 x 1 + 100 x 2 + 400 x 2.5 = 2400;
    # margin: 0.75 x (200 x 2 + 100 x 4 + 200 x 0.4 + 100 x 0.8 + 400 x 1) = 1020.
    expected = {"baseline": (2_000_000, 800_000), "base": (2_400_000, 1_020_000),
                "best": (2_880_000, 1_224_000), "worst": (1_920_000, 816_000)}
    for name, (rev, mar) in expected.items():
        assert got[name].revenue == pytest.approx(rev, abs=1.0)
        assert got[name].margin == pytest.approx(mar, abs=1.0)
    assert got["baseline"].revenue_change_pct is None
    assert got["base"].revenue_change_pct == pytest.approx(20.0)
    assert got["best"].margin_change_pct == pytest.approx(53.0)
    assert got["worst"].margin_change_pct == pytest.approx(2.0)


def test_constraints_flag_without_clamping(case):
    _, plan, realloc = case
    flags = {r.channel: r for r in budget.budget_constraints(realloc, plan).collect()}
    assert flags["email"].above_max_spend == 1 and flags["organic"].above_max_spend == 1
    assert flags["search"].below_min_share == 0 and flags["paid_social"].below_min_share == 0
    assert flags["referral"].any_breach == 0
    assert all(r.plan_share_total == 100.0 for r in flags.values())
    assert flags["email"].proposed_share_pct == 20.0


def test_sensitivity(case):
    _, _, realloc = case
    rows = budget.budget_sensitivity(realloc, 10.0).collect()
    assert len(rows) == 20
    proj = {r.channel: r.proj_revenue for r in realloc.collect()}
    total = sum(proj.values())
    for r in rows:
        if r.driver == "cvr":
            assert r.revenue_change == pytest.approx(proj[r.channel] * r.shock_pct / 100)
        else:
            assert r.revenue_change == pytest.approx(proj[r.channel] * (1 / (1 + r.shock_pct / 100) - 1))
        assert r.total_revenue == pytest.approx(total + r.revenue_change)
