"""Named queries: each takes ``(spark, base)`` and returns a lazy DataFrame.

``base`` is a folder holding one Parquet dataset per input table
(``web_sessions``, ``shop_orders``, ``order_lines``, ``products``,
``campaigns``, ``ad_spend_daily``, ``shop_users``, ``budget_plan``).  Every
query reads whole tables; only the top-k reports limit their output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.operators import (approx, attribution, baskets, budget, experiments, journeys, quality, regression, reports,
                               saturation, trends, watch)
from adyield.operators.cleaning import clean_ad_spend as _clean_ad_spend
from adyield.operators.cleaning import keep_earliest
from adyield.plans.context import MarketingTables
from adyield.schemas import PIPELINE_TABLES
from adyield.session import materialize


def _t(spark: SparkSession, base: str) -> MarketingTables:
    return MarketingTables(spark, base)


# ------------------------------------------------------------ clean and facts

def clean_sessions(spark, base) -> DataFrame:
    """One row per session: earliest-ingested copy, filled and normalised labels."""
    return _t(spark, base).sessions


def clean_orders(spark, base) -> DataFrame:
    """One row per order: earliest-ingested copy, buyer filled, net-above-gross flagged."""
    return _t(spark, base).orders


def clean_ad_spend(spark, base) -> DataFrame:
    """Spend rows without exact copies, channel normalised afterwards."""
    return _clean_ad_spend(_t(spark, base).raw("ad_spend_daily"))


def order_margin(spark, base) -> DataFrame:
    """Clean orders with product cost, margin on gross and the interquartile outlier flag."""
    return _t(spark, base).order_margin


def order_line_margin(spark, base) -> DataFrame:
    """Every order line with its product's category and cost, and the line's cost and revenue."""
    return _t(spark, base).enriched_lines.select("order_id", "product_id", "quantity", "unit_price", "category", "cost",
                                                 "product_cost", "product_revenue")


def fact_sessions(spark, base) -> DataFrame:
    """Session fact table."""
    return _t(spark, base).fact_sessions


def fact_campaign_daily(spark, base) -> DataFrame:
    """Campaign-day fact table."""
    return _t(spark, base).fact_campaign_daily


def fact_channel_daily(spark, base) -> DataFrame:
    """Channel-day fact table with the revenue-derived promotion flag."""
    return _t(spark, base).fact_channel_daily("derived")


def fact_channel_daily_source_promo(spark, base) -> DataFrame:
    """Channel-day fact table with the ad platforms' promotion flag."""
    return _t(spark, base).fact_channel_daily("source")


def promo_days(spark, base) -> DataFrame:
    """Daily attributed revenue, trailing seven-date mean and spike flag."""
    from adyield.operators.facts import promo_days as _promo
    return _promo(_t(spark, base).fact_campaign_daily)


def daily_order_revenue(spark, base) -> DataFrame:
    """Gross revenue and count of all clean orders per order date."""
    return reports.daily_order_revenue(_t(spark, base).orders)


def spend_pivot(spark, base) -> DataFrame:
    """Daily spend, one column per channel."""
    return reports.spend_pivot(_t(spark, base).spend)


# ---------------------------------------------------------------- channels

def channel_performance(spark, base) -> DataFrame:
    """Per channel: spend, attributed revenue and orders, and revenue per rupee of spend."""
    return reports.channel_performance(_t(spark, base).fact_campaign_daily)


def channel_profitability(spark, base, from_date=None, to_date=None) -> DataFrame:
    """Flagship: which channels earn back their spend in margin (optionally for a date range)."""
    fcd = reports.in_date_range(_t(spark, base).fact_campaign_daily, from_date, to_date)
    return reports.channel_profitability(fcd)


def true_cac(spark, base) -> DataFrame:
    """Per channel: spend per distinct first-visit user the channel brought."""
    t = _t(spark, base).share_sessions()
    # Only sessions and their first-visit flags matter here, not the orders placed in them.
    from adyield.operators.facts import flag_first_visits
    sessions = t.sessions.select("session_id", "user_id", "session_ts", "channel")
    return reports.true_cac(reports.channel_profitability(t.fact_campaign_daily),
                            flag_first_visits(sessions, t.sessions))


def blended_vs_attributed(spark, base) -> DataFrame:
    """All order revenue and last-touch attributed revenue per rupee of spend, and the gap."""
    t = _t(spark, base)
    return reports.blended_vs_attributed(t.orders, t.fact_campaign_daily)


def channel_conversion(spark, base) -> DataFrame:
    """Per channel: distinct sessions, orders and the share of sessions that end in an order."""
    return reports.channel_conversion(_t(spark, base).attributed)


def device_channel(spark, base) -> DataFrame:
    """Per device and channel: sessions, orders, revenue and conversion rate."""
    return reports.device_channel(_t(spark, base).attributed)


def executive_kpis(spark, base, from_date=None, to_date=None) -> DataFrame:
    """One-row business summary of spend, sessions, orders, revenue, margin and ratios."""
    return reports.executive_kpis(_t(spark, base).fact_campaign_daily, from_date, to_date)


# --------------------------------------------------------------- campaigns

def campaign_summary(spark, base, from_date=None, to_date=None) -> DataFrame:
    """Per campaign: channel, spend, attributed revenue and orders, and ROAS."""
    fcd = reports.in_date_range(_t(spark, base).fact_campaign_daily, from_date, to_date)
    return reports.campaign_summary(fcd)


def campaign_funnel(spark, base) -> DataFrame:
    """Per campaign: clicks, sessions, orders, revenue, ROAS, cost per click, conversion, order value."""
    return reports.campaign_funnel(_t(spark, base).fact_campaign_daily)


def _fixed_funnel(spark, base) -> DataFrame:
    """The campaign funnel written once, so the spend cut and the filter read equal sums."""
    return materialize(campaign_funnel(spark, base))


def wasteful_campaigns(spark, base) -> DataFrame:
    """Campaigns above the 75th percentile of spend that return less than their spend."""
    return reports.wasteful_campaigns(_fixed_funnel(spark, base))


def wasted_spend_share(spark, base) -> DataFrame:
    """Spend of the wasteful campaigns, all spend, and the wasted fraction."""
    funnel = _fixed_funnel(spark, base)
    return reports.wasted_spend_share(reports.wasteful_campaigns(funnel), funnel)


def spend_inefficiency(spark, base) -> DataFrame:
    """Wasteful campaigns with their shares of all spend and revenue and their unit costs."""
    funnel = _fixed_funnel(spark, base)
    return reports.spend_inefficiency(reports.wasteful_campaigns(funnel), funnel)


def top_campaigns_by_spend(spark, base, k: int = 10) -> DataFrame:
    """The k campaigns with the largest spend, ranked."""
    return reports.top_campaigns_by_spend(campaign_summary(spark, base), k)


def top_campaigns_by_revenue(spark, base, k: int = 5) -> DataFrame:
    """The k campaigns with the largest attributed revenue, ranked."""
    return reports.top_campaigns_by_revenue(campaign_summary(spark, base), k)


def worst_campaigns_by_roas(spark, base, k: int = 10) -> DataFrame:
    """The k campaigns with the lowest ROAS (no ROAS last), ranked."""
    return reports.worst_campaigns_by_roas(campaign_funnel(spark, base), k)


def best_campaign_day(spark, base) -> DataFrame:
    """The campaign-day with the highest ROAS."""
    return reports.best_campaign_day(_t(spark, base).fact_campaign_daily)


# ------------------------------------------------------------------ orders

def top_margin_orders(spark, base, k: int = 5) -> DataFrame:
    """The k orders with the highest net contribution margin, for outlier inspection."""
    return reports.top_margin_orders(_t(spark, base).margined_orders, k)


def top_order_lines(spark, base) -> DataFrame:
    """Line items of the order with the highest net contribution margin."""
    t = _t(spark, base)
    return reports.top_order_lines(t.margined_orders, t.enriched_lines)


def order_lookup(spark, base, order_id: str | None = None) -> DataFrame:
    """Lines of one order; without an id, the order ranked first by net contribution margin."""
    t = _t(spark, base)
    if order_id is None:
        top = reports.top_margin_orders(t.margined_orders, 1).select("order_id").collect()
        order_id = top[0][0] if top else ""
    return reports.order_lookup(t.margined_orders, t.enriched_lines, order_id)


# ------------------------------------------------------------- categories

def category_margin(spark, base) -> DataFrame:
    """Per product category: line revenue, cost, margin and margin fraction."""
    return reports.category_margin(_t(spark, base).enriched_lines)


def category_performance(spark, base) -> DataFrame:
    """Per category: revenue, cost, margin, margin %, revenue share % and distinct orders."""
    return reports.category_performance(_t(spark, base).enriched_lines)


def new_vs_returning(spark, base) -> DataFrame:
    """First-visit against returning sessions: sessions, orders, conversion, revenue, order value."""
    return reports.new_vs_returning(_t(spark, base).sessions_flagged)


def city_tier_performance(spark, base) -> DataFrame:
    """Per buyer city tier: orders, revenue, margin, order value, revenue share and margin %."""
    t = _t(spark, base)
    return reports.buyer_performance(t.margined_orders, t.users, "city_tier")


def segment_performance(spark, base) -> DataFrame:
    """Per customer segment: orders, revenue, margin, order value, revenue share and margin %."""
    t = _t(spark, base)
    return reports.buyer_performance(t.margined_orders, t.users, "segment")


# ------------------------------------------------------------------ weekly

def weekly_kpis(spark, base) -> DataFrame:
    """Per Monday-start week: spend, sessions, orders, revenue, conversion, revenue per session, ROAS."""
    return reports.weekly_kpis(_t(spark, base).fact_campaign_daily)


def weekly_kpis_extended(spark, base) -> DataFrame:
    """Per week: seven totals plus ROAS, margin ROAS and rounded unit KPIs."""
    return reports.weekly_kpis_extended(_t(spark, base).fact_campaign_daily)


def weekly_margin_roas(spark, base) -> DataFrame:
    """Per week: spend, revenue, margin and margin ROAS."""
    return reports.weekly_margin_roas(_t(spark, base).fact_campaign_daily)


def weekly_anomalies(spark, base) -> DataFrame:
    """Each week's attributed revenue against the mean of the four weeks before it."""
    return reports.weekly_anomalies(weekly_margin_roas(spark, base))


# ----------------------------------------------------------------- quality

def _raw_pipeline(spark, base) -> dict[str, DataFrame]:
    t = _t(spark, base)
    return {name: t.raw(name) for name in PIPELINE_TABLES}


def table_profile(spark, base) -> DataFrame:
    """Per raw table and column: type, row count and non-null count."""
    return quality.table_profile(_raw_pipeline(spark, base))


def duplicate_counts(spark, base) -> DataFrame:
    """Per raw table: rows, fully repeated rows, and rows key deduplication removes."""
    return quality.duplicate_counts(_raw_pipeline(spark, base))


def null_counts(spark, base) -> DataFrame:
    """Nulls per column of sessions and orders, before and after cleaning."""
    t = _t(spark, base)
    return quality.null_counts([
        ("raw", "web_sessions", t.raw("web_sessions")),
        ("raw", "shop_orders", t.raw("shop_orders")),
        ("clean", "web_sessions", t.sessions),
        ("clean", "shop_orders", t.orders)])


def distinct_channels(spark, base) -> DataFrame:
    """Channel labels exactly as stored in sessions and in the campaign register, with row counts."""
    t = _t(spark, base)
    return quality.distinct_channels({"web_sessions": t.raw("web_sessions"),
                                      "campaigns": t.raw("campaigns")})


def flag_value_counts(spark, base) -> DataFrame:
    """Rows per value of each 0/1 flag of the pipeline."""
    from adyield.operators.facts import promo_days as _promo
    t = _t(spark, base)
    return quality.flag_value_counts([
        ("is_new_user", t.sessions_flagged, "is_new_user"),
        ("purchase_flag", t.sessions_flagged, "purchase_flag"),
        ("net_gt_gross_flag", t.orders, "net_gt_gross_flag"),
        ("margin_outlier_flag", t.order_margin, "margin_outlier_flag"),
        ("promo_flag", _promo(t.fact_campaign_daily), "promo_flag")])


def describe_measures(spark, base) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of margins and campaign-day KPIs."""
    t = _t(spark, base)
    om = reports.with_contribution_margin(t.margined_orders)
    fcd = t.fact_campaign_daily
    return quality.describe_measures([
        (om, [("order_true_margin", "true_margin"),
              ("order_contribution_margin", "contribution_margin")]),
        (t.attributed, [("session_true_margin", "true_margin")]),
        (fcd, [("roas", "roas"), ("cpc", "cpc"), ("ctr", "ctr"), ("cvr", "cvr"),
               ("cac_proxy", "cac_proxy")])])


def amount_identity(spark, base) -> DataFrame:
    """Sum and count of discrepancies in gross - discount = net over orders."""
    return quality.amount_identity(_t(spark, base).orders)


def line_revenue_check(spark, base) -> DataFrame:
    """Sum and count of discrepancies between order gross amounts and their line items."""
    t = _t(spark, base)
    return quality.line_revenue_check(t.orders, t.lines)


def max_orders_per_session(spark, base) -> DataFrame:
    """Largest number of orders placed in one session, and sessions with several."""
    return quality.max_orders_per_session(_t(spark, base).orders)


def margin_conservation(spark, base) -> DataFrame:
    """Margin carried by the session facts against all order margin, and the difference."""
    t = _t(spark, base)
    return quality.margin_conservation(t.attributed, t.margined_orders)


def missing_cost_lines(spark, base) -> DataFrame:
    """Order lines whose product is unknown or has no cost."""
    t = _t(spark, base)
    return quality.missing_cost_lines(t.lines, t.products)


def raw_input_validation(spark, base) -> DataFrame:
    """Count of each known defect per raw table; no row is changed."""
    return quality.raw_input_validation(_raw_pipeline(spark, base))


# -------------------------------------------------------------- regression

class RevenueModel:
    """Features, split, fit and diagnostics of the daily revenue model for one folder."""

    def __init__(self, spark, base):
        t = _t(spark, base)
        self.spark = spark
        # One row per spend day (bounded by the history length), reused by every step.
        features = regression.regression_features(t.spend, reports.daily_order_revenue(t.orders))
        self._model = None
        self.use_features(features.cache())

    def use_features(self, features: DataFrame) -> None:
        """Set the day table (for example a written copy) and derive the split from it."""
        self.features = features
        self.split = regression.time_split(features)
        self.regressors = regression.feature_columns(features)
        labelled = features.join(self.split, "date")
        self.train = labelled.where(F.col("split") == "train").drop("split")
        self.test = labelled.where(F.col("split") == "test").drop("split")
        self._model = None

    @property
    def model(self) -> regression.OlsModel:
        if self._model is None:
            self._model = regression.fit_ols(self.train, self.regressors)
        return self._model

    def coefficients(self) -> DataFrame:
        return regression.coefficient_table(self.spark, self.model)

    def fit_stats(self) -> DataFrame:
        return regression.fit_stats(self.model, self.train)

    def predictions(self) -> DataFrame:
        return regression.predict(self.model, self.test)

    def evaluation(self) -> DataFrame:
        return regression.evaluate(self.predictions(), self.train, self.fit_stats())


def regression_features(spark, base) -> DataFrame:
    """One row per spend day: spend per channel, calendar controls, platform promo flag, revenue."""
    return RevenueModel(spark, base).features


def regression_time_split(spark, base) -> DataFrame:
    """The first 80% of spend days for training, the rest for testing."""
    return RevenueModel(spark, base).split


def ols_fit(spark, base) -> DataFrame:
    """Coefficients of the daily revenue regression with standard errors, t, p and 95% intervals."""
    return RevenueModel(spark, base).coefficients()


def ols_fit_stats(spark, base) -> DataFrame:
    """Goodness of fit and residual diagnostics of the revenue regression."""
    return RevenueModel(spark, base).fit_stats()


def ols_predict(spark, base) -> DataFrame:
    """Predicted daily revenue for the held-out test days."""
    return RevenueModel(spark, base).predictions()


def ols_evaluate(spark, base) -> DataFrame:
    """Test R^2, RMSE and MAE beside training R^2."""
    return RevenueModel(spark, base).evaluation()


def marginal_effects(spark, base) -> DataFrame:
    """Revenue per extra rupee of each channel's spend, with significance, plus promo lift and trend."""
    return regression.marginal_effects(RevenueModel(spark, base).coefficients())


def attribution_vs_regression(spark, base) -> DataFrame:
    """Per channel: attributed revenue beside regression coefficient x spend."""
    prof = channel_profitability(spark, base)
    return regression.attribution_vs_regression(prof, RevenueModel(spark, base).coefficients())


def lagged_spend_regression(spark, base, lags=(1, 2, 3)) -> DataFrame:
    """Coefficients of daily revenue on same-day and lagged channel spend plus controls."""
    m = RevenueModel(spark, base)
    lagged = regression.lagged_features(m.features, lags)
    spend = sorted(c for c in lagged.columns if c.startswith("spend_"))
    regressors = spend + list(regression.CONTROLS)
    labelled = lagged.join(m.split, "date")
    train = labelled.where(F.col("split") == "train")
    model = regression.fit_ols(train, regressors)
    return regression.coefficient_table(spark, model)


def channel_spend_elasticity(spark, base) -> DataFrame:
    """Per channel: % change in daily revenue per 1% more spend, from a log-log fit on training days."""
    m = RevenueModel(spark, base)
    logged = regression.log_spend_features(m.features)
    train = logged.join(m.split.where(F.col("split") == "train"), "date", "left_semi")
    model = regression.fit_ols(train, m.regressors)
    return regression.elasticity_table(regression.coefficient_table(spark, model))


def channel_saturation_curve(spark, base) -> DataFrame:
    """Per channel: fitted daily revenue at rising spend levels, to see where more spend stops paying."""
    return saturation.saturation_curve(RevenueModel(spark, base).train)


# ------------------------------------------------------------------ budget

def monthly_baseline(spark, base, months: int = budget.MONTHS) -> DataFrame:
    """Average monthly spend, attributed revenue and margin over the history."""
    return budget.monthly_baseline(_t(spark, base).fact_campaign_daily, months)


def _budget_inputs(t: MarketingTables, months: int = budget.MONTHS):
    """Channel totals, the monthly baseline derived from them, and the reallocation."""
    prof = reports.channel_profitability(t.fact_campaign_daily)
    baseline = budget.monthly_baseline_from_channels(prof, months)
    return prof, baseline, budget.budget_reallocation(t.plan, prof, baseline)


def _reallocation(t: MarketingTables, months: int = budget.MONTHS) -> DataFrame:
    return _budget_inputs(t, months)[2]


def budget_reallocation(spark, base) -> DataFrame:
    """Per plan channel: current and proposed spend, bounds, haircut ROAS and projected revenue."""
    return _reallocation(_t(spark, base))


def budget_scenarios(spark, base) -> DataFrame:
    """Baseline, base, best and worst monthly revenue and margin under the proposed split."""
    _, baseline, realloc = _budget_inputs(_t(spark, base))
    return budget.budget_scenarios(realloc, baseline)


def budget_constraints(spark, base) -> DataFrame:
    """Flags where the proposed split breaks spend bounds or share limits."""
    t = _t(spark, base)
    return budget.budget_constraints(_reallocation(t), t.plan)


def budget_sensitivity(spark, base, shock_pct: float = 10.0) -> DataFrame:
    """Change in projected revenue when one channel's conversion or cost per click moves."""
    return budget.budget_sensitivity(_reallocation(_t(spark, base)), shock_pct)


# ------------------------------------------------------------- approximate

def approx_margin_quartiles(spark, base) -> DataFrame:
    """Sketch quartiles of order margin, the fence from them and the orders above it."""
    return approx.approx_margin_quartiles(_t(spark, base).margined_orders)


def approx_channel_daily_reach(spark, base) -> DataFrame:
    """Per day and channel: exact sessions and estimated distinct users."""
    return approx.approx_channel_daily_reach(_t(spark, base).sessions)


def approx_segment_order_value_quantiles(spark, base) -> DataFrame:
    """Per segment: orders and sketch median and 90th percentile of order value."""
    t = _t(spark, base)
    return approx.approx_segment_order_value_quantiles(t.orders, t.users)


def multi_touch_attribution(spark, base) -> DataFrame:
    """Per channel: orders and revenue credited by last-touch, first-touch, linear and time-decay models."""
    t = _t(spark, base).share_sessions()
    return attribution.multi_touch_attribution(t.sessions, t.orders)


def data_driven_attribution(spark, base) -> DataFrame:
    """Per channel: credit by the orders that would be lost without it."""
    t = _t(spark, base)
    return journeys.data_driven_attribution(t.sessions, t.orders)


def bundle_candidates(spark, base) -> DataFrame:
    """Pairs of products by how much more often than chance they are bought together."""
    t = _t(spark, base)
    return baskets.bundle_candidates(t.orders, t.lines, t.sessions)


def holdout_test_plan(spark, base) -> DataFrame:
    """Per city tier: whether a four-week pause of paid social would show in its revenue."""
    return experiments.holdout_test_plan(materialize(experiments.tier_days(_t(spark, base).fact_sessions)))


def report_completeness(spark, base) -> DataFrame:
    """Share of a day's sessions, orders and revenue that has arrived after each number of days."""
    t = _t(spark, base)
    return experiments.report_completeness(t.sessions, keep_earliest(t.raw("shop_orders"), ["order_id"]))


# ------------------------------------------------------------------ trends

def cohort_retention(spark, base) -> DataFrame:
    """Per first-visit week and week offset: cohort size, returning users, buyers and revenue."""
    t = _t(spark, base)
    return trends.cohort_retention(t.sessions, t.orders)


def campaign_daily_anomalies(spark, base) -> DataFrame:
    """Every campaign-day's attributed revenue against the campaign's trailing mean, with a flag."""
    return trends.campaign_daily_anomalies(_t(spark, base).fact_campaign_daily)


# ---------------------------------------------------------------- watches

def revenue_change_explained(spark, base) -> DataFrame:
    """Per week and channel: the change in revenue, split exactly into visits, conversion and order value."""
    return watch.revenue_change_explained(_t(spark, base).fact_campaign_daily)


def channel_fatigue_watch(spark, base) -> DataFrame:
    """Per channel and week: conversion against earlier weeks, with a flag for a lasting drop."""
    return watch.channel_fatigue_watch(_t(spark, base).attributed)


def spend_spillover(spark, base) -> DataFrame:
    """Per pair of channels: what a tenth more spend on one does to the other's share of visits."""
    return regression.spend_spillover(RevenueModel(spark, base).features, _t(spark, base).sessions)
