"""End-to-end batch jobs.

* :func:`run_marketing_etl` loads the seven raw inputs, cleans them, computes
  order margin and attribution, and writes the three fact tables.
* :func:`run_budget_planning` goes from raw inputs to next month's budget
  scenarios, delivering the channel, waste, reallocation and constraint
  tables on the way.
* :func:`run_revenue_model` builds the daily design matrix, fits and
  evaluates the revenue regression, and reports channel effects.

Each fact table is written and read back before the next one is built from
it: the written table is the job's checkpoint, so a lost executor never
forces a recomputation from the raw inputs, and later stages start from a
short lineage.
"""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adyield.operators import budget, budget_split, customers, experiments, facts, offers, regression, reports, watch
from adyield.plans.context import MarketingTables
from adyield.schemas import PIPELINE_TABLES
from adyield.session import materialize, new_run_dir, partitions_for, stored
from adyield.sources import load_raw_tables, read_written_table, size_on_disk, write_table

FACT_TABLES = ("fact_sessions", "fact_campaign_daily", "fact_channel_daily")


def _write_and_reload(spark: SparkSession, df: DataFrame, path: str, fmt: str, day: str) -> DataFrame:
    """Write ``df`` in order of its date column ``day`` and read it back.

    Parquet tables get a folder for each ``month``, so that a report on a range
    of dates reads only the months in it; a month of any size is spread over files.
    In every format adaptive execution evens out the rows first, so that no task
    sorts more of a large table than of a small one.
    """
    if fmt == "parquet":
        by_month = df.withColumn("month", F.date_format(day, reports.MONTH)).hint("rebalance", "month")
        write_table(by_month.sortWithinPartitions("month", day), path, fmt, ["month"])
    else:
        write_table(df.hint("rebalance", day).sortWithinPartitions(day), path, fmt)
    return read_written_table(spark, path, df.schema, fmt)


def run_marketing_etl(spark: SparkSession, input_dir: str, output_dir: str,
                      input_format: str | None = None, output_format: str = "parquet") -> DataFrame:
    """Build and write fact_sessions, fact_campaign_daily and fact_channel_daily.

    Fails with :class:`adyield.sources.MissingInputError` before writing
    anything if any of the seven inputs is absent, and with
    :class:`adyield.schemas.SchemaError` if one lacks a required column.  The
    campaign register is checked for presence but feeds no output.  Each
    table replaces earlier output of the same name under ``output_dir``.
    Returns one row per written table with its row count.
    """
    raw = load_raw_tables(spark, input_dir, PIPELINE_TABLES, input_format)
    t = MarketingTables(spark, input_dir, input_format, raw=raw)
    counts = []

    with partitions_for(spark, size_on_disk(spark, input_dir, PIPELINE_TABLES, input_format)):
        fs_path = os.path.join(output_dir, "fact_sessions")
        fs = _write_and_reload(spark, t.fact_sessions, fs_path, output_format, "session_date")
        counts.append(("fact_sessions", fs.count()))

        fcd_path = os.path.join(output_dir, "fact_campaign_daily")
        fcd = _write_and_reload(spark, facts.fact_campaign_daily(fs, t.spend), fcd_path,
                                output_format, "date")
        counts.append(("fact_campaign_daily", fcd.count()))

        fch_path = os.path.join(output_dir, "fact_channel_daily")
        fch = _write_and_reload(spark, facts.fact_channel_daily(fcd, "derived"), fch_path,
                                output_format, "date")
        counts.append(("fact_channel_daily", fch.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


#: Types of the fact tables' columns, for reading them from CSV.
FACT_SCHEMAS = {
    "fact_sessions": (
        "session_id string, user_id string, session_ts timestamp_ntz, device string, channel string, campaign_id string, "
        "order_id string, gross_amount double, discount_amount double, net_amount double, true_margin double, purchase_flag int, "
        "signup_date date, city_tier string, segment string, preferred_device string, is_new_user int, session_date date, "
        "discount_rate double"),
    "fact_campaign_daily": (
        "date date, campaign_id string, channel string, spend double, impressions bigint, clicks bigint, promo_flag int, "
        "attributed_sessions bigint, attributed_orders bigint, attributed_revenue double, attributed_margin double, "
        "roas double, cpc double, ctr double, cvr double, cac_proxy double"),
    "fact_channel_daily": (
        "date date, channel string, total_spend double, total_impressions bigint, total_clicks bigint, attributed_orders bigint, "
        "attributed_revenue double, attributed_margin double, day_of_week int, week_index int, promo_flag int, roas double"),
}


def read_fact_table(spark: SparkSession, output_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A fact table that the batch job wrote, with the types it had."""
    return read_written_table(spark, os.path.join(output_dir, table), FACT_SCHEMAS[table], fmt)


def marketing_etl_run(spark: SparkSession, base: str) -> DataFrame:
    """The ETL job over ``base``, writing into a fresh folder of the shared work directory."""
    return run_marketing_etl(spark, base, new_run_dir(spark, "marketing-etl"))


def run_order_margin(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Orders with cost, margin and outlier flag, and every order line with its cost, category and revenue."""
    load_raw_tables(spark, input_dir, ("shop_orders", "order_lines", "products"))
    t = MarketingTables(spark, input_dir)
    return {"order_margin": t.order_margin, "order_lines": t.enriched_lines}


def run_budget_planning(spark: SparkSession, input_dir: str, plan: DataFrame | None = None,
                        months: int = budget.MONTHS) -> dict[str, DataFrame]:
    """Raw inputs to budget scenarios in one run, facts computed once.

    Returns the three fact tables and the channel profitability, spend
    inefficiency, reallocation, constraint and scenario tables.  Each fact
    table is checkpointed and the next one, or the reports, start from it; the
    campaign funnel is too, so that the waste cut and the waste filter read
    identical sums.
    """
    load_raw_tables(spark, input_dir, PIPELINE_TABLES + ("budget_plan",))
    t = MarketingTables(spark, input_dir)
    fs = materialize(t.fact_sessions)
    fcd = materialize(facts.fact_campaign_daily(fs, t.spend))
    fch = materialize(facts.fact_channel_daily(fcd, "derived"))
    plan = plan if plan is not None else t.plan
    profitability = materialize(reports.channel_profitability(fcd))
    funnel = materialize(reports.campaign_funnel(fcd))
    waste = reports.wasteful_campaigns(funnel)
    baseline = materialize(budget.monthly_baseline(fcd, months))
    realloc = materialize(budget.budget_reallocation(plan, profitability, baseline))
    return {
        "fact_sessions": fs,
        "fact_campaign_daily": fcd,
        "fact_channel_daily": fch,
        "channel_profitability": profitability,
        "spend_inefficiency": reports.spend_inefficiency(waste, funnel),
        "budget_reallocation": realloc,
        "budget_constraints": budget.budget_constraints(realloc, plan),
        "budget_scenarios": budget.budget_scenarios(realloc, baseline),
    }


def budget_planning_run(spark: SparkSession, base: str) -> DataFrame:
    """Budget scenarios from raw inputs in one run."""
    return run_budget_planning(spark, base)["budget_scenarios"]


def run_revenue_model(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Features, time split, fit, predictions, evaluation and channel effects of the revenue model."""
    from adyield.plans.queries import RevenueModel

    load_raw_tables(spark, input_dir, ("shop_orders", "ad_spend_daily"))
    m = RevenueModel(spark, input_dir)
    m.use_features(materialize(m.features))
    coefficients = m.coefficients()
    stats = m.fit_stats()
    predictions = m.predictions()
    return {
        "regression_features": m.features,
        "coefficients": coefficients,
        "fit_stats": stats,
        "predictions": predictions,
        "marginal_effects": regression.marginal_effects(coefficients),
        "evaluation": regression.evaluate(predictions, m.train, stats),
    }


def revenue_model_run(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-sample evaluation of the revenue model, from raw inputs in one run."""
    return run_revenue_model(spark, base)["evaluation"]


def run_budget_optimisation(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Raw inputs to the most profitable split of next month's budget, per campaign and per channel."""
    load_raw_tables(spark, input_dir, PIPELINE_TABLES + ("budget_plan",))
    t = MarketingTables(spark, input_dir)
    split = materialize(budget_split.optimal_split(materialize(t.fact_campaign_daily), t.plan))
    return {"budget_split": split, "channel_split": budget_split.split_per_channel(split)}


def budget_optimisation_run(spark: SparkSession, base: str) -> DataFrame:
    """The most profitable split of next month's budget over campaigns, from raw inputs in one run."""
    return run_budget_optimisation(spark, base)["budget_split"]


def run_acquisition_payback(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Raw inputs to acquired users and to the time in which their margin repays what they cost."""
    load_raw_tables(spark, input_dir, PIPELINE_TABLES)
    t = MarketingTables(spark, input_dir)
    fs = materialize(t.fact_sessions)
    acquired = materialize(customers.acquired_users(fs))
    profitability = reports.channel_profitability(facts.fact_campaign_daily(fs, t.spend))
    return {"acquired_users": acquired, "payback": customers.acquisition_payback(fs, acquired, profitability)}


def acquisition_payback_run(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and horizon, whether acquired users have repaid their cost, from raw inputs in one run."""
    return run_acquisition_payback(spark, base)["payback"]


def run_repurchase_scoring(spark: SparkSession, input_dir: str, model_dir: str | None = None) -> dict[str, DataFrame]:
    """Raw inputs to each known user's chance of an order in the next 30 days.

    ``backtest`` scores users 30 days before the end of the data, beside what
    they did since, and ``accuracy`` sums that up; ``scores`` looks ahead from the
    last day.  With ``model_dir``, the model behind ``scores`` is saved there.
    """
    load_raw_tables(spark, input_dir, PIPELINE_TABLES)
    fs = materialize(MarketingTables(spark, input_dir).fact_sessions.select("user_id", "session_date", "purchase_flag"))
    last = F.lit(fs.agg(F.max("session_date")).first()[0]).cast("date")
    cut = F.date_sub(last, customers.OUTCOME_DAYS)
    users = customers.habits(fs, cut)
    scored = materialize(customers.with_outcome(customers.repurchase_scores(customers.fit_repurchase(fs, cut), users), fs, cut)
                         .select("user_id", "score", "bought"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="bought").evaluate(scored) if scored.take(1) else None
    accuracy = scored.agg(F.count(F.lit(1)).alias("users"), F.sum("bought").alias("buyers"), F.avg("score").alias("mean_score")) \
        .withColumn("area_under_roc", F.lit(auc).cast("double"))
    model = customers.fit_repurchase(fs, last)
    if model_dir and model:
        model.save(model_dir)
    ahead = customers.repurchase_scores(model, customers.habits(fs, last)).select("user_id", "score")
    return {"backtest": scored, "accuracy": accuracy, "scores": ahead}


def repurchase_scoring_run(spark: SparkSession, base: str) -> DataFrame:
    """Every known user's estimated chance of an order within 30 days beside the outcome, from raw inputs in one run."""
    return run_repurchase_scoring(spark, base)["backtest"]


def run_email_offers(spark: SparkSession, input_dir: str, model_dir: str | None = None) -> dict[str, DataFrame]:
    """Raw inputs to the ten products to offer each known buyer by email.

    ``backtest`` holds the offers as of 30 days before the last order, beside
    what was bought since; ``offers`` are those for the 30 days ahead, from the
    same method and all orders.  With ``model_dir``, the model behind ``offers``
    is written there as a table, which :func:`adyield.operators.offers.offers` takes.
    """
    load_raw_tables(spark, input_dir, ("shop_orders", "order_lines", "products"))
    t = MarketingTables(spark, input_dir)
    last = F.lit(t.orders.agg(F.max(F.to_date("order_ts"))).first()[0]).cast("date")
    cut = F.date_sub(last, offers.OFFER_DAYS)
    purchases = stored(offers.first_purchases(t.orders, t.lines), "first-purchases")
    items = stored(offers.catalogue(t.products), "catalogue")
    then, now = (stored(offers.fit_offers(purchases, items, day), "offer-model") for day in (cut, last))
    if model_dir:
        write_table(now, model_dir)
    return {"backtest": offers.with_take_up(offers.offers(then, purchases, cut), purchases),
            "offers": offers.offers(now, purchases, last), "model": now}


def email_offer_run(spark: SparkSession, base: str) -> DataFrame:
    """Ten products to offer each known buyer, beside what the buyer took up, from raw inputs in one run."""
    return run_email_offers(spark, base)["backtest"]


def run_budget_rollout(spark: SparkSession, input_dir: str, first_day=None) -> dict[str, DataFrame]:
    """Raw inputs to the gain of a new budget since ``first_day``, with the traffic figures to watch beside it."""
    load_raw_tables(spark, input_dir, PIPELINE_TABLES)
    t = MarketingTables(spark, input_dir).share_sessions()
    features = materialize(regression.regression_features(t.spend, reports.daily_order_revenue(t.orders)))
    visits = t.sessions.where(F.col("channel").isNotNull()).groupBy(F.to_date("session_ts").alias("date"), "channel").agg(F.count(F.lit(1)).alias("sessions"))
    beside = visits.where(F.col("channel").isin("search", "organic")).groupBy("date").pivot("channel", ["search", "organic"]).agg(F.sum("sessions")) \
        .withColumnsRenamed({"search": "search_sessions", "organic": "organic_sessions"})
    paid = t.spend.where(F.col("channel") == "paid_social").groupBy("date").agg(F.sum("spend").alias("paid_social_spend"))
    return {
        "rollout": regression.budget_rollout(features, first_day),
        "email_conversion": watch.channel_fatigue_watch(t.attributed).where(F.col("channel") == "email"),
        "organic_sessions": visits.where(F.col("channel") == "organic").select("date", "sessions"),
        "traffic_beside_paid_social": beside.join(paid, "date", "full").fillna(0),
    }


def budget_rollout_run(spark: SparkSession, base: str) -> DataFrame:
    """Revenue under the new budget against what the old one would have brought, from raw inputs in one run."""
    return run_budget_rollout(spark, base)["rollout"]


def run_holdout_readout(spark: SparkSession, input_dir: str, tier: str, first_day) -> DataFrame:
    """Raw inputs to the revenue that a four-week pause of paid social from ``first_day`` cost in ``tier``."""
    load_raw_tables(spark, input_dir, PIPELINE_TABLES)
    return experiments.holdout_readout(experiments.tier_days(MarketingTables(spark, input_dir).fact_sessions), tier, first_day)


def run_dashboard_extract(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Raw inputs to the data of all dashboards, each written as a table that replaces earlier output."""
    load_raw_tables(spark, input_dir, PIPELINE_TABLES + ("budget_plan",))
    t = MarketingTables(spark, input_dir)
    fs = materialize(t.fact_sessions)
    fcd = materialize(facts.fact_campaign_daily(fs, t.spend))
    profitability = materialize(reports.channel_profitability(fcd))
    features = materialize(regression.regression_features(t.spend, reports.daily_order_revenue(t.orders)))
    train = features.join(regression.time_split(features).where("split = 'train'"), "date", "left_semi")
    coefficients = regression.coefficient_table(spark, regression.fit_ols(train, regression.feature_columns(features)))
    tables = {
        "campaign_days_by_device": reports.campaign_days_by_device(fcd, fs),
        "executive_kpis": reports.executive_kpis(fcd),
        "channel_profitability": profitability,
        "budget_plan": budget.budget_reallocation(t.plan, profitability, budget.monthly_baseline(fcd, budget.MONTHS)),
        "attribution_vs_regression": regression.attribution_vs_regression(profitability, coefficients),
        "weekly_kpis": reports.weekly_kpis(fcd),
        "new_vs_returning": reports.new_vs_returning(fs),
        "device_channel": reports.device_channel(fs),
        "category_performance": reports.category_performance(t.enriched_lines),
    }
    written = {}
    for name, table in tables.items():
        write_table(table, os.path.join(output_dir, name))
        written[name] = read_written_table(spark, os.path.join(output_dir, name), table.schema)
    return written


def dashboard_extract_run(spark: SparkSession, base: str) -> DataFrame:
    """The campaign dashboard's data with a device filter; all dashboards' tables are written in the same run."""
    return run_dashboard_extract(spark, base, new_run_dir(spark, "dashboards"))["campaign_days_by_device"]
