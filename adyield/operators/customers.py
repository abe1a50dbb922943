"""What acquired customers earn, and who is likely to order again."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.operators.cleaning import UNKNOWN

#: Days after which the margin of acquired users is compared with their cost.
HORIZONS = (30, 60, 90, 120, 150, 180)
#: Days ahead for which repurchases are predicted.
OUTCOME_DAYS = 30


def acquired_users(facts: DataFrame) -> DataFrame:
    """Each known user with the channel and date of the first session; users whose first channel is missing are left out."""
    first = F.min(F.struct("session_ts", "session_id", "channel", "session_date")).alias("first")
    return facts.where(F.col("user_id") != UNKNOWN).groupBy("user_id").agg(first) \
        .where(F.col("first.channel").isNotNull()) \
        .select("user_id", "first.channel", F.col("first.session_date").alias("first_date"))


def acquisition_payback(facts: DataFrame, acquired: DataFrame, profitability: DataFrame) -> DataFrame:
    """Per acquiring channel and horizon: cost per user, margin per observed user, and whether it is paid back.

    The first session's date is day 1 of a horizon.  Only users whose whole
    horizon lies in the data are observed.
    """
    last = F.broadcast(facts.agg(F.max("session_date").alias("last_date")))
    seen_days = (F.datediff("last_date", "first_date") + 1).alias("seen_days")
    users = acquired.crossJoin(last).select("user_id", "channel", "first_date", seen_days)
    daily = facts.where(F.col("user_id") != UNKNOWN).groupBy("user_id", "session_date").agg(F.sum("true_margin").alias("margin"))
    earned = daily.join(users, "user_id").withColumn("day", F.datediff("session_date", "first_date") + 1)

    def within(h: int) -> Column:
        return (F.col("seen_days") >= h) & (F.col("day") <= h)

    margins = earned.groupBy("channel").agg(*[F.sum(F.when(within(h), F.col("margin"))).alias(f"margin_{h}") for h in HORIZONS])
    counts = users.groupBy("channel").agg(F.count(F.lit(1)).alias("acquired_users"),
                                          *[F.count_if(F.col("seen_days") >= h).alias(f"users_{h}") for h in HORIZONS])
    horizons = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.col(f"users_{h}").alias("observed_users"),
                                            F.col(f"margin_{h}").alias("margin")) for h in HORIZONS]))
    spend = profitability.select("channel", "total_spend")
    return counts.join(margins, "channel").join(spend, "channel", "left") \
        .select("channel", "acquired_users", (F.col("total_spend") / F.col("acquired_users")).alias("cac"), horizons.alias("h")) \
        .select("channel", "h.horizon_days", "acquired_users", "cac", "h.observed_users",
                F.when(F.col("h.observed_users") > 0, F.col("h.margin") / F.col("h.observed_users")).alias("margin_per_user")) \
        .withColumn("paid_back", (F.col("margin_per_user") >= F.col("cac")).cast("int"))


HABITS = ("sessions", "orders", "recent_sessions", "recent_orders", "idle_days", "days_since_order", "known_days")


def habits(facts: DataFrame, day: Column) -> DataFrame:
    """Per known user with a session up to ``day``: how often, how recently and for how long they visited and ordered.

    All figures are logarithms of one plus a count, and use no later row.
    """
    age = F.datediff(day, "session_date")
    bought, recent = F.col("purchase_flag") == 1, age < OUTCOME_DAYS
    known = facts.where((F.col("user_id") != UNKNOWN) & (age >= 0)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(bought).alias("orders"), F.count_if(recent).alias("recent_sessions"),
        F.count_if(recent & bought).alias("recent_orders"), F.min(age).alias("idle_days"),
        F.coalesce(F.min(F.when(bought, age)), F.max(age) + OUTCOME_DAYS).alias("days_since_order"), F.max(age).alias("known_days"))
    return known.select("user_id", *[F.log1p(c).alias(c) for c in HABITS])


def with_outcome(users: DataFrame, facts: DataFrame, day: Column) -> DataFrame:
    """Adds ``bought``: 1 if the user ordered within the outcome days after ``day``."""
    ahead = F.datediff("session_date", day)
    buyers = facts.where((F.col("purchase_flag") == 1) & ahead.between(1, OUTCOME_DAYS)).select("user_id").distinct()
    return users.join(buyers.withColumn("bought", F.lit(1)), "user_id", "left").fillna(0, ["bought"])


def fit_repurchase(facts: DataFrame, day: Column) -> PipelineModel | None:
    """Logistic regression of the last outcome days up to ``day`` on the habits before them; None without earlier users."""
    before = F.date_sub(day, OUTCOME_DAYS)
    known = with_outcome(habits(facts, before), facts, before)
    if known.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(HABITS), outputCol="habits"),
                            LogisticRegression(featuresCol="habits", labelCol="bought", regParam=1e-3)]).fit(known)


def repurchase_scores(model: PipelineModel | None, users: DataFrame) -> DataFrame:
    """Adds ``score``, the estimated chance of an order in the coming outcome days; without a model it is one half."""
    if model is None:
        return users.withColumn("score", F.lit(0.5))
    return model.transform(users).withColumn("score", vector_to_array("probability")[1]).select(*users.columns, "score")
