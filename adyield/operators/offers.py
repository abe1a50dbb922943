"""Products to offer each known buyer, learned from what buyers bought before.

A product's score for a user is its number of buyers, raised for categories the
user has bought from.  How far it is raised is learned: the more a user's past
categories tell about the next ones, the more they count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adyield.operators.cleaning import UNKNOWN

#: Products offered to each user.
OFFERS = 10
#: Days in which an offer is meant to be taken up.
OFFER_DAYS = 30
#: Weights to choose from for what all users buy, counted in purchases of one user.
PRIORS = (1, 3, 10, 30, 100, 300, 1000, 10000)
NO_CATEGORY = "Unknown"
#: Name of the list that ranks the whole catalogue.
ALL = ""


def first_purchases(clean_orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per known user and product with a positive quantity: ``first_day``, the date of the first order with it."""
    orders = clean_orders.where(F.col("user_id") != UNKNOWN).select("order_id", "user_id", F.to_date("order_ts").alias("day"))
    return lines.where("quantity > 0 AND product_id IS NOT NULL").select("order_id", "product_id").join(orders, "order_id") \
        .where("day IS NOT NULL").groupBy("user_id", "product_id").agg(F.min("day").alias("first_day"))


def catalogue(products: DataFrame) -> DataFrame:
    """Each product once, with its category."""
    return products.where("product_id IS NOT NULL").groupBy("product_id") \
        .agg(F.coalesce(F.min(F.nullif(F.col("category"), F.lit(ALL))), F.lit(NO_CATEGORY)).alias("category"))


def category_prior(purchases: DataFrame, items: DataFrame, day: Column) -> int:
    """The weight of :data:`PRIORS` that best predicts the categories of new purchases in the days up to ``day``.

    A user's next category is expected to follow the user's earlier purchases
    and, with this weight, those of all users.  Without any purchase to learn
    from it is the largest weight, by which everyone gets the same offers.
    """
    before = F.date_sub(day, OFFER_DAYS)
    known = purchases.where(F.col("first_day") <= day).join(items, "product_id") \
        .groupBy("user_id", "category").agg(F.count_if(F.col("first_day") <= before).alias("old"), F.count_if(F.col("first_day") > before).alias("new"))
    per_user = known.withColumn("all_old", F.sum("old").over(Window.partitionBy("user_id")))
    shares = known.groupBy("category").agg(F.sum("old").alias("sold")) \
        .withColumn("share", F.col("sold") / F.greatest(F.sum("sold").over(Window.partitionBy()), F.lit(1))).where("sold > 0")
    tested = per_user.where("new > 0 AND all_old > 0").join(shares.select("category", "share"), "category")
    fits = tested.agg(*[F.sum(F.col("new") * F.log((F.col("old") + k * F.col("share")) / (F.col("all_old") + k))).alias(str(k)) for k in PRIORS]).first()
    return max(PRIORS, key=lambda k: (fits[str(k)] or 0.0, k))


def fit_offers(purchases: DataFrame, items: DataFrame, day: Column) -> DataFrame:
    """The model learned from purchases up to ``day``: ranked lists of products, one of all and one for each category.

    Columns: ``list``, ``place`` from 1, ``product_id``, ``category``, ``buyers``, and
    ``boost``, by which each purchase from the category raises a score.
    """
    prior = category_prior(purchases, items, day)
    sold = purchases.where(F.col("first_day") <= day).groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    ranked = items.join(sold, "product_id", "left").fillna(0, ["buyers"])
    of_category, of_all = F.sum("buyers").over(Window.partitionBy("category")), F.sum("buyers").over(Window.partitionBy())
    ranked = ranked.withColumn("boost", F.when(of_category > 0, of_all / (prior * of_category)).otherwise(0.0))
    place = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("buyers"), "product_id"))
    return ranked.withColumn("list", F.explode(F.array(F.lit(ALL), "category"))).withColumn("place", place) \
        .select("list", "place", "product_id", "category", "buyers", "boost")


def offers(model: DataFrame, purchases: DataFrame, day: Column) -> DataFrame:
    """The best products for each user who bought any up to ``day``, none of which the user had by then.

    Columns: ``user_id``, ``offer_rank`` from 1 to 10, ``product_id``.  There are fewer
    than ten only for users who have nearly the whole catalogue.

    No user meets the whole catalogue.  A category's products keep their order
    for every user, so of each category bought from, the first ten and as many
    as the user has are enough.  Scores are not raised in the other categories, so
    the same holds for the list of all products.
    """
    had = purchases.where(F.col("first_day") <= day).select("user_id", "product_id")
    category = model.where(F.col("list") == ALL).select("product_id", "category")
    taste = had.join(category, "product_id", "left").groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "n")))).alias("taste"))
    total = F.aggregate(F.map_values("taste"), F.lit(0).cast("bigint"), lambda a, n: a + n)
    lists = taste.select("user_id", "taste", F.explode(F.map_concat("taste", F.create_map(F.lit(ALL), total))).alias("list", "n")) \
        .select("user_id", "taste", "list", F.explode(F.sequence(F.lit(1), (F.col("n") + OFFERS).cast("int"))).alias("place"))
    raised = F.coalesce(F.try_element_at("taste", F.col("category")), F.lit(0))
    scored = lists.join(model, ["list", "place"]).where((F.col("list") != ALL) | (raised == 0)) \
        .select("user_id", "product_id", (F.col("buyers") * (1 + F.col("boost") * raised)).alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.join(had, ["user_id", "product_id"], "left_anti").withColumn("offer_rank", rank) \
        .where(F.col("offer_rank") <= OFFERS).select("user_id", "offer_rank", "product_id")


def with_take_up(offered: DataFrame, purchases: DataFrame) -> DataFrame:
    """Adds ``bought``: 1 if the user has bought the offered product since."""
    since = purchases.select("user_id", "product_id", F.lit(1).alias("bought"))
    return offered.join(since, ["user_id", "product_id"], "left").fillna(0, ["bought"]) \
        .select("user_id", "offer_rank", "product_id", "bought")
