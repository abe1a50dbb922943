"""Keep a stored ``fact_sessions`` table current by merging arrival batches by key.

Arrivals are consumed in ``ingested_at`` batches ``(t(i-1), t(i)]``.  Because
the earliest-ingested copy of a session or order always wins, a key's clean
row is fixed by the batch in which it first arrives; later copies are
dropped by an anti-join against the keys already stored.  Per batch the
store:

1. writes the batch's new clean sessions and orders, a partition for each
   batch;
2. finds the affected sessions: new ones, those that received new orders,
   earlier first visits of users whose first visit moved, and stored rows whose
   order margin or buyer profile is no longer what lines, products and users
   now say;
3. rebuilds the fact rows of these sessions only, and overwrites the months
   of the fact table that hold them, by Spark's dynamic partition overwrite.
   Arrivals land in recent months, so a batch rewrites a few months instead of
   the whole table;
4. adds its cut-off to the table of merged batches.

A batch that was interrupted is not in that table.  Running it again replaces
what it had written, and puts back stored sessions that a month's overwrite had
removed but not yet replaced.  A batch at or before the last cut-off is skipped.
Lines, products and users are read whole.  The buyer profiles that a batch used
are kept, so that the next one looks for the sessions of changed users only.
Few earlier sessions are affected as a rule: the planner can broadcast their
ids, and then doesn't shuffle the sessions and facts stored so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adyield.functions.columns import flag
from adyield.operators import cleaning, facts, margin
from adyield.session import new_run_dir, stored
from adyield.sources.tables import exists, read_table

PROFILE = ("signup_date", "city_tier", "segment", "preferred_device")
MONTH = "yyyy-MM"


class FactSessionsStore:
    """A fact_sessions table under ``store_dir`` maintained by :meth:`merge_batch`."""

    def __init__(self, spark: SparkSession, store_dir: str, input_dir: str):
        self.spark = spark
        self.store = store_dir
        self.input_dir = input_dir

    # paths and state -----------------------------------------------------
    def _p(self, *parts) -> str:
        return os.path.join(self.store, *parts)

    def _has(self, *parts) -> bool:
        return exists(self.spark, self._p(*parts))

    def state(self) -> dict:
        """Number and cut-off of the last merged batch; 0 and None before the first."""
        if not self._has("batches"):
            return {"batch": 0, "cutoff": None}
        last = self.spark.read.parquet(self._p("batches")).agg(F.max(F.struct("batch", "cutoff")).alias("last")).first()["last"]
        return last.asDict()

    def _facts(self) -> DataFrame | None:
        return self.spark.read.parquet(self._p("facts")) if self._has("facts") else None

    def table(self) -> DataFrame | None:
        """The current fact_sessions."""
        stored = self._facts()
        return None if stored is None else stored.select(*facts.FACT_SESSIONS_COLUMNS)

    def _append(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch's rows and return all rows up to it, with their ``batch``.

        The schema is declared, since a batch without rows writes no file.
        """
        numbered = rows.withColumn("batch", F.lit(batch))
        numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch").parquet(self._p(name))
        return self._stored(name, numbered.schema, batch)

    def _stored(self, name: str, schema, last: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._p(name)).where(F.col("batch") <= last)

    @staticmethod
    def _other_margins(old: DataFrame, orders: DataFrame) -> DataFrame:
        """Sessions whose stored margin differs from what the inputs give now."""
        now = orders.select("order_id", F.coalesce("true_margin", F.lit(0.0)).alias("margin_now"))
        # Sums of the same costs may differ in their last digits from run to run.
        moved = F.abs(F.col("true_margin") - F.col("margin_now")) > 1e-9 * F.greatest(F.abs("gross_amount"), F.abs("margin_now"), F.lit(1.0))
        return old.where(F.col("order_id").isNotNull()).join(now, "order_id").where(moved).select("session_id")

    @staticmethod
    def _other_profiles(old: DataFrame, users: DataFrame) -> DataFrame:
        """Sessions whose stored buyer profile differs from what the users table gives now."""
        current = users.select("user_id", *[F.col(c).alias(f"{c}_now") for c in PROFILE])
        same = F.lit(True)
        for c in PROFILE:
            same = same & F.col(c).eqNullSafe(F.col(f"{c}_now"))
        return old.join(current, "user_id", "left").where(~same).select("session_id")

    # merge ---------------------------------------------------------------
    def merge_batch(self, cutoff) -> bool:
        """Merge arrivals with ``previous cutoff < ingested_at <= cutoff``.  Returns False if skipped."""
        spark = self.spark
        st = self.state()
        if st["cutoff"] is not None and str(cutoff) <= st["cutoff"]:
            return False
        i = st["batch"] + 1
        lo = st["cutoff"]

        def window(df):
            cond = F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz")
            if lo is not None:
                cond = cond & (F.col("ingested_at") > F.lit(lo).cast("timestamp_ntz"))
            return df.where(cond)

        raw_s = window(read_table(spark, self.input_dir, "web_sessions"))
        raw_o = window(read_table(spark, self.input_dir, "shop_orders"))
        lines = read_table(spark, self.input_dir, "order_lines")
        products = read_table(spark, self.input_dir, "products")
        users = read_table(spark, self.input_dir, "shop_users")

        new_cs, new_co = cleaning.clean_sessions(raw_s), cleaning.clean_orders(raw_o)
        interrupted = self._has("sessions", f"batch={i}")
        if i > 1:
            with_batch = T.StructField("batch", T.IntegerType())
            seen_s = self._stored("sessions", T.StructType([*new_cs.schema, with_batch]), i - 1)
            seen_o = self._stored("orders", T.StructType([*new_co.schema, with_batch]), i - 1)
            new_cs = new_cs.join(seen_s.select("session_id"), "session_id", "left_anti").select(*new_cs.columns)
            new_co = new_co.join(seen_o.select("order_id"), "order_id", "left_anti").select(*new_co.columns)
        all_cs, all_co = self._append("sessions", new_cs, i), self._append("orders", new_co, i)
        batch_cs = all_cs.where(F.col("batch") == i)
        batch_co = all_co.where(F.col("batch") == i)
        batch_users = self._append("users", users.select("user_id", *PROFILE), i)
        users, users_before = (batch_users.where(F.col("batch") == k).drop("batch") for k in (i, i - 1))
        all_mo = stored(margin.orders_with_margin(all_co.drop("batch"), lines, products), "margins")

        old = self._facts()
        # The facts know earlier first visits, unless a month of them is missing.
        first = (all_cs if interrupted else batch_cs).select("user_id", "session_ts")
        if old is not None:
            flagged = old.where("is_new_user = 1").select("session_id", "user_id", "session_ts")
            first = first.unionByName(flagged.drop("session_id"))
        first = stored(first.groupBy("user_id").agg(F.min("session_ts").alias("first_ts")), "first-visits")

        sess = batch_cs.drop("batch")
        if old is not None:
            again = batch_co.where(F.col("session_id").isNotNull()).select("session_id") \
                .unionByName(flagged.join(first, "user_id").where("session_ts > first_ts").select("session_id")) \
                .unionByName(self._other_margins(old, all_mo))
            if interrupted or not self._has("users", f"batch={i - 1}"):
                again = again.unionByName(self._other_profiles(old, users))
            else:
                changed = stored(users.exceptAll(users_before).unionByName(users_before.exceptAll(users)).select("user_id").distinct(), "changed-users")
                again = again.unionByName(old.join(changed, "user_id", "left_semi").select("session_id"))
            if interrupted:
                again = again.unionByName(batch_cs.select("session_id")) \
                    .unionByName(all_cs.select("session_id").join(old, "session_id", "left_anti"))
            again = stored(again.distinct(), "affected-sessions")
            sess = sess.unionByName(all_cs.where(F.col("batch") < i).drop("batch").join(again, "session_id", "left_semi"))

        # Every user with a session has a first visit, so one join by user brings both.
        visitors = facts.attach_user_profile(first, users)
        rebuilt = facts.attribute_orders(sess, all_mo).join(visitors, "user_id", "left") \
            .withColumn("is_new_user", flag(F.col("session_ts") == F.col("first_ts"))) \
            .withColumn("discount_rate", F.when(F.col("gross_amount") > 0, F.col("discount_amount") / F.col("gross_amount")).otherwise(F.lit(0.0))) \
            .select(*facts.FACT_SESSIONS_COLUMNS, F.date_format("session_date", MONTH).alias("session_month"))
        if old is not None:
            # A session's month never changes, since its clean row is fixed at first arrival.
            touched = [r[0] for r in sess.select(F.date_format("session_ts", MONTH)).distinct().collect()]
            rebuilt = rebuilt.unionByName(old.where(F.col("session_month").isin(touched)).join(again, "session_id", "left_anti"))
        rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("session_month").parquet(self._p("facts"))
        spark.createDataFrame([(i, str(cutoff))], "batch int, cutoff string").coalesce(1).write.mode("append").parquet(self._p("batches"))
        return True


def monthly_cutoffs(spark: SparkSession, input_dir: str) -> list:
    """Month-end cut-offs covering every arrival of sessions and orders, in order."""
    s = read_table(spark, input_dir, "web_sessions").select("ingested_at")
    o = read_table(spark, input_dir, "shop_orders").select("ingested_at")
    months = s.unionByName(o).select(
        F.date_add(F.last_day("ingested_at"), 1).alias("m")).distinct().collect()
    return sorted(str(r[0]) + " 00:00:00" for r in months)


def fact_sessions_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merge every month of arrivals into a fresh store; return the final stored table."""
    store = FactSessionsStore(spark, new_run_dir(spark, "fact-sessions-store"), base)
    for cutoff in monthly_cutoffs(spark, base):
        store.merge_batch(cutoff)
    return store.table()
