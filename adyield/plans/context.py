"""Lazily assembled inputs, cleaned tables and facts for one data folder.

:class:`MarketingTables` reads each raw table once per instance (with its
declared schema) and exposes every derived table as a lazy DataFrame.  Each
property only extends the logical plan, so Catalyst prunes columns and pushes
filters through the whole chain; only what several branches of a plan need is
written once when it is asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adyield.operators import cleaning, facts, margin
from adyield.session import bucketed, materialize, partitions_for
from adyield.sources import read_table, size_on_disk


class MarketingTables:
    """Raw, clean and fact tables of one input folder ``base``."""

    def __init__(self, spark: SparkSession, base: str, fmt: str | None = None,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self._raw = dict(raw or {})
        self._shared = False

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_table(self.spark, self.base, table, self.fmt)
        return self._raw[table]

    # cleaned inputs
    @cached_property
    def sessions(self) -> DataFrame:
        return cleaning.clean_sessions(self.raw("web_sessions"))

    def share_sessions(self) -> MarketingTables:
        """Deduplicate the sessions once, now, for plans that read them more than once.

        They are kept in buckets of ``session_id``, by which orders are attributed.
        """
        if not self._shared:
            with partitions_for(self.spark, size_on_disk(self.spark, self.base, ["web_sessions"], self.fmt)):
                self.sessions, self._shared = bucketed(self.sessions, "session_id", "clean-sessions"), True
        return self

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def spend(self) -> DataFrame:
        return cleaning.clean_ad_spend(self.raw("ad_spend_daily"))

    @property
    def lines(self) -> DataFrame:
        return self.raw("order_lines")

    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def users(self) -> DataFrame:
        return self.raw("shop_users")

    @property
    def plan(self) -> DataFrame:
        return self.raw("budget_plan")

    # margin
    @cached_property
    def enriched_lines(self) -> DataFrame:
        return margin.enrich_lines(self.lines, self.products)

    @cached_property
    def margined_orders(self) -> DataFrame:
        """Clean orders with cost and margin, without the outlier flag (fully lazy)."""
        return margin.orders_with_margin(self.orders, self.lines, self.products)

    @cached_property
    def order_margin(self) -> DataFrame:
        """Clean orders with cost, margin and outlier flag (computes the fence on first use)."""
        return margin.flag_margin_outliers(materialize(self.margined_orders))

    # facts
    @cached_property
    def attributed(self) -> DataFrame:
        """Sessions with their orders (the attribution layer of the session facts)."""
        return facts.attribute_orders(self.sessions, self.margined_orders)

    @cached_property
    def sessions_flagged(self) -> DataFrame:
        """Attribution layer plus ``is_new_user``, without the buyer profile join."""
        self.share_sessions()
        return facts.flag_first_visits(self.attributed, self.sessions)

    @cached_property
    def fact_sessions(self) -> DataFrame:
        self.share_sessions()
        return facts.fact_sessions(self.sessions, self.margined_orders, self.users)

    @cached_property
    def fact_campaign_daily(self) -> DataFrame:
        return facts.fact_campaign_daily(self.attributed, self.spend)

    def fact_channel_daily(self, promo: str = "derived") -> DataFrame:
        return facts.fact_channel_daily(self.fact_campaign_daily, promo)
