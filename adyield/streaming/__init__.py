"""Structured Streaming versions of session cleaning and campaign attribution."""

from adyield.streaming.attribution import (attribution_totals, dedup_orders_stream,
                                           start_campaign_attribution)
from adyield.streaming.sessions import start_session_cleaning

__all__ = ["attribution_totals", "dedup_orders_stream",
           "start_campaign_attribution", "start_session_cleaning"]
