"""Structured Streaming jobs over the product event and email logs."""

from ledgerlens.streaming.engagement import run_weekly_engagement, weekly_engagement_stream
from ledgerlens.streaming.ingest import ingest_product_events, run_product_events_ingest
from ledgerlens.streaming.returns import email_returns_stream, run_email_returns

__all__ = [
    "email_returns_stream",
    "ingest_product_events",
    "run_email_returns",
    "run_product_events_ingest",
    "run_weekly_engagement",
    "weekly_engagement_stream",
]
