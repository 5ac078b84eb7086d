"""Structured Streaming jobs over order lines delivered as a stream of files."""

from strata.streaming.sales import daily_revenue, sales_stream, start_daily_revenue, start_sales_ingest

__all__ = ["daily_revenue", "sales_stream", "start_daily_revenue", "start_sales_ingest"]
