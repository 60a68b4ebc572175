"""Readers for landed tables and landed JSON bodies, always with declared schemas."""

from pricewatch.sources.tables import (
    read_daily_series,
    read_listing_snapshots,
    read_price_analysis,
    read_search_pages,
    read_table_or_empty,
    read_watchlist,
    read_watchlist_json,
)

__all__ = [
    "read_daily_series",
    "read_listing_snapshots",
    "read_price_analysis",
    "read_search_pages",
    "read_table_or_empty",
    "read_watchlist",
    "read_watchlist_json",
]
