"""DuckDB twins of the queries, used by the tests to check the Spark plans.

Each twin is a ``.sql`` file beside the code of its query, written against views named after
the landed tables (watchlist, listing_snapshots, search_pages, price_analysis, daily_series).
Twins that build on another query's result read it as a view of that query's name; the
composition below puts those views in front as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

from pricewatch.schemas import PRODUCTS_FILTERED, PRODUCTS_FILTERED_CONTRACT

_OPS = Path(__file__).parent / "operators"


def _sql(name: str) -> str:
    return (_OPS / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _with(views: list[str], body: str) -> str:
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in _views(views))
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:4].upper() == "WITH":
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"


def _views(names: list[str]) -> list[tuple[str, str]]:
    known = {
        "staged": lambda: _sql("staged_listings"),
        "clean_listings": lambda: _sql("clean_listings"),
        "price_summary": lambda: _sql("price_summary"),
        "price_change_daily": lambda: _sql("price_change_daily"),
        "bar_versions": lambda: _sql("bars"),
    }
    return [(n, known[n]()) for n in names]


CLEAN = ["staged", "clean_listings"]
SUMMARY = [*CLEAN, "price_summary"]


def _column_profile_sql() -> str:
    parts = [
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"count({f.name}) AS non_null, count(*) AS rows FROM clean_listings"
        for f in PRODUCTS_FILTERED.fields
    ]
    return "\nUNION ALL\n".join(parts)


def _listing_contract_sql() -> str:
    parts = []
    for name, kind, limit, required in PRODUCTS_FILTERED_CONTRACT:
        if required:
            parts.append(f"SELECT search_date, search_terms, id, '{name}' AS column_name, 'null' AS rule "
                         f"FROM clean_listings WHERE {name} IS NULL")
        if limit is not None and kind == "string":
            parts.append(f"SELECT search_date, search_terms, id, '{name}', 'too_long' "
                         f"FROM clean_listings WHERE octet_length(encode({name})) > {limit}")
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT search_date, search_terms, id, column_name, rule, count(*) AS rows FROM (\n{union}\n) GROUP BY ALL"


ORACLE_SQL: dict[str, str] = {
    "clean_listings": _with(["staged"], _sql("clean_listings")),
    "clustered_history_write": _with(["staged"], _sql("clean_listings")),
    "cleaning_funnel": _with(["staged"], _sql("cleaning_funnel")),
    "price_outliers": _with(["staged"], _sql("price_outliers")),
    "keyword_hit_counts": _sql("keyword_hit_counts"),
    "price_summary": _with(CLEAN, _sql("price_summary")),
    "weekly_price_summary": _with(CLEAN, _sql("weekly_price_summary")),
    "category_daily_summary": _with(CLEAN, _sql("category_daily_summary")),
    "region_price_summary": _with(CLEAN, _sql("region_price_summary")),
    "seller_price_summary": _with(CLEAN, _sql("seller_price_summary")),
    "cheapest_listing_per_search_day": _with(CLEAN, _sql("cheapest_listing_per_search_day")),
    "numeric_profile": _with(CLEAN, _sql("numeric_profile")),
    "column_profile": _with(CLEAN, _column_profile_sql()),
    "listing_contract_violations": _with(CLEAN, _listing_contract_sql()),
    "listing_price_history": _with(CLEAN, _sql("listing_price_history")),
    "listing_price_changes": _with(CLEAN, _sql("listing_price_changes")),
    "new_listings_per_day": _sql("new_listings_per_day"),
    "repeated_listing_rows": _sql("repeated_listing_rows"),
    "price_change_daily": _with(SUMMARY, _sql("price_change_daily")),
    "largest_daily_price_drops": _with([*SUMMARY, "price_change_daily"], _sql("largest_daily_price_drops")),
    "history_gap_report": _with(SUMMARY, _sql("history_gap_report")),
    "already_stored_summaries": _with(SUMMARY, _sql("already_stored_summaries")),
    "summary_reconciliation": _with(SUMMARY, _sql("summary_reconciliation")),
    "guarded_summary_append": _with(SUMMARY, _sql("storage_guarded_summary_append")),
    "composite_key_append": _with(SUMMARY, _sql("storage_composite_key_append")),
    "price_analysis_upsert": _with(SUMMARY, _sql("storage_upsert")),
    "archive_backfill": _with(SUMMARY, _sql("storage_new_days_append")),
    "daily_catchup_backfill": _with(SUMMARY, _sql("storage_new_days_append")),
    "dedupe_price_analysis": _sql("storage_dedupe"),
    "watchlist_validation": _sql("watchlist_validation"),
    "daily_bars_from_payloads": _sql("bars"),
    "daily_bars_load": _with(["bar_versions"], _sql("bars_latest")),
    "bar_key_violations": _with(["bar_versions"], _sql("bar_key_violations")),
    "series_fetch_failures": _sql("series_fetch_failures"),
    "stream_page_status_counts": _sql("page_status_counts"),
    "stream_daily_bars_upsert": _with(["bar_versions"], "SELECT * EXCLUDE (bar_index) FROM (" + _sql("bars_latest") + ")"),
    "late_pages": _sql("late_pages"),
    "bad_page_bodies": _sql("bad_page_bodies"),
    "page_plan": _sql("page_plan"),
}
