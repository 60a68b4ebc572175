"""Named jobs over a folder of landed tables.

Every job takes a Spark session and the folder that holds the landed tables
(``watchlist``, ``listing_snapshots``, ``search_pages``, ``price_analysis``,
``daily_series``; each ``<name>.parquet``) and returns a DataFrame.

Jobs that write tables work in a fresh warehouse folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``). The landed tables are only read: a job that
changes the stored summary history first opens a working copy of it in its warehouse.
Pass ``warehouse=`` to run against a warehouse of your own instead.

Run one from the command line with ``python -m pricewatch <job> <tables folder>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pricewatch import schemas
from pricewatch.operators import bars as bars_ops
from pricewatch.operators import cleaning, contracts, flatten, history, offers, price_history, storage, summary
from pricewatch.plans import daily
from pricewatch.session import checkpoint_dir
from pricewatch.sources import fetch, tables
from pricewatch.sources import pages as page_src
from pricewatch.streaming import jobs as streams


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _listings(spark, folder):
    return tables.read_listing_snapshots(spark, _path(folder, "listing_snapshots"))


def _watchlist(spark, folder):
    return tables.read_watchlist(spark, _path(folder, "watchlist"))


def _pages(spark, folder):
    return tables.read_search_pages(spark, _path(folder, "search_pages"))


def _stored(spark, folder):
    return tables.read_price_analysis(spark, _path(folder, "price_analysis"))


def _series(spark, folder):
    return tables.read_daily_series(spark, _path(folder, "daily_series"))


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A fresh warehouse folder for one run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-{name}-{uuid.uuid4().hex[:12]}"


def _open_history(spark: SparkSession, folder: str, warehouse: str) -> str:
    """Open the working copy of price_analysis in ``warehouse`` from the landed table."""
    path = daily.table_path(warehouse, daily.PA)
    storage.copy_table(_stored(spark, folder), path)
    return path


def _pa(spark: SparkSession, warehouse: str) -> DataFrame:
    return storage.read_history(spark, daily.table_path(warehouse, daily.PA), schemas.PRICE_ANALYSIS).select(
        *schemas.PRICE_ANALYSIS_COLUMNS)


# --------------------------------------------------------------------------------------------
# Cleaning and summaries over the archive


def clean_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """products_filtered rows for every watched search and archived day."""
    return cleaning.clean_listings(_listings(spark, folder), _watchlist(spark, folder))


def price_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily price history per watched search (count, mean, exact median, min)."""
    return price_history.price_history(_listings(spark, folder), _watchlist(spark, folder))


def cleaning_rule_effects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's summary with all cleaning rules and with each rule left out in turn."""
    return price_history.cleaning_rule_effects(_listings(spark, folder), _watchlist(spark, folder))


def cleaning_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each cleaning rule, per watched search and day."""
    return cleaning.cleaning_funnel(_listings(spark, folder), _watchlist(spark, folder))


def keyword_hit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """New-condition listings matched by each exclusion keyword of each search."""
    return cleaning.keyword_hit_counts(_listings(spark, folder), _watchlist(spark, folder))


def price_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listings removed by the price band, with their band."""
    return cleaning.price_outliers(_listings(spark, folder), _watchlist(spark, folder))


def listing_price_band_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The price band applied per watchlist entry and day, with the rows in and out."""
    return cleaning.price_band_report(_listings(spark, folder), _watchlist(spark, folder))


def repeated_listing_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids appearing in several rows of one search day of the archive."""
    return history.repeated_listing_rows(_listings(spark, folder))


def numeric_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the numeric columns per search day."""
    return summary.numeric_profile(clean_listings_job(spark, folder))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, type and non-null count of every column of the cleaned listings."""
    return contracts.column_profile(clean_listings_job(spark, folder))


def listing_contract_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings that break the products_filtered contract."""
    return contracts.listing_contract_violations(clean_listings_job(spark, folder))


def new_listings_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and never-seen-before listings per search day."""
    return history.new_listings_per_day(_listings(spark, folder))


def weekly_price_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price statistics per watched search."""
    return summary.weekly_price_summary(clean_listings_job(spark, folder))


def category_daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price statistics per product category."""
    return summary.category_daily_summary(clean_listings_job(spark, folder))


def region_price_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price statistics per search and seller region."""
    return summary.region_price_summary(clean_listings_job(spark, folder))


def seller_price_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Offers and lowest price per search day and seller."""
    return summary.seller_price_summary(clean_listings_job(spark, folder))


def cheapest_listing_per_search_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """The listing(s) at the lowest comparable price of each search day."""
    return summary.cheapest_listing_per_search_day(clean_listings_job(spark, folder))


def approx_price_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statistics with a sketch-based median."""
    return summary.approx_price_summary(clean_listings_job(spark, folder))


def approx_price_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based deciles and quartiles per search day."""
    return summary.approx_price_quantiles(clean_listings_job(spark, folder))


def approx_distinct_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and estimated distinct listings per search day of the archive."""
    return summary.approx_distinct_listings(_listings(spark, folder))


def listing_price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each listing was seen and its price range."""
    return history.listing_price_history(clean_listings_job(spark, folder))


def listing_price_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's price changes between consecutive priced days."""
    return history.listing_price_changes(clean_listings_job(spark, folder))


def price_change_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each search's median and min."""
    return summary.price_change_daily(price_summary_job(spark, folder))


def largest_daily_price_drops_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten searches per day whose median fell the most."""
    return summary.largest_daily_price_drops(price_change_daily_job(spark, folder))


def _listing_history(spark: SparkSession, folder: str) -> DataFrame:
    return daily.listing_history(_listings(spark, folder), _pages(spark, folder), _watchlist(spark, folder))


def category_price_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Chained daily price index per product category, over listings seen on both days."""
    return offers.category_price_index(_listing_history(spark, folder))


def record_low_offers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Offers priced below everything seen before in their search."""
    return offers.record_low_offers(_listing_history(spark, folder), _stored(spark, folder))


# --------------------------------------------------------------------------------------------
# Stored summary history


def history_gap_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days missing inside each search's history (stored or recomputed)."""
    return history.history_gap_report(_stored(spark, folder), price_summary_job(spark, folder))


def already_stored_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed summary keys that are already stored."""
    return history.already_stored_summaries(price_summary_job(spark, folder), _stored(spark, folder))


def summary_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus recomputed statistics per shared search day."""
    return history.summary_reconciliation(_stored(spark, folder), price_summary_job(spark, folder))


def guarded_summary_append_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append the recomputed summaries unless one of their days is stored; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "guarded-append")
    path = _open_history(spark, folder, warehouse)
    storage.guarded_append(spark, price_summary_job(spark, folder), path, schemas.PRICE_ANALYSIS)
    return _pa(spark, warehouse)


def composite_key_append_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append the recomputed summaries whose (day, search) is not stored; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "composite-append")
    path = _open_history(spark, folder, warehouse)
    _, left_out = storage.composite_key_append(spark, price_summary_job(spark, folder), path, schemas.PRICE_ANALYSIS)
    left_out.write.mode("overwrite").parquet(daily.table_path(warehouse, "quarantine/already_stored"))
    return _pa(spark, warehouse)


def price_analysis_upsert_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Merge the recomputed summaries into the history, replacing recomputed keys."""
    warehouse = warehouse or new_warehouse(spark, "upsert")
    path = _open_history(spark, folder, warehouse)
    storage.upsert(spark, price_summary_job(spark, folder), path, schemas.PRICE_ANALYSIS)
    return _pa(spark, warehouse)


def dedupe_price_analysis_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Remove rows stored twice from the summary history, rewriting it in place."""
    warehouse = warehouse or new_warehouse(spark, "dedupe")
    path = _open_history(spark, folder, warehouse)
    storage.dedupe(spark, path, schemas.PRICE_ANALYSIS)
    return _pa(spark, warehouse)


def archive_backfill_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every archived day not stored yet; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "archive-backfill")
    _open_history(spark, folder, warehouse)
    daily.archive_backfill(spark, _listings(spark, folder), _watchlist(spark, folder), warehouse)
    return _pa(spark, warehouse)


def daily_catchup_backfill_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """One guarded summary append per archived day, oldest first; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "catchup")
    _open_history(spark, folder, warehouse)
    daily.daily_catchup_backfill(spark, _listings(spark, folder), _watchlist(spark, folder), warehouse)
    return _pa(spark, warehouse)


def full_history_rebuild_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild price_analysis from archived snapshots and landed pages."""
    warehouse = warehouse or new_warehouse(spark, "rebuild")
    daily.full_history_rebuild(spark, _listings(spark, folder), _pages(spark, folder),
                               _watchlist(spark, folder), warehouse)
    return _pa(spark, warehouse)


def summary_contract_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt summaries that break the price_analysis contract, found before any is stored."""
    return contracts.summary_contract_violations(daily.rebuilt_summary(_listings(spark, folder), _pages(spark, folder), _watchlist(spark, folder)))


def clustered_history_write_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write cleaned listings as products_filtered laid out by search; read it back."""
    warehouse = warehouse or new_warehouse(spark, "clustered")
    path = daily.table_path(warehouse, daily.PF)
    storage.write_partitioned(clean_listings_job(spark, folder), path)
    return storage.read_history(spark, path, schemas.PRODUCTS_FILTERED).select(*schemas.PRODUCTS_FILTERED_COLUMNS)


# --------------------------------------------------------------------------------------------
# Landed pages


def flatten_search_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flat listing rows from the latest usable landing of every used page."""
    return flatten.flatten_search_pages(_pages(spark, folder))


def page_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The page offsets each landed search day needs."""
    return flatten.page_plan(_pages(spark, folder))


def missing_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Planned pages without a usable landing, including failed first pages."""
    return flatten.missing_pages(_pages(spark, folder))


def results_per_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Results fetched per search day next to what its first page announced."""
    return flatten.results_per_search(_pages(spark, folder))


def bad_page_bodies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status-200 landings whose body cannot be used."""
    return page_src.bad_page_bodies(_pages(spark, folder))


def late_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landings that arrived after their search day."""
    return page_src.late_pages(_pages(spark, folder))


def union_listing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archived snapshots and flattened pages as one listing history."""
    return flatten.union_listing_history(_listings(spark, folder), _pages(spark, folder))


def discount_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised discounts next to the listing's own earlier prices."""
    return offers.discount_check(flatten.union_listing_history(_listings(spark, folder), _pages(spark, folder)))


def search_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first-page request of every watched search."""
    return fetch.search_requests(_watchlist(spark, folder))


def watchlist_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated searches, missing labels and over-long values in the watchlist."""
    return contracts.watchlist_validation(_watchlist(spark, folder))


def load_products_filtered_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Daily extract-and-clean task over all landed pages; the rows appended."""
    warehouse = warehouse or new_warehouse(spark, "load-pf")
    return daily.load_products_filtered(spark, _pages(spark, folder), _watchlist(spark, folder), warehouse)


def snapshot_archive_write_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the four snapshot stages of every landed search day; the metadata stage read back."""
    warehouse = warehouse or new_warehouse(spark, "snapshots")
    pages = _pages(spark, folder)
    latest = page_src.latest_of(page_src.read_landings(pages, parsed=True, body=True))
    daily.write_snapshot_stages(latest, _watchlist(spark, folder), warehouse, storage.days_in(pages))
    return storage.read_history(spark, daily.table_path(warehouse, "stages/metadata"), schemas.SEARCH_METADATA)


def daily_price_history_run_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The whole daily run from landed pages to both history tables; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "daily-run")
    _open_history(spark, folder, warehouse)
    daily.daily_price_history_run(spark, _pages(spark, folder), _watchlist(spark, folder), warehouse)
    return _pa(spark, warehouse)


def daily_load_report_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The daily run and a retry of it, with what each load of the two did."""
    warehouse = warehouse or new_warehouse(spark, "load-report")
    _open_history(spark, folder, warehouse)
    return daily.daily_load_report(spark, _pages(spark, folder), _watchlist(spark, folder), warehouse)


# --------------------------------------------------------------------------------------------
# Daily bars


def daily_bars_from_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed version of every bar found in the landed payloads."""
    return bars_ops.bar_versions(_series(spark, folder))


def daily_bars_load_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Newest version of each bar, numbered per symbol, checked and written by date."""
    warehouse = warehouse or new_warehouse(spark, "bars")
    series = _series(spark, folder)
    bars_ops.series_fetch_failures(series).write.mode("overwrite").parquet(
        daily.table_path(warehouse, "quarantine/payloads"))
    bars = storage.materialize(bars_ops.daily_bars(series))
    if not contracts.bar_key_unique(bars):
        raise ValueError("more than one bar per symbol and date")
    path = daily.table_path(warehouse, "daily_bars")
    (bars.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "bar_date", "symbol")
     .sortWithinPartitions("bar_date", "symbol").write.mode("overwrite").parquet(path))
    return spark.read.schema(schemas.DAILY_BARS).parquet(path)


def adjusted_daily_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns from adjusted closes, never mixing two fetches."""
    return bars_ops.adjusted_daily_returns(bars_ops.bar_versions(_series(spark, folder)))


def bar_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol dates that arrive in several fetches, and with how many value tuples."""
    return bars_ops.bar_key_violations(bars_ops.bar_versions(_series(spark, folder)))


def bar_contract_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded bars that break the bar table's declared types."""
    return contracts.bar_contract_violations(bars_ops.daily_bars(_series(spark, folder)))


def series_fetch_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches whose payload holds no usable series."""
    return bars_ops.series_fetch_failures(_series(spark, folder))


# --------------------------------------------------------------------------------------------
# Streams over the landing tables


def stream_page_status_counts_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Running count of landed pages per search day and status, from a stream."""
    warehouse = warehouse or new_warehouse(spark, "status-stream")
    landings = streams.stream_table(spark, folder, schemas.SEARCH_PAGES, "search_pages.parquet")
    return streams.stream_page_status_counts(spark, landings, warehouse)


def stream_flatten_pages_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The flat listing table kept up to date from a stream of landings."""
    warehouse = warehouse or new_warehouse(spark, "flatten-stream")
    landings = streams.stream_table(spark, folder, schemas.SEARCH_PAGES, "search_pages.parquet")
    return streams.stream_flatten_pages(spark, landings, warehouse)


def incremental_price_history_stream_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The daily price history run incrementally over a stream of landings; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "history-stream")
    _open_history(spark, folder, warehouse)
    landings = streams.stream_table(spark, folder, schemas.SEARCH_PAGES, "search_pages.parquet")
    streams.incremental_price_history(spark, landings, _watchlist(spark, folder), warehouse)
    return _pa(spark, warehouse)


def stream_price_history_ordering_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The incremental history started from nothing; the listings it stored, whatever the landings' order."""
    warehouse = warehouse or new_warehouse(spark, "listing-stream")
    landings = streams.stream_table(spark, folder, schemas.SEARCH_PAGES, "search_pages.parquet")
    streams.incremental_price_history(spark, landings, _watchlist(spark, folder), warehouse)
    return storage.read_history(spark, daily.table_path(warehouse, daily.PF), schemas.PRODUCTS_FILTERED).select(
        *schemas.PRODUCTS_FILTERED_COLUMNS)


def stream_daily_bars_upsert_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Bars upserted from a stream of payloads, newest fetch winning."""
    warehouse = warehouse or new_warehouse(spark, "bars-stream")
    payloads = streams.stream_table(spark, folder, schemas.DAILY_SERIES, "daily_series.parquet")
    return streams.stream_daily_bars_upsert(spark, payloads, warehouse)


# --------------------------------------------------------------------------------------------
# Fetching, replayed from the landed pages


def land_search_pages_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Fetch the pages of every watched search again, as they were answered, and land the answers."""
    target = daily.table_path(warehouse or new_warehouse(spark, "landing"), "search_pages")
    pages = _pages(spark, folder)
    return fetch.land_search_pages(spark, _watchlist(spark, folder), pages, fetch.recorded_answers(pages), target)


def recorded_page_fetch_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """How often each page of every watched search had to be requested, and what came of it."""
    target = daily.table_path(warehouse or new_warehouse(spark, "fetch"), "search_pages")
    pages = _pages(spark, folder)
    fetched = fetch.fetch_search_pages(_watchlist(spark, folder), pages, fetch.recorded_answers(pages), target)
    return fetched.select("search_date", "search_terms", "offset", "requests", "status", "results")


def daily_run_from_fetch_job(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every day's whole job, from fetching its pages to both history tables; price_analysis after."""
    warehouse = warehouse or new_warehouse(spark, "fetch-run")
    _open_history(spark, folder, warehouse)
    pages = _pages(spark, folder)
    daily.daily_run_from_fetch(spark, _watchlist(spark, folder), pages, fetch.recorded_answers(pages), warehouse)
    return _pa(spark, warehouse)


JOBS = {name[: -len("_job")]: fn for name, fn in globals().items() if name.endswith("_job") and callable(fn)}

__all__ = ["JOBS", "new_warehouse"] + [n for n in globals() if n.endswith("_job")]
