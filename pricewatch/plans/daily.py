"""The daily price-history run and its restarts and backfills.

A run goes from landed pages to the two history tables of a warehouse folder:

    search_pages -> quarantine unusable landings -> flatten (latest usable landing per page)
      -> clean per watchlist entry -> snapshot stages -> products_filtered (guarded by day)
      -> summary of the stored rows of the batch's days -> price_analysis (guarded by day)

Each table is guarded separately, and the summary is computed from what products_filtered
actually holds for the batch's days. So a run that stopped between the two loads is completed
by simply running again, even on a later day: the listings are not appended twice and the
summary keeps the original search dates.

Warehouse layout (read the tables with ``storage.read_history``, which leaves out unfinished loads)::

    <warehouse>/products_filtered   cleaned listings
    <warehouse>/price_analysis      daily summaries
    <warehouse>/stages/{raw,flat,metadata,cleaned}   snapshot stages per search day
    <warehouse>/quarantine/pages    unusable landings
    <warehouse>/quarantine/products_filtered  contract violations found before loading
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.stats import statistics_of_counts
from pricewatch.operators.cleaning import FREE_SHIPPING_THRESHOLD, clean_listings
from pricewatch.operators.contracts import listing_contract_violations, summary_contract_violations
from pricewatch.operators.flatten import flatten_parsed, flatten_search_pages
from pricewatch.operators.price_history import SUMMARY_KEYS, comparable_prices, price_history
from pricewatch.operators.storage import (
    LoadReport,
    days_in,
    guarded_append,
    materialize,
    on_days,
    read_history,
    write_partitioned,
    write_stage,
)
from pricewatch.operators.summary import price_summary
from pricewatch.sources.fetch import Answers, fetch_search_pages, last_answers
from pricewatch.sources.pages import first_pages, latest_of, read_landings, result_texts, unusable_of

PF = "products_filtered"
PA = "price_analysis"


@dataclass
class RunReport:
    """Outcome of one run: a load report per table, plus what was set aside."""

    loads: dict[str, LoadReport] = field(default_factory=dict)
    quarantined_pages: int = 0
    contract_violations: int = 0
    summary_violations: int = 0

    def store(self, spark: SparkSession, warehouse: str) -> None:
        """Add one row per load to the warehouse's ``load_reports`` table."""
        rows = [(name, "loaded" if load.loaded else "skipped", load.rows, load.skipped_keys) for name, load in self.loads.items()]
        reports = spark.createDataFrame(rows, "table_name string, outcome string, rows_loaded long, keys_skipped long")
        reports.withColumn("reported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(table_path(warehouse, "load_reports"))


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def write_snapshot_stages(latest: DataFrame, watchlist: DataFrame, warehouse: str, days: list,
                          threshold: float = FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Clean the ``latest`` pages (with their bodies, also parsed) of the landed ``days`` and archive the four stages, in place of what the days had before.

    raw: every result of the used pages as its JSON text (unknown fields kept);
    flat: the flat listing rows; metadata: site, query and paging of the first page;
    cleaned: the products_filtered rows, which are returned.

    Each stage is computed once: the listings are cleaned as the flat stage has them.
    """
    raw = latest.select("search_date", "search_terms", "offset", F.posexplode(result_texts()).alias("position", "result"))
    write_stage(raw, table_path(warehouse, "stages/raw"), days)
    flat = write_stage(flatten_parsed(latest), table_path(warehouse, "stages/flat"), days)
    write_stage(first_pages(latest), table_path(warehouse, "stages/metadata"), days)
    return write_stage(clean_listings(flat, watchlist, threshold), table_path(warehouse, "stages/cleaned"), days)


def load_products_filtered(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, warehouse: str,
                           threshold: float = FREE_SHIPPING_THRESHOLD,
                           report: RunReport | None = None) -> DataFrame:
    """Extract-and-clean task: landed pages to products_filtered, at most once per search date.

    Returns the cleaned rows of the landed days, whether or not they were stored before.
    """
    report = report if report is not None else RunReport()
    cleaned = prepare_listings(pages, watchlist, warehouse, threshold, report)
    report.loads[PF] = guarded_append(spark, cleaned, table_path(warehouse, PF), schemas.PRODUCTS_FILTERED, stored=True)
    return cleaned


def prepare_listings(pages: DataFrame, watchlist: DataFrame, warehouse: str, threshold: float, report: RunReport,
                     unannounced: int | None = None) -> DataFrame:
    """Clean the landed days, archive their stages, and set aside unusable landings and broken rows.

    A first page that doesn't announce its number of primary results counts as announcing ``unannounced``;
    by default all its results are used.

    What is set aside is stored per search day, so a rerun replaces it instead of adding it again.
    """
    days = days_in(pages)
    landings = read_landings(pages, parsed=True, body=True)
    quarantine = materialize(unusable_of(landings))
    report.quarantined_pages = quarantine.count()
    write_stage(quarantine, table_path(warehouse, "quarantine/pages"), days)

    latest = latest_of(landings)
    latest = latest if unannounced is None else latest.fillna(unannounced, ["primary_results"])
    cleaned = write_snapshot_stages(latest, watchlist, warehouse, days, threshold)

    violations = materialize(listing_contract_violations(cleaned))
    report.contract_violations = violations.count()
    write_stage(violations, table_path(warehouse, "quarantine/products_filtered"), days)
    return cleaned


def check_summary(summary: DataFrame, warehouse: str, report: RunReport, days: list) -> None:
    """Store the violations of the price_analysis contract on ``days`` before their summary is loaded."""
    violations = materialize(summary_contract_violations(summary))
    report.summary_violations = violations.count()
    write_stage(violations, table_path(warehouse, "quarantine/price_analysis"), days)


def summarize_stored_days(spark: SparkSession, warehouse: str, days: list) -> DataFrame:
    """Daily summaries of the products_filtered rows stored for ``days``; other days are not read."""
    stored = read_history(spark, table_path(warehouse, PF), schemas.PRODUCTS_FILTERED)
    return price_summary(on_days(stored, days))


def daily_price_history_run(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, warehouse: str,
                            threshold: float = FREE_SHIPPING_THRESHOLD) -> RunReport:
    """One run of the whole daily job, from landed pages to both history tables."""
    report = RunReport()
    cleaned = load_products_filtered(spark, pages, watchlist, warehouse, threshold, report)
    load_price_analysis(spark, warehouse, days_in(cleaned), report)
    report.store(spark, warehouse)
    return report


def daily_run_from_fetch(spark: SparkSession, watchlist: DataFrame, days: DataFrame, answers: Answers, warehouse: str,
                         threshold: float = FREE_SHIPPING_THRESHOLD) -> RunReport:
    """The whole job of every day in ``days``, from fetching its pages to both history tables.

    Only the last answer to each page counts. A table that has a day already keeps it as it is, so running
    again changes nothing. Searches whose first page never got a usable answer are listed in
    ``quarantine/searches``; the others go on without them.
    """
    report, target = RunReport(), table_path(warehouse, f"fetched/{uuid.uuid4().hex}")
    fetched = materialize(fetch_search_pages(watchlist, days, answers, target))
    write_stage(fetched.where("offset = 0 and results is null"), table_path(warehouse, "quarantine/searches"), days_in(days))
    pages = last_answers(fetched, spark.read.schema(schemas.SEARCH_PAGES).parquet(target))
    cleaned = prepare_listings(pages, watchlist, warehouse, threshold, report, unannounced=0)
    report.loads[PF] = guarded_append(spark, cleaned, table_path(warehouse, PF), schemas.PRODUCTS_FILTERED, mode="new_keys", stored=True)
    summary = materialize(price_summary(cleaned))
    check_summary(summary, warehouse, report, days_in(days))
    report.loads[PA] = guarded_append(spark, summary, table_path(warehouse, PA), schemas.PRICE_ANALYSIS, mode="new_keys")
    report.store(spark, warehouse)
    return report


def daily_load_report(spark: SparkSession, pages: DataFrame, watchlist: DataFrame, warehouse: str,
                      threshold: float = FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Run the daily job and then once more, as a retry would, and report every load of both runs.

    The report has one row per run and table and is stored as ``retry_report`` in the warehouse.
    """
    rows = []
    for run in (1, 2):
        loads = daily_price_history_run(spark, pages, watchlist, warehouse, threshold).loads
        for name, schema in ((PF, schemas.PRODUCTS_FILTERED), (PA, schemas.PRICE_ANALYSIS)):
            load, after = loads[name], read_history(spark, table_path(warehouse, name), schema).count()
            rows.append((run, name, "loaded" if load.loaded else "skipped", load.offered, load.rows, load.skipped_keys, after))
    path, columns = table_path(warehouse, "retry_report"), ("run int, table_name string, outcome string, rows_offered long, "
                                                            "rows_loaded long, days_stored long, rows_after long")
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(columns).parquet(path)


def load_price_analysis(spark: SparkSession, warehouse: str, days: list, report: RunReport) -> None:
    """Summary task: summarise the stored listings of ``days`` and append them, guarded by day."""
    summary = materialize(summarize_stored_days(spark, warehouse, days))
    check_summary(summary, warehouse, report, days)
    report.loads[PA] = guarded_append(spark, summary, table_path(warehouse, PA), schemas.PRICE_ANALYSIS)


def archive_backfill(spark: SparkSession, listings: DataFrame, watchlist: DataFrame, warehouse: str,
                     threshold: float = FREE_SHIPPING_THRESHOLD) -> RunReport:
    """Load the listings and summaries of every archived day that price_analysis does not have.

    The new days are chosen once, for both tables. Listings come first and by new days only, so a
    run that stopped between the two loads is completed by the next one.
    """
    report = RunReport()
    archived = days_in(listings)
    stored = set(days_in(on_days(read_history(spark, table_path(warehouse, PA), schemas.PRICE_ANALYSIS), archived)))
    days = [day for day in archived if day not in stored]
    new = on_days(listings, days)
    cleaned = materialize(clean_listings(new, watchlist, threshold))
    report.contract_violations = listing_contract_violations(cleaned).count()
    report.loads[PF] = guarded_append(spark, cleaned, table_path(warehouse, PF), schemas.PRODUCTS_FILTERED,
                                      mode="new_keys")
    summary = materialize(price_summary(cleaned))
    check_summary(summary, warehouse, report, days)
    report.loads[PA] = guarded_append(spark, summary, table_path(warehouse, PA), schemas.PRICE_ANALYSIS, mode="new_keys")
    report.store(spark, warehouse)
    return report


def daily_catchup_backfill(spark: SparkSession, listings: DataFrame, watchlist: DataFrame, warehouse: str,
                           threshold: float = FREE_SHIPPING_THRESHOLD) -> list[tuple[str, bool]]:
    """Catch up a daily schedule: one guarded summary append per archived day, oldest first.

    The summaries are computed once for the whole archive; the loop then only decides and
    writes, one day at a time, so a stop and restart resumes at the first day not yet stored.
    The day list (one entry per calendar day) is the only thing brought to the driver.
    """
    summary = materialize(price_history(listings, watchlist, threshold))
    path = table_path(warehouse, PA)
    days = sorted(r[0] for r in summary.select("search_date").distinct().collect())
    stored = {r[0] for r in read_history(spark, path, schemas.PRICE_ANALYSIS).select("search_date").distinct().collect()}
    outcome = []
    for day in days:
        if day in stored:
            outcome.append((day.isoformat(), False))
            continue
        write_partitioned(summary.where(F.col("search_date") == F.lit(day)), path)
        stored.add(day)
        outcome.append((day.isoformat(), True))
    return outcome


def listing_history(listings: DataFrame, pages: DataFrame, watchlist: DataFrame,
                    threshold: float = FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Cleaned listings of both sources, archived and landed."""
    landed = clean_listings(flatten_search_pages(pages), watchlist, threshold)
    return clean_listings(listings, watchlist, threshold).unionByName(landed)


def rebuilt_summary(listings: DataFrame, pages: DataFrame, watchlist: DataFrame,
                    threshold: float = FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Daily summaries of both listing sources, archived and landed."""
    landed = flatten_search_pages(pages)
    prices = comparable_prices(listings, watchlist, threshold).unionByName(comparable_prices(landed, watchlist, threshold))
    return statistics_of_counts(prices, SUMMARY_KEYS)


def full_history_rebuild(spark: SparkSession, listings: DataFrame, pages: DataFrame, watchlist: DataFrame,
                         warehouse: str, threshold: float = FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Rebuild price_analysis from both listing sources, replacing what is stored."""
    rebuilt = materialize(rebuilt_summary(listings, pages, watchlist, threshold))
    path = table_path(warehouse, PA)
    write_partitioned(rebuilt, path, days_in(read_history(spark, path, schemas.PRICE_ANALYSIS)))
    return rebuilt
