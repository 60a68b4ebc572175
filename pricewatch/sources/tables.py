"""Declared-schema readers for the landed tables.

Each reader takes the path of one table (a Parquet file or folder) and applies its schema, so
Spark prunes columns and pushes filters into the scan instead of inferring anything.
Prices and rates arrive as doubles; a NaN is turned into null here so that every later
statistic skips it, as a missing price should be skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.text import accept_repeated_keys, whole_json


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The products to track: one entry per watched search, with its exclusion keywords."""
    return spark.read.schema(schemas.WATCHLIST).parquet(path)


def read_watchlist_json(spark: SparkSession, path: str) -> DataFrame:
    """The hand-edited watchlist, a UTF-8 file with one JSON array of entries, as the watchlist table.

    Entries have ``searchTerms``, ``keywords``, ``category`` and ``name``; one that is missing is null, and
    other members are ignored. A file that is not a JSON array is refused with a ValueError.
    """
    entries = accept_repeated_keys(spark.read.text(path, wholetext=True)).select(whole_json("value").alias("_v"))
    is_list = F.coalesce(F.expr("schema_of_variant(_v)").startswith("ARRAY"), F.lit(False))
    if entries.isEmpty() or not entries.where(~is_list).isEmpty():
        raise ValueError(f"{path} does not hold a JSON array")
    entry = entries.select(F.explode(F.expr("variant_get(_v, '$', 'array<variant>')")).alias("_e"))
    member = lambda name, kind="string": F.expr(f"try_variant_get(_e, '$.{name}', '{kind}')")
    return entry.select(member("searchTerms").alias("search_terms"), member("keywords", "array<string>").alias("keywords"),
                        member("category").alias("product_category"), member("name").alias("product_name"))


def read_listing_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Archived flat listings, one row per search result per search day."""
    df = spark.read.schema(schemas.LISTING_SNAPSHOTS).parquet(path)
    return df.select(*[
        _nan_to_null(c) if c in ("price", "original_price", "installments_rate") else F.col(c)
        for c in schemas.SNAPSHOT_COLUMNS
    ])


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed raw search responses: one row per fetched page, body kept as JSON text."""
    return spark.read.schema(schemas.SEARCH_PAGES).parquet(path)


def read_price_analysis(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily summary table."""
    return spark.read.schema(schemas.PRICE_ANALYSIS).parquet(path)


def read_daily_series(spark: SparkSession, path: str) -> DataFrame:
    """Landed market-data payloads: one row per fetch of a symbol's daily series."""
    return spark.read.schema(schemas.DAILY_SERIES).parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table written by this library; a table that does not exist yet is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # missing path is reported as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
