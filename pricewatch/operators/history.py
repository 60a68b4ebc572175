"""History analytics over listings and stored summaries.

Windows here are per listing or per search, ordered by day, so their size is bounded by the
number of days in the calendar, never by how many listings a popular search has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.schemas import SNAPSHOT_COLUMNS


def new_listings_per_day(listings: DataFrame) -> DataFrame:
    """Distinct listings per search day and how many were never seen on an earlier day."""
    days = (listings.groupBy("search_terms", "id")
            .agg(F.array_sort(F.collect_set("search_date")).alias("_days")))
    seen = days.select("search_terms", F.posexplode("_days").alias("_pos", "search_date"))
    return (seen.groupBy("search_date", "search_terms")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.sum((F.col("_pos") == 0).cast("long")).alias("new_listings")))


def repeated_listing_rows(listings: DataFrame) -> DataFrame:
    """Listing ids that occur in more than one row of the same search day.

    Rows are compared by a digest of all their columns as JSON text, which tells a null from an empty
    value and one column from the next, so that no row is shuffled whole. Copies are counted first.
    """
    alike = {"attributes": F.array_sort(F.map_entries("attributes"))}
    alike |= {c: F.col(c) + F.lit(0.0) for c in ("price", "original_price", "installments_rate")}  # -0.0 is 0.0
    comparable = [alike.get(c, F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS]
    digest = F.unhex(F.md5(F.to_json(F.struct(*comparable), {"ignoreNullFields": "false"})))
    keys = ["search_date", "search_terms", "id"]
    copies = listings.groupBy(*keys, "price", digest.alias("_digest")).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.groupBy(*keys)
            .agg(F.sum("_copies").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.countDistinct("price").alias("distinct_prices"))
            .where(F.col("rows") > 1))


def listing_price_history(cleaned: DataFrame) -> DataFrame:
    """Per listing of a search: first and last day seen, days seen, price range, last price."""
    daily = cleaned.groupBy("search_terms", "id", "search_date").agg(
        F.min("price").alias("_low"), F.max("price").alias("_high"))
    return daily.groupBy("search_terms", "id").agg(
        F.min("search_date").alias("first_seen"),
        F.max("search_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.min("_low").alias("min_price"),
        F.max("_high").alias("max_price"),
        F.max_by("_low", "search_date").alias("last_price"),
    )


def listing_price_changes(cleaned: DataFrame) -> DataFrame:
    """Each listing's day price (lowest of the day) where it differs from its previous priced day."""
    daily = (cleaned.where(F.col("price").isNotNull())
             .groupBy("search_terms", "id", "search_date").agg(F.min("price").alias("price")))
    w = Window.partitionBy("search_terms", "id").orderBy("search_date")
    prev = (daily.withColumn("prev_date", F.lag("search_date").over(w))
            .withColumn("prev_price", F.lag("price").over(w)))
    return (prev.where(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("search_terms", "id", "search_date", "prev_date", "prev_price", "price",
                    (F.col("price") - F.col("prev_price")).alias("change")))


def history_gap_report(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Days missing strictly inside each search's history (stored or recomputed summaries)."""
    days = (stored.select("search_terms", "search_date")
            .unionByName(recomputed.select("search_terms", "search_date")).distinct())
    span = days.groupBy("search_terms").agg(F.min("search_date").alias("_first"), F.max("search_date").alias("_last"))
    calendar = span.select("search_terms", F.explode(F.sequence("_first", "_last")).alias("missing_date"))
    present = days.withColumnRenamed("search_date", "missing_date")
    return calendar.join(present, ["search_terms", "missing_date"], "left_anti")


def summary_keys_stored(stored: DataFrame) -> DataFrame:
    """Stored rows per (search_date, search_terms) and the smallest value of each statistic."""
    return stored.groupBy("search_date", "search_terms").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("count").alias("stored_count"),
        F.min("mean").alias("stored_mean"),
        F.min("median").alias("stored_median"),
        F.min("min").alias("stored_min"),
    )


def already_stored_summaries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming summary keys that are already stored, with how many stored rows they have."""
    keys = ["search_date", "search_terms"]
    return (incoming.select(*keys).distinct()
            .join(summary_keys_stored(stored).select(*keys, "stored_rows"), keys))


def summary_reconciliation(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored versus recomputed statistics where both cover the same search day."""
    keys = ["search_date", "search_terms"]
    new = recomputed.select(*keys, F.col("count").alias("new_count"), F.col("mean").alias("new_mean"),
                            F.col("median").alias("new_median"), F.col("min").alias("new_min"))
    joined = summary_keys_stored(stored).join(new, keys)
    return joined.select(*keys, "stored_rows", "stored_count", "new_count", "stored_mean", "new_mean",
                         "stored_median", "new_median", "stored_min", "new_min",
                         (F.col("new_median") - F.col("stored_median")).alias("median_diff"))
