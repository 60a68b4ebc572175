"""Price summaries over cleaned listings (products_filtered rows).

All statistics are computed per group in one distributed pass plus the exact-percentile
plan of :mod:`pricewatch.functions.stats`; no group is ever gathered in one task. Counts are
of non-null prices, and mean/median/min are null for a group whose prices are all null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.stats import (
    count_values,
    exact_mean,
    join_groups,
    mean_of_counts,
    number_of_values,
    percentiles_of_counts,
    price_statistics,
    std_of_counts,
)

# Relative rank accuracy of the approximate quantile sketches: 1 / APPROX_ACCURACY of a group.
APPROX_ACCURACY = 10_000


def price_summary(cleaned: DataFrame) -> DataFrame:
    """The price history: count, mean, exact median and min per (search_date, search_terms)."""
    return price_statistics(cleaned, ["search_date", "search_terms"])


def weekly_price_summary(cleaned: DataFrame) -> DataFrame:
    """Weekly statistics per search; weeks start on Monday."""
    weekly = cleaned.withColumn("week_start", F.date_trunc("week", F.col("search_date")).cast("date"))
    stats = price_statistics(weekly, ["week_start", "search_terms"],
                             extra=[F.countDistinct("search_date").alias("days")])
    return stats.select("week_start", "search_terms", "days", "count", "mean", "median", "min")


def category_daily_summary(cleaned: DataFrame) -> DataFrame:
    """Daily statistics per product category across its searches (null category is a group)."""
    stats = price_statistics(cleaned, ["search_date", "product_category"],
                             extra=[F.countDistinct("search_terms").alias("searches")])
    return stats.select("search_date", "product_category", "searches", "count", "mean", "median", "min")


def region_price_summary(cleaned: DataFrame) -> DataFrame:
    """Per search, day and seller region: count, exact median, min and distinct sellers."""
    stats = price_statistics(cleaned, ["search_date", "search_terms", "address_state_id"],
                             extra=[F.countDistinct("seller_id").alias("sellers")])
    return stats.select("search_date", "search_terms", "address_state_id", "count", "median", "min", "sellers")


def seller_price_summary(cleaned: DataFrame) -> DataFrame:
    """Per search, day and seller: distinct offers, rows, lowest price, and whether it is the day's lowest."""
    keys = ["search_date", "search_terms"]
    per_seller = cleaned.groupBy(*keys, "seller_id").agg(
        F.countDistinct("id").alias("offers"),
        F.count(F.lit(1)).alias("rows"),
        F.min("price").alias("min_price"),
    )
    # the day's lowest price is the lowest of the sellers' lowest prices
    lowest = per_seller.groupBy(*keys).agg(F.min("min_price").alias("_lowest"))
    joined = per_seller.join(lowest, keys, "left")
    return joined.select(*keys, "seller_id", "offers", "rows", "min_price",
                         F.coalesce(F.col("min_price") == F.col("_lowest"), F.lit(False)).alias("is_cheapest"))


def cheapest_listing_per_search_day(cleaned: DataFrame) -> DataFrame:
    """The listing(s) at the lowest non-null price of each search day, one row per distinct id.

    The day's minimum is aggregated and joined back (never a window over the whole day), then
    the rows at that price are grouped by id; the smallest seller_id (as text) and its nickname
    name the seller when an id's rows disagree.
    """
    keys = ["search_date", "search_terms"]
    lowest = cleaned.groupBy(*keys).agg(F.min("price").alias("_lowest")).where(F.col("_lowest").isNotNull())
    at_lowest = cleaned.join(lowest, keys).where(F.col("price") == F.col("_lowest"))
    picked = at_lowest.groupBy(*keys, "id").agg(
        F.min("price").alias("price"),
        F.min(F.struct("seller_id", "seller_nickname")).alias("_seller"),
    )
    return picked.select(*keys, "id", "price", F.col("_seller.seller_id").alias("seller_id"),
                         F.col("_seller.seller_nickname").alias("seller_nickname"))


def approx_price_summary(cleaned: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """count, mean and min as in the exact summary, with a sketch-based median (one pass)."""
    return cleaned.groupBy("search_date", "search_terms").agg(
        F.count("price").alias("count"),
        exact_mean("price").alias("mean"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
        F.min("price").alias("min"),
    )


def approx_price_quantiles(cleaned: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Deciles and quartiles per search day from a mergeable quantile sketch."""
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    q = (cleaned.where(F.col("price").isNotNull())
         .groupBy("search_date", "search_terms")
         .agg(F.count("price").alias("count"), F.percentile_approx("price", probs, accuracy).alias("_q")))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return q.select("search_date", "search_terms", "count",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_listings(listings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and HyperLogLog estimate of distinct listing ids per search day, before cleaning."""
    return listings.groupBy("search_date", "search_terms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", relative_sd).alias("approx_listings"),
    )


def numeric_profile(cleaned: DataFrame) -> DataFrame:
    """Per search day and numeric column: count, mean, sample std, min, exact quartiles, max."""
    columns = ["price", "original_price", "installments_quantity", "installments_rate"]
    keys = ["search_date", "search_terms", "column_name"]
    long = cleaned.select(
        "search_date", "search_terms",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                            for c in columns])).alias("_m"),
    ).select("search_date", "search_terms", "_m.column_name", "_m.value")
    values = count_values(long, keys, "value")
    quartiles = percentiles_of_counts(values, keys, "value", "rows", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    joined = join_groups(values, quartiles, keys).groupBy(*keys, "p25", "p50", "p75").agg(
        number_of_values("value").alias("count"),
        mean_of_counts("value").alias("mean"),
        std_of_counts("value", "p50").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    return joined.select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def price_change_daily(summary: DataFrame) -> DataFrame:
    """Day-over-day change of each search's median and min along its summary history.

    The window runs per search over its summary days, so its size is bounded by the calendar,
    not by the number of listings.
    """
    w = Window.partitionBy("search_terms").orderBy("search_date")
    prev = (summary.select("search_terms", "search_date", "median", "min")
            .withColumn("prev_date", F.lag("search_date").over(w))
            .withColumn("prev_median", F.lag("median").over(w))
            .withColumn("prev_min", F.lag("min").over(w))
            .where(F.col("prev_date").isNotNull()))

    def pct(now, before):
        return F.when(F.col(before) != 0, F.lit(100.0) * (F.col(now) - F.col(before)) / F.col(before))

    return prev.select("search_terms", "search_date", "prev_date", "median", "prev_median",
                       pct("median", "prev_median").alias("median_change_pct"),
                       "min", "prev_min", pct("min", "prev_min").alias("min_change_pct"))


def largest_daily_price_drops(changes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` searches per day whose median fell the most since their previous day.

    A rank filter over a per-day window: Spark keeps only the first ``top`` rows per day in each
    task before the shuffle, so a day's window never holds more than ``top`` rows per task.
    """
    falls = changes.where(F.col("median_change_pct").isNotNull() & (F.col("median_change_pct") < 0))
    w = Window.partitionBy("search_date").orderBy(F.col("median_change_pct").asc(), F.col("search_terms").asc())
    ranked = falls.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("search_date", F.col("rank").cast("int").alias("rank"), "search_terms", "prev_date",
                         "median", "prev_median", "median_change_pct")
