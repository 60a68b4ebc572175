"""Price signals over the whole listing history: a chained category index, record lows and honest discounts.

All compare a day with the days before it. Offers are first reduced to their lowest price per day;
the windows then run along one listing's or one search's days, whose number is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize


def category_price_index(cleaned: DataFrame) -> DataFrame:
    """Chained daily price index per product category over listings seen on both days.

    A day is compared with the category's previous day: ``relative`` is the geometric mean of the
    price ratios of the ``matched`` listings, each counting once. ``price_index`` starts at 100 and is
    carried on unchanged where no listing matches. Offers without an id or a price above 0 are left
    out; a null category is a category of its own.
    """
    listing = ["product_category", "search_terms", "id"]
    prices = (cleaned.where(F.col("id").isNotNull() & (F.col("price") > 0))
              .groupBy(*listing, "search_date").agg(F.min("price").alias("price")))
    seen_before = F.lag(F.struct("search_date", "price")).over(Window.partitionBy(*listing).orderBy("search_date"))
    ratios = (prices.withColumn("before", seen_before)
              .groupBy("product_category", "search_date", F.col("before.search_date").alias("before_date"))
              .agg(F.count(F.lit(1)).alias("listings"), F.sum(F.ln("price") - F.ln("before.price")).alias("log_ratios")))

    by_day = Window.partitionBy("product_category").orderBy(F.unix_date("search_date"))
    dated = ratios.withColumn("prev_date", F.max("search_date").over(by_day.rangeBetween(Window.unboundedPreceding, -1)))
    both_days = F.col("before_date") == F.col("prev_date")
    daily = dated.groupBy("product_category", "search_date", "prev_date").agg(
        F.coalesce(F.sum(F.when(both_days, F.col("listings"))), F.lit(0)).cast("long").alias("matched"),
        F.sum(F.when(both_days, F.col("log_ratios") / F.col("listings"))).alias("log_relative"))
    so_far = F.coalesce(F.sum("log_relative").over(by_day), F.lit(0.0))
    return daily.select("product_category", "search_date", "prev_date", "matched", F.exp("log_relative").alias("relative"),
                        (F.lit(100.0) * F.exp(so_far)).alias("price_index"))


def record_low_offers(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Offers priced below every earlier day of their search, stored summaries included.

    ``previous_low`` is the lowest earlier price and ``previous_low_date`` the latest day that had it.
    A search's first day and a price equal to the previous low give no row.
    """
    day = ["search_date", "search_terms"]
    offers = materialize(cleaned.where("id is not null and price is not null").groupBy(*day, "id").agg(F.min("price").alias("price")))
    lows = (offers.select(*day, F.col("price").alias("low"))
            .unionByName(stored.where(F.col("min").isNotNull()).select(*day, F.col("min").alias("low")))
            .groupBy(*day).agg(F.min("low").alias("low")))
    earlier = Window.partitionBy("search_terms").orderBy("search_date").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.min(F.struct("low", (-F.unix_date("search_date")).alias("newest_first"), "search_date")).over(earlier)
    before = lows.select(*day, lowest.alias("before")).select(
        *day, F.col("before.low").alias("previous_low"), F.col("before.search_date").alias("previous_low_date"))
    return (offers.join(before, day).where(F.col("price") < F.col("previous_low"))
            .select(*day, "id", "price", "previous_low", "previous_low_date"))


def discount_check(history: DataFrame) -> DataFrame:
    """Advertised discounts next to what the same listing was offered for on earlier days.

    ``history`` has uncleaned listings. One row per listing and day with an ``original_price`` above the
    price, in whichever search: the day's lowest discounted price and highest claimed one.
    ``highest_before`` is the listing's highest price on the ``days_before`` earlier days; the claim is
    ``confirmed`` when that reached it, and null for a listing not seen before. Listings without an id
    or a price are left out.
    """
    discounted = F.col("original_price") > F.col("price")
    days = history.where("id is not null and price is not null").groupBy("id", "search_date").agg(
        F.max("price").alias("highest"), F.min(F.when(discounted, F.col("price"))).alias("price"),
        F.max(F.when(discounted, F.col("original_price"))).alias("original_price"))
    earlier = Window.partitionBy("id").orderBy("search_date").rowsBetween(Window.unboundedPreceding, -1)
    compared = days.withColumns({"days_before": F.count(F.lit(1)).over(earlier), "highest_before": F.max("highest").over(earlier)})
    below = lambda full: F.lit(100.0) * F.try_divide(F.col(full) - F.col("price"), F.col(full))
    return compared.where(F.col("price").isNotNull()).select(
        "id", "search_date", "price", "original_price", below("original_price").alias("advertised_pct"), "days_before",
        "highest_before", below("highest_before").alias("actual_pct"), (F.col("highest_before") >= F.col("original_price")).alias("confirmed"))
