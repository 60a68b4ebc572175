"""The cleaning chain: from flat listings to comparable-price listings (products_filtered).

Every watchlist entry is applied to the listings of its search. Per entry, listings are
dropped in this order, and a rule only sees the rows the earlier rules kept:

1. ``condition``       the condition is not exactly ``new`` (a null condition is dropped);
2. ``keywords``        the lower-cased title matches one of the entry's exclusion patterns
                       (packs, kits, bundles); a null title or an empty list drops nothing;
3. ``shipping``        free shipping on a price below the threshold, which distorts the price;
4. ``interest_free``   an interest-free instalment plan (rate exactly 0);
5. ``outliers``        per entry and search day, over the non-null prices left after 1-4,
                       prices outside ``median +- k * sample std`` (exact median; a lone price
                       has no std and keeps everything).

A null price, rate or shipping flag never causes a drop. The whole chain is one Spark plan
for all searches and days: a broadcast (size-checked) join with the watchlist, column
predicates, and one per-(entry, day) band that is computed from a stored histogram of the prices
(one pass over the listings) and joined back.

Identical copies of a watchlist entry are cleaned once and their rows emitted once per copy,
so the band of a copied entry is the band of one copy, as if each copy ran separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.joins import join_dimension
from pricewatch.functions.lineage import materialize
from pricewatch.functions.stats import count_values, percentiles_of_counts, std_of_counts
from pricewatch.functions.text import exclusion_patterns, json_text, matches_any
from pricewatch.schemas import PRODUCTS_FILTERED_COLUMNS, SNAPSHOT_COLUMNS

FREE_SHIPPING_THRESHOLD = 8000.0
BAND_WIDTH = 2.0

RULES = ["condition", "keywords", "shipping", "interest_free", "outliers"]

# The price band is drawn per entry and search day.
BAND_KEYS = ["search_terms", "entry_id", "search_date"]

ENTRY_COLUMNS = ["search_terms", "keywords", "product_category", "product_name"]


def watchlist_entries(watchlist: DataFrame) -> DataFrame:
    """Distinct watchlist entries with their number of copies and compiled exclusion pattern.

    ``entry_id`` identifies an entry within its search terms (a hash of the entry as JSON text, which
    tells a null from an empty list and one column from the next;
    two different entries of the same search would have to collide in 64 bits to be merged).
    """
    return (watchlist.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("entry_id", F.xxhash64(F.to_json(F.struct(*ENTRY_COLUMNS), {"ignoreNullFields": "false"})))
            .withColumn("exclusion", exclusion_patterns("keywords")))


def attach_watchlist(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pair each listing with every entry of its search terms (inner: unlisted searches drop)."""
    entries = watchlist_entries(watchlist).select(
        "search_terms", "entry_id", "copies", "exclusion", "product_category", "product_name")
    return join_dimension(listings, entries, "search_terms", "inner")


def price_bands(prices: DataFrame, keys: list[str], k: float) -> DataFrame:
    """The band of every group of a stored price histogram: median +- k * sample standard deviation.

    Adds ``band_median``, ``band_std``, ``band_lower`` and ``band_upper`` to ``keys``. A lone price has
    no limits; groups without prices are absent.
    """
    medians = percentiles_of_counts(prices, keys, "price", "rows", {"band_median": 0.5}).drop("n")
    return bands_around(prices.join(medians, keys), keys, k)


def bands_around(prices: DataFrame, keys: list[str], k: float) -> DataFrame:
    """The bands of :func:`price_bands`, from a histogram that has each group's ``band_median``."""
    spread = prices.groupBy(*keys, "band_median").agg(std_of_counts("price", "band_median").alias("band_std"))
    reach = F.lit(k) * F.col("band_std")
    return materialize(spread.withColumns({"band_lower": F.col("band_median") - reach, "band_upper": F.col("band_median") + reach}))


def outside_band() -> Column:
    """True for a price outside the band of its row."""
    return F.coalesce((F.col("price") < F.col("band_lower")) | (F.col("price") > F.col("band_upper")), F.lit(False))


def rule_flags(threshold: float) -> list[tuple[str, Column]]:
    price, rate = F.col("price"), F.col("installments_rate")
    return [
        ("condition", ~F.coalesce(F.col("condition") == F.lit("new"), F.lit(False))),
        ("keywords", matches_any(F.lower(F.col("title")), F.col("exclusion"))),
        ("shipping", F.coalesce(F.col("shipping_free") & (price < F.lit(threshold)), F.lit(False))),
        ("interest_free", F.coalesce(rate == F.lit(0.0), F.lit(False))),
    ]


def staged_listings(listings: DataFrame, watchlist: DataFrame,
                    threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """Every (listing, entry) pair with the rule that dropped it.

    Adds ``entry_id``, ``copies``, the entry's labels, ``dropped_by`` (the first rule that
    removes the row, null when it is kept) and the band of its entry and day
    (``band_median``, ``band_std``, ``band_lower``, ``band_upper``; null before the band step).
    """
    pairs = attach_watchlist(listings, watchlist)
    stage = F.lit(None).cast("string")
    for name, flag in reversed(rule_flags(threshold)):
        stage = F.when(flag, F.lit(name)).otherwise(stage)
    flagged = pairs.withColumn("dropped_by", stage)

    band = price_bands(count_values(flagged.where(F.col("dropped_by").isNull()), BAND_KEYS), BAND_KEYS, k)
    staged = flagged.join(band, BAND_KEYS, "left")
    reached = F.col("dropped_by").isNull()
    outside = outside_band()
    return staged.select(
        *[c for c in staged.columns if c not in ("dropped_by", "band_median", "band_std", "band_lower", "band_upper")],
        F.when(reached & outside, F.lit("outliers")).otherwise(F.col("dropped_by")).alias("dropped_by"),
        *[F.when(reached, F.col(c)).alias(c) for c in ("band_median", "band_std", "band_lower", "band_upper")],
    )


def encode_products_filtered(kept: DataFrame) -> DataFrame:
    """Label and encode kept rows as products_filtered rows (one per entry copy).

    seller_id becomes decimal text (an identifier, not a number), a missing original_price
    takes the asking price, and tags/attributes become compact JSON text.
    """
    rows = kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    out = {c: F.col(c) for c in SNAPSHOT_COLUMNS}
    out["seller_id"] = F.col("seller_id").cast("string")
    out["original_price"] = F.coalesce(F.col("original_price"), F.col("price"))
    out["tags"] = json_text("tags")
    out["attributes"] = json_text("attributes")
    out["product_category"] = F.col("product_category")
    out["product_name"] = F.col("product_name")
    return rows.select(*[out[c].alias(c) for c in PRODUCTS_FILTERED_COLUMNS])


def clean_listings(listings: DataFrame, watchlist: DataFrame,
                   threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """products_filtered rows: the listings that carry a comparable price, labelled per entry.

    ``listings`` has the flat snapshot columns (an archived snapshot or flattened pages);
    ``watchlist`` has search_terms, keywords, product_category and product_name.
    """
    staged = staged_listings(listings, watchlist, threshold, k)
    return encode_products_filtered(staged.where(F.col("dropped_by").isNull()))


def cleaning_funnel(listings: DataFrame, watchlist: DataFrame,
                    threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """Rows removed by each rule per search day; rows_in equals the drops plus rows_kept."""
    staged = staged_listings(listings, watchlist, threshold, k)
    weight = F.col("copies").cast("long")
    aggs = [F.sum(weight).alias("rows_in")]
    for rule in RULES:
        aggs.append(F.sum(F.when(F.col("dropped_by") == rule, weight).otherwise(F.lit(0))).alias(f"dropped_{rule}"))
    aggs.append(F.sum(F.when(F.col("dropped_by").isNull(), weight).otherwise(F.lit(0))).alias("rows_kept"))
    return staged.groupBy("search_date", "search_terms").agg(*aggs)


def price_outliers(listings: DataFrame, watchlist: DataFrame,
                   threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """Listings removed by the price band, with the band of their entry and day."""
    staged = staged_listings(listings, watchlist, threshold, k)
    dropped = staged.where(F.col("dropped_by") == "outliers")
    return (dropped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("search_date", "search_terms", "id", "price", "band_median", "band_std",
                    F.col("band_lower").alias("lower"), F.col("band_upper").alias("upper")))


def price_band_report(listings: DataFrame, watchlist: DataFrame,
                      threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """The price band applied per watchlist entry and day, with the rows it let through and dropped.

    Only rows that reach the band count. An entry listed twice is reported twice.
    """
    staged = staged_listings(listings, watchlist, threshold, k)
    price, rule = F.col("price"), F.col("dropped_by")
    bands = staged.where(rule.isNull() | (rule == "outliers")).groupBy("search_terms", "entry_id", "search_date").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count("price").alias("prices"),
        *[F.max(name).alias(name) for name in ("band_median", "band_std", "band_lower", "band_upper")],
        F.count_if(price < F.col("band_lower")).alias("rows_below"),
        F.count_if(price > F.col("band_upper")).alias("rows_above"),
        F.count_if(rule.isNull()).alias("rows_out"))
    entries = watchlist_entries(watchlist).drop("exclusion")
    return (bands.join(entries, ["search_terms", "entry_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("search_date", *ENTRY_COLUMNS, "rows_in", "prices", "band_median", "band_std",
                    F.col("band_lower").alias("lower"), F.col("band_upper").alias("upper"), "rows_below", "rows_above", "rows_out"))


def keyword_hit_counts(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """How many new-condition listings of a search each of its exclusion keywords matches.

    Keywords are the distinct non-null keywords over all entries of the search; each keyword is
    matched on its own against the lower-cased title. Keywords without a hit report 0.
    """
    keywords = (watchlist.select("search_terms", F.explode("keywords").alias("keyword"))
                .where(F.col("keyword").isNotNull()).distinct())
    candidates = listings.where(F.col("condition") == "new").select(
        "search_terms", F.lower(F.col("title")).alias("_title"))
    per_row = join_dimension(candidates, keywords, "search_terms", "inner")
    hits = (per_row.where(matches_any(F.col("_title"), F.array("keyword")))
            .groupBy("search_terms", "keyword").agg(F.count(F.lit(1)).alias("matched_rows")))
    return (keywords.join(hits, ["search_terms", "keyword"], "left")
            .select("search_terms", "keyword",
                    F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows")))
