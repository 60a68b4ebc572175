"""The price history straight from listings, in one pass over them, and what each cleaning rule does to it.

``price_history`` gives the summaries of the cleaned listings without producing those listings: the
rules run once over the listings, and the band and the statistics come from the prices' histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.joins import join_dimension
from pricewatch.functions.lineage import materialize
from pricewatch.functions.stats import count_values, join_groups, percentiles_of_counts, statistics_of_counts
from pricewatch.operators.cleaning import (
    BAND_KEYS,
    BAND_WIDTH,
    FREE_SHIPPING_THRESHOLD,
    attach_watchlist,
    bands_around,
    outside_band,
    price_bands,
    rule_flags,
    watchlist_entries,
)

SUMMARY_KEYS = ["search_date", "search_terms"]
PRICE_BAND = "price_band"


def _each_copy(prices: DataFrame) -> DataFrame:
    """Entries listed twice contribute their prices twice."""
    return prices.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")


def comparable_prices(listings: DataFrame, watchlist: DataFrame,
                      threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """The histogram of the comparable prices: ``search_date, search_terms, price, rows, total``, stored.

    Histograms of several listing sources are merged by a union.
    """
    comparable = attach_watchlist(listings, watchlist)
    for _, dropped in rule_flags(threshold):
        comparable = comparable.where(~F.coalesce(dropped, F.lit(False)))
    prices = count_values(comparable, [*BAND_KEYS, "copies"])
    kept = prices.join(price_bands(prices, BAND_KEYS, k), BAND_KEYS, "left").where(~outside_band())
    return materialize(_each_copy(kept).select(*SUMMARY_KEYS, "price", "rows", "total"))


def price_history(listings: DataFrame, watchlist: DataFrame,
                  threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """count, mean, exact median and min of the comparable prices per search and day.

    Equal to ``price_summary(clean_listings(listings, watchlist))``, reading the listings once.
    """
    return statistics_of_counts(comparable_prices(listings, watchlist, threshold, k), SUMMARY_KEYS)


def cleaning_rule_effects(listings: DataFrame, watchlist: DataFrame,
                          threshold: float = FREE_SHIPPING_THRESHOLD, k: float = BAND_WIDTH) -> DataFrame:
    """Every day's summary with all cleaning rules, and with each rule left out in turn.

    One row per search, day and rule that has a listing left without the rule. The price band is
    drawn anew from the prices that reach it. A listing comes back without a rule only if no other
    rule drops it, so one histogram that names this one rule serves all cases.

    Every price stands once per rule, so its row is kept short: numbers name the entry, the search and
    the rule until the summaries are done.
    """
    flags = dict(rule_flags(threshold))
    keywords = flags.pop("keywords")
    rules = ["", "keywords", *flags, PRICE_BAND]  # an empty name stands for the summary with all rules
    number = {name: F.lit(n).cast("tinyint") for n, name in enumerate(rules)}
    others = F.array_compact(F.array(*[F.when(dropped, number[name]) for name, dropped in flags.items()]))
    # Matching keywords costs most; it can't matter once two other rules drop the listing.
    pairs = attach_watchlist(listings, watchlist).withColumn("_rules", others).where(F.size("_rules") < 2)
    pairs = pairs.withColumn("_rules", F.when(keywords, F.array_append("_rules", number["keywords"])).otherwise(F.col("_rules")))
    entry = ["entry_id", "search_date"]  # the entry's hash covers its search terms
    prices = count_values(pairs.where(F.size("_rules") < 2).withColumn("only", F.get("_rules", F.lit(0))), [*entry, "only"], totals=False)

    everywhere = F.array(*[number[name] for name in rules if name != PRICE_BAND])
    each_rule = F.explode(F.when(F.col("only").isNull(), everywhere).otherwise(F.array("only"))).alias("rule")
    keys = [*entry, "rule"]

    def with_limits(limits: DataFrame) -> DataFrame:
        """The prices once per rule, with what ``limits`` says of their entry, day and rule; they are joined before they multiply."""
        columns = [c for c in limits.columns if c not in keys]
        found = limits.groupBy(*entry).agg(F.map_from_entries(F.collect_list(F.struct("rule", F.struct(*columns)))).alias("_found"))
        rows = prices.join(found, entry, "left").select(*entry, "price", "rows", "_found", each_rule)
        return rows.select(*keys, "price", "rows", F.try_element_at("_found", F.col("rule")).alias("_limits")).select(*keys, "price", "rows", "_limits.*")

    medians = percentiles_of_counts(prices.select(*entry, "price", "rows", each_rule), keys, "price", "rows", {"band_median": 0.5}).drop("n")
    banded = with_limits(bands_around(with_limits(medians), keys, k)).where(~outside_band())
    unbanded = prices.where(F.col("only").isNull()).withColumn("rule", number[PRICE_BAND])
    columns = [*keys, "price", "rows"]
    # Entries listed twice contribute their prices twice.
    searches = watchlist_entries(watchlist).select("entry_id", "copies", F.xxhash64("search_terms").alias("search"), "search_terms")
    left = join_dimension(banded.select(*columns).unionByName(unbanded.select(*columns)), searches.drop("search_terms"), "entry_id")
    left = materialize(left.select("search_date", "search", "rule", "price", (F.col("rows") * F.col("copies")).alias("rows")))
    summaries = statistics_of_counts(left, ["search_date", "search", "rule"])
    named = join_dimension(summaries, searches.select("search", "search_terms").distinct(), "search")
    summaries = materialize(named.withColumn("rule", F.get(F.array(*map(F.lit, rules)), F.col("rule"))))

    base = summaries.where(F.col("rule") == "").select(*SUMMARY_KEYS, "count", "median", "min")
    changed = summaries.where(F.col("rule") != "").select(
        *SUMMARY_KEYS, "rule", *[F.col(c).alias(f"{c}_without") for c in ("count", "median", "min")])
    change = F.lit(100.0) * F.try_divide(F.col("median_without") - F.col("median"), F.col("median"))
    return join_groups(changed, base, SUMMARY_KEYS).select(
        *SUMMARY_KEYS, "rule", F.coalesce("count", F.lit(0)).alias("count"), "median", "min",
        "count_without", "median_without", "min_without", change.alias("median_change_pct"))
