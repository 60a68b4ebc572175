"""Exact statistics that stay distributed when one group holds a large share of the rows.

Spark's built-in ``median``/``percentile`` merge every distinct value of a group into one
buffer in one task. A popular search on a busy day can hold a third of all listings, so the
exact percentiles here never let one task hold more than a bounded number of a group's values:

1. count each distinct value per group (map-side combined, spread by value), and count the
   distinct values of each group;
2. groups with few distinct values finish with ``percentile`` over their (value, count) pairs;
3. a large group gets approximate bucket boundaries over its distinct values (a mergeable
   sketch), counts per (group, bucket) give each bucket's first rank, and only the buckets that
   contain a wanted rank are ranked exactly, each in its own task.

The largest unit of work in step 3 is one bucket, about 1/``buckets`` of a group's values.
Results are exact: linear interpolation between the values at 0-based positions
``floor(q*(n-1))`` and ``ceil(q*(n-1))`` of the sorted non-null values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize

# Scale used for exact sums of prices; covers values below 1e28 with ten decimals.
EXACT_DECIMAL = "decimal(38,10)"

# Groups with more distinct values than this take the bucketed path.
DISTINCT_LIMIT = 100_000
# Buckets per large group in the bucketed path; one bucket is about 1/HOT_BUCKETS of a group.
HOT_BUCKETS = 256


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-null values, summed exactly as decimals and divided once.

    A double running sum depends on the order rows arrive in; the decimal sum does not, so the
    mean is the same for any partitioning. Null when there are no values.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col.cast(EXACT_DECIMAL)).cast("double"), F.count(col).cast("double"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Mapping[str, float], max_distinct: int = DISTINCT_LIMIT,
                      buckets: int = HOT_BUCKETS) -> DataFrame:
    """Exact percentiles of ``value`` per group of ``keys``.

    Returns one row per group that has at least one non-null value, with the key columns,
    ``n`` (the number of non-null values) and one column per entry of ``probs``
    (output name -> probability in [0, 1]). Groups without values are absent; callers that
    need them left-join the result. Null key values form groups of their own.

    Values are first counted per (group, value), so repeated values cost nothing, and the pairs
    are stored once. A group with at most ``max_distinct`` distinct values is finished by
    Spark's ``percentile`` over its (value, count) pairs, holding at most ``max_distinct``
    entries in one task. Larger groups take the bucketed path described in the module
    docstring; whether any group is that large is checked on the stored pairs first, so the
    common case plans no bucketed path at all.
    """
    # The group keys travel as one struct so that null key values form groups and match in joins.
    values = df.select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v")).where(_is_number("_v"))
    # Stored once: every later branch reads these pairs instead of recomputing the input plan.
    counted = materialize(values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")))
    return _percentiles(counted, keys, probs, max_distinct, buckets)


def percentiles_of_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str, probs: Mapping[str, float],
                          max_distinct: int = DISTINCT_LIMIT, buckets: int = HOT_BUCKETS) -> DataFrame:
    """As :func:`exact_percentiles`, for values that are counted already.

    ``count`` tells how often a row's ``value`` occurs; a value may stand in several rows of a
    group. ``counts`` is read several times, so it should be a stored table.
    """
    pairs = counts.select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v"), F.col(count).alias("_c"))
    return _percentiles(pairs.where(_is_number("_v")), keys, probs, max_distinct, buckets)


def _is_number(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name)


def _percentiles(counted: DataFrame, keys: Sequence[str], probs: Mapping[str, float], max_distinct: int, buckets: int) -> DataFrame:
    """Percentiles per group from (``_g``, ``_v``, ``_c``) rows."""
    names = list(probs)
    sizes = counted.groupBy("_g").agg(F.count(F.lit(1)).alias("_d"), F.sum("_c").alias("_n"))
    percentages = [float(probs[n]) for n in names]

    def finish(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy("_g").agg(F.sum("_c").alias("n"), F.percentile("_v", percentages, F.col("_c")).alias("_p"))
                .select("_g", "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)]))

    if sizes.where(F.col("_d") > max_distinct).isEmpty():
        # No large group: every group finishes with percentile over its (value, count) pairs.
        both = finish(counted)
    else:
        tagged = counted.join(sizes, "_g")
        small = finish(tagged.where(F.col("_d") <= max_distinct).select("_g", "_v", "_c"))
        # The large path starts at its own exchange, hashed on group and value, so a large
        # group is spread over many tasks.
        large_rows = (tagged.where(F.col("_d") > max_distinct).select("_g", "_v", "_c", "_n")
                      .repartition("_g", "_v"))
        both = small.unionByName(_bucketed_percentiles(large_rows, probs, buckets))
    # One row per group: stored once so that every later branch reads the result, not the plan.
    return materialize(both.select(*[F.col("_g")[k].alias(k) for k in keys], "n", *names))


def _bucketed_percentiles(counted: DataFrame, probs: Mapping[str, float], buckets: int) -> DataFrame:
    """Exact percentiles of large groups from (``_g``, ``_v``, ``_c``, ``_n``) rows."""
    names = list(probs)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = counted.groupBy("_g").agg(F.percentile_approx("_v", fractions, 16 * buckets).alias("_b"))
    bucketed = (counted.join(bounds, "_g")
                .withColumn("_bk", F.expr("size(filter(_b, x -> x < _v))"))
                .drop("_b"))
    # first rank held by each bucket (at most `buckets` rows per group)
    before = Window.partitionBy("_g").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    bucket_ranks = (bucketed.groupBy("_g", "_bk").agg(F.sum("_c").alias("_bn"), F.max("_n").alias("_n"))
                    .withColumn("_start", F.coalesce(F.sum("_bn").over(before), F.lit(0))))
    # the 0-based ranks wanted: two per probability (below and above the exact position)
    wanted = []
    for i, name in enumerate(names):
        pos = F.lit(float(probs[name])) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit(0).alias("side"), F.floor(pos).cast("long").alias("r")))
        wanted.append(F.struct(F.lit(i).alias("i"), F.lit(1).alias("side"), F.ceil(pos).cast("long").alias("r")))
    located = (bucket_ranks.withColumn("_t", F.explode(F.array(*wanted)))
               .select("_g", "_n", "_bk", "_start", "_bn", "_t.i", "_t.side", "_t.r")
               .where((F.col("r") >= F.col("_start")) & (F.col("r") < F.col("_start") + F.col("_bn")))
               .select("_g", "_n", "i", "side", "r", "_bk", "_start"))
    # exact ranks inside the buckets that hold a wanted rank
    needed = located.select("_g", "_bk", "_start").distinct()
    upto = (Window.partitionBy("_g", "_bk").orderBy("_v")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (bucketed.drop("_n").join(needed, ["_g", "_bk"])
              .withColumn("_last", F.col("_start") + F.sum("_c").over(upto) - 1)
              .withColumn("_first", F.col("_last") - F.col("_c") + 1))
    hits = (ranked.join(located.drop("_start"), ["_g", "_bk"])
            .where((F.col("r") >= F.col("_first")) & (F.col("r") <= F.col("_last"))))
    aggs = [F.max("_n").alias("n")]
    for i in range(len(names)):
        aggs.append(F.max(F.when((F.col("i") == i) & (F.col("side") == 0), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("i") == i) & (F.col("side") == 1), F.col("_v"))).alias(f"_hi{i}"))
    picked = hits.groupBy("_g").agg(*aggs)
    out = ["_g", "n"]
    for i, name in enumerate(names):
        # same interpolation as Spark's percentile: (hi_pos - pos) * lo + (pos - lo_pos) * hi
        pos = F.lit(float(probs[name])) * (F.col("n") - 1)
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(lo_pos == hi_pos, lo).otherwise((hi_pos - pos) * lo + (pos - lo_pos) * hi).alias(name))
    return picked.select(*out)


def count_values(df: DataFrame, keys: Sequence[str], value: str = "price", totals: bool = True) -> DataFrame:
    """The stored histogram of ``value`` per group: ``keys``, ``value``, ``rows`` and ``total``.

    ``rows`` is how many rows have the value and ``total`` the exact sum of these values. Nulls are
    counted too, so that a group without any value still has a row. A histogram is far smaller than
    the rows behind it, and means, spreads and percentiles all follow from it, so ``df`` is read
    once. Histograms of the same groups are merged by a union. Only means need ``total``; without
    ``totals`` it is left out.
    """
    total = [F.sum(F.col(value).cast(EXACT_DECIMAL)).alias("total")] if totals else []
    return materialize(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"), *total))


def number_of_values(value: str) -> Column:
    """How many non-null values a group of a histogram holds."""
    return F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("rows"))), F.lit(0)).cast("long")


def mean_of_counts(value: str) -> Column:
    """Exact mean of a group of a histogram, null without values."""
    return F.try_divide(F.sum("total").cast("double"), number_of_values(value).cast("double"))


def std_of_counts(value: str, center: str) -> Column:
    """Sample standard deviation of a group of a histogram, null for fewer than two values.

    ``center`` is a column with a number amid the group's values, such as their median: deviations
    from it are small, so that their squares lose no digits that matter.
    """
    off, n = F.col(value) - F.col(center), number_of_values(value)
    total, squares = F.sum(F.col("rows") * off), F.sum(F.col("rows") * off * off)
    return F.when(n > 1, F.sqrt(F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1)))


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of per-group rows on ``keys``, where a null key equals a null key."""
    others = right.select(F.struct(*keys).alias("_g"), *[c for c in right.columns if c not in keys])
    return left.withColumn("_g", F.struct(*keys)).join(others, "_g", "left").drop("_g")


def statistics_of_counts(counts: DataFrame, keys: Sequence[str], value: str = "price") -> DataFrame:
    """count, mean (if the histogram has totals), exact median and min per group of a stored histogram."""
    mean = [mean_of_counts(value).alias("mean")] if "total" in counts.columns else []
    base = counts.groupBy(*keys).agg(number_of_values(value).alias("count"), *mean, F.min(value).alias("min"))
    medians = percentiles_of_counts(counts, keys, value, "rows", {"median": 0.5}).drop("n")
    return join_groups(base, medians, keys).select(*keys, "count", *(["mean"] if mean else []), "median", "min")


def price_statistics(df: DataFrame, keys: Sequence[str], value: str = "price",
                     extra: Sequence[Column] = ()) -> DataFrame:
    """count, mean, exact median and min of ``value`` per group of ``keys``.

    One row per group present in ``df`` (even when all its values are null, in which case the
    statistics are null and count is 0). ``extra`` adds more aggregate columns, at the price of a
    second pass. Null key values form groups of their own.
    """
    statistics = statistics_of_counts(count_values(df, keys, value), keys, value)
    return join_groups(statistics, df.groupBy(*keys).agg(*extra), keys) if extra else statistics
