"""Typed daily bars from landed market-data payloads.

A payload counts when it is valid JSON with a ``Time Series (Daily)`` object. Each member of
that object (key ``YYYY-MM-DD``) is one version of the bar (symbol, bar_date) as fetched at
``fetched_at``. The eight fields of a bar are taken by their numeric prefix 1 to 8 (open, high,
low, close, adjusted close, volume, dividend amount, split coefficient); a text that is not a
plain decimal number ('None', '', '-') becomes null, and volume must be a whole number.

Fetches overlap, so the same bar arrives in many payloads; the newest fetch wins. Choosing it
is an aggregation (``max_by``), combined per task before the shuffle. The only window numbers
each symbol's chosen bars, whose count is bounded by the trading calendar, not by fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.text import accept_repeated_keys, whole_json
from pricewatch.schemas import BAR_FIELDS

SERIES_MEMBER = "Time Series (Daily)"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_payloads(series: DataFrame) -> DataFrame:
    """Add ``_v`` (parsed payload) and ``reason`` (null when the payload counts).

    reason: ``invalid_json``; else ``note`` for a rate-limit note; else ``error`` for an error
    message; else ``no_series``. ``message`` holds the note or error text.
    """
    parsed = accept_repeated_keys(series).withColumn("_v", whole_json("payload"))
    series_kind = F.expr(f"schema_of_variant(variant_get(_v, '$[\"{SERIES_MEMBER}\"]'))")
    note = F.expr("try_variant_get(_v, '$.Note', 'string')")
    error = F.expr("try_variant_get(_v, '$[\"Error Message\"]', 'string')")
    has_note = F.expr("variant_get(_v, '$.Note') is not null")
    has_error = F.expr("variant_get(_v, '$[\"Error Message\"]') is not null")
    counts = F.coalesce(series_kind.startswith("OBJECT"), F.lit(False))
    reason = (F.when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(counts, F.lit(None))
              .when(has_note, F.lit("note"))
              .when(has_error, F.lit("error"))
              .otherwise(F.lit("no_series")))
    message = F.when(F.col("reason") == "note", note).when(F.col("reason") == "error", error)
    return parsed.withColumn("reason", reason).withColumn("message", message)


def series_fetch_failures(series: DataFrame) -> DataFrame:
    """Quarantine report: fetches whose payload holds no usable series, one row per fetch."""
    return (parse_payloads(series).where(F.col("reason").isNotNull())
            .select("symbol", "fetched_at", "reason", "message")
            .dropDuplicates(["symbol", "fetched_at"]))


def _number(text):
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def _whole_number(text):
    exact = F.when(text.rlike(DECIMAL_TEXT), text.cast("decimal(38,6)"))
    return F.when(exact == F.floor(exact), exact.cast("bigint"))


def bar_versions(series: DataFrame) -> DataFrame:
    """Every version of every bar in the counted payloads, typed (no version chosen).

    One row per (symbol, fetched_at, bar_date); payload rows repeated byte for byte count once.
    """
    counted = (series.dropDuplicates(["symbol", "fetched_at"]).transform(parse_payloads)
               .where(F.col("reason").isNull()))
    members = counted.select(
        "symbol", "fetched_at",
        F.explode(F.expr(f"try_variant_get(_v, '$[\"{SERIES_MEMBER}\"]', 'map<string, map<string, string>>')"))
        .alias("_day", "_fields"))
    by_prefix = F.transform(
        F.map_entries("_fields"),
        lambda e: F.struct(F.regexp_extract(e["key"], r"^\s*([0-9]+)", 1).alias("k"), e["value"].alias("v")))
    typed = members.select("symbol", "fetched_at", F.expr("try_cast(_day as date)").alias("bar_date"),
                           by_prefix.alias("_e"))

    def field(i: int):
        return F.get(F.filter("_e", lambda e: e["k"] == F.lit(str(i))), F.lit(0))["v"]

    cols = []
    for i, name in enumerate(BAR_FIELDS, start=1):
        cols.append((_whole_number(field(i)) if name == "volume" else _number(field(i))).alias(name))
    return typed.where(F.col("bar_date").isNotNull()).select("symbol", "fetched_at", "bar_date", *cols)


def latest_bars(versions: DataFrame) -> DataFrame:
    """One bar per (symbol, bar_date): the version with the latest fetched_at."""
    chosen = versions.groupBy("symbol", "bar_date").agg(
        F.max_by(F.struct(*BAR_FIELDS, "fetched_at"), "fetched_at").alias("_b"))
    return chosen.select("symbol", "bar_date", *[F.col(f"_b.{c}").alias(c) for c in [*BAR_FIELDS, "fetched_at"]])


def number_bars(bars: DataFrame) -> DataFrame:
    """Add ``bar_index``: 0 for each symbol's newest bar_date, counting backwards."""
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    return bars.withColumn("bar_index", (F.row_number().over(w) - 1).cast("int"))


def daily_bars(series: DataFrame) -> DataFrame:
    """The bars table: newest version of each bar, typed and numbered per symbol."""
    return number_bars(latest_bars(bar_versions(series)))


def bar_key_violations(versions: DataFrame) -> DataFrame:
    """Symbol dates found in several fetches, with how many distinct value tuples they carry."""
    return (versions.groupBy("symbol", "bar_date")
            .agg(F.countDistinct("fetched_at").alias("fetches"),
                 F.countDistinct(F.struct(*BAR_FIELDS)).alias("variants"))
            .where(F.col("fetches") > 1))


def adjusted_daily_returns(versions: DataFrame) -> DataFrame:
    """Daily return in percent of each symbol, from adjusted closes of one and the same fetch.

    Adjusted closes are restated between fetches, so a bar is compared with the bar before it in its
    own fetch; the newest fetch that has both counts. Bars without an adjusted close are passed over.
    The window runs within one payload.
    """
    fetch = Window.partitionBy("symbol", "fetched_at").orderBy("bar_date")
    closes = versions.where(F.col("adj_close").isNotNull()).select("symbol", "fetched_at", "bar_date", "adj_close")
    pairs = closes.select("*", F.lag("bar_date").over(fetch).alias("prev_date"), F.lag("adj_close").over(fetch).alias("prev_adj_close"))
    newest = (pairs.where(F.col("prev_date").isNotNull()).groupBy("symbol", "bar_date")
              .agg(F.max(F.struct("fetched_at", "prev_date", "adj_close", "prev_adj_close")).alias("pair"))
              .select("symbol", "bar_date", "pair.*"))
    now, before = F.col("adj_close"), F.col("prev_adj_close")
    return newest.withColumn("return_pct", F.when(before != 0, 100 * (now - before) / before))
