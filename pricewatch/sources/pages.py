"""Landed search pages: usability, quarantine and the latest usable landing of every page.

A landing is *usable* when its status is 200 and its body is valid JSON with a ``paging``
object and a ``results`` array. Bodies are parsed into Spark's VARIANT type
(``try_parse_json``), which tells invalid JSON apart from valid JSON of the wrong shape;
typed fields are then extracted from the variant with declared types, field by field, so one
odd field nulls only itself. Of a key that an object repeats, the last value counts.

The latest usable landing of a page is chosen with ``max_by`` in an aggregation, which
combines per task before the shuffle; no window ever holds all landings of a search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.joins import join_dimension
from pricewatch.functions.lineage import number_rows
from pricewatch.functions.text import accept_repeated_keys, one_json

PAGE_KEY = ["search_date", "search_terms", "offset"]
SEARCH_KEY = ["search_date", "search_terms"]

# Row numbers are short: so many take some 20 MB.
BROADCAST_ROW_NUMBERS = 1_000_000

# A decimal fraction of more than 15 digits, which a double may not hold.
LONG_FRACTION = r"\.[0-9]+(?<=[0-9.]{17})"


def parse_landings(pages: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed body in a list of its own, status 200 only), ``usable`` and ``reason``.

    ``reason`` is null for a usable landing, else ``invalid_json``, ``no_paging`` or
    ``no_results`` (checked in that order); landings with another status have a null reason
    and are not usable.
    """
    parsed = accept_repeated_keys(pages).withColumn("_v", F.when(F.col("status") == 200, one_json("body")))
    paging_kind = F.expr("schema_of_variant(variant_get(_v, '$[0].paging'))")
    # Null unless it is an array; the schema of all results would take far longer.
    results_list = F.expr("try_variant_get(_v, '$[0].results', 'array<boolean>')")
    reason = (F.when(F.col("status") != 200, F.lit(None))
              .when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(~F.coalesce(paging_kind.startswith("OBJECT"), F.lit(False)), F.lit("no_paging"))
              .when(results_list.isNull(), F.lit("no_results")))
    return (parsed.withColumn("reason", reason)
            .withColumn("usable", (F.col("status") == 200) & F.col("reason").isNull()))


def unusable_landings(pages: DataFrame) -> DataFrame:
    """Every landing that cannot be used, once, with its reason (``status_500`` for a failed fetch)."""
    return unusable_of(parse_landings(pages))


def unusable_of(landings: DataFrame) -> DataFrame:
    """As :func:`unusable_landings`, among landings that are parsed or read already."""
    reason = F.coalesce("reason", F.concat(F.lit("status_"), F.col("status").cast("string")))
    return (landings.where(~F.col("usable")).select(*PAGE_KEY, "landed_at", reason.alias("reason"))
            .dropDuplicates([*PAGE_KEY, "landed_at"]))


def bad_page_bodies(pages: DataFrame) -> DataFrame:
    """Quarantine report: status-200 landings whose body is unusable, one row per landing."""
    return (parse_landings(pages).where(F.col("reason").isNotNull())
            .select(*PAGE_KEY, "landed_at", "reason")
            .dropDuplicates([*PAGE_KEY, "landed_at"]))


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """The latest usable landing of every page: one row per (search_date, search_terms, offset).

    Columns: the page key, ``landed_at`` and ``body`` (JSON text) of the chosen landing, and
    the chosen body's ``paging`` fields.
    """
    usable = parse_landings(pages).where("usable").select(*PAGE_KEY, "landed_at", "body")
    return with_paging(latest_landing(usable))


def latest_landing(landings: DataFrame) -> DataFrame:
    """Keep the landing with the latest landed_at of every page (an aggregation, not a window)."""
    latest = landings.groupBy(*PAGE_KEY).agg(
        F.max_by(F.struct("landed_at", "body"), "landed_at").alias("_l"))
    return latest.select(*PAGE_KEY, "_l.landed_at", "_l.body")


# Where a body has the site, the query and the paging fields, and their types.
PAGING = {
    "site_id": ("$[0].site_id", "string"),
    "query": ("$[0].query", "string"),
    "paging_total": ("$[0].paging.total", "int"),
    "primary_results": ("$[0].paging.primary_results", "int"),
    "paging_offset": ("$[0].paging.offset", "int"),
    "paging_limit": ("$[0].paging.limit", "int"),
}


def _paging_columns() -> list[Column]:
    return [F.expr(f"try_variant_get(_v, '{path}', '{kind}')").alias(name) for name, (path, kind) in PAGING.items()]


def with_paging(page: DataFrame) -> DataFrame:
    """Add the site, query and paging fields of each page's body."""
    parsed = accept_repeated_keys(page).withColumn("_v", one_json("body"))
    return parsed.select(*PAGE_KEY, "landed_at", "body", *_paging_columns())


def read_landings(pages: DataFrame, parsed: bool = False, body: bool = False) -> DataFrame:
    """Every landing: ``status``, ``usable``, ``reason``, the paging fields and, if asked for, the ``parsed`` body and the ``body`` itself.

    Each body is parsed once, here. The fields are stored, so whatever follows reads only those it
    needs. ``_row`` tells the landings apart, also those landed twice.
    """
    found = [F.col("_v").alias("parsed")] * parsed + [F.when(F.col("usable"), F.col("body")).alias("body")] * body
    return number_rows(parse_landings(pages).select(*PAGE_KEY, "landed_at", "status", "usable", "reason", *_paging_columns(), *found), "_row")


def latest_of(landings: DataFrame) -> DataFrame:
    """The latest usable landing of every page among :func:`read_landings`, chosen without touching its body.

    The chosen rows' numbers are sent to the landings, not the other way round, unless there are too many.
    """
    newest = (landings.where("usable").groupBy(*PAGE_KEY).agg(F.max(F.struct("landed_at", "_row")).alias("_newest"))
              .select("_newest._row"))
    return join_dimension(landings, newest, "_row", max_rows=BROADCAST_ROW_NUMBERS).drop("_row")


def result_texts() -> Column:
    """The list of a page's results, each as its JSON text with all fields, from its ``body`` and ``parsed`` body.

    Copying the texts out of the body is many times faster than writing parsed results, but the copy
    holds fractions as doubles and a string without its quotes. So pages with longer fractions, or
    with a result that is not an object, are written from what was parsed.
    """
    body = F.col("body")
    objects = F.expr("try_variant_get(parsed, '$[0].results', 'array<struct<id string>>')")
    exact = ~body.rlike(LONG_FRACTION) & ~F.exists(objects, lambda result: result.isNull())
    copied = F.when(exact, F.from_json(body, "results array<string>")["results"])
    return F.coalesce(copied, F.expr("transform(try_variant_get(parsed, '$[0].results', 'array<variant>'), result -> to_json(result))"))


def first_pages(latest: DataFrame) -> DataFrame:
    """The search metadata: the latest usable offset-0 landing of every search day."""
    return (latest.where(F.col("offset") == 0)
            .select(*SEARCH_KEY, "site_id", "query", "paging_total", "primary_results",
                    "paging_offset", "paging_limit"))


def late_pages(pages: DataFrame) -> DataFrame:
    """Landings whose landed_at falls on a later UTC day than their search day (any status)."""
    landed_day = F.to_date(F.col("landed_at"))
    return (pages.where(landed_day > F.col("search_date"))
            .select(*PAGE_KEY, "landed_at", "status",
                    F.datediff(landed_day, F.col("search_date")).cast("int").alias("days_late"))
            .dropDuplicates([*PAGE_KEY, "landed_at"]))


def on_time(pages: DataFrame) -> DataFrame:
    """Landings of their own search day (the complement of :func:`late_pages`)."""
    return pages.where(F.to_date(F.col("landed_at")) <= F.col("search_date"))
