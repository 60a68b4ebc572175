"""Flatten landed search pages into flat listing rows, and the paging reports around them.

A search day is flattened only when its first page (offset 0) has a usable landing; that
page's ``paging.primary_results`` (n) decides which pages belong to the search: offset 0 and,
when n > 50, offsets 50, 100, ..., 50 * floor(n / 50). When n <= 50 only the first n results
of page 0 are kept (the rest do not contain every search word). The latest usable landing of
each page is used, so a page landed again or repaired later replaces the earlier landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.joins import join_dimension
from pricewatch.functions.text import attributes_to_map, one_json
from pricewatch.schemas import SNAPSHOT_COLUMNS
from pricewatch.sources.pages import PAGE_KEY, SEARCH_KEY, first_pages, latest_of, read_landings

PAGE_SIZE = 50


def planned_offset(offset, n, page_size: int = PAGE_SIZE):
    """True for the offsets a search with n primary results fetches."""
    last = F.floor(n / page_size) * page_size
    return (offset == 0) | ((n > page_size) & (offset % page_size == 0) & (offset > 0) & (offset <= last))


def _field(path: str, type_name: str):
    return F.expr(f"try_variant_get(_r, '{path}', '{type_name}')")


def flatten_pages(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flat listing rows from the latest usable landing of each page, given with its ``body``."""
    return flatten_parsed(latest.withColumn("parsed", one_json("body")), page_size)


def flatten_parsed(latest: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flat listing rows from pages whose bodies are ``parsed`` already (see module docstring)."""
    n_per_search = first_pages(latest).select(*SEARCH_KEY, F.col("primary_results").alias("_n"))
    used = (join_dimension(latest, n_per_search, SEARCH_KEY)
            .where(planned_offset(F.col("offset"), F.col("_n"), page_size)))
    results = used.select(
        *PAGE_KEY, "_n",
        F.posexplode(F.expr("try_variant_get(parsed, '$[0].results', 'array<variant>')"))
        .alias("position", "_r"))
    kept = results.where(F.coalesce(F.col("_n") > page_size, F.lit(False))
                         | F.coalesce(F.col("position") < F.col("_n"), F.lit(True)))
    flat = kept.select(
        "search_date", "search_terms", "offset", F.col("position").cast("int").alias("position"),
        _field("$.id", "string").alias("id"),
        _field("$.title", "string").alias("title"),
        _field("$.condition", "string").alias("condition"),
        _field("$.currency_id", "string").alias("currency_id"),
        _field("$.price", "double").alias("price"),
        _field("$.original_price", "double").alias("original_price"),
        _field("$.installments.quantity", "int").alias("installments_quantity"),
        _field("$.installments.rate", "double").alias("installments_rate"),
        _field("$.tags", "array<string>").alias("tags"),
        _field("$.attributes", "array<struct<id string, value_name string>>").alias("attributes"),
        _field("$.seller.id", "bigint").cast("string").alias("seller_id"),
        _field("$.seller.nickname", "string").alias("seller_nickname"),
        _field("$.address.state_id", "string").alias("address_state_id"),
        _field("$.address.state_name", "string").alias("address_state_name"),
        _field("$.seller.seller_reputation.level_id", "string").alias("seller_reputation"),
        _field("$.shipping.store_pick_up", "boolean").alias("shipping_pick_up"),
        _field("$.shipping.free_shipping", "boolean").alias("shipping_free"),
        _field("$.shipping.logistic_type", "string").alias("shipping_logistic_type"),
    )
    # Folded from a column of their own: the fold looks at the list many times.
    return flat.withColumn("attributes", attributes_to_map("attributes"))


def flatten_search_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Flat listing rows of every landed search day whose first page is usable."""
    return flatten_parsed(latest_of(read_landings(pages, parsed=True)), page_size)


def as_snapshot_rows(flat: DataFrame) -> DataFrame:
    """Flat page rows in the archive's 20-column layout (seller_id back to a number)."""
    return flat.select(*[F.col(c).cast("bigint").alias(c) if c == "seller_id" else F.col(c)
                         for c in SNAPSHOT_COLUMNS])


def union_listing_history(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Archived snapshots and flattened pages as one history, tagged by ``source``."""
    archive = snapshots.select(*SNAPSHOT_COLUMNS).withColumn("source", F.lit("archive"))
    landed = as_snapshot_rows(flatten_search_pages(pages)).withColumn("source", F.lit("pages"))
    return archive.unionByName(landed)


def page_plan(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The offsets every landed search day needs, from its first page's primary_results."""
    return _planned_pages(read_landings(pages), page_size)


def _planned_pages(landings: DataFrame, page_size: int) -> DataFrame:
    firsts = first_pages(latest_of(landings))
    n = F.col("primary_results")
    last = F.when(n > page_size, F.floor(n / page_size) * page_size).otherwise(F.lit(0))
    return firsts.select(*SEARCH_KEY, F.explode(F.sequence(F.lit(0), last.cast("int"), F.lit(page_size)))
                         .alias("offset"), "primary_results")


def missing_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages still to fetch: planned pages with no usable landing, and failed first pages.

    ``last_status`` is the status of the page's latest landing (null if it never landed) and
    ``landings`` counts its landing rows, repeats included.
    """
    landings = read_landings(pages)
    history = landings.groupBy(*PAGE_KEY).agg(
        F.max_by("status", "landed_at").alias("last_status"),
        F.count(F.lit(1)).alias("landings"),
        F.max(F.col("usable").cast("int")).alias("_usable"),
    )
    planned = _planned_pages(landings, page_size).select(*PAGE_KEY)
    searches = landings.select(*SEARCH_KEY).distinct()
    first_needed = searches.withColumn("offset", F.lit(0))
    wanted = planned.unionByName(first_needed).distinct()
    joined = wanted.join(history, PAGE_KEY, "left")
    return (joined.where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
            .select(*PAGE_KEY, "last_status",
                    F.coalesce(F.col("landings"), F.lit(0)).cast("long").alias("landings")))


def results_per_search(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Results fetched per search day before cleaning, next to what its first page announced."""
    latest = latest_of(read_landings(pages, parsed=True))
    counts = flatten_parsed(latest, page_size).groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).alias("results"))
    firsts = first_pages(latest).select(*SEARCH_KEY, "paging_total", "primary_results")
    return (firsts.join(counts, SEARCH_KEY, "left")
            .select(*SEARCH_KEY, "paging_total", "primary_results",
                    F.coalesce(F.col("results"), F.lit(0)).cast("long").alias("results")))
