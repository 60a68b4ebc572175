"""Guarded loads and streams: a second load changes nothing, and a stream ends like the batch job."""

from __future__ import annotations

import datetime as dt

from pricewatch import jobs, schemas
from pricewatch.operators import storage
from pricewatch.operators.flatten import flatten_search_pages
from pricewatch.sources.tables import read_search_pages


def _summary_rows(spark, day, terms):
    return spark.createDataFrame([(day, t, 1, 1.0, 1.0, 1.0) for t in terms], schemas.PRICE_ANALYSIS)


def test_guard_skips_whole_batch_and_second_load(spark, warehouse):
    path = f"{warehouse}/price_analysis"
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    first = storage.guarded_append(spark, _summary_rows(spark, d1, ["a"]), path, schemas.PRICE_ANALYSIS)
    assert first.loaded and first.rows == 1
    both = _summary_rows(spark, d1, ["b"]).unionByName(_summary_rows(spark, d2, ["b"]))
    skipped = storage.guarded_append(spark, both, path, schemas.PRICE_ANALYSIS)
    assert not skipped.loaded
    new_only = storage.guarded_append(spark, both, path, schemas.PRICE_ANALYSIS, mode="new_keys")
    assert new_only.rows == 1
    again = storage.guarded_append(spark, both, path, schemas.PRICE_ANALYSIS, mode="new_keys")
    assert again.rows == 0
    stored = storage.read_history(spark, path, schemas.PRICE_ANALYSIS).collect()
    assert sorted((r.search_date, r.search_terms) for r in stored) == [(d1, "a"), (d2, "b")]


def test_upsert_and_dedupe_touch_only_their_keys(spark, warehouse):
    path = f"{warehouse}/price_analysis"
    d1 = dt.date(2026, 1, 1)
    rows = _summary_rows(spark, d1, ["a", "a", "b"])
    storage.copy_table(rows, path)
    assert storage.dedupe(spark, path, schemas.PRICE_ANALYSIS) == 1
    storage.upsert(spark, spark.createDataFrame([(d1, "b", 5, 2.0, 2.0, 2.0)], schemas.PRICE_ANALYSIS),
                   path, schemas.PRICE_ANALYSIS)
    got = sorted((r.search_terms, r["count"]) for r in storage.read_history(spark, path, schemas.PRICE_ANALYSIS).collect())
    assert got == [("a", 1), ("b", 5)]


def test_daily_run_twice_appends_once(spark, data_root, warehouse):
    folder = f"{data_root}/sf0.001"
    first = jobs.daily_price_history_run_job(spark, folder, warehouse=warehouse).count()
    pf = storage.read_history(spark, f"{warehouse}/products_filtered", schemas.PRODUCTS_FILTERED).count()
    from pricewatch.plans import daily

    daily.daily_price_history_run(spark, jobs._pages(spark, folder), jobs._watchlist(spark, folder), warehouse)
    assert storage.read_history(spark, f"{warehouse}/price_analysis", schemas.PRICE_ANALYSIS).count() == first
    assert storage.read_history(spark, f"{warehouse}/products_filtered", schemas.PRODUCTS_FILTERED).count() == pf


def test_unfinished_loads_stay_invisible(spark, warehouse):
    path, day, next_day = f"{warehouse}/price_analysis", dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    read = lambda: sorted((r.search_date, r.search_terms) for r in storage.read_history(spark, path, schemas.PRICE_ANALYSIS).collect())
    storage.write_partitioned(_summary_rows(spark, day, ["a"]), path)
    storage.store_rows(_summary_rows(spark, next_day, ["x"]), path)  # stopped before it was finished
    assert read() == [(day, "a")]
    retried = storage.guarded_append(spark, _summary_rows(spark, next_day, ["x", "y"]), path, schemas.PRICE_ANALYSIS)
    assert retried.loaded and read() == [(day, "a"), (next_day, "x"), (next_day, "y")]
    storage.write_partitioned(_summary_rows(spark, next_day, ["z"]), path, [day, next_day])
    assert read() == [(next_day, "z")]
    storage.write_partitioned(_summary_rows(spark, next_day, []), path, [next_day])
    assert read() == []
