"""Odd watchlist entries, patterns and JSON texts, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from pricewatch import schemas
from pricewatch.functions.text import exclusion_patterns, matches_any
from pricewatch.operators.bars import daily_bars, series_fetch_failures
from pricewatch.operators.cleaning import watchlist_entries
from pricewatch.operators.storage import on_days, read_history, write_partitioned
from pricewatch.sources.pages import latest_usable_pages, unusable_landings


def test_entries_that_differ_in_nulls_only(spark):
    rows = [("lamp", None, "a", None), ("lamp", [], "a", None), ("lamp", [], None, "a"), ("lamp", [None], "a", None)]
    entries = watchlist_entries(spark.createDataFrame(rows, "search_terms string, keywords array<string>, product_category string, product_name string"))
    assert entries.select("entry_id").distinct().count() == 4


def test_keywords_keep_their_own_groups(spark):
    cases = [(["(a)x", r"(b)\1"], "zbb", True), (["(a)x", r"(b)\1"], "zba", False), (["(?<n>c)d", "(?<n>e)f"], "ef", True),
             (["hot|red ", "[0-9] units"], "3 units", True), ([None], "x", False), ([], "x", False), (None, "x", False), (["x"], None, False)]
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "i int, k array<string>, t string, hit boolean")
    got = table.select("i", matches_any(F.col("t"), exclusion_patterns("k")).alias("got"), "hit").collect()
    assert [(r.i, r.got) for r in got] == [(r.i, r.hit) for r in got]


def test_json_with_repeated_keys_and_trailing_text(spark):
    page = '{"paging": {"primary_results": 1}, "paging": {"primary_results": 2}, "results": []}'
    bodies = [(200, page), (200, page + " xx"), (200, page + "," + page), (200, page[:30]), (500, "{}")]
    rows = [(dt.date(2026, 4, 13), "lamp", 50 * i, status, dt.datetime(2026, 4, 13), body) for i, (status, body) in enumerate(bodies)]
    pages = spark.createDataFrame(rows, schemas.SEARCH_PAGES)
    assert [(r.offset, r.primary_results) for r in latest_usable_pages(pages).collect()] == [(0, 2)]
    assert {r.offset: r.reason for r in unusable_landings(pages).collect()} == {50: "invalid_json", 100: "invalid_json", 150: "invalid_json", 200: "status_500"}


def test_a_bar_without_one_field(spark):
    bar = '{"Time Series (Daily)": {"2026-04-13": {"1. open": "5", "4. close": "6.5"}}}'
    series = spark.createDataFrame([("AB", dt.datetime(2026, 4, 14), bar), ("CD", dt.datetime(2026, 4, 14), bar + "}")], schemas.DAILY_SERIES)
    assert [(r.symbol, r.open, r.high, r.close) for r in daily_bars(series).collect()] == [("AB", 5.0, None, 6.5)]
    assert [(r.symbol, r.reason) for r in series_fetch_failures(series).collect()] == [("CD", "invalid_json")]


def test_only_wanted_days_are_read(spark, tmp_path):
    rows = [(dt.date(2026, 4, day), name, 1, 1.0, 1.0, 1.0) for day in range(1, 9) for name in ("b", "a")]
    write_partitioned(spark.createDataFrame(rows, schemas.PRICE_ANALYSIS), str(tmp_path / "t"))
    some = on_days(read_history(spark, str(tmp_path / "t"), schemas.PRICE_ANALYSIS), [dt.date(2026, 4, 3)])
    assert some.count() == 2 and len(some.inputFiles()) >= 1
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "2026-04-03" in plan.split("PartitionFilters: ")[1].split("]")[0]
