"""Price signals and reports, with results worked out by hand."""

import datetime as dt

import pytest

from pricewatch import schemas
from pricewatch.operators.bars import adjusted_daily_returns
from pricewatch.operators.cleaning import price_band_report
from pricewatch.operators.offers import category_price_index, discount_check, record_low_offers
from pricewatch.plans.daily import daily_load_report

OFFERS = "product_category string, search_terms string, id string, search_date date, price double"


def day(n):
    return dt.date(2026, 4, n)


def test_index_compares_listings_seen_on_both_days(spark):
    rows = [("home", "lamp", "a", day(1), 10.0), ("home", "lamp", "b", day(1), 10.0), ("home", "lamp", "b", day(1), 12.0),
            ("home", "lamp", "a", day(2), 20.0), ("home", "lamp", "b", day(2), 20.0), ("home", "lamp", "c", day(2), 1.0),
            ("home", "lamp", "d", day(4), 5.0), ("home", "lamp", "a", day(5), 40.0), ("home", "lamp", "d", day(5), 2.5),
            (None, "sofa", "a", day(1), 3.0), (None, "sofa", "a", day(3), 6.0), (None, "sofa", None, day(2), 6.0), (None, "sofa", "e", day(2), 0.0)]
    got = sorted(category_price_index(spark.createDataFrame(rows, OFFERS)).collect(), key=lambda r: (r.product_category or "", r.search_date))
    assert [(r.search_date.day, r.prev_date and r.prev_date.day, r.matched) for r in got] == [(1, None, 0), (3, 1, 1), (1, None, 0), (2, 1, 2), (4, 2, 0), (5, 4, 1)]
    assert [r.relative for r in got] == [None, pytest.approx(2), None, pytest.approx(2), None, pytest.approx(0.5)]
    assert [r.price_index for r in got] == pytest.approx([100, 200, 100, 200, 200, 100])


def test_record_lows_beat_all_earlier_days(spark):
    rows = [("c", "lamp", "a", day(2), 9.0), ("c", "lamp", "a", day(3), 8.0), ("c", "lamp", "b", day(4), 8.0), ("c", "lamp", "b", day(5), 7.0),
            ("c", "lamp", "b", day(5), 7.5), ("c", "lamp", "c", day(5), 7.9), ("c", "lamp", None, day(5), 1.0), ("c", "sofa", "a", day(5), 1.0)]
    stored = [(day(1), "lamp", 1, 8.5, 8.5, 8.5)] * 2 + [(day(1), "sofa", 0, None, None, None)]
    got = record_low_offers(spark.createDataFrame(rows, OFFERS), spark.createDataFrame(stored, schemas.PRICE_ANALYSIS)).collect()
    assert sorted((r.search_date.day, r.id, r.price, r.previous_low, r.previous_low_date.day) for r in got) == [
        (3, "a", 8.0, 8.5, 1), (5, "b", 7.0, 8.0, 4), (5, "c", 7.9, 8.0, 4)]


def test_returns_stay_within_one_fetch(spark):
    old, new = dt.datetime(2026, 4, 3), dt.datetime(2026, 4, 4)
    rows = [("AB", old, day(1), 10.0), ("AB", old, day(2), 11.0), ("AB", new, day(2), 5.0), ("AB", new, day(3), None), ("AB", new, day(4), 6.0),
            ("CD", old, day(1), 0.0), ("CD", old, day(2), 1.0)]
    got = adjusted_daily_returns(spark.createDataFrame(rows, "symbol string, fetched_at timestamp_ntz, bar_date date, adj_close double")).collect()
    assert sorted((r.symbol, r.bar_date.day, r.fetched_at.day, r.prev_date.day, r.return_pct) for r in got) == [
        ("AB", 2, 3, 1, pytest.approx(10)), ("AB", 4, 4, 2, pytest.approx(20)), ("CD", 2, 3, 1, None)]


def test_band_report_counts_what_the_band_saw(spark):
    prices = [100.0] * 8 + [200.0, None]
    rows = [(day(1), "lamp", f"x{i}", "new" if i else "used", p) for i, p in enumerate([1.0, *prices])] + [(day(2), "lamp", "y", "new", 5.0), (day(3), "lamp", "z", "new", None)]
    known = ("search_date", "search_terms", "id", "condition", "price")
    listings = spark.createDataFrame([tuple(dict(zip(known, r)).get(f) for f in schemas.LISTING_SNAPSHOTS.fieldNames()) for r in rows], schemas.LISTING_SNAPSHOTS)
    watchlist = spark.createDataFrame([("lamp", None, "c", "n"), ("lamp", [], "c", "n"), ("lamp", [], "c", "n")], schemas.WATCHLIST)
    got = price_band_report(listings, watchlist).collect()
    assert sorted((r.search_date.day, r.keywords is None) for r in got) == [(d, k) for d in (1, 2, 3) for k in (False, False, True)]
    counts = {(r.search_date.day, r.rows_in, r.prices, r.band_median, r.rows_below, r.rows_above, r.rows_out) for r in got}
    assert counts == {(1, 10, 9, 100.0, 0, 1, 9), (2, 1, 1, 5.0, 0, 0, 1), (3, 1, 0, None, 0, 0, 1)}
    assert [r.upper for r in got if r.search_date == day(1)] == pytest.approx([100 + 2 * 100 / 3] * 3)
    assert all(r.lower is None and r.band_std is None for r in got if r.search_date != day(1))


def test_discounts_are_held_against_earlier_prices(spark):
    rows = [("a", day(1), 100.0, None), ("a", day(1), 90.0, None), ("a", day(2), 80.0, 100.0), ("a", day(2), 85.0, 99.0), ("a", day(2), 120.0, 110.0),
            ("a", day(4), 70.0, 150.0), ("a", day(5), 70.0, 70.0), ("b", day(3), 5.0, 10.0), ("b", day(3), 5.0, 10.0), ("c", day(1), 0.0, None),
            ("c", day(2), 1.0, 2.0), (None, day(1), 1.0, 2.0), ("d", day(1), None, 2.0)]
    got = discount_check(spark.createDataFrame(rows, "id string, search_date date, price double, original_price double")).collect()
    assert sorted((r.id, r.search_date.day, *tuple(r)[2:]) for r in got) == [
        ("a", 2, 80.0, 100.0, 20.0, 1, 100.0, 20.0, True), ("a", 4, 70.0, 150.0, pytest.approx(160 / 3), 2, 120.0, pytest.approx(125 / 3), False),
        ("b", 3, 5.0, 10.0, 50.0, 0, None, None, None), ("c", 2, 1.0, 2.0, 50.0, 1, 0.0, None, False)]
