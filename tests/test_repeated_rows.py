"""Repeated listings: rows are told apart by every column, without shuffling them whole."""

from __future__ import annotations

import datetime as dt

from pricewatch.operators.history import repeated_listing_rows
from pricewatch.schemas import LISTING_SNAPSHOTS


def _rows(spark, *listings):
    names = LISTING_SNAPSHOTS.fieldNames()
    base = {"search_date": dt.date(2026, 4, 13), "search_terms": "a", "seller_id": 1, "shipping_free": True, "title": "t"}
    return spark.createDataFrame([tuple({**base, **x}.get(n) for n in names) for x in listings], LISTING_SNAPSHOTS)


def test_rows_are_compared_by_every_column(spark):
    table = _rows(spark, {"id": "once"}, {"id": "copy", "price": 0.0}, {"id": "copy", "price": -0.0},
                  {"id": "null", "tags": None}, {"id": "null", "tags": []}, {"id": "null", "price": 1.0}, {"id": "null", "original_price": 1.0},
                  {"id": "map", "attributes": {"x": "1", "y": None}}, {"id": "map", "attributes": {"y": None, "x": "1"}})
    got = {r.id: (r["rows"], r.distinct_rows, r.distinct_prices) for r in repeated_listing_rows(table).collect()}
    assert got == {"copy": (2, 1, 1), "null": (4, 4, 1), "map": (2, 1, 0)}


def test_no_row_is_shuffled_whole(spark):
    """Titles and attributes are the bulk of a listing; they stay where they are read."""
    plan = repeated_listing_rows(_rows(spark, {"id": "x"}))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Expand" not in plan  # no row is repeated to count its distinct values
