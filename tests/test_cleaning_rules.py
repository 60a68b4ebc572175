"""Hand-written cases for each cleaning rule and the price band."""

from __future__ import annotations

from pricewatch import jobs
from pricewatch.operators import price_history
from pricewatch.operators.cleaning import clean_listings, cleaning_funnel, keyword_hit_counts, staged_listings
from pricewatch.schemas import LISTING_SNAPSHOTS, WATCHLIST

BASE = dict(search_date=None, search_terms="s", id="X1", title="Cubierta Ruta", condition="new", currency_id="ARS",
            price=10000.0, original_price=None, installments_quantity=3, installments_rate=50.0, tags=["a"],
            attributes={"A": "1", "B": None}, seller_id=7, seller_nickname="N", address_state_id="RG-01",
            address_state_name="Río", seller_reputation=None, shipping_pick_up=False, shipping_free=False,
            shipping_logistic_type="x")


def _listings(spark, changes):
    import datetime as dt

    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, id=f"X{i}", search_date=dt.date(2026, 3, 2))
        r.update(ch)
        rows.append(tuple(r[f.name] for f in LISTING_SNAPSHOTS.fields))
    return spark.createDataFrame(rows, LISTING_SNAPSHOTS)


def _watch(spark, keywords, copies=1, terms="s"):
    return spark.createDataFrame([(terms, keywords, "cat", "name")] * copies, WATCHLIST)


def _kept(spark, changes, keywords=None, copies=1):
    df = clean_listings(_listings(spark, changes), _watch(spark, keywords, copies))
    return sorted(r.id for r in df.collect())


def test_condition_is_case_sensitive_and_null_dropped(spark):
    assert _kept(spark, [{"condition": "new"}, {"condition": "New"}, {"condition": "used"}, {"condition": None}]) == ["X0"]


def test_keywords_are_unanchored_regexes_on_lower_cased_titles(spark):
    cases = [{"title": "Par De Cubiertas"}, {"title": "Para ruta"}, {"title": "Cassette"}, {"title": "abc"},
             {"title": "CÁMARA"}, {"title": None}, {"title": "kit grande"}]
    kept = _kept(spark, cases, ["par ", "set", "a.c", "KIT", "cámara"])
    assert kept == ["X1", "X5", "X6"]


def test_empty_or_null_keywords_drop_nothing(spark):
    assert _kept(spark, [{"title": "a"}, {"title": "b"}], []) == ["X0", "X1"]
    assert _kept(spark, [{"title": "a"}], None) == ["X0"]
    assert _kept(spark, [{"title": "a"}], [None]) == ["X0"]


def test_subsidised_shipping_threshold_is_strict(spark):
    cases = [{"price": 7999.99, "shipping_free": True}, {"price": 8000.0, "shipping_free": True},
             {"price": None, "shipping_free": True}, {"price": 10.0, "shipping_free": None}]
    assert _kept(spark, cases) == ["X1", "X2", "X3"]


def test_interest_free_plan_only_rate_zero(spark):
    cases = [{"installments_rate": 0.0}, {"installments_rate": 104.06}, {"installments_rate": None}]
    assert _kept(spark, cases) == ["X1", "X2"]


def test_band_keeps_edges_single_rows_and_null_prices(spark):
    assert _kept(spark, [{"price": 5.0}]) == ["X0"]
    assert _kept(spark, [{"price": 0.0}, {"price": 0.0}, {"price": 0.0}, {"price": 4.0}]) == ["X0", "X1", "X2", "X3"]
    assert _kept(spark, [{"price": 3.0}, {"price": 3.0}, {"price": None}]) == ["X0", "X1", "X2"]


def test_band_drops_far_prices(spark):
    prices = [9733.29, 10200, 10248.8, 10450, 11033, 15239.99, 22000]
    kept = _kept(spark, [{"price": float(p)} for p in prices])
    assert kept == ["X0", "X1", "X2", "X3", "X4", "X5"]


def test_copied_entry_doubles_rows_but_not_the_band(spark):
    prices = [9733.29, 10200, 10248.8, 10450, 11033, 15239.99, 22000]
    kept = _kept(spark, [{"price": float(p)} for p in prices], copies=2)
    assert kept == sorted(["X0", "X1", "X2", "X3", "X4", "X5"] * 2)


def test_encoding_of_kept_rows(spark):
    import json

    row = clean_listings(_listings(spark, [{}]), _watch(spark, [])).first()
    assert row.seller_id == "7" and row.original_price == 10000.0
    assert json.loads(row.tags) == ["a"] and json.loads(row.attributes) == {"A": "1", "B": None}
    assert (row.product_category, row.product_name) == ("cat", "name")


def test_funnel_law_and_keyword_counts(spark):
    cases = [{"condition": "used"}, {"title": "kit x"}, {"price": 10.0, "shipping_free": True},
             {"installments_rate": 0.0}, {}, {}]
    listings, watch = _listings(spark, cases), _watch(spark, ["kit", "zzz"])
    f = cleaning_funnel(listings, watch).first()
    assert (f.rows_in, f.dropped_condition, f.dropped_keywords, f.dropped_shipping, f.dropped_interest_free,
            f.dropped_outliers, f.rows_kept) == (6, 1, 1, 1, 1, 0, 2)
    hits = {r.keyword: r.matched_rows for r in keyword_hit_counts(listings, watch).collect()}
    assert hits == {"kit": 1, "zzz": 0}
    stages = {r.id: r.dropped_by for r in staged_listings(listings, watch).collect()}
    assert stages["X0"] == "condition" and stages["X4"] is None


def test_prices_are_joined_before_they_multiply(spark, small, monkeypatch):
    """A price stands once per rule only where it is counted: no stored histogram and no join shuffles these rows."""
    joined = []
    around = price_history.bands_around

    def seen(prices, keys, k):
        joined.append(prices._jdf.queryExecution().optimizedPlan().toString())
        return around(prices, keys, k)

    monkeypatch.setattr(price_history, "bands_around", seen)
    jobs.cleaning_rule_effects_job(spark, small)
    [plan] = joined
    assert plan.index("Generate explode") < plan.index("Join")  # the join is below
