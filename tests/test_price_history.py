"""Summaries from price histograms against the long way round, on invented listings."""

import random
import statistics

import pytest

from pricewatch.operators.cleaning import clean_listings
from pricewatch.operators.price_history import cleaning_rule_effects, price_history
from pricewatch.operators.summary import price_summary
from pricewatch.schemas import WATCHLIST
from tests.test_cleaning_rules import _listings

ENTRIES = [("s", ["pack"], "c", "n")] * 2 + [("s", None, "c", "m"), ("t", ["kit", "pack"], "c", "n")]
RULES = {
    "condition": lambda r, words: r["condition"] != "new",
    "keywords": lambda r, words: any(w in r["title"].lower() for w in words or []),
    "shipping": lambda r, words: bool(r["shipping_free"]) and r["price"] is not None and r["price"] < 8000,
    "interest_free": lambda r, words: r["installments_rate"] == 0,
}


def invented(seed, n=240):
    pick = random.Random(seed)
    return [{"search_terms": pick.choice("sst"), "condition": pick.choice(["new"] * 5 + ["used", None]), "title": pick.choice(["Lamp", "Lamp", "Lamp PACK", "kit lamp"]),
             "price": pick.choice([None, 7000.0, 9000.0, 9000.5, 9100.0, 9200.25, 90000.0]), "shipping_free": pick.choice([True, False, None]),
             "installments_rate": pick.choice([0.0, 10.0, 12.0, None])} for _ in range(n)]


def plain_summary(rows, left_out=None):
    """count, median and min per search by plain loops; None without any listing."""
    found = {}
    for terms, words, _, _ in ENTRIES:
        kept = [r["price"] for r in rows if r["search_terms"] == terms and not any(rule(r, words) for name, rule in RULES.items() if name != left_out)]
        prices = [p for p in kept if p is not None]
        if len(prices) > 1 and left_out != "price_band":
            middle, reach = statistics.median(prices), 2 * statistics.stdev(prices)
            kept = [p for p in kept if p is None or middle - reach <= p <= middle + reach]
        found.setdefault(terms, []).extend(kept)
    out = {}
    for terms, kept in found.items():
        prices = [p for p in kept if p is not None]
        if kept:
            out[terms] = (len(prices), statistics.median(prices) if prices else None, min(prices, default=None))
    return out


def test_history_equals_the_summary_of_cleaned_listings(spark):
    listings, watchlist = _listings(spark, invented(1)), spark.createDataFrame(ENTRIES, WATCHLIST)
    got = sorted(map(tuple, price_history(listings, watchlist).collect()))
    assert got == sorted(map(tuple, price_summary(clean_listings(listings, watchlist)).collect()))
    assert {r[1]: (r[2], r[4], r[5]) for r in got} == plain_summary(invented(1))


@pytest.mark.parametrize("rows", [invented(2), invented(3, 12), [{"condition": "used"}, {"condition": "used", "installments_rate": 0.0}], [{"price": None}]])
def test_each_rule_left_out(spark, rows):
    full = [{"search_terms": "s", "condition": "new", "title": "Lamp", "price": 9000.0, "shipping_free": False, "installments_rate": 5.0, **r} for r in rows]
    got = cleaning_rule_effects(_listings(spark, full), spark.createDataFrame(ENTRIES, WATCHLIST)).collect()
    base, expected = plain_summary(full), {}
    for rule in (*RULES, "price_band"):
        for terms, without in plain_summary(full, rule).items():
            expected[terms, rule] = (*base.get(terms, (0, None, None)), *without)
    assert {(r.search_terms, r.rule): tuple(r)[3:9] for r in got} == expected
    for r in got:
        assert r.median_change_pct == (None if r.median is None or r.median_without is None else pytest.approx(100 * (r.median_without / r.median - 1)))
