"""The page fetch against a made-up marketplace, and the watchlist file."""

import datetime as dt
import json

import pytest

from pricewatch import schemas
from pricewatch.plans.daily import PA, PF, daily_run_from_fetch, table_path
from pricewatch.operators.storage import read_history
from pricewatch.sources.tables import read_watchlist_json

DAY = dt.date(2026, 4, 13)
WATCHLIST = "search_terms string, keywords array<string>, product_category string, product_name string"


def body(n, offset=0, results=2):
    listing = lambda i: {"id": f"SXA{offset}{i}", "title": "Lamp", "condition": "new", "price": 10.0 + i, "seller": {"id": 1}, "shipping": {}}
    return json.dumps({"paging": {"primary_results": n, "offset": offset}, "results": [listing(i) for i in range(results)]})


def landing(terms, offset, answer, minute):
    return DAY, terms, offset, answer[0], dt.datetime(2026, 4, 13, 9, minute), answer[1]


FAILED, CUT = (500, "{}"), (200, body(60)[:40])
LOG = {("fine", 0): [(200, body(120))], ("fine", 50): [(200, body(120, 50, 3))], ("fine", 100): [FAILED, (200, body(120, 100))],
       ("fourth", 0): [FAILED, CUT, (429, "{}"), (200, body(50)), (200, body(99))], ("never", 0): [FAILED] * 5, ("silent", 0): [CUT], ("exact", 0): [(200, body(100))]}
REPORT = [("exact", 0, 1, 200, 2), ("exact", 50, 1, None, None), ("exact", 100, 1, None, None), ("fine", 0, 1, 200, 2), ("fine", 50, 1, 200, 3), ("fine", 100, 1, 500, None),
          ("fourth", 0, 4, 200, 2), ("never", 0, 4, 500, None), ("silent", 0, 4, None, None), ("unknown", 0, 4, None, None)]


@pytest.fixture()
def recorded(spark):
    rows = [landing(terms, offset, answer, i) for (terms, offset), answers in LOG.items() for i, answer in enumerate(answers)]
    pages = spark.createDataFrame(rows + rows[:4], schemas.SEARCH_PAGES)
    names = sorted({terms for terms, _ in LOG} | {"unknown"})
    return pages, spark.createDataFrame([(name, None, "c", name) for name in [*names, "fine"]], WATCHLIST)


def test_watchlist_file(spark, tmp_path):
    file = tmp_path / "watchlist.json"
    file.write_text('[\n {"name": " Lámpara \\"x\\"", "searchTerms": "l\\u00e1mpara",\n  "keywords": ["Pack ", "b"], "other": {}},\n {"searchTerms": "b", "keywords": [], "category": null}, {}]', encoding="utf-8")
    assert [tuple(r) for r in read_watchlist_json(spark, str(file)).collect()] == [
        ("lámpara", ["Pack ", "b"], None, ' Lámpara "x"'), ("b", [], None, None), (None, None, None, None)]
    for wrong in ('[{"searchTerms": "a"} {"searchTerms": "b"}]', '{"searchTerms": "a"}', "[] []", ""):
        file.write_text(wrong)
        with pytest.raises(ValueError):
            read_watchlist_json(spark, str(file))
