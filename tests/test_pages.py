"""Landed pages: flattening checked against a plain-Python reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

from pyspark.sql.types import StructType

from pricewatch.jobs import flatten_search_pages_job, search_requests_job
from pricewatch.operators.flatten import flatten_search_pages, missing_pages, page_plan, results_per_search, union_listing_history
from pricewatch.operators.storage import read_history
from pricewatch.plans.daily import write_snapshot_stages
from pricewatch.schemas import SEARCH_PAGES, WATCHLIST
from pricewatch.sources.pages import bad_page_bodies, latest_of, parse_landings, read_landings
from pricewatch.sources.tables import read_search_pages


def _python_flatten(rows):
    usable = {}
    for r in rows:
        if r.status != 200:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("paging"), dict) or not isinstance(body.get("results"), list):
            continue
        key = (r.search_date, r.search_terms, r.offset)
        if key not in usable or r.landed_at > usable[key][0]:
            usable[key] = (r.landed_at, body)
    out = []
    for (day, terms, offset), (_, body) in usable.items():
        first = usable.get((day, terms, 0))
        if first is None:
            continue
        n = first[1]["paging"].get("primary_results")
        planned = offset == 0 or (n is not None and n > 50 and offset % 50 == 0 and 0 < offset <= (n // 50) * 50)
        if not planned:
            continue
        for pos, res in enumerate(body["results"]):
            if n is not None and n <= 50 and pos >= n:
                continue
            attrs = {}
            for a in res.get("attributes") or []:
                if a.get("id") is not None:
                    attrs[a["id"]] = a.get("value_name")
            seller = res.get("seller") or {}
            price = res.get("price")
            out.append((day, terms, offset, pos, res.get("id"), None if price is None else float(price),
                        str(seller["id"]) if seller.get("id") is not None else None,
                        json.dumps(attrs, sort_keys=True), (res.get("installments") or {}).get("rate")))
    return sorted(out, key=repr)


def test_flatten_matches_python_reading(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = [(r.search_date, r.search_terms, r.offset, r.position, r.id, r.price, r.seller_id,
            json.dumps(r.attributes, sort_keys=True) if r.attributes is not None else None, r.installments_rate)
           for r in flatten_search_pages_job(spark, folder).collect()]
    rows = read_search_pages(spark, f"{folder}/search_pages.parquet").collect()
    assert sorted(got, key=repr) == _python_flatten(rows)


def test_paging_edges_and_repeated_attributes(spark):
    import datetime as dt

    def body(n, results, offset=0):
        return json.dumps({"paging": {"total": 999, "primary_results": n, "offset": offset, "limit": 50}, "results": results})

    day, t = dt.date(2026, 4, 13), dt.datetime(2026, 4, 13, 10)
    res = [{"id": f"A{i}", "price": 1, "attributes": [{"id": "a", "value_name": "1"}, {"id": "b", "value_name": None},
                                                       {"id": "a", "value_name": "2"}]} for i in range(3)]
    rows = [(day, f"n{n}", 0, 200, t, body(n, res)) for n in (0, 50, 51, 100, 119)]
    rows += [(day, "n2", 0, 200, t, body(2, res)), (day, "bad", 0, 200, t, '{"paging": 1, "results": []}'),
             (day, "trunc", 0, 200, t, '{"paging": {"primary_results": 3}, "res')]
    pages = spark.createDataFrame(rows, SEARCH_PAGES)
    plan = {}
    for r in page_plan(pages).collect():
        plan.setdefault(r.search_terms, []).append(r.offset)
    assert {k: sorted(v) for k, v in plan.items()} == {
        "n0": [0], "n50": [0], "n51": [0, 50], "n100": [0, 50, 100], "n119": [0, 50, 100], "n2": [0]}
    flat = flatten_search_pages(pages).collect()
    assert sorted(r.id for r in flat if r.search_terms == "n2") == ["A0", "A1"]
    assert not [r for r in flat if r.search_terms == "n0"]
    assert flat[0].attributes == {"a": "2", "b": None}
    reasons = {r.search_terms: r.reason for r in bad_page_bodies(pages).collect()}
    assert reasons == {"bad": "no_paging", "trunc": "invalid_json"}


def test_search_requests_percent_encode_utf8(spark, data_root):
    got = {r.search_terms: r for r in search_requests_job(spark, f"{data_root}/sf0.01").collect()}
    for terms, r in got.items():
        assert r.query == urllib.parse.quote(terms, safe="-._~")
        assert (r.site_id, r.limit, r.offset) == ("SXA", 50, 0)


def _landings(spark):
    """Invented landings: a search of three pages, one whose first page failed, and one with few results."""
    def body(total, primary, results):
        return json.dumps({"paging": {"total": total, "primary_results": primary}, "results": [{"id": f"L{i}", "seller": {"id": 7}} for i in range(results)]})

    landed = [("a", 0, 500, 1, "{}"), ("a", 0, 200, 2, body(200, 120, 2)), ("a", 0, 200, 2, body(200, 120, 2)), ("a", 50, 500, 1, "{}"), ("a", 50, 429, 3, "{}"),
              ("a", 100, 200, 1, body(0, 0, 2)), ("a", 100, 200, 2, "{broken"), ("a", 150, 200, 1, body(0, 0, 4)), ("b", 0, 500, 1, "{}"), ("c", 0, 200, 1, body(9, 3, 5))]
    names = ("search_terms", "offset", "status", "landed_at", "body")
    rows = [{**dict(zip(names, r)), "search_date": dt.date(2026, 4, 13), "landed_at": dt.datetime(2026, 4, 13, r[3])} for r in landed]
    return spark.createDataFrame([tuple(r[f] for f in SEARCH_PAGES.fieldNames()) for r in rows], SEARCH_PAGES)


def test_planned_pages_without_a_usable_landing_are_missing(spark):
    got = missing_pages(_landings(spark)).collect()
    assert sorted((r.search_terms, r.offset, r.last_status, r.landings) for r in got) == [("a", 50, 429, 2), ("b", 0, 500, 1)]


def test_results_are_counted_on_planned_pages(spark):
    got = results_per_search(_landings(spark)).collect()
    assert sorted((r.search_terms, r.paging_total, r.primary_results, r.results) for r in got) == [("a", 200, 120, 4), ("c", 9, 3, 3)]


def test_history_joins_archive_and_pages(spark, small):
    archive = spark.read.parquet(f"{small}/listing_snapshots.parquet")
    got = union_listing_history(archive, _landings(spark))
    assert {r["source"]: r["count"] for r in got.groupBy("source").count().collect()} == {"archive": archive.count(), "pages": 7}
    assert {r.seller_id for r in got.where("source = 'pages'").collect()} == {7}


def test_raw_stage_has_results_as_they_landed(spark, warehouse):
    """Texts are copied from the body, so fields keep their order, except where a copy would change a value."""
    usual = ['{"id":"L1","price":10.5,"extra":{"z":[1,null],"a":"\u00e1"}}', '{"id":"L2"}']
    unusual = {"long": ['{"id":"L3","price":0.12345678901234567890}'], "odd": ['"L4"', "null", "[1,2]"]}
    landed = [(dt.date(2026, 4, 13), terms, 0, 200, dt.datetime(2026, 4, 13, 9), '{"paging": {"primary_results": 9}, "results": [%s]}' % ", ".join(results))
              for terms, results in {"usual": usual, **unusual}.items()]
    watchlist = spark.createDataFrame([], WATCHLIST)
    latest = latest_of(read_landings(spark.createDataFrame(landed, SEARCH_PAGES), parsed=True, body=True))
    write_snapshot_stages(latest, watchlist, warehouse, [dt.date(2026, 4, 13)])
    stage = "search_date date, search_terms string, offset int, position int, result string"
    got = {}
    for row in read_history(spark, f"{warehouse}/stages/raw", StructType.fromDDL(stage)).orderBy("position").collect():
        got.setdefault(row.search_terms, []).append(row.result)
    assert got["usual"] == usual
    assert got["odd"] == unusual["odd"] and got["long"] == ['{"id":"L3","price":0.1234567890123456789}']


def test_bodies_and_attributes_are_parsed_once(spark):
    """Parsing is most of the work on landed pages; a plan that names it twice does it twice."""
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    parsed = plan(parse_landings(_landings(spark)).select("reason", "usable"))
    assert parsed.count("parse_json") + parsed.count("parseJson") == 1
    assert plan(flatten_search_pages(_landings(spark))).count("$.attributes") == 1
