"""Benchmark overlap against plain windows."""

import re

import pytest

from pricewatch.llm.decontamination import find_overlap, remove_overlap

from .corpus import DOCS, documents, words


def split(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(text, items, length=13):
    own, hit, found = split(text), set(), set()
    for item, item_text in items:
        test = split(item_text)
        span = min(length, len(test))
        windows = {tuple(test[i:i + span]) for i in range(len(test) - span + 1)} if test and item is not None else set()
        for at in range(len(own) - span + 1):
            if tuple(own[at:at + span]) in windows:
                hit.update(range(at, at + span))
                found.add(item)
    return len(own), len(hit), sorted(found)


ITEMS = [(4, " ".join(words(3, 30)).upper()), (2, " ".join(words(99, 20))), (11, "Lorem4, dolor5"), (12, ""), (13, None), (None, "one"), (20, "字 X"), (4, "漢字 x")]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_same_as_plain_windows(spark, block_bytes):
    rows = documents()
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_overlap(spark.createDataFrame(rows, DOCS), items, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap["items"]) for r in got} == {r[0]: expected(r[1], ITEMS) for r in rows}
    assert sum(r.overlap.n_hit > 0 for r in got) > 4


def test_removal_keeps_the_rest(spark):
    test = " ".join(words(3, 13))
    rows = [(1, f"é {test}! " + "rest " * 400, "en", "s", 0), (2, test, "en", "s", 0), (3, None, None, None, None)]
    items = spark.createDataFrame([(1, test)], "item_id long, text string")
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "overlap")
    got = {r.doc_id: r.text for r in remove_overlap(docs, items).collect()}
    assert got == {1: "é ! " + "rest " * 400, 3: None}
    assert remove_overlap(docs, items.limit(0)).count() == 3
    assert remove_overlap(docs.limit(0), items).count() == 0
