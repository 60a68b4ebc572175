"""Repeated passages against a plain dictionary of windows."""

import re

import pytest

from pricewatch.llm.substring_dedup import remove_repeated_passages

from .corpus import DOCS, documents


def expected(rows, length=13):
    split = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][at:at + length]), i)
    out = {}
    for i, own in split.items():
        gone = set()
        for at in range(len(own) - length + 1):
            if first[tuple(own[at:at + length])] < i:
                gone.update(range(at, at + length))
        out[i] = (len(own), len(gone), [w for at, w in enumerate(own) if at not in gone])
    return out


@pytest.mark.parametrize("shard_bytes", [500, 8 << 20])
def test_same_as_plain_windows(spark, shard_bytes):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = remove_repeated_passages(docs, shard_bytes=shard_bytes).collect()
    assert {r.doc_id: (r.kept.n_words, r.kept.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.kept.text)) for r in got} == expected(rows)
    assert sum(r.kept.n_removed > 0 for r in got) > 5


def test_odd_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeated_passages(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text, "en", "s", 0), (2, text, "en", "s", 0), (2, text, "en", "s", 0), (5, text, None, None, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "kept")).collect()
    assert sorted((r.doc_id or 0, r.kept.n_removed) for r in got) == [(0, 0), (2, 0), (2, 0), (5, 20)]
