"""Targets and mixed tokens of invented sources, one with a third of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from pricewatch.llm.source_mixing import capped_targets, mix_sources


def plain_targets(sources, total, most=2):
    left, out = dict(sources), {}
    while left:
        weight = sum(w for _, w in left.values())
        full = {s for s, (size, w) in left.items() if total * w / weight > most * size}
        for s in full or list(left):
            size, w = left.pop(s)
            out[s] = most * size if full else total * w / weight
        total -= sum(out[s] for s in full)
    return out


@pytest.mark.parametrize("total", [100, 900, 1500, 1999])
def test_excess_is_shared_again(spark, total):
    sources = {None: (100, 3), "a": (600, 1), "b": (50, 2), "c": (250, 1)}
    table = spark.createDataFrame([(s, *x) for s, x in sources.items()], "source string, size long, weight int")
    got = {r.source: r.target for r in capped_targets(table, F.lit(total)).collect()}
    assert got == pytest.approx(plain_targets(sources, total))


def test_tokens_come_near_the_targets(spark):
    pick = random.Random(4)
    rows = [(i, "hot" if i % 3 == 0 else pick.choice(["a", "b", None]), 40 if i % 3 == 0 else int(pick.lognormvariate(4, 1))) for i in range(3000)]
    rows += [(None, "a", 10), (7, "b", 12), (7, "b", 12), (5000, "a", 0), (5001, "none", 30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words int")
    total = {s: sum(r[2] for r in rows if r[1] == s) for s in ("hot", "a", "b", None)}
    goals = {"hot": 0.3 * total["hot"], "a": 2.0 * total["a"], "b": 1.4 * total["b"], None: 0.0}
    targets = spark.createDataFrame(list(goals.items()), "source string, target double")
    mix = mix_sources(docs.repartition(6), targets, F.col("words")).collect()
    assert len(mix) == len(rows) and all(0 <= r.copies <= 2 for r in mix)
    for source, goal in goals.items():
        assert sum(r.copies * r.size for r in mix if r.source == source) == pytest.approx(goal, rel=0.01)
    assert sum(r.copies for r in mix if r.source == "none") == 0
    again = mix_sources(docs.repartition(3), targets, F.col("words")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    assert mix_sources(docs.limit(0), targets, F.col("words")).count() == 0


def test_sources_of_few_documents_meet_their_targets(spark):
    pick = random.Random(9)
    rows = [(i, f"s{i % 40}", int(pick.lognormvariate(5, 1.2)) + 1) for i in range(400)]
    total = {}
    for _, source, words in rows:
        total[source] = total.get(source, 0) + words
    goals = {source: pick.uniform(0.3, 1.9) * words for source, words in total.items()}
    targets = spark.createDataFrame(list(goals.items()), "source string, target double")
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words long"), targets, F.col("words")).collect()
    assert len(mix) == len(rows) and all(0 <= r.copies <= 2 for r in mix)
    off = {s: abs(sum(r.copies * r.size for r in mix if r.source == s) / goal - 1) for s, goal in goals.items()}
    assert sum(off.values()) / len(off) < 0.01 and max(off.values()) < 0.05
