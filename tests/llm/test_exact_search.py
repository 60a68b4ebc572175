"""Top-k search against all inner products in plain Python."""

import math
import random

import pytest

from pricewatch.llm.exact_search import search_top_k

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, queries, k):
    usable = [(i, [math.floor(256.0 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, own in usable:
        if q in queries:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != q and len(v) == len(own))
            out[q] = [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(row for own in out.values() for row in own)


def found(spark, rows, queries, k=5, **options):
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    return sorted(map(tuple, search_top_k(table, table.where(table.vec_id.isin(queries)), k, **options).collect()))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    near = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    vectors = [[round(x + pick.gauss(0, 0.1), 1) for x in near[i % 8]] for i in range(900)]  # rounded, so that scores tie
    vectors += [vectors[0]] * 20 + [[0.0] * 6, [1.0, 2.0], [3.0, 4.0], [], None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return [(i, v, i, "x") for i, v in enumerate(vectors)] + [(None, vectors[0], 0, "x")]


def test_same_as_all_products(spark, rows):
    queries = list(range(0, 940, 20)) + [921, 922, 923]
    expected = plain(rows, queries, 5)
    assert found(spark, rows, queries) == expected
    assert found(spark, rows, queries, shard_rows=200, block_bytes=500) == expected


def test_large_numbers_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i), float(i % 3)], 0, "x") for i in range(50)]
    assert found(spark, rows, [0, 7]) == plain(rows, [0, 7], 5)
    huge = found(spark, [(1, [1e30], 0, "x"), (2, [1e30], 0, "x"), (3, [-1e30], 0, "x")], [1])
    assert huge == [(1, 1, 2, 2 ** 63 - 1), (1, 2, 3, -2 ** 63 + 1)]


def test_few_or_no_rows(spark, rows):
    assert found(spark, rows[:3], [0]) == plain(rows[:3], [0], 5)
    assert found(spark, rows[:1], [0]) == found(spark, [], [0]) == found(spark, rows[:3], [99]) == []
