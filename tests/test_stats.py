"""Exact percentiles and means, on both the small-group and the large-group path."""

from __future__ import annotations

import random
import statistics

import pytest

from pricewatch.functions.stats import exact_percentiles, price_statistics


def _brute(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return v[lo] if lo == hi else (hi - pos) * v[lo] + (pos - lo) * v[hi]


@pytest.mark.parametrize("max_distinct", [100_000, 0, 3])
def test_exact_percentiles_match_brute_force(spark, max_distinct):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = rng.choice([1, 2, 3, 7, 40, 301])
        for _ in range(n):
            rows.append(("a" if g % 2 else None, g, float(rng.choice([rng.randint(0, 50), rng.random() * 1e4]))))
        rows.append(("a" if g % 2 else None, g, None))
    df = spark.createDataFrame(rows, "k string, g int, v double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {(r.k, r.g): r for r in exact_percentiles(df, ["k", "g"], "v", probs, max_distinct=max_distinct, buckets=4).collect()}
    groups = {}
    for k, g, v in rows:
        if v is not None:
            groups.setdefault((k, g), []).append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key].n == len(values)
        for name, q in probs.items():
            assert getattr(got[key], name) == pytest.approx(_brute(values, q), rel=1e-12, abs=1e-9), (key, name)


def test_price_statistics_handles_null_groups_and_even_counts(spark):
    rows = [("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0), ("x", None), ("y", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, price double")
    got = {r.k: r for r in price_statistics(df, ["k"]).collect()}
    assert (got["x"]["count"], got["x"]["mean"], got["x"]["median"], got["x"]["min"]) == (4, 4.0, 2.5, 1.0)
    assert (got["y"]["count"], got["y"]["mean"], got["y"]["median"], got["y"]["min"]) == (0, None, None, None)
    assert got[None]["median"] == 5.0


def test_exact_mean_is_order_independent(spark):
    values = [0.1] * 10 + [1e6, -1e6, 0.3]
    df = spark.createDataFrame([("g", v) for v in values], "k string, price double")
    a = price_statistics(df.repartition(7), ["k"]).first()["mean"]
    b = price_statistics(df.coalesce(1), ["k"]).first()["mean"]
    assert a == b == pytest.approx(statistics.fmean(values))
