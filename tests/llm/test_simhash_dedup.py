"""Fingerprints and components against plain Python over all pairs."""

import re

import pytest
import xxhash

from pricewatch.llm.simhash_dedup import find_near_duplicates, keep_one_of_each, near_prints

from .corpus import DOCS, documents, words


def simhash(text, span=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(own[i:i + span]) for i in range(max(1, len(own) - span + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    """Smallest id reachable from each (id, fingerprint), by flooding over all pairs."""
    left, out = dict(prints), {}
    for start in sorted(left):
        queue = [start] if start in left else []
        while queue:
            at = queue.pop()
            if at in left:
                own = left.pop(at)
                out[at] = start
                queue += [i for i, p in left.items() if (own ^ p).bit_count() <= radius]
    return out


def test_same_as_all_pairs(spark):
    rows = documents()
    got = find_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    prints = {r[0]: simhash(r[1]) for r in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_all_near_values(spark, radius):
    """Values spread around a few centres, so that many meet in one variant."""
    centre = lambda i: xxhash.xxh64_intdigest(str(i % 5))
    values = {(centre(i) ^ 1 << i % 61 ^ 1 << i % 23) - 2**63 for i in range(400)}
    near = spark.createDataFrame([(v,) for v in values], "p long")
    links = near_prints(near, radius).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= radius for r in links)
    linked, ids = {}, {v: i for i, v in enumerate(sorted(values))}
    for r in links:
        linked.setdefault(r.a, set()).add(r.b)
        linked.setdefault(r.b, set()).add(r.a)
    reached = {}
    for v in sorted(values):
        queue = [v] if v not in reached else []
        while queue:
            at = queue.pop()
            if at not in reached:
                reached[at] = ids[v]
                queue += linked.get(at, ())
    assert {ids[v]: c for v, c in reached.items()} == components({i: v % 2**64 for v, i in ids.items()}, radius)


def test_odd_tables(spark):
    assert find_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d", "en", "s", 0), (7, "a b c d", "en", "s", 0), (7, "a b c d", "en", "s", 0), (9, "A B C D", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "fingerprint")
    assert {(r.doc_id, r.component_id) for r in find_near_duplicates(docs).collect()} == {(None, 7), (7, 7), (9, 7)}
    assert [r.doc_id for r in keep_one_of_each(docs).collect()] == [7]


def test_one_row_of_each_group_stays(spark):
    """A table that landed twice, and copies without an id."""
    rows = documents()
    groups = components({r[0]: simhash(r[1]) for r in rows})
    alone = " ".join(words(71, 80))
    more = [(None, alone, "en", "s", 0)] * 3 + [(None, rows[0][1], "en", "s", 0)]
    kept = keep_one_of_each(spark.createDataFrame(rows + rows + more, DOCS).repartition(5))
    assert kept.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, alone)] + [(r[0], r[1] or "") for r in rows if groups[r[0]] == r[0]])
