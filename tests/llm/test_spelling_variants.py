"""Spelling variants against a comparison of all words with all in plain Python."""

import random
from collections import Counter

import pytest

from pricewatch.llm.spelling_variants import group_spellings, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def found(spark, occurrences, **options):
    table = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n long, near string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in group_spellings(table, **options).collect())


@pytest.fixture(scope="module")
def occurrences():
    """Words of few letters, so that many are near; misspelt ones; accents; and one very long word."""
    pick = random.Random(7)
    stems = ["".join(pick.choice("aenrst") for _ in range(pick.randint(6, 9))) for _ in range(250)] + ["élève", "élèves", "élêves", "ünder", "x" * 40_000, "x" * 39_999 + "y"]
    out = [None, "", "short"] * 9
    for stem in stems:
        out += [stem] * pick.choice([5, 6, 30, 200])
        at = pick.randrange(len(stem))
        out += [stem[:at] + stem[at + 1:]] * pick.choice([4, 5]) + [stem[:at] + "é" + stem[at + 1:]] * 5
    return out


def test_same_as_all_comparisons(spark, occurrences):
    expected = plain(occurrences)
    assert found(spark, occurrences) == expected
    assert found(spark, occurrences, cell_words=20) == expected


def test_forms_lead_to_the_root(spark):
    rows = ["abcdefgh"] * 625 + ["abcdefg"] * 125 + ["abcdef"] * 25 + ["xbcdef"] * 5
    assert {r[0]: r[2] for r in found(spark, rows)} == dict.fromkeys({"abcdefgh", "abcdefg", "abcdef", "xbcdef"}, "abcdefgh")


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÉCOLES, l'hôtel short abcdefΩghijkl x2longword"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, words_of(docs).collect())) == sorted([(1, "straßen"), (1, "École".upper()[0] + "coles"), (1, "abcdef"), (1, "ghijkl"), (1, "longword")])
    assert group_spellings(words_of(docs.limit(0))).collect() == []
