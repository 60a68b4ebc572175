"""Collocations against plain counting of all phrases in Python."""

import random
import re
from collections import Counter, defaultdict

from pricewatch.llm.phrase_mining import mine_phrases

from .corpus import DOCS


def plain(rows, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) for p in [q[i:i + k]] if 100 * b >= 80 * often[p]}
        scored = []
        for p, a in often.items():
            score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus():
    pick = random.Random(5)
    parts = ["New York", "new york city", "in spite of", "in spite of the", "é ü", "the", "a", "of", "x y x y x", "Ünder", "z" * 300, "\x00q"]
    text = lambda n: "".join(pick.choice(parts) + pick.choice([" ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "!"]) for _ in range(n))
    rows = [(i, text(pick.choice([1, 30, 200])), pick.choice(["en", "de", None, "und"]), "s", 0) for i in range(120)]
    return rows + [(500, None, "en", "s", 0), (501, "", "fr", "s", 0), (502, " .,\n", "fr", "s", 0), (503, text(20_000), "en", "s", 0), (503, "new york", None, None, None)]


def found(spark, rows, **options):
    return sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, DOCS).repartition(3), **options).collect()))


def test_same_as_plain_counting(spark):
    rows = corpus()
    assert found(spark, rows) == plain(rows, 30, 2000)
    assert found(spark, rows, min_count=3, top=7) == plain(rows, 3, 7)


def test_tables_without_words(spark):
    assert found(spark, []) == found(spark, [(1, None, "en", "s", 0), (2, " ,", None, "s", 0)]) == []
