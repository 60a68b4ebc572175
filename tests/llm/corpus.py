"""Small made-up texts for the tests of corpus operators, odd rows included."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"{'lorem dolor sit amet'.split()[i % 4]}{i}" for i in (pick.randrange(vocabulary) for _ in range(n))]


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, and null, empty, short, long and multilingual texts."""
    base = [words(seed, 60 + 7 * seed) for seed in range(12)]
    passage = words(99, 55)
    texts = [" ".join(b) for b in base]
    texts += [texts[3], texts[3], " ".join(base[4][:-1] + ["changed"]), texts[5].replace(" ", "\n", 3)]
    texts += [" ".join(base[i][:20] + passage + base[i][20:]) for i in (6, 7, 8)]
    texts += [None, "", " \t\n\x0b\x0c\r ", "one", "One Two", "é ß 漢字   x y", "a\x00b a", "ab " * 40, " ".join(words(5, 9000, 50))]
    return [(i * 3 + 1, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
