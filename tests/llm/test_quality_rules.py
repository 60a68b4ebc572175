"""Quality counts against plain Python, and the line rules on worked cases."""

import re
from collections import Counter

import pytest

from pricewatch.llm.quality_rules import apply_quality_rules, keep_good_documents

from .corpus import DOCS, documents, words


def counts(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
    twice = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    base = len(own) < 50 or 100 * len(twice) > 50 * len(own)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), base


def test_same_counts(spark):
    rows = documents() + [(500, "a b c a b c a b\nx\n\n x\nx\n#$ <|>", "en", "s", 0), (501, "a a a a\n a a", "en", "s", 0)]
    got = apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: tuple(r.quality)[:6] for r in got} == {r[0]: counts(r[1]) for r in rows}
    assert not any(r.quality.base_failed and r.quality.kept for r in got)


PROSE = "\n".join(" ".join(words(seed, 30, 5000)) + "." for seed in range(4))


@pytest.mark.parametrize("extra, cleaned, kept", [
    ("", PROSE, True),
    ("\nHome | News | About | Contact", PROSE, True),
    ("\nPlease accept cookies to go on.", PROSE, True),
    ("\n#### $$$ %%% &&& ***", PROSE, True),
    ("\nYes!\nNo?\nWait...", PROSE + "\nYes!\nNo?\nWait...", True),
    ("\n" + "word### " * 90, PROSE, False),
])
def test_lines(spark, extra, cleaned, kept):
    docs = spark.createDataFrame([(1, PROSE + extra, "en", "s", 0)], DOCS).withColumnRenamed("lang", "quality")
    row = apply_quality_rules(docs).first()
    assert (row.quality.text, row.quality.kept) == (cleaned, kept)
    assert [r.text for r in keep_good_documents(docs).collect()] == [cleaned] * kept


PHRASES = ["all rights reserved", "terms of use", "privacy policy", "cookie settings", "accept cookies", "we use cookies", "enable javascript", "licensed under",
           "general public license", "click here", "read more", "sign up", "log in", "subscribe now", "share this", "share on", "skip to content"]


def test_phrases_in_prose_stay_and_notices_go(spark):
    """Each phrase within a one-line document, within a long paragraph, and as a line of its own."""
    inside = [PROSE.replace("\n", " ") + f" They {p} view. " + " ".join(words(9, 20, 5000)) for p in PHRASES]
    inside += [PROSE + "\n" + " ".join(words(8, 30, 5000)) + f" they {p} view." for p in PHRASES]
    alone = [PROSE + f"\n  {p.capitalize()}..." for p in PHRASES] + [PROSE + "\nShare on Here Share on There", PROSE + "\n(c) Some Company. All rights reserved."]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(inside + alone)], DOCS)
    got = {r.doc_id: r.text for r in keep_good_documents(docs).collect()}
    assert got == dict(enumerate(inside + [PROSE] * len(alone)))


@pytest.mark.parametrize("mark", "|»›·•>")
def test_very_long_menu_lines(spark, mark):
    """A line of 100,000 labels goes like any menu, whether or not its marks have spaces around them."""
    lines = [f"word {mark} " * 100_000, f"a {mark}" * 100_000, f"word {mark}\t" + f"{mark} " * 100_000, f"x {mark} y {mark} z" + " " * 100_000 + "end"]
    docs = spark.createDataFrame([(i, PROSE + "\n" + line, "en", "s", 0) for i, line in enumerate(lines)], DOCS)
    left = {r.doc_id: r.quality.text for r in apply_quality_rules(docs).collect()}
    marks_only = PROSE if mark in "|>" else PROSE + "\n" + lines[2]  # these two count as dense punctuation
    assert left == {0: PROSE, 1: PROSE, 2: marks_only, 3: PROSE + "\n" + lines[3]}


def test_empty_table(spark):
    assert keep_good_documents(spark.createDataFrame([], DOCS)).count() == 0
