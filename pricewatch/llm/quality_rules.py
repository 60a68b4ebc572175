"""Line-first quality rules, with Spark's own functions only.

Each line is judged by itself: dense punctuation, navigation bars and boilerplate go. A document
is then rejected when too few of its words are left, so good prose below a menu survives and a
page that is mostly menu does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.spans import SPACE, computed_once, split_words

MIN_WORDS = 50
# Documents are rejected when more than this share of words lies in repeated three-word windows,
# or when the line rules remove more than this share of the words.
MAX_REPEATED, MAX_LOST = 0.5, 0.3
# Marks that prose seldom needs. A line with at least three fails when they exceed this share.
MARKS, MAX_MARKS = r"[#*$%&|<>!?~^=_{}\[\]\\]", 0.08
# A line with three or more separators between short labels is a menu or a breadcrumb trail. Three are
# enough to tell; looking for all of them would recurse once per label.
NAVIGATION = r"^\s*([^|»›·•>\n]{1,40}\s[|»›·•>]++\s*){3}"
# Phrases of notices that surround a text, and of buttons, whose wording prose uses too. A line fails
# when they make up more than the given share of its words, so a long line may mention them.
NOTICES, MAX_NOTICES = (r"(?i)\b(all rights reserved|terms (of use|of service|and conditions)|privacy policy|cookie (policy|settings)"
                        r"|accept (all )?cookies|we use cookies|enable javascript|licensed under|general public license"
                        r"|subscribe (now|to our)|skip to content)\b"), 0.2
BUTTONS, MAX_BUTTONS = r"(?i)\b(click here|read more|sign (in|up)|log ?in|share (this|on))\b", 0.5
# A word of a line; a long run of letters counts as several, as some scripts have no spaces.
_WORD = r"[\p{L}\p{N}]{1,12}"


def _count(text: Column, inside: str) -> Column:
    """Characters of ``text`` in a class, given as ``[...]``."""
    return F.length(F.regexp_replace(text, "[^" + inside[1:] + "+", ""))


def _mostly(line: Column, phrases: str, share: float) -> Column:
    """True when more than ``share`` of a line's words lies in ``phrases``."""
    n_words = lambda part: F.regexp_count(part, F.lit(_WORD))
    return line.rlike(phrases) & (n_words(F.regexp_replace(line, phrases, " ")) < (1 - share) * n_words(line))


def line_fails(line: Column) -> Column:
    """True for a line that is mostly marks, navigation, or boilerplate."""
    marks = _count(line, MARKS)
    return ((marks >= 3) & (marks > MAX_MARKS * F.length(line))) | line.rlike(NAVIGATION) | _mostly(line, NOTICES, MAX_NOTICES) | _mostly(line, BUTTONS, MAX_BUTTONS)


def _repeated_windows(placed: Column) -> Column:
    """Numbers, in order, of the windows whose hash occurs again. ``placed`` is sorted by hash."""
    same = lambda x, other: F.coalesce(other["h"] == x["h"], F.lit(False))
    marked = F.transform(placed, lambda x, k: F.when(same(x, F.get(placed, k + 1)) | same(x, F.get(placed, k - 1)), x["i"]))
    return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))


def _covered(windows: Column) -> Column:
    """Words in three-word windows given by their first words: each adds what the last left over."""
    return F.aggregate(windows, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                       lambda done, i: F.struct((done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"), i.alias("last")), lambda done: done["n"])


def apply_quality_rules(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                        max_repeated: float = MAX_REPEATED, max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with a column ``quality``: counts, verdict and the text without failed lines.

    ``quality`` has ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of #*$%&|<>),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    three-word windows found twice or more), ``base_failed`` (too short or too repetitive),
    ``kept`` (neither that nor too many words lost with failed lines) and ``text``.

    A null text has no words and is rejected; its cleaned text is null. Other columns stay; an
    existing ``quality`` is replaced. Windows are compared by 64-bit hashes within one document.
    """
    whole = F.col(text)
    n = F.size("_words")
    hashes = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(3)]))
    full = F.filter(F.col("_lines"), lambda line: line.rlike("[^" + SPACE[1:]))
    # Only documents with a repeated window need to know where it is. Arrays that a lambda looks
    # into are columns of their own; otherwise they would be computed again for every element.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    staged = (docs.withColumns({"_words": split_words(whole), "_lines": F.coalesce(F.split(whole, "\n"), F.array().cast("array<string>"))})
              .withColumns({"_windows": F.when(n >= 3, hashes).otherwise(F.array().cast("array<bigint>")),
                            "_full": full, "_left": F.filter("_lines", lambda line: ~line_fails(line))})
              .withColumn("_clean", F.when(F.size("_left") == F.size("_lines"), whole).otherwise(F.array_join("_left", "\n")))
              .withColumns({"_n": n, "_n_left": F.when(F.size("_left") == F.size("_lines"), n).otherwise(F.size(split_words(F.col("_clean")))),
                            "_placed": F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))})
              .withColumn("_repeated", _covered(_repeated_windows(F.col("_placed")))))
    failed = (F.col("_n") < min_words) | (F.col("_repeated") > max_repeated * F.col("_n"))
    counts = {"n_words": F.col("_n"), "word_chars": F.length(F.array_join("_words", "")), "n_symbols": F.coalesce(_count(whole, "[#*$%&|<>]"), F.lit(0)),
              "n_dup_lines": F.size("_full") - F.size(F.array_distinct("_full")), "n_repeat_words": F.col("_repeated")}
    quality = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()], failed.alias("base_failed"),
                       (~failed & (F.col("_n") - F.col("_n_left") <= max_lost * F.col("_n"))).alias("kept"), F.col("_clean").alias("text"))
    return staged.withColumn("quality", computed_once(quality)).drop("_words", "_lines", "_windows", "_full", "_left", "_clean", "_n", "_n_left", "_placed", "_repeated")


def keep_good_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that pass, without their failed lines."""
    return apply_quality_rules(docs, text, **options).where("quality.kept").withColumn(text, F.col("quality.text")).drop("quality")
