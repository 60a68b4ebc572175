"""Secret scanning with character Markov models, with Spark's own functions only.

Fixed patterns catch keys with a known form. What else looks like a key is told from ordinary
identifiers by two character models, one of random strings and one of ordinary ones: the mean of
their log-likelihood ratios over a token's character pairs decides. Both are trained from labelled
samples by counting pairs, which needs one aggregation however large the samples are.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.spans import apart_from, bound, computed_once, find_spans, joined_spans, replace_spans

# Known forms: kind, pattern, group that holds the secret, and its least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Tokens that the models judge, and the mean ratio (natural logarithm) from which one is a secret.
TOKEN, MIN_RATIO = r"[A-Za-z0-9+/_=-]{16,}+", 0.7
# Tokens that ordinary strings are learned from.
_LONG = r"[A-Za-z0-9+/_=-]{12,}+"
# Pairs after each character that are taken as seen in advance, so that unseen ones stay possible.
_PRIOR = 100.0


def _kind(c: str) -> str:
    """Lower-case letters, upper-case ones and digits are of a kind; every mark is its own."""
    return "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c


_SIZES = Counter(map(_kind, ALPHABET))


def known_secrets(text: Column) -> Column:
    """Spans of the known forms: ``start``, ``rank`` of the kind, ``end``, ``kind`` and ``value``, by start."""
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        long_enough = F.filter(find_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
        spans.append(F.transform(long_enough, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))))
    return F.sort_array(F.concat(*spans))


def samples_from(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples (``value``, ``secret``): secrets of a known form, and ordinary strings.

    Ordinary are long tokens outside the secrets, and identifiers made of neighbouring words of each
    document in the ways programmers join them. Null texts have neither.
    """
    found = docs.select(F.coalesce(text, F.lit("")).alias("text")).select(
        known_secrets(F.col("text")).alias("known"), F.regexp_extract_all("text", F.lit(_LONG), F.lit(0)).alias("tokens"), "text",
        F.regexp_extract_all("text", F.lit(r"[A-Za-z]{2,12}(?: [A-Za-z]{2,12}){3}"), F.lit(0)).alias("phrases"), F.xxhash64("text").alias("hash"))
    phrase = F.get("phrases", F.pmod("hash", F.greatest(F.size("phrases"), F.lit(1))).cast("int"))
    number = F.pmod("hash", F.lit(100)).cast("string")
    joined = F.array(*[F.translate(phrase, " ", mark) for mark in "_/-"], F.replace(F.initcap(phrase), F.lit(" ")), F.replace(phrase, F.lit(" ")),
                     F.upper(F.translate(phrase, " ", "_")), F.concat(F.lit("__"), F.translate(phrase, " ", "_"), F.lit("__")), F.concat(F.translate(phrase, " ", "_"), F.lit("_"), number), F.concat(F.replace(F.initcap(phrase), F.lit(" ")), number))
    sample = lambda value, secret: F.struct(value.alias("value"), F.lit(secret).alias("secret"))
    # Where the tokens stand matters only beside secrets.
    apart = bound(find_spans(F.col("text"), _LONG), lambda tokens: F.transform(apart_from(tokens, F.col("known")), lambda s: s["value"]))
    ordinary = F.when(F.size("known") > 0, apart).otherwise(F.col("tokens"))
    labelled = F.concat(F.transform("known", lambda s: sample(s["value"], True)), F.transform(ordinary, lambda token: sample(token, False)),
                        F.transform(F.when(F.size("phrases") > 0, joined).otherwise(F.array().cast("array<string>")), lambda name: sample(name, False)))
    return found.select(F.explode(labelled).alias("s")).select("s.value", "s.secret")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from samples with ``value`` and ``secret``.

    Rows with a null are left out. Without samples of both kinds all ratios are 0, and the models
    find nothing.
    """
    letters = samples.dropna(subset=["value", "secret"]).where(F.length("value") > 1).select("secret", F.split("value", "").alias("letters"))
    pairs = letters.select("secret", F.explode(F.zip_with(F.col("letters"), F.slice("letters", F.lit(2), F.size("letters")), lambda a, b: F.concat(a, b))).alias("pair"))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("secret", "pair").count().collect():  # at most two tables of ALPHABET squared
        counts[row.secret][row.pair] = row["count"]
    if not counts[True] or not counts[False]:
        return [0.0] * len(ALPHABET) ** 2

    def log_chances(own: dict[str, int]) -> list[float]:
        """Of each second character after each first one. What is rare is told by the kinds of characters."""
        kinds = Counter()
        for pair, n in own.items():
            kinds[_kind(pair[0]), _kind(pair[1])] += n
        out = []
        for first in ALPHABET:
            after = [kinds[_kind(first), _kind(second)] + 1 for second in ALPHABET]
            size = [_SIZES[_kind(second)] for second in ALPHABET]
            total = sum(n / k for n, k in zip(after, size))
            row = [own.get(first + second, 0) + _PRIOR * n / k / total for second, n, k in zip(ALPHABET, after, size)]
            out += [math.log(x / sum(row)) for x in row]
        return out

    return [a - b for a, b in zip(log_chances(counts[True]), log_chances(counts[False]))]


def ratio(value: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the pairs in ``value``: above 0 a random string is likelier."""
    table = F.expr("array(" + ",".join(f"{x:.6f}D" for x in model) + ")")
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("sum"))
    add = lambda done, code: F.struct(code.alias("last"), (done["sum"] + F.coalesce(F.get(table, done["last"] * len(ALPHABET) + code), F.lit(0.0))).alias("sum"))
    return F.aggregate(codes, start, add, lambda done: done["sum"] / F.greatest(F.length(value) - 1, F.lit(1)))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with a column ``secrets``: spans of known forms and of tokens that the models flag.

    Spans have ``start`` and ``end`` in code points, ``kind`` (``random`` for flagged tokens), the
    kind's ``rank`` and ``value``, and are sorted. Spans of known forms may overlap each other; a
    flagged token overlaps none. A null text has none. An existing ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    likely = F.filter(apart_from(F.col("_tokens"), F.col("_known")), lambda s: ratio(s["value"], model) >= min_ratio)
    flagged = F.transform(likely, lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), s["end"].alias("end"), F.lit("random").alias("kind"), s["value"].alias("value")))
    return (docs.withColumns({"_known": known_secrets(whole), "_tokens": find_spans(whole, TOKEN)})
            .withColumn("secrets", computed_once(F.sort_array(F.concat("_known", flagged)))).drop("_known", "_tokens"))


def redact_secrets(docs: DataFrame, model: list[float], text: str = "text", replacement: str = "<secret>") -> DataFrame:
    """``docs`` with every secret replaced; overlapping ones are replaced together."""
    return (find_secrets(docs, model, text).withColumn("secrets", joined_spans(F.col("secrets")))
            .withColumn(text, replace_spans(F.col(text), F.col("secrets"), replacement)).drop("secrets"))
