"""Mining of collocations: phrases whose words occur together far more often than apart.

Every word begins one window of the longest phrases' length, padded at the end of its piece of text.
Only these windows are counted: ROLLUP over their columns adds up the counts of all shorter phrases,
which are the windows' beginnings, so no text is taken apart once per length.

Most windows are rare, and rare ones can't be collocations. Passes over the hashes of 1, 2, 3, ...
words find the windows that may be frequent, in a table of bits that has a fixed greatest size; a
window is cut before the word that makes it rare. Hashes only decide what is left out for certain:
whatever is left is counted word by word, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize
from pricewatch.llm import scan

MAX_WORDS, MIN_COUNT = 4, 30
# A phrase is part of a longer one that has at least this percentage of its occurrences.
MAX_INSIDE = 80
TOP = 2000
SCORE_SCALE = 2_000_000
# Bytes of text in which a task adds up equal windows.
PIECE_BYTES = 4 << 20
# The table of bits has about one for each of these bytes of text, and at most 2 ** MAX_BITS. Larger
# corpora leave more rare windows in, which costs time but changes no result.
BYTES_A_BIT, MAX_BITS = 32, 29
# The table is added up in 2 ** SHARE_BITS shares.
SHARE_BITS = 7
# Phrases of a language are ranked in so many groups first, so that no task ranks them all.
_GROUPS = 64
_BREAKS = scan.byte_table(b".,;:!?\n\x0b\x0c\r")
_WORD_BYTES = ~(_BREAKS | scan.byte_table(b" \t"))


def _pieces(texts: pa.Array) -> tuple[scan.Words, np.ndarray]:
    """Words of some texts, and for each the number of words from it to the end of its piece."""
    words = scan.find_words(texts, _WORD_BYTES, lower=True)
    breaks = np.r_[0, np.cumsum(_BREAKS[words.data], dtype=np.int32)]
    ends = np.ones(len(words.starts), bool)  # the last words of pieces
    if len(ends):
        ends[:-1] = breaks[words.starts[1:]] > breaks[words.ends[:-1]]
        ends[words.first[1:][np.diff(words.first) > 0] - 1] = True
    last = np.flatnonzero(ends)
    return words, last[np.searchsorted(last, np.arange(len(ends)))] - np.arange(len(ends)) + 1


def _test(bits: np.ndarray, windows: np.ndarray, n_bits: int) -> np.ndarray:
    at = (windows >> np.uint64(64 - n_bits)).astype(np.int64)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _longest(texts: pa.Array, tables: list[np.ndarray], n_bits: int) -> tuple[scan.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, hashes of windows to count next, and the longest window from each word that may be frequent.

    ``tables`` has the bits of windows of 1, 2, ... words. A window may be frequent, or is counted next,
    when both windows that are one word shorter may be.
    """
    words, left = _pieces(texts)
    hashes, longest = scan.hash_words(words), np.zeros(len(left), np.int8)
    for length in range(1, len(tables) + 2):
        windows = scan.hash_windows(hashes, length)
        n = len(windows)
        maybe = np.flatnonzero((left[:n] >= length) & (longest[:n] == length - 1) & (np.r_[longest[1:], 0][:n] >= length - 1))
        if length <= len(tables):
            longest[maybe[_test(tables[length - 1], windows[maybe], n_bits)]] = length
    return words, hashes, windows[maybe], longest


def _deal(tables, n_bits: int, share_bits: int):
    """Texts -> hashed places of windows one word longer than those in ``tables``, with counts, by share of the table."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in scan.chunks(batch.column(0), PIECE_BYTES):
                windows = _longest(batch.column(0).slice(a, b - a), tables.value, n_bits)[2]
                places, counts = np.unique((windows >> np.uint64(64 - n_bits)).astype(np.int32), return_counts=True)
                shares = places >> share_bits
                cuts = np.flatnonzero(np.diff(shares)) + 1
                rows = [(int(own[0]) >> share_bits, _packed(np.diff(own & ((1 << share_bits) - 1), prepend=0)), _packed(n))
                        for own, n in zip(np.split(places, cuts), np.split(counts, cuts)) if len(own)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                                 ["share", "gaps", "counts"])

    return deal


def _packed(values: np.ndarray) -> bytes:
    """Small numbers, all their lowest bytes first, so that the shuffle's compression removes the rest."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _add_up(min_count: int, share_bits: int):
    """Rows sorted by share -> one row of bits per share; a place counted ``min_count`` times is set."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([share], pa.int32()), pa.array([np.packbits(total >= min_count).tobytes()], pa.binary())], ["share", "bits"])

        share, total = None, np.zeros(1 << share_bits, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                if share != row["share"]:
                    if share is not None:
                        yield bits()
                    share, total[:] = row["share"], 0
                total[np.cumsum(_unpacked(row["gaps"]))] += _unpacked(row["counts"])
        if share is not None:
            yield bits()

    return add_up


def _maybe_frequent(texts: DataFrame, max_words: int, min_count: int):
    """Broadcast tables of bits for windows of 1 to ``max_words`` words, and the logarithm of their size."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_bits = min(MAX_BITS, max(16, (size // BYTES_A_BIT).bit_length()))
    share_bits, context = n_bits - SHARE_BITS, texts.sparkSession.sparkContext
    tables = context.broadcast([])
    for _ in range(max_words):
        dealt = texts.select("text").mapInArrow(_deal(tables, n_bits, share_bits), "share int, gaps binary, counts binary")
        added = dealt.repartition("share").sortWithinPartitions("share").mapInArrow(_add_up(min_count, share_bits), "share int, bits binary")
        bits = np.zeros((1 << SHARE_BITS, (1 << share_bits) // 8), np.uint8)
        for row in added.toArrow().to_pylist():
            bits[row["share"]] = np.frombuffer(row["bits"], np.uint8)
        tables = context.broadcast([*tables.value, bits.ravel()])
    return tables, n_bits


def _strings(words: scan.Words, at: np.ndarray, present: np.ndarray) -> pa.Array:
    """The words at some places as an Arrow array, null where not ``present``."""
    at = np.where(present, at, 0)
    sizes = np.where(present, words.ends[at] - words.starts[at], 0)
    offsets = np.r_[0, np.cumsum(sizes)]
    data = words.data[np.repeat(words.starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    mask = pa.py_buffer(np.packbits(present, bitorder="little").tobytes())
    return pa.Array.from_buffers(pa.large_string(), len(at), [mask, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes())]).cast(pa.string())


def _emit(tables, n_bits: int, max_words: int):
    """(text, language) -> the padded window from every word, equal ones of a piece added up."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in scan.chunks(batch.column(0), PIECE_BYTES):
                words, hashes, _, longest = _longest(batch.column(0).slice(a, b - a), tables.value, n_bits)
                if not len(hashes):
                    continue
                langs = batch.column(1).slice(a, b - a).dictionary_encode()
                lang = langs.indices.to_numpy()[scan.text_of_words(words)]
                keys = np.zeros(len(hashes), np.uint64)  # rare words only count for their language
                for length in range(1, longest.max() + 1):
                    own = np.flatnonzero(longest == length)
                    keys[own] = scan.hash_windows(hashes, length)[own]
                _, first, n = np.unique(scan.mix(keys ^ (lang.astype(np.uint64) + np.uint64(1) << np.uint64(40))), return_index=True, return_counts=True)
                # Windows that begin alike go side by side, where the shuffle's compression finds them.
                order = np.lexsort([np.r_[hashes, np.zeros(k, np.uint64)][first + k] for k in reversed(range(max_words))])
                first, n = first[order], n[order]
                columns = [_strings(words, first + k, longest[first] > k) for k in range(max_words)]
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[first])), *columns, pa.array(n, pa.int64())],
                                                 ["lang", *[f"w{k}" for k in range(max_words)], "n"])

    return emit


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Occurrences ``n`` of every phrase of up to ``max_words`` words that has at least ``min_count``.

    Returns ``lang, n_words, phrase, n``. The row with 0 words counts all words of a language. A null
    language is ``und``; null texts are empty. Occurrences may overlap but don't cross ``.,;:!?`` or line
    ends; A-Z are lower-cased. Equal windows of about 4 MB of text are recognised by 64-bit hashes.
    """
    texts = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    tables, n_bits = _maybe_frequent(texts, max_words, min_count)
    columns = [f"w{k}" for k in range(max_words)]
    windows = texts.mapInArrow(_emit(tables, n_bits, max_words), ", ".join(["lang string", *[f"{c} string" for c in columns], "n bigint"]))
    # Each window is shuffled once; what the rollup adds up is no longer than the list of frequent ones.
    distinct = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    summed = distinct.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    # Rows whose last column is padding repeat what a shorter beginning says.
    n_words = sum((F.col("summed") < 2 ** (max_words - k)).cast("int") for k in range(1, max_words + 1))
    last = F.get(F.array(*columns), F.col("n_words") - 1)
    return (summed.where(F.col("summed") < 2 ** max_words).withColumn("n_words", n_words)
            .where((F.col("n_words") == 0) | last.isNotNull() & (F.col("n") >= min_count))
            .select("lang", "n_words", F.concat_ws(" ", *columns).alias("phrase"), "n"))


def _part(phrase: str, first: Column, n: Column) -> Column:
    """``n`` words of a phrase after the ``first`` ones."""
    upto = F.call_function("substring_index", F.col(phrase), F.lit(" "), first + n)
    return F.call_function("substring_index", upto, F.lit(" "), -n)


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 max_inside: int = MAX_INSIDE, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``max_words`` words that occurs ``a`` times is cut in two where its parts, with
    ``l`` and ``r`` occurrences, speak least for it: ``score`` is the lowest floor(2000000 a / (l + r)),
    at the first such cut. Phrases inside a longer one with ``max_inside`` percent of their occurrences
    or more are left out. ``n`` is the language's number of words. Equal scores rank by ``a``, then by
    the phrase's bytes. See ``count_phrases`` for what counts as an occurrence; tables without words
    give no rows.
    """
    counts = materialize(count_phrases(docs, text, lang, max_words, min_count))
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    part = lambda side, n: counts.where("n_words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumns({"left": _part("phrase", F.lit(0), F.col("cut")), "right": _part("phrase", F.col("cut"), F.col("n_words") - F.col("cut"))})
    score = F.expr(f"cast({SCORE_SCALE} * cast(a as decimal(20)) div (cast(l as decimal(20)) + r) as bigint)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    # The most frequent longer phrase around each phrase.
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda n: F.transform(
        F.sequence(F.lit(0), F.col("n_words") - n), lambda first: _part("phrase", first, n)))))
    around = phrases.where("n_words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = (scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < max_inside * F.col("a")))
             .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(_GROUPS))
    first = alone.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(counts.where("n_words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
