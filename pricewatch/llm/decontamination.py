"""Benchmark decontamination: find passages of test items inside training documents.

The word windows of all test items form a hash set that every task holds. Tasks scan the windows
of their documents against it and compare the words of each candidate, so a hit is never a mere
hash collision. The documents are neither shuffled nor joined.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize
from pricewatch.llm import scan
from pricewatch.llm.spans import replace_spans

WINDOW_WORDS = 13
# Test items are sent to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
_OVERLAP = ("struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
            "words:array<struct<start:int,end:int>>,spans:array<struct<start:int,end:int>>>")


class _Items(NamedTuple):
    """Windows of one length, sorted by hash: the first word of each and its item. ``words`` has all items' words."""

    words: scan.Words
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray

    def holding(self, window: int, own: bytes, length: int) -> set[int]:
        """Items that have these words, among the windows with this hash."""
        begin, end = (int(np.searchsorted(self.hashes, np.uint64(window), side)) for side in ("left", "right"))
        return {int(self.item[k]) for k in range(begin, end) if _joined(self.words, int(self.first[k]), length) == own}


def _joined(words: scan.Words, first: int, length: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[first: first + length], words.ends[first: first + length]))


def _item_windows(items: pa.Table, window_words: int) -> dict[int, _Items]:
    """The windows of all items by length, in a few arrays of numbers beside one buffer of text."""
    words = scan.find_words(items["text"].combine_chunks(), scan.ALPHANUMERIC, lower=True)
    words = words._replace(starts=words.starts.astype(np.int32), ends=words.ends.astype(np.int32))
    ids, item, hashes = items["id"].to_numpy(), scan.text_of_words(words), scan.hash_words(words)
    lengths = np.minimum(np.diff(words.first), window_words)
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        windows = scan.hash_windows(hashes, length)
        first = np.flatnonzero((item[: len(windows)] == item[length - 1:]) & (lengths[item[: len(windows)]] == length))
        # A window that an item repeats counts once.
        own = np.lexsort((item[first], windows[first]))
        first = first[own]
        new = np.r_[True, (np.diff(windows[first]) != 0) | (np.diff(item[first]) != 0)]
        first = first[new]
        found[length] = _Items(words, windows[first], first.astype(np.int32), ids[item[first]])
    return found


def _scanner(items: pa.Table, window_words: int):
    """An Arrow function: texts and what earlier blocks found -> overlap with ``items``."""
    by_length = {}
    for length, own in _item_windows(items, window_words).items():
        maybe = np.zeros(1 << 20, bool)  # a first look that fits the processor's cache
        maybe[own.hashes & np.uint64(0xFFFFF)] = True
        by_length[length] = (own, maybe)

    def overlap(texts: pa.Array, earlier: pa.Array) -> list[dict]:
        words = scan.find_words(texts, scan.ALPHANUMERIC, lower=True)
        hashes, text_of = scan.hash_words(words), scan.text_of_words(words)
        hit, items_of = np.zeros(len(hashes), bool), defaultdict(set)
        for length, (known, maybe) in by_length.items():
            rolled = scan.hash_windows(hashes, length)
            at = np.flatnonzero(maybe[rolled & np.uint64(0xFFFFF)])
            at = at[known.hashes[np.minimum(np.searchsorted(known.hashes, rolled[at]), len(known.hashes) - 1)] == rolled[at]]
            at = at[text_of[at] == text_of[at + length - 1]]
            found = np.zeros(len(rolled), bool)
            for i in at.tolist():
                if holders := known.holding(int(rolled[i]), _joined(words, i, length), length):
                    found[i] = True
                    items_of[int(text_of[i])] |= holders
            if found.any():
                hit |= scan.covered_words(found, length, len(hashes))
        out = []
        for row, (first, upto) in enumerate(zip(words.first[:-1], words.first[1:])):
            own, ids, old = hit[first:upto], items_of.get(row, set()), earlier[row].as_py() if earlier is not None else None
            for span in (old or {}).get("words") or ():
                own[span["start"]: span["end"]] = True
            ids = ids | set((old or {}).get("items") or ())
            result = {"n_words": int(upto - first), "n_hit": int(own.sum()), "items": sorted(ids), "words": [], "spans": []}
            if result["n_hit"]:
                starts, ends = scan.runs(own)
                begin = (words.starts[first:upto][starts], words.ends[first:upto][ends - 1])
                before, after = words.offsets[row: row + 2]
                chars = np.r_[0, np.cumsum((words.data[before:after] & 0xC0) != 0x80)]
                result["words"] = [{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)]
                result["spans"] = [{"start": int(chars[s - before]), "end": int(chars[e - before])} for s, e in zip(*begin)]
            out.append(result)
        return out

    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                      *[(n, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))) for n in ("words", "spans")]])

    def scan_texts(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows: list[dict] = []
        for a, b in scan.chunks(texts):
            rows += overlap(texts.slice(a, b - a), earlier.slice(a, b - a) if earlier.null_count < len(earlier) else None)
        return pa.array(rows, kind)

    return scan_texts


def find_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``overlap`` telling which of their words also stand in ``benchmark``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of an item; a shorter item is one window of its own length.
    ``overlap`` has ``n_words``, ``n_hit`` (words inside an occurring window), ``items`` (their ids,
    sorted), and the hit stretches as ``words`` (word positions) and ``spans`` (code points).

    Items are held by every task in blocks of about ``block_bytes``; a benchmark beyond that takes
    one pass over the documents per block. A null or empty text has no words, items without words
    or without an id match nothing, repeated items count once, and an empty benchmark gives no hits.
    Other columns stay; an existing ``overlap`` is replaced.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    out = docs.withColumn("overlap", F.lit(None).cast(_OVERLAP))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        look = F.arrow_udf(_scanner(rows, window_words), _OVERLAP).asNondeterministic()  # so that filters don't run it again
        if block:
            out = materialize(out)
        out = out.withColumn("overlap", look(F.col(text), F.col("overlap")))
    return out


def is_contaminated(overlap: Column, one_in: int = 20) -> Column:
    """True when at least one in ``one_in`` of a document's words is hit."""
    return (overlap["n_hit"] > 0) & (overlap["n_hit"] * one_in >= overlap["n_words"])


def remove_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_in: int = 20, **options) -> DataFrame:
    """Drop contaminated documents, and cut the hit passages out of the others."""
    found = find_overlap(docs, benchmark, text, **options)
    return (found.where(~is_contaminated(F.col("overlap"), one_in))
            .withColumn(text, replace_spans(F.col(text), F.col("overlap.spans"))).drop("overlap"))
