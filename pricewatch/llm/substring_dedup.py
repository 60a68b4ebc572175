"""Substring deduplication: keep each passage in the first document that has it.

A passage is a window of consecutive words. Tasks hash the windows of their documents and deal
the hashes out to shards, where all windows with the same words meet and the smallest document id
wins. Before anything is shuffled, each task settles the windows that repeat within its own piece
of the corpus and sends only the smallest document of each, so a passage that a third of all
documents share costs a shard one entry per piece rather than one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize
from pricewatch.llm import scan

WINDOW_WORDS = 13
# Bytes of text whose windows one shard holds; a shard is worked on in one task's memory.
SHARD_BYTES = 8 << 20
# Bytes of text in which a task settles repeats before the shuffle.
PIECE_BYTES = 8 << 20


def _later(docs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Mark the entries whose window also belongs to a smaller document."""
    order = np.argsort(windows, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(windows[order]) != 0])[: len(windows)]
    smallest = np.minimum.reduceat(docs[order], begins) if len(begins) else docs
    out = np.empty(len(docs), bool)
    out[order] = docs[order] > np.repeat(smallest, np.diff(np.r_[begins, len(windows)]))
    return out


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int64()))


def _windows(batches: Iterator[pa.RecordBatch], window_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece: document and hash of every window, and whether a smaller document of the piece has it too."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in scan.chunks(batch.column(1), PIECE_BYTES):
            words = scan.find_words(batch.column(1).slice(a, b - a))
            text_of = scan.text_of_words(words)
            windows = scan.hash_windows(scan.hash_words(words), window_words)
            within = text_of[: len(windows)] == text_of[window_words - 1:] if len(windows) else np.zeros(0, bool)
            docs, windows = ids[a:b][text_of[: len(windows)][within]], windows[within].view(np.int64)
            yield docs, windows, _later(docs, windows)


def _settled(window_words: int):
    """Windows that a smaller document of the same piece has too. They are decided and meet no others."""
    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, windows, later in _windows(batches, window_words):
            yield pa.RecordBatch.from_arrays([pa.array(docs[later], pa.int64()), pa.array(windows[later], pa.int64())], ["doc", "window"])

    return settled


def _deal(window_words: int, shards: int):
    """The other windows, one entry for each document and shard."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, windows, later in _windows(batches, window_words):
            docs, windows = docs[~later], windows[~later]
            shard = windows.view(np.uint64) % np.uint64(shards)
            order = np.lexsort((docs, shard))
            docs, windows, shard = docs[order], windows[order], shard[order]
            begins = np.flatnonzero(np.r_[True, np.diff(shard) != 0])[: len(shard)]
            cuts = np.r_[begins, len(shard)]
            yield pa.RecordBatch.from_arrays([pa.array(shard[begins], pa.int32()), _lists(docs, cuts), _lists(windows, cuts)], ["shard", "doc", "window"])

    return deal


def _settle(dealt: pa.Table) -> pa.Table:
    """All entries of one shard -> documents and windows that a smaller document has too."""
    docs, windows = (dealt[name].combine_chunks().flatten().to_numpy() for name in ("doc", "window"))
    later = _later(docs, windows)
    return pa.table({"doc": docs[later], "window": windows[later]})


def _cut(window_words: int):
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        n_words, n_removed, kept = [], [], []
        for a, b in scan.chunks(texts):
            words = scan.find_words(texts.slice(a, b - a))
            lists = repeated.slice(a, b - a)
            hashes = scan.hash_words(words) if lists.null_count < len(lists) else None
            n_words.append(np.diff(words.first))
            for row, (first, upto) in enumerate(zip(words.first[:-1], words.first[1:])):
                text = texts[a + row].as_py() or ""
                if not lists[row].is_valid:
                    n_removed.append(0)
                    kept.append(text)
                    continue
                own = scan.hash_windows(hashes[first:upto], window_words).view(np.int64)
                gone = scan.covered_words(np.isin(own, lists[row].values.to_numpy()), window_words, upto - first)
                data, at, pieces = text.encode(), 0, []
                for s, e in zip(*scan.runs(gone)):
                    pieces.append(data[at: words.starts[first + s] - words.offsets[row]])
                    at = words.ends[first + e - 1] - words.offsets[row]
                n_removed.append(int(gone.sum()))
                kept.append(b"".join([*pieces, data[at:]]).decode())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "text"])

    return cut


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with a column ``kept``: the text without passages that an earlier document has.

    A word goes when it lies in a window of ``window_words`` words that also starts in a document
    with a smaller id. Windows are judged on the input, so long repeats go whole. ``kept`` has
    ``n_words``, ``n_removed`` and ``text``, where white space around a removed passage stays.

    A null text counts as empty. Rows without an id keep their text and count for no other row;
    rows that share an id count as one document. Texts shorter than a window lose nothing. Other
    columns stay; an existing ``kept`` is replaced. Windows are told apart by 64-bit hashes: among
    n windows about n*n / 2**65 pairs collide by chance.
    """
    known = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    dealt = known.mapInArrow(_deal(window_words, 1 + size // shard_bytes), "shard int, doc array<bigint>, window array<bigint>")
    # Finding the windows twice costs less than storing those that are settled on the way.
    settled = known.mapInArrow(_settled(window_words), "doc bigint, window bigint")
    # Written, so that the windows' shuffle is over before the texts' begins.
    later = materialize(dealt.groupBy("shard").applyInArrow(_settle, "doc bigint, window bigint").unionByName(settled))
    repeated = later.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("window").alias("_repeated"))
    joined = docs.join(repeated, F.col(doc_id).cast("long") == F.col("_doc"), "left").drop("_doc")
    cut = F.arrow_udf(_cut(window_words), "struct<n_words:bigint,n_removed:bigint,text:string>")
    return joined.withColumn("kept", cut(F.col(text), F.col("_repeated"))).drop("_repeated")
