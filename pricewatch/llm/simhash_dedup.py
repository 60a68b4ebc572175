"""SimHash near-duplicates by ball hashing that meets in the middle.

Two fingerprints within a radius have a point between them that is at most half the radius from
either. Every fingerprint therefore emits all variants within half the radius; equal variants meet
in a shuffle, and the fingerprints that met are verified. For an odd radius the bit that is left
over is absorbed by blanking one block of bits at a time: of the fingerprints' differences at
least one lies in some block, and without it the rest splits evenly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize, number_rows
from pricewatch.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_BITS = 64
# Blocks that an odd radius blanks in turn. Few make fewer variants, many make rarer chance meetings.
BLOCKS = 4
_PIECE = 1 << 16


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.r_[0, ends[:-1] + 1]
    span = min(shingle_words, len(words))
    begins, ends = begins[: len(words) - span + 1].tolist(), ends[span - 1:].tolist()
    votes = np.zeros(_BITS, np.int64)
    for at in range(0, len(begins), _PIECE):
        hashes = [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(begins[at: at + _PIECE], ends[at: at + _PIECE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(begins), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text: a bit is set when over half of the shingles' hashes have it set.

    Shingles are ``shingle_words`` consecutive words, A-Z lower-cased, joined by one space, with
    repeats; a shorter text is one shingle. A null text and one without words have fingerprint 0.
    """
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(of, "bigint")(text)


def _variant_masks(radius: int) -> list[tuple[int, int]]:
    """(bits to keep, bits to flip) of every variant within half the radius."""
    blocks = [range(i * _BITS // BLOCKS, (i + 1) * _BITS // BLOCKS) for i in range(BLOCKS)] if radius % 2 else [range(0)]
    signed = lambda bits: (lambda x: x - (1 << _BITS) if x >> (_BITS - 1) else x)(sum(1 << b for b in bits))
    return [(signed(rest), signed(flip)) for blank in blocks for rest in [sorted({*range(_BITS)} - {*blank})]
            for n in range(radius // 2 + 1) for flip in combinations(rest, n)]


def _chain(met: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within ``radius`` among ``met``: fewer links than members."""
    links, rest = [], met
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            links += [(int(at), int(x)) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def _verify(radius: int):
    """Rows (variant, print) sorted by variant -> links between prints that met and are near."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        variants, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                variants = np.r_[variants, batch.column(0).to_numpy()]
                prints = np.r_[prints, batch.column(1).to_numpy()]
            begins = np.flatnonzero(np.r_[True, np.diff(variants) != 0])[: len(variants)]
            if batch is not None:  # the last variant may go on in the next batch
                done = begins[-1] if len(begins) else 0
                begins = begins[:-1]
            else:
                done = len(variants)
            sizes = np.diff(np.r_[begins, done])
            pairs = begins[sizes == 2]
            a, b = prints[pairs], prints[pairs + 1]
            near = np.bitwise_count(a ^ b) <= radius
            links = [np.stack([a[near], b[near]], 1)]
            links += [np.array(_chain(np.unique(prints[s: s + n]), radius), np.int64).reshape(-1, 2)
                      for s, n in zip(begins[sizes > 2], sizes[sizes > 2])]
            links = np.unique(np.sort(np.concatenate(links), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
            variants, prints = variants[done:], prints[done:]

    return verify


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_prints(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of ``prints`` (one column) within ``radius`` bits.

    Linked values are within the radius. Where many values meet, links chain them up instead of
    pairing all with all. A variant brings together at most the values that differ in one block
    and half the radius, so what a task holds at once is bounded for any input.
    """
    masks = F.array(*[F.struct(F.lit(keep).alias("keep"), F.lit(flip).alias("flip")) for keep, flip in _variant_masks(radius)])
    variants = (prints.toDF("print").where("print is not null").distinct().select("print", F.explode(masks).alias("m"))
                .select(F.col("print").bitwiseAND(F.col("m.keep")).bitwiseXOR(F.col("m.flip")).alias("variant"), "print"))
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(_verify(radius), "a bigint, b bigint").distinct())


def _smallest_members(prints: DataFrame, member: str, max_distance: int) -> DataFrame:
    """Each ``fingerprint`` with the ``smallest`` value of ``member`` in its group of near ones."""
    nodes = connected_components(near_prints(prints.select("fingerprint"), max_distance))
    groups = (prints.groupBy("fingerprint").agg(F.min(member).alias("_least")).join(nodes, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "_least", F.coalesce("component", "fingerprint").alias("_group")))
    smallest = groups.groupBy("_group").agg(F.min("_least").alias("smallest"))
    return groups.join(smallest, "_group").select("fingerprint", "smallest")


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over fingerprints that differ in at most
    ``max_distance`` bits. Documents without words share fingerprint 0 and link like any other.
    Rows without an id get the component of their fingerprint, which is null when no row in it has
    an id. Repeated rows stay. Documents with equal fingerprints are one node of the graph, however
    many they are. An empty table gives an empty result.
    """
    prints = materialize(docs.select(F.col(doc_id), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    known = _smallest_members(prints, doc_id, max_distance).withColumnRenamed("smallest", "component_id")
    return prints.join(known, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last. Among rows that share an id a hash of the text decides, so that
    the same text stays in every run; of equal rows one stays.
    """
    rows = number_rows(docs, "_row")
    place = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"), F.col("_row").alias("row"))
    prints = materialize(rows.select(place.alias("place"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    extra = prints.join(_smallest_members(prints, "place", max_distance), "fingerprint").where("place.row != smallest.row")
    return rows.join(extra.select(F.col("place.row").alias("_row")), "_row", "left_anti").drop("_row")
