"""Exact top-k inner-product search with a ball tree per shard.

A ball around some vectors bounds what any of them can score: the query's product with the centre,
plus the radius times the query's length. Each task builds a ball tree over every shard of vectors it
reads and descends it for many queries at once, for each query into the ball with the higher bound
first. Balls that cannot reach the query's current k-th score are skipped. That score is carried from
shard to shard, and all tasks start from the one found in a first shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize

TOP_K = 5
# Components are turned into whole numbers: floor(SCALE * x).
SCALE = 256.0
# Vectors under one tree, and in a ball that is not divided further.
SHARD_ROWS, LEAF_ROWS = 8192, 128
# Queries are sent to the tasks in blocks of about this many bytes; each block takes one pass.
BLOCK_BYTES = 16 << 20
_NONE = np.iinfo(np.int64).min
_FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def _matrices(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole-number vectors of each length with their ids; rows with a null or non-finite value are left out."""
    lengths = np.where(ids.is_valid(), pc.fill_null(pc.list_value_length(vectors), -1), -1)
    for length in np.unique(lengths[lengths >= 0]):
        rows = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float)
        with np.errstate(over="ignore", invalid="ignore"):
            whole = np.floor(scale * flat.reshape(len(rows), length))
        good = np.isfinite(whole).all(1)
        yield ids.take(pa.array(rows[good])).to_numpy(zero_copy_only=False), whole[good]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as longs, exact within their range; what lies beyond is set to its end."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    wide = a.astype(np.longdouble) @ b.T.astype(np.longdouble)
    inside = np.abs(wide) < 2.0 ** 63
    return np.where(inside, np.where(inside, wide, 0).astype(np.int64), np.where(wide > 0, np.iinfo(np.int64).max, _NONE + 1))


class Ball(NamedTuple):
    """Rows ``first`` to ``last`` of the reordered vectors, and the two balls they divide into."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    parts: tuple


def build_tree(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> tuple[Ball, np.ndarray]:
    """A ball tree and the order of the vectors it refers to. Each ball is halved between two far points."""
    order = np.arange(len(vectors))

    def build(first: int, last: int) -> Ball:
        own = vectors[order[first:last]]
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        parts = ()
        if last - first > leaf_rows and away.max() > 0:
            one = own[away.argmax()]
            other = own[np.linalg.norm(own - one, axis=1).argmax()]
            middle = (last - first) // 2
            order[first:last] = order[first:last][np.argpartition(own @ (other - one), middle)]
            parts = (build(first, first + middle), build(first + middle, last))
        return Ball(first, last, centre, float(away.max()), parts)

    return build(0, len(vectors)), order


class Best:
    """The best ``k`` scores found so far for some queries of one length, best first."""

    def __init__(self, numbers: np.ndarray, ids: np.ndarray, vectors: np.ndarray, level: np.ndarray, k: int):
        self.numbers, self.ids, self.vectors, self.level, self.k = numbers, ids, vectors, level.copy(), k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores, self.found = np.full((len(ids), k), _NONE), np.full((len(ids), k), _NONE)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a shard of vectors into account."""
        tree, order = build_tree(vectors)
        ids, vectors = ids[order], vectors[order]

        def bound(ball: Ball, queries: np.ndarray) -> np.ndarray:
            highest = self.vectors[queries] @ ball.centre + ball.radius * self.lengths[queries]
            return np.maximum(highest + 1e-9 * np.abs(highest) + 1e-3, _NONE)  # more than rounding can take away

        def visit(ball: Ball, queries: np.ndarray, bounds: np.ndarray) -> None:
            queries = queries[bounds >= self.level[queries]]  # an equal score may still win by its id
            if not len(queries):
                return
            if not ball.parts:
                self._score(queries, ids[ball.first:ball.last], vectors[ball.first:ball.last])
                return
            one, other = ball.parts
            at_one, at_other = bound(one, queries), bound(other, queries)
            ahead = at_one >= at_other
            visit(one, queries[ahead], at_one[ahead])
            visit(other, queries[~ahead], at_other[~ahead])
            visit(other, queries[ahead], at_other[ahead])
            visit(one, queries[~ahead], at_one[~ahead])

        everyone = np.arange(len(self.ids))
        visit(tree, everyone, bound(tree, everyone))

    def _score(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _products(self.vectors[queries], vectors)
        row, column = np.nonzero((scores >= self.level[queries][:, None]) & (ids[None, :] != self.ids[queries][:, None]))
        if not len(row):
            return
        touched, row_of = np.unique(row, return_inverse=True)
        own = queries[touched]
        rows = np.r_[np.repeat(np.arange(len(own)), self.k), row_of]
        all_scores, all_ids = np.r_[self.scores[own].ravel(), scores[row, column]], np.r_[self.found[own].ravel(), ids[column]]
        order = np.lexsort((all_ids, ~all_scores, rows))  # ~ turns longs around without overflow
        begins = np.searchsorted(rows[order], np.arange(len(own)))
        top = order[begins[:, None] + np.arange(self.k)]
        self.scores[own], self.found[own] = all_scores[top], all_ids[top]
        self.level[own] = np.maximum(self.level[own], self.scores[own, -1])

    def rows(self) -> pa.RecordBatch:
        row, rank = np.nonzero((self.scores > _NONE) & (self.scores >= self.level[:, None]))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (self.numbers[row], self.ids[row], self.found[row, rank], self.scores[row, rank])],
                                          ["query", "query_id", "vec_id", "score"])


def _searcher(queries: list[tuple[np.ndarray, np.ndarray, np.ndarray]], levels: dict[int, int], k: int, scale: float, shard_rows: int):
    """Batches of (id, vector) -> the best of all that a task read, for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {vectors.shape[1]: Best(numbers, ids, vectors, np.array([levels.get(n, _NONE) for n in numbers.tolist()]), k) for numbers, ids, vectors in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                shard = batch.slice(at, shard_rows)
                for ids, vectors in _matrices(shard.column(0), shard.column(1), scale):
                    if vectors.shape[1] in best and len(vectors):
                        best[vectors.shape[1]].search(ids, vectors)
        yield from (found.rows() for found in best.values())

    return search


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, vec_id: str = "vec_id", vector: str = "embedding",
                 scale: float = SCALE, shard_rows: int = SHARD_ROWS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both tables have an id and a list of numbers, of which ``floor(scale * x)`` counts, so that scores
    are whole numbers and exact. Equal scores are ranked by the smaller id. A query is not compared
    with rows that have its own id, nor with vectors of another length; one with fewer than ``k``
    partners gets all of them.

    Rows whose id or vector is null, or that hold a null or non-finite number, take no part. A repeated
    vector counts once for each row, a repeated query once. Scores beyond a long are set to its end.
    Other columns are ignored, and an empty table on either side gives no rows.
    """
    pairs = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    # Stored, so that each block reads only its own queries, numbered in the same way.
    asked = materialize(queries.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).dropna().distinct())
    size = asked.agg(F.coalesce(F.sum(F.size("vector") * 8 + 16), F.lit(0))).first()[0]
    blocks = 1 + size // block_bytes
    # Collected first, which reads only as many partitions as it needs.
    shard = vectors.sparkSession.createDataFrame(pairs.limit(shard_rows).toArrow(), pairs.schema)
    found = []
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).toArrow()
        own, n = [], 0
        for ids, whole in _matrices(table["id"].combine_chunks(), table["vector"].combine_chunks(), scale):
            own.append((block + blocks * np.arange(n, n + len(ids)), ids, whole))
            n += len(ids)
        # The k-th scores of a first shard are reached by the whole table too, so every task starts there.
        first = shard.mapInArrow(_searcher(own, {}, k, scale, shard_rows), _FOUND)
        levels = first.groupBy("query").agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).where(F.size("s") >= k).select("query", F.col("s")[k - 1])
        best = pairs.mapInArrow(_searcher(own, dict(map(tuple, levels.collect())), k, scale, shard_rows), _FOUND)
        found.append(materialize(best) if blocks > 1 else best)
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
