"""Mixing sources to target weights by entropy balancing, with Spark's own functions only.

Each source must supply a given number of tokens. Among all document rates that do, balancing takes
those closest in entropy to one copy each. They are exponentially tilted by document size, with one
multiplier per source from the convex dual, which Newton's method solves for all sources at once
over counts of equal sizes. Rates are then rounded into copies so that rounding errors cancel out
along the sizes instead of adding up. What is left, which matters for sources with few documents, is
settled by a copy more or less of single documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize
from pricewatch.functions.stats import EXACT_DECIMAL

# No document is taken more often than this.
MAX_COPIES = 2
# Documents of one source and size are split over this many groups when they are numbered.
GROUPS = 64
# Rounding starts at one of so many offsets, the one that brings a source closest to its target.
OFFSETS = 32
# The dual is solved when every source's tokens are this close to its target.
TOLERANCE, MAX_STEPS = 1e-4, 60
# Documents to settle the rest with are chosen from so many classes of size for every doubling.
SIZE_CLASSES = 8
_STEEPEST = 700.0


def capped_targets(sources: DataFrame, total: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, size, weight``: shares of ``total`` by weight, capped per source.

    A target stops at ``max_copies`` times the source's size and the excess is shared again by
    weight until none is above. Sources are few beside documents; the order in which they reach
    their caps is found from running sums over one row per source. Null or non-positive weights get 0.
    """
    cap = F.col("size") * F.lit(float(max_copies))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    everywhere, order = Window.partitionBy(), Window.orderBy("_full_at", "source")
    ranked = (sources.withColumns({"_cap": cap, "_weight": weight, "_total": total})
              .withColumn("_full_at", F.when(F.col("_weight") > 0, F.col("_cap") / F.col("_weight")).otherwise(F.lit(float("inf"))))
              .withColumns({"_full": F.coalesce(F.sum(F.when(F.col("_weight") > 0, F.col("_cap"))).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
                            "_open": F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))}))
    # The level is what one unit of weight gets once the sources before are full.
    level = F.when(F.col("_open") > 0, F.greatest(F.col("_total") - F.col("_full"), F.lit(0.0)) / F.col("_open"))
    levelled = ranked.withColumn("_level", F.max(F.when((level <= F.col("_full_at")) & (F.col("_weight") > 0), level)).over(everywhere))
    return levelled.withColumn("target", F.when(F.col("_weight") == 0, F.lit(0.0)).otherwise(
        F.least(F.col("_cap"), F.coalesce(F.col("_level"), F.lit(float("inf"))) * F.col("_weight")))).select(*sources.columns, "target")


def _rate(tilt: Column, x: Column, max_copies: int) -> Column:
    """Copies of a document of relative size ``x``; without tilt one each when two are allowed."""
    return F.lit(float(max_copies)) / (1 + F.exp(-F.greatest(F.least(tilt * x, F.lit(_STEEPEST)), F.lit(-_STEEPEST))))


def balance(counts: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Solve the dual: ``source, target, _mean, tilt`` from documents counted by source and size.

    ``counts`` has ``source, size, n`` without empty documents. Newton steps are kept inside a
    bracket that shrinks each time, so they converge for every reachable target. A target at a
    source's limit, or of 0, is met by the steepest tilt at once.
    """
    tokens = F.sum(F.col("size") * F.col("n"))
    sizes = counts.groupBy(F.col("source").alias("_source")).agg((tokens / F.sum("n")).alias("_mean"), tokens.alias("_tokens"))
    limit = F.col("_tokens") * max_copies * (1 - TOLERANCE)
    edge = (F.col("target") >= limit) | (F.col("target") <= 0)
    state = materialize(targets.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "target", "_mean", F.when(F.col("target") >= limit, _STEEPEST).when(edge, -_STEEPEST).otherwise(0.0).alias("tilt"),
        F.lit(-_STEEPEST).alias("_low"), F.lit(_STEEPEST).alias("_high"), F.coalesce(edge, F.lit(True)).alias("_done")))
    for _ in range(MAX_STEPS):
        if state.where("not _done").isEmpty():
            break
        x, tokens = F.col("size") / F.col("_mean"), F.col("size") * F.col("n")
        rate = _rate(F.col("tilt"), x, max_copies)
        # Sums of decimals don't depend on the order in which rows arrive, so every run finds the same tilt.
        exact = lambda c: F.sum(c.cast(EXACT_DECIMAL)).cast("double")
        sums = (counts.join(state.where("not _done").withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                .groupBy("_source").agg(exact(tokens * rate).alias("_got"), exact(tokens * rate * (1 - rate / max_copies) * x).alias("_slope")))
        off = F.col("_got") - F.col("target")
        step = (state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
                .withColumns({"_low": F.when(off < 0, F.col("tilt")).otherwise(F.col("_low")), "_high": F.when(off > 0, F.col("tilt")).otherwise(F.col("_high")),
                              "_newton": F.col("tilt") - F.try_divide(off, F.col("_slope")),
                              "_done": F.col("_done") | (F.abs(off) <= TOLERANCE * F.col("target"))}))
        inside = (F.col("_newton") > F.col("_low")) & (F.col("_newton") < F.col("_high"))
        tilt = F.when(F.col("_done"), F.col("tilt")).when(inside, F.col("_newton")).otherwise((F.col("_low") + F.col("_high")) / 2)
        state = materialize(step.select("source", "target", "_mean", tilt.alias("tilt"), "_low", "_high", "_done"))
    return state.select("source", "target", "_mean", "tilt")


def _settle(taken: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Single changes of ``copies`` that bring every source closer to its target.

    Per source, one document of every size class and number of copies may change, the largest first,
    each by one copy if that lowers what is left. That is some hundred documents of a source at most.
    Returns ``source, size, _group, _number, _change``.
    """
    size_class = F.floor(F.log2("size") * SIZE_CLASSES)
    document = F.struct("size", "_group", "_number", "copies")
    classes = taken.where("size > 0").groupBy("source", size_class.alias("_class"), "copies").agg(
        F.sum(F.col("size") * F.col("copies")).alias("_got"), F.min(document).alias("_document"))
    sources = classes.groupBy(F.col("source").alias("_source")).agg(
        F.sum("_got").alias("_got"), F.reverse(F.array_sort(F.collect_list("_document"))).alias("_documents"))

    def change(left: Column, d: Column) -> Column:
        more = (d["copies"] < max_copies) & (F.abs(left - d["size"]) < F.abs(left))
        fewer = (d["copies"] > 0) & (F.abs(left + d["size"]) < F.abs(left))
        return F.when(more, 1).when(fewer, -1).otherwise(0)

    def step(state: Column, d: Column) -> Column:
        by = change(state["left"], d)
        return F.struct((state["left"] - by * d["size"]).alias("left"), F.concat(state["changes"], F.array(by)).alias("changes"))

    start = F.struct((F.col("target") - F.col("_got")).cast("double").alias("left"), F.array().cast("array<int>").alias("changes"))
    changes = F.aggregate("_documents", start, step, lambda state: state["changes"])
    return (sources.join(targets, F.col("source").eqNullSafe(F.col("_source"))).where("target > 0")
            .select("source", F.explode(F.arrays_zip("_documents", changes.alias("_change"))).alias("_d"))
            .select("source", "_d._documents.size", "_d._documents._group", "_d._documents._number", F.col("_d._change").alias("_change"))
            .where("_change != 0"))


def mix_sources(docs: DataFrame, targets: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                max_copies: int = MAX_COPIES, row: str | None = None) -> DataFrame:
    """One row per document: its id, ``source``, ``size``, ``target`` of its source, and ``copies``.

    ``size`` is a document's number of tokens and ``targets`` has a source's ``target`` in tokens.
    The copies' tokens add up to about the target, as near as single copies of its documents can bring them. A
    document has 0 to ``max_copies`` copies, the same in every run. Documents without tokens and
    documents of a source without a target have none. A null source is a source like any other;
    repeated rows count one by one. Texts are not shuffled. ``row`` may name a column that tells the
    rows apart; it is then returned too, so that each row finds its own copies.
    """
    # Documents are numbered within source, size and a group by hash, so no task gets a whole source.
    rows = materialize(docs.select(F.col(doc_id).alias("_id"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                                   (F.col(row) if row else F.lit(0)).alias("_row"))
                       .withColumn("_group", F.pmod(F.xxhash64("_id"), F.lit(GROUPS))))
    counts = materialize(rows.where("size > 0").groupBy("source", "size", "_group").agg(F.count("*").alias("n")))
    tilts = balance(counts.groupBy("source", "size").agg(F.sum("n").alias("n")), targets.select("source", F.col("target").cast("double")), max_copies)
    rate = F.when(F.col("target") > 0, _rate(F.col("t.tilt"), F.col("c.size") / F.col("t._mean"), max_copies)).otherwise(0.0)
    # Running sums of rates along the sizes: a document gets as many copies as whole numbers fall into its stretch.
    along = Window.partitionBy("source").orderBy("size", "_group").rowsBetween(Window.unboundedPreceding, -1)
    upto = lambda i: F.floor(F.col("_before") + i * F.col("_rate") + F.col("_offset"))
    placed = materialize(counts.alias("c").join(tilts.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
                         .select("c.source", "c.size", "c._group", "n", "target", rate.alias("_rate"))
                         .withColumn("_before", F.coalesce(F.sum(F.col("n") * F.col("_rate")).over(along), F.lit(0.0))))
    tried = placed.withColumn("_offset", F.explode(F.array(*[F.lit((i + 0.5) / OFFSETS) for i in range(OFFSETS)])))
    off = tried.groupBy("source", "_offset").agg(F.abs(F.sum(F.col("size") * (upto(F.col("n")) - upto(F.lit(0)))) - F.max("target")).alias("_off"))
    best = off.groupBy(F.col("source").alias("_source")).agg(F.min_by("_offset", F.struct("_off", "_offset")).alias("_offset"))
    placed = placed.join(best, F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "_group", "_rate", "_before", "_offset")
    number = F.row_number().over(Window.partitionBy("source", "size", "_group").orderBy("_id", "_row"))
    numbered = rows.withColumn("_number", number)
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.size") == F.col("p.size")) & (F.col("r._group") == F.col("p._group"))
    copies = F.least(F.coalesce(upto(F.col("_number")) - upto(F.col("_number") - 1), F.lit(0)), F.lit(max_copies))
    taken = materialize(numbered.alias("r").join(placed.alias("p"), same, "left").select("r.*", copies.cast("int").alias("copies")))
    changes = materialize(_settle(taken, targets.select("source", "target"), max_copies))
    changed = same & (F.col("r._number") == F.col("p._number"))
    settled = (taken.alias("r").join(changes.alias("p"), changed, "left")
               .select("r._id", "r._row", "r.source", "r.size", (F.col("copies") + F.coalesce("_change", F.lit(0))).alias("copies")))
    goal = targets.select(F.col("source").alias("_source"), F.col("target").cast("double"))
    return (settled.join(goal, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("_id").alias(doc_id), F.col("source").alias(source), "size", "target", "copies", *([F.col("_row").alias(row)] if row else [])))
