"""Finding and replacing spans of characters, with Spark's own string functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positions are code points counted from 0; the end is exclusive.
SPAN_TYPE = "array<struct<start:int,end:int>>"
# Java and Spark class of the white space that separates words.
SPACE = r"[ \t\n\x0B\f\r]"
# Results that ``running`` adds to one list before it begins another.
_BLOCK = 256


def computed_once(column: Column) -> Column:
    """The same column, kept by the optimiser where it is.

    A filter on a computed column is otherwise moved below the columns it was made from, and their
    expressions are then put into lambdas and computed anew for every element of an array.
    """
    return F.when(F.monotonically_increasing_id() >= 0, column)


def split_words(text: Column) -> Column:
    """Words between white space; none for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` where ``value`` is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], out: Callable[[Column, Column], Column], out_type: str) -> Column:
    """A list of ``out(state, item)`` for every item, where ``step(state, item)`` gives the next state.

    Results are gathered in blocks: adding to one list copies it, which takes too long when it is long.
    """
    def of_block(state: Column, block: Column) -> Column:
        begin = F.struct(state.alias("state"), F.array().cast(f"array<{out_type}>").alias("outs"))
        return F.aggregate(block, begin, lambda done, x: F.struct(step(done["state"], x).alias("state"), F.concat(done["outs"], F.array(out(done["state"], x))).alias("outs")))

    def of_all(own: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(own) - 1) / _BLOCK).cast("int"))
        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{out_type}>>").alias("outs"))
        add = lambda done, b: bound(of_block(done["state"], F.slice(own, b * _BLOCK + 1, F.lit(_BLOCK))), lambda new: F.struct(
            new["state"].alias("state"), F.concat(done["outs"], F.array(new["outs"])).alias("outs")))
        return F.when(F.size(own) > 0, F.flatten(F.aggregate(blocks, begin, add, lambda done: done["outs"]))).otherwise(F.array().cast(f"array<{out_type}>"))

    return bound(items, of_all)


def find_spans(text: Column, pattern: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a Java pattern: ``start``, ``end`` and a group as ``value``.

    The pieces between matches give the positions: text is split by the same pattern that matched.
    The pattern must not match the empty string.
    """
    kind = "struct<start:int,end:int,value:string>"
    begin = lambda at, x: at + F.length(x["gap"])
    end = lambda at, x: begin(at, x) + F.length(x["found"])
    span = lambda at, x: F.struct(begin(at, x).alias("start"), end(at, x).alias("end"), x["value"].alias("value"))

    def spans(found: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else found
        steps = F.slice(F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), values.alias("value")), F.lit(1), F.size(found))
        return F.when(F.size(found) > 0, running(steps, F.lit(0), end, span, kind)).otherwise(F.array().cast(f"array<{kind}>"))

    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``. Both are sorted by start; ``spans`` don't overlap each other."""
    side = lambda x, own: F.struct(x["start"].alias("start"), F.lit(own).alias("own"), x["end"].alias("end"), x["value"].alias("value"))
    merged = F.sort_array(F.concat(F.transform(others, lambda x: side(x, False)), F.transform(spans, lambda x: side(x, True))))
    kind = "struct<start:int,own:boolean,end:int,value:string,covered:int>"
    # How far the others before each span reach; the next entry tells whether one begins inside it.
    reach = running(merged, F.lit(0), lambda upto, x: F.when(x["own"], upto).otherwise(F.greatest(upto, x["end"])),
                    lambda upto, x: F.struct(x["start"].alias("start"), x["own"].alias("own"), x["end"].alias("end"), x["value"].alias("value"), upto.alias("covered")), kind)
    free = bound(reach, lambda all_of: F.filter(all_of, lambda x, i: x["own"] & (x["covered"] <= x["start"]) & F.coalesce(F.get(all_of, i + 1)["start"] >= x["end"], F.lit(True))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(F.transform(free, lambda x: F.struct(x["start"], x["end"], x["value"])))


def joined_spans(spans: Column) -> Column:
    """``start`` and ``end`` of spans sorted by start, where overlapping ones are one."""
    kind = "struct<start:int,end:int,reach:int>"
    reach = running(spans, F.lit(0), lambda upto, s: F.greatest(upto, s["end"]),
                    lambda upto, s: F.struct(s["start"].alias("start"), s["end"].alias("end"), upto.alias("reach")), kind)

    def join(all_of: Column) -> Column:
        begins = F.filter(all_of, lambda s, i: (i == 0) | (s["start"] >= s["reach"]))
        last = F.array_max(F.transform(all_of, lambda s: s["end"]))
        return bound(begins, lambda own: F.transform(own, lambda s, i: F.struct(s["start"].alias("start"), F.coalesce(F.get(own, i + 1)["reach"], last).alias("end"))))

    return bound(reach, join)


def replace_spans(text: Column, spans: Column, replacement: str = "") -> Column:
    """``text`` with each span replaced. Spans are sorted and apart; without any, the text stays.

    The text is cut into stretches of many spans first, as finding a position means reading up to it.
    """
    end_before = lambda own, i: F.when(i == 0, F.lit(0)).otherwise(F.get(own, i - 1)["end"])

    def stretch(own: Column, first: Column) -> Column:
        last = F.least(first + _BLOCK, F.size(own))
        begin = end_before(own, first)
        part = F.struct(F.substring(text, begin + 1, end_before(own, last) - begin).alias("text"), begin.alias("begin"),
                        F.concat(F.array(F.struct(begin.alias("start"), begin.alias("end"))), F.transform(F.slice(own, first + 1, F.lit(_BLOCK)), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))).alias("spans"))
        piece = lambda p, i: F.substring(p["text"], F.get(p["spans"], i - 1)["end"] - p["begin"] + 1, F.get(p["spans"], i)["start"] - F.get(p["spans"], i - 1)["end"])
        return bound(part, lambda p: F.array_join(F.transform(F.sequence(F.lit(1), F.size(p["spans"]) - 1), lambda i: F.concat(piece(p, i), F.lit(replacement))), ""))

    def replace(own: Column) -> Column:
        stretches = F.transform(F.sequence(F.lit(0), F.size(own) - 1, F.lit(_BLOCK)), lambda first: stretch(own, first))
        return F.concat(F.array_join(stretches, ""), F.substring(text, end_before(own, F.size(own)) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, bound(spans, replace)).otherwise(text)
