"""Grouping of spelling variants: words one letter away from a much more frequent word.

One edit changes few letter counts: a replaced letter takes one away and adds one, an inserted letter
adds one. Words are therefore kept in k-d trees over their letter counts, one for each length, and a
word only meets the words of its own length, or one letter more, whose boxes it can reach by one edit.
For what is left the order of the letters decides.

The trees are spread over the cluster. Coarse trees divide each length into cells of about equal size;
a word lies in one cell and is looked up in the few others within reach. Each cell is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS, MIN_COUNT = 6, 5
# A variant's form is at least so many times as frequent.
MIN_RATIO = 5
# Words in a cell, and about how many words, chosen by hash, the cells' borders are drawn from.
CELL_WORDS, SAMPLE_WORDS = 8192, 100_000
_LEAF, _PAIRS = 16, 1 << 19
_KINDS = 27  # counts of a to z and of all other characters


class Node(NamedTuple):
    """A box of letter counts, with the rows in it or its two halves."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    parts: tuple


def build_tree(counts: np.ndarray, leaf: int, open_ended: bool = False) -> Node:
    """K-d tree over rows of letter counts. Boxes fit their rows closely, or cover all counts between them."""
    def build(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        own = counts[rows]
        if not open_ended:
            low, high = own.min(0), own.max(0)
        if len(rows) > leaf and (own.max(0) > own.min(0)).any():
            letter = int(own.var(0).argmax())
            values = own[:, letter]
            border = min(int(np.median(values)), int(values.max()) - 1)
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = border, border + 1
            return Node(low, high, rows[:0], (build(rows[values <= border], low, below), build(rows[values > border], above, high)))
        return Node(low, high, rows, ())

    return build(np.arange(len(counts)), np.zeros(_KINDS, counts.dtype), np.full(_KINDS, np.iinfo(counts.dtype).max, counts.dtype))


def reach(node: Node, counts: np.ndarray, fewer: int) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves that rows of ``counts`` reach by adding one letter after taking away up to ``fewer``."""
    def visit(node: Node, rows: np.ndarray) -> Iterator[tuple[Node, np.ndarray]]:
        own = counts[rows]
        near = (np.maximum(node.low, own) - own).sum(1) <= 1
        near &= (own - np.minimum(node.high, own)).sum(1) <= fewer
        rows = rows[near]
        if len(rows) and not node.parts:
            yield node, rows
        elif len(rows):
            for part in node.parts:
                yield from visit(part, rows)

    return visit(node, np.arange(len(counts)))


def _letters(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters and letter counts of words of one length."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), length)
    kinds = np.where((codes >= 97) & (codes < 123), codes - 97, 26) + _KINDS * np.arange(len(words))[:, None]
    counts = np.bincount(kinds.ravel(), minlength=_KINDS * len(words)).reshape(-1, _KINDS)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes, counts.astype(np.int16 if length < 2 ** 15 else np.int32)


def _same_letters(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows; rows sorted by them; and where each one's rows begin and how many there are."""
    distinct, which = np.unique(counts, axis=0, return_inverse=True)
    sizes = np.bincount(which, minlength=len(distinct))
    return distinct, np.argsort(which, kind="stable"), np.cumsum(sizes) - sizes, sizes


def _one_edit(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """True where ``others`` differ by one replaced letter, or by one more letter when they are longer."""
    length = words.shape[1]
    if others.shape[1] == length:
        return (words != others).sum(1) == 1
    stop = np.zeros((len(words), 1), bool)
    ahead = np.hstack([words == others[:, :-1], stop]).argmin(1)
    behind = np.hstack([(words == others[:, 1:])[:, ::-1], stop]).argmin(1)
    return ahead + behind >= length


def near_pairs(words: list[str], others: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of a word and another that are one edit apart. Each list has one length, the second's is equal or one more."""
    if not words or not others:
        return
    fewer = 1 - (len(others[0]) - len(words[0]))
    (codes, counts), (other_codes, other_counts) = _letters(words, len(words[0])), _letters(others, len(others[0]))
    own, order, begins, sizes = _same_letters(counts)
    other, other_order, other_begins, other_sizes = _same_letters(other_counts)
    for leaf, rows in reach(build_tree(other, _LEAF), own, fewer):
        change = other[leaf.rows][None] - own[rows][:, None]
        added, taken = np.maximum(change, 0).sum(2), np.maximum(-change, 0).sum(2)
        # Letters beyond a to z are counted together, so one may replace another without a trace.
        a, b = np.nonzero((added == 1) & (taken == fewer) | (added == 0) & (taken == 0) & (own[rows][:, None, 26] > 0))
        a, b = rows[a], leaf.rows[b]
        upto = np.cumsum(sizes[a] * other_sizes[b])
        at = 0
        while at < len(a):
            until = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + _PAIRS, "right")))
            n = sizes[a[at:until]] * other_sizes[b[at:until]]
            pair = np.repeat(np.arange(at, until), n)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
            i = order[begins[a[pair]] + place // other_sizes[b[pair]]]
            j = other_order[other_begins[b[pair]] + place % other_sizes[b[pair]]]
            near = _one_edit(codes[i], other_codes[j])
            yield i[near], j[near]
            at = until


def _cells(words: DataFrame, cell_words: int, sample_words: int) -> dict[int, tuple[int, Node]]:
    """For each length, the number of its first cell and the coarse tree whose leaves are its cells."""
    lengths = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    sample: dict[int, list[str]] = {}
    if max(lengths.values(), default=0) > cell_words:
        one_in = 1 + sum(lengths.values()) // sample_words
        for word in words.select("word").where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).toArrow()["word"].to_pylist():
            sample.setdefault(len(word), []).append(word)
    found, first = {}, 0
    for length, count in sorted(lengths.items()):
        chosen = sample.get(length, []) if count > cell_words else []
        tree = build_tree(_letters(chosen, length)[1], max(1, len(chosen) * cell_words // count), open_ended=True)
        found[length] = (first, tree)
        first += sum(1 for _ in _leaves(tree))
    return found


def _leaves(node: Node) -> Iterator[Node]:
    if node.parts:
        for part in node.parts:
            yield from _leaves(part)
    else:
        yield node


def _send(cells: dict[int, tuple[int, Node]]):
    """Words -> a row for each cell that a word lies in (``home``) or has to be looked up in."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {id(leaf): first + i for first, tree in cells.values() for i, leaf in enumerate(_leaves(tree))}
        for batch in batches:
            words = np.array(batch.column(0).to_pylist(), object)
            sizes = np.array([len(w) for w in words], np.int64)
            cell, row, home = [], [], []
            for length in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == length)
                counts = _letters(words[own].tolist(), length)[1]
                for more in (0, 1):
                    for leaf, rows in reach(cells[length + more][1], counts, 1 - more) if length + more in cells else ():
                        cell.append(np.full(len(rows), numbers[id(leaf)]))
                        row.append(own[rows])
                        home.append(((counts[rows] >= leaf.low) & (counts[rows] <= leaf.high)).all(1) & (more == 0))
            if row:
                taken = batch.take(pa.array(np.concatenate(row)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cell), pa.int32()), *taken.columns, pa.array(np.concatenate(home))], ["cell", "word", "n", "home"])

    return send


def _search(rows: pa.Table) -> pa.Table:
    """The words of one cell and those looked up in it -> words that are one edit apart."""
    words, n, home = np.array(rows["word"].to_pylist(), object), rows["n"].to_numpy(), rows["home"].to_numpy()
    sizes = np.array([len(w) for w in words], np.int64)
    inside = np.flatnonzero(home)
    length = sizes[inside[0]] if len(inside) else 0
    word, near = [inside[:0]], [inside[:0]]
    for shorter in (0, 1):
        asked = np.flatnonzero(sizes == length - shorter)
        for i, j in near_pairs(words[asked].tolist(), words[inside].tolist()):
            # Words of one length look each other up; of two lengths only the shorter one does.
            word += [asked[i]] + [inside[j]] * shorter
            near += [inside[j]] + [asked[i]] * shorter
    word, near = np.concatenate(word), np.concatenate(near)
    take = lambda rows_of: rows["word"].combine_chunks().take(pa.array(rows_of))
    return pa.table({"word": take(word), "near": take(near), "near_n": n[near]})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS, sample_words: int = SAMPLE_WORDS) -> DataFrame:
    """All pairs of distinct ``words`` (columns ``word`` and ``n``) that are one edit apart, in both directions.

    Returns ``word, near, near_n``. An edit inserts, deletes or replaces one code point.
    """
    sent = words.select("word", F.col("n").cast("long")).mapInArrow(_send(_cells(words, cell_words, sample_words)), "cell int, word string, n bigint, home boolean")
    return sent.groupBy("cell").applyInArrow(_search, "word string, near string, near_n bigint")


def words_of(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """One row per word of at least ``min_letters`` letters in each text, with A-Z lower-cased, as ``word``.

    Words are maximal runs of Latin letters. The other columns stay, the text and an existing ``word``
    don't. Null texts have no words.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{min_letters},}}+"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*kept, F.explode(found).alias("word")).withColumn("word", lower)


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of every word in ``forms`` (``word``, ``form``); each step doubles the distance covered."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        stepped = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        roots = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, word: Column | str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                    min_ratio: int = MIN_RATIO, cell_words: int = CELL_WORDS) -> DataFrame:
    """Variants and their forms, from a table with one row per occurrence of a word.

    Words of at least ``min_letters`` code points that occur ``min_count`` times count. Two are near
    when one inserted, deleted or replaced code point tells them apart. A word's ``form`` is its most
    frequent near word, the first in code-point order among equals, if that is at least ``min_ratio``
    times as frequent as the word; else it has none. Returns ``word, form, root, n, n_near, form_n``:
    ``root`` is where the forms lead, the word itself without one, and ``n_near`` its near words.

    Null words are ignored, other columns too; without words the result is empty.
    """
    own = F.col(word) if isinstance(word, str) else word
    counted = materialize(words.select(own.alias("word")).where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted, cell_words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    frequent = F.col("form_n") >= min_ratio * F.col("n")
    found = materialize(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
