"""Words of many texts at once: positions and 64-bit hashes, computed with numpy on Arrow data.

Python code inside tasks meets texts as Arrow string arrays, whose bytes lie in one buffer. The
functions here find every word of such a buffer and hash words and word windows without making
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in pieces of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 4 << 20
_BLOCK = 1 << 18
# Odd multipliers: every odd number has an inverse modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C55
_WORD_BASE = 0xD6E8FEB86659FD93
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def byte_table(chosen) -> np.ndarray:
    """True for the chosen bytes."""
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


# Words between white space: everything but space, tab, line feed, \v, \f and carriage return.
NOT_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
# Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Words(NamedTuple):
    """Words of a chunk of texts: byte positions in ``data`` and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]
    offsets: np.ndarray  # and bytes offsets[i] to offsets[i + 1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``limit`` bytes together; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield at, upto
        at = upto


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """All maximal runs of ``word_bytes`` in each text. ``lower`` lower-cases A-Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    goes_on = np.zeros(len(data) + 1, bool)  # the byte before belongs to the same text's word
    goes_on[1:] = inside[:-1]
    goes_on[offsets] = False
    starts = np.flatnonzero(inside & ~goes_on)
    ends = np.flatnonzero(inside[:-1] & ~(inside & goes_on)[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


_UP, _DOWN = _powers(_BYTE_BASE, _BLOCK + 1), _powers(pow(_BYTE_BASE, -1, 2**64), _BLOCK + 1)


def hash_words(words: Words) -> np.ndarray:
    """One 64-bit hash per word, from prefix sums of a polynomial over the bytes."""
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        begin = words.starts[at]
        upto = max(at + 1, int(np.searchsorted(words.ends, begin + _BLOCK, "right")))
        n = int(words.ends[upto - 1] - begin)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BYTE_BASE, n), _powers(pow(_BYTE_BASE, -1, 2**64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((words.data[begin: begin + n].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        s, e = words.starts[at:upto] - begin, words.ends[at:upto] - begin
        out[at:upto] = (sums[e] - sums[s]) * down[s]
        at = upto
    return mix(out)


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every ``length`` consecutive words; entry i covers words i to i + length - 1.

    Windows are put together from doubled ones: 13 words from windows of 1, 4 and 8.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    shift = lambda span: np.uint64(pow(_WORD_BASE, span, 2**64))
    whole, covered, part, span, rest = None, 0, hashes, 1, length
    while rest:
        if rest & 1:
            if whole is None:
                whole = part
            else:
                n = len(hashes) - covered - span + 1
                whole = whole[:n] * shift(span) + part[covered: covered + n]
            covered += span
        rest >>= 1
        if rest:
            part = part[: len(part) - span] * shift(span) + part[span:]
            span *= 2
    return mix(whole[: len(hashes) - length + 1])


def text_of_words(words: Words) -> np.ndarray:
    """For each word, the row of its text."""
    return np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))


def covered_words(window_hit: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Mark the words that lie in a hit window of ``length`` words."""
    change = np.zeros(n_words + 1, np.int64)
    at = np.flatnonzero(window_hit)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.r_[False, marked, False].astype(np.int8)))
    return edge[::2], edge[1::2]
