"""Chat formatting by columnar byte assembly.

All turns of a batch are laid out at once: numpy computes the length of every segment, its place
in the output and the index of each byte, and headers and contents are copied into one
preallocated Arrow buffer. No text is joined or formatted row by row.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.scan import CHUNK_BYTES, text_bytes
from pricewatch.llm.spans import SPAN_TYPE

TRAINED_ROLE = "assistant"
# Markers around a turn: of the trained role, and of any other.
OPEN, CLOSE = {True: "<s>", False: "[INST]"}, {True: "</s>", False: "[/INST]"}
# A marker inside a text gets a backslash behind its first character; one that has some gets one more.
_MARKER = r"([<\[])(\\*)(/?)(s>|INST\])"
_ESCAPED = re.compile(r"([<\[])(\\*)\\(/?)(s>|INST\])")
_TURN = re.compile(r"(?:<s>|\[INST\])(.*?)\n(.*?)(?:</s>|\[/INST\])", re.S)


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _MARKER, r"\1\2\\\3\4")


def _escape_role(roles: pa.Array) -> pa.Array:
    """Roles stand on one line, so line feeds are written out."""
    return _escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3\4", text)


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _unescape(role))


def _place(out: np.ndarray, at: np.ndarray, source: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the pieces source[offsets[i]:offsets[i + 1]] to out[at[i]:...], all at once."""
    out[np.arange(offsets[-1]) + np.repeat(at - offsets[:-1], np.diff(offsets))] = source


def _assemble(turns: pa.ListArray) -> pa.Array:
    """Conversations as lists of (turn, role, text) -> formatted text and spans to train on."""
    of_turn = turns.flatten()
    convs = np.r_[0, np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False))].astype(np.int64)
    role, text = (pc.fill_null(of_turn.field(name), "") for name in ("role", "text"))
    trained = pc.equal(role, TRAINED_ROLE).to_numpy(zero_copy_only=False).astype(np.int64)
    role, text = _escape_role(role), _escape(text)
    mark = {kind: text_bytes(pa.array([names[False], names[True]])) for kind, names in (("open", OPEN), ("close", CLOSE))}

    def layout(role_size: np.ndarray, text_size: np.ndarray) -> np.ndarray:
        """Start of each turn's open marker, role, line feed, text and close marker; then the end."""
        size = lambda kind: np.diff(mark[kind][1])[trained]
        sizes = np.stack([size("open"), role_size, np.ones_like(role_size), text_size, size("close")], 1)
        return np.r_[0, np.cumsum(sizes.ravel())]

    (role_data, role_at), (text_data, text_at) = text_bytes(role), text_bytes(text)
    at = layout(np.diff(role_at), np.diff(text_at))
    out = np.empty(at[-1], np.uint8)
    for place, kind in ((0, "open"), (4, "close")):
        data, offsets = mark[kind]
        for which in (0, 1):
            own = at[place:-1:5][trained == which]
            piece = data[offsets[which]: offsets[which + 1]]
            _place(out, own, np.tile(piece, len(own)), np.arange(len(own) + 1) * len(piece))
    _place(out, at[1:-1:5], role_data, role_at)
    out[at[2:-1:5]] = ord("\n")
    _place(out, at[3:-1:5], text_data, text_at)
    formatted = pa.StringArray.from_buffers(len(turns), pa.py_buffer(at[5 * convs].astype(np.int32)), pa.py_buffer(out))

    length = lambda column: pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = layout(length(role), length(text))  # the same in code points
    own = np.flatnonzero(trained)
    begin = np.repeat(chars[5 * convs[:-1]], np.diff(convs))[own]
    spans = pa.StructArray.from_arrays([pa.array(chars[5 * own + 3] - begin, pa.int32()), pa.array(chars[5 * own + 4] - begin, pa.int32())], ["start", "end"])
    loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(own, convs), pa.int32()), spans)
    return pa.StructArray.from_arrays([formatted, loss], ["text", "loss"])


def _format(turns: pa.Array) -> pa.Array:
    sizes = np.cumsum(np.r_[0, pc.fill_null(pc.binary_length(turns.flatten().field("text")), 0).to_numpy(zero_copy_only=False)])
    upto = sizes[np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False)).astype(np.int64)] if len(turns) else sizes
    cuts = [0]
    while cuts[-1] < len(turns):
        before = upto[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(upto, before + CHUNK_BYTES, "right"))))
    parts = [_assemble(turns.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])] or [_assemble(turns)]
    return pa.concat_arrays(parts)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``formatted`` has the turns in order, each as marker, role, line feed, text, marker; markers
    inside roles and texts are escaped so that ``read_chats`` gives back what went in. ``loss``
    lists the code point spans of the assistant's texts, the part a model is trained on.

    Turns with equal numbers, repeated rows included, are all kept, ordered by role and text;
    turns without a number come first. A null role or text counts as empty, rows without an id
    form one conversation, and columns other than the four named are not read.
    """
    own = turns.select(F.col(conv_id), F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("_turn"))
    chats = own.groupBy(conv_id).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    done = F.arrow_udf(_format, f"struct<text:string,loss:{SPAN_TYPE}>")(F.col("_turns"))
    return chats.select(conv_id, done.alias("_chat")).select(conv_id, F.col("_chat.text").alias("formatted"), F.col("_chat.loss").alias("loss"))


def read_chats(formatted: Column, loss: Column) -> Column:
    """The turns of a formatted conversation as ``turns`` (role, text) and its trained ``texts``."""
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for chat, marked in zip(texts.to_pylist(), spans.to_pylist()):
            found = [{"role": _unescape_role(m[1]), "text": _unescape(m[2])} for m in _TURN.finditer(chat)]
            rows.append({"turns": found, "texts": [_unescape(chat[s["start"]: s["end"]]) for s in marked]})
        return pa.array(rows, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("texts", pa.list_(pa.string()))]))

    return F.arrow_udf(read, "struct<turns:array<struct<role:string,text:string>>,texts:array<string>>")(formatted, loss)
