"""Personal data with a skip-chain conditional random field.

Fixed patterns find data with a known form. The field then labels every token that has a digit or
an at sign: neighbours in the text share a chain potential, and all mentions of a number or address
in a document share a skip potential with one common node. A mention of known form settles that
node, and with it bare mentions any distance away, such as a phone number without its prefix.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Documents with candidates that the field learns from, and their bytes of text: those with the smallest ids.
TRAINING_DOCS, TRAINING_BYTES = 400, 4 << 20
# Marginal probability from which a token is reported.
MIN_PROBABILITY = 0.9
_STEPS, _RATE, _DECAY = 600, 3.0, 1e-4
# Messages of a text have settled when none changes by more; the passes end a text that keeps swinging.
_SETTLED, _MAX_PASSES = 1e-3, 1000
# Digits that two mentions of a number have in common, however they are grouped.
_SHARED_DIGITS = 7
# Weight from which training starts that a token has the label of what it mentions: 99 of 100 do.
_CONSISTENCY = 6.0
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED, _CARD = re.compile(r"[0-9]+(?:\.[0-9]+)*"), re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")  # looks at each word once
_EDGES = ".,;:!?()[]<>\"'"


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if begin < at else None
        if found:
            yield begin, found.end()
        done = found.end() if found else at + 1  # no address goes over another at sign
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in _DOTTED.finditer(text):
        parts, begin = found[0].split("."), found.start()
        for i in range(0, len(parts) - 3, 4):
            own = parts[i: i + 4]
            end = begin + sum(map(len, own)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in own):
                yield begin, end
            begin = end + 1


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the data with a known form, sorted."""
    found = [(s, 0, e) for s, e in _emails(text)] + [(s, 1, e) for s, e in _addresses(text)]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


class Graph(NamedTuple):
    """Candidate tokens of some texts: features, links of neighbours, and links to shared nodes.

    ``skip`` has pairs of a token and the node of what it mentions; ``shared`` is each node's text.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    shared: np.ndarray


def _features(token: str) -> list[bool]:
    bare, digits = token.strip(_EDGES), _digits(token)
    n, parts = len(digits), bare.split(".")
    return [True, "@" in token, "@" in token and "." in token.rpartition("@")[2], token.startswith("+"), token.startswith("("), "-" in bare[1:-1],
            n <= 2, 3 <= n <= 4, 5 <= n <= 6, 7 <= n <= 8, 9 <= n <= 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and _luhn(digits), any(c.isalpha() for c in token),
            len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts), "=" in token or '"' in token]


def _mentions(run: list[tuple[int, str]]) -> Iterator[tuple[str, list[int]]]:
    """Shared digits in neighbouring tokens: the digits, and the tokens they touch.

    They end with a token, or begin with one and go on in the next, so that numbers meet whether
    or not they are grouped, and whatever stands before or after them.
    """
    digits, ends = "", []
    for _, token in run:
        digits += _digits(token)
        ends.append(len(digits))
    begins = [0, *ends[:-1]]
    across = {b for b, e in zip(begins, ends) if e < b + _SHARED_DIGITS <= len(digits)}
    first = 0
    for at in sorted(across | {e - _SHARED_DIGITS for e in ends if e >= _SHARED_DIGITS}):
        while ends[first] <= at:
            first += 1
        last = first
        while last < len(run) and begins[last] < at + _SHARED_DIGITS:
            last += 1
        yield digits[at: at + _SHARED_DIGITS], [i for i, _ in run[first:last]]


def _shared(runs: list[list[tuple[int, str]]]) -> dict[int, str]:
    """What each token of a text mentions, if that is mentioned again; the most frequent of several."""
    found: dict[str, list[list[int]]] = {}
    for run in runs:
        if "@" in run[0][1]:
            found.setdefault(run[0][1].strip(_EDGES).lower(), []).append([run[0][0]])
        else:
            for key, tokens in _mentions(run):
                found.setdefault(key, []).append(tokens)
    best: dict[int, tuple[int, str]] = {}
    for key, places in found.items():
        for i in (i for tokens in places for i in tokens if len(places) > 1):
            best[i] = max(best.get(i, (0, "")), (len(places), key))
    return {i: key for i, (_, key) in best.items()}


def build_graph(texts: list[str]) -> Graph:
    rows, chain, skip, shared = [], [], [], []
    for number, text in enumerate(texts):
        runs: list[list[tuple[int, str]]] = []
        for found in _TOKEN.finditer(text):
            here, token = len(rows), found[0]
            near = bool(runs) and found.start() - rows[-1][2] == 1
            if near:
                chain.append((here - 1, here))
            if near and "@" not in token and "@" not in runs[-1][-1][1]:
                runs[-1].append((here, token))
            else:
                runs.append([(here, token)])
            rows.append((number, found.start(), found.end(), _features(token)))
        nodes: dict[str, int] = {}
        for i, key in _shared(runs).items():
            skip.append((i, nodes.setdefault(key, len(shared) + len(nodes))))
        shared += [number] * len(nodes)
    column = lambda i, kind: np.array([r[i] for r in rows], kind)
    pairs = lambda links: np.array(links, np.int64).reshape(-1, 2)
    return Graph(column(0, np.int64), column(1, np.int64), column(2, np.int64), column(3, float).reshape(-1, len(_features(""))), pairs(chain), pairs(skip),
                 np.array(shared, np.int64))


class _Overlaps:
    """Sorted (start, kind, end) spans, to look up the first one that a stretch of text touches."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.spans, self.reach = spans, list(accumulate((end for _, _, end in spans), max))

    def first(self, start: int, end: int) -> int | None:
        """Kind of the first span that overlaps the stretch."""
        at = bisect_right(self.reach, start)
        return self.spans[at][1] if at < len(self.spans) and self.spans[at][0] < end else None


def _known_labels(graph: Graph, known: list[list[tuple[int, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Labels of the tokens inside known data, and of the shared nodes they mention; 0 for others."""
    labels, shared = np.zeros(len(graph.text), np.int64), np.zeros(len(graph.shared), np.int64)
    overlaps = [_Overlaps(own) for own in known]
    for i, (text, start, end) in enumerate(zip(graph.text.tolist(), graph.start.tolist(), graph.end.tolist())):
        kind = overlaps[text].first(start, end)
        labels[i] = 0 if kind is None else kind + 1
    np.maximum.at(shared, graph.skip[:, 1], labels[graph.skip[:, 0]])
    return labels, shared


class Field(NamedTuple):
    """Weights: features by label, and label by label along chain and skip links. Label 0 is none."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[str]) -> Field:
    """Fit by pseudo-likelihood; tokens inside known data, or that mention it again, have its kind."""
    graph, k = build_graph(texts), len(KINDS) + 1
    labels, shared = _known_labels(graph, [known_spans(text) for text in texts])
    token, node = graph.skip.T
    labels[token] = np.where(labels[token] > 0, labels[token], shared[node])
    truth = np.eye(k)[labels]
    before, after, alike = (np.zeros_like(truth) for _ in range(3))
    before[graph.chain[:, 1]], after[graph.chain[:, 0]] = truth[graph.chain[:, 0]], truth[graph.chain[:, 1]]
    alike[token] = np.eye(k)[shared[node]]
    field = Field(np.zeros((len(_features("0")), k)), np.zeros((k, k)), _CONSISTENCY * np.eye(k))
    if not len(labels):
        return field
    for _ in range(_STEPS):
        off = (truth - _softmax(graph.features @ field.unary + before @ field.chain + after @ field.chain.T + alike @ field.skip)) / np.sqrt(len(labels))
        alike_off = alike.T @ off
        steps = (graph.features.T @ off, before.T @ off + off.T @ after, (alike_off + alike_off.T) / 2)
        field = Field(*[w + _RATE * (step / np.sqrt(len(labels)) - _DECAY * w) for w, step in zip(field, steps)])
    return field


def marginals(graph: Graph, field: Field, labels: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Label probabilities of every token once the messages along all links have settled.

    Tokens and shared nodes with a known label (not 0) keep it.
    """
    n_tokens, k = len(graph.text), len(KINDS) + 1
    text, fixed = np.r_[graph.text, graph.shared], np.r_[labels, shared]
    base = np.concatenate([graph.features @ field.unary, np.zeros((len(shared), k))])
    base[fixed > 0] = -1e9 * (1 - np.eye(k)[fixed[fixed > 0]])  # more than any number of mentions can outvote
    token, node = graph.skip[:, 0], n_tokens + graph.skip[:, 1]
    source = np.r_[graph.chain[:, 0], graph.chain[:, 1], token, node]
    target = np.r_[graph.chain[:, 1], graph.chain[:, 0], node, token]
    n, m = len(graph.chain), len(graph.skip)
    back = np.r_[n + np.arange(n), np.arange(n), 2 * n + m + np.arange(m), 2 * n + np.arange(m)]
    bonds, bond = np.stack([field.chain, field.chain.T, field.skip]), np.repeat([0, 1, 2], [n, n, 2 * m])
    messages, total = np.zeros((len(source), k)), base.copy()
    moving = np.arange(len(source))  # links of the texts that have not settled
    for _ in range(_MAX_PASSES):
        if not len(moving):
            break
        sent = (total[source[moving]] - messages[back[moving]])[:, :, None] + bonds[bond[moving]]
        top = sent.max(1, keepdims=True)
        new = (np.log(np.exp(sent - top).sum(1, keepdims=True)) + top)[:, 0]
        change = 0.5 * (new - new.max(1, keepdims=True) - messages[moving])  # damped, so that loops settle
        messages[moving] += change
        np.add.at(total, target[moving], change)
        swings = np.zeros(text.max() + 1, bool)
        swings[text[source[moving]][np.abs(change).max(1) > _SETTLED]] = True
        moving = moving[swings[text[source[moving]]]]
    return _softmax(total[:n_tokens]) if n_tokens else total[:0]


def _find(texts: list[str], field: Field, min_probability: float) -> list[list[dict]]:
    forms = [known_spans(text) for text in texts]
    spans = [[(s, k, e, True) for s, k, e in own] for own in forms]
    graph = build_graph(texts)
    labels, shared = _known_labels(graph, forms)
    chances = marginals(graph, field, labels, shared)
    best = chances.argmax(1) if len(chances) else np.zeros(0, np.int64)
    joined, previous = {tuple(x) for x in graph.chain.tolist()}, None
    added: list[list] = []
    for i in np.flatnonzero((labels == 0) & (best > 0) & (chances.max(1, initial=0) >= min_probability)).tolist():
        text, start, end = int(graph.text[i]), int(graph.start[i]), int(graph.end[i])
        token = texts[text][start:end]
        end -= len(token) - len(token.rstrip(_EDGES))
        start += len(token) - len(token.lstrip(".,;:!?[]<>\"'"))
        if added and (previous, i) in joined and added[-1][2] == best[i] - 1:
            added[-1][3] = end
        else:
            added.append([text, start, int(best[i]) - 1, end])
        previous = i
    overlaps = [_Overlaps(own) for own in forms]
    for text, start, kind, end in added:
        if start < end and overlaps[text].first(start, end) is None:
            spans[text].append((start, kind, end, False))
    return [[{"start": s, "end": e, "kind": KINDS[k], "known": known} for s, k, e, known in sorted(own)] for own in spans]


def learn_field(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> Field:
    """Train on up to ``max_docs`` whole documents with candidates: those with the smallest ids.

    One that would take the sample beyond ``max_bytes`` is left out, and so are repeated rows and
    rows without an id.
    """
    candidates = (docs.where(F.col(text).rlike("[0-9@]") & F.col(doc_id).isNotNull())
                  .select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"), F.col(text).alias("text")))
    chosen, size = set(), 0
    for row in candidates.where(F.col("size") <= max_bytes).select("id", "hash", "size").distinct().orderBy("id", "hash").limit(max_docs).collect():
        if size + row["size"] <= max_bytes:
            chosen.add((row["id"], row["hash"]))
            size += row["size"]
    if not chosen:
        return train([])
    ids, hashes = (list({key[i] for key in chosen}) for i in (0, 1))
    rows = candidates.where(F.col("id").isin(ids) & F.col("hash").isin(hashes)).dropDuplicates(["id", "hash"]).select("id", "hash", "text").collect()
    return train([row["text"] for row in sorted(rows, key=lambda row: (row["id"], row["hash"])) if (row["id"], row["hash"]) in chosen])


def find_personal_data(text: Column, field: Field, min_probability: float = MIN_PROBABILITY) -> Column:
    """Spans of personal data in each whole text: ``start``, ``end`` (code points), ``kind``, ``known``.

    ``known`` tells data of a known form from what the field added, which overlaps none of it.
    Null and empty texts have no spans; repeated texts have the same ones.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("known", pa.bool_())]))
    some = re.compile("[0-9@]")

    def of(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in texts]
        own = [(i, t) for i, t in enumerate(texts.to_pylist()) if t and some.search(t)]
        for (i, _), spans in zip(own, _find([t for _, t in own], field, min_probability)):
            out[i] = spans
        return pa.array(out, kind)

    return F.arrow_udf(of, "array<struct<start:int,end:int,kind:string,known:boolean>>")(text)
