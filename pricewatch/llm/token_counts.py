"""Exact token counts without a shuffle of words.

Tokenizing a word gives the same pieces wherever it stands, so a text's count is the sum over its
pre-tokens. A compact table with the lengths of frequent pre-tokens goes to every task; each
worker encodes what is missing there once and keeps it in a bounded cache of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

# Pre-tokens that one worker remembers; beyond that its cache starts anew.
CACHE_WORDS = 400_000
# Characters that Python's and the tokenizer's Unicode tables class and lower-case alike. Texts
# with others are encoded whole by the tokenizer itself.
_PLAIN = re.compile(r"[\x00-\x1b\x20-įı-ɏ]*")


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer in a .json file on the machine that starts the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _splitting(definition: dict) -> tuple[str, bool] | None:
    """(pattern of a pre-token, lower-cased first) of a tokenizer that splits by a pattern."""
    parts = lambda x, key: [] if not x else x[key] if x["type"] == "Sequence" else [x]
    normal = [x["type"] for x in parts(definition.get("normalizer"), "normalizers") if x != {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}]
    split = parts(definition.get("pre_tokenizer"), "pretokenizers")
    if ([x["type"] for x in split] == ["Split", "ByteLevel"] and normal in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"])
            and split[0]["behavior"] == "Removed" and split[0]["invert"] and "Regex" in split[0]["pattern"]
            and not split[1]["add_prefix_space"] and not split[1]["use_regex"] and not definition.get("post_processor")):
        return split[0]["pattern"]["Regex"], "Lowercase" in normal
    return None


def _frequent(tokenizer: Tokenizer, suffix: str) -> dict[str, int]:
    """Lengths of the vocabulary's whole words, which its training chose for being frequent."""
    whole = [token for token in tokenizer.get_vocab() if token.endswith(suffix) and len(token) > len(suffix)]
    raw = decoders.ByteLevel()
    table = {raw.decode([token.removesuffix(suffix)]): len(tokenizer.model.tokenize(token.removesuffix(suffix))) for token in whole}
    return {word: length for word, length in table.items() if "�" not in word}


def _counter(definition: str, frequent: dict[str, int]) -> Callable[[str], int]:
    tokenizer, settings = Tokenizer.from_str(definition), json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    if not (splitting := _splitting(settings)):
        return whole
    words_of, lower = regex.compile(splitting[0]).findall, splitting[1]
    special = [token["content"] for token in settings.get("added_tokens", [])]
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0x250)}

    class Lengths(dict):
        def __missing__(self, word: str) -> int:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = length = frequent.get(word) or len(tokenizer.model.tokenize(word.translate(letters)))
            return length

    lengths = Lengths()

    def count(text: str) -> int:
        if not _PLAIN.fullmatch(text) or any(token in text for token in special):
            return whole(text)
        return sum(map(lengths.__getitem__, words_of(text.lower() if lower else text)))

    return count


def count_tokens(text: Column, definition: str) -> Column:
    """Number of tokens of each text, as the tokenizer's own library gives it.

    No begin, end or other special tokens are added; strings in a text that spell a special token
    count as the library handles them by default. ``definition`` is the content of a ``tokenizers``
    .json file. Texts of any length are counted whole; null and empty texts have 0 tokens.
    """
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    frequent = _frequent(Tokenizer.from_str(definition), suffix) if _splitting(json.loads(definition)) else {}

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(definition, frequent)
        for texts in batches:
            yield pa.array([count(t.as_py()) if t.is_valid else 0 for t in texts], pa.int64())

    return F.arrow_udf(of, "bigint")(text)
