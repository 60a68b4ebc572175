"""Token counts against the tokenizer's own encoding of whole texts."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewatch.llm.token_counts import count_tokens, read_tokenizer

from .corpus import DOCS, documents

ODD = ["It's we'll 'tis DON'T '' 's", "a<|endoftext|>b <|EndOfText|> <|", "x\x1cy\x85z\xa0w", "İstanbul ΑΣ é ½²3 ʼn", "é Å", "1234 a1b2 $$$!!", "ÀÖØöøÿ ǅ ß"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_as_library(spark, name):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = documents() + [(1000 + i, t, "en", "s", 0) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r.n for r in docs.select("doc_id", count_tokens(F.col("text"), definition).alias("n")).collect()}
    tokenizer = Tokenizer.from_str(definition)
    assert got == {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False)) for r in rows}
    assert docs.limit(0).select(count_tokens(F.col("text"), definition)).count() == 0
