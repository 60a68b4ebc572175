"""Held-out accuracy on made-up prose and junk, and odd rows."""

import pytest
from pyspark.sql import functions as F

from pricewatch.llm.quality_classifier import document_statistics, fit, score

from .corpus import DOCS, documents, words


def test_held_out_accuracy(spark):
    junk = [lambda w: " | ".join(w), lambda w: "!! ".join(w).upper(), lambda w: " ".join(x + "###" for x in w), lambda w: " ".join(x for x in w[:9] for _ in w)]
    rows = [(i, " ".join(words(i, 40 + i % 90)) if i % 3 else junk[i % 4](words(i, 40 + i % 30)), int(i % 3 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("features", document_statistics(F.col("text")))
    classes = fit(table.where("doc_id < 250"))
    got = table.where("doc_id >= 250").select("label", score(F.col("features"), classes).alias("s")).collect()
    assert sum((r.s >= 0.3) == bool(r.label) for r in got) >= 0.97 * len(got)
    odd = spark.createDataFrame(documents(), DOCS).select(score(document_statistics(F.col("text")), classes).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect()) and odd.limit(0).count() == 0
    one_class = fit(table.where("label = 1"))
    assert 0 <= table.select(score(F.col("features"), one_class).alias("s")).first().s <= 1
    with pytest.raises(ValueError):
        fit(table.limit(0))
