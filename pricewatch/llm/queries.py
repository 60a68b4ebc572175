"""The operators applied to whole tables of a folder, each with a digest of what it did.

Every function takes a session and the folder that holds ``documents.parquet`` and, where named,
``benchmark``, ``labels`` and ``conversations``. The digests let two runs, or another
implementation, be compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize
from pricewatch.llm import (chat_format, decontamination, exact_search, personal_data, phrase_mining, quality_classifier, quality_rules, secret_scan, simhash_dedup,
                            source_mixing, substring_dedup, token_counts)
from pricewatch.llm.spans import SPACE, split_words

TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
# Weights that sources get in turn, in the order of their names, and the mix's size against the input.
SOURCE_WEIGHTS, MIX_SHARE = (3, 1, 2), 1.5


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    found = quality_rules.apply_quality_rules(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of all sources (``source``, ``size``): weights in turn by name, capped at twice the size."""
    by_source = materialize(sizes.groupBy("source").agg(F.sum("size").alias("size")))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = by_source.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS)).cast("int")))
    total = by_source.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    return materialize(source_mixing.capped_targets(weighted, F.lit(MIX_SHARE * total)))


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    docs = materialize(_read(spark, folder, "documents").select("doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size")))
    targets = source_targets(docs)
    sizes = targets.select(F.col("source").alias("_of"), F.col("size").alias("source_size"))
    return (source_mixing.mix_sources(docs, targets, F.col("size")).join(sizes, F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.samples_from(docs)))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[_number_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of every conversation in ``turns`` (``conv_id, turn, role, text``), read back from its formatted text."""
    back = chat_format.format_chats(turns).withColumn("back", chat_format.read_chats(F.col("formatted"), F.col("loss")))
    turn = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("back.texts", "")
    return back.select("conv_id", F.size("back.turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turn, ""), 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document; the tokenizer's file is in the folder TOKENIZER_DIR."""
    definition = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    counted = _read(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                                       token_counts.count_tokens(F.col("text"), definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of every document, learned from four fifths of the labelled ones."""
    docs = materialize(_read(spark, folder, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), quality_classifier.document_statistics(F.col("text")).alias("features")))
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    classes = quality_classifier.fit(docs.where("not held_out").join(labels, "doc_id"))
    scored = docs.select("doc_id", "held_out", quality_classifier.score(F.col("features"), classes).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_overlap(docs, _read(spark, folder, "benchmark")).select("doc_id", "overlap")
    items = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), decontamination.is_contaminated(F.col("overlap")).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage, and a digest of the rest."""
    found = substring_dedup.remove_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("kept.text", SPACE + "+", " "), F.lit(" "))
    return found.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, their digest, and all spans."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), personal_data.learn_field(docs)).alias("found"))
    known = F.filter("found", lambda s: s["known"])
    return found.select("doc_id", *[_number_of(known, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash_dedup.find_near_duplicates(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one, searched for among all others."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", "embedding")
    return exact_search.search_top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return phrase_mining.mine_phrases(_read(spark, folder, "documents").select("text", "lang"))
