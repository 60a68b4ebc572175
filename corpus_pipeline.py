"""A training-corpus pipeline: raw documents to a clean, balanced mix.

Each stage takes what the one before kept. ``run`` writes every stage's result as Parquet in the
shared folder that the cluster names in ``spark.checkpoint.dir`` and reads it again, so that a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.functions.lineage import materialize, number_rows
from pricewatch.llm.decontamination import remove_overlap
from pricewatch.llm.quality_rules import keep_good_documents
from pricewatch.llm.queries import source_targets
from pricewatch.llm.secret_scan import redact_secrets, samples_from, train
from pricewatch.llm.simhash_dedup import keep_one_of_each
from pricewatch.llm.source_mixing import mix_sources
from pricewatch.llm.spans import split_words


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are short, repetitive or lose too much."""
    return _recounted(keep_good_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are at most 3 bits apart."""
    return keep_one_of_each(docs, shingle_words=3, max_distance=3)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; cut short hits out of the others."""
    return _recounted(remove_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, passwords and tokens."""
    return _recounted(redact_secrets(docs, train(samples_from(docs))))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Balance the sources: documents of the mix with their number of ``copies``."""
    rows = number_rows(docs, "_row")
    # Ids may be missing or repeated; with a hash of the text the same texts are chosen in every run.
    place = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("place")
    sizes = materialize(rows.select("_row", place, "source", F.size(split_words(F.col("text"))).cast("long").alias("size")))
    mix = mix_sources(sizes, source_targets(sizes), F.col("size"), "place", row="_row").where("copies > 0").select("_row", "copies")
    return rows.join(mix, "_row").drop("_row")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_overlap", benchmark_overlap),
    ("secrets", secrets),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
