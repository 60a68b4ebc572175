"""Cutting lineage with tables written to the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import checkpoint_dir

_WHILE_STORING = {
    # The rows are stored, so the shuffle files behind them can go as soon as they are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Parsed JSON is stored as it is: to find columns in it takes longer than to parse it.
    "spark.sql.variant.inferShreddingSchema": "false",
}


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it, and continue from the stored rows.

    Used for small per-group results that several later branches read (so the plan that
    produced them is neither re-planned nor re-run per branch) and before writes that must not
    depend lazily on the table they change. The rows are written as Parquet under
    ``spark.checkpoint.dir``, a folder the cluster shares, so a lost executor does not lose
    them; writing once avoids the second computation a reliable RDD checkpoint performs.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/pricewatch-stored/{uuid.uuid4().hex}"
    before = {name: spark.conf.get(name, "false") for name in _WHILE_STORING}
    try:
        for name, value in _WHILE_STORING.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored with a column ``name`` that tells all rows apart, repeated ones included.

    The numbers depend on how the rows were partitioned; they are for joins, not for results.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))
