"""Table sinks: guarded appends, key-level merges and write layouts on partitioned Parquet.

Each write is a load: Parquet files in a folder of its own, partitioned by ``search_date``, and then
one small record under ``_loads`` that names it. Readers and guards follow the records, so a load is
seen whole or not at all, wherever a write stops, and a retry starts from what was there before. A
record may also replace days: their older rows no longer count, even when no new ones take their
place. Folders without a record, and days replaced since, are left for the owner to delete.

A batch has few days: guards and merges fetch them first and filter the table by their values, so
that other days' folders are not read, and reruns and merges write only the days they touch.

Batches are stored in the shared checkpoint folder before they are written, so a write never
depends lazily on the table it changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewatch.functions.lineage import materialize
from pricewatch.schemas import LOAD_RECORD
from pricewatch.sources.tables import read_table_or_empty

# Upper bound on rows per written file, so one hot search day never becomes one huge file.
MAX_RECORDS_PER_FILE = 1_000_000


@dataclass
class LoadReport:
    """What a guarded load did: ``loaded`` False means the whole batch was skipped.

    ``rows`` were appended out of the ``offered`` ones; ``skipped_keys`` of the batch were stored before.
    """

    table: str
    loaded: bool
    rows: int
    skipped_keys: int = 0
    offered: int = 0


def _records(spark: SparkSession, path: str) -> list:
    """The loads of a table, oldest first; about one for each run."""
    return sorted(read_table_or_empty(spark, f"{path}/_loads", LOAD_RECORD).collect(), key=lambda record: record.number)


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by this module: the finished loads, without days replaced since.

    A missing table is empty.
    """
    records = _records(spark, path)
    valid_from = {day: record.number for record in records for day in record.replaced}
    replaced = {r.load: [day for day in r.days if valid_from.get(day, 0) > r.number] for r in records}
    live = [r.load for r in records if len(replaced[r.load]) < len(r.days)]
    if not live:
        return spark.createDataFrame([], schema)
    table = (spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).option("basePath", path)
             .parquet(*[f"{path}/load={load}" for load in live]))
    for load in live:
        if replaced[load]:
            table = table.where((F.col("load") != load) | ~F.coalesce(F.col("search_date").isin(replaced[load]), F.lit(False)))
    return table.select(*schema.fieldNames())


def days_in(df: DataFrame, day: str = "search_date") -> list:
    """The distinct days of a batch; at most as many as the calendar has."""
    return sorted(row[0] for row in df.select(day).dropna().distinct().collect())


def on_days(table: DataFrame, days: list, day: str = "search_date") -> DataFrame:
    """Rows of the given days, filtered by value so that only their partitions are read."""
    return table.where(F.col(day).isin(days)) if days else table.where(F.lit(False))


def stored_keys(spark: SparkSession, path: str, schema, key: Sequence[str], days: list) -> DataFrame:
    """Distinct values of ``key`` that the table at ``path`` holds on ``days``."""
    return on_days(read_history(spark, path, schema), days).select(*key).distinct()


def store_rows(laid_out: DataFrame, path: str) -> str:
    """Write rows as a new load that no reader sees yet; returns its name for :func:`finish_load`."""
    load = uuid.uuid4().hex
    laid_out.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("search_date").parquet(f"{path}/load={load}")
    return load


def finish_load(spark: SparkSession, path: str, load: str, replaced: Sequence = ()) -> None:
    """Make a stored load visible, and the older rows of the ``replaced`` days invisible, in one step."""
    stored = spark.read.schema("search_date date").parquet(f"{path}/load={load}")
    days = [row[0] for row in stored.distinct().collect()]
    number = 1 + max((record.number for record in _records(spark, path)), default=0)
    record = spark.createDataFrame([(number, load, days, list(replaced))], LOAD_RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{path}/_loads")  # a single file, which appears at once


def write_partitioned(df: DataFrame, path: str, replaced: Sequence = (), cluster: Sequence[str] = ("search_terms",)) -> None:
    """Add ``df`` to the table as one load, in place of the rows of the ``replaced`` days.

    Range partitioning on (search_date, *cluster, id) keeps each search's rows in a contiguous
    run of files and splits a very large search day over several tasks instead of one.
    """
    cluster = list(cluster)
    order = ["search_date", *cluster]
    tie = ["id"] if "id" in df.columns else []
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The day leads the order: a partitioned write sorts by it again unless the rows already are.
    laid_out = df.repartitionByRange(parts, *order, *tie).sortWithinPartitions(*order, *tie)
    finish_load(df.sparkSession, path, store_rows(laid_out, path), replaced)


def guarded_append(spark: SparkSession, batch: DataFrame, path: str, schema,
                   key: Sequence[str] = ("search_date",), mode: str = "all_or_nothing",
                   cluster: Sequence[str] = ("search_terms",), stored: bool = False) -> LoadReport:
    """Append ``batch`` to the table at ``path`` at most once per key.

    ``all_or_nothing`` (the default) appends nothing when any batch key is already stored and
    reports the batch as skipped, without raising; an empty batch counts as loaded. ``new_keys`` appends only the rows whose
    key is not stored yet. A table that does not exist yet counts as empty. A batch that is read from
    ``stored`` rows, apart from this table, is not stored once more.
    """
    key = list(key)
    batch = batch if stored else materialize(batch)
    offered = batch.count()
    keys = stored_keys(spark, path, schema, key, days_in(batch))
    if mode == "all_or_nothing":
        clash = batch.select(*key).distinct().join(keys, key, "left_semi")
        if not clash.isEmpty():
            return LoadReport(path, False, 0, clash.count(), offered)
        to_load, skipped = batch, 0
    elif mode == "new_keys":
        to_load = batch.join(keys, key, "left_anti")
        skipped = batch.select(*key).distinct().join(keys, key, "left_semi").count()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    rows = to_load.count()
    if rows:
        write_partitioned(to_load.select(*[f.name for f in schema.fields]), path, cluster=cluster)
    return LoadReport(path, rows > 0 or not skipped, rows, skipped, offered)


def composite_key_append(spark: SparkSession, batch: DataFrame, path: str, schema,
                         key: Sequence[str] = ("search_date", "search_terms")) -> tuple[LoadReport, DataFrame]:
    """Append the batch rows whose composite key is not stored; report the rows left out."""
    key = list(key)
    batch = materialize(batch)
    keys = stored_keys(spark, path, schema, key, days_in(batch))
    left_out = materialize(batch.join(keys, key, "left_semi"))
    to_load = batch.join(keys, key, "left_anti")
    rows = to_load.count()
    if rows:
        write_partitioned(to_load.select(*[f.name for f in schema.fields]), path)
    return LoadReport(path, rows > 0, rows, left_out.count()), left_out


def upsert(spark: SparkSession, batch: DataFrame, path: str, schema,
           key: Sequence[str] = ("search_date", "search_terms")) -> None:
    """Merge ``batch`` into the table by ``key``: a key in the batch replaces all its stored rows.

    Only the search days the batch touches are rewritten; other days' files are not opened.
    """
    key = list(key)
    columns = [f.name for f in schema.fields]
    batch = materialize(batch.select(*columns))
    stored = read_history(spark, path, schema)
    days = days_in(batch)
    kept = on_days(stored, days).join(batch.select(*key).distinct(), key, "left_anti")
    merged = materialize(kept.select(*columns).unionByName(batch))
    write_partitioned(merged, path, days)


def dedupe(spark: SparkSession, path: str, schema) -> int:
    """Rewrite the table with each group of identical rows kept once; returns rows removed.

    Only days that hold a repeated row are rewritten.
    """
    columns = [f.name for f in schema.fields]
    stored = read_history(spark, path, schema)
    repeated_days = (stored.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .where(F.col("_copies") > 1)
                     .select("search_date").distinct())
    days = days_in(repeated_days)
    touched = on_days(stored, days)
    before = touched.count()
    fixed = materialize(touched.distinct())
    after = fixed.count()
    if before != after:
        write_partitioned(fixed.select(*columns), path, days)
    return before - after


def copy_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a history table at ``path``, in place of what it has on the same days."""
    write_partitioned(df, path, days_in(df))


def write_stage(df: DataFrame, path: str, days: Sequence) -> DataFrame:
    """Write one snapshot stage of a run over ``days``: all their older rows go, also of a day now empty.

    Returns the rows as stored.
    """
    # Rows of a day go to one task, and adaptive execution divides a large day.
    load = store_rows(df.hint("rebalance", "search_date"), path)
    finish_load(df.sparkSession, path, load, days)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/load={load}").select(*df.columns)
