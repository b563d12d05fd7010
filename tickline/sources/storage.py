"""Partitioned Parquet sinks and the matching reads.

Writes use dynamic partition overwrite: a write replaces exactly the
partitions (classes or days) present in its input and leaves every other
partition as it was, so reloading one day or appending late days is safe and
a rerun of the same input produces the same folder.  Reads give an explicit
schema, so an empty or not-yet-written table still has its columns, and
filters on the partition column prune folders before any file is opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.schemas import COMMON_EVENT, CORRECTED_QUOTE, CORRECTED_TRADE


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, mode: str = "dynamic", rebalance: bool = True
) -> None:
    """Write ``df`` as Parquet under ``path`` partitioned by ``partition_col``.

    ``mode="dynamic"`` replaces only the partitions present in ``df``;
    ``mode="replace"`` replaces the whole folder.

    With ``rebalance`` the rows are first rebalanced on the partition value:
    adaptive execution gathers each value's rows into few tasks (splitting a
    heavy value into several advisory-sized tasks), so each day is written as
    a few large files rather than one small file per upstream task.  Skip it
    when every task already holds few partition values (as after a parse,
    where a task writes at most one file per class, or when the rows were
    dealt in the order of their days); it would shuffle all rows once more.
    """
    overwrite_mode = "dynamic" if mode == "dynamic" else "static"
    if rebalance:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_col: str,
    partition_type: T.DataType,
    values: Sequence | None = None,
) -> DataFrame:
    """Read a partitioned folder with its data schema plus the partition column.

    With ``values``, only those partitions are listed and scanned.  A folder
    that does not exist yet reads as an empty table of the same schema.
    """
    full = T.StructType(
        [f for f in schema.fields if f.name != partition_col] + [T.StructField(partition_col, partition_type)]
    )
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if values is not None:
        known = [v for v in values if v is not None]
        keep = F.col(partition_col).isin(known)
        if len(known) < len(list(values)):
            keep = keep | F.col(partition_col).isNull()
        df = df.where(keep)
    return df


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    fs, hadoop_path = _fs_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hadoop_path = _fs_path(spark, path)
    return fs.exists(hadoop_path)


def merge_days(merged: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> None:
    """Replace days under ``path`` by rows that were computed from those very days.

    ``merged`` is first written whole to a folder beside ``path``; ``write``
    then files it from there, so it never reads the files it replaces.  The
    folder goes once that has succeeded.  If the run stops before, the days
    may be incomplete until ``finish_merges`` has filed the rows again.
    """
    spark = merged.sparkSession
    staging = f"{_merges_folder(path)}/{uuid.uuid4().hex}"
    merged.write.parquet(staging)
    write(spark.read.schema(merged.schema).parquet(staging), path)
    fs, hadoop_path = _fs_path(spark, staging)
    fs.delete(hadoop_path, True)


def finish_merges(spark: SparkSession, path: str, write: Callable[[DataFrame, str], None]) -> None:
    """File the rows of a merge into ``path`` that stopped before it was done.

    To be called before anything else changes ``path``.  A merge that stopped
    while its rows were still being written beside ``path`` had not touched
    any day, so it is passed over.  Folders of earlier runs are marked as
    filed and left in place.
    """
    fs, folder = _fs_path(spark, _merges_folder(path))
    if not fs.exists(folder):
        return
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.listStatus(folder):
        staging = status.getPath()
        filed = child(staging, "_FILED")
        if fs.exists(child(staging, "_SUCCESS")) and not fs.exists(filed):
            write(spark.read.parquet(staging.toString()), path)
            fs.create(filed).close()


def _merges_folder(path: str) -> str:
    return f"{path}-merges"


# Event table split by class (T, Q, B).


def write_events(events: DataFrame, path: str) -> None:
    """Write the common event table partitioned by ``partition`` (T, Q, B).

    The whole folder is replaced, so a rerun on the same feeds gives the same
    written data and no stale class survives.  Parsing keeps the input's
    partitioning, so each task writes at most three files, sized like its
    input split; no shuffle is added.
    """
    write_partitioned(events, path, "partition", mode="replace", rebalance=False)


def read_events(spark: SparkSession, path: str, classes: Sequence[str] | None = None) -> DataFrame:
    """Read the event folder; ``classes`` prunes to those partitions."""
    df = read_partitioned(spark, path, COMMON_EVENT, "partition", T.StringType(), classes)
    return df.select(*COMMON_EVENT.fieldNames())


# Corrected trades and quotes, one folder partition per day.  They come in the order of their
# days (``corrections.in_day_order``), so that each task writes few files and nothing is shuffled.


def write_daily_trades(trades: DataFrame, path: str) -> None:
    """File each corrected trade under its own ``trade_dt``; replace only those days."""
    write_partitioned(trades, path, "trade_dt", rebalance=False)


def write_daily_quotes(quotes: DataFrame, path: str) -> None:
    """File each corrected quote under ``quote_dt`` (a copy of ``trade_dt``)."""
    write_partitioned(quotes.withColumn("quote_dt", F.col("trade_dt")), path, "quote_dt", rebalance=False)


def read_daily_trades(spark: SparkSession, path: str, days: Sequence | None = None) -> DataFrame:
    """Corrected trades, optionally of ``days`` only (partition pruning)."""
    df = read_partitioned(spark, path, CORRECTED_TRADE, "trade_dt", T.DateType(), days)
    return df.select(*CORRECTED_TRADE.fieldNames())


def read_daily_quotes(spark: SparkSession, path: str, days: Sequence | None = None) -> DataFrame:
    """Corrected quotes with ``quote_dt``, optionally of ``days`` only."""
    df = read_partitioned(spark, path, CORRECTED_QUOTE, "quote_dt", T.DateType(), days)
    return df.select(*CORRECTED_QUOTE.fieldNames(), "quote_dt")


# Enriched quotes, one folder partition per date.


def write_quote_analytics(enriched: DataFrame, path: str, rebalance: bool = True) -> None:
    """Write enriched quotes under ``date`` (a copy of ``trade_dt``); replace only those dates."""
    write_partitioned(enriched.withColumn("date", F.col("trade_dt")), path, "date", rebalance=rebalance)


def read_quote_analytics(spark: SparkSession, path: str, schema: T.StructType, days: Sequence | None = None):
    """Read enriched quotes back, with ``date``."""
    df = read_partitioned(spark, path, schema, "date", T.DateType(), days)
    return df.select(*[f.name for f in schema.fields if f.name != "date"], "date")


# Catalog staging tables.


def stage_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save ``df`` as catalog table ``name``, replacing any earlier table.

    With ``path`` the table is external and its files live there; otherwise
    the session's warehouse folder holds them.  Returns the saved table.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
