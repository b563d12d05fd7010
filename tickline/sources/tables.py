"""Named Parquet tables under one root folder or URI.

A root holds one ``<name>.parquet`` per table.  Reads give Spark the table's
own schema, so filters and column selections reach the Parquet scan
(``PushedFilters`` and a pruned ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_LANDING = "event_landing"
CSV_FEED_LINES = "csv_feed_lines"
JSON_FEED_LINES = "json_feed_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def event_landing(spark: SparkSession, root: str) -> DataFrame:
    """The common event table as the end-of-day load receives it."""
    return read_table(spark, root, EVENT_LANDING)


def csv_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV submission lines: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, root, CSV_FEED_LINES)


def json_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON-lines submission lines: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, root, JSON_FEED_LINES)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds stacked, tagged ``feed`` = ``'csv'`` or ``'json'``."""
    csv = csv_feed_lines(spark, root).select(F.lit("csv").alias("feed"), "file_name", "line_no", "line")
    js = json_feed_lines(spark, root).select(F.lit("json").alias("feed"), "file_name", "line_no", "line")
    return csv.unionByName(js)
