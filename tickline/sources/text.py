"""Submission files read straight from storage, one row per text line.

Any Hadoop file system URI works (local paths, ``hdfs://``, ``s3a://``,
``abfss://``, ``wasbs://``); the connector and its credentials are the
session's configuration, not this library's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_raw_lines(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Text files as ``file_name``, ``split_start``, ``__pos`` and ``line``.

    ``split_start`` is the byte offset of the file split a line was read from
    and ``__pos`` increases with the line's position inside its split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` and ``line``.

    ``line_no`` is the 1-based line number within its file.  Large files are
    split across many tasks, so lines are numbered without gathering a file
    in one place: each split counts its lines, a running sum over the splits
    of a file (one small row per split) gives each split's first line number,
    and a line's number is that plus its position inside the split.
    """
    raw = read_raw_lines(spark, paths, glob)
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("__pos").alias("__first_pos"), F.count(F.lit(1)).alias("__n")
    )
    w = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "split_start",
        "__first_pos",
        F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__before"),
    )
    return raw.join(offsets, ["file_name", "split_start"]).select(
        "file_name",
        (F.col("__before") + F.col("__pos") - F.col("__first_pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )
