"""Streaming sources: new Parquet or text files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickline.schemas import COMMON_EVENT, FEED_LINES


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files appearing under ``folder`` as a stream with a fixed schema.

    Each file is read once; the stream's checkpoint records which files were
    taken, so a restart continues with the files not yet processed.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def event_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Common event files (such as landed event tables) as a stream."""
    return file_stream(spark, folder, COMMON_EVENT, glob, max_files_per_trigger)


def feed_line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Feed-line tables (``file_name``, ``line_no``, ``line``) as a stream."""
    return file_stream(spark, folder, FEED_LINES, glob, max_files_per_trigger)


def text_line_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """Raw submission text files as a stream of ``line`` rows."""
    reader = spark.readStream.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).withColumnRenamed("value", "line")
