"""Shared inputs of the named queries: the corrected tables of the landed events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import analytics, corrections
from tickline.session import run_folder
from tickline.sources.tables import event_landing

# The day reported by the single-day queries.
REPORT_DAY = date(2025, 6, 10)


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed event table under ``root``."""
    return event_landing(spark, root)


def corrected_trades(spark: SparkSession, root: str, keep: str = corrections.LATEST) -> DataFrame:
    return corrections.correct_trades(landed(spark, root), keep=keep)


def corrected_quotes(spark: SparkSession, root: str, keep: str = corrections.LATEST) -> DataFrame:
    return corrections.correct_quotes(landed(spark, root), keep=keep)


def trades_with_average(spark: SparkSession, root: str, pooled: bool = True) -> DataFrame:
    return analytics.with_moving_average(corrected_trades(spark, root), pooled=pooled)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder and read back.

    Used where one intermediate feeds several branches of a plan (corrected
    trades with their averages feed the timeline, the per-bucket carry and
    the closes): each branch then scans the written table, with column
    pruning, instead of recomputing the windows behind it, and the lineage
    is cut at a copy that survives the loss of an executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
