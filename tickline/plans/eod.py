"""Named queries of the end-of-day stage: class scans and version resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import corrections
from tickline.operators.ordering import global_rank
from tickline.plans.common import corrected_quotes, corrected_trades, landed
from tickline.schemas import CORRECTED_TRADE_COLUMNS


def scan_event_class(spark: SparkSession, root: str, cls: str = "T") -> DataFrame:
    """One class of the landed table with the columns the end-of-day load needs."""
    return corrections.scan_class(landed(spark, root), cls)


def correct_trades(spark: SparkSession, root: str) -> DataFrame:
    """One trade per event: the latest submitted version."""
    return corrected_trades(spark, root)


def correct_quotes(spark: SparkSession, root: str) -> DataFrame:
    """One quote per event: the latest submitted version."""
    return corrected_quotes(spark, root)


def correct_trades_earliest(spark: SparkSession, root: str) -> DataFrame:
    """One trade per event: the first submitted version."""
    return corrected_trades(spark, root, keep=corrections.EARLIEST)


def correct_quotes_earliest(spark: SparkSession, root: str) -> DataFrame:
    """One quote per event: the first submitted version."""
    return corrected_quotes(spark, root, keep=corrections.EARLIEST)


def collect_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per trade event, every distinct arrival time, price and size submitted."""
    trades = landed(spark, root).where(F.col("partition") == "T")
    return corrections.collect_versions(trades)


def version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Events whose latest arrival carries two or more different payloads."""
    return corrections.version_conflicts(landed(spark, root))


def correction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day, exchange and class: how many events were resubmitted and how often."""
    return corrections.correction_summary(landed(spark, root))


def batch_trade_dates(spark: SparkSession, root: str) -> DataFrame:
    """The trading days a load batch touches."""
    return corrections.batch_trade_dates(landed(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day and exchange, the rows that arrived on a later calendar day."""
    return corrections.late_arrivals(landed(spark, root))


def trades_by_arrival_rank(spark: SparkSession, root: str) -> DataFrame:
    """All trade rows ordered by submission time with a stable 1-based rank."""
    trades = landed(spark, root).where(F.col("partition") == "T").select(*CORRECTED_TRADE_COLUMNS)
    order = ["arrival_tm", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "trade_size"]
    return global_rank(trades, order, "rank").select("rank", *CORRECTED_TRADE_COLUMNS)
