"""Named report queries over the corrected trades and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import reports
from tickline.plans.common import corrected_quotes, corrected_trades, landed


def daily_trade_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close and volume per symbol and exchange."""
    return reports.daily_bars(corrected_trades(spark, root))


def trade_bars_30m(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour bars per symbol and exchange."""
    return reports.time_bars(corrected_trades(spark, root), 30)


def quote_spread_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily quoted spread statistics per symbol and exchange."""
    return reports.spread_stats(corrected_quotes(spark, root))


def symbol_activity_top10(spark: SparkSession, root: str) -> DataFrame:
    """The ten most traded symbols of each day."""
    return reports.top_symbols(corrected_trades(spark, root), 10)


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols per day and exchange, for feed monitoring."""
    return reports.distinct_symbols_estimate(landed(spark, root))


def approx_spread_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile of the quoted spread per symbol."""
    return reports.spread_quantiles(corrected_quotes(spark, root))
