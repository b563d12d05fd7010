"""Market reports over corrected trades and quotes: bars, spreads, activity.

All are hash aggregations with map-side partial results (including the open
and close, taken with ``min_by``/``max_by`` over a packed
``(event_tm, event_seq_nb)`` position), so a heavily traded symbol is
reduced inside every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timecols import bar_start, event_position
from tickline.schemas import GROUP, PRICE

# Relative accuracy of the quantile sketch: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

# log2 of the number of sketch registers; small groups are counted exactly.
DISTINCT_SKETCH_LG_K = 14


def spread_of(bid: str, ask: str) -> Column:
    """``ask - bid`` as DECIMAL(18,4)."""
    return (F.col(ask) - F.col(bid)).cast(PRICE)


def _bar_aggregates() -> list:
    # Trades without a time are never the open or the close of a bar that has timed trades.
    first = event_position("event_tm", "event_seq_nb", untimed="last")
    last = event_position("event_tm", "event_seq_nb", untimed="first")
    return [
        F.count(F.lit(1)).alias("trades"),
        F.sum("trade_size").alias("volume"),
        F.min_by("trade_pr", first).alias("open_pr"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max_by("trade_pr", last).alias("close_pr"),
    ]


def daily_bars(trades: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per day, symbol and exchange."""
    return trades.groupBy(*GROUP).agg(*_bar_aggregates())


def time_bars(trades: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Clock-aligned bars (``[hh:00, hh:30)``, ...) per day, symbol and exchange."""
    return trades.groupBy(*GROUP, bar_start("event_tm", width_minutes).alias("bar_start")).agg(*_bar_aggregates())


def spread_stats(quotes: DataFrame) -> DataFrame:
    """Quoted spread per day, symbol and exchange: mean, extremes, crossed quotes."""
    spread = spread_of("bid_pr", "ask_pr")
    return quotes.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(spread.cast("double")).alias("avg_spread"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.count(F.when(F.col("bid_pr") > F.col("ask_pr"), True)).alias("crossed"),
    )


def top_symbols(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most traded symbols of each day, all exchanges together.

    Ranked by trade count descending, ties by symbol ascending.  Counts are
    aggregated first, so the ranking window sees one row per day and symbol.
    """
    per_symbol = trades.groupBy("trade_dt", "symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_size").alias("volume")
    )
    w = Window.partitionBy("trade_dt").orderBy(F.col("trades").desc(), F.col("symbol").asc())
    ranked = per_symbol.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("trade_dt", "rank", "symbol", "trades", "volume")


def distinct_symbols_estimate(events: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct symbols per day and exchange, from a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small, so small groups
    are counted exactly; large groups are within about 1% (one standard
    error at ``lg_k=14``).  Sketches merge across tasks without moving rows.
    """
    rows = events.where(F.col("rec_type").isin("T", "Q"))
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "symbol"), lg_k)  # the sketch would skip an empty text
    return rows.groupBy("trade_dt", "exchange").agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("bigint").alias("symbols")
    )


def spread_quantiles(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of the quoted spread per symbol.

    Each result is a spread value of that symbol whose rank is within
    ``n / accuracy`` of the exact rank; the sketch merges across tasks.
    """
    spread = spread_of("bid_pr", "ask_pr")
    q = F.percentile_approx(spread, [0.5, 0.95], accuracy)
    return (
        quotes.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("quotes"), q.alias("__q"))
        .select(
            "symbol",
            "quotes",
            F.col("__q")[0].cast(PRICE).alias("p50"),
            F.col("__q")[1].cast(PRICE).alias("p95"),
        )
    )
