"""Named queries that run a stream over the landed tables to its end.

Each treats a table under ``root`` as a folder of arriving files, runs the
stream with an available-now trigger into a fresh folder, restarts it once
from its checkpoint (which must add nothing), and returns the maintained
output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.plans.jobs import Layout
from tickline.schemas import KEY
from tickline.session import run_folder
from tickline.sources import storage
from tickline.sources.tables import CSV_FEED_LINES, EVENT_LANDING, JSON_FEED_LINES, table_path
from tickline.streaming.jobs import (
    MOVING_AVERAGE,
    QUOTE_ASOF,
    TRADE_BARS,
    MaintainedTables,
    run_to_end,
    start_corrections,
    start_ingestion,
)
from tickline.streaming.sources import event_stream, feed_line_stream


def _arriving(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table's files from, and a name filter where the table is one file in a shared folder."""
    path = table_path(root, name)
    return (path, None) if storage.is_folder(spark, path) else (root, f"{name}.parquet")


def streaming_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines streamed into the class-partitioned event folder, exactly once."""
    out = run_folder(spark, "stream_events")
    checkpoint = f"{out}_checkpoint"

    def start():
        csv = feed_line_stream(spark, *_arriving(spark, root, CSV_FEED_LINES))
        js = feed_line_stream(spark, *_arriving(spark, root, JSON_FEED_LINES))
        return start_ingestion(csv, js, out, checkpoint)

    run_to_end(start)
    run_to_end(start)  # resumes from the checkpoint: nothing is read twice
    return storage.read_events(spark, out)


def _maintain(spark: SparkSession, root: str, classes: tuple[str, ...], refresh: tuple[str, ...]) -> MaintainedTables:
    tables = MaintainedTables(Layout(run_folder(spark, "stream_eod")), refresh)
    checkpoint = f"{tables.layout.root}/_checkpoint"

    def start():
        events = event_stream(spark, *_arriving(spark, root, EVENT_LANDING)).where(F.col("partition").isin(list(classes)))
        return start_corrections(events, tables, checkpoint)

    run_to_end(start)
    run_to_end(start)
    return tables


def streaming_eod_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trades maintained by upserting each micro-batch by event key."""
    tables = _maintain(spark, root, ("T",), ())
    return storage.read_daily_trades(spark, tables.layout.trades)


def streaming_trade_bars_30m(spark: SparkSession, root: str) -> DataFrame:
    """Half-hour bars kept current as trades and their corrections stream in."""
    tables = _maintain(spark, root, ("T",), (TRADE_BARS,))
    bars = tables.read(spark, TRADE_BARS)
    return bars.select(
        F.col("trade_dt").cast("date").alias("trade_dt"),
        "symbol",
        "exchange",
        "bar_start",
        "trades",
        "volume",
        "open_pr",
        "high_pr",
        "low_pr",
        "close_pr",
    )


def streaming_moving_avg(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade's pooled 30-minute average, kept current as trades stream in."""
    tables = _maintain(spark, root, ("T",), (MOVING_AVERAGE,))
    ma = tables.read(spark, MOVING_AVERAGE)
    return ma.select(F.col("trade_dt").cast("date").alias("trade_dt"), *KEY[1:], "trade_pr", "mov_avg_pr")


def streaming_quote_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Quotes with the last trade at or before them, kept current as both classes stream in."""
    tables = _maintain(spark, root, ("T", "Q"), (QUOTE_ASOF,))
    asof = tables.read(spark, QUOTE_ASOF)
    return asof.select(
        F.col("trade_dt").cast("date").alias("trade_dt"),
        "symbol",
        "event_tm",
        "event_seq_nb",
        "exchange",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        "last_trade_pr",
        "last_mov_avg_pr",
    )
