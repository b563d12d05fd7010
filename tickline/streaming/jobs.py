"""Continuously maintained tables, built with Structured Streaming.

Ingestion is a stateless stream: lines are parsed as they arrive and
appended to the event folder by the file sink, whose commit log together
with the query checkpoint gives exactly-once output across restarts.

Corrections cannot be expressed as an append-only streaming aggregation,
because a late version must *replace* the one kept, whatever its delay.  So
each micro-batch is merged into the corrected tables (an upsert by event
key, as in the batch end-of-day load), and the per-day tables derived from
them (moving averages, bars, enriched quotes) are recomputed for exactly the
days the batch touched.  Merging the same batch twice changes nothing, so a
batch replayed after a failure leaves the same tables: the output is
exactly-once even though ``foreachBatch`` itself is at-least-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.operators import analytics, reports
from tickline.operators.ingest import parse_csv_lines, parse_json_lines
from tickline.plans.jobs import Layout, upsert_corrections
from tickline.schemas import COMMON_EVENT, CORRECTED_QUOTE, CORRECTED_TRADE, KEY
from tickline.sources import storage

# Derived per-day tables a corrections stream can keep up to date.
MOVING_AVERAGE = "moving_avg"
TRADE_BARS = "trade_bars_30m"
QUOTE_ASOF = "quote_asof"


def start_ingestion(
    csv_lines: DataFrame,
    json_lines: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse two streams of feed lines and append events to ``out`` split by class.

    ``available_now`` processes what has landed and stops; otherwise the
    query keeps running and picks up new files as they appear.
    """
    events = parse_csv_lines(csv_lines).unionByName(parse_json_lines(json_lines))
    writer = (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("partition")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out)


@dataclass
class MaintainedTables:
    """Corrected trades and quotes plus the per-day tables refreshed from them."""

    layout: Layout
    refresh: Sequence[str] = field(default_factory=tuple)

    def path(self, table: str) -> str:
        return f"{self.layout.root}/{table}"

    def merge_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Upsert one micro-batch of events and refresh the days it touched."""
        spark = batch.sparkSession
        days = upsert_corrections(spark, batch, self.layout)
        if days:
            self.refresh_days(spark, days)

    def refresh_days(self, spark: SparkSession, days: Sequence) -> None:
        """Recompute the derived tables for ``days`` from the corrected folders."""
        if not self.refresh:
            return
        trades = storage.read_daily_trades(spark, self.layout.trades, days)
        if MOVING_AVERAGE in self.refresh or QUOTE_ASOF in self.refresh:
            ma = analytics.with_moving_average(trades)
        if MOVING_AVERAGE in self.refresh:
            storage.write_partitioned(ma.select(*KEY, "trade_pr", "mov_avg_pr"), self.path(MOVING_AVERAGE), "trade_dt")
        if TRADE_BARS in self.refresh:
            storage.write_partitioned(reports.time_bars(trades, 30), self.path(TRADE_BARS), "trade_dt")
        if QUOTE_ASOF in self.refresh:
            quotes = storage.read_daily_quotes(spark, self.layout.quotes, days).drop("quote_dt")
            enriched = analytics.enrich_quotes(quotes, ma, None).drop("bid_pr_mv", "ask_pr_mv")
            storage.write_partitioned(enriched, self.path(QUOTE_ASOF), "trade_dt")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A derived table read back (partition column last, as written).

        A table no batch has written yet reads as an empty table of its schema.
        """
        if storage.path_exists(spark, self.path(table)):
            return spark.read.parquet(self.path(table))
        trades = spark.createDataFrame([], CORRECTED_TRADE)
        quotes = spark.createDataFrame([], CORRECTED_QUOTE)
        ma = analytics.with_moving_average(trades)
        empty = {
            MOVING_AVERAGE: ma.select(*KEY, "trade_pr", "mov_avg_pr"),
            TRADE_BARS: reports.time_bars(trades, 30),
            QUOTE_ASOF: analytics.enrich_quotes(quotes, ma, None).drop("bid_pr_mv", "ask_pr_mv"),
        }[table]
        return empty.select(*[c for c in empty.columns if c != "trade_dt"], "trade_dt")


def start_corrections(
    events: DataFrame,
    tables: MaintainedTables,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream events into the maintained tables, one upsert per micro-batch."""
    writer = events.writeStream.foreachBatch(tables.merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_pipeline(
    spark: SparkSession,
    csv_lines: DataFrame,
    json_lines: DataFrame,
    tables: MaintainedTables,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The daily flow as two chained streams.

    Feed lines are parsed into the class-partitioned event folder by the
    file sink; the trade and quote classes of that folder are read back as a
    stream (through the sink's commit log, so only committed files are seen)
    and merged into ``tables``.  Each stream keeps its own checkpoint under
    ``checkpoint_root``; restarting both resumes exactly where they stopped.
    With ``available_now`` the ingestion stream is drained before the
    corrections stream starts; otherwise both keep running.
    """
    events_path = tables.layout.events
    ingestion = start_ingestion(csv_lines, json_lines, events_path, f"{checkpoint_root}/ingestion", available_now)
    if available_now:
        ingestion.awaitTermination()
    events = spark.readStream.schema(COMMON_EVENT).parquet(events_path).where(F.col("partition").isin("T", "Q"))
    corrections_query = start_corrections(events, tables, f"{checkpoint_root}/corrections", available_now)
    return ingestion, corrections_query


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = [
    "MOVING_AVERAGE",
    "QUOTE_ASOF",
    "TRADE_BARS",
    "MaintainedTables",
    "run_to_end",
    "start_corrections",
    "start_ingestion",
    "start_pipeline",
]
