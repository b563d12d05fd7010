"""The pipeline as connected jobs: ingestion, end-of-day load, analytics.

Each job reads its inputs, does one pass of Spark work and writes its output
with dynamic partition overwrite, so it replaces exactly the classes or days
it produces.  A job that stops part-way leaves earlier partitions intact
and a rerun on the same input rewrites the same partitions: reruns complete
with the same output and no duplicates.  Jobs hand over through written
tables, which also cuts each job's lineage at a fault-tolerant boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators import analytics, corrections
from tickline.operators.feeds import named_events, parse_feed_lines, submission_day
from tickline.operators.history import HISTORY, HISTORY_COLUMNS, event_history, versions
from tickline.operators.ingest import combine, good_records, parse_csv_lines, parse_json_lines
from tickline.schemas import (
    COMMON_EVENT,
    CORRECTED_EVENT_COLUMNS,
    FEED_LINES,
    GROUP,
    KEY,
    QUOTE_ANALYTICS,
    QUOTE_ANALYTICS_COLUMNS,
    QUOTE_PAYLOAD,
    TRADE_PAYLOAD,
)
from tickline.sources import storage


@dataclass(frozen=True)
class Layout:
    """Folders of one deployment: events, corrected trades and quotes, analytics, and what each run rejected and published."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def trades(self) -> str:
        return f"{self.root}/trade"

    @property
    def quotes(self) -> str:
        return f"{self.root}/quote"

    @property
    def analytics(self) -> str:
        return f"{self.root}/quote-trade-analytical"

    @property
    def moving_averages(self) -> str:
        return f"{self.root}/trade-moving-avg"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected-lines"

    @property
    def published(self) -> str:
        return f"{self.root}/published-by-run"


    @property
    def settled(self) -> str:
        return f"{self.root}/settled-lines"

    @property
    def history(self) -> str:
        return f"{self.root}/event-history"


def parse_feeds(csv_lines: DataFrame | None, json_lines: DataFrame | None) -> DataFrame:
    """Both raw feeds parsed into one common event table (one row per line)."""
    parts = []
    if csv_lines is not None:
        parts.append(parse_csv_lines(csv_lines))
    if json_lines is not None:
        parts.append(parse_json_lines(json_lines))
    return combine(*parts)


def run_ingestion(spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, out: str) -> DataFrame:
    """Parse both feeds and write the event table split by class under ``out``.

    The folder is replaced as a whole.  Returns the written events read back.
    """
    storage.write_events(parse_feeds(csv_lines, json_lines), out)
    return storage.read_events(spark, out)


def stack_corrected(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Corrected trades and quotes as one table tagged ``rec_type``.

    Trade rows carry NULL bid and ask columns, quote rows NULL trade columns.
    """
    t = trades.select(F.lit("T").alias("rec_type"), *trades.columns)
    q = quotes.select(F.lit("Q").alias("rec_type"), *quotes.columns)
    return t.unionByName(q, allowMissingColumns=True).select(*CORRECTED_EVENT_COLUMNS)


def write_corrected_trades(events: DataFrame, path: str, keep: str = corrections.LATEST) -> None:
    """Resolve the trades of ``events`` and file them by day, with one shuffle for both."""
    dealt = corrections.in_day_order(corrections.trade_versions(events))
    storage.write_daily_trades(corrections.resolve_versions(dealt, TRADE_PAYLOAD, keep=keep), path)


def write_corrected_quotes(events: DataFrame, path: str, keep: str = corrections.LATEST) -> None:
    """Resolve the quotes of ``events`` and file them by day, with one shuffle for both."""
    dealt = corrections.in_day_order(corrections.quote_versions(events))
    storage.write_daily_quotes(corrections.resolve_versions(dealt, QUOTE_PAYLOAD, keep=keep), path)


def run_eod(spark: SparkSession, events: DataFrame, layout: Layout, keep: str = corrections.LATEST) -> None:
    """Resolve the trade and quote classes of ``events`` and file each row under its day.

    Only days present in ``events`` are replaced; bad rows are not loaded;
    empty input writes nothing.
    """
    finish_stopped_merges(spark, layout)
    write_corrected_trades(events, layout.trades, keep)
    write_corrected_quotes(events, layout.quotes, keep)


def read_corrected(spark: SparkSession, layout: Layout, days: Sequence[date] | None = None) -> DataFrame:
    """Both corrected folders read back and stacked (optionally some days only)."""
    trades = storage.read_daily_trades(spark, layout.trades, days)
    quotes = storage.read_daily_quotes(spark, layout.quotes, days).drop("quote_dt")
    return stack_corrected(trades, quotes)


def touched_days(events: DataFrame) -> list[date | None]:
    """The trading days of the trade and quote rows in ``events`` (one small aggregate).

    ``None`` stands for rows without a trading day, which are filed together.
    """
    rows = good_records(events).select("trade_dt").distinct().collect()
    days = [r.trade_dt for r in rows]
    return sorted(d for d in days if d is not None) + ([None] if None in days else [])


def finish_stopped_merges(spark: SparkSession, layout: Layout) -> None:
    """Complete the corrected days that a stopped merge left incomplete."""
    storage.finish_merges(spark, layout.trades, storage.write_daily_trades)
    storage.finish_merges(spark, layout.quotes, storage.write_daily_quotes)


def upsert_corrections(spark: SparkSession, new_events: DataFrame, layout: Layout) -> list[date | None]:
    """Merge new versions into the corrected folders already loaded.

    Per class and event key the version with the greatest arrival (then the
    greatest payload) over old and new rows wins; new keys are inserted and
    nothing is deleted.  Only the days the new events touch are read and
    rewritten.  Merging twice changes nothing, and a merge that was stopped
    is finished first.  Returns the touched days.
    """
    new = good_records(new_events).cache()
    try:
        return merge_written(spark, new, layout)
    finally:
        new.unpersist()


def merge_written(spark: SparkSession, new: DataFrame, layout: Layout) -> list[date | None]:
    """``upsert_corrections`` of events that are cheap to read several times, as those in a folder are."""
    finish_stopped_merges(spark, layout)
    days = touched_days(new)
    if days:
        trades = storage.read_daily_trades(spark, layout.trades, days).unionByName(corrections.trade_versions(new))
        quotes = storage.read_daily_quotes(spark, layout.quotes, days).drop("quote_dt")
        quotes = quotes.unionByName(corrections.quote_versions(new))
        merged_trades = corrections.resolve_versions(corrections.in_day_order(trades), TRADE_PAYLOAD)
        merged_quotes = corrections.resolve_versions(corrections.in_day_order(quotes), QUOTE_PAYLOAD)
        storage.merge_days(merged_trades, layout.trades, storage.write_daily_trades)
        storage.merge_days(merged_quotes, layout.quotes, storage.write_daily_quotes)
    return days


def run_analytics(
    spark: SparkSession,
    layout: Layout,
    days: Sequence[date] | None = None,
    prior: str | date = "calendar",
) -> DataFrame:
    """Enrich the quotes of ``days`` (all days when None) and replace those dates.

    Reads the corrected folders: quotes of ``days``; trades of ``days`` and,
    for the close, of the day before each (``prior="calendar"``), of every
    earlier day (``prior="trading"``) or of the date given as ``prior``.
    A merge that was stopped is finished first.  Returns the written dates
    read back.
    """
    finish_stopped_merges(spark, layout)
    quote_days = list(days) if days is not None else None
    trade_days = None
    if isinstance(prior, date):
        if quote_days is None:
            raise ValueError("a chosen prior date needs the days to enrich")
        trade_days = [*quote_days, prior]
    elif days is not None and prior == "calendar":
        trade_days = [*quote_days, *(d - timedelta(days=1) for d in quote_days if d is not None and d > date.min)]
    trades = storage.read_daily_trades(spark, layout.trades, trade_days)
    quotes = storage.read_daily_quotes(spark, layout.quotes, quote_days).drop("quote_dt")
    # Stage the trades with their moving average once; the closes and the
    # quote timeline both read the staged trades instead of recomputing them.
    averaged = analytics.with_moving_average(trades.select(*KEY, "trade_pr"))
    averaged.write.mode("overwrite").parquet(layout.moving_averages)
    ma = spark.read.schema(averaged.schema).parquet(layout.moving_averages)
    closes = analytics.daily_close(ma)
    if isinstance(prior, date):
        close = analytics.close_of_date(closes, prior, [d for d in quote_days if d is not None])
    elif prior == "calendar":
        close = analytics.next_day_close(closes)
    else:
        close = analytics.prior_trading_day_close(quotes, closes).select(
            *GROUP, F.col("prior_close").alias("close_pr")
        )
    # Quotes meet trades of their own day only; those of other days were read for the closes.
    met = ma if quote_days is None else ma.where(F.col("trade_dt").isin([d for d in quote_days if d is not None]))
    enriched = analytics.enrich_quotes(quotes, met, close, in_day_order=True)
    storage.write_quote_analytics(enriched, layout.analytics, rebalance=False)
    written = storage.read_quote_analytics(spark, layout.analytics, enriched.schema, quote_days)
    return written.select(*QUOTE_ANALYTICS_COLUMNS)


def run_daily(
    spark: SparkSession,
    csv_lines: DataFrame,
    json_lines: DataFrame,
    landed: DataFrame,
    layout: Layout,
) -> DataFrame:
    """The whole daily flow: ingest new feeds, merge with landed events, load, enrich.

    1. Parse both feeds and write the event table split by class.
    2. Resolve versions over the landed and newly parsed events together
       (late feed corrections replace landed versions) and replace every
       touched day of the corrected trade and quote folders.
    3. Enrich every quote of every touched day and replace those dates.

    Every step replaces what it writes, so a rerun after a stop completes
    with the same outputs and no duplicates.  Returns the enriched quotes.
    """
    events = run_ingestion(spark, csv_lines, json_lines, layout.events)
    merged = good_records(landed.select(*events.columns)).unionByName(good_records(events))
    run_eod(spark, merged, layout)
    return run_analytics(spark, layout)


REJECTED_LINE = T.StructType([T.StructField("feed", T.StringType()), *FEED_LINES.fields, T.StructField("run_day", T.StringType())])
# Events with the places of their lines, as a run of new submissions writes them.
PLACED_EVENT = T.StructType([T.StructField("feed", T.StringType()), *FEED_LINES.fields[:2], *COMMON_EVENT.fields])


def _write_rejected(lines: DataFrame, path: str) -> None:
    storage.write_partitioned(lines, path, "run_day")


def read_rejected(spark: SparkSession, layout: Layout) -> DataFrame:
    """The rejected lines of all runs so far, with the run that brought each (``''`` for a run without a day)."""
    lines = storage.read_partitioned(spark, layout.rejected, REJECTED_LINE, "run_day", T.StringType())
    return lines.select("feed", "file_name", "line_no", F.coalesce("run_day", F.lit("")).alias("run_day"), "line")


def keep_rejected(spark: SparkSession, layout: Layout, run_day: str) -> None:
    """Add the malformed lines in the event folder to those of earlier runs; a line already kept stays one."""
    storage.finish_merges(spark, layout.rejected, _write_rejected)
    bad = storage.read_partitioned(spark, layout.events, PLACED_EVENT, "partition", T.StringType(), ["B"])
    rejected = bad.select("feed", "file_name", "line_no", F.lit(run_day).alias("run_day"), F.col("errormsg").alias("line"))
    earlier = read_rejected(spark, layout).where(F.col("run_day") == run_day)
    storage.merge_days(earlier.unionByName(rejected).distinct(), layout.rejected, _write_rejected)


# Where a rejected line stands, and what it names.
LINE = ["feed", "file_name", "line_no"]
NAMED_EVENT = ["trade_dt", "exchange", "event_seq_nb"]
SETTLED_LINE = T.StructType([*PLACED_EVENT.fields[:3], T.StructField("settled_run", T.StringType())])


def _write_settled(lines: DataFrame, path: str) -> None:
    storage.write_partitioned(lines, path, "settled_run")


def _read_settled(spark: SparkSession, layout: Layout) -> DataFrame:
    lines = storage.read_partitioned(spark, layout.settled, SETTLED_LINE, "settled_run", T.StringType())
    return lines.select(*LINE, F.coalesce("settled_run", F.lit("")).alias("settled_run"))


def settle_rejected(spark: SparkSession, layout: Layout, run_day: str) -> None:
    """Settle the rejected lines whose event is among the corrected trades and quotes after the run ``run_day``.

    Lines of this and earlier runs are looked at that no other run has
    settled.  To be called after each run, in their order; repeating it
    changes nothing.
    """
    storage.finish_merges(spark, layout.settled, _write_settled)
    elsewhere = _read_settled(spark, layout).where(F.col("settled_run") != run_day)
    lines = named_events(read_rejected(spark, layout).where(F.col("run_day") <= run_day)).where("trade_dt IS NOT NULL")
    waiting = lines.select(*LINE, *NAMED_EVENT).join(elsewhere, LINE, "left_anti")
    wanted = waiting.select(*NAMED_EVENT).distinct()
    days = [row.trade_dt for row in wanted.select("trade_dt").distinct().collect()]
    held = read_corrected(spark, layout, days).select(*NAMED_EVENT)
    found = held.join(wanted, NAMED_EVENT).distinct()
    settled = waiting.join(found, NAMED_EVENT).select(*LINE, F.lit(run_day).alias("settled_run"))
    storage.merge_days(settled, layout.settled, _write_settled)


def read_followed_up(spark: SparkSession, layout: Layout) -> DataFrame:
    """The rejected lines of all runs, the event each names, and the run by which that event had come in good form."""
    lines = named_events(read_rejected(spark, layout)).join(_read_settled(spark, layout), LINE, "left")
    return lines.select(*LINE, "run_day", "line", *NAMED_EVENT, "settled_run")


def _write_history(rows: DataFrame, path: str) -> None:
    storage.write_partitioned(rows, path, "trade_dt")


def record_history(spark: SparkSession, events: DataFrame, layout: Layout) -> None:
    """Merge the trades and quotes of ``events`` into the stored history of the days they touch.

    Loads may come in any order, and repeating one changes nothing.
    """
    storage.finish_merges(spark, layout.history, _write_history)
    days = touched_days(events)
    if days:
        stored = storage.read_partitioned(spark, layout.history, HISTORY, "trade_dt", T.DateType(), days)
        new = versions(events)
        storage.merge_days(event_history(stored.select(*new.columns).unionByName(new)), layout.history, _write_history)


def read_history(spark: SparkSession, layout: Layout, days: Sequence[date | None] | None = None) -> DataFrame:
    """The stored history of all events, or of ``days``: a row for each change, with the time it held."""
    rows = storage.read_partitioned(spark, layout.history, HISTORY, "trade_dt", T.DateType(), days)
    return rows.where("changed").select(*HISTORY_COLUMNS)


def latest_submission(csv_lines: DataFrame, json_lines: DataFrame) -> str:
    """The latest submission day in the file names, after which a run is named by default."""
    files = csv_lines.select("file_name").unionByName(json_lines.select("file_name"))
    return files.agg(F.max(submission_day(F.col("file_name")))).first()[0] or ""


def load_new_submissions(
    spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, layout: Layout, run_day: str
) -> list[date | None]:
    """Parse new submissions, keep their malformed lines and merge the rest into the loaded days; the touched days."""
    lines = csv_lines.withColumn("feed", F.lit("csv")).unionByName(json_lines.withColumn("feed", F.lit("json")))
    storage.write_events(parse_feed_lines(lines, keep=("feed", "file_name", "line_no")), layout.events)
    keep_rejected(spark, layout, run_day)
    return merge_written(spark, good_records(storage.read_events(spark, layout.events)), layout)


def run_new_submissions(
    spark: SparkSession, csv_lines: DataFrame, json_lines: DataFrame, layout: Layout, run_day: str | None = None
) -> DataFrame:
    """The daily flow for new submissions: parse, merge into the loaded days, enrich what changed.

    Lines have ``file_name``, ``line_no`` and ``line``.  ``run_day`` names
    the run, by default after the latest submission day in the file names.
    The event folder is replaced by these submissions, while their malformed
    lines join those of earlier runs.  Only the days they touch are merged and
    rewritten; those and the day after each, whose previous close may have
    changed, are enriched again.  What the run published of these days is also
    kept under its name, where no later run changes it.  Repeating a run
    changes nothing.  Returns the quotes it published.
    """
    if run_day is None:
        run_day = latest_submission(csv_lines, json_lines)
    days = load_new_submissions(spark, csv_lines, json_lines, layout, run_day)
    following = {d + timedelta(days=1) for d in days if d is not None and d < date.max}
    enriched = run_analytics(spark, layout, [*days, *sorted(following - set(days))])
    published = enriched.withColumn("run_day", F.lit(run_day))  # all for one folder, so nothing to rebalance
    storage.write_partitioned(published, layout.published, "run_day", rebalance=False)
    return read_published(spark, layout, [run_day]).drop("run_day")


def read_published(spark: SparkSession, layout: Layout, runs: Sequence[str] | None = None) -> DataFrame:
    """The enriched quotes as each run (or each of ``runs``) published them, with its ``run_day`` in front."""
    filed = None if runs is None else [run or None for run in runs]  # an empty name is filed as NULL
    rows = storage.read_partitioned(spark, layout.published, QUOTE_ANALYTICS, "run_day", T.StringType(), filed)
    return rows.select(F.coalesce("run_day", F.lit("")).alias("run_day"), *QUOTE_ANALYTICS_COLUMNS)


__all__ = [
    "Layout",
    "finish_stopped_merges",
    "keep_rejected",
    "latest_submission",
    "load_new_submissions",
    "parse_feeds",
    "read_corrected",
    "read_followed_up",
    "read_history",
    "read_published",
    "read_rejected",
    "record_history",
    "run_analytics",
    "run_daily",
    "run_eod",
    "run_ingestion",
    "run_new_submissions",
    "settle_rejected",
    "stack_corrected",
    "touched_days",
    "upsert_corrections",
    "write_corrected_quotes",
    "write_corrected_trades",
]
