"""Named queries that run the end-of-day load into partitioned folders.

Each writes into a fresh folder under the session's shared work folder and
returns what it reads back, so the result shows what the load left on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.feeds import submission_day
from tickline.plans.common import REPORT_DAY, landed, staged
from tickline.plans.jobs import (
    Layout,
    load_new_submissions,
    parse_feeds,
    read_corrected,
    read_followed_up,
    read_history,
    read_published,
    record_history,
    run_eod,
    run_new_submissions,
    settle_rejected,
    upsert_corrections,
    write_corrected_quotes,
    write_corrected_trades,
)
from tickline.session import run_folder
from tickline.sources import storage
from tickline.sources.tables import csv_feed_lines, json_feed_lines


def eod_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed events into per-day corrected folders; both folders read back."""
    layout = Layout(run_folder(spark, "eod"))
    run_eod(spark, landed(spark, root), layout)
    return read_corrected(spark, layout)


def sink_daily_trades(spark: SparkSession, root: str) -> DataFrame:
    """Corrected trades written under ``trade_dt`` partitions and read back."""
    out = run_folder(spark, "trade")
    write_corrected_trades(landed(spark, root), out)
    return storage.read_daily_trades(spark, out)


def sink_daily_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Corrected quotes written under ``quote_dt`` partitions and read back with it."""
    out = run_folder(spark, "quote")
    write_corrected_quotes(landed(spark, root), out)
    return storage.read_daily_quotes(spark, out)


def scan_daily_partition(spark: SparkSession, root: str) -> DataFrame:
    """One day of corrected trades read from the loaded trade folder (that partition only)."""
    layout = Layout(run_folder(spark, "eod"))
    run_eod(spark, landed(spark, root), layout)
    return storage.read_daily_trades(spark, layout.trades, [REPORT_DAY])


def reload_day_replace(spark: SparkSession, root: str) -> DataFrame:
    """Load everything, then reload the report day from its earlier arrivals only.

    The second load replaces the report day and leaves every other day as
    the first load wrote it.
    """
    layout = Layout(run_folder(spark, "eod"))
    events = landed(spark, root)
    run_eod(spark, events, layout)
    cutoff = F.lit(f"{REPORT_DAY} 18:00:00").cast("timestamp_ntz")
    reload = events.where((F.col("trade_dt") == F.lit(REPORT_DAY)) & (F.col("arrival_tm") < cutoff))
    run_eod(spark, reload, layout)
    return read_corrected(spark, layout)


def upsert_late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed events, then merge the feeds' trades and quotes into the loaded days."""
    layout = Layout(run_folder(spark, "eod"))
    run_eod(spark, landed(spark, root), layout)
    new = parse_feeds(csv_feed_lines(spark, root), json_feed_lines(spark, root))
    upsert_corrections(spark, new, layout)
    return read_corrected(spark, layout)


def daily_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the feeds, merge with landed events, load and enrich every day."""
    from tickline.plans.jobs import run_daily

    layout = Layout(run_folder(spark, "daily"))
    return run_daily(spark, csv_feed_lines(spark, root), json_feed_lines(spark, root), landed(spark, root), layout)


def _submissions(spark: SparkSession, root: str) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """The submission days in their order, each with its CSV and JSON lines."""
    csv, js = csv_feed_lines(spark, root), json_feed_lines(spark, root)
    day = submission_day(F.col("file_name"))
    runs = csv.select(day.alias("run_day")).union(js.select(day)).distinct().orderBy("run_day").collect()
    for (run_day,) in runs:
        yield run_day, csv.where(day == run_day), js.where(day == run_day)


def daily_runs_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed events, then run the daily flow once per submission day; what each run published."""
    layout = Layout(run_folder(spark, "daily-runs"))
    run_eod(spark, landed(spark, root), layout)
    for run_day, csv, js in _submissions(spark, root):
        run_new_submissions(spark, csv, js, layout, run_day)
    return read_published(spark, layout)


def rejected_line_followup(spark: SparkSession, root: str) -> DataFrame:
    """Load each submission day in turn; every rejected line with the run by which its event had come in good form."""
    layout = Layout(run_folder(spark, "followed-up"))
    run_eod(spark, landed(spark, root), layout)
    for run_day, csv, js in _submissions(spark, root):
        load_new_submissions(spark, csv, js, layout, run_day)
        settle_rejected(spark, layout, run_day)
    return read_followed_up(spark, layout)


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Record the landed events, then merge the feeds into the stored history; every change of every trade and quote."""
    layout = Layout(run_folder(spark, "history"))
    record_history(spark, landed(spark, root), layout)
    # The merge reads the new events twice and filters them, so their lines are parsed and written first.
    record_history(spark, staged(parse_feeds(csv_feed_lines(spark, root), json_feed_lines(spark, root))), layout)
    return read_history(spark, layout)
