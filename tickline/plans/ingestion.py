"""Named queries of the ingestion stage over the raw feed-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import feeds, resends
from tickline.operators.ingest import parse_csv_lines, parse_json_lines
from tickline.plans.jobs import parse_feeds, run_ingestion
from tickline.schemas import COMMON_EVENT_COLUMNS
from tickline.session import run_folder
from tickline.sources import storage
from tickline.sources.tables import csv_feed_lines, feed_lines, json_feed_lines
from tickline.sources.text import read_lines


def _feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return csv_feed_lines(spark, root), json_feed_lines(spark, root)


def ingest_csv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV submission line as a common event; malformed lines as B rows."""
    csv, _ = _feeds(spark, root)
    return parse_csv_lines(csv)


def ingest_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON-lines submission line as a common event; malformed lines as B rows."""
    _, js = _feeds(spark, root)
    return parse_json_lines(js)


def ingestion_job(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds parsed and written split by class (T, Q, B); the written rows read back."""
    csv, js = _feeds(spark, root)
    return run_ingestion(spark, csv, js, run_folder(spark, "events"))


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_feed_lines(feed_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line that cannot become a trade or quote, with feed, file and line number."""
    return feeds.quarantined_lines(_parsed_lines(spark, root))


def feed_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, trades, quotes and bad lines per submitted file."""
    return feeds.class_counts_per_file(_parsed_lines(spark, root))


def preview_events(spark: SparkSession, root: str) -> DataFrame:
    """The first five lines of every feed file, parsed (bad rows included)."""
    head = feeds.first_lines(feed_lines(spark, root), 5)
    parsed = feeds.parse_feed_lines(head, keep=("file_name", "line_no"))
    return parsed.select("file_name", "line_no", *COMMON_EVENT_COLUMNS)


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts submitted more than once within a feed, with copies and files."""
    return feeds.repeated_lines(feed_lines(spark, root))


def sink_events_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Write the parsed events split by class and report the rows written per class."""
    csv, js = _feeds(spark, root)
    out = run_folder(spark, "events")
    storage.write_events(parse_feeds(csv, js), out)
    written = storage.read_events(spark, out)
    return written.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


def bad_record_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and submission day: lines, bad lines and the longest bad line."""
    return feeds.bad_records_by_day(_parsed_lines(spark, root))


def csv_json_parity(spark: SparkSession, root: str) -> DataFrame:
    """Each line and its twin in the other format parse to the same event.

    One row per feed and class with ``lines``, ``same`` and ``different``.
    """
    csv, js = _feeds(spark, root)
    return feeds.twin_parity(csv, js)


def ingest_feed_files(spark: SparkSession, csv_uri: str, json_uri: str) -> DataFrame:
    """Parse feed files read directly from storage by URI (any Hadoop file system).

    Lines are numbered per file as they are read; the result is the common
    event table with ``file_name`` and ``line_no`` in front.
    """
    csv = parse_csv_lines(read_lines(spark, csv_uri), keep=("file_name", "line_no"))
    js = parse_json_lines(read_lines(spark, json_uri), keep=("file_name", "line_no"))
    return csv.unionByName(js)


def rejected_line_faults(spark: SparkSession, root: str) -> DataFrame:
    """Every missing or invalid value of the lines that were rejected, by file and line."""
    return feeds.line_faults(feed_lines(spark, root))


def resent_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunks of lines that one submitted file repeats from another, with their place in both."""
    return resends.resent_chunks(feed_lines(spark, root))
