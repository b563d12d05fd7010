"""Command-line entry to the pipeline jobs, for ``spark-submit``.

    spark-submit tickline/cli.py daily --csv <uri> --json <uri> --out <folder> [--run 20250612]
    spark-submit tickline/cli.py daily --tables <folder> --out <folder>
    spark-submit tickline/cli.py ingest --csv <uri> --json <uri> --out <folder>
    spark-submit tickline/cli.py merge --csv <uri> --json <uri> --out <folder>
    spark-submit tickline/cli.py history --csv <uri> --json <uri> --out <folder>
    spark-submit tickline/cli.py eod --events <folder> --out <folder>
    spark-submit tickline/cli.py analytics --out <folder> [--day 2025-06-10 ...] [--prior trading | --prior 2025-06-06]

``daily`` with raw files merges them into the days already loaded and enriches
the days that changed, keeping what each run (``--run``, by default the latest
submission day in the file names) rejected and published, and settling rejected lines whose event has come; with tables it loads and enriches everything they hold.
``--tables`` is a folder holding ``event_landing``, ``csv_feed_lines`` and
``json_feed_lines`` Parquet tables; ``--csv``/``--json`` are folders or URIs
of raw submission files; ``--out`` is the deployment folder (events, trade,
quote and quote-trade-analytical inside).  The session, its master and its
file-system settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from tickline.plans.jobs import (
    Layout,
    latest_submission,
    parse_feeds,
    record_history,
    run_analytics,
    run_daily,
    run_eod,
    run_new_submissions,
    settle_rejected,
    upsert_corrections,
)
from tickline.sources import storage
from tickline.sources.tables import csv_feed_lines, event_landing, json_feed_lines
from tickline.sources.text import read_lines, read_raw_lines


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tickline", description="Trade and quote pipeline jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    daily = sub.add_parser("daily", help="ingest, load and enrich in one run")
    daily.add_argument("--tables")
    daily.add_argument("--csv")
    daily.add_argument("--json")
    daily.add_argument("--out", required=True)
    daily.add_argument("--run", help="name of the run, such as its submission day")
    ingest = sub.add_parser("ingest", help="parse raw submission files into the class-partitioned event folder")
    ingest.add_argument("--csv", required=True)
    ingest.add_argument("--json", required=True)
    ingest.add_argument("--out", required=True)
    merge = sub.add_parser("merge", help="parse raw submission files and merge them into the days already loaded")
    merge.add_argument("--csv", required=True)
    merge.add_argument("--json", required=True)
    merge.add_argument("--out", required=True)
    history = sub.add_parser("history", help="merge raw submission files into the stored correction history")
    history.add_argument("--csv", required=True)
    history.add_argument("--json", required=True)
    history.add_argument("--out", required=True)
    eod = sub.add_parser("eod", help="resolve versions of an event folder into per-day trade and quote folders")
    eod.add_argument("--events", required=True)
    eod.add_argument("--out", required=True)
    enrich = sub.add_parser("analytics", help="enrich the quotes of some or all days")
    enrich.add_argument("--out", required=True)
    enrich.add_argument("--day", action="append", type=date.fromisoformat)
    enrich.add_argument("--prior", type=_prior, default="calendar", help="calendar, trading or a date (with --day)")
    return p


def _prior(text: str) -> str | date:
    """Which day's close movements are measured from."""
    return text if text in ("calendar", "trading") else date.fromisoformat(text)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "daily" and not (args.tables or (args.csv and args.json)):
        parser.error("daily needs --tables, or --csv and --json")
    if args.job == "analytics" and isinstance(args.prior, date) and not args.day:
        parser.error("a prior date needs --day")
    spark = spark or SparkSession.builder.appName(f"tickline-{args.job}").getOrCreate()
    layout = Layout(args.out.rstrip("/"))
    if args.job == "daily" and not args.tables:
        csv, js = read_lines(spark, args.csv), read_lines(spark, args.json)
        run_day = args.run or latest_submission(csv, js)
        run_new_submissions(spark, csv, js, layout, run_day)
        settle_rejected(spark, layout, run_day)
    elif args.job == "daily":
        run_daily(
            spark,
            csv_feed_lines(spark, args.tables),
            json_feed_lines(spark, args.tables),
            event_landing(spark, args.tables),
            layout,
        )
    elif args.job == "ingest":
        events = parse_feeds(read_raw_lines(spark, args.csv), read_raw_lines(spark, args.json))
        storage.write_events(events, layout.events)
    elif args.job == "merge":
        events = parse_feeds(read_raw_lines(spark, args.csv), read_raw_lines(spark, args.json))
        upsert_corrections(spark, events, layout)
    elif args.job == "history":
        record_history(spark, parse_feeds(read_raw_lines(spark, args.csv), read_raw_lines(spark, args.json)), layout)
    elif args.job == "eod":
        run_eod(spark, storage.read_events(spark, args.events, ["T", "Q"]), layout)
    else:
        run_analytics(spark, layout, args.day, prior=args.prior)
    return 0


if __name__ == "__main__":
    sys.exit(main())
