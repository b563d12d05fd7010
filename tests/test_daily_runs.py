"""The daily flow over several runs, and rows without a time in the timeline; all lines are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tickline.operators import analytics
from tickline.operators.analytics import fill_timeline
from tickline.plans.jobs import Layout, read_published, read_rejected, run_analytics, run_new_submissions
from tickline.schemas import CORRECTED_QUOTE, CORRECTED_TRADE, FEED_LINES
from tickline.sources import storage

FIRST = [
    "2025-06-02,2025-06-02 18:00:00,T,ABC,2025-06-02 10:00:00,1,ALDER,10.00,5",
    "2025-06-02,2025-06-02 18:00:00,Q,ABC,2025-06-02 10:01:00,2,ALDER,9.90,5,10.10,5",
    "2025-06-02,broken",
]
SECOND = [  # a correction of the first day's trade, and the next day's quote
    "2025-06-02,2025-06-03 18:00:00,T,ABC,2025-06-02 10:00:00,1,ALDER,11.00,5",
    "2025-06-03,2025-06-03 18:00:00,Q,ABC,2025-06-03 10:01:00,3,ALDER,11.50,5,12.00,5",
    "",
]


def submitted(spark, day: str, lines: list[str]):
    rows = [(f"incoming/{day}/alder.csv", n + 1, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINES), spark.createDataFrame([], FEED_LINES)


def kept(spark, layout: Layout) -> tuple[list, list]:
    bad = sorted((row.run_day, row.line_no, row.line) for row in read_rejected(spark, layout).collect())
    out = sorted((r.run_day, r.trade_dt.day, r.last_trade_pr, r.bid_pr_mv) for r in read_published(spark, layout).collect())
    return bad, out


def test_later_runs_keep_what_earlier_ones_rejected_and_published(spark, tmp_path):
    layout = Layout(str(tmp_path / "market"))
    run_new_submissions(spark, *submitted(spark, "20250602", FIRST), layout)
    one = [("20250602", 3, "2025-06-02,broken")], [("20250602", 2, Decimal("10.0000"), None)]
    assert kept(spark, layout) == one
    run_new_submissions(spark, *submitted(spark, "20250603", SECOND), layout)
    both = (
        one[0] + [("20250603", 3, "")],
        one[1] + [("20250603", 2, Decimal("11.0000"), None), ("20250603", 3, None, pytest.approx(0.5))],
    )
    assert kept(spark, layout) == both
    run_new_submissions(spark, *submitted(spark, "20250603", SECOND), layout)
    assert kept(spark, layout) == both


def test_runs_file_their_rows_without_another_shuffle(spark, tmp_path, monkeypatch):
    shuffled, write = {}, storage.write_partitioned

    def noted(rows, path: str, *args, rebalance: bool = True, **options) -> None:
        shuffled[Path(path).name] = rebalance
        write(rows, path, *args, rebalance=rebalance, **options)

    monkeypatch.setattr(storage, "write_partitioned", noted)
    run_new_submissions(spark, *submitted(spark, "20250602", FIRST), Layout(str(tmp_path)))
    large = ("trade", "quote", "quote-trade-analytical", "published-by-run")
    assert {name: shuffled[name] for name in large} == dict.fromkeys(large, False)


def test_trades_of_the_day_before_serve_its_close_alone(spark, tmp_path, monkeypatch):
    layout, met, enrich = Layout(str(tmp_path)), [], analytics.enrich_quotes
    third = ["2025-06-03,2025-06-03 18:00:00,T,ABC,2025-06-03 10:00:00,4,ALDER,12.00,5"]
    run_new_submissions(spark, *submitted(spark, "20250602", FIRST), layout)
    run_new_submissions(spark, *submitted(spark, "20250603", SECOND + third), layout)

    def noted(quotes, trades, *args, **options):
        met.extend(row.trade_dt.day for row in trades.collect())
        return enrich(quotes, trades, *args, **options)

    monkeypatch.setattr(analytics, "enrich_quotes", noted)
    found = run_analytics(spark, layout, [date(2025, 6, 3), None]).collect()
    assert met == [3]
    assert [(row.event_seq_nb, row.last_trade_pr, row.bid_pr_mv) for row in found] == [(3, 12, 0.5)]


def test_analytics_finish_a_stopped_merge_first(spark, tmp_path):
    layout = Layout(str(tmp_path / "market"))
    run_new_submissions(spark, *submitted(spark, "20250602", FIRST), layout)
    late = storage.read_daily_quotes(spark, layout.quotes).drop("quote_dt").selectExpr(
        *[("CAST(9 AS BIGINT) AS event_seq_nb" if c == "event_seq_nb" else c) for c in CORRECTED_QUOTE.fieldNames()]
    )
    late.write.parquet(f"{layout.quotes}-merges/stopped")  # as a merge leaves it that stopped before it filed its rows
    found = run_analytics(spark, layout, [date(2025, 6, 2)])
    assert [row.event_seq_nb for row in found.collect()] == [9]


def test_rows_without_a_time_come_first(spark):
    day, at = date(2025, 6, 2), datetime(2025, 6, 2, 10)
    trades = spark.createDataFrame(
        [(day, "ABC", "ALDER", None, 7, at, Decimal(3), 1), (day, "ABC", "ALDER", at, 1, at, Decimal(5), 1)], CORRECTED_TRADE
    ).selectExpr("*", "CAST(trade_pr AS DOUBLE) AS mov_avg_pr")
    quotes = spark.createDataFrame(
        [(day, "ABC", "ALDER", when, seq, at, Decimal(1), 1, Decimal(2), 1) for when, seq in
         [(None, 6), (datetime(2025, 6, 2, 9), 2), (datetime(2025, 6, 2, 11), 3)]], CORRECTED_QUOTE
    )
    found = fill_timeline(quotes, trades).select("event_tm", "rec_type", "last_trade_pr").collect()
    assert {(row[0] and row[0].hour, row[1]): row[2] for row in found} == {
        (None, "T"): 3, (None, "Q"): 3, (9, "Q"): 3, (10, "T"): 5, (11, "Q"): 5
    }
