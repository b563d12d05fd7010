"""A two-day hand-checked feed, end to end.

The lines below are made up for this test (invented symbols, prices and
times); the last three lines of each feed are malformed on purpose.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickline.operators import analytics, corrections
from tickline.operators.ingest import parse_csv_lines, parse_json_lines
from tickline.plans.jobs import Layout, read_corrected, run_analytics, run_eod, run_ingestion

CSV = [
    "2020-08-05,2020-08-05 17:00:00,T,AAA,2020-08-05 15:20:00,1,NYSE,100,10",
    "2020-08-05,2020-08-05 17:00:00,T,AAA,2020-08-05 15:50:00,2,NYSE,108,10",
    "2020-08-06,2020-08-06 17:00:00,Q,AAA,2020-08-06 09:29:00,1,NYSE,105,5,106,6",
    "2020-08-06,2020-08-06 17:00:00,T,AAA,2020-08-06 09:30:00,2,NYSE,120,10",
    "2020-08-06,2020-08-06 18:00:00,T,AAA,2020-08-06 09:30:00,2,NYSE,110,20",
    "2020-08-06,2020-08-06 17:00:00,T,AAA,2020-08-06 10:00:00,3,NYSE,117,10",
    "2020-08-06,2020-08-06 17:00:00,Q,AAA,2020-08-06 10:00:00,4,NYSE,116,5,118,6",
    "2020-08-06,2020-08-06 17:00:00,T,AAA,2020-08-06 10:00:00.001,5,NYSE,119,10,extra",
    "2020-08-06,2020-08-06 18:00:00,Q,AAA,2020-08-06 10:05:00,6,NYSE,118,7,120,8",
    "2020-08-06,2020-08-06 17:00:00,Q,AAA,2020-08-06 10:05:00,6,NYSE,1,5,2,6",
    "2020-08-06,2020-08-06 17:00:00,Q,AAA,2020-08-06 10:06:00,7,NYSE,118,5",
    "2020-08-06,2020-08-06 17:00:00,X,AAA,2020-08-06 10:07:00,8,NYSE,118,5",
    "2020-08-06,2020-08-06 17:00:00,T,AAA,2020-08-06 10:08:00,9,NYSE,abc,5",
]

JSON = [
    '{"trade_dt":"2020-08-05","file_tm":"2020-08-05 17:00:00","event_type":"T","symbol":"AAA",'
    '"event_tm":"2020-08-05 15:40:00","event_seq_nb":1,"exchange":"NASDAQ","price":104.0,"size":10}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00","event_type":"T","symbol":"AAA",'
    '"event_tm":"2020-08-06 09:45:00","event_seq_nb":1,"exchange":"NASDAQ","price":112,"size":10,"extra":true}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00","event_type":"Q","symbol":"AAA",'
    '"event_tm":"2020-08-06 10:05:00","event_seq_nb":2,"exchange":"NASDAQ","bid_pr":111.0,"bid_size":5,'
    '"ask_pr":113.0,"ask_size":6}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 17:00:00","event_type":"Q","symbol":"BBB",'
    '"event_tm":"2020-08-06 10:05:00","event_seq_nb":3,"exchange":"NASDAQ","bid_pr":50.0,"bid_size":5,'
    '"ask_pr":51.0,"ask_size":6}',
    '{"trade_dt":"2020-08-06","event_type":"T","symbol":"AAA"}',
    '{"trade_dt":"2020-08-06","symbol":"AAA"}',
    '{"trade_dt":"2020-08-06","event_type":',
]


def _lines(spark, lines, name):
    rows = [(f"incoming/golden/{name}", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def events(spark):
    csv = parse_csv_lines(_lines(spark, CSV, "feed.csv"))
    js = parse_json_lines(_lines(spark, JSON, "feed.json"))
    return csv.unionByName(js).cache()


def test_classes(events):
    counts = {r["partition"]: r["count"] for r in events.groupBy("partition").count().collect()}
    assert counts == {"T": 8, "Q": 6, "B": 6}


def test_bad_rows_keep_the_raw_line(events):
    bad = events.where(F.col("partition") == "B").collect()
    assert {r.errormsg for r in bad} == set(CSV[-3:]) | set(JSON[-3:])
    for r in bad:
        assert r.trade_dt is None and r.event_tm is None and r.arrival_tm is None
        assert r.symbol == "" and r.exchange == "" and r.trade_pr == 0 and r.ask_size == 0


def test_trades_mirror_price_into_bid(events):
    for r in events.where(F.col("partition") == "T").collect():
        assert r.bid_pr == r.trade_pr and r.bid_size == r.trade_size and r.ask_pr == 0 and r.ask_size == 0
        assert r.errormsg == ""


def test_corrections(events):
    trades = corrections.correct_trades(events)
    quotes = corrections.correct_quotes(events)
    assert trades.count() == 7 and quotes.count() == 5
    at_930 = trades.where(F.col("event_tm") == datetime(2020, 8, 6, 9, 30)).collect()
    assert [(r.trade_pr, r.trade_size) for r in at_930] == [(Decimal("110.0000"), 20)]
    first = corrections.correct_trades(events, keep=corrections.EARLIEST)
    at_930 = first.where(F.col("event_tm") == datetime(2020, 8, 6, 9, 30)).collect()
    assert [(r.trade_pr, r.trade_size) for r in at_930] == [(Decimal("120.0000"), 10)]


def test_moving_average_and_close(events):
    ma = analytics.with_moving_average(corrections.correct_trades(events))
    got = {(r.trade_dt, r.event_tm): r.mov_avg_pr for r in ma.collect()}
    day1, day2 = date(2020, 8, 5), date(2020, 8, 6)
    assert [got[k] for k in sorted(k for k in got if k[0] == day1)] == pytest.approx([100, 102, 104])
    assert [got[k] for k in sorted(k for k in got if k[0] == day2)] == pytest.approx([110, 111, 113, 116])
    closes = {(r.symbol, r.exchange): r.last_pr for r in analytics.daily_close(ma).where(F.col("trade_dt") == day1).collect()}
    assert closes == pytest.approx({("AAA", "NYSE"): 104.0, ("AAA", "NASDAQ"): 102.0})
    by_price = analytics.daily_close(ma, price=analytics.CLOSE_BY_LAST_TRADE).where(F.col("trade_dt") == day1)
    assert {(r.symbol, r.exchange): r.last_pr for r in by_price.collect()} == {
        ("AAA", "NYSE"): 108.0,
        ("AAA", "NASDAQ"): 104.0,
    }


EXPECTED_ANALYTICS = {
    ("AAA", "NASDAQ", "10:05"): (111, 113, 112, 111, 9, 11),
    ("AAA", "NYSE", "09:29"): (105, 106, None, None, 1, 2),
    ("AAA", "NYSE", "10:00"): (116, 118, 117, 113, 12, 14),
    ("AAA", "NYSE", "10:05"): (118, 120, 119, 116, 14, 16),
    ("BBB", "NASDAQ", "10:05"): (50, 51, None, None, None, None),
}


def _as_table(rows):
    out = {}
    for r in rows:
        key = (r.symbol, r.exchange, r.event_tm.strftime("%H:%M"))
        vals = (r.bid_pr, r.ask_pr, r.last_trade_pr, r.last_mov_avg_pr, r.bid_pr_mv, r.ask_pr_mv)
        out[key] = tuple(None if v is None else float(v) for v in vals)
    return out


def _check(table):
    assert set(table) == set(EXPECTED_ANALYTICS)
    for key, want in EXPECTED_ANALYTICS.items():
        for got_v, want_v in zip(table[key], want):
            assert (got_v is None) == (want_v is None), key
            if want_v is not None:
                assert got_v == pytest.approx(want_v), key


def test_quote_analytics(events):
    quotes = corrections.correct_quotes(events)
    ma = analytics.with_moving_average(corrections.correct_trades(events))
    close = analytics.next_day_close(analytics.daily_close(ma))
    enriched = analytics.enrich_quotes(quotes, ma, close).where(F.col("trade_dt") == date(2020, 8, 6))
    _check(_as_table(enriched.collect()))


def test_symbol_join_repeats_quotes(events):
    quotes = corrections.correct_quotes(events)
    ma = analytics.with_moving_average(corrections.correct_trades(events))
    close = analytics.next_day_close(analytics.daily_close(ma))
    joined = analytics.attach_close_by_symbol(quotes.where(F.col("trade_dt") == date(2020, 8, 6)), close)
    assert joined.count() == 9


def test_pipeline_end_to_end_and_rerun(spark, tmp_path):
    layout = Layout(str(tmp_path / "golden"))
    csv, js = _lines(spark, CSV, "feed.csv"), _lines(spark, JSON, "feed.json")
    written = run_ingestion(spark, csv, js, layout.events)
    assert written.count() == 20
    run_eod(spark, written, layout)
    first = sorted(map(tuple, read_corrected(spark, layout).collect()), key=repr)
    assert len(first) == 12
    result = run_analytics(spark, layout, [date(2020, 8, 6)])
    _check(_as_table(result.collect()))
    # A rerun of every step changes nothing.
    written = run_ingestion(spark, csv, js, layout.events)
    run_eod(spark, written, layout)
    assert sorted(map(tuple, read_corrected(spark, layout).collect()), key=repr) == first
    again = run_analytics(spark, layout, [date(2020, 8, 6)])
    assert again.count() == 5


def test_day_without_trades_and_empty_inputs(spark, events):
    quotes = corrections.correct_quotes(events)
    trades = corrections.correct_trades(events)
    no_trades = trades.where(F.lit(False))
    ma = analytics.with_moving_average(no_trades)
    enriched = analytics.enrich_quotes(quotes, ma, analytics.next_day_close(analytics.daily_close(ma)))
    rows = enriched.collect()
    assert len(rows) == quotes.count()
    assert all(r.last_trade_pr is None and r.bid_pr_mv is None for r in rows)
    empty = analytics.enrich_quotes(quotes.where(F.lit(False)), analytics.with_moving_average(trades), None)
    assert empty.count() == 0 and len(empty.columns) == 13


def test_trade_without_time_matches_nothing(spark):
    # Made-up rows: one timed quote, one timed trade, one trade with an unknown time.
    quotes = spark.createDataFrame(
        [(date(2025, 1, 2), "XYZ", "A", datetime(2025, 1, 2, 10, 0), 3, Decimal(1), 1, Decimal(2), 1)],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb bigint, "
        "bid_pr decimal(18,4), bid_size bigint, ask_pr decimal(18,4), ask_size bigint",
    )
    trades = spark.createDataFrame(
        [
            (date(2025, 1, 2), "XYZ", "A", datetime(2025, 1, 2, 9, 0), 1, Decimal(5)),
            (date(2025, 1, 2), "XYZ", "A", None, 2, Decimal(9)),
        ],
        "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb bigint, trade_pr decimal(18,4)",
    )
    row = analytics.enrich_quotes(quotes, analytics.with_moving_average(trades), None).collect()[0]
    assert row.last_trade_pr == Decimal(5) and row.last_mov_avg_pr == pytest.approx(5.0)
