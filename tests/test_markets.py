"""The quotes of all exchanges together, and restated ones; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tickline.operators.markets import best_quotes
from tickline.schemas import CORRECTED_QUOTE

DAY = date(2025, 6, 2)
NOON = datetime(2025, 6, 2, 12)


def quote(exchange: str, minute: int, bid: int):
    at = NOON + timedelta(minutes=minute)
    return (DAY, "ABC", exchange, at, minute, at, Decimal(bid), 1, Decimal(bid + 2), 1)


def test_standing_quotes_reach_later_bins_without_a_row_for_each_exchange_and_moment(spark):
    rows = [quote("ALDER", 0, 10), quote("BIRCH", 1, 12), quote("ALDER", 90, 11), quote("BIRCH", 200, 9)]
    quotes = spark.createDataFrame(rows, CORRECTED_QUOTE)
    for width in (1, 10, 1000):
        found = best_quotes(quotes, width)
        assert [(r.exchanges, r.best_bid_pr, r.best_ask_pr) for r in found.orderBy("event_tm").collect()] == [
            (1, 10, 12), (2, 12, 12), (2, 12, 13), (2, 11, 11)
        ]
        assert "explode(venues" not in found._jdf.queryExecution().executedPlan().toString()


def test_an_ordinary_series_has_several_rows_in_a_time_bin(spark):
    from tickline.functions.timecols import epoch_micros, minutes, time_bucket
    from tickline.operators.timeseries import BUCKET_MINUTES

    quotes = spark.createDataFrame([quote("ALDER", n, 10) for n in range(300)], CORRECTED_QUOTE)
    bins = quotes.select(time_bucket(epoch_micros("event_tm"), minutes(BUCKET_MINUTES))).distinct().count()
    assert bins <= 300 / 5


def test_a_quote_keeps_its_published_version_beside_the_final_one(spark):
    from tickline.operators.restatements import both_versions
    from tickline.schemas import COMMON_EVENT

    def version(seq: int, days: int, bid: int):
        none = Decimal(0)
        return (DAY, "Q", "ABC", "ALDER", NOON, seq, NOON + timedelta(days=days), none, 0, Decimal(bid), 1, Decimal(bid), 1, "Q", "")

    undated = (*version(3, 0, 7)[:6], None, *version(3, 0, 7)[7:])
    untimed = (*version(4, 0, 6)[:4], None, *version(4, 0, 6)[5:])
    rows = [version(1, 0, 10), version(1, 0, 11), version(1, 1, 9), version(2, 2, 5), undated, untimed, untimed]
    found = both_versions(spark.createDataFrame(rows, COMMON_EVENT)).collect()
    assert len(found) == 4
    assert {r.event_seq_nb: (r.pub and r.pub.bid_pr, r.fin.bid_pr) for r in found} == {1: (11, 9), 2: (None, 5), 3: (None, 7), 4: (6, 6)}


def test_final_closes_come_from_the_final_trades(spark, small_dir):
    from tickline.plans.markets import restatement_audit

    plan = restatement_audit(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Corrected once more for the published closes alone, which the average reads twice.
    assert plan.count("Window [row_number()") == 2
