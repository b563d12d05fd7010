"""Laws the operators must satisfy, checked on the small tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickline.operators import analytics, corrections, reports
from tickline.operators.ordering import global_rank
from tickline.plans import enrichment, eod, reports as report_queries
from tickline.schemas import CORRECTED_TRADE_COLUMNS, KEY, TRADE_PAYLOAD
from tickline.sources.tables import event_landing


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_corrections_ignore_input_order(spark, odd_dir):
    events = event_landing(spark, odd_dir)
    shuffled = events.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert _rows(corrections.correct_trades(events)) == _rows(corrections.correct_trades(shuffled))
    assert _rows(corrections.correct_quotes(events)) == _rows(corrections.correct_quotes(shuffled))


def test_corrections_are_idempotent(spark, odd_dir):
    once = corrections.correct_trades(event_landing(spark, odd_dir))
    twice = corrections.resolve_versions(once, TRADE_PAYLOAD).select(*CORRECTED_TRADE_COLUMNS)
    assert _rows(once) == _rows(twice)


def test_one_row_per_event_key(spark, odd_dir):
    trades = corrections.correct_trades(event_landing(spark, odd_dir))
    assert trades.count() == trades.select(*KEY).distinct().count()


@pytest.mark.parametrize("bucket", [30, 45, 240, 100_000])
def test_moving_average_does_not_depend_on_bucket_width(spark, small_dir, bucket):
    trades = corrections.correct_trades(event_landing(spark, small_dir))
    base = analytics.with_moving_average(trades).select(*KEY, "mov_avg_pr")
    other = analytics.with_moving_average(trades, bucket_minutes=bucket).select(*KEY, "mov_avg_pr")
    a, b = _rows(base), _rows(other)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1] and math.isclose(x[-1], y[-1], rel_tol=1e-12)


@pytest.mark.parametrize("bucket", [15, 30, 100_000])
def test_enrichment_does_not_depend_on_bucket_width(spark, small_dir, bucket):
    events = event_landing(spark, small_dir)
    quotes = corrections.correct_quotes(events)
    ma = analytics.with_moving_average(corrections.correct_trades(events))
    close = analytics.next_day_close(analytics.daily_close(ma))
    base = analytics.enrich_quotes(quotes, ma, close)
    other = analytics.enrich_quotes(quotes, ma, close, bucket_minutes=bucket)
    assert _rows(base) == _rows(other)
    trades = corrections.correct_trades(events)
    at_trade = analytics.prevailing_quote(trades, quotes)
    assert _rows(at_trade) == _rows(analytics.prevailing_quote(trades, quotes, bucket_minutes=bucket))


def test_moving_average_brute_force(spark):
    # Made-up trades: ties at one instant, a frame edge hit exactly, two exchanges, two days.
    t0 = datetime(2025, 1, 2, 9, 30)
    rows = []
    offsets = [0, 0, 10, 29.99, 30, 30, 31, 60, 61, 90, 200]
    for i, m in enumerate(offsets):
        ts = t0 + timedelta(minutes=m)
        rows.append((date(2025, 1, 2), "XYZ", "A" if i % 2 else "B", ts, i, Decimal(100 + i)))
    rows.append((date(2025, 1, 3), "XYZ", "A", t0, 99, Decimal(7)))
    df = spark.createDataFrame(
        rows, "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb bigint, trade_pr decimal(18,4)"
    )
    got = {r.event_seq_nb: r.mov_avg_pr for r in analytics.with_moving_average(df, bucket_minutes=30).collect()}
    for d, _, _, ts, seq, _ in rows:
        window = [float(p) for dd, _, _, tt, _, p in rows if dd == d and ts - timedelta(minutes=30) <= tt <= ts]
        assert got[seq] == pytest.approx(sum(window) / len(window))


def test_asof_keeps_every_quote_and_never_looks_ahead(spark, small_dir):
    events = event_landing(spark, small_dir)
    quotes = corrections.correct_quotes(events)
    trades = corrections.correct_trades(events)
    ma = analytics.with_moving_average(trades)
    enriched = analytics.enrich_quotes(quotes, ma, None)
    assert enriched.count() == quotes.count()
    # The matched price must belong to a trade at or before the quote on the same day and venue.
    matched = enriched.where(F.col("last_trade_pr").isNotNull()).alias("q").join(
        trades.alias("t"),
        (F.col("q.trade_dt") == F.col("t.trade_dt"))
        & (F.col("q.symbol") == F.col("t.symbol"))
        & (F.col("q.exchange") == F.col("t.exchange"))
        & (F.col("t.event_tm") <= F.col("q.event_tm"))
        & (F.col("t.trade_pr") == F.col("q.last_trade_pr")),
        "left_semi",
    )
    assert matched.count() == enriched.where(F.col("last_trade_pr").isNotNull()).count()


def test_two_close_joins_agree(spark, small_dir):
    """The close carried along the timeline equals the close joined per quote."""
    enriched = enrichment.quote_analytics_all_days(spark, small_dir).select(*KEY, "bid_pr_mv")
    joined = enrichment.join_prior_close(spark, small_dir).select(*KEY, "bid_pr_mv")
    assert _rows(enriched) == _rows(joined)


def test_global_rank_is_consecutive_and_ordered(spark, small_dir):
    ranked = eod.trades_by_arrival_rank(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.arrival_tm, r.trade_dt, r.symbol, r.exchange, r.event_tm, r.event_seq_nb, r.trade_pr, r.trade_size) for r in ranked]
    assert keys == sorted(keys)


def test_global_rank_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_rank(df, ["v"]).collect()
    assert sorted((r["rank"], r.v) for r in ranked) == [(i + 1, i) for i in range(5000)]


def test_distinct_symbol_estimate_is_close(spark, odd_dir):
    est = {(r.trade_dt, r.exchange): r.symbols for r in report_queries.approx_distinct_symbols(spark, odd_dir).collect()}
    events = event_landing(spark, odd_dir).where(F.col("rec_type").isin("T", "Q"))
    exact = {
        (r.trade_dt, r.exchange): r.n
        for r in events.groupBy("trade_dt", "exchange").agg(F.count_distinct("symbol").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_distinct_symbol_sketch_small_groups_exact(spark):
    rows = [(date(2025, 1, 2), "X", f"S{i}") for i in range(100)] * 3
    df = spark.createDataFrame(rows, "trade_dt date, exchange string, symbol string").withColumn("rec_type", F.lit("T"))
    assert reports.distinct_symbols_estimate(df).collect()[0].symbols == 100


def test_spread_quantiles_rank_error(spark, small_dir):
    quotes = corrections.correct_quotes(event_landing(spark, small_dir))
    spreads = {}
    for r in quotes.select("symbol", (F.col("ask_pr") - F.col("bid_pr")).alias("s")).collect():
        spreads.setdefault(r.symbol, []).append(r.s)
    for r in reports.spread_quantiles(quotes).collect():
        values = sorted(spreads[r.symbol])
        n = len(values)
        assert r.quotes == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_csv_and_json_twins_parse_alike(spark, small_dir, odd_dir):
    from tickline.plans.ingestion import csv_json_parity

    for root in (small_dir, odd_dir):
        rows = csv_json_parity(spark, root).collect()
        assert rows and all(r.different == 0 for r in rows)
        csv_lines = spark.read.parquet(f"{root}/csv_feed_lines.parquet").count()
        assert sum(r.lines for r in rows if r.feed == "csv") == csv_lines


def test_sql_over_named_results_binds_values(spark, small_dir):
    from tickline.sources.views import query

    trades = corrections.correct_trades(event_landing(spark, small_dir))
    day = date(2025, 6, 10)
    via_sql = query(spark, "SELECT * FROM {t} WHERE trade_dt = :day", {"day": day}, t=trades)
    assert _rows(via_sql) == _rows(trades.where(F.col("trade_dt") == day))


@pytest.mark.parametrize("untimed", ["first", "last"])
def test_event_position_orders_like_the_tuple(spark, untimed):
    from tickline.functions.timecols import event_position

    # Made-up times and sequence numbers, including extremes and missing values.
    times = [None, datetime(1970, 1, 1), datetime(2025, 6, 10, 9, 30), datetime(2025, 6, 10, 9, 30, 0, 1), datetime(2200, 1, 1)]
    seqs = [None, -(2**63), -1, 0, 7, 2**63 - 1]
    rows = [(t, s, k) for t in times for s in seqs for k in (0, 2)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, s bigint, k int")
    got = [(r.t, r.s, r.k) for r in df.orderBy(event_position("t", "s", F.col("k"), untimed=untimed)).collect()]
    big = datetime.max if untimed == "last" else datetime.min

    def key(r):
        t, s, k = r
        return (big if t is None else t, k, -(2**64) if s is None else s)

    assert [key(r) for r in got] == sorted(key(r) for r in rows)


def test_trades_on_the_last_possible_day(spark):
    """A trade dated 9999-12-31 passes through bars, closes and enrichment."""
    cols = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb long"
    day, keys = date(9999, 12, 31), ("A", "X")
    trades = spark.createDataFrame(
        [(day, *keys, datetime(9999, 12, 31, 10, s), s, Decimal(s), 5) for s in (1, 2, 3)],
        cols + ", trade_pr decimal(18,4), trade_size long",
    )
    quotes = spark.createDataFrame(
        [(day, *keys, datetime(9999, 12, 31, 10, 2, 30), 9, Decimal(1), 1, Decimal(2), 1)],
        cols + ", bid_pr decimal(18,4), bid_size long, ask_pr decimal(18,4), ask_size long",
    )
    bar = reports.daily_bars(trades).first()
    assert (bar.open_pr, bar.close_pr, bar.volume) == (Decimal(1), Decimal(3), 15)
    ma = analytics.with_moving_average(trades)
    assert analytics.daily_close(ma).first().last_pr == 2.0
    quote = analytics.enrich_quotes(quotes, ma, analytics.next_day_close(analytics.daily_close(ma))).first()
    assert (quote.last_trade_pr, quote.last_mov_avg_pr, quote.bid_pr_mv) == (Decimal(2), 1.5, None)
