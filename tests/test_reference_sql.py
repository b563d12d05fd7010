"""Every query with an exact answer against its DuckDB reference SQL.

Runs on the smallest scale and on the small tables with NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest
from compare import diff_frames, duck

from tickline.plans import enrichment, eod, ingestion, loads, markets, reports, sql, streams

MA = ("mov_avg_pr",)
ENRICHED = ("last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv")
CLOSE_JOIN = ("close_pr", "bid_pr_mv", "ask_pr_mv")

RESTATED = tuple(f"{at}_{c}" for at in ("pub", "fin") for c in ENRICHED)

CASES = [
    (eod.correct_trades, sql.CORRECTED_TRADES_SQL, ()),
    (eod.correct_quotes, sql.CORRECTED_QUOTES_SQL, ()),
    (eod.correct_trades_earliest, sql.EARLIEST_TRADES_SQL, ()),
    (eod.correct_quotes_earliest, sql.EARLIEST_QUOTES_SQL, ()),
    (eod.scan_event_class, sql.SCAN_EVENT_CLASS_SQL, ()),
    (eod.collect_versions, sql.COLLECT_VERSIONS_SQL, ()),
    (eod.version_conflicts, sql.VERSION_CONFLICTS_SQL, ()),
    (eod.correction_summary, sql.CORRECTION_SUMMARY_SQL, ()),
    (eod.batch_trade_dates, sql.BATCH_TRADE_DATES_SQL, ()),
    (eod.late_arrival_report, sql.LATE_ARRIVAL_REPORT_SQL, ()),
    (eod.trades_by_arrival_rank, sql.TRADES_BY_ARRIVAL_RANK_SQL, ()),
    (enrichment.moving_avg_30m, sql.MOVING_AVG_30M_SQL, MA),
    (enrichment.moving_avg_per_exchange, sql.MOVING_AVG_PER_EXCHANGE_SQL, MA),
    (enrichment.daily_close, sql.DAILY_CLOSE_SQL, ("last_pr",)),
    (enrichment.daily_close_last_trade, sql.DAILY_CLOSE_LAST_TRADE_SQL, ("last_pr",)),
    (enrichment.last_value_full_frame, sql.LAST_VALUE_FULL_FRAME_SQL, ("mov_avg_pr", "day_last_mov_avg")),
    (enrichment.union_timeline, sql.UNION_TIMELINE_SQL, MA),
    (enrichment.forward_fill_timeline, sql.FORWARD_FILL_TIMELINE_SQL, ("last_mov_avg_pr",)),
    (enrichment.asof_quote_trade, sql.ASOF_QUOTE_TRADE_SQL, ("last_mov_avg_pr",)),
    (enrichment.join_prior_close, sql.JOIN_PRIOR_CLOSE_SQL, CLOSE_JOIN),
    (enrichment.join_prior_close_by_symbol, sql.JOIN_PRIOR_CLOSE_BY_SYMBOL_SQL, CLOSE_JOIN),
    (enrichment.prior_trading_day_close, sql.PRIOR_TRADING_DAY_CLOSE_SQL, ("prior_close",)),
    (enrichment.quote_analytics, sql.QUOTE_ANALYTICS_SQL, ENRICHED),
    (enrichment.quote_analytics_all_days, sql.QUOTE_ANALYTICS_ALL_DAYS_SQL, ENRICHED),
    (enrichment.quote_analytics_prior_trading_day, sql.QUOTE_ANALYTICS_PRIOR_TRADING_DAY_SQL, ENRICHED),
    (enrichment.quote_analytics_symbol_join, sql.QUOTE_ANALYTICS_SYMBOL_JOIN_SQL, ENRICHED),
    (enrichment.quote_analytics_range, sql.QUOTE_ANALYTICS_RANGE_SQL, ENRICHED),
    (enrichment.sink_quote_analytics, sql.SINK_QUOTE_ANALYTICS_SQL, ENRICHED),
    (enrichment.stage_close_table, sql.STAGE_CLOSE_TABLE_SQL, ("last_pr",)),
    (ingestion.ingest_csv_feed, sql.INGEST_CSV_FEED_SQL, ()),
    (ingestion.ingest_json_feed, sql.INGEST_JSON_FEED_SQL, ()),
    (ingestion.ingestion_job, sql.INGESTION_JOB_SQL, ()),
    (ingestion.quarantine_bad_lines, sql.QUARANTINE_BAD_LINES_SQL, ()),
    (ingestion.feed_class_counts, sql.FEED_CLASS_COUNTS_SQL, ()),
    (ingestion.preview_events, sql.PREVIEW_EVENTS_SQL, ()),
    (ingestion.repeated_feed_lines, sql.REPEATED_FEED_LINES_SQL, ()),
    (ingestion.sink_events_by_class, sql.SINK_EVENTS_BY_CLASS_SQL, ()),
    (ingestion.bad_record_summary, sql.BAD_RECORD_SUMMARY_SQL, ()),
    (loads.eod_load_job, sql.EOD_LOAD_JOB_SQL, ()),
    (loads.sink_daily_trades, sql.SINK_DAILY_TRADES_SQL, ()),
    (loads.sink_daily_quotes, sql.SINK_DAILY_QUOTES_SQL, ()),
    (loads.scan_daily_partition, sql.SCAN_DAILY_PARTITION_SQL, ()),
    (loads.reload_day_replace, sql.RELOAD_DAY_REPLACE_SQL, ()),
    (loads.upsert_late_corrections, sql.UPSERT_LATE_CORRECTIONS_SQL, ()),
    (loads.daily_full_run, sql.DAILY_FULL_RUN_SQL, ENRICHED),
    (reports.daily_trade_bars, sql.DAILY_TRADE_BARS_SQL, ()),
    (reports.trade_bars_30m, sql.TRADE_BARS_30M_SQL, ()),
    (reports.quote_spread_stats, sql.QUOTE_SPREAD_STATS_SQL, ("avg_spread",)),
    (reports.symbol_activity_top10, sql.SYMBOL_ACTIVITY_TOP10_SQL, ()),
    (enrichment.spread_at_trade, sql.SPREAD_AT_TRADE_SQL, ()),
    (enrichment.intraday_vwap_30m, sql.INTRADAY_VWAP_30M_SQL, ("vwap_30m",)),
    (markets.consolidated_best_quote, sql.CONSOLIDATED_BEST_QUOTE_SQL, ()),
    (markets.trading_cost_report, sql.TRADING_COST_REPORT_SQL, ()),
    (markets.time_weighted_spread, sql.TIME_WEIGHTED_SPREAD_SQL, ("avg_spread",)),
    (markets.high_low_30m, sql.HIGH_LOW_30M_SQL, ()),
    (markets.restatement_audit, sql.RESTATEMENT_AUDIT_SQL, RESTATED),
    (ingestion.rejected_line_faults, sql.REJECTED_LINE_FAULTS_SQL, ()),
    (loads.daily_runs_from_files, sql.DAILY_RUNS_FROM_FILES_SQL, ENRICHED),
    (loads.event_version_history, sql.EVENT_VERSION_HISTORY_SQL, ()),
    (loads.rejected_line_followup, sql.REJECTED_LINE_FOLLOWUP_SQL, ()),
    (ingestion.resent_chunks, sql.RESENT_CHUNKS_SQL, ()),
    (markets.exchange_lead_lag, sql.EXCHANGE_LEAD_LAG_SQL, ("correlation",)),
    (streams.streaming_ingestion, sql.INGESTION_JOB_SQL, ()),
    (streams.streaming_eod_dedupe, sql.CORRECTED_TRADES_SQL, ()),
    (streams.streaming_trade_bars_30m, sql.TRADE_BARS_30M_SQL, ()),
    (streams.streaming_moving_avg, sql.MOVING_AVG_30M_SQL, MA),
    (streams.streaming_quote_enrichment, sql.ASOF_QUOTE_TRADE_SQL, ("last_mov_avg_pr",)),
]


def _check(spark, root, fn, query, float_cols):
    actual = fn(spark, root).toPandas()
    expected = duck(root).execute(query).df()
    problems = diff_frames(actual, expected, float_cols)
    assert not problems, f"{fn.__name__}: {problems[:3]}"


@pytest.mark.parametrize("fn,query,float_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale(spark, small_dir, fn, query, float_cols):
    _check(spark, small_dir, fn, query, float_cols)


@pytest.mark.parametrize("fn,query,float_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd_dir, fn, query, float_cols):
    _check(spark, odd_dir, fn, query, float_cols)
