"""Streaming restarts and partitioned sinks: nothing lost, nothing repeated, only touched days replaced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tickline.operators import corrections
from tickline.plans.jobs import Layout, read_corrected, run_eod, upsert_corrections
from tickline.schemas import COMMON_EVENT_COLUMNS
from tickline.sources import storage
from tickline.sources.tables import event_landing
from tickline.streaming.jobs import (
    MOVING_AVERAGE,
    MaintainedTables,
    run_to_end,
    start_corrections,
    start_ingestion,
)
from tickline.streaming.sources import event_stream, feed_line_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _split_into_files(df, folder, n):
    """Write ``df`` as ``n`` Parquet files, each a slice of arrival order."""
    df.repartitionByRange(n, "arrival_tm").write.mode("overwrite").parquet(folder)


def test_corrections_stream_restarts_exactly_once(spark, small_dir, tmp_path):
    events = event_landing(spark, small_dir).select(*COMMON_EVENT_COLUMNS)
    source = str(tmp_path / "landing")
    _split_into_files(events, source, 4)
    tables = MaintainedTables(Layout(str(tmp_path / "out")), (MOVING_AVERAGE,))
    checkpoint = str(tmp_path / "checkpoint")

    def one_file():
        stream = event_stream(spark, source, max_files_per_trigger=1)
        q = stream.writeStream.foreachBatch(tables.merge_batch).option("checkpointLocation", checkpoint)
        return q.trigger(once=True).start()

    # Stop after the first file, then resume from the checkpoint to the end, twice.
    run_to_end(one_file)
    run_to_end(lambda: start_corrections(event_stream(spark, source, max_files_per_trigger=1), tables, checkpoint))
    run_to_end(lambda: start_corrections(event_stream(spark, source, max_files_per_trigger=1), tables, checkpoint))

    expected = corrections.correct_trades(events)
    assert _rows(storage.read_daily_trades(spark, tables.layout.trades)) == _rows(expected)
    assert _rows(storage.read_daily_quotes(spark, tables.layout.quotes).drop("quote_dt")) == _rows(
        corrections.correct_quotes(events)
    )


def test_ingestion_stream_restart_adds_nothing(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/csv_feed_lines.parquet")
    source = str(tmp_path / "csv")
    lines.repartition(3, "file_name").write.parquet(source)
    json_source = str(tmp_path / "json")
    spark.read.parquet(f"{small_dir}/json_feed_lines.parquet").write.parquet(json_source)
    out, checkpoint = str(tmp_path / "events"), str(tmp_path / "ck")

    def start():
        return start_ingestion(
            feed_line_stream(spark, source, max_files_per_trigger=1),
            feed_line_stream(spark, json_source),
            out,
            checkpoint,
        )

    run_to_end(start)
    first = storage.read_events(spark, out).count()
    run_to_end(start)
    assert storage.read_events(spark, out).count() == first == lines.count() + spark.read.parquet(json_source).count()


def test_reload_replaces_only_that_day(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "eod"))
    events = event_landing(spark, small_dir)
    run_eod(spark, events, layout)
    day = date(2025, 6, 10)
    before = _rows(read_corrected(spark, layout).where(F.col("trade_dt") != day))
    subset = events.where((F.col("trade_dt") == day) & (F.col("arrival_tm") < "2025-06-10 18:00:00"))
    run_eod(spark, subset, layout)
    after = read_corrected(spark, layout)
    assert _rows(after.where(F.col("trade_dt") != day)) == before
    expected_day = corrections.correct_trades(subset)
    assert _rows(storage.read_daily_trades(spark, layout.trades, [day])) == _rows(expected_day)


def test_empty_load_succeeds_and_changes_nothing(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "eod"))
    events = event_landing(spark, small_dir)
    run_eod(spark, events.limit(0), layout)
    assert read_corrected(spark, layout).count() == 0
    run_eod(spark, events, layout)
    loaded = _rows(read_corrected(spark, layout))
    run_eod(spark, events.limit(0), layout)
    assert _rows(read_corrected(spark, layout)) == loaded


def test_upsert_equals_correcting_everything_and_is_idempotent(spark, small_dir, tmp_path):
    layout = Layout(str(tmp_path / "eod"))
    events = event_landing(spark, small_dir)
    old = events.where(F.col("arrival_tm") < "2025-06-09 00:00:00")
    new = events.where(~(F.col("arrival_tm") < "2025-06-09 00:00:00") | F.col("arrival_tm").isNull())
    run_eod(spark, old, layout)
    upsert_corrections(spark, new, layout)
    merged = _rows(read_corrected(spark, layout))
    whole = Layout(str(tmp_path / "whole"))
    run_eod(spark, events, whole)
    assert merged == _rows(read_corrected(spark, whole))
    upsert_corrections(spark, new, layout)
    assert _rows(read_corrected(spark, layout)) == merged


def test_derived_tables_read_empty_before_any_write(spark, tmp_path):
    from tickline.streaming.jobs import QUOTE_ASOF, TRADE_BARS

    tables = MaintainedTables(Layout(str(tmp_path / "none")), (MOVING_AVERAGE, TRADE_BARS, QUOTE_ASOF))
    for name in (MOVING_AVERAGE, TRADE_BARS, QUOTE_ASOF):
        df = tables.read(spark, name)
        assert df.count() == 0 and df.columns[-1] == "trade_dt"


def test_chained_streams_equal_the_batch_flow(spark, small_dir, tmp_path):
    from tickline.operators import analytics
    from tickline.plans.jobs import parse_feeds
    from tickline.streaming.jobs import QUOTE_ASOF, start_pipeline

    csv_src, json_src = str(tmp_path / "csv"), str(tmp_path / "json")
    spark.read.parquet(f"{small_dir}/csv_feed_lines.parquet").repartition(3).write.parquet(csv_src)
    spark.read.parquet(f"{small_dir}/json_feed_lines.parquet").write.parquet(json_src)
    tables = MaintainedTables(Layout(str(tmp_path / "deploy")), (QUOTE_ASOF,))
    for _ in range(2):
        queries = start_pipeline(
            spark,
            feed_line_stream(spark, csv_src, max_files_per_trigger=1),
            feed_line_stream(spark, json_src),
            tables,
            str(tmp_path / "checkpoints"),
        )
        for q in queries:
            q.awaitTermination()
    events = parse_feeds(spark.read.parquet(csv_src), spark.read.parquet(json_src))
    trades, quotes = corrections.correct_trades(events), corrections.correct_quotes(events)
    assert _rows(storage.read_daily_trades(spark, tables.layout.trades)) == _rows(trades)
    expected = analytics.enrich_quotes(quotes, analytics.with_moving_average(trades), None).drop("bid_pr_mv", "ask_pr_mv")
    got = tables.read(spark, QUOTE_ASOF)
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_raw_text_files_stream_into_events(spark, small_dir, tmp_path):
    from tickline.streaming.sources import text_line_stream

    for feed in ("csv", "json"):
        lines = spark.read.parquet(f"{small_dir}/{feed}_feed_lines.parquet")
        lines.repartition(2).select("line").write.text(str(tmp_path / feed))
    out, checkpoint = str(tmp_path / "events"), str(tmp_path / "ck")

    def start():
        return start_ingestion(
            text_line_stream(spark, str(tmp_path / "csv"), max_files_per_trigger=1),
            text_line_stream(spark, str(tmp_path / "json")),
            out,
            checkpoint,
        )

    run_to_end(start)
    run_to_end(start)
    written = storage.read_events(spark, out)
    expected = sum(spark.read.parquet(f"{small_dir}/{f}_feed_lines.parquet").count() for f in ("csv", "json"))
    assert written.count() == expected
    assert written.where(F.col("partition") == "T").count() > 0
