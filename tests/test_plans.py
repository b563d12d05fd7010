"""Physical-plan properties: no Python on executors, pruned scans, no cross joins."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tickline.plans import enrichment, eod, ingestion, reports
from tickline.plans.enrichment import enriched_quotes_of_day

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
QUADRATIC_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_QUERIES = [
    eod.correct_trades,
    eod.correct_quotes,
    eod.collect_versions,
    eod.version_conflicts,
    eod.correction_summary,
    enrichment.moving_avg_30m,
    enrichment.daily_close,
    enrichment.asof_quote_trade,
    enrichment.quote_analytics_all_days,
    enrichment.quote_analytics_prior_trading_day,
    enrichment.join_prior_close_by_symbol,
    enrichment.forward_fill_timeline,
    ingestion.ingest_csv_feed,
    ingestion.ingest_json_feed,
    ingestion.feed_class_counts,
    ingestion.csv_json_parity,
    reports.daily_trade_bars,
    reports.approx_spread_quantiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", LAZY_QUERIES, ids=[f.__name__ for f in LAZY_QUERIES])
def test_native_and_subquadratic(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    for node in PYTHON_NODES + QUADRATIC_NODES:
        assert node not in plan, f"{fn.__name__} plans {node}"


def test_scans_are_pruned(spark, small_dir):
    plan = _plan(eod.correct_trades(spark, small_dir))
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,T)]" in plan
    assert "errormsg" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_job_reads_only_its_days(spark, small_dir):
    enriched, _ = enriched_quotes_of_day(spark, small_dir, date(2025, 6, 10))
    plan = _plan(enriched)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for scan in scans:
        assert "trade_dt" in scan.split("PushedFilters:")[1], scan


def test_preview_reads_only_first_lines(spark, small_dir):
    plan = _plan(ingestion.preview_events(spark, small_dir))
    assert "LessThanOrEqual(line_no,5)" in plan


def test_close_join_is_broadcast_at_run_time(spark, small_dir):
    df = enrichment.join_prior_close(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    final = _plan(df)
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_daily_folders_prune_partitions(spark, small_dir, tmp_path):
    from tickline.plans.common import corrected_trades
    from tickline.sources import storage

    out = str(tmp_path / "trade")
    storage.write_daily_trades(corrected_trades(spark, small_dir), out)
    plan = _plan(storage.read_daily_trades(spark, out, [date(2025, 6, 10)]))
    assert "PartitionFilters: [isnotnull(trade_dt" in plan and "2025-06-10" in plan


def test_days_are_filed_in_few_files_from_one_shuffle(spark, small_dir, tmp_path, monkeypatch):
    from tickline.plans.common import landed
    from tickline.plans.jobs import Layout, run_analytics, run_eod
    from tickline.sources import storage

    plans, write = [], storage.write_partitioned

    def noted(rows, path: str, column: str, mode: str = "dynamic", rebalance: bool = True) -> None:
        plans.append((rebalance, _plan(rows)))
        write(rows, path, column, mode, rebalance)

    monkeypatch.setattr(storage, "write_partitioned", noted)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # small test data would otherwise be coalesced into one task
    try:
        layout = Layout(str(tmp_path))
        run_eod(spark, landed(spark, small_dir), layout)
        run_analytics(spark, layout)
    finally:
        spark.conf.set(key, before)
    assert len(plans) == 3
    assert all(not rebalance and "rangepartitioning(trade_dt" in plan for rebalance, plan in plans)
    assert [plan.count("Exchange ") for _, plan in plans[:2]] == [1, 1]
    for folder in (layout.trades, layout.quotes, layout.analytics):
        days, files = len(list(Path(folder).glob("*=*"))), len(list(Path(folder).glob("*=*/*.parquet")))
        assert days <= files < days + 8  # the session shuffles into 8 partitions


def test_hot_symbol_is_split_across_tasks(spark):
    # Made-up trades: one symbol trading every second from 04:00 to 20:00 on one day.
    from pyspark.sql import functions as F

    from tickline.operators.analytics import with_moving_average

    start = F.lit("2025-06-10 04:00:00").cast("timestamp_ntz")
    trades = spark.range(0, 16 * 3600).select(
        F.lit(date(2025, 6, 10)).alias("trade_dt"),
        F.lit("HOT").alias("symbol"),
        F.lit("A").alias("exchange"),
        F.timestamp_add("SECOND", F.col("id"), start).alias("event_tm"),
        F.col("id").alias("event_seq_nb"),
        F.lit(1).cast("decimal(18,4)").alias("trade_pr"),
    )

    def tasks_used(bucket_minutes):
        ma = with_moving_average(trades, bucket_minutes=bucket_minutes)
        # Reading the average keeps the window in the plan; the partition id is taken right after it.
        used = ma.where(F.col("mov_avg_pr").isNotNull()).select(F.spark_partition_id().alias("p"))
        return used.distinct().count()

    # Small test data would otherwise be coalesced into one task.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        assert tasks_used(24 * 60) == 1
        assert tasks_used(120) >= 4
        # Half an hour of one symbol is spread as well.
        trades = trades.where("event_tm >= '2025-06-10 10:00:00' AND event_tm < '2025-06-10 10:30:00'")
        assert tasks_used(1) >= 4
    finally:
        spark.conf.set(key, before)


def test_range_job_reads_only_its_days(spark, small_dir):
    from tickline.plans.enrichment import enriched_quotes_of_days

    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")  # print whole filter lists
    try:
        enriched, _ = enriched_quotes_of_days(spark, small_dir, date(2025, 6, 9), date(2025, 6, 11))
        plan = _plan(enriched)
    finally:
        spark.conf.set(key, before)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "event_landing" in line]
    assert scans
    for scan in scans:
        pushed = scan.split("PushedFilters:")[1]
        assert "GreaterThanOrEqual(trade_dt" in pushed and "LessThanOrEqual(trade_dt" in pushed, scan


@pytest.mark.parametrize("fn", [eod.correction_summary, eod.version_conflicts])
def test_parts_of_events_keep_their_size_as_the_table_grows(spark, small_dir, monkeypatch, fn):
    from tickline.operators import corrections
    from tickline.plans.common import landed

    monkeypatch.setattr(corrections, "PART_ROWS", 100)
    parts = -(-landed(spark, small_dir).where("rec_type IN ('T', 'Q')").count() // 100)
    assert f", {parts}), REPARTITION_BY_NUM" in _plan(fn(spark, small_dir))
