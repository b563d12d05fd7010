"""The command-line jobs run end to end on the smallest tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tickline.cli import main
from tickline.plans.jobs import Layout, read_history
from tickline.sources import storage


def test_eod_then_analytics_for_one_day(spark, small_dir, tmp_path):
    out = str(tmp_path / "deploy")
    events = str(tmp_path / "events")
    storage.write_events(spark.read.parquet(f"{small_dir}/event_landing.parquet"), events)
    assert main(["eod", "--events", events, "--out", out], spark) == 0
    assert main(["analytics", "--out", out, "--day", "2025-06-10"], spark) == 0
    layout = Layout(out)
    written = spark.read.parquet(layout.analytics)
    assert written.select("date").distinct().collect() == [written.first().__class__(date=date(2025, 6, 10))]
    quotes = storage.read_daily_quotes(spark, layout.quotes, [date(2025, 6, 10)])
    assert written.count() == quotes.count()


def test_ingest_from_text_files(spark, small_dir, tmp_path):
    for feed in ("csv", "json"):
        lines = spark.read.parquet(f"{small_dir}/{feed}_feed_lines.parquet")
        lines.orderBy("file_name", "line_no").select("line").coalesce(1).write.text(str(tmp_path / feed))
    out = str(tmp_path / "deploy")
    assert main(["ingest", "--csv", str(tmp_path / "csv"), "--json", str(tmp_path / "json"), "--out", out], spark) == 0
    events = storage.read_events(spark, Layout(out).events)
    total = sum(spark.read.parquet(f"{small_dir}/{f}_feed_lines.parquet").count() for f in ("csv", "json"))
    assert events.count() == total
    assert events.where(F.col("partition") == "B").count() > 0


def test_history_from_text_files(spark, tmp_path):
    texts = {"csv": "2025-06-02,2025-06-02 18:00:00,T,ABC,2025-06-02 10:00:00,1,ALDER,10.00,5", "json": "{}"}
    for feed, text in texts.items():  # made up for the test
        spark.createDataFrame([(text,)], "line string").write.text(str(tmp_path / feed))
    out = str(tmp_path / "deploy")
    assert main(["history", "--csv", str(tmp_path / "csv"), "--json", str(tmp_path / "json"), "--out", out], spark) == 0
    assert [(r.rec_type, r.trade_pr) for r in read_history(spark, Layout(out)).collect()] == [("T", 10)]
