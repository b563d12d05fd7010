"""Values and table layouts that are easy to lose: exact JSON prices, trailing text, folders of files, late corrections."""

from __future__ import annotations

import json
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickline.cli import main
from tickline.operators.feeds import csv_as_json
from tickline.operators.ingest import parse_csv_lines, parse_json_lines
from tickline.operators.reports import distinct_symbols_estimate
from tickline.plans import eod, streams
from tickline.plans.jobs import Layout, run_eod, touched_days, upsert_corrections
from tickline.sources import storage
from tickline.sources.tables import event_landing

# Made-up feed lines.
TRADE = {
    "trade_dt": "2025-06-12", "file_tm": "2025-06-12 17:00:00", "event_type": "T", "symbol": "ABC",
    "event_tm": "2025-06-12 10:00:00", "event_seq_nb": 1, "exchange": "ELM", "price": 0, "size": 5,
}
CSV = "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00,1,ELM,{},5"


def _json(price: str) -> str:
    return json.dumps(TRADE).replace('"price": 0', f'"price": {price}')


@pytest.mark.parametrize("price", ["0.0005", "12345678.5", "12345678901234.5678", "7", '"12.50"'])
def test_json_prices_are_read_exactly(spark, price):
    row = parse_json_lines(spark.createDataFrame([(_json(price),)], "line string")).first()
    assert (row.rec_type, row.trade_pr) == ("T", Decimal(price.strip('"')))


@pytest.mark.parametrize("tail", [",{}] x}", " x", ",{}", "]"])
def test_text_after_a_json_object_is_rejected(spark, tail):
    row = parse_json_lines(spark.createDataFrame([(_json("7") + tail,)], "line string")).first()
    assert row.rec_type == "B"


def test_values_ending_in_a_carriage_return_are_rejected(spark):
    lines = [(CSV.format("7.5"),), (CSV.format("7.5\r"),), (CSV.format("7.5") + "\r",)]
    kinds = [row.rec_type for row in parse_csv_lines(spark.createDataFrame(lines, "line string")).collect()]
    assert kinds == ["T", "B", "B"]


def test_an_empty_symbol_is_counted(spark):
    events = spark.createDataFrame([(s,) for s in ("", "A", "B", "A")], "symbol string").select(
        F.lit(date(2025, 6, 12)).alias("trade_dt"), F.lit("ELM").alias("exchange"), F.lit("T").alias("rec_type"), "symbol"
    )
    assert distinct_symbols_estimate(events).first().symbols == 3


def test_a_table_of_several_files_streams_whole(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/event_landing.parquet").repartition(4).write.parquet(
        str(tmp_path / "event_landing.parquet")
    )
    streamed = streams.streaming_eod_dedupe(spark, str(tmp_path))
    assert streamed.count() == eod.correct_trades(spark, small_dir).count() > 0


def test_merging_late_corrections_keeps_earlier_events(spark, tmp_path):
    def submit(name: str, *rows: dict) -> None:
        for kind, lines in (("csv", []), ("json", rows)):
            text = spark.createDataFrame([(json.dumps(row),) for row in lines], "value string")
            text.coalesce(1).write.text(str(tmp_path / name / kind))
        folder = str(tmp_path / name)
        assert main(["merge", "--csv", f"{folder}/csv", "--json", f"{folder}/json", "--out", str(tmp_path / "out")], spark) == 0

    submit("first", {**TRADE, "price": 1}, {**TRADE, "event_seq_nb": 2, "price": 2})
    submit("second", {**TRADE, "price": 9, "file_tm": "2025-06-13 17:00:00"})
    trades = storage.read_daily_trades(spark, Layout(str(tmp_path / "out")).trades)
    assert {(row.event_seq_nb, int(row.trade_pr)) for row in trades.collect()} == {(1, 9), (2, 2)}


def test_a_stopped_merge_is_finished_by_the_next(spark, small_dir, tmp_path, monkeypatch):
    events = event_landing(spark, small_dir)
    late = F.col("arrival_tm") >= F.lit("2025-06-10 00:00:00").cast("timestamp_ntz")
    layout, whole = Layout(str(tmp_path / "merged")), Layout(str(tmp_path / "whole"))
    run_eod(spark, events.where(~late), layout)
    run_eod(spark, events, whole)

    def stop_after_deleting(_, path: str) -> None:
        for day in Path(path).glob("trade_dt=*"):
            shutil.rmtree(day)
        raise OSError("lost connection")

    with monkeypatch.context() as broken, pytest.raises(OSError, match="lost connection"):
        broken.setattr(storage, "write_daily_trades", stop_after_deleting)
        upsert_corrections(spark, events.where(late & (F.col("trade_dt").isNotNull())), layout)
    before = storage.read_daily_trades(spark, layout.trades).count()
    upsert_corrections(spark, events.where(late), layout)
    touched = touched_days(events.where(late))
    for read, path in ((storage.read_daily_trades, "trades"), (storage.read_daily_quotes, "quotes")):
        merged, expected = (read(spark, getattr(place, path), touched) for place in (layout, whole))
        assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()
    assert before == 0


def test_daily_runs_from_raw_files_enrich_only_what_changed(spark, tmp_path):
    out = str(tmp_path / "out")
    quote = {k: v for k, v in TRADE.items() if k not in ("price", "size")}
    quote |= {"event_type": "Q", "bid_pr": 5, "bid_size": 1, "ask_pr": 6, "ask_size": 1}

    def submit(name: str, *rows: dict) -> None:
        for kind, lines in (("csv", []), ("json", rows)):
            text = spark.createDataFrame([(json.dumps(row),) for row in lines], "value string")
            text.coalesce(1).write.text(str(tmp_path / name / kind))
        folder = str(tmp_path / name)
        assert main(["daily", "--csv", f"{folder}/csv", "--json", f"{folder}/json", "--out", out], spark) == 0

    def movements() -> dict:
        return {row.date: row.bid_pr_mv for row in spark.read.parquet(Layout(out).analytics).collect()}

    # A Thursday, the Friday after it and the next Monday.
    thursday, friday, monday = date(2025, 6, 12), date(2025, 6, 13), date(2025, 6, 16)
    moved = [{**quote, "trade_dt": str(d), "event_tm": f"{d} 11:00:00"} for d in (friday, monday)]
    submit("first", {**TRADE, "price": 1}, quote, *moved)
    assert movements() == {thursday: None, friday: 4.0, monday: None}
    submit("second", {**TRADE, "price": 3, "file_tm": "2025-06-14 17:00:00"})
    assert movements() == {thursday: None, friday: 2.0, monday: None}
    assert main(["analytics", "--out", out, "--day", str(monday), "--prior", str(thursday)], spark) == 0
    assert movements() == {thursday: None, friday: 2.0, monday: 2.0}


def test_the_json_twin_of_a_csv_line_holds_numbers(spark):
    lines = [(CSV.format("0.0005"),), (CSV.format("7.12345"),), (CSV.format('x"y'),)]
    twins = csv_as_json(spark.createDataFrame(lines, "line string").selectExpr("'f' AS file_name", "1 AS line_no", "line"))
    found = [json.loads(row.twin) for row in twins.collect()]
    assert [twin["price"] for twin in found] == [0.0005, "7.12345", 'x"y']
    assert found[0]["size"] == 5 and found[0]["symbol"] == "ABC"
