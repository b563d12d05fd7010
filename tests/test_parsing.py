"""The Spark feed parsers against a plain-Python parser, line by line.

The Python parser is a direct reading of the feed rules (``json.loads``,
``str.split``, ``datetime``, ``Decimal``); it is slow and runs on the driver,
which is fine for the small tables used here.
"""

from __future__ import annotations

import json
import re
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import pytest

from tickline.operators.ingest import parse_csv_lines, parse_json_lines
from tickline.sources.tables import csv_feed_lines, json_feed_lines

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
DAY = re.compile(r"\d{4}-\d{2}-\d{2}")
INT = re.compile(r"[+-]?\d+")
PRICE = re.compile(r"[+-]?\d+(\.\d{1,4})?")


def _day(s):
    if not isinstance(s, str) or not DAY.fullmatch(s):
        return None
    try:
        return date.fromisoformat(s)
    except ValueError:
        return None


def _time(s):
    if not isinstance(s, str) or not TIME.fullmatch(s):
        return None
    head, _, frac = s.partition(".")
    try:
        t = datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


def _int(s):
    if not isinstance(s, str) or not INT.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _price(s):
    if not isinstance(s, str) or not PRICE.fullmatch(s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.0001"))
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 14 else None


def _text(s):
    return s if isinstance(s, str) and s != "" else None


def _event(kind, f, line):
    zero = Decimal("0.0000")
    if kind == "B":
        return (None, "B", "", "", None, 0, None, zero, 0, zero, 0, zero, 0, "B", line)
    t = kind == "T"
    return (
        f["trade_dt"], kind, f["symbol"], f["exchange"], f["event_tm"], f["seq"], f["arrival_tm"],
        f["price"] if t else zero, f["size"] if t else 0,
        f["price"] if t else f["bid_pr"], f["size"] if t else f["bid_size"],
        zero if t else f["ask_pr"], 0 if t else f["ask_size"], kind, "",
    )


def _classify(kind, f):
    common = ["trade_dt", "arrival_tm", "symbol", "event_tm", "seq", "exchange"]
    if kind == "T" and all(f.get(k) is not None for k in common + ["price", "size"]):
        return "T"
    if kind == "Q" and all(f.get(k) is not None for k in common + ["bid_pr", "bid_size", "ask_pr", "ask_size"]):
        return "Q"
    return "B"


def python_csv(line):
    p = line.split(",")

    def get(i):
        return p[i] if i < len(p) else None

    kind = get(2)
    f = {
        "trade_dt": _day(get(0)), "arrival_tm": _time(get(1)), "symbol": _text(get(3)),
        "event_tm": _time(get(4)), "seq": _int(get(5)), "exchange": _text(get(6)),
        "price": _price(get(7)), "size": _int(get(8)), "bid_pr": _price(get(7)), "bid_size": _int(get(8)),
        "ask_pr": _price(get(9)), "ask_size": _int(get(10)),
    }
    need = {"T": 9, "Q": 11}.get(kind, 99)
    k = _classify(kind, f) if len(p) >= need else "B"
    return _event(k, f, line)


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def python_json(line):
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return _event("B", {}, line)

    def g(k):
        return _json_text(obj.get(k))

    f = {
        "trade_dt": _day(g("trade_dt")), "arrival_tm": _time(g("file_tm")), "symbol": _text(g("symbol")),
        "event_tm": _time(g("event_tm")), "seq": _int(g("event_seq_nb")), "exchange": _text(g("exchange")),
        "price": _price(g("price")), "size": _int(g("size")), "bid_pr": _price(g("bid_pr")),
        "bid_size": _int(g("bid_size")), "ask_pr": _price(g("ask_pr")), "ask_size": _int(g("ask_size")),
    }
    return _event(_classify(obj.get("event_type"), f), f, line)


def _compare(df, parser):
    rows = df.select("line", *[c for c in df.columns if c != "line"]).collect()
    mismatches = []
    for r in rows:
        got = tuple(r)[1:]
        want = parser(r.line)
        if got != want:
            mismatches.append((r.line[:120], got, want))
    assert not mismatches, mismatches[:3]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_matches_python(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    _compare(parse_csv_lines(csv_feed_lines(spark, root), keep=("line",)), python_csv)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_json_matches_python(spark, small_dir, odd_dir, which):
    root = small_dir if which == "small" else odd_dir
    _compare(parse_json_lines(json_feed_lines(spark, root), keep=("line",)), python_json)


# Made-up lines for edge cases: blank, header, lower-case type, array, scalar,
# null and empty values, impossible times, extra fields and keys.
EDGE_CSV = [
    "",
    "trade_dt,file_tm,rec_type,symbol,event_tm,event_seq_nb,exchange,price,size",
    "2025-06-12,2025-06-12 17:00:00,t,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 24:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-31 10:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00.1234567,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00.12,1,ALDER,1.23456,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10.0",
    "2025-06-12,2025-06-12 17:00:00,T,,2025-06-12 10:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,abc ,2025-06-12 10:00:00,1,ALDER,1.5,10,extra",
    "2025-06-12,2025-06-12 17:00:00,Q,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10,1.6",
    "2025-06-12,2025-06-12 17:00:00,Q,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10,1.6,20",
    " 2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12T17:00:00,T,ABC,2025-06-12 10:00:00,1,ALDER,1.5,10",
    "2025-06-12,2025-06-12 17:00:00,T,ABC,2025-06-12 10:00:00,99999999999999999999,ALDER,1.5,10",
]

EDGE_JSON = [
    "",
    "42",
    "[]",
    '[{"trade_dt":"2025-06-12"}]',
    "{'trade_dt': '2025-06-12'}",
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","price":1.5,"size":10}',
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","price":1.5,"size":10} trailing',
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","price":null,"size":10}',
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":"1","exchange":"ELM","price":"1.5","size":"10","x":null}',
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"q","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","bid_pr":1,"bid_size":1,"ask_pr":2,"ask_size":1}',
    '{"ask_size":1,"ask_pr":2,"bid_size":1,"bid_pr":1,"exchange":"ELM","event_seq_nb":1,"event_tm":'
    '"2025-06-12 10:00:00","symbol":"ABC","event_type":"Q","file_tm":"2025-06-12 17:00:00","trade_dt":"2025-06-12"}',
    '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC",'
    '"event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","price":1.5,"size":"many"}',
]


def test_edge_lines(spark):
    csv = spark.createDataFrame([(x,) for x in EDGE_CSV], "line string")
    js = spark.createDataFrame([(x,) for x in EDGE_JSON], "line string")
    _compare(parse_csv_lines(csv, keep=("line",)), python_csv)
    _compare(parse_json_lines(js, keep=("line",)), python_json)
    kinds = [r.partition for r in parse_csv_lines(csv).collect()]
    assert kinds == ["B"] * 9 + ["T", "B", "Q", "B", "B", "B"]
    kinds = [r.partition for r in parse_json_lines(js).collect()]
    assert kinds == ["B", "B", "B", "B", "B", "T", "B", "B", "T", "B", "Q", "B"]


def test_every_line_gives_one_row(spark, small_dir):
    csv = csv_feed_lines(spark, small_dir)
    js = json_feed_lines(spark, small_dir)
    assert parse_csv_lines(csv).count() == csv.count()
    assert parse_json_lines(js).count() == js.count()


def test_text_after_a_json_object_is_rejected(spark):
    # Made-up lines: a valid object followed by closing brackets or more objects.
    good = '{"trade_dt":"2025-06-12","file_tm":"2025-06-12 17:00:00","event_type":"T","symbol":"ABC","event_tm":"2025-06-12 10:00:00","event_seq_nb":1,"exchange":"ELM","price":1.5,"size":10}'
    lines = [good, good + "] junk}", good + ",{}", good + " " + good, " " + good + " "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.partition for r in parse_json_lines(df).collect()] == ["T", "B", "B", "B", "T"]
