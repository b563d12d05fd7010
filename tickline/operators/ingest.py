"""Raw feed lines to the 15-column common event table.

One output row per input line, always.  A line becomes a trade (``T``) or a
quote (``Q``) only when its record type is exactly ``T`` or ``Q`` and every
required value is present and valid; anything else becomes a bad row (``B``)
that keeps the raw line in ``errormsg`` so it can be inspected and replayed.

Both parsers are single projections of native expressions (``split``/``get``
for CSV, ``from_json`` for JSON-lines), so parsing runs inside whole-stage
code generation with no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.parsing import (
    field,
    non_empty,
    parse_date,
    parse_long,
    parse_price,
    parse_time,
)
from tickline.schemas import COMMON_EVENT_COLUMNS, PRICE

# Number of comma-separated fields a trade and a quote line need at least.
CSV_TRADE_FIELDS = 9
CSV_QUOTE_FIELDS = 11

# Keys of a JSON-lines record; every one is read as text and parsed strictly.
JSON_KEYS = [
    "trade_dt",
    "file_tm",
    "event_type",
    "symbol",
    "event_tm",
    "event_seq_nb",
    "exchange",
    "price",
    "size",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
]
# Key of the element that closes the array a line is parsed in.
_CLOSING = "__closes_line"
_JSON_RECORD = T.StructType([T.StructField(k, T.StringType()) for k in [*JSON_KEYS, _CLOSING]])
_JSON_PRICES = ("price", "bid_pr", "ask_pr")

# Reject what a strict JSON reader rejects: single quotes, NaN/Infinity.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# A JSON-lines record is one object: '{' first and '}' last, blanks aside.
_ONE_OBJECT = r"(?s)^\s*\{.*\}\s*$"



def _zero_price() -> Column:
    return F.lit(0).cast(PRICE)


def _zero_size() -> Column:
    return F.lit(0).cast("bigint")


def _assemble(kind: Column, v: dict[str, Column], line: Column) -> list[Column]:
    """Build the common event columns from parsed values and the record class.

    ``kind`` is ``'T'``, ``'Q'`` or ``'B'``.  Trades mirror price and size into
    the bid columns; unused numbers are zero; bad rows keep the raw line and
    carry NULL dates and times and empty symbol and exchange.
    """
    is_t = kind == "T"
    is_q = kind == "Q"
    good = is_t | is_q
    return [
        F.when(good, v["trade_dt"]).alias("trade_dt"),
        kind.alias("rec_type"),
        F.when(good, v["symbol"]).otherwise(F.lit("")).alias("symbol"),
        F.when(good, v["exchange"]).otherwise(F.lit("")).alias("exchange"),
        F.when(good, v["event_tm"]).alias("event_tm"),
        F.when(good, v["event_seq_nb"]).otherwise(_zero_size()).alias("event_seq_nb"),
        F.when(good, v["arrival_tm"]).alias("arrival_tm"),
        F.when(is_t, v["price"]).otherwise(_zero_price()).alias("trade_pr"),
        F.when(is_t, v["size"]).otherwise(_zero_size()).alias("trade_size"),
        F.when(is_t, v["price"]).when(is_q, v["bid_pr"]).otherwise(_zero_price()).alias("bid_pr"),
        F.when(is_t, v["size"]).when(is_q, v["bid_size"]).otherwise(_zero_size()).alias("bid_size"),
        F.when(is_q, v["ask_pr"]).otherwise(_zero_price()).alias("ask_pr"),
        F.when(is_q, v["ask_size"]).otherwise(_zero_size()).alias("ask_size"),
        kind.alias("partition"),
        F.when(good, F.lit("")).otherwise(line).alias("errormsg"),
    ]


def _classify(record_type: Column, enough_fields: dict[str, Column], v: dict[str, Column]) -> Column:
    """``T``/``Q`` when the type is exact and every required value parsed; else ``B``."""
    common = (
        v["trade_dt"].isNotNull()
        & v["arrival_tm"].isNotNull()
        & v["symbol"].isNotNull()
        & v["event_tm"].isNotNull()
        & v["event_seq_nb"].isNotNull()
        & v["exchange"].isNotNull()
    )
    trade = (record_type == "T") & enough_fields["T"] & common & v["price"].isNotNull() & v["size"].isNotNull()
    quote = (
        (record_type == "Q")
        & enough_fields["Q"]
        & common
        & v["bid_pr"].isNotNull()
        & v["bid_size"].isNotNull()
        & v["ask_pr"].isNotNull()
        & v["ask_size"].isNotNull()
    )
    return (
        F.when(F.coalesce(trade, F.lit(False)), F.lit("T"))
        .when(F.coalesce(quote, F.lit(False)), F.lit("Q"))
        .otherwise(F.lit("B"))
    )


def parse_csv_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse headerless CSV feed lines into common events.

    A line splits on every comma, with no quoting or trimming.  Field 2 must be
    exactly ``T`` (9 fields: trade_dt, file_tm, type, symbol, event_tm,
    event_seq_nb, exchange, price, size) or ``Q`` (11 fields: ..., bid_pr,
    bid_size, ask_pr, ask_size); further fields are ignored.  Columns in
    ``keep`` (such as ``file_name`` and ``line_no``) are carried in front.
    """
    # Split once into its own projection; every field reads the array.
    lines = lines.select(*keep, F.col(line_col).alias("__raw"), F.split(line_col, ",", -1).alias("__parts"))
    line = F.col("__raw")
    parts = F.col("__parts")
    v = {
        "trade_dt": parse_date(field(parts, 0)),
        "arrival_tm": parse_time(field(parts, 1)),
        "symbol": non_empty(field(parts, 3)),
        "event_tm": parse_time(field(parts, 4)),
        "event_seq_nb": parse_long(field(parts, 5)),
        "exchange": non_empty(field(parts, 6)),
        "price": parse_price(field(parts, 7)),
        "size": parse_long(field(parts, 8)),
    }
    v["bid_pr"], v["bid_size"] = v["price"], v["size"]
    v["ask_pr"], v["ask_size"] = parse_price(field(parts, 9)), parse_long(field(parts, 10))
    v["__type"] = field(parts, 2)
    v["__n"] = F.size(parts)
    return _project(lines, line, v, keep, {"T": CSV_TRADE_FIELDS, "Q": CSV_QUOTE_FIELDS})


def parse_json_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse JSON-lines feed records into common events.

    A line must be exactly one object with double-quoted keys and nothing
    after it.  ``event_type`` must be exactly ``T`` or ``Q``; ``file_tm``
    gives ``arrival_tm``; trades carry ``price`` and ``size``, quotes
    ``bid_pr``, ``bid_size``, ``ask_pr`` and ``ask_size``.  A number may also
    be a JSON string holding it; extra keys are ignored.
    """
    # Parse once into its own projection (kept apart from the field
    # projection, so the parser runs once per line, not once per field).
    lines = with_json_record(lines, line_col, keep)
    line = F.col("__raw")
    rec = F.col("__rec")
    v = {
        "trade_dt": parse_date(rec["trade_dt"]),
        "arrival_tm": parse_time(rec["file_tm"]),
        "symbol": non_empty(rec["symbol"]),
        "event_tm": parse_time(rec["event_tm"]),
        "event_seq_nb": parse_long(rec["event_seq_nb"]),
        "exchange": non_empty(rec["exchange"]),
        "price": parse_price(rec["price"]),
        "size": parse_long(rec["size"]),
        "bid_pr": parse_price(rec["bid_pr"]),
        "bid_size": parse_long(rec["bid_size"]),
        "ask_pr": parse_price(rec["ask_pr"]),
        "ask_size": parse_long(rec["ask_size"]),
    }
    v["__type"] = rec["event_type"]
    return _project(lines, line, v, keep, None)


def json_records(line: Column) -> Column:
    """The line parsed as the first element of a JSON array that a marked object closes.

    The parser ignores text after a complete value.  Inside the array, text
    after the line's object is a syntax error or keeps the marked object from
    being the second element.  Pass the result to ``single_record``.
    """
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{_CLOSING}":""}}]')), T.ArrayType(_JSON_RECORD), _JSON_OPTIONS)


def single_record(line: Column, records: Column) -> Column:
    """The one JSON object of a line as a struct of texts; NULL unless it is exactly one object."""
    one_object = line.rlike(_ONE_OBJECT) & (F.size(records) == 2) & F.get(records, F.lit(1))[_CLOSING].isNotNull()
    return F.when(one_object, F.get(records, F.lit(0)))


def with_json_record(lines: DataFrame, line_col: str, keep: Sequence[str], out: str = "__rec") -> DataFrame:
    """``keep`` columns, the raw line as ``__raw`` and its parsed object as ``out``.

    The parse is its own projection, so each line is parsed once.  Prices are
    read a second way, because text columns take numbers through a double,
    which turns ``0.0005`` into ``5.0E-4``.
    """
    line = F.col(line_col)
    parsed = lines.select(
        *keep, line.alias("__raw"), json_records(line).alias("__arr"), F.try_parse_json(line).alias("__exact")
    )
    record = parsed.select(*keep, "__raw", "__exact", single_record(F.col("__raw"), F.col("__arr")).alias(out))
    exact = F.col(out)
    for key in _JSON_PRICES:
        value = F.try_variant_get("__exact", f"$.{key}", "string")
        exact = exact.withField(key, F.coalesce(value, F.col(out)[key]))
    return record.select(*keep, "__raw", exact.alias(out))


def _project(
    lines: DataFrame,
    line: Column,
    v: dict[str, Column],
    keep: Sequence[str],
    min_fields: dict[str, int] | None,
) -> DataFrame:
    # Each step is its own projection over materialised values, so every
    # strict parse runs once per line even though the class test and the
    # wide event row both read it.
    parsed = lines.select(*keep, line.alias("__line"), F.struct(*[c.alias(k) for k, c in v.items()]).alias("__v"))
    vals = {k: F.col("__v")[k] for k in v}
    if min_fields is None:
        enough = {"T": F.lit(True), "Q": F.lit(True)}
    else:
        enough = {t: vals["__n"] >= n for t, n in min_fields.items()}
    classified = parsed.select(*keep, "__line", "__v", _classify(vals["__type"], enough, vals).alias("__kind"))
    return classified.select(*keep, *_assemble(F.col("__kind"), vals, F.col("__line")))


def combine(*events: DataFrame) -> DataFrame:
    """Append event tables by column name, keeping duplicates (UNION ALL)."""
    out = events[0]
    for df in events[1:]:
        out = out.unionByName(df)
    return out


def good_records(events: DataFrame) -> DataFrame:
    """Trades and quotes only, bad rows set aside."""
    return events.where(F.col("partition").isin("T", "Q"))


__all__ = [
    "COMMON_EVENT_COLUMNS",
    "combine",
    "good_records",
    "parse_csv_lines",
    "parse_json_lines",
]
