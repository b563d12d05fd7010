"""Feed-quality reports over raw submission lines.

All of them parse or compare lines with native expressions and aggregate
with map-side partial results, so the shuffle carries one small row per
file, day or distinct line rather than the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.parsing import field, non_empty, parse_date, parse_long, parse_price, parse_time
from tickline.operators.ingest import JSON_KEYS, parse_csv_lines, parse_json_lines, with_json_record
from tickline.schemas import COMMON_EVENT_COLUMNS

FEEDS = ("csv", "json")


def parse_feed_lines(lines: DataFrame, keep: tuple[str, ...] = ("feed", "file_name", "line_no", "line")) -> DataFrame:
    """Parse stacked feed lines (with a ``feed`` column) by their own format.

    Each feed is parsed by its parser and the results are appended; ``keep``
    columns are carried in front of the 15 event columns.
    """
    csv = parse_csv_lines(lines.where(F.col("feed") == "csv"), keep=keep)
    js = parse_json_lines(lines.where(F.col("feed") == "json"), keep=keep)
    return csv.unionByName(js)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Every line that became a bad (``B``) row, with its source."""
    return parsed.where(F.col("partition") == "B").select("feed", "file_name", "line_no", "line")


def class_counts_per_file(parsed: DataFrame) -> DataFrame:
    """Lines, trades, quotes and bad lines per submitted file."""
    kind = F.col("partition")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == "T", True)).alias("trades"),
        F.count(F.when(kind == "Q", True)).alias("quotes"),
        F.count(F.when(kind == "B", True)).alias("bad"),
    )


def first_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """Lines 1 to ``n`` of every file (the filter reaches the Parquet scan)."""
    return lines.where(F.col("line_no") <= n)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-empty line texts occurring at least twice within a feed.

    Lines are counted by digest, with partial results per task.  The text of
    a repeated line is then fetched from one of the places where it stands.
    """
    filled = lines.where(F.length("line") > 0).withColumn("__digest", F.unhex(F.sha2("line", 256)))
    per_file = filled.groupBy("feed", "__digest", "file_name").agg(
        F.count(F.lit(1)).alias("__n"), F.min("line_no").alias("line_no")
    )
    repeated = (
        per_file.groupBy("feed", "__digest")
        .agg(
            F.sum("__n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min(F.struct("file_name", "line_no")).alias("at"),
        )
        .where(F.col("copies") >= 2)
    )
    a, b = filled.alias("a"), repeated.alias("b")
    same_place = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.at.{c}")) for c in ("file_name", "line_no")]
    found = a.join(b, [F.col("a.feed") == F.col("b.feed"), F.col("a.__digest") == F.col("b.__digest"), *same_place])
    # A table may hold the row of one place more than once.
    return found.select("a.feed", "line", F.col("copies").cast("bigint"), F.col("files").cast("bigint")).distinct()


def submission_day(file_name: Column) -> Column:
    """The ``yyyyMMdd`` folder after ``incoming/`` in a submitted file's path."""
    return F.regexp_extract(file_name, r"incoming/(\d{8})/", 1)


def bad_records_by_day(parsed: DataFrame) -> DataFrame:
    """Per feed and submission day: lines, bad lines, longest bad line (characters)."""
    bad = F.col("partition") == "B"
    return parsed.groupBy("feed", submission_day(F.col("file_name")).alias("file_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(bad, True)).alias("bad"),
        F.coalesce(F.max(F.when(bad, F.length("line"))), F.lit(0)).cast("int").alias("max_bad_len"),
    )


# How the values of a line are read, and their columns in the event table where these differ.
_PARSERS = {
    "trade_dt": parse_date, "file_tm": parse_time, "symbol": non_empty, "event_tm": parse_time, "event_seq_nb": parse_long,
    "exchange": non_empty, "price": parse_price, "size": parse_long, "bid_pr": parse_price, "bid_size": parse_long,
    "ask_pr": parse_price, "ask_size": parse_long,
}
_EVENT_COLUMNS = {"file_tm": "arrival_tm", "event_type": "rec_type", "price": "trade_pr", "size": "trade_size"}


def _faults(kind: Column, trade: dict[str, Column], quote: dict[str, Column]) -> Column:
    """The ``field`` and ``problem`` (NULL if there is none) of each value that a line of type ``kind`` needs, or of its type."""

    def fault(name: str, text: Column, valid: Column) -> Column:
        problem = F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "missing").when(~valid, "invalid")
        return F.struct(F.lit(_EVENT_COLUMNS.get(name, name)).alias("field"), problem.alias("problem"))

    def of_values(texts: dict[str, Column]) -> Column:
        return F.array(*[fault(name, text, _PARSERS[name](text).isNotNull()) for name, text in texts.items()])

    found = F.when(kind == "T", of_values(trade)).when(kind == "Q", of_values(quote))
    return F.coalesce(found, F.array(fault("event_type", kind, F.lit(False))))


def named_events(lines: DataFrame) -> DataFrame:
    """``lines`` with the ``trade_dt``, ``exchange`` and ``event_seq_nb`` that they name.

    All three are NULL unless each is there and valid, whatever else is wrong
    with the line.
    """
    keys = ("trade_dt", "exchange", "event_seq_nb")

    def named(texts: list[Column]) -> list[Column]:
        values = [_PARSERS[key](text) for key, text in zip(keys, texts)]
        known = values[0].isNotNull() & values[1].isNotNull() & values[2].isNotNull()
        return [F.when(known, value).alias(key) for key, value in zip(keys, values)]

    csv = lines.where(F.col("feed") == "csv").withColumn("__parts", F.split("line", ",", -1))
    js = with_json_record(lines.where(F.col("feed") == "json"), "line", lines.columns)
    return csv.select(*lines.columns, *named([field(F.col("__parts"), JSON_KEYS.index(key)) for key in keys])).unionByName(
        js.select(*lines.columns, *named([F.col("__rec")[key] for key in keys]))
    )


def line_faults(lines: DataFrame) -> DataFrame:
    """Every missing or invalid value of the lines that cannot become a trade or quote.

    One row per line (``feed``, ``file_name``, ``line_no``) and faulty value:
    ``field`` is its column in the event table and ``problem`` is ``missing``
    or ``invalid``.  A line without a known record type has that one fault,
    as its type decides what else it must hold.  A JSON line that is not one
    object is ``unparsable``.  Good lines have no row.
    """
    place = ("feed", "file_name", "line_no")
    csv = lines.where(F.col("feed") == "csv").select(*place, F.split("line", ",", -1).alias("parts"))
    by_position = [
        {key: field(F.col("parts"), i) for i, key in enumerate(keys) if key != "event_type"}
        for keys in (_CSV_TRADE_KEYS, _CSV_QUOTE_KEYS)
    ]
    csv_faults = csv.select(*place, _faults(field(F.col("parts"), 2), *by_position).alias("faults"))
    js = with_json_record(lines.where(F.col("feed") == "json"), "line", place)
    by_key = [{key: F.col("__rec")[key] for key in keys if key != "event_type"} for keys in (_CSV_TRADE_KEYS, _CSV_QUOTE_KEYS)]
    unparsable = F.array(F.struct(F.lit("").alias("field"), F.lit("unparsable").alias("problem")))
    faults = F.when(F.col("__rec").isNull(), unparsable).otherwise(_faults(F.col("__rec")["event_type"], *by_key))
    both = csv_faults.unionByName(js.select(*place, faults.alias("faults")))
    # An outer explosion, since Spark would test a plain one for rows before it parses, and so parse once for each value.
    return both.select(*place, F.inline_outer("faults")).where(F.col("problem").isNotNull())


# Positions of the JSON keys in a CSV line of each record type.
_CSV_TRADE_KEYS = JSON_KEYS[:7] + ["price", "size"]
_CSV_QUOTE_KEYS = JSON_KEYS[:7] + ["bid_pr", "bid_size", "ask_pr", "ask_size"]
_NUMBER_KEYS = ("event_seq_nb", "price", "size", "bid_pr", "bid_size", "ask_pr", "ask_size")
# Text that can stand in JSON as a number without changing its value or its decimals.
_JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d{1,4})?\z"


def _json_object(parts: Column, keys: list[str]) -> Column:
    """The fields of a CSV line as a JSON object: numbers as numbers, everything else as strings."""
    values = {k: field(parts, i) for i, k in enumerate(keys)}
    is_number = {k: values[k].rlike(_JSON_NUMBER) for k in keys if k in _NUMBER_KEYS}
    texts = F.to_json(
        F.struct(*[(F.when(~is_number[k], v) if k in is_number else v).alias(k) for k, v in values.items()])
    )
    inner = F.nullif(texts.substr(F.lit(2), F.length(texts) - 2), F.lit(""))
    numbers = [F.when(found, F.concat(F.lit(f'"{k}":'), values[k])) for k, found in is_number.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", inner, *numbers), F.lit("}"))


def csv_as_json(lines: DataFrame) -> DataFrame:
    """Render each CSV line as its JSON twin: the same values under the JSON keys.

    Numbers are rendered as JSON numbers, other values as JSON strings holding
    the CSV text; missing fields become missing keys.
    """
    parts = F.split(F.col("line"), ",", -1)
    is_trade = field(parts, 2) == "T"
    trade, quote = _json_object(parts, _CSV_TRADE_KEYS), _json_object(parts, _CSV_QUOTE_KEYS)
    twin = F.when(F.coalesce(is_trade, F.lit(False)), trade).otherwise(quote)
    return lines.select("file_name", "line_no", "line", twin.alias("twin"))


def json_as_csv(lines: DataFrame) -> DataFrame:
    """Render each JSON line as its CSV twin: the values joined by commas in CSV order.

    Lines that are not one JSON object have no twin and are left out.
    """
    parsed = with_json_record(lines, "line", ("file_name", "line_no"))
    rec = F.col("__rec")
    is_trade = rec["event_type"] == "T"
    trade = F.concat_ws(",", *[F.coalesce(rec[k], F.lit("")) for k in _CSV_TRADE_KEYS])
    quote = F.concat_ws(",", *[F.coalesce(rec[k], F.lit("")) for k in _CSV_QUOTE_KEYS])
    twin = F.when(rec.isNotNull(), F.when(F.coalesce(is_trade, F.lit(False)), trade).otherwise(quote))
    return parsed.select("file_name", "line_no", F.col("__raw").alias("line"), twin.alias("twin")).where(
        F.col("twin").isNotNull()
    )


def twin_parity(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Parse every line and its twin in the other format and compare the events.

    One row per source feed and class of the line's own parse: ``lines``,
    ``same`` (the twin parses to the identical event, ``errormsg`` aside) and
    ``different``.
    """
    compared = [c for c in COMMON_EVENT_COLUMNS if c != "errormsg"]

    def check(feed: str, twins: DataFrame, parse_own, parse_twin) -> DataFrame:
        own = parse_own(twins, keep=("file_name", "line_no", "twin"))
        own = own.select("file_name", "line_no", "twin", F.struct(*compared).alias("__own"))
        other = parse_twin(own, line_col="twin", keep=("file_name", "line_no", "__own"))
        same = F.col("__own").eqNullSafe(F.struct(*compared))
        return other.groupBy(F.lit(feed).alias("feed"), F.col("__own.rec_type").alias("rec_type")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(same, True)).alias("same"),
            F.count(F.when(~same, True)).alias("different"),
        )

    csv_side = check("csv", csv_as_json(csv_lines), parse_csv_lines, parse_json_lines)
    json_side = check("json", json_as_csv(json_lines), parse_json_lines, parse_csv_lines)
    return csv_side.unionByName(json_side)
