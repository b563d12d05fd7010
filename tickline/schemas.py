"""Column names and stage schemas shared by every job.

Trades and quotes are irregular time series with two clocks: ``event_tm``
(when the event happened) and ``arrival_tm`` (when the file carrying it was
submitted).  Rows sharing ``KEY`` are versions of one event; the key applies
to trades and quotes separately.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The event key: rows sharing it are versions of the same trade or quote.
KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]

# The partition of one instrument on one venue on one day.
GROUP = ["trade_dt", "symbol", "exchange"]

PRICE = T.DecimalType(18, 4)

TRADE_PAYLOAD = ["trade_pr", "trade_size"]
QUOTE_PAYLOAD = ["bid_pr", "bid_size", "ask_pr", "ask_size"]

# The 15-column common event table written by ingestion.
COMMON_EVENT = T.StructType(
    [
        T.StructField("trade_dt", T.DateType()),
        T.StructField("rec_type", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("event_tm", T.TimestampNTZType()),
        T.StructField("event_seq_nb", T.LongType()),
        T.StructField("arrival_tm", T.TimestampNTZType()),
        T.StructField("trade_pr", PRICE),
        T.StructField("trade_size", T.LongType()),
        T.StructField("bid_pr", PRICE),
        T.StructField("bid_size", T.LongType()),
        T.StructField("ask_pr", PRICE),
        T.StructField("ask_size", T.LongType()),
        T.StructField("partition", T.StringType()),
        T.StructField("errormsg", T.StringType()),
    ]
)
COMMON_EVENT_COLUMNS = [f.name for f in COMMON_EVENT.fields]

# Raw feed lines: one row per text line of a submitted file.
FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CORRECTED_TRADE_COLUMNS = KEY + ["arrival_tm"] + TRADE_PAYLOAD
CORRECTED_QUOTE_COLUMNS = KEY + ["arrival_tm"] + QUOTE_PAYLOAD


def _fields(names: list[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in COMMON_EVENT.fields}
    return [by_name[n] for n in names]


CORRECTED_TRADE = T.StructType(_fields(CORRECTED_TRADE_COLUMNS))
CORRECTED_QUOTE = T.StructType(_fields(CORRECTED_QUOTE_COLUMNS))

# Both corrected tables stacked, as the end-of-day load reports them.
CORRECTED_EVENT_COLUMNS = ["rec_type"] + KEY + ["arrival_tm"] + TRADE_PAYLOAD + QUOTE_PAYLOAD

# The enriched quote: the quote's key, bid and ask, plus four derived values.
QUOTE_ANALYTICS_COLUMNS = [
    "trade_dt",
    "symbol",
    "event_tm",
    "event_seq_nb",
    "exchange",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
    "last_trade_pr",
    "last_mov_avg_pr",
    "bid_pr_mv",
    "ask_pr_mv",
]

QUOTE_ANALYTICS = T.StructType(
    _fields(QUOTE_ANALYTICS_COLUMNS[:9])
    + [T.StructField("last_trade_pr", PRICE)]
    + [T.StructField(name, T.DoubleType()) for name in QUOTE_ANALYTICS_COLUMNS[10:]]
)
