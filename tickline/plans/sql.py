"""Reference SQL (DuckDB dialect) for the queries that have an exact answer.

Each constant states what a query returns, written independently of the
Spark plan: sliding range frames instead of running-sum differences, an
inequality join ranked per quote instead of a forward fill, and so on.
Tests run them over the same tables registered as views and compare.
"""

from __future__ import annotations

# One version per trade and per quote event: latest arrival, then greatest payload.
CORRECTED_TRADES_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size
FROM event_landing
WHERE partition = 'T'
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
"""

CORRECTED_QUOTES_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
FROM event_landing
WHERE partition = 'Q'
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
           ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
"""

# First-submitted version instead of the latest.
EARLIEST_TRADES_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size
FROM event_landing
WHERE partition = 'T'
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm ASC NULLS LAST, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) = 1
"""

EARLIEST_QUOTES_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
FROM event_landing
WHERE partition = 'Q'
QUALIFY row_number() OVER (
  PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
  ORDER BY arrival_tm ASC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
           ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1
"""


def _frame(partition: str) -> str:
    return (
        f"(PARTITION BY {partition} ORDER BY event_tm "
        "RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW)"
    )


# Pooled 30-minute moving average per corrected trade (a sliding range frame).
MOVING_AVG_30M_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL})
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
FROM ct
WINDOW w AS {_frame("trade_dt, symbol")}
"""

MOVING_AVG_PER_EXCHANGE_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL})
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
FROM ct
WINDOW w AS {_frame("trade_dt, symbol, exchange")}
"""

# Close per day, symbol and exchange: the moving average at its last trade.
DAILY_CLOSE_SQL = f"""
WITH ma AS ({MOVING_AVG_30M_SQL})
SELECT trade_dt, symbol, exchange, CAST(mov_avg_pr AS DOUBLE) AS last_pr
FROM ma
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC NULLS LAST) = 1
"""

DAILY_CLOSE_LAST_TRADE_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL})
SELECT trade_dt, symbol, exchange, CAST(trade_pr AS DOUBLE) AS last_pr
FROM ct
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC NULLS LAST) = 1
"""

LAST_VALUE_FULL_FRAME_SQL = f"""
WITH ma AS ({MOVING_AVG_30M_SQL}), cl AS ({DAILY_CLOSE_SQL})
SELECT ma.trade_dt, ma.symbol, ma.exchange, ma.event_tm, ma.event_seq_nb, ma.mov_avg_pr,
       cl.last_pr AS day_last_mov_avg
FROM ma JOIN cl
  ON ma.trade_dt IS NOT DISTINCT FROM cl.trade_dt AND ma.symbol = cl.symbol AND ma.exchange = cl.exchange
"""

# Each corrected quote with the last trade at or before it (same day, symbol, exchange).
ASOF_QUOTE_TRADE_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), ma AS ({MOVING_AVG_30M_SQL})
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange,
       q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
       t.trade_pr AS last_trade_pr, t.mov_avg_pr AS last_mov_avg_pr
FROM cq q
LEFT JOIN ma t
  ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange
 AND t.event_tm <= q.event_tm
QUALIFY row_number() OVER (
  PARTITION BY q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb
  ORDER BY t.event_tm DESC NULLS LAST, t.event_seq_nb DESC NULLS LAST) = 1
"""

# Every corrected quote with the previous calendar day's close of its symbol and exchange.
JOIN_PRIOR_CLOSE_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), cl AS ({DAILY_CLOSE_SQL})
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       cl.last_pr AS close_pr,
       CAST(q.bid_pr AS DOUBLE) - cl.last_pr AS bid_pr_mv,
       CAST(q.ask_pr AS DOUBLE) - cl.last_pr AS ask_pr_mv
FROM cq q
LEFT JOIN cl ON cl.symbol = q.symbol AND cl.exchange = q.exchange
            AND cl.trade_dt = q.trade_dt - INTERVAL 1 DAY
"""

JOIN_PRIOR_CLOSE_BY_SYMBOL_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), cl AS ({DAILY_CLOSE_SQL})
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.ask_pr,
       cl.last_pr AS close_pr,
       CAST(q.bid_pr AS DOUBLE) - cl.last_pr AS bid_pr_mv,
       CAST(q.ask_pr AS DOUBLE) - cl.last_pr AS ask_pr_mv
FROM cq q
LEFT JOIN cl ON cl.symbol = q.symbol AND cl.trade_dt = q.trade_dt - INTERVAL 1 DAY
"""

# The enriched quote of every day against the previous calendar day's close.
QUOTE_ANALYTICS_ALL_DAYS_SQL = f"""
WITH a AS ({ASOF_QUOTE_TRADE_SQL}), cl AS ({DAILY_CLOSE_SQL})
SELECT a.trade_dt, a.symbol, a.event_tm, a.event_seq_nb, a.exchange,
       a.bid_pr, a.bid_size, a.ask_pr, a.ask_size, a.last_trade_pr, a.last_mov_avg_pr,
       CAST(a.bid_pr AS DOUBLE) - cl.last_pr AS bid_pr_mv,
       CAST(a.ask_pr AS DOUBLE) - cl.last_pr AS ask_pr_mv
FROM a
LEFT JOIN cl ON cl.symbol = a.symbol AND cl.exchange = a.exchange
            AND cl.trade_dt = a.trade_dt - INTERVAL 1 DAY
"""

QUOTE_ANALYTICS_SQL = f"""
SELECT * FROM ({QUOTE_ANALYTICS_ALL_DAYS_SQL}) WHERE trade_dt = DATE '2025-06-10'
"""

QUOTE_ANALYTICS_SYMBOL_JOIN_SQL = f"""
WITH a AS ({ASOF_QUOTE_TRADE_SQL}), cl AS ({DAILY_CLOSE_SQL})
SELECT a.trade_dt, a.symbol, a.event_tm, a.event_seq_nb, a.exchange,
       a.bid_pr, a.bid_size, a.ask_pr, a.ask_size, a.last_trade_pr, a.last_mov_avg_pr,
       CAST(a.bid_pr AS DOUBLE) - cl.last_pr AS bid_pr_mv,
       CAST(a.ask_pr AS DOUBLE) - cl.last_pr AS ask_pr_mv
FROM a
LEFT JOIN cl ON cl.symbol = a.symbol AND cl.trade_dt = a.trade_dt - INTERVAL 1 DAY
WHERE a.trade_dt = DATE '2025-06-10'
"""

# The latest earlier day with a close, per day, symbol and exchange with quotes.
PRIOR_TRADING_DAY_CLOSE_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), cl AS ({DAILY_CLOSE_SQL}),
qd AS (SELECT DISTINCT trade_dt, symbol, exchange FROM cq)
SELECT qd.trade_dt, qd.symbol, qd.exchange, cl.trade_dt AS prior_dt, cl.last_pr AS prior_close
FROM qd
LEFT JOIN cl ON cl.symbol = qd.symbol AND cl.exchange = qd.exchange AND cl.trade_dt < qd.trade_dt
QUALIFY row_number() OVER (PARTITION BY qd.trade_dt, qd.symbol, qd.exchange
                           ORDER BY cl.trade_dt DESC NULLS LAST) = 1
"""

QUOTE_ANALYTICS_PRIOR_TRADING_DAY_SQL = f"""
WITH a AS ({ASOF_QUOTE_TRADE_SQL}), p AS ({PRIOR_TRADING_DAY_CLOSE_SQL})
SELECT a.trade_dt, a.symbol, a.event_tm, a.event_seq_nb, a.exchange,
       a.bid_pr, a.bid_size, a.ask_pr, a.ask_size, a.last_trade_pr, a.last_mov_avg_pr,
       CAST(a.bid_pr AS DOUBLE) - p.prior_close AS bid_pr_mv,
       CAST(a.ask_pr AS DOUBLE) - p.prior_close AS ask_pr_mv
FROM a
LEFT JOIN p USING (trade_dt, symbol, exchange)
"""

# The padded timeline: quotes, and trades with their moving average.
UNION_TIMELINE_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), ma AS ({MOVING_AVG_30M_SQL})
SELECT trade_dt, 'Q' AS rec_type, symbol, event_tm, event_seq_nb, exchange,
       bid_pr, bid_size, ask_pr, ask_size,
       CAST(NULL AS DECIMAL(18,4)) AS trade_pr, CAST(NULL AS DOUBLE) AS mov_avg_pr
FROM cq
UNION ALL
SELECT trade_dt, 'T', symbol, event_tm, CAST(NULL AS BIGINT), exchange,
       CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS BIGINT),
       trade_pr, mov_avg_pr
FROM ma
"""

# Each timeline row with the last trade (itself for a trade) at or before it,
# in the order: time (unknown times first), trades before quotes, sequence.
FORWARD_FILL_TIMELINE_SQL = f"""
WITH cq AS ({CORRECTED_QUOTES_SQL}), ma AS ({MOVING_AVG_30M_SQL}),
rows AS (
  SELECT trade_dt, 'Q' AS rec_type, symbol, exchange, event_tm, event_seq_nb, 2 AS kind,
         CAST(NULL AS DECIMAL(18,4)) AS trade_pr, CAST(NULL AS DOUBLE) AS mov_avg_pr FROM cq
  UNION ALL
  SELECT trade_dt, 'T', symbol, exchange, event_tm, event_seq_nb, 1, trade_pr, mov_avg_pr FROM ma)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb,
       last_value(trade_pr IGNORE NULLS) OVER w AS last_trade_pr,
       last_value(mov_avg_pr IGNORE NULLS) OVER w AS last_mov_avg_pr
FROM rows
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange
             ORDER BY event_tm ASC NULLS FIRST, kind, event_seq_nb
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --- Feed parsing -------------------------------------------------------------
# Accepted value shapes, checked by DuckDB's own regular expressions and casts.
_DATE_RE = r"\d{4}-\d{2}-\d{2}"
_TIME_RE = r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_INT_RE = r"[+-]?\d+"
_PRICE_RE = r"[+-]?\d+(\.\d{1,4})?"


def _fields_sql(feed: str, keep: list[str], where: str) -> str:
    """Raw text of every field of every line, plus whether a trade or quote has enough fields."""
    cols = ", ".join(keep + ["line"])
    if feed == "csv":
        return f"""
  SELECT {cols}, f[3] AS s_type, f[1] AS s_trade_dt, f[2] AS s_file_tm, f[4] AS s_symbol,
         f[5] AS s_event_tm, f[6] AS s_seq, f[7] AS s_exchange,
         f[8] AS s_price, f[9] AS s_size, f[8] AS s_bid_pr, f[9] AS s_bid_size,
         f[10] AS s_ask_pr, f[11] AS s_ask_size,
         len(f) >= 9 AS enough_t, len(f) >= 11 AS enough_q
  FROM (SELECT *, string_split(line, ',') AS f FROM csv_feed_lines {where})"""
    keys = ["event_type", "trade_dt", "file_tm", "symbol", "event_tm", "event_seq_nb", "exchange",
            "price", "size", "bid_pr", "bid_size", "ask_pr", "ask_size"]
    names = ["s_type", "s_trade_dt", "s_file_tm", "s_symbol", "s_event_tm", "s_seq", "s_exchange",
             "s_price", "s_size", "s_bid_pr", "s_bid_size", "s_ask_pr", "s_ask_size"]
    picks = ",\n         ".join(f"CASE WHEN is_object THEN line->>'$.{k}' END AS {n}" for k, n in zip(keys, names))
    return f"""
  SELECT {cols}, {picks},
         TRUE AS enough_t, TRUE AS enough_q
  FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END AS is_object
        FROM json_feed_lines {where})"""


def feed_events_sql(feed: str, keep: list[str] | None = None, where: str = "") -> str:
    """The common event row of every line of one feed (``'csv'`` or ``'json'``)."""
    keep = keep or []
    front = "".join(f"{c}, " for c in keep)

    def strict(col: str, shape: str, typ: str) -> str:
        return f"CASE WHEN regexp_full_match({col}, '{shape}') THEN TRY_CAST({col} AS {typ}) END"

    return f"""
WITH fields AS ({_fields_sql(feed, keep, where)}),
typed AS (
  SELECT *,
    {strict("s_trade_dt", _DATE_RE, "DATE")} AS v_trade_dt,
    {strict("s_file_tm", _TIME_RE, "TIMESTAMP")} AS v_arrival_tm,
    CASE WHEN length(s_symbol) > 0 THEN s_symbol END AS v_symbol,
    {strict("s_event_tm", _TIME_RE, "TIMESTAMP")} AS v_event_tm,
    {strict("s_seq", _INT_RE, "BIGINT")} AS v_seq,
    CASE WHEN length(s_exchange) > 0 THEN s_exchange END AS v_exchange,
    {strict("s_price", _PRICE_RE, "DECIMAL(18,4)")} AS v_price,
    {strict("s_size", _INT_RE, "BIGINT")} AS v_size,
    {strict("s_bid_pr", _PRICE_RE, "DECIMAL(18,4)")} AS v_bid_pr,
    {strict("s_bid_size", _INT_RE, "BIGINT")} AS v_bid_size,
    {strict("s_ask_pr", _PRICE_RE, "DECIMAL(18,4)")} AS v_ask_pr,
    {strict("s_ask_size", _INT_RE, "BIGINT")} AS v_ask_size
  FROM fields),
cls AS (
  SELECT *,
    CASE WHEN coalesce(s_type = 'T' AND enough_t AND v_trade_dt IS NOT NULL AND v_arrival_tm IS NOT NULL
                       AND v_symbol IS NOT NULL AND v_event_tm IS NOT NULL AND v_seq IS NOT NULL
                       AND v_exchange IS NOT NULL AND v_price IS NOT NULL AND v_size IS NOT NULL, FALSE)
         THEN 'T'
         WHEN coalesce(s_type = 'Q' AND enough_q AND v_trade_dt IS NOT NULL AND v_arrival_tm IS NOT NULL
                       AND v_symbol IS NOT NULL AND v_event_tm IS NOT NULL AND v_seq IS NOT NULL
                       AND v_exchange IS NOT NULL AND v_bid_pr IS NOT NULL AND v_bid_size IS NOT NULL
                       AND v_ask_pr IS NOT NULL AND v_ask_size IS NOT NULL, FALSE)
         THEN 'Q' ELSE 'B' END AS k
  FROM typed)
SELECT {front}
  CASE WHEN k <> 'B' THEN v_trade_dt END AS trade_dt,
  k AS rec_type,
  CASE WHEN k <> 'B' THEN v_symbol ELSE '' END AS symbol,
  CASE WHEN k <> 'B' THEN v_exchange ELSE '' END AS exchange,
  CASE WHEN k <> 'B' THEN v_event_tm END AS event_tm,
  CASE WHEN k <> 'B' THEN v_seq ELSE 0 END AS event_seq_nb,
  CASE WHEN k <> 'B' THEN v_arrival_tm END AS arrival_tm,
  CAST(CASE WHEN k = 'T' THEN v_price ELSE 0 END AS DECIMAL(18,4)) AS trade_pr,
  CAST(CASE WHEN k = 'T' THEN v_size ELSE 0 END AS BIGINT) AS trade_size,
  CAST(CASE WHEN k = 'T' THEN v_price WHEN k = 'Q' THEN v_bid_pr ELSE 0 END AS DECIMAL(18,4)) AS bid_pr,
  CAST(CASE WHEN k = 'T' THEN v_size WHEN k = 'Q' THEN v_bid_size ELSE 0 END AS BIGINT) AS bid_size,
  CAST(CASE WHEN k = 'Q' THEN v_ask_pr ELSE 0 END AS DECIMAL(18,4)) AS ask_pr,
  CAST(CASE WHEN k = 'Q' THEN v_ask_size ELSE 0 END AS BIGINT) AS ask_size,
  k AS partition,
  CASE WHEN k <> 'B' THEN '' ELSE line END AS errormsg
FROM cls
"""


INGEST_CSV_FEED_SQL = feed_events_sql("csv")
INGEST_JSON_FEED_SQL = feed_events_sql("json")
INGESTION_JOB_SQL = f"SELECT * FROM ({INGEST_CSV_FEED_SQL})\nUNION ALL\nSELECT * FROM ({INGEST_JSON_FEED_SQL})"

# Both feeds parsed, with feed, file and line number.
PARSED_FEED_LINES_SQL = f"""
SELECT 'csv' AS feed, * FROM ({feed_events_sql("csv", ["file_name", "line_no", "line"])})
UNION ALL
SELECT 'json' AS feed, * FROM ({feed_events_sql("json", ["file_name", "line_no", "line"])})
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT feed, file_name, line_no, line FROM ({PARSED_FEED_LINES_SQL}) WHERE partition = 'B'
"""

FEED_CLASS_COUNTS_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes,
       count(*) FILTER (WHERE partition = 'B') AS bad
FROM ({PARSED_FEED_LINES_SQL})
GROUP BY file_name
"""

PREVIEW_EVENTS_SQL = f"""
SELECT * FROM ({feed_events_sql("csv", ["file_name", "line_no"], "WHERE line_no <= 5")})
UNION ALL
SELECT * FROM ({feed_events_sql("json", ["file_name", "line_no"], "WHERE line_no <= 5")})
"""

REPEATED_FEED_LINES_SQL = """
WITH lines AS (
  SELECT 'csv' AS feed, file_name, line FROM csv_feed_lines
  UNION ALL
  SELECT 'json', file_name, line FROM json_feed_lines)
SELECT feed, line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM lines
WHERE length(line) > 0
GROUP BY feed, line
HAVING count(*) >= 2
"""

SINK_EVENTS_BY_CLASS_SQL = f"""
SELECT partition, count(*) AS rows FROM ({INGESTION_JOB_SQL}) GROUP BY partition
"""

BAD_RECORD_SUMMARY_SQL = f"""
SELECT feed, regexp_extract(file_name, 'incoming/(\\d{{8}})/', 1) AS file_day,
       count(*) AS lines,
       count(*) FILTER (WHERE partition = 'B') AS bad,
       CAST(coalesce(max(length(line)) FILTER (WHERE partition = 'B'), 0) AS INTEGER) AS max_bad_len
FROM ({PARSED_FEED_LINES_SQL})
GROUP BY ALL
"""

# --- End-of-day load ----------------------------------------------------------------

SCAN_EVENT_CLASS_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size, bid_pr, bid_size
FROM event_landing WHERE partition = 'T'
"""

COLLECT_VERSIONS_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
       count(DISTINCT (arrival_tm, trade_pr, trade_size)) AS versions,
       list_sort(list_distinct(list(arrival_tm))) AS arrival_tms,
       list_sort(list_distinct(list(trade_pr))) AS prices,
       list_sort(list_distinct(list(trade_size))) AS sizes
FROM event_landing WHERE partition = 'T'
GROUP BY trade_dt, symbol, exchange, event_tm, event_seq_nb
"""

VERSION_CONFLICTS_SQL = """
WITH e AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
         CASE WHEN rec_type = 'T' THEN (trade_pr, trade_size, NULL, NULL)
              ELSE (bid_pr, bid_size, ask_pr, ask_size) END AS payload,
         max(arrival_tm) OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb) AS last_arrival
  FROM event_landing WHERE rec_type IN ('T', 'Q'))
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       count(DISTINCT payload) AS payloads
FROM e WHERE arrival_tm = last_arrival
GROUP BY ALL
HAVING count(DISTINCT payload) >= 2
"""

CORRECTION_SUMMARY_SQL = """
WITH ev AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb,
         count(DISTINCT arrival_tm) AS arrivals, count(*) AS n
  FROM event_landing WHERE rec_type IN ('T', 'Q')
  GROUP BY ALL)
SELECT trade_dt, exchange, rec_type, count(*) AS events,
       count(*) FILTER (WHERE arrivals >= 2) AS corrected,
       sum(n) AS rows, max(arrivals) AS max_versions
FROM ev GROUP BY trade_dt, exchange, rec_type
"""

BATCH_TRADE_DATES_SQL = """
SELECT trade_dt, count(*) FILTER (WHERE rec_type = 'T') AS trades,
       count(*) FILTER (WHERE rec_type = 'Q') AS quotes,
       min(arrival_tm) AS first_arrival, max(arrival_tm) AS last_arrival
FROM event_landing WHERE rec_type IN ('T', 'Q')
GROUP BY trade_dt
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT trade_dt, exchange, count(*) AS events,
       count(*) FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt) AS late,
       CAST(coalesce(max(date_diff('day', trade_dt, CAST(arrival_tm AS DATE)))
                     FILTER (WHERE CAST(arrival_tm AS DATE) > trade_dt), 0) AS INTEGER) AS max_days_late
FROM event_landing WHERE rec_type IN ('T', 'Q')
GROUP BY trade_dt, exchange
"""

TRADES_BY_ARRIVAL_RANK_SQL = """
SELECT row_number() OVER (ORDER BY arrival_tm NULLS LAST, trade_dt NULLS LAST, symbol NULLS LAST,
                                   exchange NULLS LAST, event_tm NULLS LAST, event_seq_nb NULLS LAST,
                                   trade_pr NULLS LAST, trade_size NULLS LAST) AS rank,
       trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size
FROM event_landing WHERE partition = 'T'
"""

# Both corrected tables stacked, as the end-of-day load reads them back.
EOD_LOAD_JOB_SQL = f"""
SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size,
       CAST(NULL AS DECIMAL(18,4)) AS bid_pr, CAST(NULL AS BIGINT) AS bid_size,
       CAST(NULL AS DECIMAL(18,4)) AS ask_pr, CAST(NULL AS BIGINT) AS ask_size
FROM ({CORRECTED_TRADES_SQL})
UNION ALL
SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       CAST(NULL AS DECIMAL(18,4)), CAST(NULL AS BIGINT), bid_pr, bid_size, ask_pr, ask_size
FROM ({CORRECTED_QUOTES_SQL})
"""

SINK_DAILY_TRADES_SQL = CORRECTED_TRADES_SQL

SINK_DAILY_QUOTES_SQL = f"""
SELECT *, trade_dt AS quote_dt FROM ({CORRECTED_QUOTES_SQL})
"""

SCAN_DAILY_PARTITION_SQL = f"""
SELECT * FROM ({CORRECTED_TRADES_SQL}) WHERE trade_dt = DATE '2025-06-10'
"""

# --- Reports ----------------------------------------------------------------------

DAILY_TRADE_BARS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm NULLS LAST, event_seq_nb) AS first_n,
            row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                               ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC) AS last_n
  FROM ({CORRECTED_TRADES_SQL}))
SELECT trade_dt, symbol, exchange, count(*) AS trades, CAST(sum(trade_size) AS BIGINT) AS volume,
       max(trade_pr) FILTER (WHERE first_n = 1) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       max(trade_pr) FILTER (WHERE last_n = 1) AS close_pr
FROM r GROUP BY trade_dt, symbol, exchange
"""

TRADE_BARS_30M_SQL = f"""
WITH b AS (SELECT *, time_bucket(INTERVAL 30 MINUTES, event_tm) AS bar_start FROM ({CORRECTED_TRADES_SQL})),
r AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, bar_start
                               ORDER BY event_tm, event_seq_nb) AS first_n,
            row_number() OVER (PARTITION BY trade_dt, symbol, exchange, bar_start
                               ORDER BY event_tm DESC NULLS LAST, event_seq_nb DESC) AS last_n
  FROM b)
SELECT trade_dt, symbol, exchange, bar_start, count(*) AS trades, CAST(sum(trade_size) AS BIGINT) AS volume,
       max(trade_pr) FILTER (WHERE first_n = 1) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       max(trade_pr) FILTER (WHERE last_n = 1) AS close_pr
FROM r GROUP BY trade_dt, symbol, exchange, bar_start
"""

QUOTE_SPREAD_STATS_SQL = f"""
SELECT trade_dt, symbol, exchange, count(*) AS quotes,
       avg(CAST(ask_pr - bid_pr AS DOUBLE)) AS avg_spread,
       CAST(min(ask_pr - bid_pr) AS DECIMAL(18,4)) AS min_spread,
       CAST(max(ask_pr - bid_pr) AS DECIMAL(18,4)) AS max_spread,
       count(*) FILTER (WHERE bid_pr > ask_pr) AS crossed
FROM ({CORRECTED_QUOTES_SQL})
GROUP BY trade_dt, symbol, exchange
"""

SYMBOL_ACTIVITY_TOP10_SQL = f"""
WITH c AS (
  SELECT trade_dt, symbol, count(*) AS trades, CAST(sum(trade_size) AS BIGINT) AS volume
  FROM ({CORRECTED_TRADES_SQL}) GROUP BY trade_dt, symbol),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trade_dt ORDER BY trades DESC, symbol ASC) AS INTEGER) AS rank FROM c)
SELECT trade_dt, rank, symbol, trades, volume FROM r WHERE rank <= 10
"""


# --- Whole flows ---------------------------------------------------------------------


def over_events(query: str, events_sql: str) -> str:
    """``query`` evaluated over ``events_sql`` in place of the landed event table."""
    return query.replace("FROM event_landing", f"FROM ({events_sql}) AS landed")


# Landed events plus the events parsed from both feeds, as one event table.
LANDED_AND_FEED_EVENTS_SQL = f"""
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size,
       bid_pr, bid_size, ask_pr, ask_size, partition, errormsg
FROM event_landing
UNION ALL
SELECT * FROM ({INGESTION_JOB_SQL})
"""

UPSERT_LATE_CORRECTIONS_SQL = over_events(EOD_LOAD_JOB_SQL, LANDED_AND_FEED_EVENTS_SQL)

DAILY_FULL_RUN_SQL = over_events(QUOTE_ANALYTICS_ALL_DAYS_SQL, LANDED_AND_FEED_EVENTS_SQL)

# The report day reloaded from its arrivals before 18:00; other days as first loaded.
RELOAD_DAY_REPLACE_SQL = f"""
SELECT * FROM ({EOD_LOAD_JOB_SQL}) WHERE trade_dt IS DISTINCT FROM DATE '2025-06-10'
UNION ALL
SELECT * FROM ({over_events(EOD_LOAD_JOB_SQL, "SELECT * FROM event_landing WHERE trade_dt = DATE '2025-06-10' AND arrival_tm < TIMESTAMP '2025-06-10 18:00:00'")})
"""

SINK_QUOTE_ANALYTICS_SQL = f"""
SELECT *, trade_dt AS date FROM ({QUOTE_ANALYTICS_ALL_DAYS_SQL})
"""

STAGE_CLOSE_TABLE_SQL = DAILY_CLOSE_SQL

# --- Added analyses ---------------------------------------------------------------------

# Each corrected trade with the last quote at or before it and the trade's side of the midpoint.
SPREAD_AT_TRADE_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL}), cq AS ({CORRECTED_QUOTES_SQL}),
m AS (
  SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, t.trade_size,
         q.bid_pr, q.ask_pr
  FROM ct t
  LEFT JOIN cq q
    ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm <= t.event_tm
  QUALIFY row_number() OVER (
    PARTITION BY t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb
    ORDER BY q.event_tm DESC NULLS LAST, q.event_seq_nb DESC NULLS LAST) = 1)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, trade_size, bid_pr, ask_pr,
       CAST(ask_pr - bid_pr AS DECIMAL(18,4)) AS spread,
       CASE WHEN 2 * trade_pr > bid_pr + ask_pr THEN 'B'
            WHEN 2 * trade_pr < bid_pr + ask_pr THEN 'S'
            WHEN 2 * trade_pr = bid_pr + ask_pr THEN 'M' END AS side
FROM m
"""

INTRADAY_VWAP_30M_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL})
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, trade_size,
       CAST(sum(trade_pr * trade_size) OVER w AS DOUBLE) / sum(trade_size) OVER w AS vwap_30m
FROM ct
WINDOW w AS {_frame("trade_dt, symbol")}
"""

QUOTE_ANALYTICS_RANGE_SQL = f"""
SELECT * FROM ({QUOTE_ANALYTICS_ALL_DAYS_SQL}) WHERE trade_dt BETWEEN DATE '2025-06-09' AND DATE '2025-06-11'
"""

# Every exchange's last quote at or before each moment of a symbol's day, and the best of them.
CONSOLIDATED_BEST_QUOTE_SQL = f"""
WITH q AS (SELECT * FROM ({CORRECTED_QUOTES_SQL}) WHERE trade_dt IS NOT NULL AND event_tm IS NOT NULL),
m AS (SELECT DISTINCT trade_dt, symbol, event_tm FROM q),
standing AS (
  SELECT m.trade_dt, m.symbol, m.event_tm, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size
  FROM m JOIN q ON q.trade_dt = m.trade_dt AND q.symbol = m.symbol AND q.event_tm <= m.event_tm
  QUALIFY row_number() OVER (PARTITION BY m.trade_dt, m.symbol, m.event_tm, q.exchange
                             ORDER BY q.event_tm DESC, q.event_seq_nb DESC) = 1),
b AS (
  SELECT *, max(bid_pr) OVER w AS best_bid_pr, min(ask_pr) OVER w AS best_ask_pr
  FROM standing WINDOW w AS (PARTITION BY trade_dt, symbol, event_tm))
SELECT trade_dt, symbol, event_tm, count(*) AS exchanges,
       best_bid_pr, CAST(sum(bid_size) FILTER (WHERE bid_pr = best_bid_pr) AS BIGINT) AS best_bid_size,
       best_ask_pr, CAST(sum(ask_size) FILTER (WHERE ask_pr = best_ask_pr) AS BIGINT) AS best_ask_size
FROM b GROUP BY ALL
"""

TRADING_COST_REPORT_SQL = f"""
WITH market AS (SELECT trade_dt, symbol, event_tm, best_bid_pr + best_ask_pr AS twice FROM ({CONSOLIDATED_BEST_QUOTE_SQL})),
ct AS ({CORRECTED_TRADES_SQL}),
now AS (
  SELECT ct.*, m.twice FROM ct ASOF LEFT JOIN market m
    ON ct.trade_dt = m.trade_dt AND ct.symbol = m.symbol AND ct.event_tm >= m.event_tm),
later AS (
  SELECT n.*, m.twice AS later FROM (SELECT *, event_tm + INTERVAL 5 MINUTES AS later_tm FROM now) n ASOF LEFT JOIN market m
    ON n.trade_dt = m.trade_dt AND n.symbol = m.symbol AND n.later_tm >= m.event_tm)
SELECT trade_dt, symbol, exchange, count(*) AS trades, count(twice) AS quoted_trades,
       CAST(coalesce(sum(trade_size) FILTER (WHERE twice IS NOT NULL), 0) AS BIGINT) AS volume,
       CAST(coalesce(sum(trade_size * abs(2 * trade_pr - twice)), 0) AS DECIMAL(38,4)) AS effective_cost,
       CAST(coalesce(sum(trade_size * sign(2 * trade_pr - twice) * (2 * trade_pr - later)), 0) AS DECIMAL(38,4)) AS realized_cost
FROM later GROUP BY trade_dt, symbol, exchange
"""

TIME_WEIGHTED_SPREAD_SQL = f"""
WITH q AS (
  SELECT trade_dt, symbol, exchange, event_tm, ask_pr - bid_pr AS spread
  FROM ({CORRECTED_QUOTES_SQL}) WHERE trade_dt IS NOT NULL AND event_tm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1),
stood AS (
  SELECT *, least(coalesce(lead(event_tm) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm), midnight), midnight) AS until
  FROM (SELECT *, date_trunc('day', event_tm) + INTERVAL 1 DAY AS midnight FROM q)),
parts AS (
  SELECT trade_dt, symbol, exchange, spread, bar_start,
         date_diff('microsecond', greatest(event_tm, bar_start), least(until, bar_start + INTERVAL 30 MINUTES)) AS us
  FROM (SELECT *, unnest(generate_series(time_bucket(INTERVAL 30 MINUTES, event_tm), until, INTERVAL 30 MINUTES)) AS bar_start FROM stood))
SELECT trade_dt, symbol, exchange, bar_start, CAST(sum(us) AS BIGINT) AS quoted_us,
       CAST(sum(spread * us) AS DOUBLE) / sum(us) AS avg_spread
FROM parts WHERE us > 0 GROUP BY trade_dt, symbol, exchange, bar_start
"""

HIGH_LOW_30M_SQL = f"""
WITH ct AS ({CORRECTED_TRADES_SQL})
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       max(trade_pr) OVER w AS high_pr, min(trade_pr) OVER w AS low_pr
FROM ct WINDOW w AS {_frame("trade_dt, symbol")}
"""

# The trades that a day's movements are measured from, filed under that day.
_BEFORE_SQL = """
SELECT e.* REPLACE (p.day AS trade_dt) FROM event_landing e JOIN (
  SELECT d.trade_dt AS day, max(t.trade_dt) AS prior
  FROM (SELECT DISTINCT trade_dt FROM event_landing) d
  JOIN (SELECT trade_dt, min(CAST(arrival_tm AS DATE)) AS first FROM event_landing WHERE partition = 'T' GROUP BY ALL) t
    ON t.trade_dt < d.trade_dt AND t.first <= d.trade_dt
  GROUP BY d.trade_dt) p ON e.trade_dt = p.prior
WHERE e.partition = 'T'
"""
_ARRIVED = "CAST(arrival_tm AS DATE) <= trade_dt"

RESTATEMENT_AUDIT_SQL = f"""
WITH fin AS ({ASOF_QUOTE_TRADE_SQL}), fin_close AS ({over_events(DAILY_CLOSE_SQL, _BEFORE_SQL)}),
pub AS ({over_events(ASOF_QUOTE_TRADE_SQL, f"SELECT * FROM event_landing WHERE {_ARRIVED}")}),
pub_close AS ({over_events(DAILY_CLOSE_SQL, f"SELECT * FROM ({_BEFORE_SQL}) WHERE {_ARRIVED}")})
SELECT f.trade_dt, f.symbol, f.exchange, f.event_tm, f.event_seq_nb, p.trade_dt IS NOT NULL AS published,
       p.bid_pr AS pub_bid_pr, p.ask_pr AS pub_ask_pr, p.last_trade_pr AS pub_last_trade_pr,
       p.last_mov_avg_pr AS pub_last_mov_avg_pr,
       CAST(p.bid_pr AS DOUBLE) - pc.last_pr AS pub_bid_pr_mv, CAST(p.ask_pr AS DOUBLE) - pc.last_pr AS pub_ask_pr_mv,
       f.bid_pr AS fin_bid_pr, f.ask_pr AS fin_ask_pr, f.last_trade_pr AS fin_last_trade_pr,
       f.last_mov_avg_pr AS fin_last_mov_avg_pr,
       CAST(f.bid_pr AS DOUBLE) - fc.last_pr AS fin_bid_pr_mv, CAST(f.ask_pr AS DOUBLE) - fc.last_pr AS fin_ask_pr_mv
FROM fin f
LEFT JOIN pub p ON p.trade_dt = f.trade_dt AND p.symbol = f.symbol AND p.exchange = f.exchange
               AND p.event_tm IS NOT DISTINCT FROM f.event_tm AND p.event_seq_nb IS NOT DISTINCT FROM f.event_seq_nb
LEFT JOIN fin_close fc ON fc.trade_dt = f.trade_dt AND fc.symbol = f.symbol AND fc.exchange = f.exchange
LEFT JOIN pub_close pc ON pc.trade_dt = f.trade_dt AND pc.symbol = f.symbol AND pc.exchange = f.exchange
WHERE f.trade_dt IS NOT NULL
"""

# Every run sees the landed events and the files of all runs up to its own.  The run is put in front of the
# symbol, so that one pass enriches each run's events apart from the others'.
_RUN_EVENTS_SQL = f"""
WITH parsed AS (SELECT regexp_extract(file_name, 'incoming/(\\d{{8}})/', 1) AS run, * FROM ({PARSED_FEED_LINES_SQL}) WHERE partition <> 'B'),
runs AS (
  SELECT DISTINCT regexp_extract(file_name, 'incoming/(\\d{{8}})/', 1) AS run_day
  FROM (SELECT file_name FROM csv_feed_lines UNION ALL SELECT file_name FROM json_feed_lines))
SELECT run_day, event_landing.* REPLACE (run_day || '|' || symbol AS symbol) FROM runs, event_landing
UNION ALL
SELECT run_day, parsed.* EXCLUDE (run, feed, file_name, line_no, line) REPLACE (run_day || '|' || symbol AS symbol)
FROM runs JOIN parsed ON run <= run_day
"""

DAILY_RUNS_FROM_FILES_SQL = f"""
WITH renewed AS (
  SELECT DISTINCT regexp_extract(file_name, 'incoming/(\\d{{8}})/', 1) AS run_day, unnest([trade_dt, trade_dt + 1]) AS trade_dt
  FROM ({PARSED_FEED_LINES_SQL}) WHERE partition <> 'B')
SELECT run_day, a.* REPLACE (substr(symbol, strpos(symbol, '|') + 1) AS symbol)
FROM ({over_events(QUOTE_ANALYTICS_ALL_DAYS_SQL, _RUN_EVENTS_SQL)}) a
JOIN renewed r ON r.trade_dt = a.trade_dt AND r.run_day = split_part(symbol, '|', 1)
"""


def _faults_sql(feed: str) -> str:
    values = {
        "trade_dt": ("s_trade_dt", _DATE_RE, "DATE"), "arrival_tm": ("s_file_tm", _TIME_RE, "TIMESTAMP"),
        "symbol": ("s_symbol", "(?s).+", "VARCHAR"), "event_tm": ("s_event_tm", _TIME_RE, "TIMESTAMP"),
        "event_seq_nb": ("s_seq", _INT_RE, "BIGINT"), "exchange": ("s_exchange", "(?s).+", "VARCHAR"),
    }
    prices, sizes = (_PRICE_RE, "DECIMAL(18,4)"), (_INT_RE, "BIGINT")
    own = {
        "T": {"trade_pr": ("s_price", *prices), "trade_size": ("s_size", *sizes)},
        "Q": {"bid_pr": ("s_bid_pr", *prices), "bid_size": ("s_bid_size", *sizes),
              "ask_pr": ("s_ask_pr", *prices), "ask_size": ("s_ask_size", *sizes)},
    }
    cases = [
        f"""SELECT feed, file_name, line_no, '{name}' AS field,
  CASE WHEN coalesce({col}, '') = '' THEN 'missing'
       WHEN NOT regexp_full_match({col}, '{shape}') OR TRY_CAST({col} AS {typ}) IS NULL THEN 'invalid' END AS problem
FROM fields WHERE s_type = '{kind}'"""
        for kind in own
        for name, (col, shape, typ) in (values | own[kind]).items()
    ]
    readable = "TRUE" if feed == "csv" else "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END"
    return f"""
WITH fields AS (SELECT '{feed}' AS feed, {readable} AS readable, * FROM ({_fields_sql(feed, ["file_name", "line_no"], "")}))
SELECT feed, file_name, line_no, '' AS field, 'unparsable' AS problem FROM fields WHERE NOT readable
UNION ALL
SELECT feed, file_name, line_no, 'rec_type', CASE WHEN coalesce(s_type, '') = '' THEN 'missing' ELSE 'invalid' END
FROM fields WHERE readable AND (s_type IS NULL OR s_type NOT IN ('T', 'Q'))
UNION ALL
SELECT * FROM ({" UNION ALL ".join(cases)}) WHERE problem IS NOT NULL
"""


REJECTED_LINE_FAULTS_SQL = f"SELECT * FROM ({_faults_sql('csv')}) UNION ALL SELECT * FROM ({_faults_sql('json')})"


_GOOD_EVENTS_SQL = f"""
SELECT partition, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM event_landing WHERE partition IN ('T', 'Q')
UNION ALL
SELECT partition, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM ({PARSED_FEED_LINES_SQL}) WHERE partition <> 'B'
"""

EVENT_VERSION_HISTORY_SQL = f"""
WITH own AS (
  SELECT partition AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm AS valid_from,
         CASE WHEN partition = 'T' THEN trade_pr END AS trade_pr, CASE WHEN partition = 'T' THEN trade_size END AS trade_size,
         CASE WHEN partition = 'Q' THEN bid_pr END AS bid_pr, CASE WHEN partition = 'Q' THEN bid_size END AS bid_size,
         CASE WHEN partition = 'Q' THEN ask_pr END AS ask_pr, CASE WHEN partition = 'Q' THEN ask_size END AS ask_size
  FROM ({_GOOD_EVENTS_SQL})),
states AS (
  SELECT * FROM own QUALIFY row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, valid_from
    ORDER BY trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST,
             ask_pr DESC NULLS LAST, ask_size DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1
    OR row(trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size)
       IS DISTINCT FROM lag(row(trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size)) OVER w)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, valid_from,
       lead(valid_from) OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
                              ORDER BY valid_from NULLS FIRST) AS valid_to,
       trade_pr, trade_size, bid_pr, bid_size, ask_pr, ask_size
FROM changes
"""


def _named_sql(feed: str) -> str:
    """The event that every line of a feed names; its three values are there together or not at all."""
    return f"""
SELECT '{feed}' AS feed, file_name, line_no, TRY_CAST(s_trade_dt AS DATE) AS trade_dt, s_exchange AS exchange,
       TRY_CAST(s_seq AS BIGINT) AS event_seq_nb
FROM ({_fields_sql(feed, ["file_name", "line_no"], "")})
WHERE regexp_full_match(s_trade_dt, '{_DATE_RE}') AND TRY_CAST(s_trade_dt AS DATE) IS NOT NULL AND length(s_exchange) > 0
  AND regexp_full_match(s_seq, '{_INT_RE}') AND TRY_CAST(s_seq AS BIGINT) IS NOT NULL"""


# A line is settled in its own run, or in the first later one that brings its event.
REJECTED_LINE_FOLLOWUP_SQL = f"""
WITH parsed AS (SELECT DISTINCT regexp_extract(file_name, 'incoming/(\\d{{8}})/', 1) AS run_day, * FROM ({PARSED_FEED_LINES_SQL})),
held AS (
  SELECT trade_dt, exchange, event_seq_nb, min(run_day) AS first_run FROM (
    SELECT '' AS run_day, trade_dt, exchange, event_seq_nb FROM event_landing WHERE partition IN ('T', 'Q')
    UNION ALL SELECT run_day, trade_dt, exchange, event_seq_nb FROM parsed WHERE partition <> 'B') GROUP BY ALL),
named AS (SELECT DISTINCT * FROM ({_named_sql("csv")} UNION ALL {_named_sql("json")}))
SELECT p.feed, p.file_name, p.line_no, p.run_day, p.line, n.trade_dt, n.exchange, n.event_seq_nb,
       CASE WHEN h.first_run IS NOT NULL THEN greatest(p.run_day, h.first_run) END AS settled_run
FROM parsed p
LEFT JOIN named n ON n.feed = p.feed AND n.file_name = p.file_name AND n.line_no = p.line_no
LEFT JOIN held h ON h.trade_dt = n.trade_dt AND h.exchange = n.exchange AND h.event_seq_nb = n.event_seq_nb
WHERE p.partition = 'B'
"""

# Equal lines of two files, joined into stretches by their offset.
RESENT_CHUNKS_SQL = """
WITH lines AS (
  SELECT DISTINCT 'csv' AS feed, file_name, line_no, line FROM csv_feed_lines
  UNION ALL SELECT DISTINCT 'json', file_name, line_no, line FROM json_feed_lines),
met AS (
  SELECT a.feed, a.file_name AS file_a, a.line_no AS at_a, b.file_name AS file_b, b.line_no AS at_b, a.line,
         a.line_no - row_number() OVER (PARTITION BY a.feed, a.file_name, b.file_name, b.line_no - a.line_no ORDER BY a.line_no) AS stretch
  FROM lines a JOIN lines b ON a.feed = b.feed AND a.line = b.line AND a.file_name < b.file_name)
SELECT feed, file_a, min(at_a) AS start_a, file_b, min(at_b) AS start_b, count(*) AS lines
FROM met GROUP BY feed, file_a, file_b, at_b - at_a, stretch HAVING count(DISTINCT line) > 1
"""

# Every pair of changes whose intervals overlap.
EXCHANGE_LEAD_LAG_SQL = f"""
WITH p AS (
  SELECT trade_dt, symbol, exchange, event_tm, bid_pr + ask_pr AS price
  FROM ({CORRECTED_QUOTES_SQL}) WHERE trade_dt IS NOT NULL AND event_tm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm ORDER BY event_seq_nb DESC) = 1),
c AS (
  SELECT trade_dt, symbol, exchange, lag(event_tm) OVER w AS since, event_tm AS until,
         CAST((price - lag(price) OVER w) * 10000 AS HUGEINT) AS change
  FROM p WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm)),
own AS (SELECT symbol, exchange, sum(change * change) AS own FROM c GROUP BY ALL HAVING sum(change * change) > 0),
shifts AS (SELECT unnest([-300, -60, -10, -1, 0, 1, 10, 60, 300]) AS lag_s),
together AS (
  SELECT a.symbol, a.exchange AS exchange_a, b.exchange AS exchange_b, lag_s, sum(a.change * b.change) AS together
  FROM shifts, c a JOIN c b ON a.trade_dt = b.trade_dt AND a.symbol = b.symbol AND a.exchange < b.exchange
  WHERE a.change <> 0 AND b.change <> 0
    AND a.since + to_seconds(lag_s) < b.until AND b.since < a.until + to_seconds(lag_s)
  GROUP BY ALL)
SELECT a.symbol, a.exchange AS exchange_a, b.exchange AS exchange_b, CAST(s.lag_s AS INTEGER) AS lag_s,
       coalesce(CAST(t.together AS DOUBLE), 0) / sqrt(CAST(a.own AS DOUBLE) * CAST(b.own AS DOUBLE)) AS correlation
FROM own a JOIN own b ON a.symbol = b.symbol AND a.exchange < b.exchange CROSS JOIN shifts s
LEFT JOIN together t ON t.symbol = a.symbol AND t.exchange_a = a.exchange AND t.exchange_b = b.exchange AND t.lag_s = s.lag_s
"""
