"""Resolving resubmitted events to one version each.

Rows sharing the event key are versions of one event; ``arrival_tm`` orders
them.  The kept row is always one whole version (never a mix of columns from
different versions), chosen by arrival time and then by the greatest payload,
so the result ignores input order and is unchanged when run on its own
output.

All of these group by the event key, which is fine-grained (one event), so
the hash shuffle on it spreads evenly even when one symbol carries a large
share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.schemas import (
    CORRECTED_QUOTE_COLUMNS,
    CORRECTED_TRADE_COLUMNS,
    KEY,
    QUOTE_PAYLOAD,
    TRADE_PAYLOAD,
)

# Rows of a part where whole events are counted. A task's memory follows from it, whatever the size of the table.
PART_ROWS = 250_000

LATEST = "latest"
EARLIEST = "earliest"


def scan_class(events: DataFrame, cls: str) -> DataFrame:
    """Rows of one class (``'T'`` or ``'Q'``) with the columns a load needs.

    Trades keep the key, arrival time, trade and bid columns; quotes the key,
    arrival time, bid and ask columns.  The class filter and the column list
    reach the Parquet scan.
    """
    if cls == "T":
        cols = KEY + ["arrival_tm"] + TRADE_PAYLOAD + ["bid_pr", "bid_size"]
    elif cls == "Q":
        cols = KEY + ["arrival_tm"] + QUOTE_PAYLOAD
    else:
        raise ValueError(f"unknown event class {cls!r}")
    return events.where(F.col("partition") == cls).select(*cols)


def version_order(payload: Sequence[str], keep: str = LATEST) -> list[Column]:
    """Preference order of versions: arrival first, then the greatest payload.

    A missing arrival time never wins; among versions tied on arrival, the one
    with the greatest payload (compared column by column) is kept.
    """
    if keep == LATEST:
        arrival = F.col("arrival_tm").desc_nulls_last()
    elif keep == EARLIEST:
        arrival = F.col("arrival_tm").asc_nulls_last()
    else:
        raise ValueError(f"keep must be {LATEST!r} or {EARLIEST!r}, not {keep!r}")
    return [arrival] + [F.col(c).desc_nulls_last() for c in payload]


def resolve_versions(
    df: DataFrame,
    payload: Sequence[str],
    keys: Sequence[str] = KEY,
    keep: str = LATEST,
) -> DataFrame:
    """Keep one whole version per ``keys``.

    One hash shuffle on the key, a sort inside each partition and a filter;
    Spark also inserts a partial per-key limit before the shuffle, which drops
    superseded versions that meet in the same map task.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(payload, keep))
    return df.withColumn("__pick", F.row_number().over(w)).where(F.col("__pick") == 1).drop("__pick")


def in_day_order(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks by ranges of the event key, so that each task holds one day or a few.

    Versions of an event stay together.  Their resolution then needs no other
    shuffle, and its result can be filed by day as it is.
    """
    return rows.repartitionByRange(*KEY)


def trade_versions(events: DataFrame) -> DataFrame:
    """All versions of the trades in an event table."""
    return events.where(F.col("partition") == "T").select(*CORRECTED_TRADE_COLUMNS)


def quote_versions(events: DataFrame) -> DataFrame:
    """All versions of the quotes in an event table."""
    return events.where(F.col("partition") == "Q").select(*CORRECTED_QUOTE_COLUMNS)


def correct_trades(events: DataFrame, keep: str = LATEST) -> DataFrame:
    """One trade per event key, from the ``T`` class of an event table."""
    return resolve_versions(trade_versions(events), TRADE_PAYLOAD, keep=keep).select(*CORRECTED_TRADE_COLUMNS)


def correct_quotes(events: DataFrame, keep: str = LATEST) -> DataFrame:
    """One quote per event key, from the ``Q`` class of an event table."""
    return resolve_versions(quote_versions(events), QUOTE_PAYLOAD, keep=keep).select(*CORRECTED_QUOTE_COLUMNS)


def dealt_by_event(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with those of an event (``keys``) together, in parts of about ``PART_ROWS`` rows.

    The rows are counted first, so that a larger table gives more parts and
    not larger ones.
    """
    return rows.repartition(max(1, -(-rows.count() // PART_ROWS)), *keys)


def _payload_struct() -> Column:
    """The class's own payload as one comparable value (T: price and size)."""
    trade = F.struct(
        F.col("trade_pr").alias("p1"),
        F.col("trade_size").alias("s1"),
        F.lit(None).cast("decimal(18,4)").alias("p2"),
        F.lit(None).cast("bigint").alias("s2"),
    )
    quote = F.struct(
        F.col("bid_pr").alias("p1"),
        F.col("bid_size").alias("s1"),
        F.col("ask_pr").alias("p2"),
        F.col("ask_size").alias("s2"),
    )
    return F.when(F.col("rec_type") == "T", trade).otherwise(quote)


def collect_versions(trades: DataFrame) -> DataFrame:
    """Per trade event: how many distinct versions, and their distinct values.

    ``versions`` counts distinct ``(arrival_tm, trade_pr, trade_size)``;
    ``arrival_tms``, ``prices`` and ``sizes`` hold the distinct non-NULL
    values, sorted ascending.  Input rows are clustered once by the event key;
    both aggregation levels then run without another shuffle.
    """
    distinct_versions = (
        trades.select(*KEY, "arrival_tm", "trade_pr", "trade_size")
        .repartition(*KEY)
        .dropDuplicates(KEY + ["arrival_tm", "trade_pr", "trade_size"])
    )
    return distinct_versions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("arrival_tm")).alias("arrival_tms"),
        F.array_sort(F.collect_set("trade_pr")).alias("prices"),
        F.array_sort(F.collect_set("trade_size")).alias("sizes"),
    )


def version_conflicts(events: DataFrame) -> DataFrame:
    """Events whose latest arrival time carries two or more distinct payloads.

    Latest-arrival cannot decide these; the correction falls back to the
    greatest payload.  ``payloads`` counts the distinct payloads at that time.
    """
    rows = events.where(F.col("rec_type").isin("T", "Q")).select(
        "rec_type", *KEY, "arrival_tm", _payload_struct().alias("__payload")
    )
    keys = ["rec_type"] + KEY
    w = Window.partitionBy(*keys)
    at_latest = dealt_by_event(rows, keys).withColumn("__last", F.max("arrival_tm").over(w)).where(
        F.col("arrival_tm") == F.col("__last")
    )
    return (
        at_latest.groupBy(*keys, "arrival_tm")
        .agg(F.count_distinct("__payload").alias("payloads"))
        .where(F.col("payloads") >= 2)
        .select(*keys, "arrival_tm", "payloads")
    )


def correction_summary(events: DataFrame) -> DataFrame:
    """Per day, exchange and class: events, corrected events, rows, most versions.

    An event is a distinct ``(rec_type, KEY)``; it is corrected when it has two
    or more distinct arrival times.  Rows count repeats too.
    """
    keys = ["rec_type"] + KEY
    rows = events.where(F.col("rec_type").isin("T", "Q")).select(*keys, "arrival_tm")
    per_event = (
        dealt_by_event(rows, keys)
        .groupBy(*keys)
        .agg(
            F.count_distinct("arrival_tm").alias("__arrivals"),
            F.count(F.lit(1)).alias("__rows"),
        )
    )
    return per_event.groupBy("trade_dt", "exchange", "rec_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("__arrivals") >= 2, True)).alias("corrected"),
        F.sum("__rows").alias("rows"),
        F.max("__arrivals").cast("bigint").alias("max_versions"),
    )


def batch_trade_dates(events: DataFrame) -> DataFrame:
    """The trading days a load batch touches, with counts and arrival range."""
    return (
        events.where(F.col("rec_type").isin("T", "Q"))
        .groupBy("trade_dt")
        .agg(
            F.count(F.when(F.col("rec_type") == "T", True)).alias("trades"),
            F.count(F.when(F.col("rec_type") == "Q", True)).alias("quotes"),
            F.min("arrival_tm").alias("first_arrival"),
            F.max("arrival_tm").alias("last_arrival"),
        )
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per day and exchange: rows, rows arriving on a later day, most days late."""
    rows = events.where(F.col("rec_type").isin("T", "Q")).select(
        "trade_dt",
        "exchange",
        F.datediff(F.to_date("arrival_tm"), F.col("trade_dt")).alias("__days"),
    )
    return rows.groupBy("trade_dt", "exchange").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("__days") > 0, True)).alias("late"),
        F.coalesce(F.max(F.when(F.col("__days") > 0, F.col("__days"))), F.lit(0)).cast("int").alias("max_days_late"),
    )
