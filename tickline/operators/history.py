"""The correction history of trades and quotes.

An event's state at a moment is the version that arrived last by then.  The
history has one row for every arrival time of an event, so that versions
which arrive out of order can still be put between those already known.
``changed`` marks the rows whose values differ from the state before; they
alone are needed to read the events back as they stood at some moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.operators.ingest import good_records
from tickline.schemas import COMMON_EVENT, KEY, QUOTE_PAYLOAD, TRADE_PAYLOAD

EVENT = ["rec_type", *KEY]
VALUES = TRADE_PAYLOAD + QUOTE_PAYLOAD
HISTORY_COLUMNS = [*EVENT, "valid_from", "valid_to", *VALUES]
HISTORY = T.StructType(
    [COMMON_EVENT[c] for c in EVENT]
    + [T.StructField(c, T.TimestampNTZType()) for c in ("valid_from", "valid_to")]
    + [COMMON_EVENT[c] for c in VALUES]
    + [T.StructField("changed", T.BooleanType())]
)


def versions(events: DataFrame) -> DataFrame:
    """The trades and quotes of an event table, each with the values of its own class only, by ``valid_from``."""
    kind = F.col("partition")
    own = [F.when(kind == cls, F.col(c)).alias(c) for cls, cols in (("T", TRADE_PAYLOAD), ("Q", QUOTE_PAYLOAD)) for c in cols]
    return good_records(events).select(kind.alias("rec_type"), *KEY, F.col("arrival_tm").alias("valid_from"), *own)


def event_history(rows: DataFrame) -> DataFrame:
    """The history of ``rows``, which are ``versions`` or rows of an earlier history, or both.

    Of versions that arrived together the one with the greatest values holds.
    A missing arrival time counts as earlier than any other.  Rows are
    shuffled once, by event.
    """
    states = rows.repartition(*EVENT).groupBy(*EVENT, "valid_from").agg(F.max(F.struct(*VALUES)).alias("state"))
    event = Window.partitionBy(*EVENT)
    before = F.lag("state").over(event.orderBy(F.col("valid_from").asc_nulls_first()))
    marked = states.select("*", (~F.col("state").eqNullSafe(before)).alias("changed"))
    # Read from the latest state backwards, the next change is the last one seen.
    later = event.orderBy(F.col("valid_from").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    until = F.last(F.when(F.col("changed"), F.col("valid_from")), ignorenulls=True).over(later)
    return marked.select(*EVENT, "valid_from", until.alias("valid_to"), "state.*", "changed")


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The corrected trades and quotes as they stood at ``moment``, from what had arrived by then.

    ``history`` holds the rows of ``event_history`` that are changes.
    """
    at = F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*EVENT, *VALUES)
