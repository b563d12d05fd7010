"""Time arithmetic on TIMESTAMP_NTZ columns.

Frames and buckets are expressed in microseconds since the epoch, so range
frames include every row tied at a boundary and whole-second rounding never
moves a row across a frame edge.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def minutes(n: int | float) -> int:
    """A duration of ``n`` minutes in microseconds."""
    return int(n * MICROS_PER_MINUTE)


def time_bucket(micros: Column, width_micros: int) -> Column:
    """Index of the fixed-width bucket holding ``micros`` (floor division)."""
    return F.floor(micros / F.lit(width_micros)).cast("bigint")


def bar_start(ts: Column | str, width_minutes: int) -> Column:
    """Start of the clock-aligned bar of ``width_minutes`` holding ``ts``.

    Bars are aligned to the hour (``[09:30, 10:00)`` for 30 minutes).
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = minutes(width_minutes)
    start = F.floor(epoch_micros(ts) / F.lit(width)) * F.lit(width)
    return F.timestamp_add(
        "MICROSECOND", start.cast("bigint"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


# Packing of (time, kind, sequence) into one DECIMAL(38,0) (see event_position).
_SEQ_SHIFT = Decimal(2**63 + 1)  # makes any BIGINT sequence number positive
_SEQ_SPAN = Decimal(2**64 + 1)  # so shifted sequence numbers never overlap
_TIME_LIMIT = 3 * 10**17  # microseconds: beyond every time from year 1 to year 9999


def event_position(ts: Column | str, seq: Column | str, kind: Column | None = None, untimed: str = "first") -> Column:
    """``(time, kind, sequence)`` packed into one DECIMAL(38,0) that orders like the tuple.

    ``min_by``/``max_by`` over a struct force a sort-based aggregate; over
    this fixed-width value they run as a hash aggregate with map-side partial
    results.  ``kind`` is a small non-negative integer (0 to 9) compared
    after the time.  Rows without a time order ``untimed`` (``"first"`` or
    ``"last"``) among the rest; a missing sequence number orders first.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    seq = F.col(seq) if isinstance(seq, str) else seq
    limit = -_TIME_LIMIT if untimed == "first" else _TIME_LIMIT - 1
    micros = F.coalesce(epoch_micros(ts), F.lit(limit)).cast("decimal(38,0)")
    slot = micros * F.lit(10) + (F.lit(0) if kind is None else kind).cast("decimal(38,0)")
    shifted = F.coalesce(seq.cast("decimal(38,0)") + F.lit(_SEQ_SHIFT), F.lit(Decimal(0)))
    return (slot * F.lit(_SEQ_SPAN) + shifted).cast("decimal(38,0)")
