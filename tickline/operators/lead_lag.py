"""Which exchange moves first: price changes of two exchanges compared at time shifts.

Quotes come at uneven times, so changes are not put on a common grid.  Two
changes count together when the intervals in which they came about overlap.
The changes of one exchange that overlap a given interval follow on each
other, so their sum is the difference of two of its prices.  No pairs of
changes are ever made.  The prices of all exchanges of a symbol are dealt
together by a few hours, and looked up there at every shift.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timecols import epoch_micros, minutes, time_bucket
from tickline.operators.markets import SYMBOL_DAY, timed
from tickline.operators.timeseries import BUCKET_MINUTES, with_adjacent
from tickline.schemas import GROUP

SHIFTS = (-300, -60, -10, -1, 0, 1, 10, 60, 300)
SECOND = 1_000_000
# Hours of a symbol that are compared in one piece.
SPAN_MINUTES = 120
# Prices that are looked up together in a task, at least.
LOOKUP_ROWS = 200_000
LOW_BITS = 32


def midpoint_changes(quotes: DataFrame, bucket_minutes: float = BUCKET_MINUTES) -> DataFrame:
    """Twice the midpoint (``price``, in ten-thousandths) at each time of a series, with the changes to and from it.

    Of several quotes at one time the greatest ``event_seq_nb`` counts.
    Quotes without a day or time are left out.
    """
    twice = ((F.col("bid_pr") + F.col("ask_pr")) * 10_000).cast("decimal(19,0)")
    rows = timed(quotes).select(*GROUP, epoch_micros("event_tm").alias("at"), F.struct("event_seq_nb", twice.alias("price")).alias("quote"))
    prices = rows.groupBy(*GROUP, "at").agg(F.max("quote")["price"].alias("price"))
    binned = prices.withColumn("__b", time_bucket(F.col("at"), minutes(bucket_minutes)))
    near = with_adjacent(binned, GROUP, "at", ["price"], before="before", after="after")
    none = F.lit(0).cast("decimal(19,0)")
    change_to = F.coalesce(F.col("price") - F.col("before.price"), none).cast("decimal(19,0)")
    change_from = F.coalesce(F.col("after.price") - F.col("price"), none).cast("decimal(19,0)")
    return near.select(
        *GROUP, "at", "price", F.coalesce("after.price", "price").alias("next"), change_to.alias("change_to"), change_from.alias("change_from")
    )


def _whole_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that end where a ``span`` of a symbol's day ends."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(b.num_rows for b in kept) >= LOOKUP_ROWS:
            keys = [batch.column(c) for c in ("symbol", "trade_dt", "span")]
            same = [pc.equal(k, kept[-1].column(c)[-1]).to_numpy(zero_copy_only=False) for k, c in zip(keys, ("symbol", "trade_dt", "span"))]
            inside = np.logical_and.reduce(same)
            if not inside.all():
                end = int(inside.argmin())
                yield pa.Table.from_batches([*kept, batch.slice(0, end)])
                kept, batch = [], batch.slice(end)
        kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any of ``columns``."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _moved_together(table: pa.Table, shifts: Sequence[int], width: int) -> Iterator[pa.RecordBatch]:
    """For each span, pair of its exchanges and shift, the sum of the products of changes that overlap.

    ``since`` is a row's time from the start of its span's lookups, which last
    ``width``.  Each exchange has a first row that stands from there on.
    """
    code = {c: table[c].combine_chunks().dictionary_encode() for c in ("symbol", "exchange")}
    day, span = table["trade_dt"].cast(pa.int32()).to_numpy(), table["span"].to_numpy()
    symbol, exchange = (code[c].indices.to_numpy() for c in ("symbol", "exchange"))
    whole = _starts(symbol, day, span)
    series = np.cumsum(_starts(symbol, day, span, exchange)) - 1
    first = np.flatnonzero(np.diff(series, prepend=-1))
    of_span = np.cumsum(whole)[first]
    since, price, following, to, since_then = (table[c].to_numpy() for c in ("since", "price", "next", "change_to", "change_from"))
    place = series * width + since
    # Products that may not fit into 64 bits are made of Python's integers.
    top = [max(abs(int(c.min())), abs(int(c.max()))) for c in (price, to, since_then)]
    exact = np.int64 if 2 * top[0] * max(top[1:]) < 2**63 else object
    price, following, to, since_then = (c.astype(exact) for c in (price, following, to, since_then))
    asks = np.flatnonzero(table["own"].to_numpy(zero_copy_only=False))
    for further in range(1, len(first)):
        # The exchange that is ``further`` on in the same span.
        paired = np.zeros(len(first), bool)
        paired[:-further] = of_span[further:] == of_span[:-further]
        if not paired.any():
            break
        row = asks[paired[series[asks]]]
        if not len(row):
            continue
        begin = np.flatnonzero(_starts(series[row]))
        at = first[series[row[begin]]]
        other = first[series[row[begin]] + further]
        for lag in shifts:
            sought = place[row] + further * width + lag * SECOND
            found = np.searchsorted(place, sought, side="right") - 1
            after = np.where(place[found] == sought, price[found], following[found])
            product = to[row] * after - since_then[row] * price[found]
            high = np.add.reduceat(product >> LOW_BITS, begin)
            low = np.add.reduceat(product & (2**LOW_BITS - 1), begin)
            yield pa.record_batch(
                {
                    "symbol": code["symbol"].dictionary.take(pa.array(symbol[at])),
                    "exchange_a": code["exchange"].dictionary.take(pa.array(exchange[at])),
                    "exchange_b": code["exchange"].dictionary.take(pa.array(exchange[other])),
                    "lag_s": pa.array(np.full(len(at), lag, np.int32)),
                    "high": pa.array(high.tolist() if exact is object else high, pa.decimal128(38, 0) if exact is object else None).cast(pa.decimal128(38, 0)),
                    "low": pa.array(low.astype(np.int64)),
                }
            )


def lead_lag(prices: DataFrame, shifts: Sequence[int] = SHIFTS, span_minutes: int = SPAN_MINUTES) -> DataFrame:
    """How the price changes of two exchanges correlate once the first's are moved ``lag_s`` seconds later.

    ``prices`` are ``midpoint_changes``, read several times.  One row per symbol,
    pair of exchanges (``exchange_a`` first in code-point order) whose prices
    both changed, and shift.  High values at positive shifts mean that
    ``exchange_a`` moves first.  Sums are exact until the last division.
    """
    reach, long = max(abs(s) for s in shifts) * SECOND, minutes(span_minutes)
    # A price is needed in every span from which a shift reaches it.
    last_span = time_bucket(F.col("at") + reach, long)
    values = ["price", "next", "change_to", "change_from"]
    near = prices.select(
        *GROUP, "at", *values, F.explode(F.sequence(time_bucket(F.col("at") - reach, long), last_span)).alias("span")
    )
    own = (time_bucket(F.col("at"), long) == F.col("span")) & ((F.col("change_to") != 0) | (F.col("change_from") != 0))
    begin = F.col("span") * long - reach
    rows = near.select(*GROUP, "span", (F.col("at") - begin + 1).alias("since"), *values, own.alias("own"))
    # What stands on each exchange when the lookups of a span begin; before the first price of a day, that one.
    price = F.struct("at", "price", "next")
    ends = prices.groupBy(*GROUP, last_span.alias("span")).agg(F.max_by(price, "at").alias("latest"), F.min_by(price, "at").alias("first"))
    venues = ends.groupBy(*GROUP).agg(F.min_by("first", "span")["price"].alias("opening"))
    spans = near.select(*SYMBOL_DAY, "span").distinct()
    asked = spans.join(venues, SYMBOL_DAY).unionByName(ends.select(*GROUP, "span", "latest"), allowMissingColumns=True)
    earlier = Window.partitionBy(*GROUP).orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    held = asked.select(*GROUP, "span", "opening", F.last("latest", ignorenulls=True).over(earlier).alias("held"))
    standing = held.where(F.col("opening").isNotNull()).select(
        *GROUP, "span", F.lit(0).cast("bigint").alias("since"),
        F.coalesce("held.price", "opening").alias("price"), F.coalesce("held.next", "opening").alias("next"),
        *[F.lit(0).alias(c) for c in values[2:]], F.lit(False).alias("own"),
    )
    stacked = rows.unionByName(standing).select(*GROUP, "span", "since", *[F.col(c).cast("bigint").alias(c) for c in values], "own")
    dealt = stacked.repartition(*SYMBOL_DAY, "span").sortWithinPartitions("symbol", "trade_dt", "span", "exchange", "since")
    width = long + 2 * reach + 2

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_spans(batches):
            yield from _moved_together(table, shifts, width)

    sums = dealt.mapInArrow(compared, "symbol string, exchange_a string, exchange_b string, lag_s int, high decimal(38,0), low bigint")
    total = F.sum("high") * F.lit(2**LOW_BITS).cast("decimal(10,0)") + F.sum(F.col("low").cast("decimal(19,0)"))
    together = sums.groupBy("symbol", "exchange_a", "exchange_b", "lag_s").agg(total.alias("together"))
    own = prices.groupBy("symbol", "exchange").agg(F.sum(F.col("change_to") * F.col("change_to")).alias("own")).where(F.col("own") > 0)
    a, b = (own.select("symbol", F.col("exchange").alias(f"exchange_{s}"), F.col("own").cast("double").alias(f"own_{s}")) for s in "ab")
    pairs = a.join(b, "symbol").where(F.col("exchange_a") < F.col("exchange_b"))
    every = pairs.withColumn("lag_s", F.explode(F.array(*[F.lit(s) for s in shifts])))
    found = every.join(together, ["symbol", "exchange_a", "exchange_b", "lag_s"], "left")
    correlation = F.coalesce(F.col("together").cast("double"), F.lit(0.0)) / F.sqrt(F.col("own_a") * F.col("own_b"))
    return found.select("symbol", "exchange_a", "exchange_b", "lag_s", correlation.alias("correlation"))
