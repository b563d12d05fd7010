"""Time-series windows over irregular trade and quote events.

Two building blocks, both split by small *time bins* inside each series so
that a heavily traded symbol is spread over many tasks instead of landing in
one:

``moving_average``
    Mean over ``[t - width, t]`` (both ends, every row tied at ``t``).  A row
    enters the sum at its own time and leaves it just after ``t + width``.

``carry_forward``
    Last non-NULL value at or before each row.

Both work alike.  A partial aggregate gives what each bin adds; made
cumulative over the bins of a series, it is what every bin starts from.  That
start joins the bin as one more row, so the rows are shuffled once, no task
holds more than one bin of one series, and look-back has no limit.

The as-of join of quotes to trades is a union of both into one timeline
followed by ``carry_forward`` (no inequality join, which is quadratic per
key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timecols import epoch_micros, minutes, time_bucket

# Default width of the time bins that split a series across tasks. Each bin costs
# rows of its own, so it should hold many of an ordinary series.
BUCKET_MINUTES = 10
# Tasks that share the rows without a time of one series.
UNTIMED_SLICES = 64
# Sequence numbers to a bin where rows have no time.
UNTIMED_BIN = 10_000


def moving_average(
    df: DataFrame,
    value: str = "trade_pr",
    keys: Sequence[str] = ("trade_dt", "symbol"),
    time: str = "event_tm",
    width_minutes: float = 30,
    bucket_minutes: float = BUCKET_MINUTES,
    out: str = "mov_avg_pr",
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: the mean of ``value`` over ``[time - width, time]`` per ``keys``.

    The mean is ``CAST(sum AS DOUBLE) / count`` with an exact decimal sum;
    with ``weight`` it is ``CAST(sum(value * weight) AS DOUBLE) / sum(weight)``
    and NULL where all weights are zero.  Rows with a NULL ``time`` are peers
    of each other, as in a SQL range frame: each gets the mean over the
    NULL-time rows of its ``keys``.
    """
    cols = df.columns
    if weight is None:
        amount, share = F.col(value), F.col(value).isNotNull().cast("int")
    else:
        amount, share = F.col(value) * F.col(weight), F.col(weight).cast("decimal(20,0)")
    t = epoch_micros(time)
    # Every timed row enters the sum (1) and leaves it (-1).
    signs = F.when(t.isNotNull(), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(1)))
    signed = df.select(*cols, t.alias("__t"), amount.alias("__v"), share.alias("__n"), F.explode(signs).alias("__sign"))
    enters = F.col("__sign") == 1
    at = F.when(enters, F.col("__t")).otherwise(F.col("__t") + F.lit(minutes(width_minutes) + 1))
    moves = signed.select(
        *[c if c in keys else F.when(enters, F.col(c)).alias(c) for c in cols],
        "__sign",
        at.alias("__at"),
        time_bucket(at, minutes(bucket_minutes)).alias("__b"),
        *[F.when(enters, F.col(c)).otherwise(-F.col(c)).alias(c) for c in ("__v", "__n")],
    )

    per_bin = moves.groupBy(*keys, "__b").agg(F.sum("__v").alias("__v"), F.sum("__n").alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    untimed = F.col("__b").isNull()

    def at_start(c: str) -> Column:
        # The rows without a time are one bin, which starts from its own total.
        return F.when(untimed, F.col(c)).otherwise(F.sum(F.when(~untimed, F.col(c))).over(earlier)).alias(c)

    every_slice = F.when(untimed, F.sequence(F.lit(0), F.lit(UNTIMED_SLICES - 1))).otherwise(F.array(F.lit(0)))
    starts = per_bin.select(*keys, "__b", at_start("__v"), at_start("__n")).withColumn("__slice", F.explode(every_slice))
    own_slice = F.when(untimed, F.pmod(F.xxhash64(*cols), F.lit(UNTIMED_SLICES)).cast("int")).otherwise(0)
    rows = moves.select(
        *cols, "__sign", "__at", "__b", own_slice.alias("__slice"), *[F.when(~untimed, F.col(c)).alias(c) for c in ("__v", "__n")]
    )
    # Starts have no time of their own, so they order before the rows of their bin.
    running = (
        Window.partitionBy(*keys, "__b", "__slice")
        .orderBy("__at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    mean = F.try_divide(F.sum("__v").over(running).cast("double"), F.sum("__n").over(running))
    stacked = rows.unionByName(starts, allowMissingColumns=True)
    return stacked.select(*cols, "__sign", mean.alias(out)).where(enters).select(*cols, out)


def moving_extremes(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    time: str,
    high: str,
    low: str,
    width_minutes: int = 30,
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Add ``high`` and ``low``: the extremes of ``value`` over ``[time - width, time]`` per ``keys``.

    An extreme can't be taken back like a sum, so the frame of a row is put
    together from three parts: its own bin up to the row, the whole bins
    before, and the bin in which the frame begins, read from its end.  The
    width must be a multiple of the bin.  Rows with a NULL ``time`` are peers
    of each other, as in ``moving_average``.
    """
    if width_minutes % bucket_minutes:
        raise ValueError(f"{width_minutes} minutes can't be cut into whole bins of {bucket_minutes}")
    cols, whole = df.columns, width_minutes // bucket_minutes
    t = epoch_micros(time)
    rows = df.select(
        *cols, t.alias("__t"), time_bucket(t, minutes(bucket_minutes)).alias("__b"), F.col(value).alias("__high"), F.col(value).alias("__low")
    )
    untimed = F.col("__b").isNull()
    own_slice = F.when(untimed, F.pmod(F.xxhash64(*cols), F.lit(UNTIMED_SLICES)).cast("int")).otherwise(0)
    every_slice = F.when(untimed, F.sequence(F.lit(0), F.lit(UNTIMED_SLICES - 1))).otherwise(F.array(F.lit(0)))
    extremes = [F.max("__high").alias("__high"), F.min("__low").alias("__low")]
    per_bin = rows.groupBy(*keys, "__b").agg(*extremes)
    before = Window.partitionBy(*keys).orderBy("__b").rangeBetween(1 - whole, -1)
    # The rows without a time are one bin, which starts from its own extremes.
    starts = per_bin.select(
        *keys, "__b", F.explode(every_slice).alias("__slice"),
        *[F.when(untimed, F.col(c)).otherwise(best(c).over(before)).alias(c) for c, best in (("__high", F.max), ("__low", F.min))],
    )
    running = Window.partitionBy(*keys, "__b", "__slice").orderBy("__t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = rows.select("*", own_slice.alias("__slice"), F.lit(True).alias("__is_row")).unionByName(starts, allowMissingColumns=True)
    ended = stacked.select(
        *cols, "__t", "__b", "__slice", "__is_row", F.max("__high").over(running).alias(high), F.min("__low").over(running).alias(low)
    ).where("__is_row")
    # Each row goes to the bin in which its frame begins, where it meets the values from there to the end of that bin.
    at_begin = ended.select(
        *cols, high, low, "__slice", (F.col("__t") - minutes(width_minutes)).alias("__t"), (F.col("__b") - whole).alias("__b"), "__is_row"
    )
    values = rows.where(~untimed).select(*keys, "__t", "__b", F.lit(0).alias("__slice"), "__high", "__low")
    later = Window.partitionBy(*keys, "__b", "__slice").orderBy(F.desc("__t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        at_begin.unionByName(values, allowMissingColumns=True)
        .select(
            *cols, "__is_row",
            F.greatest(high, F.max("__high").over(later)).alias(high), F.least(low, F.min("__low").over(later)).alias(low),
        )
        .where("__is_row")
        .drop("__is_row")
    )


def with_adjacent(rows: DataFrame, keys: Sequence[str], at: str, cols: Sequence[str], before: str, after: str) -> DataFrame:
    """Add ``before`` and ``after``: ``at`` and ``cols`` of the rows next to each in its series, NULL at its ends.

    ``rows`` have their bin ``__b``, and ``at`` orders the rows of a series
    without ties.  Each bin also gets the nearest row of the bins around it.
    """
    row = F.struct(at, *cols)
    ends = rows.groupBy(*keys, "__b").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    bins = Window.partitionBy(*keys).orderBy("__b")
    around = F.array(F.lag("last").over(bins), F.lead("first").over(bins))
    guests = ends.select(*keys, "__b", around.alias("around")).select(*keys, "__b", F.explode("around").alias("guest"))
    known = guests.where(F.col("guest").isNotNull()).select(*keys, "__b", "guest.*", F.lit(0).alias("__is_row"))
    stacked = rows.withColumn("__is_row", F.lit(1)).unionByName(known, allowMissingColumns=True)
    series = Window.partitionBy(*keys, "__b").orderBy(at)
    near = stacked.select("*", F.lag(row).over(series).alias(before), F.lead(row).over(series).alias(after))
    return near.where(F.col("__is_row") == 1).drop("__is_row")


def series_bin(bucket_minutes: float) -> Column:
    """The bin of a timeline row, ordered like the rows of its series.

    Rows with a time go by it.  Rows without one come first, by ``__kind`` and
    ``event_seq_nb``.
    """
    timed = F.col("event_tm").isNotNull()
    place = time_bucket(epoch_micros("event_tm"), minutes(bucket_minutes))
    return F.struct(
        timed.cast("int").alias("timed"),
        F.when(timed, 0).otherwise(F.col("__kind")).alias("kind"),
        F.when(timed, place).otherwise(time_bucket(F.col("event_seq_nb"), UNTIMED_BIN)).alias("place"),
    )


def carry_forward(
    rows: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    first: DataFrame | None = None,
    prefix: str = "last_",
    dealt_by: Sequence[str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c``: its last non-NULL value at or before each row.

    ``rows`` hold the series to fill, with their bin ``__b`` (bins of a series
    are ordered like its rows) and ``__pos``, one fixed-width value that
    orders the rows with values inside a bin, such as
    ``functions.event_position``.  The ``order`` columns (ascending, NULLs
    first) order all rows of a bin.  ``first`` may give values, one row per
    ``keys``, that hold from the start of a series.  ``dealt_by`` may name
    some of the ``keys``: rows alike in these and in their bin then meet in
    one task, for a later grouping that needs them together.  With
    ``in_order`` tasks get ranges of the ``keys`` and bins instead.  A column
    that only ``first`` has may be missing in ``rows``.
    """
    latest = rows.groupBy(*keys, "__b").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__pos"))).alias(c) for c in cols if c in rows.columns]
    )
    if first is not None:  # without a bin, which orders before all others
        latest = latest.unionByName(first.select(*keys, *cols), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = latest.select(
        *keys, "__b", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in cols], F.lit(0).alias("__is_row")
    ).where(F.col("__b").isNotNull())
    stacked = rows.drop("__pos").withColumn("__is_row", F.lit(1)).unionByName(starts, allowMissingColumns=True)
    if dealt_by is not None:
        stacked = stacked.repartition(*dealt_by, "__b")
    elif in_order:
        stacked = stacked.repartitionByRange(*keys, "__b")
    running = (
        Window.partitionBy(*keys, "__b")
        .orderBy("__is_row", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = stacked.select("*", *[F.last(c, ignorenulls=True).over(running).alias(prefix + c) for c in cols])
    return filled.where(F.col("__is_row") == 1).drop("__is_row")
