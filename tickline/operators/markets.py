"""What the quotes of all exchanges together say about a symbol.

The consolidated market takes, at every moment, the best of the quotes that
stand on the exchanges.  Quotes are dealt by day, symbol and time bin,
each bin starting from the quotes that stand when it begins, so that a busy
symbol is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.timecols import epoch_micros, event_position, minutes, time_bucket
from tickline.operators.timeseries import BUCKET_MINUTES, carry_forward
from tickline.schemas import GROUP, QUOTE_PAYLOAD

SYMBOL_DAY = ["trade_dt", "symbol"]


def timed(events: DataFrame) -> DataFrame:
    """Events with a known day and time."""
    return events.where(F.col("trade_dt").isNotNull() & F.col("event_tm").isNotNull())


def _bin(bucket_minutes: float) -> Column:
    return time_bucket(epoch_micros("event_tm"), minutes(bucket_minutes)).alias("__b")


def best_quotes(quotes: DataFrame, bucket_minutes: float = BUCKET_MINUTES) -> DataFrame:
    """The best bid and ask over all exchanges at each moment with a quote.

    One row per day, symbol and ``event_tm`` of ``quotes`` (corrected, read
    several times).  An exchange's quote stands until its next one or the end
    of the day; of several at one moment the greatest ``event_seq_nb``
    stands.  Sizes are summed over the exchanges at the best price.  Quotes
    without a day or time are left out.
    """
    known = timed(quotes).select(*GROUP, "event_tm", "event_seq_nb", _bin(bucket_minutes), *QUOTE_PAYLOAD)
    # One row per exchange reaches Spark's driver.
    exchanges = [row.exchange for row in known.select("exchange").distinct().collect()] or [None]
    quote = F.struct(*QUOTE_PAYLOAD)

    def standing(frame: WindowSpec) -> Column:
        held = [F.last(F.when(F.col("exchange").eqNullSafe(F.lit(e)), quote), ignorenulls=True).over(frame) for e in exchanges]
        return F.array(*held)

    at = event_position("event_tm", "event_seq_nb")
    ends = known.groupBy(*GROUP, "__b").agg(*[F.max_by(c, at).alias(c) for c in QUOTE_PAYLOAD])
    earlier = Window.partitionBy(*SYMBOL_DAY).orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    # Each bin begins with the quotes that stand then, which have no time and so come first.
    begins = ends.select(*SYMBOL_DAY, "__b", standing(earlier).alias("held")).dropDuplicates([*SYMBOL_DAY, "__b"])
    places = F.array(*[F.lit(e) for e in exchanges]).cast("array<string>")
    given = begins.select(*SYMBOL_DAY, "__b", F.explode(F.arrays_zip(places.alias("exchange"), F.col("held").alias("quote"))).alias("at"))
    held = given.select(*SYMBOL_DAY, "__b", "at.exchange", "at.quote.*").where(F.col("at.quote").isNotNull())
    stacked = known.unionByName(held, allowMissingColumns=True)
    in_bin = Window.partitionBy(*SYMBOL_DAY, "__b").orderBy("event_tm", "event_seq_nb")
    running = in_bin.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = stacked.select(*SYMBOL_DAY, "event_tm", standing(running).alias("all"), F.lead("event_tm").over(in_bin).alias("next_tm"))
    last = F.col("event_tm").isNotNull() & ~F.col("event_tm").eqNullSafe(F.col("next_tm"))
    market = moments.where(last).select(*SYMBOL_DAY, "event_tm", F.array_compact("all").alias("quotes"))

    def at_best(side: str, best: Column) -> list[Column]:
        there = F.filter("quotes", lambda q: q[f"{side}_pr"] == best)
        size = F.aggregate(there, F.lit(0).cast("bigint"), lambda total, q: total + q[f"{side}_size"])
        return [best.alias(f"best_{side}_pr"), size.alias(f"best_{side}_size")]

    return market.select(
        *SYMBOL_DAY,
        "event_tm",
        F.size("quotes").cast("bigint").alias("exchanges"),
        *at_best("bid", F.array_max(F.transform("quotes", lambda q: q["bid_pr"]))),
        *at_best("ask", F.array_min(F.transform("quotes", lambda q: q["ask_pr"]))),
    )


def _with_midpoint(rows: DataFrame, market: DataFrame, at: Column, name: str, bucket_minutes: float) -> DataFrame:
    """``rows`` with ``name``: twice the midpoint of the market at or before the time ``at`` on their day."""
    asked = rows.select(F.struct(*rows.columns).alias("row"), *SYMBOL_DAY, at.alias("event_tm"), F.lit(1).alias("__asks"))
    twice = (F.col("best_bid_pr") + F.col("best_ask_pr")).alias("twice")
    both = market.select(*SYMBOL_DAY, "event_tm", twice, F.lit(0).alias("__asks")).unionByName(asked, allowMissingColumns=True)
    binned = both.select("*", _bin(bucket_minutes), epoch_micros("event_tm").alias("__pos"))
    filled = carry_forward(binned, ["twice"], SYMBOL_DAY, ["event_tm", "__asks"])
    return filled.where(F.col("__asks") == 1).select("row.*", F.col("last_twice").alias(name))


def trading_costs(
    trades: DataFrame, market: DataFrame, later_minutes: int = 5, bucket_minutes: float = BUCKET_MINUTES
) -> DataFrame:
    """What trading cost per day, symbol and exchange, against the market of ``best_quotes``.

    ``effective_cost`` is twice the distance of the trades from the midpoint,
    times their size.  ``realized_cost`` measures from the midpoint
    ``later_minutes`` after each trade, on the side on which it was traded.
    Trades without a market, day or time count in ``trades`` only.
    """
    later = F.timestamp_add("MINUTE", F.lit(later_minutes), F.col("event_tm"))
    rows = timed(trades).select(*GROUP, "event_tm", "trade_pr", "trade_size")
    now = _with_midpoint(rows, market, F.col("event_tm"), "now", bucket_minutes).where(F.col("now").isNotNull())
    priced = _with_midpoint(now, market, later, "later", bucket_minutes)
    # Twice the price less twice the midpoint, so that halves of a tick stay exact.
    size, twice_price = F.col("trade_size").cast("decimal(19,0)"), 2 * F.col("trade_pr")
    effective = F.abs(twice_price - F.col("now")) * size
    realized = F.signum(twice_price - F.col("now")).cast("decimal(1,0)") * (twice_price - F.col("later")) * size
    none = F.lit(0).cast("bigint")
    costs = priced.select(
        *GROUP, none.alias("trades"), F.lit(1).alias("quoted"), F.col("trade_size").alias("size"),
        effective.cast("decimal(38,4)").alias("effective"), realized.cast("decimal(38,4)").alias("realized"),
    )
    counted = trades.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("trades"))
    totals = costs.unionByName(counted, allowMissingColumns=True).groupBy(*GROUP)

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind)

    return totals.agg(
        F.sum("trades").alias("trades"),
        total("quoted", "bigint").alias("quoted_trades"),
        total("size", "bigint").alias("volume"),
        total("effective", "decimal(38,4)").alias("effective_cost"),
        total("realized", "decimal(38,4)").alias("realized_cost"),
    )


def time_weighted_spreads(quotes: DataFrame, bar_minutes: int = 30, bucket_minutes: float = BUCKET_MINUTES) -> DataFrame:
    """The mean quoted spread per bar, symbol and exchange, weighted by how long each quote stood.

    A quote stands until the next later time with a quote of its day, symbol
    and exchange, but not past midnight, and counts in every bar for its time
    there.  Of several quotes at one time the greatest ``event_seq_nb``
    stands.  Quotes without a day or time are left out.
    """
    spread = (F.col("ask_pr") - F.col("bid_pr")).cast("decimal(19,4)").alias("spread")
    known = timed(quotes).select(*GROUP, "event_tm", F.struct("event_seq_nb", spread).alias("quote"))
    rows = known.groupBy(*GROUP, "event_tm").agg(F.max("quote")["spread"].alias("spread")).select("*", _bin(bucket_minutes))
    # Each bin ends with the first time of the next one that has a quote.
    firsts = rows.groupBy(*GROUP, "__b").agg(F.min("event_tm").alias("event_tm"))
    following = F.lead("event_tm").over(Window.partitionBy(*GROUP).orderBy("__b")).alias("event_tm")
    ends = firsts.select(*GROUP, "__b", following).where(F.col("event_tm").isNotNull())
    in_bin = Window.partitionBy(*GROUP, "__b").orderBy("event_tm")
    begin, bar, day = epoch_micros("event_tm"), minutes(bar_minutes), minutes(24 * 60)
    midnight = (time_bucket(begin, day) + 1) * day
    until = F.least(F.coalesce(epoch_micros(F.lead("event_tm").over(in_bin)), midnight), midnight)
    stood = (
        rows.unionByName(ends, allowMissingColumns=True)
        .select(*GROUP, "spread", begin.alias("begin"), until.alias("until"))
        .where(F.col("spread").isNotNull())
    )
    bars = F.sequence(time_bucket(F.col("begin"), bar), time_bucket(F.col("until") - 1, bar))
    inside = F.least("until", (F.col("n") + 1) * bar) - F.greatest("begin", F.col("n") * bar)
    parts = stood.select("*", F.explode(bars).alias("n")).select(*GROUP, "n", "spread", inside.alias("us"))
    start = F.timestamp_add("MICROSECOND", F.col("n") * bar, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (
        parts.groupBy(*GROUP, "n")
        .agg(F.sum("us").alias("quoted_us"), F.sum(F.col("spread") * F.col("us").cast("decimal(12,0)")).alias("total"))
        .select(*GROUP, start.alias("bar_start"), "quoted_us", (F.col("total").cast("double") / F.col("quoted_us")).alias("avg_spread"))
    )
