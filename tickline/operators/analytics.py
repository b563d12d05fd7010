"""Quote enrichment: last trade, moving average, close and movement.

The enriched quote is built from three inputs keyed by day, symbol and
exchange: corrected quotes, corrected trades with their pooled 30-minute
moving average, and the prior close.  Quotes, trades and the close are
stacked into one timeline per ``(trade_dt, symbol, exchange)`` and a forward
fill carries the last trade price, last moving average and the close onto
every quote, so the as-of match and the close lookup cost one shuffle of the
timeline and no join against the large side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timecols import event_position
from tickline.operators.timeseries import BUCKET_MINUTES, carry_forward, moving_average, series_bin
from tickline.schemas import GROUP, PRICE, QUOTE_ANALYTICS_COLUMNS

# Order of row kinds at one instant: the close precedes everything; a trade
# at the same instant as a quote is visible to it.
KIND_CLOSE, KIND_TRADE, KIND_QUOTE = 0, 1, 2

CLOSE_BY_MOVING_AVERAGE = "mov_avg_pr"
CLOSE_BY_LAST_TRADE = "trade_pr"


def with_moving_average(
    trades: DataFrame, pooled: bool = True, width_minutes: float = 30, bucket_minutes: float = BUCKET_MINUTES
) -> DataFrame:
    """Corrected trades with ``mov_avg_pr``: mean price over the last 30 minutes.

    ``pooled=True`` averages across all exchanges of a symbol on a day;
    ``pooled=False`` keeps each exchange separate.  The frame never crosses
    into another ``trade_dt``.
    """
    keys = ["trade_dt", "symbol"] if pooled else GROUP
    return moving_average(
        trades, "trade_pr", keys, "event_tm", width_minutes=width_minutes, bucket_minutes=bucket_minutes
    )


def daily_close(trades_ma: DataFrame, price: str = CLOSE_BY_MOVING_AVERAGE) -> DataFrame:
    """One close per ``(trade_dt, symbol, exchange)`` with trades.

    The close is ``price`` (the moving average by default, or ``trade_pr``) of
    the group's last trade by ``(event_tm, event_seq_nb)``, as DOUBLE.  An
    aggregate with map-side partial results, so a heavily traded group is
    reduced in every task before the shuffle.
    """
    last = F.max_by(F.col(price), event_position("event_tm", "event_seq_nb", untimed="first"))
    return trades_ma.groupBy(*GROUP).agg(last.cast("double").alias("last_pr"))


def next_day_close(closes: DataFrame) -> DataFrame:
    """Closes filed under the following calendar day, as ``close_pr``."""
    return closes.select(
        F.date_add("trade_dt", 1).alias("trade_dt"), "symbol", "exchange", F.col("last_pr").alias("close_pr")
    )


def close_of_date(closes: DataFrame, prior: date, days: Sequence[date]) -> DataFrame:
    """The closes of the date ``prior``, filed under each of ``days`` as ``close_pr``."""
    filed = F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>"))
    return closes.where(F.col("trade_dt") == F.lit(prior)).select(
        filed.alias("trade_dt"), "symbol", "exchange", F.col("last_pr").alias("close_pr")
    )


def prior_trading_day_close(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """For each day, symbol and exchange with quotes, the latest earlier close.

    ``prior_dt`` is the latest earlier ``trade_dt`` with a close for the same
    symbol and exchange (any number of days back), ``prior_close`` its
    ``last_pr``; both NULL if none.  Both inputs are reduced to one row per
    day first, so the window over a symbol's days holds a few rows per day.
    """
    quote_days = quotes.select(*GROUP).distinct().withColumn("__kind", F.lit(0))
    close_days = closes.where(F.col("trade_dt").isNotNull()).select(
        *GROUP,
        F.lit(1).alias("__kind"),
        F.struct(F.col("trade_dt").alias("dt"), F.col("last_pr").alias("pr")).alias("__close"),
    )
    rows = quote_days.withColumn("__close", F.lit(None).cast(close_days.schema["__close"].dataType)).unionByName(
        close_days
    )
    # A close sorts after the quotes of its own day, so only earlier days count.
    w = (
        Window.partitionBy("symbol", "exchange")
        .orderBy("trade_dt", "__kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior = F.last("__close", ignorenulls=True).over(w)
    return (
        rows.select(*GROUP, "__kind", prior.alias("__prior"))
        .where(F.col("__kind") == 0)
        .select(*GROUP, F.col("__prior.dt").alias("prior_dt"), F.col("__prior.pr").alias("prior_close"))
    )


def quote_trade_timeline(
    quotes: DataFrame,
    trades_ma: DataFrame,
    prior_close: DataFrame | None = None,
    trade_seq: bool = True,
) -> DataFrame:
    """Quotes, trades and optional closes stacked into one NULL-padded table.

    Quote rows (``Q``) carry bid and ask; trade rows (``T``) carry
    ``trade_pr`` and ``mov_avg_pr``; close rows (``C``, keyed by the day they
    apply to) carry ``close_pr``.  With ``trade_seq=False`` a trade's
    ``event_seq_nb`` is NULL, as in the published timeline layout.
    """
    price_null = F.lit(None).cast(PRICE)
    size_null = F.lit(None).cast("bigint")
    double_null = F.lit(None).cast("double")
    q = quotes.select(
        "trade_dt",
        F.lit("Q").alias("rec_type"),
        "symbol",
        "event_tm",
        "event_seq_nb",
        "exchange",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        price_null.alias("trade_pr"),
        double_null.alias("mov_avg_pr"),
        double_null.alias("close_pr"),
        F.lit(KIND_QUOTE).alias("__kind"),
    )
    t = trades_ma.select(
        "trade_dt",
        F.lit("T").alias("rec_type"),
        "symbol",
        "event_tm",
        (F.col("event_seq_nb") if trade_seq else size_null).alias("event_seq_nb"),
        "exchange",
        price_null.alias("bid_pr"),
        size_null.alias("bid_size"),
        price_null.alias("ask_pr"),
        size_null.alias("ask_size"),
        "trade_pr",
        "mov_avg_pr",
        double_null.alias("close_pr"),
        F.lit(KIND_TRADE).alias("__kind"),
    )
    out = q.unionByName(t)
    if prior_close is not None:
        c = prior_close.select(
            "trade_dt",
            F.lit("C").alias("rec_type"),
            "symbol",
            F.lit(None).cast("timestamp_ntz").alias("event_tm"),
            size_null.alias("event_seq_nb"),
            "exchange",
            price_null.alias("bid_pr"),
            size_null.alias("bid_size"),
            price_null.alias("ask_pr"),
            size_null.alias("ask_size"),
            price_null.alias("trade_pr"),
            double_null.alias("mov_avg_pr"),
            F.col("close_pr").cast("double").alias("close_pr"),
            F.lit(KIND_CLOSE).alias("__kind"),
        )
        out = out.unionByName(c)
    return out


def with_bins(timeline: DataFrame, bucket_minutes: float) -> DataFrame:
    """The timeline with the bin and the positions that ``carry_forward`` needs."""
    return timeline.select(
        "*",
        series_bin(bucket_minutes).alias("__b"),
        event_position("event_tm", "event_seq_nb", untimed="first").alias("__pos"),
    )


def fill_timeline(
    quotes: DataFrame,
    trades_ma: DataFrame,
    prior_close: DataFrame | None = None,
    bucket_minutes: float = BUCKET_MINUTES,
    in_day_order: bool = False,
) -> DataFrame:
    """The quote and trade timeline with trade price, moving average and close carried forward.

    Rows of a ``(trade_dt, symbol, exchange)`` are ordered by ``event_tm``
    (NULL times first), then trades before quotes, then ``event_seq_nb``.
    Adds ``last_trade_pr``, ``last_mov_avg_pr`` and ``last_close_pr``; the
    close (``prior_close``: ``trade_dt`` it applies to, ``symbol``,
    ``exchange``, ``close_pr``) reaches every row of its day.  With
    ``in_day_order`` each task holds one day or a few, ready to be filed.
    """
    rows = with_bins(quote_trade_timeline(quotes, trades_ma), bucket_minutes)
    # Only trades have values to carry, so quotes need no position.
    rows = rows.withColumn("__pos", F.when(F.col("__kind") == KIND_TRADE, F.col("__pos")))
    first = None
    if prior_close is not None:
        rows = rows.drop("close_pr")  # comes with the start of each series alone
        first = prior_close.where(F.col("trade_dt").isNotNull()).select(
            *GROUP,
            F.lit(None).cast(PRICE).alias("trade_pr"),
            F.lit(None).cast("double").alias("mov_avg_pr"),
            F.col("close_pr").cast("double").alias("close_pr"),
        )
    return carry_forward(
        rows,
        ["trade_pr", "mov_avg_pr", "close_pr"],
        GROUP,
        ["event_tm", "__kind", "event_seq_nb"],
        first,
        in_order=in_day_order,
    )


def asof_trades(trades_ma: DataFrame) -> DataFrame:
    """Trades that can match a quote: a known day and a known time."""
    return trades_ma.where(F.col("trade_dt").isNotNull() & F.col("event_tm").isNotNull())


def movement(price: str, close: str = "close_pr") -> Column:
    """Signed difference of a price from the close, DOUBLE; NULL without a close."""
    return (F.col(price).cast("double") - F.col(close)).cast("double")


def enrich_quotes(
    quotes: DataFrame,
    trades_ma: DataFrame,
    prior_close: DataFrame | None,
    bucket_minutes: float = BUCKET_MINUTES,
    in_day_order: bool = False,
) -> DataFrame:
    """The 13-column enriched quote table.

    ``prior_close`` has ``trade_dt`` (the day it applies to), ``symbol``,
    ``exchange`` and ``close_pr``; None leaves movements NULL.
    ``in_day_order`` is for rows that are filed by day next.
    """
    filled = fill_timeline(quotes, asof_trades(trades_ma), prior_close, bucket_minutes, in_day_order)
    # A quote without a time has no trade at or before it.
    timed = F.col("event_tm").isNotNull()
    filled = filled.withColumn("last_trade_pr", F.when(timed, F.col("last_trade_pr"))).withColumn(
        "last_mov_avg_pr", F.when(timed, F.col("last_mov_avg_pr"))
    )
    return filled.where(F.col("__kind") == KIND_QUOTE).select(
        "trade_dt",
        "symbol",
        "event_tm",
        "event_seq_nb",
        "exchange",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        F.col("last_trade_pr").cast(PRICE).alias("last_trade_pr"),
        F.col("last_mov_avg_pr").alias("last_mov_avg_pr"),
        movement("bid_pr", "last_close_pr").alias("bid_pr_mv"),
        movement("ask_pr", "last_close_pr").alias("ask_pr_mv"),
    )


def attach_close(quotes: DataFrame, prior_close: DataFrame) -> DataFrame:
    """Left-join each quote to the close of its symbol and exchange for its day.

    One row per quote.  The close table has one row per day, symbol and
    exchange; no broadcast is forced: adaptive execution broadcasts it when
    its measured size is under the threshold and sort-merges otherwise.
    """
    joined = quotes.join(prior_close, GROUP, "left")
    return joined.select(
        *GROUP,
        "event_tm",
        "event_seq_nb",
        "bid_pr",
        "ask_pr",
        "close_pr",
        movement("bid_pr").alias("bid_pr_mv"),
        movement("ask_pr").alias("ask_pr_mv"),
    )


def attach_close_by_symbol(quotes: DataFrame, prior_close: DataFrame) -> DataFrame:
    """The close join on ``(trade_dt, symbol)`` only, ignoring the exchange.

    A quote repeats once per exchange having a close for its symbol; a quote
    without any close appears once with NULLs.
    """
    closes = prior_close.select("trade_dt", "symbol", "close_pr")
    joined = quotes.join(closes, ["trade_dt", "symbol"], "left")
    return joined.select(
        *GROUP,
        "event_tm",
        "event_seq_nb",
        "bid_pr",
        "ask_pr",
        "close_pr",
        movement("bid_pr").alias("bid_pr_mv"),
        movement("ask_pr").alias("ask_pr_mv"),
    )


def prevailing_quote(trades: DataFrame, quotes: DataFrame, bucket_minutes: float = BUCKET_MINUTES) -> DataFrame:
    """Each trade with the last quote of its day, symbol and exchange at or before it.

    A quote at the same instant as a trade counts (quotes order before trades
    at one instant).  Adds ``bid_pr``, ``ask_pr``, the quoted ``spread`` and
    ``side``: ``'B'`` above the quote midpoint (buyer-initiated), ``'S'`` below,
    ``'M'`` at it, NULL without a quote.  Rows without a time or day match
    nothing.
    """
    price_null = F.lit(None).cast(PRICE)
    timed = F.col("trade_dt").isNotNull() & F.col("event_tm").isNotNull()
    t = trades.select(
        *GROUP,
        "event_tm",
        "event_seq_nb",
        "trade_pr",
        "trade_size",
        price_null.alias("bid_pr"),
        price_null.alias("ask_pr"),
        F.lit(1).alias("__kind"),
    )
    q = quotes.where(timed).select(
        *GROUP,
        "event_tm",
        "event_seq_nb",
        price_null.alias("trade_pr"),
        F.lit(None).cast("bigint").alias("trade_size"),
        "bid_pr",
        "ask_pr",
        F.lit(0).alias("__kind"),
    )
    rows = with_bins(t.unionByName(q), bucket_minutes)
    order = ["event_tm", "__kind", "event_seq_nb"]
    filled = carry_forward(rows, ["bid_pr", "ask_pr"], GROUP, order)
    bid = F.when(F.col("event_tm").isNotNull(), F.col("last_bid_pr"))
    ask = F.when(F.col("event_tm").isNotNull(), F.col("last_ask_pr"))
    twice_mid = bid + ask
    doubled = F.col("trade_pr") * 2
    side = F.when(doubled > twice_mid, "B").when(doubled < twice_mid, "S").when(doubled == twice_mid, "M")
    return filled.where(F.col("__kind") == 1).select(
        *GROUP,
        "event_tm",
        "event_seq_nb",
        "trade_pr",
        "trade_size",
        bid.alias("bid_pr"),
        ask.alias("ask_pr"),
        (ask - bid).cast(PRICE).alias("spread"),
        side.alias("side"),
    )


__all__ = [
    "QUOTE_ANALYTICS_COLUMNS",
    "prevailing_quote",
    "attach_close",
    "attach_close_by_symbol",
    "close_of_date",
    "daily_close",
    "enrich_quotes",
    "fill_timeline",
    "movement",
    "next_day_close",
    "prior_trading_day_close",
    "quote_trade_timeline",
    "with_moving_average",
]
