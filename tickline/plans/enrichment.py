"""Named queries of the analytical stage: averages, closes, as-of and enrichment.

Each query takes ``(spark, root)``, where ``root`` holds the landed event
table, and returns a DataFrame.  Intermediates that several branches of a
plan read are written when the query is called; queries whose purpose is a
write return what they read back.  Both go to fresh folders under the
session's shared work folder.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import analytics
from tickline.plans.common import REPORT_DAY, corrected_quotes, corrected_trades, staged, trades_with_average
from tickline.schemas import GROUP, KEY, QUOTE_ANALYTICS_COLUMNS
from tickline.session import run_folder
from tickline.sources import storage, views


def moving_avg_30m(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade with its symbol's 30-minute average, exchanges pooled."""
    ma = trades_with_average(spark, root, pooled=True)
    return ma.select(*KEY, "trade_pr", "mov_avg_pr")


def moving_avg_per_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The 30-minute average kept separate per exchange."""
    ma = trades_with_average(spark, root, pooled=False)
    return ma.select(*KEY, "trade_pr", "mov_avg_pr")


def daily_close(spark: SparkSession, root: str) -> DataFrame:
    """Close per day, symbol and exchange: the moving average at its last trade."""
    return analytics.daily_close(trades_with_average(spark, root))


def daily_close_last_trade(spark: SparkSession, root: str) -> DataFrame:
    """Close per day, symbol and exchange: the price of its last trade."""
    return analytics.daily_close(corrected_trades(spark, root), price=analytics.CLOSE_BY_LAST_TRADE)


def last_value_full_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade with the final moving average of its day, symbol and exchange."""
    ma = staged(trades_with_average(spark, root))
    closes = analytics.daily_close(ma).withColumnRenamed("last_pr", "day_last_mov_avg")
    final = closes.select(*[F.col(c).alias(f"__{c}") for c in GROUP], "day_last_mov_avg")
    same = [ma[c].eqNullSafe(final[f"__{c}"]) for c in GROUP]  # trades without a day have a final average too
    return ma.join(final, same).select(*KEY, "mov_avg_pr", "day_last_mov_avg")


def union_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Corrected quotes and trades stacked into the 12-column padded timeline."""
    t = analytics.quote_trade_timeline(
        corrected_quotes(spark, root), trades_with_average(spark, root), trade_seq=False
    )
    return t.select(
        "trade_dt",
        "rec_type",
        "symbol",
        "event_tm",
        "event_seq_nb",
        "exchange",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        "trade_pr",
        "mov_avg_pr",
    )


def forward_fill_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every timeline row with the last trade price and average at or before it."""
    quotes, ma = corrected_quotes(spark, root), staged(trades_with_average(spark, root))
    filled = analytics.fill_timeline(quotes, ma)
    return filled.select(
        "trade_dt",
        "rec_type",
        "symbol",
        "exchange",
        "event_tm",
        "event_seq_nb",
        F.col("last_trade_pr").cast("decimal(18,4)").alias("last_trade_pr"),
        "last_mov_avg_pr",
    )


def asof_quote_trade(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected quote with the last trade at or before it on its venue and day."""
    quotes, ma = corrected_quotes(spark, root), staged(trades_with_average(spark, root))
    enriched = analytics.enrich_quotes(quotes, ma, None)
    return enriched.select(*QUOTE_ANALYTICS_COLUMNS[:11])


def join_prior_close(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected quote with the previous calendar day's close and the movement from it."""
    closes = analytics.next_day_close(analytics.daily_close(trades_with_average(spark, root)))
    return analytics.attach_close(corrected_quotes(spark, root), closes)


def join_prior_close_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The prior-close join on symbol only: one row per quote and exchange with a close."""
    closes = analytics.next_day_close(analytics.daily_close(trades_with_average(spark, root)))
    return analytics.attach_close_by_symbol(corrected_quotes(spark, root), closes)


def prior_trading_day_close(spark: SparkSession, root: str) -> DataFrame:
    """Per day, symbol and exchange with quotes: the latest earlier close and its date."""
    closes = analytics.daily_close(trades_with_average(spark, root))
    return analytics.prior_trading_day_close(corrected_quotes(spark, root), closes)


def enriched_quotes(spark: SparkSession, root: str, prior: str = "calendar") -> DataFrame:
    """The 13-column enriched quotes of every day.

    ``prior="calendar"`` measures movement from the previous calendar day's
    close (so Mondays have none); ``prior="trading"`` from the latest earlier
    day with trades.
    """
    quotes = corrected_quotes(spark, root)
    if prior == "trading":
        # The quotes also give the days that need a prior close.
        quotes = staged(quotes)
    ma = staged(trades_with_average(spark, root))
    closes = analytics.daily_close(ma)
    if prior == "calendar":
        close = analytics.next_day_close(closes)
    elif prior == "trading":
        close = analytics.prior_trading_day_close(quotes, closes).select(
            *GROUP, F.col("prior_close").alias("close_pr")
        )
    else:
        raise ValueError(f"prior must be 'calendar' or 'trading', not {prior!r}")
    return analytics.enrich_quotes(quotes, ma, close)


def quote_analytics_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes of every day against the previous calendar day's close."""
    return enriched_quotes(spark, root, prior="calendar")


def quote_analytics_prior_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes against the latest earlier day with trades (Mondays use Friday)."""
    return enriched_quotes(spark, root, prior="trading")


def enriched_quotes_of_days(
    spark: SparkSession, root: str, first: date, last: date, with_close: bool = True, prior: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Enriched quotes of the days ``first`` to ``last``, reading only those days and the day before.

    Returns ``(enriched, closes)``: ``closes`` are each day's previous
    calendar-day closes, filed under the day they apply to.  With
    ``with_close=False`` the movements are left NULL (the closes are still
    returned).  ``prior`` names another date whose closes apply to all days.
    """
    days = {"first": first, "last": last}
    before = prior or first - timedelta(days=1)
    trades = views.query(
        spark,
        "SELECT * FROM {trades} WHERE trade_dt BETWEEN :first AND :last OR trade_dt = :before",
        {**days, "before": before},
        trades=corrected_trades(spark, root),
    )
    quotes = views.query(
        spark, "SELECT * FROM {quotes} WHERE trade_dt BETWEEN :first AND :last", days, quotes=corrected_quotes(spark, root)
    )
    ma = staged(analytics.with_moving_average(trades))
    closes = analytics.daily_close(ma)
    if prior is None:
        closes = analytics.next_day_close(closes).where(F.col("trade_dt").between(first, last))
    else:
        span = (last - first).days + 1
        closes = analytics.close_of_date(closes, prior, [first + timedelta(days=n) for n in range(span)])
    in_range = ma.where(F.col("trade_dt").between(first, last))
    enriched = analytics.enrich_quotes(quotes, in_range, closes if with_close else None)
    return enriched, closes


def enriched_quotes_of_day(
    spark: SparkSession, root: str, day: date, with_close: bool = True, prior: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Enriched quotes of ``day`` and the closes of ``prior`` (else the day before), reading only these two days."""
    return enriched_quotes_of_days(spark, root, day, day, with_close, prior)


def quote_analytics_of_day(
    spark: SparkSession, root: str, day: date, out: str, prior: date | None = None
) -> DataFrame:
    """The daily job: enrich the quotes of ``day`` and replace ``day`` under ``out``.

    Movements are measured from the closes of ``prior``, by default the day
    before (on a Monday, name the Friday).  Only these two days are read; the
    write replaces the ``date=day`` partition and leaves other dates.  Returns
    the written day read back.
    """
    enriched, _ = enriched_quotes_of_day(spark, root, day, prior=prior)
    storage.write_quote_analytics(enriched, out)
    schema = enriched.schema
    return storage.read_quote_analytics(spark, out, schema, [day]).select(*QUOTE_ANALYTICS_COLUMNS)


def quote_analytics(spark: SparkSession, root: str) -> DataFrame:
    """The flagship daily job for the report day, written under a date-partitioned folder."""
    return quote_analytics_of_day(spark, root, REPORT_DAY, run_folder(spark, "quote_analytics"))


def quote_analytics_symbol_join(spark: SparkSession, root: str) -> DataFrame:
    """The report day's enrichment with the close joined on symbol only (a quote repeats per exchange with a close)."""
    asof, close = enriched_quotes_of_day(spark, root, REPORT_DAY, with_close=False)
    joined = asof.drop("bid_pr_mv", "ask_pr_mv").join(
        close.select("trade_dt", "symbol", "close_pr"), ["trade_dt", "symbol"], "left"
    )
    return joined.select(
        *QUOTE_ANALYTICS_COLUMNS[:11],
        analytics.movement("bid_pr").alias("bid_pr_mv"),
        analytics.movement("ask_pr").alias("ask_pr_mv"),
    )


# The range reported by the multi-day query.
REPORT_RANGE = (date(2025, 6, 9), date(2025, 6, 11))


def quote_analytics_range(spark: SparkSession, root: str) -> DataFrame:
    """Enriched quotes of the report range in one run, reading only those days and the day before."""
    enriched, _ = enriched_quotes_of_days(spark, root, *REPORT_RANGE)
    return enriched


def sink_quote_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Write all days' enriched quotes under ``date`` partitions and read them back."""
    out = run_folder(spark, "quote_analytics_all_days")
    enriched = quote_analytics_all_days(spark, root)
    storage.write_quote_analytics(enriched, out)
    return storage.read_quote_analytics(spark, out, enriched.schema)


def stage_close_table(spark: SparkSession, root: str) -> DataFrame:
    """Save the daily closes as catalog table ``daily_close``, replacing it, and read it back."""
    closes = daily_close(spark, root).select("trade_dt", "symbol", "exchange", "last_pr")
    path = run_folder(spark, "daily_close_table")
    return storage.stage_table(closes, "daily_close", path)


def spread_at_trade(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade with the prevailing quote, its spread and the trade's side."""
    trades, quotes = corrected_trades(spark, root), staged(corrected_quotes(spark, root))
    return analytics.prevailing_quote(trades, quotes)


def intraday_vwap_30m(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade with the volume-weighted price of its symbol over the last 30 minutes.

    Pooled across exchanges like the moving average; ``vwap_30m`` is
    ``sum(trade_pr * trade_size) / sum(trade_size)`` over ``[t - 30 min, t]``.
    """
    from tickline.operators.timeseries import moving_average

    trades = corrected_trades(spark, root)
    vwap = moving_average(trades, "trade_pr", ["trade_dt", "symbol"], "event_tm", out="vwap_30m", weight="trade_size")
    return vwap.select(*KEY, "trade_pr", "trade_size", "vwap_30m")
