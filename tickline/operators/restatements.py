"""Enriched quotes as they were published, beside what later corrections made of them.

A day is published on its own evening, from what had arrived by then.  Both
the published and the final values measure movements from the same earlier
day, the latest that had trades when the day was published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.operators.analytics import KIND_QUOTE, KIND_TRADE, asof_trades, movement, with_bins
from tickline.operators.timeseries import BUCKET_MINUTES, carry_forward
from tickline.schemas import GROUP, KEY, QUOTE_PAYLOAD

RESTATED = ["bid_pr", "ask_pr", "last_trade_pr", "last_mov_avg_pr", "bid_pr_mv", "ask_pr_mv"]
VALUES_AT = ("pub", "fin")


def arrived_by(events: DataFrame, day: str = "trade_dt") -> DataFrame:
    """The rows of ``events`` that had arrived by the evening of ``day``; a row without an arrival time had not."""
    return events.where(F.to_date("arrival_tm") <= F.col(day))


def prior_days(events: DataFrame) -> dict[date, date]:
    """For each trading day of ``events`` the latest earlier one with a trade that had arrived by its evening.

    Days without such a day are left out.  One row per trading day reaches Spark's driver.
    """
    arrival = F.min(F.when(F.col("partition") == "T", F.to_date("arrival_tm")))
    days = events.where(F.col("partition").isin("T", "Q") & F.col("trade_dt").isNotNull()).groupBy("trade_dt").agg(arrival.alias("first"))
    found = {row["trade_dt"]: row["first"] for row in days.collect()}
    known = {day: [d for d, first in found.items() if d < day and first is not None and first <= day] for day in found}
    return {day: max(earlier) for day, earlier in known.items() if earlier}


def filed_under_next(rows: DataFrame, prior: dict[date, date]) -> DataFrame:
    """The rows of each day in ``prior``'s values, with the day that measures from it as their ``trade_dt``.

    A day from which several others measure gives its rows to each.
    """
    following: dict[date, list[date]] = {}
    for day, earlier in prior.items():
        following.setdefault(earlier, []).append(day)
    days = rows.sparkSession.createDataFrame(
        [(earlier, day) for earlier, later in following.items() for day in later], "trade_dt date, next_dt date"
    )
    wanted = rows.where(F.col("trade_dt").isin(list(following)))
    # One row per trading day is broadcast, however many trades there are.
    return wanted.join(F.broadcast(days), "trade_dt").withColumn("trade_dt", F.col("next_dt")).drop("next_dt")


def both_versions(events: DataFrame) -> DataFrame:
    """One row per quote of ``events`` with its version as published (``pub``, NULL if none had arrived) and final (``fin``).

    Each is the latest version by arrival, then the one with the greatest payload.
    Quotes of one time bin of a series come out together, as ``restatements`` needs them next.
    """
    version = F.struct("arrival_tm", *QUOTE_PAYLOAD)
    in_time = F.coalesce(F.to_date("arrival_tm") <= F.col("trade_dt"), F.lit(False))
    quotes = events.where(F.col("partition") == "Q").select(
        *KEY, F.lit(KIND_QUOTE).alias("__kind"), F.when(in_time, version).alias("pub"), F.when(~in_time, version).alias("late")
    )
    # A version is shuffled as one of the two, never as both.
    dealt = with_bins(quotes, BUCKET_MINUTES).repartition(*GROUP, "__b")
    latest = dealt.groupBy(*KEY, "__b").agg(F.max("pub").alias("pub"), F.max("late").alias("late"))
    return latest.select(*KEY, "pub", F.greatest("pub", "late").alias("fin"))


def restatements(
    quotes: DataFrame, trades: dict[str, DataFrame], closes: dict[str, DataFrame], bucket_minutes: float = BUCKET_MINUTES
) -> DataFrame:
    """One row per quote of ``both_versions`` with its values as published (``pub_``) and final (``fin_``).

    ``trades``, with their moving averages, and the ``closes`` to measure from
    are given for ``pub`` and ``fin``.  All share one timeline, so that quotes
    are shuffled once for both.  ``pub_`` values are NULL for a quote that was
    not published.
    """
    rows = quotes.select(*KEY, F.struct("pub.bid_pr", "pub.ask_pr").alias("pub"), F.struct("fin.bid_pr", "fin.ask_pr").alias("fin"),
                         F.col("pub").isNotNull().alias("published"), F.lit(KIND_QUOTE).alias("__kind"))
    first = []
    for at in VALUES_AT:
        known = asof_trades(trades[at]).select(
            *KEY, F.lit(KIND_TRADE).alias("__kind"), F.col("trade_pr").alias(f"{at}_trade"), F.col("mov_avg_pr").alias(f"{at}_average")
        )
        rows = rows.unionByName(known, allowMissingColumns=True).withColumn(f"{at}_close", F.lit(None).cast("double"))
        first.append(closes[at].select(*GROUP, F.col("last_pr").alias(f"{at}_close")))
    carried = [f"{at}_{c}" for at in VALUES_AT for c in ("trade", "average", "close")]
    starts = first[0].unionByName(first[1], allowMissingColumns=True)
    missing = {c: F.lit(None).cast(rows.schema[c].dataType) for c in carried if c not in starts.columns}
    filled = carry_forward(with_bins(rows, bucket_minutes), carried, GROUP, ["event_tm", "__kind", "event_seq_nb"], starts.withColumns(missing))

    def values(at: str) -> list[Column]:
        # A quote without a time has no trade at or before it.
        timed = F.col("event_tm").isNotNull()
        found = [F.col(f"{at}.bid_pr"), F.col(f"{at}.ask_pr"), F.when(timed, F.col(f"last_{at}_trade")), F.when(timed, F.col(f"last_{at}_average"))]
        found += [movement(f"{at}.{c}", f"last_{at}_close") for c in ("bid_pr", "ask_pr")]
        given = F.col("published") if at == "pub" else F.lit(True)
        return [F.when(given, value).alias(f"{at}_{c}") for value, c in zip(found, RESTATED)]

    return filled.where(F.col("__kind") == KIND_QUOTE).select(*KEY, "published", *values("pub"), *values("fin"))
