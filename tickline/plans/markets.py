"""Named queries over the quotes of all exchanges together, and over sliding prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import analytics, corrections, markets, restatements
from tickline.operators.lead_lag import lead_lag, midpoint_changes
from tickline.operators.timeseries import moving_extremes
from tickline.plans.common import corrected_quotes, corrected_trades, landed, staged
from tickline.schemas import KEY


def consolidated_best_quote(spark: SparkSession, root: str) -> DataFrame:
    """The best bid and ask over all exchanges at every moment at which a quote changed."""
    return markets.best_quotes(staged(corrected_quotes(spark, root)))


def trading_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each exchange's trades were from the market-wide midpoint, at once and five minutes later."""
    return markets.trading_costs(staged(corrected_trades(spark, root)), staged(consolidated_best_quote(spark, root)))


def time_weighted_spread(spark: SparkSession, root: str) -> DataFrame:
    """The mean spread of every half hour per symbol and exchange, weighted by how long each quote stood."""
    return markets.time_weighted_spreads(corrected_quotes(spark, root))


def high_low_30m(spark: SparkSession, root: str) -> DataFrame:
    """Every corrected trade with the highest and lowest price of its symbol over the last 30 minutes."""
    trades = staged(corrected_trades(spark, root).select(*KEY, "trade_pr"))
    return moving_extremes(trades, "trade_pr", ["trade_dt", "symbol"], "event_tm", high="high_pr", low="low_pr")


def exchange_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """How price changes of one exchange correlate with another's at several time shifts, per symbol."""
    return lead_lag(staged(midpoint_changes(corrected_quotes(spark, root))))


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every quote as published on its own evening, beside its values after all later corrections."""
    events = landed(spark, root).where("trade_dt IS NOT NULL")
    prior = restatements.prior_days(events)

    def averaged(rows: DataFrame) -> DataFrame:
        # Trades of the same minutes stay together, so that the average's time bins are summed up before they are shuffled.
        dealt = corrections.in_day_order(rows.where(F.col("partition") == "T"))
        return analytics.with_moving_average(corrections.correct_trades(dealt).select(*KEY, "trade_pr"))

    trades = {"pub": staged(averaged(restatements.arrived_by(events))), "fin": staged(averaged(events))}
    # A published close knows what had arrived by the day that measures from it, which is more than its own day published.
    known = restatements.arrived_by(restatements.filed_under_next(events, prior))
    closes = {
        "pub": analytics.daily_close(averaged(known)),
        "fin": restatements.filed_under_next(analytics.daily_close(trades["fin"]), prior),
    }
    return restatements.restatements(staged(restatements.both_versions(events)), trades, closes)
