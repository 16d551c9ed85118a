"""What portfolios earned besides price changes still open: dividends received and gains realized by sales."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null
from barsmith.operators.corporate import valid_actions
from barsmith.operators.portfolio import valid_trades

# Holdings and lots of fewer shares than this are rounding residue.
LEAST_SHARES = 0.000001

GAINS_SCHEMA = (
    "trade_id bigint, portfolio_id bigint, ticker string, trade_date date, shares double, matched_shares double, "
    "proceeds double, cost double, gain double"
)


def split_ratios(actions: DataFrame) -> DataFrame:
    """New shares for one old share, per ticker and ex-date of its valid splits with positive counts."""
    splits = valid_actions(actions).where((F.col("kind") == "split") & (F.col("split_from") > 0) & (F.col("split_to") > 0))
    return splits.select("ticker", "ex_date", (F.col("split_to") / F.col("split_from")).alias("ratio"))


def dividend_income(trades: DataFrame, portfolios: DataFrame, actions: DataFrame) -> DataFrame:
    """Income of each portfolio per ticker and dividend during its life; a short position pays.

    Shares of different dates are made comparable by counting them in shares of before the ticker's
    first split. A running sum then gives the holding before each ex-date, counted back in shares of that date.
    A ticker's splits are few, so they travel as one list per ticker.
    """
    splits = split_ratios(actions).groupBy("ticker").agg(F.collect_list(F.struct("ex_date", "ratio")).alias("splits"))

    def shares_for_one(date: str) -> F.Column:
        before = F.filter("splits", lambda s: s["ex_date"] <= F.col(date))
        return F.coalesce(F.aggregate(before, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))

    net = valid_trades(trades).groupBy("portfolio_id", "ticker", "trade_date").agg(F.sum("shares").alias("net"))
    bought = net.join(splits, "ticker", "left").select(
        "portfolio_id", "ticker", F.col("trade_date").alias("date"), F.lit(True).alias("_trade"),
        (F.col("net") / shares_for_one("trade_date")).alias("_old_shares"),
    )
    life = portfolios.select("portfolio_id", "inception_date", "closed_on")
    dividends = valid_actions(actions).where(F.col("kind") == "dividend").join(splits, "ticker", "left").select(
        "ticker", F.col("ex_date").alias("date"), "pay_date", nan_to_null("cash_amount").alias("cash_amount"),
        shares_for_one("ex_date").alias("_per_old"),
    )
    paid = net.select("portfolio_id", "ticker").distinct().join(life, "portfolio_id").join(dividends, "ticker").where(
        (F.col("date") >= F.col("inception_date")) & (F.col("closed_on").isNull() | (F.col("date") < F.col("closed_on")))
    )
    events = paid.drop("inception_date", "closed_on").withColumn("_trade", F.lit(False)).unionByName(bought, True)
    # A dividend sorts before the trades of its ex-date, which come too late for it.
    so_far = Window.partitionBy("portfolio_id", "ticker").orderBy("date", "_trade").rowsBetween(Window.unboundedPreceding, 0)
    held = events.withColumn("shares", F.sum("_old_shares").over(so_far) * F.col("_per_old")).where(~F.col("_trade"))
    return held.where(F.abs("shares") >= LEAST_SHARES).select(
        "portfolio_id", "ticker", F.col("date").alias("ex_date"), "pay_date", "shares",
        (F.col("shares") * F.col("cash_amount")).alias("income"),
    )


def realized_gains(trades: DataFrame, actions: DataFrame) -> DataFrame:
    """Gain or loss of every sale, first bought first sold; splits act before the trades of their ex-date.

    Shares that find no open lot stay unmatched. Amounts that need an unknown price are NULL.
    Each sale depends on what those before it left, so rows are dealt by portfolio and ticker, sorted, and
    read as a stream: memory holds open lots, never a whole history.
    """
    def match_sales(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Matches sales with the oldest lots, over rows sorted by portfolio, ticker and time.

        Only the open lots of the portfolio and ticker at hand are kept, from one batch to the next.
        """
        holding, lots = None, deque()  # a lot: [shares, unit cost]; the cost is NaN where the price is unknown
        for rows in batches:
            sales = []
            for r in rows.itertuples(index=False):
                if (r.portfolio_id, r.ticker) != holding:
                    holding, lots = (r.portfolio_id, r.ticker), deque()
                if r.is_split:
                    for lot in lots:
                        lot[0] *= r.ratio
                        lot[1] /= r.ratio
                elif r.shares > 0:
                    lots.append([r.shares, r.price])
                else:
                    left, cost = -r.shares, 0.0
                    while left > 0 and lots:
                        taken = min(left, lots[0][0])
                        cost += taken * lots[0][1]
                        left -= taken
                        lots[0][0] -= taken
                        if lots[0][0] < LEAST_SHARES:
                            lots.popleft()
                    matched = -r.shares - left
                    proceeds = matched * r.price if matched > 0 else 0.0
                    sales.append((r.trade_id, *holding, r.date, -r.shares, matched, proceeds, cost, proceeds - cost))
            yield pd.DataFrame(sales, columns=[field.split()[0] for field in GAINS_SCHEMA.split(", ")])

    valid = valid_trades(trades)
    booked = valid.select(
        "portfolio_id", "ticker", F.col("trade_date").alias("date"), F.lit(False).alias("is_split"), "executed_at", "trade_id",
        "shares", "price", F.lit(None).cast("double").alias("ratio"),
    )
    splits = valid.select("portfolio_id", "ticker").distinct().join(split_ratios(actions), "ticker").select(
        "portfolio_id", "ticker", F.col("ex_date").alias("date"), F.lit(True).alias("is_split"), "ratio"
    )
    in_order = booked.unionByName(splits, True).withColumn("trade_id", F.coalesce("trade_id", F.lit(0))).repartition(
        "portfolio_id", "ticker"
    ).sortWithinPartitions("portfolio_id", "ticker", "date", F.desc("is_split"), "executed_at", "trade_id")
    return in_order.drop("executed_at").mapInPandas(match_sales, GAINS_SCHEMA)
