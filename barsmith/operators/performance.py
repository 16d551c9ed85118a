"""What investors really gained: after inflation, by when their money went in and out, and with a momentum strategy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import nan_to_null
from barsmith.operators.corporate import rebuild_adj_close
from barsmith.operators.income import dividend_income, split_ratios
from barsmith.operators.portfolio import closes_on, life_dates, valid_trades

#: Annual rates of return that are searched.
LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0


def real_prices(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """(ticker, date, price): closes adjusted for all later dividends and splits, where above 0."""
    return rebuild_adj_close(clean, actions).where("adj_rebuilt > 0").select("ticker", "date", F.col("adj_rebuilt").alias("price"))


def yearly_steps(prices: DataFrame) -> DataFrame:
    """Last price of each ticker and month (counted in months), and that of the same month a year before."""
    number = (F.year("date") * 12 + F.month("date") - 1).alias("number")
    monthly = prices.groupBy("ticker", number).agg(F.max_by("price", "date").alias("price"))
    year_ago = Window.partitionBy("ticker").orderBy("number").rangeBetween(-12, -12)
    return monthly.withColumn("year_ago", F.first("price").over(year_ago))


def month_of(number: F.Column) -> F.Column:
    """First day of a month counted in months."""
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def inflation_adjusted_returns(clean: DataFrame, actions: DataFrame, econ: DataFrame, index: str = "CPI_INDEX") -> DataFrame:
    """One-year returns by month before and after inflation, by the price index as it is known now.

    The inflation of a month is null where the index of either month is missing or not above 0.
    """
    known = econ.where((F.col("series_id") == index) & nan_to_null("value").isNotNull()).groupBy("obs_date").agg(F.max_by("value", "vintage_date").alias("level"))
    levels = known.where("level > 0")
    before = levels.select(F.add_months("obs_date", 12).alias("obs_date"), F.col("level").alias("_before"))
    inflation = levels.join(before, "obs_date").select(F.col("obs_date").alias("month"), (F.col("level") / F.col("_before") - 1).alias("inflation"))
    returns = yearly_steps(real_prices(clean, actions)).where("year_ago IS NOT NULL").select(
        "ticker", month_of(F.col("number")).alias("month"), (F.col("price") / F.col("year_ago") - 1).alias("nominal_return")
    )
    # One row per month: the calendar bounds it.
    return returns.join(F.broadcast(inflation), "month", "left").select(
        "ticker", "month", "nominal_return", "inflation", ((1 + F.col("nominal_return")) / (1 + F.col("inflation")) - 1).alias("real_return")
    )


def prices_on(prices: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe (ticker, date) with the ticker's latest price up to that date."""
    asked = probes.select("ticker", "date").distinct().withColumn("_probe", F.lit(True))
    so_far = Window.partitionBy("ticker").orderBy("date", F.asc_nulls_first("_probe")).rowsBetween(Window.unboundedPreceding, 0)
    both = prices.select("ticker", "date", "price").unionByName(asked, allowMissingColumns=True)
    return both.withColumn("price", F.last("price", ignorenulls=True).over(so_far)).where("_probe").drop("_probe")


def momentum_backtest(clean: DataFrame, actions: DataFrame, held: int = 10, benchmark: str = S.DEFAULT_BENCHMARK) -> DataFrame:
    """A strategy that holds, month by month, the tickers with the best year up to the month before.

    They are bought on a month's first market date and sold on the next one's, or on the last date of all.
    """
    prices = real_prices(clean, actions).checkpoint()
    number = F.year("date") * 12 + F.month("date") - 1
    following = Window.orderBy("number")  # one row per month
    months = prices.groupBy(number.alias("number")).agg(
        F.min("date").alias("bought"), F.max("date").alias("last"), F.count_if(F.col("ticker") == benchmark).alias("_benchmark")
    )
    last = F.max("last").over(Window.partitionBy())
    months = F.broadcast(months.withColumn("sold", F.coalesce(F.lead("bought").over(following), last)).where("_benchmark > 0"))
    scored = yearly_steps(prices).where("year_ago IS NOT NULL").select(
        (F.col("number") + 1).alias("number"), "ticker", (F.col("price") / F.col("year_ago") - 1).alias("score")
    )
    counts = scored.groupBy("number").agg(F.count("*").alias("n_candidates"))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "ticker")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= held).select("number", "ticker", "rank")
    wanted = chosen.unionByName(counts.select("number", F.lit(benchmark).alias("ticker"), F.lit(0).alias("rank"))).join(months, "number").checkpoint()
    known = prices_on(prices, wanted.select("ticker", F.col("bought").alias("date")).union(wanted.select("ticker", "sold"))).checkpoint()
    traded = wanted.join(known.select("ticker", F.col("date").alias("bought"), F.col("price").alias("_in")), ["ticker", "bought"], "left")
    traded = traded.join(known.select("ticker", F.col("date").alias("sold"), F.col("price").alias("_out")), ["ticker", "sold"], "left")
    gain, own = F.col("_out") / F.col("_in") - 1, F.col("rank") > 0
    rows = traded.groupBy("number").agg(
        F.transform(F.array_sort(F.collect_list(F.when(own, F.struct("rank", "ticker")))), lambda x: x["ticker"]).alias("holdings"),
        F.avg(F.when(own, gain)).alias("strategy_return"), F.max(F.when(~own, gain)).alias("benchmark_return"),
    )
    growth = F.product(1 + F.col("strategy_return")).over(following.rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(counts, "number").select(
        month_of(F.col("number")).alias("month"), "n_candidates", "holdings", "strategy_return", "benchmark_return", growth.alias("growth")
    )


def annual_rate(flows: np.ndarray, days: np.ndarray) -> float | None:
    """The rate at which flows, `days` before the end, are worth nothing together; the one nearest 0, None if there is none."""
    def worth(rates: np.ndarray) -> np.ndarray:
        return np.power.outer(1 + rates, days / 365) @ flows

    grid = np.union1d(np.expm1(np.linspace(np.log1p(LOWEST_RATE), np.log1p(HIGHEST_RATE), 4001)), [LOWEST_RATE, 0.0, HIGHEST_RATE])
    grid = grid[(grid >= LOWEST_RATE) & (grid <= HIGHEST_RATE)]
    signs = np.sign(worth(grid))
    roots = list(grid[signs == 0])
    for k in np.flatnonzero(signs[:-1] * signs[1:] < 0):
        low, high = grid[k], grid[k + 1]
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if np.sign(worth(np.array([middle]))[0]) == signs[k] else (low, middle)
        roots.append((low + high) / 2)
    return float(min(roots, key=abs)) if roots else None


def money_weighted_return(trades: DataFrame, portfolios: DataFrame, clean: DataFrame, actions: DataFrame) -> DataFrame:
    """portfolio_id, end_date, end_value, profit and rate of every portfolio that was alive on a market date.

    Money flows at each trade, fees included, at each dividend, and at the end, when all holdings count as sold.
    The rate is sought per portfolio over one sum per day, whose number the calendar bounds.
    """
    ends = life_dates(portfolios, clean.select("date").distinct()).groupBy("portfolio_id").agg(F.max("date").alias("end_date")).checkpoint()
    fees = trades.select("trade_id", "fees")
    booked = valid_trades(trades).join(fees, "trade_id").join(ends, "portfolio_id").where("trade_date <= end_date")
    price, fee = (F.coalesce(nan_to_null(c), F.lit(0.0)) for c in ("price", "fees"))
    splits = split_ratios(actions).groupBy("ticker").agg(F.collect_list(F.struct("ex_date", "ratio")).alias("splits"))
    since = F.filter("splits", lambda s: (s["ex_date"] > F.col("trade_date")) & (s["ex_date"] <= F.col("end_date")))
    grown = F.coalesce(F.aggregate(since, F.lit(1.0), lambda product, s: product * s["ratio"]), F.lit(1.0))
    held = booked.join(splits, "ticker", "left").groupBy("portfolio_id", "ticker", F.col("end_date").alias("date")).agg(F.sum(F.col("shares") * grown).alias("shares"))
    closes = closes_on(clean.join(held.select("ticker").distinct(), "ticker", "left_semi"), ends.select(F.col("end_date").alias("date")))
    values = held.join(closes, ["ticker", "date"]).groupBy("portfolio_id").agg(F.sum(F.col("shares") * nan_to_null("close")).alias("end_value"))
    worth = ends.join(values, "portfolio_id", "left").select("portfolio_id", "end_date", F.coalesce("end_value", F.lit(0.0)).alias("end_value")).checkpoint()
    income = dividend_income(trades, portfolios, actions).join(ends, "portfolio_id").where("ex_date <= end_date")
    flows = booked.select("portfolio_id", F.col("trade_date").alias("date"), (-F.col("shares") * price - fee).alias("flow"), F.lit(1).alias("trades"))
    flows = flows.union(income.select("portfolio_id", "ex_date", F.coalesce(nan_to_null("income"), F.lit(0.0)), F.lit(0)))
    flows = flows.union(worth.select("portfolio_id", "end_date", "end_value", F.lit(0)))
    daily = flows.groupBy("portfolio_id", "date").agg(F.sum("flow").alias("flow"), F.sum("trades").alias("trades"))
    daily = daily.join(worth, "portfolio_id").select("portfolio_id", "flow", "trades", F.datediff("end_date", "date").alias("days"))

    def solve(own: pd.DataFrame) -> pd.DataFrame:
        rate = annual_rate(own["flow"].to_numpy(), own["days"].to_numpy()) if own["trades"].any() else None
        return pd.DataFrame({"portfolio_id": own["portfolio_id"].iloc[:1], "profit": own["flow"].sum(), "rate": pd.Series([rate], own.index[:1], "Float64")})

    solved = daily.groupBy("portfolio_id").applyInPandas(solve, "portfolio_id long, profit double, rate double")
    return worth.join(solved, "portfolio_id").select("portfolio_id", "end_date", "end_value", "profit", "rate")
