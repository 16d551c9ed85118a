"""Return and risk analytics over the stored bars.

Every analytic starts from *clean bars*: distinct stored rows, with a
(date, ticker) held by differing rows dropped entirely and non-positive
adjusted closes dropped.  Clean bars have one row per (ticker, date), so a
ticker's series is bounded by the trading calendar (about 252 rows a year)
whatever the table's size; per-ticker windows therefore never hold more than
one history, and data volume grows with the number of tickers, which spreads
over partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schema import TRADING_DAYS

VALUE_COLS = ["open", "high", "low", "close", "adj_close", "volume"]
SQRT_YEAR = math.sqrt(TRADING_DAYS)


def clean_bars(stored: DataFrame) -> DataFrame:
    """One row per (ticker, date) whose stored rows all agree and adj_close > 0.

    One aggregation (with map-side partial aggregation) replaces distinct plus
    a second grouping: a key's rows agree exactly when every column's minimum
    equals its maximum.
    """
    agg = stored.groupBy("ticker", "date").agg(
        *[F.min(c).alias(c) for c in VALUE_COLS], *[F.max(c).alias(f"_hi_{c}") for c in VALUE_COLS]
    )
    agree = None
    for c in VALUE_COLS:
        term = F.col(c).eqNullSafe(F.col(f"_hi_{c}"))
        agree = term if agree is None else agree & term
    return agg.where(agree & (F.col("adj_close") > 0)).select("ticker", "date", *VALUE_COLS)


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def daily_returns(clean: DataFrame, *more: str) -> DataFrame:
    """Return of each bar since the ticker's one before; ``more`` names further columns to keep."""
    w = _by_ticker()
    prev_adj = F.lag("adj_close").over(w)
    return clean.select(
        "ticker",
        "date",
        "adj_close",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("adj_close") / prev_adj - 1).alias("ret"),
        *more,
    )


def nonnull_returns(clean: DataFrame) -> DataFrame:
    return daily_returns(clean).where(F.col("ret").isNotNull())


def cumulative_returns(clean: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticker")
    return clean.select(
        "ticker",
        "date",
        F.min("date").over(w).alias("first_date"),
        (F.col("adj_close") / F.min_by("adj_close", "date").over(w) - 1).alias("cum_ret"),
    )


def annualized_returns(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"),
        (F.max_by("adj_close", "date") / F.min_by("adj_close", "date") - 1).alias("total_ret"),
    )
    ann = F.when(
        F.col("n_dates") >= 2,
        F.pow(1 + F.col("total_ret"), F.lit(float(TRADING_DAYS)) / (F.col("n_dates") - 1)) - 1,
    )
    return per.withColumn("ann_ret", ann)


def volatility(clean: DataFrame) -> DataFrame:
    rets = nonnull_returns(clean)
    return rets.groupBy("ticker", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("ret").alias("mean_ret"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("ret") * SQRT_YEAR).alias("vol"),
    )


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per ticker, with peak and trough dates.

    One shuffle: the running maximum, the trough search and the final
    aggregation all share the partitioning by ticker.
    """
    run = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("ticker")
    df = clean.select("ticker", "date", "adj_close").withColumn("_peak", F.max("adj_close").over(run))
    df = df.withColumn("_dd", F.col("adj_close") / F.col("_peak") - 1)
    df = df.withColumn("_trough", F.min(F.struct("_dd", "date", "_peak")).over(whole))
    trough = F.col("_trough")
    at_peak = (F.col("date") <= trough["date"]) & (F.col("adj_close") == trough["_peak"])
    return df.groupBy("ticker").agg(
        F.min(trough["_dd"]).alias("max_drawdown"),
        F.min(F.when(at_peak, F.col("date"))).alias("peak_date"),
        F.min(trough["date"]).alias("trough_date"),
    )


def rolling_returns(clean: DataFrame) -> DataFrame:
    w = _by_ticker()
    return clean.select(
        "ticker",
        "date",
        *[(F.col("adj_close") / F.lag("adj_close", n).over(w) - 1).alias(f"ret_{n}") for n in (21, 63, 252)],
    )


def rolling_volatility(clean: DataFrame, n: int = 63) -> DataFrame:
    w = _by_ticker().rowsBetween(-(n - 1), 0)
    return nonnull_returns(clean).select(
        "ticker",
        "date",
        F.when(F.count("ret").over(w) == n, F.stddev_samp("ret").over(w) * SQRT_YEAR).alias(f"vol_{n}"),
    )


def monthly_bars(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.max_by("adj_close", "date").alias("adj_close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def top_movers(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k largest daily returns per date (ties by ticker, binary order).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each task ships at most k rows per date.
    """
    w = Window.partitionBy("date").orderBy(F.col("ret").desc(), F.col("ticker").asc())
    ranked = nonnull_returns(clean).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("date", F.col("rank").cast("int"), "ticker", "ret")


def volume_leaders(clean: DataFrame, k: int = 10) -> DataFrame:
    monthly = clean.groupBy(F.trunc("date", "month").alias("month"), "ticker").agg(
        F.sum("volume").cast("bigint").alias("volume")
    )
    w = Window.partitionBy("month").orderBy(F.col("volume").desc(), F.col("ticker").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("month", F.col("rank").cast("int"), "ticker", "volume")


def ewma_volatility(clean: DataFrame, decay: float = 0.94) -> DataFrame:
    """Recursive EWMA variance v_t = decay v_(t-1) + (1 - decay) r_t^2, v_1 = r_1^2.

    The recursion runs per ticker with Arrow-batched pandas inside the task
    (one ticker's returns, bounded by the calendar); Spark shuffles tickers.
    The per-ticker function is self-contained, so it is shipped to Python
    workers by value and needs no installed copy of this package there.
    """
    alpha = 1.0 - decay
    days = float(TRADING_DAYS)

    def per_ticker(pdf):
        import pandas

        pdf = pdf.sort_values("date")
        var = (pdf["ret"] ** 2).ewm(alpha=alpha, adjust=False).mean()
        return pandas.DataFrame({"ticker": pdf["ticker"], "date": pdf["date"], "ewma_vol": (days * var) ** 0.5})

    rets = nonnull_returns(clean).select("ticker", "date", "ret")
    return rets.groupBy("ticker").applyInPandas(per_ticker, schema="ticker string, date date, ewma_vol double")


def return_outliers(clean: DataFrame, lookback: int = 63, threshold: float = 5.0) -> DataFrame:
    w = _by_ticker().rowsBetween(-lookback, -1)
    stats = nonnull_returns(clean).select(
        "ticker",
        "date",
        "ret",
        F.count("ret").over(w).alias("_n"),
        F.avg("ret").over(w).alias("_m"),
        F.stddev_samp("ret").over(w).alias("_s"),
    )
    scored = stats.where((F.col("_n") == lookback) & (F.col("_s") > 0)).withColumn(
        "z", (F.col("ret") - F.col("_m")) / F.col("_s")
    )
    return scored.where(F.abs("z") > threshold).select("ticker", "date", "ret", "z")


QUANTILES = [0.01, 0.05, 0.50, 0.95, 0.99]


def return_quantiles_approx(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per ticker (Greenwald-Khanna sketches, merged map-side)."""
    q = F.percentile_approx("ret", QUANTILES, accuracy)
    per = nonnull_returns(clean).groupBy("ticker").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["q01", "q05", "q50", "q95", "q99"]
    return per.select("ticker", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def drawdown_episodes(clean: DataFrame) -> DataFrame:
    """Every peak-to-recovery episode per ticker.

    A peak is a date whose adjusted close is at or above every earlier one; an
    episode runs from a peak to the day before the next peak.  Episodes that
    fell below the peak are reported with their trough (earliest lowest point),
    depth (trough / peak - 1) and recovery date (the next peak; NULL while the
    price has not regained the peak).  All windows are per ticker (a series
    bounded by the calendar), sharing one shuffle.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    df = clean.select("ticker", "date", "adj_close").withColumn(
        "_is_peak", F.coalesce(F.col("adj_close") >= F.max("adj_close").over(before), F.lit(True))
    )
    df = df.withColumn("_episode", F.sum(F.col("_is_peak").cast("int")).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    episodes = df.groupBy("ticker", "_episode").agg(
        F.min("date").alias("peak_date"),
        F.min_by("adj_close", "date").alias("peak_adj_close"),
        F.min(F.struct("adj_close", "date")).alias("_trough"),
    )
    nxt = Window.partitionBy("ticker").orderBy("_episode")
    return (
        episodes.withColumn("recovery_date", F.lead("peak_date").over(nxt))
        .select(
            "ticker",
            "peak_date",
            "peak_adj_close",
            F.col("_trough.date").alias("trough_date"),
            (F.col("_trough.adj_close") / F.col("peak_adj_close") - 1).alias("depth"),
            "recovery_date",
        )
        .where(F.col("depth") < 0)
    )


def liquidity_screen(clean: DataFrame, n: int = 63, threshold: float = 1_000_000.0) -> DataFrame:
    """Trailing ``n``-bar average traded value (close x volume) per ticker and date.

    ``illiquid`` is true when the average is below ``threshold``; both are NULL
    while fewer than ``n`` bars exist.
    """
    w = _by_ticker().rowsBetween(-(n - 1), 0)
    value = F.col("close") * F.col("volume")
    full = F.count(F.lit(1)).over(w) == n
    avg = F.when(full, F.avg(value).over(w))
    return clean.select("ticker", "date", avg.alias(f"avg_value_{n}")).withColumn(
        "illiquid", F.col(f"avg_value_{n}") < F.lit(threshold)
    )
