"""Performance relative to a benchmark ticker.

The benchmark's return series has one row per market date (bounded by the
calendar, not by data volume), so it is broadcast to every task and joined on
date without shuffling the other tickers' returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.returns import nonnull_returns
from barsmith.schema import DEFAULT_BENCHMARK


def common_returns(clean: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Non-null returns of each other ticker on dates the benchmark has one too."""
    rets = nonnull_returns(clean)
    bench = rets.where(F.col("ticker") == benchmark).select("date", F.col("ret").alias("bench_ret"))
    return (
        rets.where(F.col("ticker") != benchmark)
        .join(F.broadcast(bench), "date")
        .select("ticker", "date", "ret", "bench_ret")
    )


def excess_returns(clean: DataFrame, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    return common_returns(clean, benchmark).withColumn("excess", F.col("ret") - F.col("bench_ret"))


def beta_to_benchmark(clean: DataFrame, benchmark: str = DEFAULT_BENCHMARK, min_n: int = 20) -> DataFrame:
    per = common_returns(clean, benchmark).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("ret", "bench_ret").alias("_cov"),
        F.var_samp("bench_ret").alias("_vb"),
        F.var_samp("ret").alias("_vt"),
    )
    ok = (F.col("n") >= min_n) & (F.col("_vb") != 0) & (F.col("_vt") != 0)
    return per.select(
        "ticker", "n", F.when(ok, F.col("_cov") / F.col("_vb")).alias("beta"), F.when(ok, F.col("_cov") / F.sqrt(F.col("_vb") * F.col("_vt"))).alias("corr")
    )


def rolling_beta(clean: DataFrame, benchmark: str = DEFAULT_BENCHMARK, n: int = 63) -> DataFrame:
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    cov = F.covar_samp("ret", "bench_ret").over(w)
    var = F.var_samp("bench_ret").over(w)
    cnt = F.count(F.lit(1)).over(w)
    return common_returns(clean, benchmark).select(
        "ticker", "date", F.when((cnt == n) & (var != 0), cov / var).alias(f"beta_{n}")
    )
