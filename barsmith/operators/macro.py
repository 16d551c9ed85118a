"""Economic series with vintages, and their use next to market returns.

Every value is used only as it was known on a market date: a vintage row
becomes usable on max(vintage_date, obs_date).  Knowing only grows with time,
so "known at d" is a running maximum of (obs_date, vintage_date, value) over
rows ordered by when they became usable -- an as-of join done as a union with
the market dates and one window per series, with no range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div
from barsmith.operators.returns import monthly_bars, nonnull_returns
from barsmith.schema import TRADING_DAYS

SQRT_YEAR = TRADING_DAYS ** 0.5


def latest_vintage(econ: DataFrame) -> DataFrame:
    """Latest and first released value of each observation, with vintages and revision."""
    rows = econ.dropDuplicates()
    per = rows.groupBy("series_id", "obs_date").agg(
        F.max_by("value", "vintage_date").alias("value"),
        F.min_by("value", "vintage_date").alias("first_value"),
        F.count_distinct("vintage_date").alias("n_vintages"),
    )
    return per.withColumn("revision", F.col("value") - F.col("first_value"))


def market_dates(clean: DataFrame) -> DataFrame:
    return clean.select("date").distinct()


def point_in_time(econ: DataFrame, dates: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Value of each series known on each market date (no look-ahead).

    Known at d: among rows with vintage_date <= d, obs_date <= d and a value,
    the latest obs_date, then the latest vintage.  The list of series is small
    configuration data; market dates are expanded to one row per series with a
    narrow ``explode`` rather than a join.
    """
    rows = econ.dropDuplicates().where(F.col("value").isNotNull())
    if series is not None:
        rows = rows.where(F.col("series_id").isin(series))
    else:
        series = sorted(r[0] for r in rows.select("series_id").distinct().collect())
    if not series:
        return dates.sparkSession.createDataFrame([], "series_id string, date date, obs_date date, value double")
    known = rows.select(
        "series_id",
        F.greatest("vintage_date", "obs_date").alias("date"),
        F.lit(0).alias("_kind"),
        F.struct("obs_date", "vintage_date", "value").alias("_v"),
    )
    probes = dates.select(
        F.explode(F.array(*[F.lit(s) for s in series])).alias("series_id"),
        "date",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<obs_date:date,vintage_date:date,value:double>").alias("_v"),
    )
    w = Window.partitionBy("series_id").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = known.unionByName(probes).withColumn("_known", F.max("_v").over(w))
    return asof.where((F.col("_kind") == 1) & F.col("_known").isNotNull()).select(
        "series_id", "date", F.col("_known.obs_date").alias("obs_date"), F.col("_known.value").alias("value")
    )


def bars_with_macro(clean: DataFrame, econ: DataFrame) -> DataFrame:
    wanted = {"RATE_POLICY": "policy_rate", "YIELD_10Y": "yield_10y", "CPI_INDEX": "cpi"}
    pit = point_in_time(econ, market_dates(clean), list(wanted))
    wide = pit.groupBy("date").agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(c) for s, c in wanted.items()]
    )
    return clean.select("ticker", "date", "close", "adj_close").join(F.broadcast(wide), "date", "left").select(
        "ticker", "date", "close", "adj_close", *wanted.values()
    )


def sharpe_ratio(clean: DataFrame, econ: DataFrame, rate_series: str = "RATE_POLICY") -> DataFrame:
    rate = point_in_time(econ, market_dates(clean), [rate_series]).select(
        "date", (F.col("value") / 100.0 / TRADING_DAYS).alias("_rf")
    )
    ex = nonnull_returns(clean).join(F.broadcast(rate), "date").withColumn("_ex", F.col("ret") - F.col("_rf"))
    per = ex.groupBy("ticker", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_ex").alias("_m"), F.stddev_samp("_ex").alias("_s")
    )
    ok = (F.col("n") >= 2) & (F.col("_s") != 0)
    return per.select("ticker", "year", "n", F.when(ok, F.col("_m") / F.col("_s") * SQRT_YEAR).alias("sharpe"))


def rate_regimes(clean: DataFrame, econ: DataFrame, lag: int = 63, rate_series: str = "RATE_POLICY") -> DataFrame:
    """Rising / falling / flat policy rate versus ``lag`` market dates earlier.

    Market dates are numbered per year in parallel (see ``number_dates``), so
    "63 market dates earlier" is an equi join on the number.
    """
    from barsmith.operators.calendar import number_dates

    dates = market_dates(clean)
    numbered = number_dates(dates)
    rate = point_in_time(econ, dates, [rate_series]).select("date", F.col("value").alias("rate"))
    cur = numbered.join(rate, "date", "left")
    past = cur.select((F.col("idx") + lag).alias("idx"), F.col("rate").alias("past_rate"))
    both = cur.join(past, "idx", "left")
    regime = (
        F.when(F.col("rate") > F.col("past_rate"), F.lit("rising"))
        .when(F.col("rate") < F.col("past_rate"), F.lit("falling"))
        .when(F.col("rate") == F.col("past_rate"), F.lit("flat"))
    )
    return both.select("date", regime.alias("regime")).where(F.col("regime").isNotNull())


def returns_by_rate_regime(clean: DataFrame, econ: DataFrame) -> DataFrame:
    regimes = F.broadcast(rate_regimes(clean, econ))
    per = nonnull_returns(clean).join(regimes, "date").groupBy("ticker", "regime").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("_s")
    )
    return per.select("ticker", "regime", "n", "mean_ret", F.when(F.col("n") >= 2, F.col("_s") * SQRT_YEAR).alias("vol"))


def monthly_returns(clean: DataFrame) -> DataFrame:
    """Month-over-month return of month-end adjusted closes (previous calendar month only)."""
    mb = monthly_bars(clean).select("ticker", "month", "adj_close")
    prev = mb.select("ticker", F.add_months("month", 1).alias("month"), F.col("adj_close").alias("_prev"))
    return mb.join(prev, ["ticker", "month"], "left").select(
        "ticker", "month", (F.col("adj_close") / F.col("_prev") - 1).alias("ret")
    )


def monthly_series_changes(econ: DataFrame) -> DataFrame:
    lv = latest_vintage(econ.where(F.col("frequency") == "M")).select(
        "series_id", F.col("obs_date").alias("month"), "value"
    )
    prev = lv.select("series_id", F.add_months("month", 1).alias("month"), F.col("value").alias("_prev"))
    return lv.join(prev, ["series_id", "month"], "left").select(
        "series_id", "month", (safe_div(F.col("value"), F.col("_prev")) - 1).alias("change")
    )


def macro_correlation(clean: DataFrame, econ: DataFrame, min_n: int = 12) -> DataFrame:
    """Correlation of monthly ticker returns with monthly changes of each monthly series.

    The series side has one row per series and month (bounded by history
    length and the configured series), so it is broadcast and joined on month.
    A ticker and series without a common month have n = 0.
    """
    series = [r[0] for r in econ.where(F.col("frequency") == "M").select("series_id").distinct().collect()]
    pairs = clean.select("ticker").distinct().select("ticker", F.explode(F.array(*map(F.lit, series)).cast("array<string>")).alias("series_id"))
    rets = monthly_returns(clean)
    changes = F.broadcast(monthly_series_changes(econ))
    both = rets.join(changes, "month").where(F.col("ret").isNotNull() & F.col("change").isNotNull())
    per = both.groupBy("ticker", "series_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("ret", "change").alias("_cov"),
        F.var_samp("ret").alias("_vr"),
        F.var_samp("change").alias("_vc"),
    )
    ok = (F.col("n") >= min_n) & (F.col("_vr") != 0) & (F.col("_vc") != 0)
    corr = per.select("ticker", "series_id", "n", F.when(ok, F.col("_cov") / F.sqrt(F.col("_vr") * F.col("_vc"))).alias("corr"))
    return pairs.join(corr, ["ticker", "series_id"], "left").na.fill({"n": 0})


def market_regime_clusters(clean: DataFrame, econ: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Cluster monthly indicator vectors with k-means, then summarise returns per regime.

    Features per month: the latest-vintage level of each monthly series,
    standardised.  Months missing any series are not clustered.  Output: one
    row per ticker and learned regime with the number of months, the mean and
    the annualised volatility of monthly returns, and the regime's size.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    lv = latest_vintage(econ.where(F.col("frequency") == "M")).where(F.col("value").isNotNull())
    series = sorted(r[0] for r in lv.select("series_id").distinct().collect())
    months = lv.groupBy(F.col("obs_date").alias("month")).agg(
        *[F.max(F.when(F.col("series_id") == s, F.col("value"))).alias(s) for s in series]
    ).dropna()
    vec = VectorAssembler(inputCols=series, outputCol="_raw").transform(months)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="regime").fit(scaled)
    regimes = model.transform(scaled).select("month", F.col("regime").cast("int").alias("regime"))
    sizes = regimes.groupBy("regime").agg(F.count(F.lit(1)).alias("regime_months"))
    rets = monthly_returns(clean).where(F.col("ret").isNotNull())
    per = rets.join(F.broadcast(regimes), "month").groupBy("ticker", "regime").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.avg("ret").alias("mean_monthly_ret"),
        (F.stddev_samp("ret") * (12 ** 0.5)).alias("ann_vol"),
    )
    return per.join(F.broadcast(sizes), "regime").select(
        "ticker", "regime", "regime_months", "n_months", "mean_monthly_ret", "ann_vol"
    )


def release_lags(econ: DataFrame) -> DataFrame:
    """Per series: how long after its period an observation is first and last released.

    Identical rows count once.  For each observation, first_lag and last_lag
    are the days from obs_date to its earliest and latest vintage_date.  One
    row per series: n_obs, min / median / max first_lag, max last_lag, and
    n_revised (observations with more than one vintage).
    """
    per_obs = econ.dropDuplicates().groupBy("series_id", "obs_date").agg(
        F.max("frequency").alias("frequency"),
        F.datediff(F.min("vintage_date"), F.col("obs_date")).alias("first_lag"),
        F.datediff(F.max("vintage_date"), F.col("obs_date")).alias("last_lag"),
        F.count_distinct("vintage_date").alias("_n_vintages"),
    )
    return per_obs.groupBy("series_id").agg(
        F.max("frequency").alias("frequency"),
        F.count(F.lit(1)).alias("n_obs"),
        F.min("first_lag").alias("first_lag_min"),
        F.percentile("first_lag", 0.5).alias("first_lag_median"),
        F.max("first_lag").alias("first_lag_max"),
        F.max("last_lag").alias("last_lag_max"),
        F.count_if(F.col("_n_vintages") > 1).alias("n_revised"),
    )
