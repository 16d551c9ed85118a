"""The dimensional model for dashboards: a daily price fact with a security and a date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.operators.returns import daily_returns
from barsmith.session import checkpoint_root


class MartError(RuntimeError):
    """A dimension key repeats, or a fact has a key that its dimension lacks."""


def security_key(ticker: str = "ticker") -> F.Column:
    """A hash of the ticker, so that a ticker keeps its key in every run without looking up earlier ones."""
    return F.xxhash64(F.col(ticker))


def date_key(date: str = "date") -> F.Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def dim_security(stored: DataFrame, universe: DataFrame) -> DataFrame:
    """Every ticker, listed in the universe or only stored, described by its first universe entry."""
    first = F.min_by(F.struct("display_name", "asset_class", "currency"), "pos")
    listed = universe.groupBy("ticker").agg(first.alias("_entry"), F.lit(True).alias("_listed"))
    tickers = stored.select("ticker").distinct().join(listed, "ticker", "full").where(F.col("ticker").isNotNull())
    return tickers.select(security_key().alias("security_key"), "ticker", "_entry.*", F.col("_listed").isNotNull().alias("listed"))


def dim_date(clean: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last bar; a month's last market date is its month end."""
    market = clean.groupBy(F.trunc("date", "month").alias("_month")).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    span = market.agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")).where(F.col("_lo").isNotNull())
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("date"))
    ends = market.select(F.col("_hi").alias("date"), F.lit(True).alias("_end"))
    return days.join(ends, "date", "left").select(
        date_key().alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.col("_end").isNotNull().alias("is_month_end"),
    )


def fact_price(clean: DataFrame) -> DataFrame:
    return daily_returns(clean, "close", "volume").select(
        date_key().alias("date_key"), security_key().alias("security_key"), "close", "adj_close", "volume", "ret",
        F.year("date").alias("year"),
    )


def check_keys(fact: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raises MartError unless ``key`` is unique in the dimension, and every fact finds its row there."""
    if not dimension.groupBy(key).count().where("count > 1").isEmpty():
        raise MartError(f"{key} repeats in its dimension")
    if not fact.select(key).distinct().join(dimension, key, "left_anti").isEmpty():
        raise MartError(f"a fact's {key} is missing from its dimension")


def build_price_mart(spark: SparkSession, clean: DataFrame, stored: DataFrame, universe: DataFrame, folder: str) -> DataFrame:
    """Writes dim_security, dim_date and fact_price to ``folder``; returns the facts joined to their dimensions."""
    dim_security(stored, universe).write.parquet(f"{folder}/dim_security")
    dim_date(clean).write.parquet(f"{folder}/dim_date")
    fact_price(clean).write.partitionBy("year").parquet(f"{folder}/fact_price")
    return read_price_mart(spark, folder)


def read_price_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of a mart joined to their dimensions, once their keys are checked."""
    securities, dates, facts = (spark.read.parquet(f"{folder}/{name}") for name in ("dim_security", "dim_date", "fact_price"))
    check_keys(facts, securities, "security_key")
    check_keys(facts, dates, "date_key")
    return facts.join(securities, "security_key").join(F.broadcast(dates.drop("year")), "date_key").select(
        "date", "ticker", "date_key", "security_key", "display_name", "asset_class", "currency", "listed", "is_month_end",
        "close", "adj_close", "volume", "ret",
    )


def refresh_price_mart(spark: SparkSession, clean: DataFrame, stored: DataFrame, universe: DataFrame, folder: str) -> DataFrame:
    """Bring the mart at ``folder`` up to date with the stored bars; return every fact that changed, and how.

    Only years with a changed fact are written again, and the small dimensions.  A ticker keeps its key.
    Keys are checked before anything is replaced.
    """
    measures = ["close", "adj_close", "volume", "ret", "is_month_end"]
    checkpoint_root(spark)
    securities, dates, facts = (t.checkpoint() for t in (dim_security(stored, universe), dim_date(clean), fact_price(clean)))
    check_keys(facts, securities, "security_key")
    check_keys(facts, dates, "date_key")
    now = facts.join(securities.select("security_key", "ticker"), "security_key").join(F.broadcast(dates.drop("year")), "date_key")
    old, new = (t.select("date", "ticker", F.struct(*measures).alias(side)) for t, side in ((read_price_mart(spark, folder), "old"), (now, "new")))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    both = old.join(new, ["date", "ticker"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    changed = both.select("date", "ticker", change.alias("change"), "new.*").checkpoint()
    years = [r[0] for r in changed.select(F.year("date")).distinct().collect()]
    securities.write.mode("overwrite").parquet(f"{folder}/dim_security")
    dates.write.mode("overwrite").parquet(f"{folder}/dim_date")
    again = facts.where(F.col("year").isin(years)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    again.partitionBy("year").parquet(f"{folder}/fact_price")
    return changed
