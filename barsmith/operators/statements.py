"""Month-end statements of portfolios: value in the portfolio's own currency, and weights by sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import nan_to_null
from barsmith.operators.portfolio import holdings_asof, month_ends, valid_trades


def usd_rates(fx: DataFrame, dates: DataFrame) -> DataFrame:
    """US dollars for one unit of each currency on each of ``dates``, by the latest usable rate up to then.

    Every rate is laid out over the days until the next one, so that later look-ups are equality joins.
    The result is bounded by the calendar and the number of currencies.
    """
    usable = fx.where((F.col("quote_currency") == "USD") & (F.col("base_currency") != "USD") & (nan_to_null("rate") > 0))
    daily = usable.groupBy(F.col("base_currency").alias("currency"), "rate_date").agg(F.max("rate").alias("usd"))
    last_day = F.lit(dates.agg(F.max("date")).first()[0]).cast("date")
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = daily.withColumn("_until", F.least(F.date_sub(following, 1), last_day))
    days = spans.where(F.col("rate_date") <= F.col("_until")).select(
        "currency", "usd", F.explode(F.sequence("rate_date", "_until")).alias("date")
    )
    return days.join(F.broadcast(dates.select("date").distinct()), "date", "left_semi")


def base_currency_statement(
    trades: DataFrame, portfolios: DataFrame, clean: DataFrame, universe: DataFrame, fx: DataFrame
) -> DataFrame:
    """Month-end value of each portfolio in its own currency, and what exchange rates alone changed since the month before.

    Holdings are first summed by portfolio, month end and currency, since one rate holds for all of them.
    A ticker outside the universe is taken as priced in US dollars. Holdings without a rate are counted, not valued.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("date")
    ends = month_ends(portfolios, clean).join(portfolios.select("portfolio_id", "base_currency"), "portfolio_id").select(
        "portfolio_id", "date", "base_currency", F.lead("date").over(by_date).alias("next_date"),
        F.row_number().over(by_date).alias("_nth"),
    )
    priced_in = universe.groupBy("ticker").agg(F.min_by("currency", "pos").alias("currency"))
    held = holdings_asof(valid_trades(trades), clean, ends).where(F.col("value").isNotNull()).join(priced_in, "ticker", "left")
    sums = held.groupBy("portfolio_id", "date", F.coalesce("currency", F.lit("USD")).alias("currency")).agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")
    ).join(ends, ["portfolio_id", "date"])

    rates = usd_rates(fx, clean.select("date").distinct())

    def with_factor(rows: DataFrame, on: str, name: str) -> DataFrame:
        for side in ("currency", "base_currency"):
            side_rates = rates.select(F.col("currency").alias(side), F.col("date").alias(on), F.col("usd").alias(f"_{side}"))
            rows = rows.join(F.broadcast(side_rates), [side, on], "left").withColumn(
                f"_{side}", F.when(F.col(side) == "USD", 1.0).otherwise(F.col(f"_{side}"))
            )
        same = F.col("currency") == F.col("base_currency")
        factor = F.when(same, 1.0).otherwise(F.col("_currency") / F.col("_base_currency"))
        return rows.withColumn(name, factor).drop("_currency", "_base_currency")

    valued = with_factor(with_factor(sums, "date", "factor"), "next_date", "next_factor")
    totals = valued.groupBy("portfolio_id", "date").agg(
        F.sum(F.col("value") * F.col("factor")).alias("_value"),
        F.sum(F.when(F.col("factor").isNull(), F.col("n"))).alias("_unconverted"),
    )
    effects = valued.where(F.col("next_date").isNotNull()).groupBy("portfolio_id", F.col("next_date").alias("date")).agg(
        F.sum(F.col("value") * (F.col("next_factor") - F.col("factor"))).alias("_effect")
    )
    return ends.join(totals, ["portfolio_id", "date"], "left").join(effects, ["portfolio_id", "date"], "left").select(
        "portfolio_id", "date", "base_currency", F.coalesce("_value", F.lit(0.0)).alias("base_value"),
        F.when(F.col("_nth") > 1, F.coalesce("_effect", F.lit(0.0))).alias("currency_effect"),
        F.coalesce("_unconverted", F.lit(0)).cast("bigint").alias("n_unconverted"),
    )


def sector_exposure(trades: DataFrame, portfolios: DataFrame, clean: DataFrame, sectors: DataFrame) -> DataFrame:
    """Month-end value and weight of each portfolio by the sector and industry in force on that date.

    A corrected classification (larger record_id) replaces the earlier one of the same first day.
    Weights are NULL when the portfolio's value is not above zero.
    """
    current = sectors.groupBy("ticker", "valid_from").agg(F.max_by(F.struct("sector", "industry"), "record_id").alias("_class"))
    following = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("valid_from"))
    spans = current.select(F.col("ticker").alias("_ticker"), "valid_from", following.alias("_next"), "_class.*")
    held = holdings_asof(valid_trades(trades), clean, month_ends(portfolios, clean)).where(F.col("value").isNotNull())
    in_force = (
        (F.col("ticker") == F.col("_ticker")) & (F.col("date") >= F.col("valid_from"))
        & (F.col("_next").isNull() | (F.col("date") < F.col("_next")))
    )

    def shown(c: str) -> F.Column:
        text = F.lower(F.trim(F.col(c)))
        return F.when(text != "", text).otherwise("unknown").alias(c)

    sums = held.join(spans, in_force, "left").groupBy("portfolio_id", "date", shown("sector"), shown("industry")).agg(
        F.sum("value").alias("value")
    )
    total = F.sum("value").over(Window.partitionBy("portfolio_id", "date"))
    of_sector = F.sum("value").over(Window.partitionBy("portfolio_id", "date", "sector"))
    return sums.withColumn("_total", total).withColumn("_sector", of_sector).select(
        "portfolio_id", "date", "sector", "industry", "value",
        F.when(F.col("_total") > 0, F.col("value") / F.col("_total")).alias("weight"),
        F.when(F.col("_total") > 0, F.col("_sector") / F.col("_total")).alias("sector_weight"),
    )
