"""Dividends and splits: valid actions, adjustment factors, yields, rebuilt adjusted closes.

Look-ups "as of" a date are done per ticker by ordering the ticker's bars and
actions together and carrying the last value forward, a window over one
ticker's history rather than a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div


def valid_actions(actions: DataFrame) -> DataFrame:
    """Dividends and splits that took effect, latest announcement per event.

    Per (ticker, ex_date, type) only the latest ``announced_at`` counts (ties to
    the larger ``action_id``); cancelled events are dropped.
    """
    kind = F.lower(F.trim(F.col("action_type")))
    live = actions.withColumn("kind", kind).where(
        F.col("kind").isin("dividend", "split") & (F.col("status") != "cancelled")
    )
    w = Window.partitionBy("ticker", "ex_date", "kind").orderBy(F.col("announced_at").desc(), F.col("action_id").desc())
    return live.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def corporate_action_factors(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """Price-adjustment factor per ticker and ex-date.

    Dividend: 1 - cash / close on the ticker's latest clean date before the
    ex-date.  Split: split_from / split_to.  Several actions on one ex-date
    multiply; a factor that cannot be computed makes the product NULL.
    """
    acts = valid_actions(actions)
    events = clean.select(
        "ticker", "date", F.lit(1).alias("_kind"), "close",
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("double").alias("cash_amount"),
        F.lit(None).cast("int").alias("split_from"), F.lit(None).cast("int").alias("split_to"),
    ).unionByName(
        acts.select(
            "ticker", F.col("ex_date").alias("date"), F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("close"),
            "kind", "cash_amount", "split_from", "split_to",
        )
    )
    w = Window.partitionBy("ticker").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    with_prev = events.withColumn("_prev_close", F.last("close", ignorenulls=True).over(w)).where(F.col("_kind") == 0)
    factor = (
        F.when(F.col("kind") == "dividend", F.lit(1.0) - safe_div(F.col("cash_amount"), F.col("_prev_close")))
        .otherwise(safe_div(F.col("split_from").cast("double"), F.col("split_to").cast("double")))
    )
    per = with_prev.withColumn("_f", factor).groupBy("ticker", F.col("date").alias("ex_date")).agg(
        F.count_if(F.col("_f").isNull()).alias("_bad"), F.product("_f").alias("_p")
    )
    return per.select("ticker", "ex_date", F.when(F.col("_bad") == 0, F.col("_p")).alias("factor"))


def dividend_yield_ttm(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """Trailing 365-day dividends over the close, at each month's last clean date."""
    w_month = Window.partitionBy("ticker", F.trunc("date", "month"))
    month_ends = (
        clean.select("ticker", "date", "close", F.max("date").over(w_month).alias("_me"))
        .where(F.col("date") == F.col("_me"))
        .select("ticker", "date", "close", F.lit(None).cast("double").alias("cash_amount"), F.lit(1).alias("_kind"))
    )
    divs = valid_actions(actions).where((F.col("kind") == "dividend") & F.col("cash_amount").isNotNull()).select(
        "ticker", F.col("ex_date").alias("date"), F.lit(None).cast("double").alias("close"), "cash_amount",
        F.lit(0).alias("_kind"),
    )
    day = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("ticker").orderBy(day).rangeBetween(-364, 0)
    rolled = month_ends.unionByName(divs).withColumn("_ttm", F.sum("cash_amount").over(w))
    return rolled.where(F.col("_kind") == 1).select(
        "ticker", "date", F.coalesce("_ttm", F.lit(0.0)).alias("dividends"),
        safe_div(F.coalesce("_ttm", F.lit(0.0)), F.col("close")).alias("yield"),
    )


def rebuild_adj_close(clean: DataFrame, actions: DataFrame) -> DataFrame:
    """close x product of the ticker's later factors; compared to the vendor's adj_close."""
    factors = corporate_action_factors(clean, actions).where(F.col("factor").isNotNull())
    events = clean.select(
        "ticker", "date", "close", "adj_close", F.lit(None).cast("double").alias("factor"), F.lit(1).alias("_kind")
    ).unionByName(
        factors.select(
            "ticker", F.col("ex_date").alias("date"), F.lit(None).cast("double").alias("close"),
            F.lit(None).cast("double").alias("adj_close"), "factor", F.lit(0).alias("_kind"),
        )
    )
    later = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, -1)
    rebuilt = events.withColumn("_later", F.product("factor").over(later)).where(F.col("_kind") == 1)
    adj = F.col("close") * F.coalesce(F.col("_later"), F.lit(1.0))
    return rebuilt.select(
        "ticker", "date", "close", "adj_close", adj.alias("adj_rebuilt"),
    ).withColumn("rel_diff", safe_div(F.col("adj_close"), F.col("adj_rebuilt")) - 1)


# Split factors (new shares per old share) recognised in price jumps:
# forward 3:2, 2, 3, 4, 5, 10, 20 and reverse 1:2, 1:3, 1:4, 1:5, 1:10, 1:20.
SPLIT_FACTORS = [1.5, 2.0, 3.0, 4.0, 5.0, 10.0, 20.0, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10, 1 / 20]


def unannounced_splits(clean: DataFrame, actions: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Close-to-close jumps that look like a split but have no valid split on that date.

    implied_factor = previous clean close / close.  A bar is flagged when the
    implied factor is within ``tolerance`` (relative) of a standard split
    factor and the ticker has no valid (non-cancelled, latest announced) split
    with that ex_date.  The matched factor is reported.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    bars = clean.select("ticker", "date", "close", F.lag("close").over(w).alias("prev_close"))
    implied = F.col("prev_close") / F.col("close")
    matched = None
    for factor in SPLIT_FACTORS:
        hit = F.abs(implied / F.lit(factor) - 1) <= tolerance
        matched = F.when(hit, F.lit(factor)) if matched is None else matched.when(hit, F.lit(factor))
    candidates = bars.where(F.col("prev_close").isNotNull() & (F.col("close") > 0)).select(
        "ticker", "date", "prev_close", "close", implied.alias("implied_factor"), matched.alias("split_factor")
    ).where(F.col("split_factor").isNotNull())
    splits = valid_actions(actions).where(F.col("kind") == "split").select("ticker", F.col("ex_date").alias("date"))
    return candidates.join(splits, ["ticker", "date"], "left_anti")
