"""Every version of a bar that the vendor delivered, with the time it was current.

At any time t, the version with ``valid_from <= t`` and ``t < valid_to`` (or no ``valid_to``) is the
bar as it was known then, so a backtest reads no price that was restated later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import round6
from barsmith.operators.planning import complete_flag

VALUES = [*S.PRICE_COLS, "volume"]
#: Delivered rows that one task groups and sorts at once, a few hundred MB in memory.
ROWS_PER_TASK = 500_000


def deliveries(feed: DataFrame) -> DataFrame:
    """Complete bars of each download, prices rounded; keys that one download holds with different values are left out."""
    rounded = feed.where(complete_flag()).select(
        "date", "ticker", "fetched_at", "fetch_id", *[round6(c).alias(c) for c in S.PRICE_COLS], "volume"
    )
    # Dealt by bar, which the grouping here and the windows over a bar's deliveries share: one shuffle.
    # All of them hold their rows in memory together, so the number of tasks follows the number of rows.
    tasks = max(int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-feed.count() // ROWS_PER_TASK))
    ranges = rounded.repartition(tasks, "date", "ticker").groupBy("date", "ticker", "fetched_at", "fetch_id").agg(
        *[F.min(c).alias(c) for c in VALUES], *[F.max(c).alias(f"_hi_{c}") for c in VALUES]
    )
    for c in VALUES:
        ranges = ranges.where(F.col(c) == F.col(f"_hi_{c}"))
    return ranges.drop(*[f"_hi_{c}" for c in VALUES])


def bar_version_history(feed: DataFrame) -> DataFrame:
    """One row per bar and version; a delivery that differs from the one before it begins a new version."""
    bar = Window.partitionBy("date", "ticker")
    in_order = bar.orderBy("fetched_at", "fetch_id")
    values = F.struct(*VALUES)
    begins = F.when(values.eqNullSafe(F.lag(values).over(in_order)), 0).otherwise(1)
    numbered = deliveries(feed).withColumn("_begins", begins).withColumn("version_no", F.sum("_begins").over(in_order))
    versions = numbered.groupBy("date", "ticker", "version_no").agg(
        F.min("fetched_at").alias("valid_from"), *[F.min(c).alias(c) for c in VALUES], F.count(F.lit(1)).alias("n_deliveries")
    )
    return versions.select(
        "date", "ticker", "version_no", "valid_from",
        F.lead("valid_from").over(bar.orderBy("version_no")).alias("valid_to"), *VALUES, "n_deliveries",
    )
