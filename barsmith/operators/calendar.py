"""Numbering of market dates without a global single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_dates(dates: DataFrame, col: str = "date", out: str = "idx") -> DataFrame:
    """Distinct dates numbered 1..N in order, computed per year in parallel.

    Dates are ranked within their calendar year (one partition per year) and
    shifted by the number of dates in earlier years, taken from a per-year
    count table of a few dozen rows.
    """
    d = dates.select(F.col(col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    d = d.withColumn("_y", F.year("_d"))
    counts = d.groupBy("_y").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_y", F.coalesce(F.sum("_n").over(Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    within = F.row_number().over(Window.partitionBy("_y").orderBy("_d"))
    return d.join(F.broadcast(offsets), "_y").select(F.col("_d").alias(col), (within + F.col("_off")).alias(out))
