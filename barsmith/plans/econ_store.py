"""A lasting store of economic series, filled by loads that only append what was released since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import nan_to_null
from barsmith.session import checkpoint_root
from barsmith.sources import fs

KEY = ["series_id", "obs_date", "vintage_date"]


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """The stored releases; none if there is no store yet."""
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], S.ECON_SCHEMA)
    return spark.read.schema(S.ECON_SCHEMA).parquet(path)


def load_releases(spark: SparkSession, observations: DataFrame, path: str, end: dt.date) -> DataFrame:
    """Append the releases known before ``end`` that the store at ``path`` lacks; report what changed per stored series.

    A period is revised if it had a value before and its latest one is now another number.  Stored rows never
    change, and repeating a load appends nothing.
    """
    checkpoint_root(spark)
    stored = read_releases(spark, path)
    known = observations.where((F.col("vintage_date") < F.lit(end)) & nan_to_null("value").isNotNull()).dropDuplicates(KEY)
    new = known.join(stored.select(*KEY), KEY, "left_anti").select(*S.ECON_SCHEMA.names).checkpoint()
    old = F.col("_old")
    current = F.max_by("value", "vintage_date")
    periods = stored.withColumn("_old", F.lit(True)).unionByName(new.withColumn("_old", F.lit(False))).groupBy("series_id", "obs_date").agg(
        F.count_if(~old).alias("rows_new"), F.bool_or(old).alias("before"), F.max("vintage_date").alias("vintage"),
        (current != F.max_by(F.when(old, F.col("value")), F.when(old, F.col("vintage_date")))).alias("differs"),
    )
    report = periods.groupBy("series_id").agg(
        F.sum("rows_new").alias("rows_new"), F.count_if(~F.col("before")).alias("periods_new"), F.count_if("differs").alias("periods_revised"),
        F.max("obs_date").alias("last_obs_date"), F.max("vintage").alias("last_vintage"),
    ).select(F.lit(end).alias("end_date"), "*").checkpoint()
    if not new.isEmpty():
        new.write.mode("append").parquet(path)
    return report
