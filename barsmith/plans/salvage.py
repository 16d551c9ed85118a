"""Load the sound bars of quarantined downloads, and set only their faulty rows aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import round6
from barsmith.operators.planning import complete_flag, new_rows
from barsmith.operators.quality import row_rule_predicates
from barsmith.session import checkpoint_root
from barsmith.sources.store import BarStore

STORED, LOADED = "stored", "loaded"


def salvage_downloads(spark: SparkSession, quarantined: DataFrame, store: BarStore, faulty_path: str) -> DataFrame:
    """Judge every complete row of the quarantined downloads alone; append the sound ones whose key is not stored.

    Downloads apply in order of ``fetched_at``, ties by ``fetch_id``, so a new key takes the values of the first one
    that brings it soundly.  Faulty rows are appended to the table at ``faulty_path`` with the rule they break.
    Returns each distinct row with its outcome.  Running it again on the same downloads loads nothing.
    """
    checkpoint_root(spark)
    values = [*S.PRICE_COLS, "volume"]
    rows = quarantined.where(complete_flag()).select(
        "fetch_id", "fetched_at", "date", "ticker", *[round6(c).alias(c) for c in S.PRICE_COLS], "volume"
    ).dropDuplicates(["fetch_id", "date", "ticker", *values])
    same_key = F.count("*").over(Window.partitionBy("fetch_id", "date", "ticker"))
    fault = F.when(F.rint("volume") != F.col("volume"), S.VOLUME_NOT_WHOLE).when(F.col("_same_key") > 1, S.RULE_NAMES[6])
    for order, broken in row_rule_predicates().items():
        fault = fault.when(broken, S.RULE_NAMES[order])
    judged = rows.withColumn("_same_key", same_key).withColumn("fault", fault).drop("_same_key").checkpoint()
    sound = judged.where("fault IS NULL")
    first = F.row_number().over(Window.partitionBy(*S.KEY).orderBy("fetched_at", "fetch_id"))
    fresh = new_rows(sound, store.keys()).withColumn("_nth", first).where("_nth = 1").select("fetch_id", *S.KEY, F.lit(True).alias("_fresh"))
    outcome = F.coalesce("fault", F.when(F.col("_fresh"), LOADED), F.lit(STORED)).alias("outcome")
    result = judged.join(fresh, ["fetch_id", *S.KEY], "left").select("fetch_id", *S.KEY, *values, outcome).checkpoint()
    result.where(~F.col("outcome").isin(STORED, LOADED)).write.mode("append").parquet(faulty_path)
    loaded = result.where(F.col("outcome") == LOADED).withColumn("volume", F.col("volume").cast("bigint"))
    if not loaded.isEmpty():
        (store.append if store.exists() else store.create)(loaded)
    return result
