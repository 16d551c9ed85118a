"""A series of scheduled ingest runs that fill one lasting store, each going on from what is stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators.planning import complete_source_bars, universe_entries, window_filter
from barsmith.plans.ingest import IngestFailed, run_ingest
from barsmith.session import checkpoint_root
from barsmith.sources.store import BarStore

RUNS_SCHEMA = (
    "end_date date, n_left_out bigint, n_groups bigint, groups_loaded bigint, status string, failed_rule string, "
    "rows_new bigint, rows_stored bigint"
)


def scheduled_run(
    spark: SparkSession, feed: DataFrame, universe: DataFrame, starts: DataFrame, store: BarStore, run_dir: str, end: dt.date
) -> tuple:
    """One run up to ``end`` with the tickers listed by then; returns its row of the report.

    ``feed`` holds the latest version of each bar only.
    Tickers without a complete source bar before ``end`` (``starts`` holds each ticker's first) are left out and counted.
    """
    listed = universe.where(F.col("added_on") < F.lit(end))
    delivered = listed.join(starts.where(F.col("source_min_date") < F.lit(end)), "ticker", "left_semi")
    n_left_out = universe_entries(listed).count() - universe_entries(delivered).count()
    failed_rule = None
    try:
        report = run_ingest(spark, feed, delivered, store, run_dir, end=end, firsts=starts.where(F.col("source_min_date") < F.lit(end)), only_latest=True)
    except IngestFailed as failed:  # the groups before the failing one are stored; the next run goes on from there
        report, failed_rule = failed.report, failed.rule
    groups, loaded, rows_new = report.agg(
        F.count(F.lit(1)), F.count_if(F.col("status") == "loaded"), F.coalesce(F.sum("rows_new"), F.lit(0))
    ).first()
    status = "failed" if failed_rule else "loaded"
    return end, n_left_out, groups, loaded, status, failed_rule, rows_new, store.read().count()


def scheduled_loads(
    spark: SparkSession, feed: DataFrame, universe: DataFrame, store: BarStore, run_dir: str, ends: list[dt.date]
) -> DataFrame:
    """Runs one ingest for each end date, in order, into ``store``; one row per run.

    The latest version of each bar is the same for all runs, so it is looked up once and kept in ``run_dir``.
    """
    checkpoint_root(spark)
    wanted = window_filter(feed, S.DEFAULT_FLOOR, max(ends)).join(universe_entries(universe).select("ticker"), "ticker", "left_semi")
    complete_source_bars(wanted).write.parquet(f"{run_dir}/source")
    source = spark.read.parquet(f"{run_dir}/source")
    starts = source.groupBy("ticker").agg(F.min("date").alias("source_min_date")).checkpoint()
    runs = [scheduled_run(spark, source, universe, starts, store, f"{run_dir}/{end:%Y-%m-%d}", end) for end in ends]
    return spark.createDataFrame(runs, RUNS_SCHEMA)
