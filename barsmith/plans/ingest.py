"""Incremental ingest of the long feed into the bar store.

One run, as a single dataflow over all extraction groups:

1. plan the start date of every universe ticker from source and stored
   coverage, and record the plan in the run folder before extracting;
2. extract each ticker's window from the feed with one scan and one join;
3. clean (drop incomplete rows, round to six decimals, whole volumes) and
   checkpoint the batch, so validation and the append read the same snapshot;
4. validate every group with one grouped aggregate;
5. append, in one write, the unseen keys of the groups ordered before the
   first failing group -- earlier groups stay loaded -- then raise if a group
   failed.

Only per-group verdicts (one row per distinct start date) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schema as S
from barsmith.operators import planning as P
from barsmith.operators.quality import ValidationError, failure_message, rule_counts
from barsmith.session import checkpoint_root, counted_checkpoint
from barsmith.sources.store import BarStore

log = logging.getLogger(__name__)

INGEST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("start_date", T.DateType()),
        T.StructField("first_pos", T.LongType()),
        T.StructField("n_tickers", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_rule", T.StringType()),
        T.StructField("rows_extracted", T.LongType()),
        T.StructField("rows_new", T.LongType()),
    ]
)


class IngestFailed(ValidationError):
    """A group failed validation; groups before it were loaded.  Carries the run report."""

    def __init__(self, rule: str, message: str, report: DataFrame, group=None):
        super().__init__(rule, message, group, report)


@dataclass
class LoadCounts:
    batch_rows: int
    new_rows: int


def record_plan(spark: SparkSession, plan: DataFrame, path: str) -> DataFrame:
    """Persist the run's start dates so a restart reuses them; return them re-read."""
    plan.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_plan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def extract_clean_batch(
    feed: DataFrame, plan: DataFrame, end: dt.date, strict_volume: bool, plan_is_table: bool = True, only_latest: bool = False
) -> DataFrame:
    raw = P.extract_window(feed, plan, end, plan_is_table, only_latest)
    return P.clean_batch(raw, extra=["start_date"], strict_volume=strict_volume)


def run_ingest(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    store: BarStore,
    run_dir: str,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
    firsts: DataFrame | None = None,
    only_latest: bool = False,
) -> DataFrame:
    """Run the whole incremental ingest; return the per-group report.

    ``firsts`` gives each ticker's first covered source date (ticker, source_min_date) between
    ``floor`` and ``end``, as a coverage ledger knows it; without it the feed is searched for them.
    ``only_latest`` says that ``feed`` holds the latest version of each bar only.

    Raises :class:`IngestFailed` (carrying the report) naming the first failing
    rule when a group fails; groups ordered before it are loaded first.
    """
    checkpoint_root(spark)
    stored = store.read() if store.exists() else None
    starts = P.source_start_dates(feed, universe, floor, end) if firsts is None else P.known_starts(firsts, universe)
    plan = record_plan(spark, P.plan_from_starts(starts, stored, floor), f"{run_dir}/plan")
    groups = P.extraction_groups(plan).select("start_date", "first_pos", "n_tickers")

    batch = extract_clean_batch(feed, plan, end, strict_volume=False, only_latest=only_latest).checkpoint(eager=True)
    verdict = rule_counts(batch, plan.select("start_date", "ticker"), ["start_date"]).select(
        "start_date", "rows", "failed_rule", "missing_tickers"
    )
    rows = groups.join(verdict, "start_date", "left").orderBy("first_pos").collect()

    failing = next((r for r in rows if r["failed_rule"] is not None), None)
    cut = failing["first_pos"] if failing is not None else None
    loaded = [r["start_date"] for r in rows if cut is None or r["first_pos"] < cut]

    new_counts: dict = {}
    if loaded:
        to_load = batch.where(F.col("start_date").isin(loaded)).drop("volume_fractional")
        if stored is not None:
            to_load = P.new_rows(to_load, store.keys(min(loaded)))
        fresh = to_load.checkpoint(eager=True)
        new_counts = {r["start_date"]: r["n"] for r in fresh.groupBy("start_date").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(new_counts.values())
        if stored is None:
            store.create(fresh, total)
        elif total:
            store.append(fresh, total)
        log.info("ingest: loaded %d groups, appended %d rows", len(loaded), total)

    out = []
    for r in rows:
        if cut is None or r["first_pos"] < cut:
            out.append((r["start_date"], r["first_pos"], r["n_tickers"], "loaded", None, r["rows"] or 0, new_counts.get(r["start_date"], 0)))
        elif r["first_pos"] == cut:
            out.append((r["start_date"], r["first_pos"], r["n_tickers"], "failed", r["failed_rule"], r["rows"] or 0, None))
        else:
            out.append((r["start_date"], r["first_pos"], r["n_tickers"], "skipped", None, None, None))
    report = spark.createDataFrame(out, INGEST_REPORT_SCHEMA)
    if failing is not None:
        rule = failing["failed_rule"]
        raise IngestFailed(rule, failure_message(rule, failing["missing_tickers"]), report, failing["start_date"])
    return report


def run_ingest_report(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    store: BarStore,
    run_dir: str,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
) -> DataFrame:
    """:func:`run_ingest`, returning the report of a failed run instead of raising."""
    try:
        return run_ingest(spark, feed, universe, store, run_dir, floor, end)
    except IngestFailed as failed:
        return failed.report


def initial_load(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    store: BarStore,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
) -> int:
    """Create the table from one validated group holding every universe ticker.

    Fails if the table exists; writes nothing when validation fails.
    Returns the number of rows created.
    """
    from barsmith.sources.store import TableExistsError

    if store.exists():
        raise TableExistsError(f"bar table already exists at {store.path}")
    checkpoint_root(spark)
    # With no table every ticker is new and starts at the floor: the plan needs
    # no pass over the feed.
    plan = P.universe_entries(universe).select("ticker", "pos", F.lit(floor).cast("date").alias("start_date"))
    batch = extract_clean_batch(feed, plan, end, strict_volume=False, plan_is_table=False).checkpoint(eager=True)
    verdict = rule_counts(batch.drop("start_date"), plan.select("ticker")).first()
    if verdict["failed_rule"] is not None:
        rule = verdict["failed_rule"]
        raise ValidationError(rule, failure_message(rule, verdict["missing_tickers"]))
    store.create(batch, verdict["rows"])
    log.info("initial load: created table with %d rows", verdict["rows"])
    return verdict["rows"]


def incremental_load(
    spark: SparkSession,
    feed: DataFrame,
    universe: DataFrame,
    store: BarStore,
    run_dir: str,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
) -> LoadCounts:
    """Append the cleaned extraction batch's unseen keys; never update or delete.

    No validation here (see :func:`run_ingest`).  The plan is recorded in
    ``run_dir`` so :func:`resume_load` can finish an interrupted append.
    """
    checkpoint_root(spark)
    stored = store.read() if store.exists() else None
    plan = record_plan(spark, P.plan_start_dates(feed, universe, stored, floor, end), f"{run_dir}/plan")
    return _append_unseen(spark, feed, plan, store, end)


def resume_load(
    spark: SparkSession, feed: DataFrame, store: BarStore, plan_path: str, end: dt.date = S.DEFAULT_END
) -> LoadCounts:
    """Finish a load that stopped part-way through its append.

    Reuses the start dates recorded before the crash (recomputing them would
    see the partial append as coverage) and appends only keys not present now,
    so the final table equals an uninterrupted load.
    """
    checkpoint_root(spark)
    return _append_unseen(spark, feed, read_plan(spark, plan_path), store, end)


def _append_unseen(spark, feed, plan, store: BarStore, end) -> LoadCounts:
    batch, batch_rows = counted_checkpoint(extract_clean_batch(feed, plan, end, strict_volume=True).drop("start_date"))
    lo = plan.agg(F.min("start_date")).first()[0]
    fresh, n_new = counted_checkpoint(P.new_rows(batch, store.keys(lo))) if store.exists() else (batch, batch_rows)
    if store.exists():
        if n_new:
            store.append(fresh, n_new)
    else:
        store.create(fresh, n_new)
    log.info("load: extracted %d rows, appended %d new rows", batch_rows, n_new)
    return LoadCounts(batch_rows, n_new)
