"""Source coverage, stored coverage, start-date planning and extraction.

A run decides, per universe ticker, where extraction starts:

=====  ==========================================  ===============  ==============
case   condition                                   start            reason
=====  ==========================================  ===============  ==============
1      ticker not stored (or no table)             history floor    ``new``
2      stored, but the source has no complete bar  stored max date  ``source_empty``
3      stored min date after source min date       history floor    ``backfill``
4      otherwise                                   stored max date  ``incremental``
=====  ==========================================  ===============  ==============

Resuming *at* the stored max date (not the day after) re-reads the overlap day,
which the insert-only append skips.  Only first and last dates are compared, so
holes inside a stored history are invisible here (see ``coverage_holes``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import any_missing, round6


def complete_flag() -> F.Column:
    """True for a feed row with none of the eight bar fields NULL or NaN."""
    return ~any_missing(S.FEED_SCHEMA, S.BAR_COLS)


def source_bars(feed: DataFrame) -> DataFrame:
    """The latest delivered version of each (date, ticker) bar.

    For each key only the rows of the latest download (latest ``fetched_at``,
    ties to the larger ``fetch_id``) are kept, and identical rows count once.
    A download may still hold two differing rows for one key; both are kept.

    One shuffle on (date, ticker): the window and the de-duplication share the
    same hash partitioning, and a key's copies are bounded by its downloads.  The
    distribution is asked for by name, since a feed that an earlier join has
    partitioned by ticker would otherwise keep a much-delivered ticker in one task.
    """
    w = Window.partitionBy("date", "ticker")
    version = F.struct("fetched_at", "fetch_id")
    return (
        feed.repartition("date", "ticker").withColumn("_latest", F.max(version).over(w))
        .where(version == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def complete_source_bars(feed: DataFrame) -> DataFrame:
    return source_bars(feed).where(complete_flag())


def complete_source_keys(feed: DataFrame) -> DataFrame:
    """(date, ticker) keys whose latest delivered version holds a complete row.

    Same keys as :func:`complete_source_bars`, but the completeness flag is
    computed before the shuffle, so only the key, the version and one boolean
    cross it (not the eight value columns).  The window and the final
    de-duplication share the (date, ticker) partitioning: one exchange, one
    sort.  (A ``max(struct)`` aggregate would avoid the window but cannot use
    hash aggregation and sorts twice.)
    """
    w = Window.partitionBy("date", "ticker")
    version = F.struct("fetched_at", "fetch_id")
    slim = feed.where(F.col("date").isNotNull() & F.col("ticker").isNotNull()).select(
        "date", "ticker", version.alias("_version"), complete_flag().alias("_complete")
    )
    return (
        slim.repartition("date", "ticker").withColumn("_latest", F.max("_version").over(w))
        .where((F.col("_version") == F.col("_latest")) & F.col("_complete"))
        .select("date", "ticker")
        .distinct()
    )


def window_filter(df: DataFrame, floor: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with floor <= date < end (either bound optional); pushed to the scan."""
    if floor is not None:
        df = df.where(F.col("date") >= F.lit(floor))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end))
    return df


def universe_entries(universe: DataFrame) -> DataFrame:
    """One row per universe ticker at its lowest list position."""
    return universe.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.min("pos").alias("pos"))


def source_start_dates(
    feed: DataFrame,
    universe: DataFrame,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
) -> DataFrame:
    """Earliest complete source bar per universe ticker in [floor, end); NULL if none.

    The date window and the universe semi-join are applied before the
    latest-version window; both are per-key predicates, so the result is the
    same and the scan reads only the window's row groups.
    """
    entries = universe_entries(universe)
    feed = window_filter(feed, floor, end).join(entries.select("ticker"), "ticker", "left_semi")
    firsts = complete_source_keys(feed).groupBy("ticker").agg(F.min("date").alias("source_min_date"))
    return entries.join(firsts, "ticker", "left").select("ticker", "pos", "source_min_date")


def stored_coverage(stored: DataFrame) -> DataFrame:
    """First and last stored date per ticker, with row and distinct-date counts."""
    return stored.groupBy("ticker").agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("date").alias("n_dates"),
    )


def plan_start_dates(
    feed: DataFrame,
    universe: DataFrame,
    stored: DataFrame | None,
    floor: dt.date = S.DEFAULT_FLOOR,
    end: dt.date = S.DEFAULT_END,
) -> DataFrame:
    """Start date and reason per universe ticker (see the module docstring).

    ``stored`` is None when the target table does not exist; every ticker is
    then ``new``.
    """
    return plan_from_starts(source_start_dates(feed, universe, floor, end), stored, floor)


def known_starts(firsts: DataFrame, universe: DataFrame) -> DataFrame:
    """The result of :func:`source_start_dates` from (ticker, source_min_date) rows that are already known."""
    return universe_entries(universe).join(firsts.select("ticker", "source_min_date"), "ticker", "left")


def plan_from_starts(starts: DataFrame, stored: DataFrame | None, floor: dt.date = S.DEFAULT_FLOOR) -> DataFrame:
    """:func:`plan_start_dates` from the first source date of every universe ticker."""
    if stored is None:
        cov = starts.select(
            "ticker",
            F.lit(None).cast("date").alias("stored_min_date"),
            F.lit(None).cast("date").alias("stored_max_date"),
        )
    else:
        cov = (
            stored.join(starts.select("ticker"), "ticker", "left_semi")
            .groupBy("ticker")
            .agg(F.min("date").alias("stored_min_date"), F.max("date").alias("stored_max_date"))
        )
    plan = starts.join(cov, "ticker", "left")
    floor_lit = F.lit(floor).cast("date")
    not_stored = F.col("stored_max_date").isNull()
    no_source = F.col("source_min_date").isNull()
    backfill = F.col("stored_min_date") > F.col("source_min_date")
    start = (
        F.when(not_stored, floor_lit)
        .when(no_source, F.col("stored_max_date"))
        .when(backfill, floor_lit)
        .otherwise(F.col("stored_max_date"))
    )
    reason = (
        F.when(not_stored, F.lit("new"))
        .when(no_source, F.lit("source_empty"))
        .when(backfill, F.lit("backfill"))
        .otherwise(F.lit("incremental"))
    )
    return plan.select(
        "ticker",
        "pos",
        start.alias("start_date"),
        reason.alias("reason"),
        "source_min_date",
        "stored_min_date",
        "stored_max_date",
    )


def extraction_groups(plan: DataFrame) -> DataFrame:
    """One batch per distinct start date; members and groups keep universe order.

    A group's ticker list is bounded by the configured universe, not by data.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "ticker")))
    return plan.groupBy("start_date").agg(
        F.min("pos").alias("first_pos"),
        F.count(F.lit(1)).alias("n_tickers"),
        F.transform(ordered, lambda x: x["ticker"]).alias("tickers"),
    )


def extract_window(
    feed: DataFrame, plan: DataFrame, end: dt.date = S.DEFAULT_END, plan_is_table: bool = False, only_latest: bool = False
) -> DataFrame:
    """Source bars of universe tickers from each ticker's start date up to ``end``.

    Rows are returned untouched (incomplete ones and NaN kept) with the
    ticker's ``start_date`` and ``pos`` attached.  The plan (one row per
    universe ticker) is checkpointed once (unless it was read from a written
    table, ``plan_is_table``), and a literal lower bound equal to
    the earliest start date is added so the feed scan skips older files; an
    incremental run therefore reads only recent data.  Each ticker's own start
    date is applied before the latest-version window: it holds for whole keys,
    so the result is the same and only rows of the result are shuffled.
    ``only_latest`` says that ``feed`` is a result of :func:`source_bars` already.
    """
    keyed = plan.select("ticker", "start_date", "pos")
    if not plan_is_table:
        from barsmith.session import checkpoint_root

        checkpoint_root(plan.sparkSession)
        keyed = keyed.checkpoint(eager=True)
    lo = keyed.agg(F.min("start_date")).first()[0]
    feed = window_filter(feed, lo, end).where(F.col("ticker").isNotNull())
    wanted = feed.join(keyed, "ticker").where(F.col("date") >= F.col("start_date"))
    return (wanted if only_latest else source_bars(wanted)).select(*S.FEED_COLS, "start_date", "pos")


def clean_batch(df: DataFrame, extra: list[str] | None = None, strict_volume: bool = False) -> DataFrame:
    """Typed bar batch: drop incomplete rows, round prices, volume as bigint.

    A fractional volume is never truncated.  With ``strict_volume`` the job
    fails on it, whatever columns are read, since the row filter checks it; otherwise the row carries ``volume_fractional`` so a caller
    can fail just the batch it belongs to.
    """
    extra = extra or []
    complete = ~any_missing(df.schema, S.BAR_COLS)
    vol = F.col("volume").cast("double")
    fractional = F.rint(vol) != vol
    if strict_volume:
        refused = F.raise_error(F.lit("fractional volume in a kept row; refusing to truncate")).cast("boolean")
        kept = df.where(F.when(complete, F.when(fractional, refused).otherwise(True)).otherwise(False))
        volume = vol.cast("bigint")
        extra_cols: list = []
    else:
        kept = df.where(complete)
        volume = F.when(fractional, F.lit(None).cast("bigint")).otherwise(vol.cast("bigint"))
        extra_cols = [fractional.alias("volume_fractional")]
    return kept.select(
        *extra,
        "date",
        "ticker",
        *[round6(c).alias(c) for c in S.PRICE_COLS],
        volume.alias("volume"),
        *extra_cols,
    )


def standardize_feed(
    feed: DataFrame, floor: dt.date = S.DEFAULT_FLOOR, end: dt.date = S.DEFAULT_END
) -> DataFrame:
    """Landed feed rows of the load window in the typed bar schema."""
    return clean_batch(
        window_filter(feed, floor, end), extra=["fetch_id", "fetched_at"], strict_volume=True
    )


def new_rows(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Batch rows whose (date, ticker) is not stored; values are not compared.

    A left anti join, so only the stored key columns are read and repeated batch
    rows stay repeated.  Spark picks the join's form from the measured sizes.
    """
    return batch.join(stored_keys.select(*S.KEY), S.KEY, "left_anti")
