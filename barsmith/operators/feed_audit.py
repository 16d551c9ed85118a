"""Audits of the landed feed, the universe and the stored table.

These jobs watch what the loader itself cannot see: repeated landings, keys a
download repeats, tickers that miss the universe through case or spaces,
stale symbols, holes inside stored histories and restated bars that an
insert-only table never updates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import any_missing, round6
from barsmith.operators import planning as P
from barsmith.operators.quality import rule_counts


def fetch_summary(feed: DataFrame) -> DataFrame:
    """Per download: rows, incomplete rows, tickers, complete tickers, date span."""
    incomplete = any_missing(S.FEED_SCHEMA, S.BAR_COLS)
    return feed.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(incomplete).alias("incomplete_rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.count_distinct(F.when(~incomplete, F.col("ticker"))).alias("complete_tickers"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def fetch_validation(feed: DataFrame) -> DataFrame:
    """Check every download alone: clean it, then run the ordered rules.

    Expected tickers of a download are its own distinct non-null tickers, so
    rule 12 fires when cleaning removed every row of a delivered ticker.  A
    kept fractional volume fails the download as ``volume_not_whole`` before
    any rule.  All downloads are checked by one grouped aggregate.
    """
    expected = feed.where(F.col("ticker").isNotNull()).select("fetch_id", "ticker").distinct()
    batch = P.clean_batch(feed, extra=["fetch_id"])
    verdict = rule_counts(batch, expected, ["fetch_id"]).select(
        "fetch_id", F.col("rows").alias("clean_rows"), "failed_rule"
    )
    meta = feed.groupBy("fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("rows")
    )
    return meta.join(verdict, "fetch_id", "left").select(
        "fetch_id",
        "fetched_at",
        "rows",
        F.coalesce("clean_rows", F.lit(0)).cast("bigint").alias("clean_rows"),
        F.when(F.col("failed_rule").isNull(), F.lit("passed")).otherwise(F.lit("failed")).alias("status"),
        "failed_rule",
    )


def feed_exact_duplicates(feed: DataFrame) -> DataFrame:
    """Sets of identical feed rows (NULL equals NULL, NaN equals NaN) with 2+ copies."""
    return (
        feed.groupBy(*S.FEED_COLS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def normal_ticker(c: str) -> F.Column:
    """Ticker with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def ticker_variants(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Feed tickers that miss the universe only by case or surrounding spaces."""
    counts = feed.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    unmatched = counts.join(universe.select("ticker"), "ticker", "left_anti")
    by_norm = universe.groupBy(normal_ticker("ticker").alias("_norm")).agg(
        F.min_by("ticker", "pos").alias("universe_ticker")
    )
    return unmatched.withColumn("_norm", normal_ticker("ticker")).join(by_norm, "_norm").select(
        F.col("ticker").alias("feed_ticker"), "universe_ticker", "n_rows"
    )


def universe_duplicates(universe: DataFrame) -> DataFrame:
    return (
        universe.groupBy("ticker")
        .agg(
            F.min("pos").alias("first_pos"),
            F.count(F.lit(1)).alias("n_entries"),
            F.sort_array(F.collect_list("pos")).alias("positions"),
        )
        .where(F.col("n_entries") >= 2)
    )


def orphan_stored_tickers(stored: DataFrame, universe: DataFrame) -> DataFrame:
    return (
        stored.join(universe.select("ticker"), "ticker", "left_anti")
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )


def complete_keys(feed: DataFrame) -> DataFrame:
    """Distinct (ticker, date) with a complete source bar, any ticker, any date."""
    return P.complete_source_keys(feed).select("ticker", "date")


def trading_calendar(feed: DataFrame) -> DataFrame:
    """Market days: dates on which any ticker has a complete source bar."""
    return complete_keys(feed).groupBy("date").agg(F.count(F.lit(1)).alias("n_tickers"))


def indexed_calendar(calendar: DataFrame) -> DataFrame:
    """Market days numbered 1..N in date order (ranked per year in parallel)."""
    from barsmith.operators.calendar import number_dates

    return number_dates(calendar)


def source_gaps(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Per universe ticker: market days inside its source history without a complete bar."""
    keys = complete_keys(feed)
    cal = F.broadcast(indexed_calendar(keys.select("date").distinct()))
    mine = keys.join(P.universe_entries(universe).select("ticker"), "ticker", "left_semi").join(cal, "date")
    prev = F.lag("idx").over(Window.partitionBy("ticker").orderBy("idx"))
    gaps = mine.withColumn("_gap_idx", F.when(F.col("idx") - prev > 1, prev + 1))
    per = gaps.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (F.max("idx") - F.min("idx") + 1 - F.count(F.lit(1))).alias("n_missing"),
        F.min("_gap_idx").alias("_first_gap"),
    )
    return per.join(
        cal.select(F.col("idx").alias("_first_gap"), F.col("date").alias("first_missing")), "_first_gap", "left"
    ).select("ticker", "first_date", "last_date", F.col("n_missing").cast("bigint").alias("n_missing"), "first_missing")


def stale_tickers(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Universe tickers whose last complete source bar is before the last market day."""
    keys = complete_keys(feed)
    cal = F.broadcast(indexed_calendar(keys.select("date").distinct()))
    n_days, last_day = cal.agg(F.max("idx"), F.max("date")).first()
    n_days = n_days or 0
    last = keys.groupBy("ticker").agg(F.max("date").alias("last_date"))
    entries = P.universe_entries(universe).select("ticker")
    stale = F.col("last_date").isNull()
    if last_day is not None:
        stale = stale | (F.col("last_date") < F.lit(last_day))
    return (
        entries.join(last, "ticker", "left")
        .join(cal.withColumnRenamed("date", "last_date"), "last_date", "left")
        .where(stale)
        .select(
            "ticker",
            "last_date",
            F.coalesce(F.lit(n_days) - F.col("idx"), F.lit(n_days)).cast("bigint").alias("days_behind"),
        )
    )


def expected_dates(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """The complete source bar dates inside each stored ticker's history, numbered in order.

    ``nth`` counts a ticker's expected dates from 1; ``is_stored`` tells whether the date has a stored row.
    """
    span = stored.groupBy("ticker").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    expected = complete_keys(feed).join(span, "ticker").where(F.col("date").between(F.col("_lo"), F.col("_hi")))
    have = stored.select("ticker", "date").distinct().withColumn("_have", F.lit(True))
    return expected.join(have, ["ticker", "date"], "left").select(
        "ticker", "date", F.col("_have").isNotNull().alias("is_stored"),
        F.row_number().over(Window.partitionBy("ticker").orderBy("date")).alias("nth"),
    )


def runs_of_dates(numbered: DataFrame) -> DataFrame:
    """Maximal runs of dates whose ``nth`` follow one another, per ticker: first and last date, and how many."""
    nth_kept = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return numbered.withColumn("_run", F.col("nth") - nth_kept).groupBy("ticker", "_run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days")
    )


def coverage_holes(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Runs of source market days missing inside each stored ticker's history.

    A hole is a maximal run of consecutive expected dates without a stored row.
    """
    holes = runs_of_dates(expected_dates(feed, stored).where(~F.col("is_stored")))
    return holes.select(
        "ticker", F.col("first_date").alias("hole_start"), F.col("last_date").alias("hole_end"),
        F.col("n_days").alias("missing_days"),
    )


def hole_refetch_plan(
    feed: DataFrame, universe: DataFrame, stored: DataFrame, floor: dt.date = S.DEFAULT_FLOOR, end: dt.date = S.DEFAULT_END
) -> DataFrame:
    """Date windows to extract again so that the next load also fills the holes of stored tickers.

    Holes that the next load reads anyway, from the ticker's planned start date on, are left out.
    ``window_end`` is exclusive, as the end of every extraction.
    """
    starts = P.plan_start_dates(feed, universe, stored, floor, end).select("ticker", "start_date")
    read_anyway = (F.col("date") >= F.col("start_date")) & (F.col("date") < F.lit(end))
    missing = expected_dates(feed, stored).where(~F.col("is_stored")).join(starts, "ticker").where(~read_anyway)
    return runs_of_dates(missing).select(
        "ticker", F.col("first_date").alias("window_start"), F.date_add("last_date", 1).alias("window_end"),
        F.col("n_days").alias("missing_days"),
    )


def restated_bars(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct stored rows whose single complete source version differs."""
    fields = ["open", "high", "low", "close", "adj_close", "volume"]
    # Whole keys are left out, so the latest version of the others stays the same.
    src = P.complete_source_bars(feed.join(stored.select(*S.KEY).distinct(), S.KEY, "left_semi").select(*S.FEED_COLS)).select(
        "date", "ticker", *[round6(c).alias(c) for c in S.PRICE_COLS], F.col("volume").cast("double").alias("volume")
    ).dropDuplicates()
    single = (
        src.groupBy(*S.KEY)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(f"src_{c}") for c in fields])
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    rows = stored.dropDuplicates().join(single, S.KEY)
    diff = {c: ~F.col(c).cast("double").eqNullSafe(F.col(f"src_{c}")) for c in fields}
    changed = F.filter(F.array(*[F.when(diff[c], F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return (
        rows.select("date", "ticker", changed.alias("changed"), F.col("adj_close").alias("stored_adj_close"),
                    F.col("src_adj_close").alias("source_adj_close"))
        .where(F.size("changed") > 0)
    )


def stored_duplicate_keys(stored: DataFrame) -> DataFrame:
    return (
        stored.groupBy(*S.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*S.BAR_COLS)).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def ticker_sketches(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch of delivered tickers per date (mergeable binary).

    Sketches of new landings fold into stored ones with
    :func:`merge_ticker_sketches`, so the per-date estimate is refreshed on
    every landing without rescanning the feed.
    """
    return (
        feed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.hll_sketch_agg("ticker", lg_config_k).alias("sketch"))
    )


def merge_ticker_sketches(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Union stored and newly landed per-date sketches."""
    return stored.unionByName(landed).groupBy("date").agg(F.hll_union_agg("sketch", True).alias("sketch"))


def estimate_tickers(sketches: DataFrame) -> DataFrame:
    return sketches.select("date", F.hll_sketch_estimate("sketch").cast("double").alias("n_tickers_est"))


def approx_distinct_tickers_per_day(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct tickers per date from per-date HLL sketches (about 0.8% standard error at the default size)."""
    return estimate_tickers(ticker_sketches(feed, lg_config_k))


def stored_vs_source(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per stored ticker and calendar year: how the store compares with the source.

    ``stored_rows`` counts stored rows (repeats included); ``source_bars`` the
    dates with a complete latest-version source bar; ``missing_days`` expected
    source dates inside the ticker's stored span with no stored row (the days
    of ``coverage_holes``); ``restated_rows`` distinct stored rows whose single
    complete source version now differs (the rows of ``restated_bars``).  All
    four are grouped aggregates joined on (ticker, year).
    """
    year = F.year("date").cast("int").alias("year")
    stored_tickers = stored.select("ticker").distinct()
    keys = complete_keys(feed).join(stored_tickers, "ticker", "left_semi")
    span = stored.groupBy("ticker").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    missing = (
        keys.join(span, "ticker")
        .where((F.col("date") >= F.col("_lo")) & (F.col("date") <= F.col("_hi")))
        .join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")
    )
    parts = [
        stored.groupBy("ticker", year).agg(F.count(F.lit(1)).alias("stored_rows")),
        keys.groupBy("ticker", year).agg(F.count(F.lit(1)).alias("source_bars")),
        missing.groupBy("ticker", year).agg(F.count(F.lit(1)).alias("missing_days")),
        restated_bars(feed, stored).groupBy("ticker", year).agg(F.count(F.lit(1)).alias("restated_rows")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.join(part, ["ticker", "year"], "full")
    return out.select(
        "ticker",
        "year",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("stored_rows", "source_bars", "missing_days", "restated_rows")],
    )
