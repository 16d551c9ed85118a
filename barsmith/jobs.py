"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that write (loads, merges, compaction) work on a copy of the stored table
placed in a fresh run folder under the session's checkpoint folder, and
return the table read back, so the landed inputs are never modified.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators import planning as P
from barsmith.operators import quality as Q
from barsmith.plans import ingest as I
from barsmith.session import checkpoint_root, counted_checkpoint, new_run_dir
from barsmith.sources import tables as T
from barsmith.sources.ledger import CoverageLedger
from barsmith.sources.store import BarStore

FLOOR = S.DEFAULT_FLOOR
END = S.DEFAULT_END


def _store_copy(spark: SparkSession, tables_dir: str, label: str) -> tuple[BarStore, str]:
    """A writable bar store holding the landed stored table, in a fresh run folder."""
    run = new_run_dir(spark, label)
    store = BarStore(spark, f"{run}/stored")
    stored = T.read_stored_prices(spark, tables_dir)
    store.create(stored, stored.count())
    return store, run


# --- planning and extraction -------------------------------------------------


def source_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.source_start_dates(
        T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), FLOOR, END
    )


def stored_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stored_coverage(T.read_stored_prices(spark, tables_dir))


def plan_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.plan_start_dates(
        T.read_bar_feed(spark, tables_dir),
        T.read_universe(spark, tables_dir),
        T.read_stored_prices(spark, tables_dir),
        FLOOR,
        END,
    )


def extraction_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extraction_groups(plan_start_dates(spark, tables_dir))


def merge_extraction_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned start-date groups merged into at most four downloads."""
    from barsmith.operators.windows import merge_extraction_groups as run

    return run(T.read_bar_feed(spark, tables_dir), plan_start_dates(spark, tables_dir))


def extract_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = plan_start_dates(spark, tables_dir)
    return P.extract_window(T.read_bar_feed(spark, tables_dir), plan, END).select(*S.FEED_COLS)


def standardize_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.standardize_feed(T.read_bar_feed(spark, tables_dir), FLOOR, END)


def _clean_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    plan = plan_start_dates(spark, tables_dir)
    raw = P.extract_window(T.read_bar_feed(spark, tables_dir), plan, END)
    return P.clean_batch(raw, strict_volume=True)


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = _clean_extraction(spark, tables_dir)
    return P.new_rows(batch, T.read_stored_prices(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows extracted, rows new to the stored table, stored rows before and after."""
    batch, n_batch = counted_checkpoint(_clean_extraction(spark, tables_dir))
    stored = T.read_stored_prices(spark, tables_dir)
    n_new = P.new_rows(batch, stored).count()
    n_stored = stored.count()
    return spark.createDataFrame(
        [(n_batch, n_new, n_stored, n_stored + n_new)],
        "batch_rows bigint, new_rows bigint, stored_before bigint, stored_after bigint",
    )


# --- validation --------------------------------------------------------------


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of the sixteen rules, also where the check fails."""
    feed = T.read_bar_feed(spark, tables_dir).select(*S.BAR_COLS)
    expected = P.universe_entries(T.read_universe(spark, tables_dir)).select("ticker")
    try:
        return Q.validate(feed, expected)
    except Q.ValidationError as failed:
        return failed.report


def dq_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.violation_rows(T.read_bar_feed(spark, tables_dir))


def fetch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.feed_audit import fetch_validation as run

    return run(T.read_bar_feed(spark, tables_dir))


# --- loads -------------------------------------------------------------------


def ingest_market_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run = _store_copy(spark, tables_dir, "ingest")
    return I.run_ingest_report(
        spark, T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), store, f"{run}/run1"
    )


def ingest_into(
    spark: SparkSession, tables_dir: str, store_path: str, floor: dt.date = FLOOR, end: dt.date | None = None
) -> DataFrame:
    """One ingest run into the lasting store at ``store_path``, which is created if there is none.

    Loads bars with ``floor <= date < end``; ``end`` is today (UTC) by default, whose bars are not final yet.
    What the source covers is remembered in a ledger beside the store, so a run plans from new downloads only.
    Returns the run's report; raises an error that names the first failing rule.
    """
    end = end or dt.datetime.now(dt.timezone.utc).date()
    run = new_run_dir(spark, "ingest-into")
    feed, universe = T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir)
    ledger = CoverageLedger(spark, f"{store_path.rstrip('/')}.coverage")
    ledger.update(feed)
    firsts = ledger.coverage(floor, end)
    return I.run_ingest(spark, feed, universe, BarStore(spark, store_path), f"{run}/run", floor, end, firsts)


def source_coverage_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the source covered per ticker on every 1 February of 2021 to 2027, from one ledger updated on those days."""
    ledger, feed = CoverageLedger(spark, f"{new_run_dir(spark, 'coverage')}/ledger"), T.read_bar_feed(spark, tables_dir)
    runs = []
    for year in range(FLOOR.year + 1, END.year + 1):
        ledger.update(feed, dt.datetime(year, 2, 1, tzinfo=dt.timezone.utc))
        runs.append(ledger.coverage(FLOOR, END).select(F.lit(dt.date(year, 2, 1)).alias("run_date"), "*"))
    return reduce(DataFrame.unionByName, runs)


def ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run = _store_copy(spark, tables_dir, "ingest-rerun")
    feed = T.read_bar_feed(spark, tables_dir)
    universe = T.read_universe(spark, tables_dir)
    I.run_ingest_report(spark, feed, universe, store, f"{run}/run1")
    return I.run_ingest_report(spark, feed, universe, store, f"{run}/run2")


def scheduled_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly runs, up to each 1 January from 2021 to the end of the load window, into a store that starts absent."""
    from barsmith.plans.schedule import scheduled_loads as run

    folder = new_run_dir(spark, "scheduled")
    ends = [dt.date(year, 1, 1) for year in range(FLOOR.year + 1, END.year + 1)]
    store = BarStore(spark, f"{folder}/stored")
    return run(spark, T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), store, f"{folder}/runs", ends)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "initial-load")
    store = BarStore(spark, f"{run}/stored")
    I.initial_load(spark, T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), store)
    return store.read()


def incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, run = _store_copy(spark, tables_dir, "incremental-load")
    I.incremental_load(
        spark, T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), store, f"{run}/run1"
    )
    return store.read()


def resume_load(spark: SparkSession, tables_dir: str, store_path: str, plan_path: str) -> DataFrame:
    """Finish an interrupted incremental load of the store at ``store_path``.

    ``plan_path`` holds the start dates recorded by the interrupted run.
    Returns every row of the final table.
    """
    store = BarStore(spark, store_path)
    I.resume_load(spark, T.read_bar_feed(spark, tables_dir), store, plan_path)
    return store.read()


def upsert_restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.plans.merge import merge_bars

    store, _ = _store_copy(spark, tables_dir, "upsert")
    merge_bars(spark, _clean_extraction(spark, tables_dir), store)
    return store.read()


def repartition_stored_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.plans.merge import compact_by_year

    run = new_run_dir(spark, "compact")
    store = BarStore(spark, f"{run}/stored")
    compact_by_year(spark, T.read_stored_prices(spark, tables_dir), store)
    return store.read(with_year=True)


# --- quote panels ------------------------------------------------------------


def _panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.transform import read_panels

    return read_panels(spark, T.table_path(tables_dir, "quote_panel"))


def transform_quote_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.transform import clean_panel_rows

    return clean_panel_rows(_panel_rows(spark, tables_dir))


def panel_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.transform import summarize_panel_rows

    return summarize_panel_rows(_panel_rows(spark, tables_dir))


def load_quote_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.plans.panels import PanelLoadFailed, load_panel_rows

    store, _ = _store_copy(spark, tables_dir, "panels")
    try:
        return load_panel_rows(spark, _panel_rows(spark, tables_dir), store)
    except PanelLoadFailed as failed:
        return failed.report


# --- feed and store audits ---------------------------------------------------


def _audit():
    from barsmith.operators import feed_audit

    return feed_audit


def fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().fetch_summary(T.read_bar_feed(spark, tables_dir))


def feed_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().feed_exact_duplicates(T.read_bar_feed(spark, tables_dir))


def ticker_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().ticker_variants(T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir))


def universe_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().universe_duplicates(T.read_universe(spark, tables_dir))


def orphan_stored_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().orphan_stored_tickers(T.read_stored_prices(spark, tables_dir), T.read_universe(spark, tables_dir))


def trading_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().trading_calendar(T.read_bar_feed(spark, tables_dir))


def source_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().source_gaps(T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir))


def stale_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().stale_tickers(T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir))


def coverage_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().coverage_holes(T.read_bar_feed(spark, tables_dir), T.read_stored_prices(spark, tables_dir))


def hole_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().hole_refetch_plan(
        T.read_bar_feed(spark, tables_dir), T.read_universe(spark, tables_dir), T.read_stored_prices(spark, tables_dir), FLOOR, END
    )


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every delivered version of each bar as a table, and returns it."""
    from barsmith.operators.versions import bar_version_history as run

    path = f"{new_run_dir(spark, 'versions')}/bar_versions"
    run(T.read_bar_feed(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def restated_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().restated_bars(T.read_bar_feed(spark, tables_dir), T.read_stored_prices(spark, tables_dir))


def stored_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().stored_duplicate_keys(T.read_stored_prices(spark, tables_dir))


def approx_distinct_tickers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().approx_distinct_tickers_per_day(T.read_bar_feed(spark, tables_dir))


# --- returns and risk --------------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.returns import clean_bars

    return clean_bars(T.read_stored_prices(spark, tables_dir))


def _returns():
    from barsmith.operators import returns

    return returns


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().daily_returns(_clean(spark, tables_dir))


def cumulative_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().cumulative_returns(_clean(spark, tables_dir))


def annualized_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().annualized_returns(_clean(spark, tables_dir))


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().volatility(_clean(spark, tables_dir))


def max_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().max_drawdown(_clean(spark, tables_dir))


def rolling_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().rolling_returns(_clean(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().rolling_volatility(_clean(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().monthly_bars(_clean(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().top_movers(_clean(spark, tables_dir))


def volume_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().volume_leaders(_clean(spark, tables_dir))


def ewma_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().ewma_volatility(_clean(spark, tables_dir))


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().return_outliers(_clean(spark, tables_dir))


def return_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().return_quantiles_approx(_clean(spark, tables_dir))


# --- benchmark-relative ------------------------------------------------------


def excess_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.benchmark import excess_returns as run

    return run(_clean(spark, tables_dir))


def beta_to_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.benchmark import beta_to_benchmark as run

    return run(_clean(spark, tables_dir))


def rolling_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.benchmark import rolling_beta as run

    return run(_clean(spark, tables_dir))


# --- corporate actions -------------------------------------------------------


def corporate_action_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.corporate import corporate_action_factors as run

    return run(_clean(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


def dividend_yield_ttm(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.corporate import dividend_yield_ttm as run

    return run(_clean(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


def rebuild_adj_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.corporate import rebuild_adj_close as run

    return run(_clean(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


# --- economic series ---------------------------------------------------------


def econ_latest_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import latest_vintage

    return latest_vintage(T.read_econ(spark, tables_dir))


def econ_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import market_dates, point_in_time

    return point_in_time(T.read_econ(spark, tables_dir), market_dates(_clean(spark, tables_dir)))


def bars_with_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import bars_with_macro as run

    return run(_clean(spark, tables_dir), T.read_econ(spark, tables_dir))


def sharpe_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import sharpe_ratio as run

    return run(_clean(spark, tables_dir), T.read_econ(spark, tables_dir))


def returns_by_rate_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import returns_by_rate_regime as run

    return run(_clean(spark, tables_dir), T.read_econ(spark, tables_dir))


def macro_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import macro_correlation as run

    return run(_clean(spark, tables_dir), T.read_econ(spark, tables_dir))


def market_regime_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import market_regime_clusters as run

    return run(_clean(spark, tables_dir), T.read_econ(spark, tables_dir))


# --- portfolios --------------------------------------------------------------


def _pf():
    from barsmith.operators import portfolio

    return portfolio


def _clean_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars computed once and checkpointed: valuation reads them three times
    (market dates, as-of closes, benchmark closes), which would otherwise repeat
    the scan and aggregation of the stored table."""
    checkpoint_root(spark)
    return _clean(spark, tables_dir).checkpoint(eager=True)


def portfolio_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().positions(T.read_trades(spark, tables_dir))


def portfolio_daily_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().daily_value(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir))


def portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().portfolio_returns(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir))


def asset_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().asset_allocation(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir),
        T.read_universe(spark, tables_dir),
    )


def contribution_to_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().contribution_to_return(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir)
    )


def portfolio_vs_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().portfolio_vs_benchmark(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir)
    )


def portfolio_var(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().portfolio_var(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir))


def trade_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().trade_exceptions(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), T.read_universe(spark, tables_dir),
        _clean(spark, tables_dir),
    )


def duplicate_trade_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().duplicate_trade_submissions(T.read_trades(spark, tables_dir))


def portfolio_pair_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().pair_correlation(T.read_trades(spark, tables_dir), _clean(spark, tables_dir))


def sector_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.statements import sector_exposure as run

    return run(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir),
        T.read_sectors(spark, tables_dir),
    )


def base_currency_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.statements import base_currency_statement as run

    return run(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir),
        T.read_universe(spark, tables_dir), T.read_fx_rates(spark, tables_dir),
    )


def dividend_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.income import dividend_income as run

    return run(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.income import realized_gains as run

    return run(T.read_trades(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


# --- dashboards --------------------------------------------------------------


def build_price_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.plans.mart import build_price_mart as run

    return run(
        spark, _clean_once(spark, tables_dir), T.read_stored_prices(spark, tables_dir), T.read_universe(spark, tables_dir),
        new_run_dir(spark, "price-mart"),
    )


# --- streams -----------------------------------------------------------------
# The landed feed, a file or a folder of part files, is read as a stream, with progress and state kept in a
# fresh run folder so each call is a complete first pass.


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.feed_stream import read_feed_stream

    return read_feed_stream(spark, T.table_path(tables_dir, "bar_feed"))


def stream_feed_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.feed_stream import dedup_feed

    run = new_run_dir(spark, "stream-dedup")
    dedup_feed(_feed_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(S.FEED_SCHEMA).parquet(f"{run}/out")


def stream_latest_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.feed_stream import LATEST_BAR_SCHEMA, latest_bar, read_changelog

    run = new_run_dir(spark, "stream-latest")
    latest_bar(_feed_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")
    return read_changelog(spark, f"{run}/out", ["ticker"], LATEST_BAR_SCHEMA)


def stream_restatement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.feed_stream import read_restatement_alerts, restatement_alerts

    run = new_run_dir(spark, "stream-alerts")
    restatement_alerts(_feed_stream(spark, tables_dir), f"{run}/out", f"{run}/checkpoint")
    return read_restatement_alerts(spark, f"{run}/out")


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.feed_stream import ingest_feed

    store, run = _store_copy(spark, tables_dir, "stream-ingest")
    ingest_feed(_feed_stream(spark, tables_dir), store, f"{run}/quarantine", f"{run}/checkpoint")
    return store.read()


def stream_silent_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.streaming.silence import ALARM_SCHEMA, watch, write_alarms

    run = new_run_dir(spark, "stream-silence")
    write_alarms(watch(_feed_stream(spark, tables_dir), T.read_universe(spark, tables_dir)), f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(ALARM_SCHEMA).parquet(f"{run}/out")


# --- single rules over the landed feed ---------------------------------------
# Each returns the rows (or keys, or tickers) that break one rule, with the
# whole feed as the batch and the distinct universe tickers as expected.


def _offenders(spark: SparkSession, tables_dir: str, rule_order: int) -> DataFrame:
    return Q.rule_offenders(T.read_bar_feed(spark, tables_dir), rule_order)


def dq_null_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 1)


def dq_null_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 2)


def dq_null_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 3)


def dq_null_adj_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 4)


def dq_null_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 5)


def dq_duplicate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_keys(T.read_bar_feed(spark, tables_dir))


def dq_high_below_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 7)


def dq_high_below_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 8)


def dq_high_below_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 9)


def dq_open_below_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 10)


def dq_close_below_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 11)


def dq_missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    expected = P.universe_entries(T.read_universe(spark, tables_dir)).select("ticker")
    return Q.missing_tickers(T.read_bar_feed(spark, tables_dir), expected)


def dq_negative_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 13)


def dq_nonpositive_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 14)


def dq_nonpositive_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 15)


def dq_nonpositive_adj_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _offenders(spark, tables_dir, 16)


# --- reshaping and scans ------------------------------------------------------


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote panels in long layout, all-missing rows kept, before any cleaning."""
    return _panel_rows(spark, tables_dir)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed rows with none of the eight bar fields NULL or NaN, values untouched."""
    feed = T.read_bar_feed(spark, tables_dir)
    return feed.where(P.complete_flag())


def stored_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars in the typed bar schema; empty when the table is absent."""
    from barsmith.sources import fs

    path = T.table_path(tables_dir, "stored_prices")
    if not fs.exists(spark, path):
        return spark.createDataFrame([], S.BAR_SCHEMA)
    return T.read_stored_prices(spark, tables_dir)


# --- added reports ------------------------------------------------------------


def drawdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().drawdown_episodes(_clean(spark, tables_dir))


def stored_vs_source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _audit().stored_vs_source(T.read_bar_feed(spark, tables_dir), T.read_stored_prices(spark, tables_dir))


def portfolio_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().portfolio_turnover(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir))


def tracking_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pf().tracking_error(T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir))


def econ_release_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.macro import release_lags

    return release_lags(T.read_econ(spark, tables_dir))


def unannounced_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barsmith.operators.corporate import unannounced_splits as run

    return run(_clean(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


def liquidity_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _returns().liquidity_screen(_clean(spark, tables_dir))


def _performance():
    from barsmith.operators import performance

    return performance


def inflation_adjusted_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _performance().inflation_adjusted_returns(
        _clean(spark, tables_dir), T.read_corporate_actions(spark, tables_dir), T.read_econ(spark, tables_dir)
    )


def momentum_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _performance().momentum_backtest(_clean_once(spark, tables_dir), T.read_corporate_actions(spark, tables_dir))


def money_weighted_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _performance().money_weighted_return(
        T.read_trades(spark, tables_dir), T.read_portfolios(spark, tables_dir), _clean_once(spark, tables_dir),
        T.read_corporate_actions(spark, tables_dir),
    )


def load_econ_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly loads of economic releases, up to each 1 January from 2021 to 2028, into a store that starts absent."""
    from barsmith.plans.econ_store import load_releases

    store, econ = f"{new_run_dir(spark, 'econ')}/releases", T.read_econ(spark, tables_dir)
    return reduce(DataFrame.unionByName, [load_releases(spark, econ, store, dt.date(year, 1, 1)) for year in range(2021, 2029)])


def salvage_failed_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the feed into a copy of the stored table, then saves what is sound of the quarantined downloads."""
    from barsmith.plans.salvage import salvage_downloads
    from barsmith.streaming.feed_stream import ingest_feed

    store, run = _store_copy(spark, tables_dir, "salvage")
    ingest_feed(_feed_stream(spark, tables_dir), store, f"{run}/quarantine", f"{run}/checkpoint")
    quarantined = spark.read.schema(S.FEED_SCHEMA).parquet(f"{run}/quarantine")
    return salvage_downloads(spark, quarantined, store, f"{run}/faulty")


def refresh_price_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the mart, merges restated and new bars into the stored table, and brings the mart up to date."""
    from barsmith.operators.returns import clean_bars
    from barsmith.plans.mart import build_price_mart as build
    from barsmith.plans.mart import refresh_price_mart as run
    from barsmith.plans.merge import merge_bars

    store, folder = _store_copy(spark, tables_dir, "refresh-mart")
    universe = T.read_universe(spark, tables_dir)
    build(spark, _clean_once(spark, tables_dir), store.read(), universe, f"{folder}/mart")
    merge_bars(spark, _clean_extraction(spark, tables_dir), store)
    return run(spark, clean_bars(store.read()), store.read(), universe, f"{folder}/mart")
