"""Start dates per ticker: new, source_empty, backfill and incremental."""

import datetime as dt

from barsmith.operators import planning as P
from tests.helpers import bar, bars, feed, feed_row, universe

D = dt.date


def plan(spark, stored_rows, source_rows, tickers, table=True):
    stored = bars(spark, stored_rows) if table else None
    out = P.plan_start_dates(feed(spark, source_rows), universe(spark, tickers), stored)
    return {r["ticker"]: (r["start_date"], r["reason"]) for r in out.collect()}


def test_each_reason_in_one_run(spark):
    """One ticker for each way to start; made-up listings."""
    stored = [
        bar(D(2022, 6, 1), "LATE"), bar(D(2022, 6, 30), "LATE"),
        bar(D(2021, 2, 3), "FULL"), bar(D(2022, 6, 29), "FULL"),
        bar(D(2021, 9, 1), "GONE"), bar(D(2021, 9, 7), "GONE"),
    ]
    source = [
        feed_row(D(2021, 2, 3), "LATE"), feed_row(D(2021, 2, 3), "FULL"), feed_row(D(2022, 7, 1), "FRESH"),
        feed_row(D(2021, 9, 8), "GONE", high=None),
    ]
    assert plan(spark, stored, source, ["FRESH", "LATE", "FULL", "GONE"]) == {
        "FRESH": (D(2020, 1, 1), "new"),
        "LATE": (D(2020, 1, 1), "backfill"),
        "FULL": (D(2022, 6, 29), "incremental"),
        "GONE": (D(2021, 9, 7), "source_empty"),
    }


def test_every_ticker_is_new_without_stored_rows(spark):
    source = [feed_row(D(2023, 4, 5), "FULL")]
    for table in (True, False):
        assert plan(spark, [], source, ["FULL"], table=table) == {"FULL": (D(2020, 1, 1), "new")}


def test_latest_download_wins_and_incomplete_latest_hides_key(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    rows = [
        feed_row(D(2021, 1, 4), "SPY", fetch_id=1, fetched_at=t1),
        feed_row(D(2021, 1, 4), "SPY", fetch_id=2, fetched_at=t2, close=None),
        feed_row(D(2021, 1, 5), "SPY", fetch_id=2, fetched_at=t2),
    ]
    got = P.source_start_dates(feed(spark, rows), universe(spark, ["SPY", "spy"])).collect()
    assert {r["ticker"]: r["source_min_date"] for r in got} == {"SPY": D(2021, 1, 5), "spy": None}


def test_groups_keep_universe_order(spark):
    rows = [("B", 1, D(2021, 1, 1)), ("A", 0, D(2021, 1, 1)), ("C", 2, D(2020, 1, 1))]
    plan_df = spark.createDataFrame(rows, "ticker string, pos long, start_date date")
    got = {r["start_date"]: (r["first_pos"], r["n_tickers"], r["tickers"]) for r in P.extraction_groups(plan_df).collect()}
    assert got == {D(2021, 1, 1): (0, 2, ["A", "B"]), D(2020, 1, 1): (2, 1, ["C"])}


def test_extract_window_is_inclusive_at_start_and_exclusive_at_end(spark):
    rows = [feed_row(D(2021, 1, d), "SPY") for d in (4, 5, 6)] + [feed_row(D(2027, 1, 1), "SPY")]
    plan_df = spark.createDataFrame([("SPY", 0, D(2021, 1, 5))], "ticker string, pos long, start_date date")
    got = sorted(r["date"] for r in P.extract_window(feed(spark, rows), plan_df, D(2027, 1, 1)).collect())
    assert got == [D(2021, 1, 5), D(2021, 1, 6)]


def test_start_dates_apply_before_the_latest_version_window(spark):
    rows = [feed_row(D(2021, 1, d), "FULL") for d in (4, 5)]
    plan_df = spark.createDataFrame([("FULL", 0, D(2021, 1, 5))], "ticker string, pos long, start_date date")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = P.extract_window(feed(spark, rows), plan_df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert text.index("Window") < text.index("hashpartitioning(date") < text.index("start_date#", text.index("Join"))
