"""Jobs that plan and count a load, on one small set of landed tables with results worked out by hand.

All tickers, bars and downloads are made up for the test:

* AA is listed twice, has a repeated stored row, and its newest bar was delivered again, with two prices.
* BB is stored from the 4th, but the source has it from the 3rd; its bar of the 2nd became incomplete.
* CC has only an incomplete bar, DD none at all, and ZZ is stored but no longer listed.
"""

import datetime as dt

import pytest

from barsmith import jobs
from barsmith import schema as S
from tests.helpers import T0, bar, bars, feed, feed_row, universe

D = dt.date
FLOOR, D2, D3, D4 = D(2020, 1, 1), D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4)
STORED = [bar(D2, "AA"), bar(D3, "AA"), bar(D3, "AA"), bar(D4, "BB"), bar(D2, "DD"), bar(D(2023, 5, 5), "ZZ")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    again = {"fetch_id": 2, "fetched_at": T0 + dt.timedelta(days=1)}
    landed = [
        *(feed_row(d, t) for t in ("AA", "BB") for d in (D2, D3, D4)),
        feed_row(D(2027, 1, 4), "AA"), feed_row(D4, "aa"), feed_row(D4, "CC", close=None),
        feed_row(D2, None), feed_row(D2, None, 7.0),
        feed_row(D4, "AA", 110.0, **again), feed_row(D4, "AA", 111.0, **again), feed_row(D2, "BB", high=float("nan"), **again),
    ]
    folder = str(tmp_path_factory.mktemp("tables"))
    feed(spark, landed).write.parquet(f"{folder}/bar_feed.parquet")
    universe(spark, ["AA", "BB", "CC", "AA", "DD"]).write.parquet(f"{folder}/ticker_universe.parquet")
    bars(spark, STORED).write.parquet(f"{folder}/stored_prices.parquet")
    return folder


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]


def test_stored_table_scan(spark, tables, workdir):
    assert rows(jobs.stored_table_scan(spark, tables), "ticker", "date") == STORED
    absent = jobs.stored_table_scan(spark, workdir)
    assert absent.schema == S.BAR_SCHEMA and absent.count() == 0


def test_stored_coverage(spark, tables):
    assert rows(jobs.stored_coverage(spark, tables), "ticker") == [
        ("AA", D2, D3, 3, 2), ("BB", D4, D4, 1, 1), ("DD", D2, D2, 1, 1), ("ZZ", D(2023, 5, 5), D(2023, 5, 5), 1, 1),
    ]


def test_planned_starts_and_groups(spark, tables):
    assert rows(jobs.source_start_dates(spark, tables), "pos") == [("AA", 0, D2), ("BB", 1, D3), ("CC", 2, None), ("DD", 4, None)]
    assert rows(jobs.plan_start_dates(spark, tables), "pos") == [
        ("AA", 0, D3, "incremental", D2, D2, D3),
        ("BB", 1, FLOOR, "backfill", D3, D4, D4),
        ("CC", 2, FLOOR, "new", None, None, None),
        ("DD", 4, D2, "source_empty", None, D2, D2),
    ]
    assert rows(jobs.extraction_groups(spark, tables), "first_pos") == [
        (D3, 0, 1, ["AA"]), (FLOOR, 1, 2, ["BB", "CC"]), (D2, 4, 1, ["DD"]),
    ]


def test_new_rows_and_counts(spark, tables):
    # The batch also holds AA of the 3rd and BB of the 4th, which are stored.
    new = jobs.new_rows(spark, tables).select("ticker", "date", "close")
    assert rows(new, "ticker", "date", "close") == [("AA", D4, 110.0), ("AA", D4, 111.0), ("BB", D3, 100.0)]
    assert rows(jobs.load_counts(spark, tables), "batch_rows") == [(5, 3, 6, 9)]


def test_repeated_keys_and_missing_tickers(spark, tables):
    found = jobs.dq_duplicate_key(spark, tables).select("date", "ticker", "n_rows")
    assert rows(found, "ticker") == [(D2, None, 2), (D4, "AA", 3), (D2, "BB", 2)]
    assert rows(jobs.dq_missing_tickers(spark, tables), "ticker") == [("DD",)]
