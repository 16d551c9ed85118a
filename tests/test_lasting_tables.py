"""Tables that last between runs: economic releases, salvaged downloads and the price mart.  The data is made up."""

import datetime as dt
import glob
import os

from barsmith import schema as S
from barsmith.operators.returns import clean_bars
from barsmith.plans.econ_store import load_releases, read_releases
from barsmith.plans.mart import build_price_mart, read_price_mart, refresh_price_mart
from barsmith.plans.salvage import salvage_downloads
from barsmith.sources.store import BarStore
from tests.helpers import bar, bars, feed, feed_row, universe

D = dt.date


def test_releases_are_appended_once(spark, workdir):
    rows = [
        ("A", D(2020, 1, 1), D(2020, 2, 1), 1.0), ("A", D(2020, 1, 1), D(2020, 2, 1), 1.0), ("A", D(2020, 1, 1), D(2021, 2, 1), 2.0),
        ("A", D(2020, 2, 1), D(2021, 3, 1), 5.0), ("A", D(2020, 3, 1), D(2021, 3, 1), float("nan")), ("B", D(2020, 1, 1), D(2020, 3, 1), 7.0),
    ]
    econ, path = spark.createDataFrame([(*r, "u", "M") for r in rows], S.ECON_SCHEMA), f"{workdir}/econ"
    runs = [sorted(tuple(r)[1:] for r in load_releases(spark, econ, path, end).collect()) for end in (D(2021, 1, 1), D(2022, 1, 1), D(2022, 1, 1))]
    b = ("B", 0, 0, 0, D(2020, 1, 1), D(2020, 3, 1))
    assert runs[0] == [("A", 1, 1, 0, D(2020, 1, 1), D(2020, 2, 1)), ("B", 1, 1, *b[3:])]
    assert runs[1] == [("A", 2, 1, 1, D(2020, 2, 1), D(2021, 3, 1)), b]
    assert runs[2] == [("A", 0, 0, 0, D(2020, 2, 1), D(2021, 3, 1)), b]
    assert read_releases(spark, path).count() == 4


def test_sound_rows_of_failed_downloads_are_loaded(spark, workdir):
    first, later = dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10)
    day = [D(2024, 1, d) for d in range(1, 9)]
    rows = [
        feed_row(day[0], "AA", fetched_at=first), feed_row(day[1], "AA", fetched_at=first), feed_row(day[1], "AA", fetched_at=first),
        feed_row(day[2], "AA", fetched_at=first), feed_row(day[2], "AA", 7.0, fetched_at=first), feed_row(day[3], "AA", fetched_at=first, high=1.0),
        feed_row(day[4], "AA", fetched_at=first, volume=1.5), feed_row(day[5], "AA", fetched_at=first, close=None),
        feed_row(day[1], "AA", 8.0, fetch_id=2, fetched_at=later), feed_row(day[2], "AA", 9.0, fetch_id=2, fetched_at=later),
    ]
    store = BarStore(spark, f"{workdir}/bars")
    store.create(bars(spark, [bar(day[0], "AA", 1.0)]))

    def run():
        return sorted((r["fetch_id"], r["date"].day, r["close"], r["outcome"]) for r in salvage_downloads(spark, feed(spark, rows), store, f"{workdir}/faulty").collect())

    faulty = [(1, 3, 7.0, "dq_duplicate_key"), (1, 3, 100.0, "dq_duplicate_key"), (1, 4, 100.0, "dq_high_below_low"), (1, 5, 100.0, "volume_not_whole")]
    assert run() == sorted([(1, 1, 100.0, "stored"), (1, 2, 100.0, "loaded"), *faulty, (2, 2, 8.0, "stored"), (2, 3, 9.0, "loaded")])
    table = sorted((r["date"].day, r["close"]) for r in store.read().collect())
    assert table == [(1, 1.0), (2, 100.0), (3, 9.0)]
    assert spark.read.parquet(f"{workdir}/faulty").count() == 4
    assert {r[3] for r in run()} == {"stored", *(f[3] for f in faulty)} and store.read().count() == 3


def test_refreshed_mart_equals_a_new_one(spark, workdir):
    listed, folder = universe(spark, ["AA", "BB"]), f"{workdir}/mart"
    old = [bar(D(2023, 12, 28), "AA", 10.0), bar(D(2024, 1, 2), "AA", 11.0), bar(D(2024, 1, 3), "AA", 12.0)]
    new = [*old[:2], bar(D(2024, 1, 3), "AA", 13.0), bar(D(2024, 1, 4), "BB", 5.0)]

    def refresh(rows):
        stored = bars(spark, rows)
        return sorted((r["date"].day, r["ticker"], r["change"], r["close"], r["is_month_end"]) for r in refresh_price_mart(spark, clean_bars(stored), stored, listed, folder).collect())

    build_price_mart(spark, clean_bars(bars(spark, old)), bars(spark, old), listed, folder).count()
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/fact_price/year=2023/*.parquet")}
    assert refresh(new) == [(3, "AA", "updated", 13.0, False), (4, "BB", "inserted", 5.0, True)]
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/fact_price/year=2023/*.parquet")}
    assert refresh(new) == []
    anew = build_price_mart(spark, clean_bars(bars(spark, new)), bars(spark, new), listed, f"{workdir}/anew")
    spark.catalog.refreshByPath(folder)
    assert sorted(map(repr, read_price_mart(spark, folder).collect())) == sorted(map(repr, anew.collect()))
    assert refresh(old) == [(3, "AA", "updated", 12.0, True), (4, "BB", "deleted", None, None)]
