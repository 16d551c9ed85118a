"""Refetch windows, scheduled loads and the price mart. Tickers, bars and downloads are made up for the tests."""

import datetime as dt

import pytest

from barsmith import schema as S
from barsmith.operators import planning, versions
from barsmith.operators.feed_audit import hole_refetch_plan
from barsmith.operators.macro import macro_correlation
from barsmith.plans.mart import MartError, build_price_mart, check_keys
from barsmith.plans.schedule import scheduled_loads
from barsmith.sources.store import BarStore
from tests.helpers import bar, bars, feed, feed_row, universe, weekdays

D = dt.date


def test_refetch_windows_cover_holes_before_the_next_load(spark):
    days = weekdays(D(2024, 1, 1), 10)
    source = feed(spark, [feed_row(d, t) for d in days for t in ("KOLD", "GONE", "LATE")])
    kept = {"KOLD": [0, 3, 4, 6, 9], "GONE": [0, 9], "LATE": [1, 3, 9]}  # LATE is read from the floor again
    stored = bars(spark, [bar(days[i], t) for t, at in kept.items() for i in at])
    got = sorted(tuple(r) for r in hole_refetch_plan(source, universe(spark, ["KOLD", "LATE"]), stored).collect())
    after = dt.timedelta(days=1)
    assert got == [("KOLD", days[1], days[2] + after, 2), ("KOLD", days[5], days[5] + after, 1), ("KOLD", days[7], days[8] + after, 2)]


def test_scheduled_runs_go_on_from_the_store_after_a_failure(spark, workdir):
    listed = spark.createDataFrame(
        [(0, "KOLD", None, "", "USD", D(2019, 1, 1), None), (1, "NEWT", None, "", "USD", D(2021, 6, 1), None),
         (2, "NONE", None, "", "USD", D(2019, 1, 1), None)], S.UNIVERSE_SCHEMA)
    rows = [feed_row(D(y, 5, 3), "KOLD") for y in (2020, 2021, 2022)] + [feed_row(D(2021, 7, 1), "NEWT", volume=-1.0)]
    store, ends = BarStore(spark, f"{workdir}/t"), [D(2021, 1, 1), D(2022, 1, 1), D(2023, 1, 1)]
    got = [tuple(r) for r in scheduled_loads(spark, feed(spark, rows), listed, store, f"{workdir}/runs", ends).collect()]
    assert got == [
        (ends[0], 1, 1, 1, "loaded", None, 1, 1),
        (ends[1], 1, 2, 1, "failed", "dq_negative_volume", 1, 2),
        (ends[2], 1, 2, 1, "failed", "dq_negative_volume", 1, 3),
    ]
    again = scheduled_loads(spark, feed(spark, rows[:3]), listed, store, f"{workdir}/again", ends[2:]).first()
    assert (again["status"], again["rows_new"], again["rows_stored"]) == ("loaded", 0, 3)


def test_price_mart_describes_bars_and_keeps_keys(spark, workdir):
    days = [D(2024, 1, 30), D(2024, 2, 1), D(2024, 2, 27)]
    stored = bars(spark, [bar(days[0], "KOLD", 10.0), bar(days[1], "KOLD", 12.0), bar(days[2], "ODD", 5.0)])
    args = (stored, universe(spark, ["KOLD", "IDLE"]))
    first = {(r["date"], r["ticker"]): r for r in build_price_mart(spark, stored, *args, f"{workdir}/a").collect()}
    assert {k: (r["date_key"], r["listed"], r["is_month_end"], r["display_name"], r["ret"]) for k, r in first.items()} == {
        (days[0], "KOLD"): (20240130, True, True, "KOLD", None),
        (days[1], "KOLD"): (20240201, True, False, "KOLD", pytest.approx(0.2)),
        (days[2], "ODD"): (20240227, False, True, None, None),
    }
    grown = stored.union(bars(spark, [bar(days[2], "AAA")]))
    for r in build_price_mart(spark, grown, grown, args[1], f"{workdir}/b").collect():
        assert r["security_key"] == first.get((r["date"], r["ticker"]), r)["security_key"]
    assert spark.read.parquet(f"{workdir}/a/dim_date").count() == 29
    assert spark.read.parquet(f"{workdir}/a/dim_security").count() == 3


def test_mart_refuses_repeated_and_missing_keys(spark):
    fact, once = spark.range(2).toDF("k"), spark.range(1).toDF("k")
    for dimension in (once, fact.union(once)):
        with pytest.raises(MartError):
            check_keys(fact, dimension, "k")


def test_series_without_a_common_month_is_reported_with_none(spark):
    econ = spark.createDataFrame([("OLD", D(1990, 1, 1), D(1990, 2, 1), 1.0, "", "M")], S.ECON_SCHEMA)
    got = macro_correlation(bars(spark, [bar(D(2024, 1, 2), "KOLD")]), econ).collect()
    assert [tuple(r) for r in got] == [("KOLD", "OLD", 0, None)]


def test_versions_are_dealt_by_the_number_of_deliveries(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 2)
    rows = [feed_row(dt.date(2024, 1, 2) + dt.timedelta(days=n), "AA") for n in range(40)]
    assert versions.deliveries(feed(spark, rows)).rdd.getNumPartitions() == 20


def test_scheduled_runs_look_up_latest_bars_once(spark, workdir, monkeypatch):
    seen, latest = [], planning.source_bars
    monkeypatch.setattr(planning, "source_bars", lambda rows: seen.append(rows) or latest(rows))
    monkeypatch.setattr(planning, "complete_source_keys", lambda rows: seen.append(rows) or latest(rows).where(planning.complete_flag()))
    rows = [feed_row(dt.date(year, 3, 2), "AA", price, fetch_id=k) for year in (2021, 2022) for k, price in ((1, 5.0), (2, 6.0))]
    store = BarStore(spark, f"{workdir}/stored")
    runs = scheduled_loads(spark, feed(spark, rows), universe(spark, ["AA"]), store, f"{workdir}/runs", [dt.date(2022, 1, 1), dt.date(2023, 1, 1)])
    assert [r["rows_new"] for r in runs.orderBy("end_date").collect()] == [1, 1]
    assert {r["close"] for r in store.read().collect()} == {6.0}
    assert len(seen) == 1
