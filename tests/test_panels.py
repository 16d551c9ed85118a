"""Quote-panel loads: download order, first failure, earliest version per key."""

import datetime as dt

import pytest

from barsmith.plans.panels import PanelLoadFailed, load_quote_panels
from barsmith.sources.store import BarStore
from barsmith.sources.tables import panel_schema
from tests.helpers import bar, bars

D = dt.date


def row(fetch_id, fetched_at, date, price, high=None):
    high = price + 1 if high is None else high
    # field order per ticker: adj_close, close, high, low, open, volume
    return (fetch_id, fetched_at, date, price, price, high, price - 1, price, 100.0)


def test_second_download_fails_first_is_loaded_third_skipped(spark, workdir):
    t1, t2, t3 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    rows = [
        row(30, t3, D(2024, 3, 4), 12.0),
        row(10, t1, D(2024, 1, 3), 10.0),
        row(10, t1, D(2024, 1, 4), 10.5),
        row(20, t2, D(2024, 2, 5), 11.0, high=1.0),
    ]
    panel = spark.createDataFrame(rows, panel_schema(["spy"]))
    store = BarStore(spark, f"{workdir}/stored")
    store.create(bars(spark, [bar(D(2024, 1, 3), "SPY", 9.0)]))
    with pytest.raises(PanelLoadFailed) as err:
        load_quote_panels(spark, panel, store)
    assert err.value.rule == "dq_high_below_low"
    report = {r["fetch_id"]: (r["status"], r["rows_clean"], r["rows_new"]) for r in err.value.report.collect()}
    assert report == {10: ("loaded", 2, 1), 20: ("failed", 1, None), 30: ("skipped", None, None)}
    got = {r["date"]: r["close"] for r in store.read().collect()}
    assert got == {D(2024, 1, 3): 9.0, D(2024, 1, 4): 10.5}


def test_earliest_download_fixes_a_new_key(spark, workdir):
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = [row(2, t2, D(2024, 1, 5), 20.0), row(1, t1, D(2024, 1, 5), 10.0)]
    store = BarStore(spark, f"{workdir}/stored")
    store.create(bars(spark, [bar(D(2023, 1, 3), "SPY", 9.0)]))
    report = load_quote_panels(spark, spark.createDataFrame(rows, panel_schema(["spy"])), store)
    assert {r["fetch_id"]: r["rows_new"] for r in report.collect()} == {1: 1, 2: 0}
    assert {r["date"]: r["close"] for r in store.read().collect()}[D(2024, 1, 5)] == 10.0
