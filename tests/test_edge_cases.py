"""Constant prices, folders of part files, and first writes that were empty or interrupted."""

import datetime as dt
import os

import pytest

from barsmith import jobs
from barsmith.__main__ import main
from barsmith.operators.benchmark import beta_to_benchmark
from barsmith.operators.macro import macro_correlation
from barsmith.operators.portfolio import pair_correlation
from barsmith.schema import ECON_SCHEMA, TRADES_SCHEMA
from barsmith.sources.store import BarStore
from tests.helpers import bar, bars, feed, feed_row, universe, weekdays

D = dt.date


def test_correlations_with_a_constant_ticker_are_null(spark):
    """Made-up prices: FLAT never moves, XBM and MOVE do."""
    days = weekdays(D(2021, 1, 4), 420)
    rows = [bar(d, t, 50.0 if t == "FLAT" else 50.0 + (k * k) % 7) for k, d in enumerate(days) for t in ("XBM", "FLAT", "MOVE")]
    clean = bars(spark, rows)
    beta = {r["ticker"]: r for r in beta_to_benchmark(clean, "XBM").collect()}
    assert (beta["FLAT"]["beta"], beta["FLAT"]["corr"]) == (0.0, None) or beta["FLAT"]["beta"] is None
    assert beta["MOVE"]["corr"] == pytest.approx(1.0)

    months = [D(2021 + m // 12, m % 12 + 1, 1) for m in range(19)]
    econ = [dict(series_id="CPI", obs_date=m, vintage_date=m, value=100.0 + (k * k) % 5, units="", frequency="M") for k, m in enumerate(months)]
    got = {r["ticker"]: r["corr"] for r in macro_correlation(clean, spark.createDataFrame(econ, ECON_SCHEMA)).collect()}
    assert got["FLAT"] is None and got["MOVE"] is not None

    at = dt.datetime(2021, 1, 4)
    trades = [
        dict(
            trade_id=k, portfolio_id=1, ticker=t, trade_date=D(2021, 1, 4), executed_at=at, booked_at=at, side="BUY",
            quantity=1.0, price=1.0, fees=None, currency="USD", external_ref=str(k),
        )
        for k, t in enumerate(["FLAT", "MOVE", "XBM"])
    ]
    pairs = pair_correlation(spark.createDataFrame(trades, TRADES_SCHEMA), clean).collect()
    assert {(r["ticker_a"], r["ticker_b"]): r["corr"] and round(r["corr"], 9) for r in pairs} == {
        ("FLAT", "MOVE"): None, ("FLAT", "XBM"): None, ("MOVE", "XBM"): 1.0
    }


def test_streams_read_a_file_and_a_folder_alike(spark, workdir):
    rows = feed(spark, [feed_row(d, t) for d in weekdays(D(2021, 1, 4), 6) for t in ("AA", "BB")])
    rows.repartition(3).write.parquet(f"{workdir}/folder/bar_feed.parquet")
    rows.coalesce(1).write.parquet(f"{workdir}/single")
    (part,) = [f for f in os.listdir(f"{workdir}/single") if f.endswith(".parquet")]
    os.makedirs(f"{workdir}/file")
    os.link(f"{workdir}/single/{part}", f"{workdir}/file/bar_feed.parquet")
    for kind in ("folder", "file"):
        assert jobs.stream_feed_dedup(spark, f"{workdir}/{kind}").count() == 12
        assert jobs.stream_latest_bar(spark, f"{workdir}/{kind}").count() == 2


def test_loads_go_on_after_an_empty_or_interrupted_first_write(spark, workdir):
    row = bars(spark, [bar(D(2021, 1, 4), "AA")])
    empty = BarStore(spark, f"{workdir}/empty")
    empty.create(row.limit(0))
    assert empty.exists() and empty.read().count() == 0
    empty.append(row)
    assert empty.read().count() == 1
    os.makedirs(f"{workdir}/stopped/_temporary/0")
    stopped = BarStore(spark, f"{workdir}/stopped")
    assert not stopped.exists()
    stopped.create(row)
    assert stopped.read().count() == 1


def test_command_line_loads_a_lasting_store(spark, workdir, capsys):
    def landed(name, rows):
        feed(spark, rows).write.parquet(f"{workdir}/{name}/bar_feed.parquet")
        universe(spark, ["AA"]).write.parquet(f"{workdir}/{name}/ticker_universe.parquet")
        return ["ingest_market_bars", f"{workdir}/{name}", "--store", f"{workdir}/store"]

    good = landed("good", [feed_row(d, "AA") for d in weekdays(D(2021, 1, 4), 5)])
    for _ in range(2):
        assert main(good) == 0
        assert BarStore(spark, f"{workdir}/store").read().count() == 5
    assert main(landed("bad", [feed_row(D(2021, 1, 8), "AA"), feed_row(D(2021, 1, 11), "AA", volume=-1.0)])) == 1
    assert "dq_negative_volume" in capsys.readouterr().err
