"""Approximate and recursive jobs checked against brute force on the landed tables."""

import math

import numpy as np
import pandas as pd

from barsmith import jobs
from tests.conftest import data_dir


def test_distinct_tickers_estimate_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["date"]: r["n_tickers_est"] for r in jobs.approx_distinct_tickers_per_day(spark, folder).collect()}
    feed = pd.read_parquet(f"{folder}/bar_feed.parquet", columns=["date", "ticker"])
    exact = feed.dropna(subset=["date"]).groupby("date")["ticker"].nunique()
    assert set(est) == set(exact.index)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_are_returns_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    rets = pd.DataFrame([r.asDict() for r in jobs.daily_returns(spark, folder).collect()]).dropna(subset=["ret"])
    got = {r["ticker"]: r for r in jobs.return_quantiles_approx(spark, folder).collect()}
    for ticker, series in rets.groupby("ticker")["ret"]:
        values = np.sort(series.to_numpy())
        n = len(values)
        row = got[ticker]
        assert row["n"] == n
        for p, name in [(0.01, "q01"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95"), (0.99, "q99")]:
            positions = np.nonzero(values == row[name])[0] + 1
            target = math.ceil(p * n)
            assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * n + 1


def test_ewma_matches_the_recursion(spark):
    folder = data_dir("sf0.001")
    rets = pd.DataFrame([r.asDict() for r in jobs.daily_returns(spark, folder).collect()]).dropna(subset=["ret"])
    got = pd.DataFrame([r.asDict() for r in jobs.ewma_volatility(spark, folder).collect()])
    assert len(got) == len(rets)
    merged = rets.merge(got, on=["ticker", "date"])
    for _, g in merged.sort_values("date").groupby("ticker"):
        v = None
        for r, vol in zip(g["ret"], g["ewma_vol"]):
            v = r * r if v is None else 0.94 * v + 0.06 * r * r
            assert math.isclose(vol, math.sqrt(252 * v), rel_tol=1e-9)


def test_regime_clusters_cover_clustered_months(spark):
    folder = data_dir("sf0.01")
    rows = jobs.market_regime_clusters(spark, folder).collect()
    assert rows
    assert {r["regime"] for r in rows} <= {0, 1, 2}
    for r in rows:
        assert 1 <= r["n_months"] <= r["regime_months"]


def test_sketches_of_two_landings_merge_to_the_whole(spark):
    from barsmith.operators.feed_audit import estimate_tickers, merge_ticker_sketches, ticker_sketches
    from barsmith.sources.tables import read_bar_feed

    feed = read_bar_feed(spark, data_dir("sf0.01"))
    first, second = feed.where("fetched_at < '2024-01-01'"), feed.where("fetched_at >= '2024-01-01'")
    merged = estimate_tickers(merge_ticker_sketches(ticker_sketches(first), ticker_sketches(second)))
    whole = estimate_tickers(ticker_sketches(feed))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_drawdown_episodes_match_a_direct_scan(spark):
    folder = data_dir("sf0.001")
    clean = pd.DataFrame([r.asDict() for r in jobs.daily_returns(spark, folder).collect()])
    want = []
    for ticker, g in clean.sort_values("date").groupby("ticker"):
        peak = None
        for date, adj in zip(g["date"], g["adj_close"]):
            if peak is None or adj >= peak[1]:
                if peak is not None and trough[1] < peak[1]:
                    want.append((ticker, peak[0], trough[0], date))
                peak, trough = (date, adj), (date, adj)
            elif adj < trough[1]:
                trough = (date, adj)
        if trough[1] < peak[1]:
            want.append((ticker, peak[0], trough[0], None))
    got = [(r["ticker"], r["peak_date"], r["trough_date"], r["recovery_date"]) for r in jobs.drawdown_episodes(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
