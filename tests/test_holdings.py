"""Values, correlations and second listings on small histories that are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barsmith.operators import portfolio
from barsmith.operators.identity import same_security

START = dt.date(2024, 1, 1)
BAR = "ticker string, date date, adj_close double, close double"
TRADE = "trade_id long, portfolio_id long, ticker string, trade_date date, executed_at timestamp, price double, external_ref string, side string, quantity double"


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def trades(spark, rows):
    return spark.createDataFrame([(k, p, t, day(n), None, 1.0, str(k), side, q) for k, (p, t, n, side, q) in enumerate(rows)], TRADE)


def test_values_over_more_dates_than_one_list_holds(spark, monkeypatch):
    monkeypatch.setattr(portfolio, "DATES_PER_LIST", 4)
    dates = [n for n in range(30) if n % 7 < 5]
    closes = {"A": {n: 10.0 + n for n in dates if n != 9}, "B": {n: 100.0 for n in dates if n >= 8}}
    clean = spark.createDataFrame([(t, day(n), c, c) for t, of in closes.items() for n, c in of.items()], BAR)
    # Before the first date, at a weekend, twice within it, sold and bought again, before the first close, after the last date.
    booked = [(1, "A", -5, "BUY", 2.0), (1, "A", 5, "BUY", 1.0), (1, "A", 6, "SELL", 3.0), (1, "A", 16, "BUY", 4.0), (1, "B", 1, "BUY", 1.0), (2, "B", 40, "BUY", 1.0)]
    probes = spark.createDataFrame([(p, day(n)) for p in (1, 2) for n in dates], "portfolio_id long, date date")
    got = {(r[0], r[1]): (r[2], r[3]) for r in portfolio.value_on(portfolio.valid_trades(trades(spark, booked)), clean, probes).collect()}
    assert len(got) == 2 * len(dates)
    for p in (1, 2):
        for n in dates:
            value, priced = 0.0, 0
            for ticker, of in closes.items():
                held = sum(q if side == "BUY" else -q for owner, t, at, side, q in booked if (owner, t) == (p, ticker) and at <= n)
                known = [c for at, c in of.items() if at <= n]
                if held and known:
                    value, priced = value + held * known[-1], priced + 1
            assert got[p, day(n)] == (pytest.approx(value), priced)


def bytes_shuffled(plan) -> int:
    """Uncompressed bytes that all shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return bytes_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return bytes_shuffled(plan.plan())
    own = plan.metrics().apply("dataSize").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(bytes_shuffled(plan.children().apply(k)) for k in range(plan.children().size()))


def test_closes_are_not_sent_to_every_holder(spark, monkeypatch):
    monkeypatch.setattr(portfolio, "TICKERS_PER_BLOCK", 40, raising=False)
    holders, tickers, days = 50, 100, 256
    date = f"date_add(DATE '{START}', CAST(id % {days} AS int)) AS date"
    clean = spark.range(tickers * days).selectExpr(f"concat('T', id div {days}) AS ticker", date, "1.0D + id % 7 AS close")
    probes = spark.range(holders * days).selectExpr(f"id div {days} AS portfolio_id", date)
    booked = trades(spark, [(p, f"T{t}", 0, "BUY", 1.0 + p) for p in range(holders) for t in range(tickers)])
    values = portfolio.value_on(portfolio.valid_trades(booked), clean, probes)
    got = {(r["portfolio_id"], r["date"]): (r["market_value"], r["n_priced"]) for r in values.collect()}
    total = [sum(1.0 + (t * days + n) % 7 for t in range(tickers)) for n in range(days)]
    assert got == {(p, day(n)): ((1.0 + p) * total[n], tickers) for p in range(holders) for n in range(days)}
    assert bytes_shuffled(values._jdf.queryExecution().executedPlan()) < holders * tickers * days * 8


@pytest.mark.parametrize("tile", [3, 512])
def test_correlations_match_pairs_computed_singly(spark, monkeypatch, tile):
    """Also for tickers without bars, a flat series, one that is flat on the common dates only, and a missing value."""
    monkeypatch.setattr(portfolio, "TICKERS_PER_TILE", tile)
    noise = np.random.default_rng(5)
    series = {t: dict(enumerate(np.exp(noise.normal(size=60).cumsum() / 50))) for t in "ABCDE"}
    series["flat"] = dict.fromkeys(range(60), 3.0)
    series["half"] = {n: 2.0 if n < 40 else 2.0 + n for n in range(60)}
    series["short"] = {n: float(n + 1) ** 0.5 for n in range(35)}
    series["nan"] = series["A"] | {30: float("nan")}
    clean = spark.createDataFrame([(t, day(n), float(c), 1.0) for t, of in series.items() for n, c in of.items()], BAR)
    names = [*series, "none"]
    got = portfolio.pair_correlation(trades(spark, [(7, t, 0, "BUY", 1.0) for t in names]), clean).collect()
    returns = {t: {n: of[n] / of[n - 1] - 1 for n in of if n} for t, of in series.items()} | {"none": {}}
    assert sorted((r["ticker_a"], r["ticker_b"]) for r in got) == sorted((a, b) for a in names for b in names if a < b)
    for r in got:
        a, b = returns[r["ticker_a"]], returns[r["ticker_b"]]
        common = sorted(a.keys() & b.keys())
        x, y = (np.array([of[n] for n in common]) for of in (a, b))
        assert r["n"] == len(common)
        if len(common) < 20 or not np.ptp(x) or not np.ptp(y):
            assert r["corr"] is None
        else:
            assert r["corr"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9, nan_ok=True)


def test_listing_too_short_to_hash_is_left_alone(spark):
    noise = np.random.default_rng(2).normal(size=400)
    rows = [(t, day(n), float(x)) for t in ("A", "B") for n, x in enumerate(noise)] + [("new", day(n), 0.1 * n) for n in range(5)]
    got = same_security(spark.createDataFrame(rows, "ticker string, date date, ret double")).collect()
    assert [(r["ticker_a"], r["ticker_b"], r["n_common"]) for r in got] == [("A", "B", 400)]
