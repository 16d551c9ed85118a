"""Returns after inflation, by money put in, and of the momentum strategy, worked out by hand.  All prices and trades are made up."""

import datetime as dt
import math

import numpy as np
import pytest

from barsmith import schema as S
from barsmith.operators.performance import annual_rate, inflation_adjusted_returns, momentum_backtest, money_weighted_return
from barsmith.operators.returns import clean_bars
from tests.helpers import bar, bars

D = dt.date


def split(spark, ticker, ex_date, new_shares):
    row = (1, ticker, "split", ex_date, None, None, None, 1, new_shares, dt.datetime(2020, 1, 1), "announced", None)
    return spark.createDataFrame([row], S.CORPORATE_ACTIONS_SCHEMA)


def test_annual_rate():
    year = np.array([365, 0])
    assert annual_rate(np.array([-100.0, 110.0]), year) == pytest.approx(0.1)
    assert annual_rate(np.array([-100.0, 10.0]), year) == pytest.approx(-0.9)
    assert annual_rate(np.array([-100.0, 100.0]), year) == 0.0
    assert annual_rate(np.array([100.0, 10.0]), year) is None
    assert annual_rate(np.array([-1.0, 100.0]), year) is None  # would need more than 1000 %
    # (1 + r - 1.1)(1 + r - 1.5) = 0: the rate nearer to 0 counts.
    assert annual_rate(np.array([1.0, -2.6, 1.65]), np.array([730, 365, 0])) == pytest.approx(0.1)


def test_real_return(spark):
    clean = clean_bars(bars(spark, [bar(D(2023, 1, 30), "AA", 50.0), bar(D(2023, 1, 31), "AA", 40.0), bar(D(2024, 1, 5), "AA", 24.0), bar(D(2024, 2, 1), "AA", 30.0)]))
    levels = [(D(2023, 1, 1), D(2023, 2, 10), 100.0), (D(2024, 1, 1), D(2024, 2, 10), 1.0), (D(2024, 1, 1), D(2024, 3, 10), 110.0), (D(2024, 1, 1), D(2024, 4, 10), math.nan)]
    econ = spark.createDataFrame([("CPI_INDEX", *level, "index", "M") for level in [*levels, levels[0]]], S.ECON_SCHEMA)
    (row,) = inflation_adjusted_returns(clean, split(spark, "AA", D(2023, 6, 1), 2), econ).collect()
    assert tuple(row)[:2] == ("AA", D(2024, 1, 1))
    assert tuple(row)[2:] == pytest.approx((24 / 20 - 1, 0.1, 1.2 / 1.1 - 1))
    (row,) = inflation_adjusted_returns(clean, split(spark, "ZZ", D(2023, 6, 1), 2), econ.limit(1)).collect()
    assert row["inflation"] is None and row["real_return"] is None and row["nominal_return"] == pytest.approx(-0.4)


def test_momentum_holds_the_best_past_year(spark):
    rows = [bar(D(2023, 1, 31), t, 10.0) for t in ("AA", "BB", "XBM")]
    rows += [bar(D(2024, 1, 31), "AA", 12.0), bar(D(2024, 1, 31), "BB", 11.0), bar(D(2024, 1, 31), "XBM", 10.5)]
    rows += [bar(D(2024, 2, 1), "XBM", 10.0), bar(D(2024, 2, 2), "AA", 15.0), bar(D(2024, 3, 1), "XBM", 11.0), bar(D(2024, 3, 4), "AA", 1.0)]
    (row,) = momentum_backtest(clean_bars(bars(spark, rows)), split(spark, "ZZ", D(2024, 1, 1), 2), held=1).collect()
    # AA is bought on 1 February at its last price, 12, and sold on 1 March at 15.
    assert tuple(row)[:3] == (D(2024, 2, 1), 3, ["AA"]) and tuple(row)[3:] == pytest.approx((0.25, 0.1, 1.25))


def test_money_weighted_return(spark):
    clean = clean_bars(bars(spark, [bar(D(2023, 1, 2), "AA", 100.0), bar(D(2024, 1, 2), "AA", 60.0)]))
    life = [(k, "p", "USD", None, D(2023, 1, 1), None, "s") for k in (1, 2)]
    at = dt.datetime(2023, 1, 2)
    trade = (1, 1, "AA", D(2023, 1, 2), at, at, "BUY", 10.0, 99.0, 10.0, "USD", "r")
    late = (2, 1, "AA", D(2024, 1, 3), at, at, "BUY", 5.0, 99.0, 10.0, "USD", "q")
    got = money_weighted_return(
        spark.createDataFrame([trade, late], S.TRADES_SCHEMA), spark.createDataFrame(life, S.PORTFOLIOS_SCHEMA), clean, split(spark, "AA", D(2023, 6, 1), 2)
    ).orderBy("portfolio_id").collect()
    assert tuple(got[0]) == (1, D(2024, 1, 2), 1200.0, 200.0, pytest.approx(0.2))
    assert tuple(got[1]) == (2, D(2024, 1, 2), 0.0, 0.0, None)
