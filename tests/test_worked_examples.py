"""Reports on prices and portfolios, worked out by hand. All prices, trades, rates and classes are made up."""

import datetime as dt

import pytest

from barsmith import schema as S
from barsmith.operators import income, macro, portfolio, returns, statements, versions
from tests.helpers import T0, bar, bars, feed, feed_row, universe

D = dt.date
NAN = float("nan")


def rows(frame, *order):
    return [tuple(r) for r in frame.orderBy(*order).collect()]



def trade(number, date, side, quantity, price=1.0, ticker="AA", portfolio_id=1, ref=None):
    return (number, portfolio_id, ticker, date, T0, T0, side, quantity, price, None, "USD", ref or f"ref-{number}")


def trades(spark, *booked):
    return spark.createDataFrame(booked, S.TRADES_SCHEMA)


def life(spark, start, closed=None, currency="USD"):
    return spark.createDataFrame([(1, "p", currency, None, start, closed, "s")], S.PORTFOLIOS_SCHEMA)


@pytest.fixture(scope="module")
def prices(spark):
    """AA falls by half, recovers and falls again; BB has one bar; a key with differing rows and a price of 0 do not count."""
    series = [100.0, 50.0, 120.0, 60.0]
    stored = [bar(d, "AA", p) for d, p in zip([D(2023, 12, 28), D(2023, 12, 29), D(2024, 1, 2), D(2024, 1, 3)], series, strict=True)]
    stored += [stored[0], bar(D(2024, 1, 4), "AA", 7.0), bar(D(2024, 1, 4), "AA", 8.0), bar(D(2024, 1, 5), "AA", 0.0), bar(D(2024, 1, 2), "BB", 5.0)]
    return returns.clean_bars(bars(spark, stored))


def test_annualized_returns(prices):
    aa, bb = rows(returns.annualized_returns(prices), "ticker")
    assert aa == ("AA", D(2023, 12, 28), D(2024, 1, 3), 4, pytest.approx(-0.4), pytest.approx(0.6**84 - 1))
    assert bb == ("BB", D(2024, 1, 2), D(2024, 1, 2), 1, 0.0, None)


def test_volatility_by_year(prices):
    # Returns are -1/2 in 2023, then 7/5 and -1/2: mean 9/20, deviations of 19/20 each.
    first, second = rows(returns.volatility(prices), "year")
    assert first == ("AA", 2023, 1, -0.5, None)
    assert second == ("AA", 2024, 2, pytest.approx(0.45), pytest.approx((2 * 0.95**2 * 252) ** 0.5))


def test_largest_fall_is_the_earliest_of_equal_ones(prices):
    assert rows(returns.max_drawdown(prices), "ticker") == [
        ("AA", -0.5, D(2023, 12, 28), D(2023, 12, 29)), ("BB", 0.0, D(2024, 1, 2), D(2024, 1, 2)),
    ]


def test_portfolio_value_and_returns(spark, prices):
    booked = trades(
        spark, trade(1, D(2023, 12, 28), "BUY", 2.0, 90.0), trade(2, D(2023, 12, 28), "BUY", 2.0, 90.0, ref="ref-1"),
        trade(3, D(2023, 12, 30), " sell", -1.0, 70.0), trade(4, D(2024, 1, 2), "BUY", 3.0, None, "BB"),
        trade(5, D(2024, 1, 2), "BUY", 9.0, 1.0, "ZZ"), trade(6, D(2024, 1, 2), None, 9.0),
    )
    open_until = life(spark, D(2023, 12, 28), D(2024, 1, 3))
    assert rows(portfolio.daily_value(booked, open_until, prices), "date") == [
        (1, D(2023, 12, 28), 200.0, 1), (1, D(2023, 12, 29), 100.0, 1), (1, D(2024, 1, 2), 135.0, 2),
    ]
    # On 2 January: a sale at 70 came in between, ZZ cost 9, and what BB cost is not known.
    assert rows(portfolio.portfolio_returns(booked, open_until, prices), "date") == [
        (1, D(2023, 12, 29), 0.0, -0.5), (1, D(2024, 1, 2), -61.0, pytest.approx((135 - 100 + 61) / 100)),
    ]


def test_series_as_known_then(spark, prices):
    released = [
        (D(2023, 11, 1), D(2023, 12, 29), 1.0), (D(2023, 11, 1), D(2024, 1, 2), 2.0), (D(2023, 12, 1), D(2024, 1, 3), 3.0),
        (D(2023, 12, 1), D(2024, 1, 3), 3.0), (D(2024, 1, 1), D(2024, 1, 3), None), (D(2023, 10, 1), D(2024, 1, 3), 9.0),
    ]
    econ = spark.createDataFrame([("CPI_INDEX", *r, "index", "M") for r in released], S.ECON_SCHEMA)
    assert rows(macro.point_in_time(econ, macro.market_dates(prices)), "date") == [
        ("CPI_INDEX", D(2023, 12, 29), D(2023, 11, 1), 1.0), ("CPI_INDEX", D(2024, 1, 2), D(2023, 11, 1), 2.0),
        ("CPI_INDEX", D(2024, 1, 3), D(2023, 12, 1), 3.0),
    ]


def test_sector_weights_follow_the_class_in_force(spark, prices):
    booked = trades(spark, trade(1, D(2023, 12, 28), "BUY", 1.0), trade(2, D(2024, 1, 2), "BUY", 8.0, ticker="BB"))
    classes = [(1, "AA", "Energy", "Oil", D(2020, 1, 1)), (2, "AA", " TECH ", None, D(2024, 1, 1)), (3, "AA", "Tech", " Chips", D(2024, 1, 1)),
               (4, "BB", "tech", "", D(2023, 1, 1)), (5, "BB", "Later", "x", D(2024, 1, 4))]
    got = statements.sector_exposure(booked, life(spark, D(2023, 1, 1)), prices, spark.createDataFrame(classes, S.SECTORS_SCHEMA))
    assert rows(got, "date", "industry") == [
        (1, D(2023, 12, 29), "energy", "oil", 50.0, 1.0, 1.0),
        (1, D(2024, 1, 3), "tech", "chips", 60.0, pytest.approx(0.6), pytest.approx(1.0)),
        (1, D(2024, 1, 3), "tech", "unknown", 40.0, pytest.approx(0.4), pytest.approx(1.0)),
    ]


def test_statement_in_the_portfolios_own_currency(spark, prices):
    booked = trades(spark, trade(1, D(2023, 12, 28), "BUY", 2.0), trade(2, D(2024, 1, 2), "BUY", 4.0, ticker="BB"))
    listed = universe(spark, ["AA"])
    listed = listed.unionByName(spark.createDataFrame([(7, "BB", None, "BB", "CHF", D(2020, 1, 1), None)], S.UNIVERSE_SCHEMA))
    rates = [(D(2023, 12, 1), "EUR", "USD", 1.25), (D(2023, 12, 29), "EUR", "USD", NAN), (D(2024, 1, 3), "EUR", "USD", 1.0), (D(2024, 1, 3), "EUR", "GBP", 9.0)]
    fx = spark.createDataFrame([*rates, rates[0]], S.FX_SCHEMA)
    got = statements.base_currency_statement(booked, life(spark, D(2023, 1, 1), currency="EUR"), prices, listed, fx)
    # 100 dollars are 80 euros in December and 100 in January; no rate is known for Swiss francs.
    assert rows(got, "date") == [(1, D(2023, 12, 29), "EUR", 80.0, None, 0), (1, D(2024, 1, 3), "EUR", 120.0, pytest.approx(20.0), 1)]


def test_dividends_count_shares_after_splits(spark):
    booked = trades(
        spark, trade(1, D(2024, 1, 2), "BUY", 10.0), trade(2, D(2024, 2, 1), "BUY", 5.0), trade(3, D(2024, 3, 1), "SELL", 25.0),
        trade(4, D(2024, 3, 4), "SELL", 3.0),
    )

    def action(number, kind, date, cash=None, old=None, new=None, status="announced"):
        return (number, "AA", kind, date, None, None, cash, old, new, T0, status, None)

    actions = [
        action(1, "dividend", D(2024, 1, 2), 1.0), action(2, "Dividend ", D(2024, 1, 15), 0.5), action(3, "split", D(2024, 2, 1), None, 1, 2),
        action(4, "dividend", D(2024, 3, 1), 2.0), action(5, "dividend", D(2024, 3, 4), 2.0), action(6, "dividend", D(2024, 3, 5), 2.0),
        action(7, "dividend", D(2024, 2, 20), 2.0, status="cancelled"), action(8, "dividend", D(2024, 4, 1), 2.0),
    ]
    got = income.dividend_income(booked, life(spark, D(2024, 1, 1), D(2024, 4, 1)), spark.createDataFrame(actions, S.CORPORATE_ACTIONS_SCHEMA))
    # 10 shares become 20, 5 are bought after the split, 25 are sold, and 3 more are owed.
    assert rows(got.select("ex_date", "shares", "income"), "ex_date") == [
        (D(2024, 1, 15), 10.0, 5.0), (D(2024, 3, 1), 25.0, 50.0), (D(2024, 3, 5), -3.0, -6.0),
    ]


def test_versions_of_a_bar(spark):
    day, later = D(2024, 1, 2), [T0 + dt.timedelta(days=k) for k in range(6)]
    delivered = [(1, 10.0), (2, 10.0000001), (3, 11.0), (4, 12.0), (4, 13.0), (5, 10.0)]
    landed = [feed_row(day, "AA", p, fetch_id=k, fetched_at=later[k]) for k, p in delivered]
    landed += [landed[0], feed_row(day, "AA", 99.0, fetch_id=2, fetched_at=later[2], volume=NAN)]
    got = versions.bar_version_history(feed(spark, landed)).select("version_no", "valid_from", "valid_to", "close", "n_deliveries")
    assert rows(got, "version_no") == [
        (1, later[1], later[3], 10.0, 2), (2, later[3], later[5], 11.0, 1), (3, later[5], None, 10.0, 1),
    ]
