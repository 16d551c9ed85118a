"""Realized gains, worked out by hand. Trades, prices and splits are made up for the tests."""

import datetime as dt

from barsmith import schema as S
from barsmith.operators.income import realized_gains
from tests.helpers import T0

DAY = dt.date(2024, 3, 1)


def trade(number, day, side, quantity, price, portfolio=1, ticker="KOLD"):
    date = DAY + dt.timedelta(days=day)
    return (number, portfolio, ticker, date, T0, T0, side, quantity, price, None, "USD", f"ref-{number}")


def gains(spark, trades, splits=()):
    actions = [(i, t, "split", DAY + dt.timedelta(days=d), None, None, None, old, new, T0, "announced", None) for i, (t, d, old, new) in enumerate(splits)]
    got = realized_gains(spark.createDataFrame(trades, S.TRADES_SCHEMA), spark.createDataFrame(actions, S.CORPORATE_ACTIONS_SCHEMA))
    return {r["trade_id"]: (r["shares"], r["matched_shares"], r["proceeds"], r["cost"], r["gain"]) for r in got.collect()}


def test_oldest_lots_go_first_and_other_holdings_are_apart(spark):
    trades = [trade(1, 0, "BUY", 10.0, 5.0), trade(2, 1, "BUY", 10.0, 8.0), trade(3, 2, "SELL", 15.0, 9.0),
              trade(4, 2, "BUY", 5.0, 100.0, portfolio=2), trade(5, 3, "sell ", -5.0, 7.0)]
    assert gains(spark, trades) == {3: (15.0, 15.0, 135.0, 90.0, 45.0), 5: (5.0, 5.0, 35.0, 40.0, -5.0)}


def test_shares_without_a_lot_stay_unmatched_and_open_nothing(spark):
    trades = [trade(1, 0, "SELL", 4.0, 9.0), trade(2, 1, "BUY", 3.0, 2.0), trade(3, 2, "SELL", 5.0, 4.0), trade(4, 3, "SELL", 1.0, None)]
    assert gains(spark, trades) == {1: (4.0, 0.0, 0.0, 0.0, 0.0), 3: (5.0, 3.0, 12.0, 6.0, 6.0), 4: (1.0, 0.0, 0.0, 0.0, 0.0)}


def test_unknown_prices_make_only_what_needs_them_null(spark):
    trades = [trade(1, 0, "BUY", 2.0, None), trade(2, 1, "BUY", 2.0, 3.0), trade(3, 2, "SELL", 1.0, 5.0), trade(4, 3, "SELL", 1.0, None),
              trade(5, 4, "SELL", 1.0, float("nan")), trade(6, 5, "SELL", 1.0, 5.0)]
    assert gains(spark, trades) == {3: (1.0, 1.0, 5.0, None, None), 4: (1.0, 1.0, None, None, None),
                                    5: (1.0, 1.0, None, 3.0, None), 6: (1.0, 1.0, 5.0, 3.0, 2.0)}


def test_split_acts_on_open_lots_before_the_trades_of_its_day(spark):
    trades = [trade(1, 0, "BUY", 10.0, 6.0), trade(2, 2, "BUY", 10.0, 4.0), trade(3, 2, "SELL", 20.0, 4.0), trade(4, 3, "SELL", 10.0, 4.0)]
    splits = [("KOLD", 2, 1, 2), ("KOLD", 3, 0, 2), ("OTHER", 3, 1, 2)]
    assert gains(spark, trades, splits) == {3: (20.0, 20.0, 80.0, 60.0, 20.0), 4: (10.0, 10.0, 40.0, 40.0, 0.0)}
