"""Split detection from price jumps against announced actions (made-up prices and actions)."""

import datetime as dt

from barsmith import schema as S
from barsmith.operators.corporate import unannounced_splits
from tests.helpers import bar, bars

D = dt.date


def actions(spark, rows):
    return spark.createDataFrame(rows, S.CORPORATE_ACTIONS_SCHEMA)


def split(ticker, ex_date, status="announced", action_id=1):
    return (action_id, ticker, "Split ", ex_date, None, None, None, 1, 2, dt.datetime(2024, 1, 1), status, None)


def test_two_for_one_drop_is_flagged_only_without_a_split(spark):
    clean = bars(spark, [bar(D(2024, 3, 1), "AAA", 100.0), bar(D(2024, 3, 4), "AAA", 50.2), bar(D(2024, 3, 5), "AAA", 51.0),
                         bar(D(2024, 3, 1), "BBB", 100.0), bar(D(2024, 3, 4), "BBB", 49.9)])
    acts = actions(spark, [split("BBB", D(2024, 3, 4)), split("AAA", D(2024, 3, 4), status="cancelled", action_id=2)])
    got = [(r["ticker"], r["date"], r["split_factor"]) for r in unannounced_splits(clean, acts).collect()]
    assert got == [("AAA", D(2024, 3, 4), 2.0)]
