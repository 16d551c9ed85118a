"""The sixteen ordered bar rules on small batches. All tickers and prices are made up for the tests."""

import datetime as dt

import pytest

from barsmith.operators.quality import ValidationError, rule_counts, rule_report, validate
from tests.helpers import bar, bars, universe

MON, TUE = dt.date(2023, 5, 8), dt.date(2023, 5, 9)


def check(spark, rows, expected=("NORD",)):
    return validate(bars(spark, rows), spark.createDataFrame([(t,) for t in expected], "ticker string"))


def first_failure(spark, rows, expected=("NORD",)):
    with pytest.raises(ValidationError) as error:
        check(spark, rows, expected)
    return error.value.rule


# Each bar breaks its rule and perhaps later ones, but none before it.  `bar` builds open = close =
# adjusted close = price, high = price + 1 and low = price - 1.
@pytest.mark.parametrize(
    ("rule", "values"),
    [
        ("dq_null_ticker", {"ticker": None}),
        ("dq_null_date", {"date": None}),
        ("dq_null_close", {"close": None}),
        ("dq_null_close", {"close": float("nan")}),
        ("dq_null_adj_close", {"adj_close": None}),
        ("dq_null_volume", {"volume": None}),
        ("dq_high_below_low", {"high": 11.5, "low": 12.5}),
        ("dq_high_below_open", {"open": 13.75}),
        ("dq_high_below_close", {"close": 13.75}),
        ("dq_open_below_low", {"open": 10.25}),
        ("dq_close_below_low", {"close": 10.25}),
        ("dq_missing_tickers", {"ticker": "nord"}),
        ("dq_negative_volume", {"volume": -40}),
        ("dq_nonpositive_open", {"open": -1.5, "low": -2.0}),
        ("dq_nonpositive_low", {"low": -0.5}),
        ("dq_nonpositive_adj_close", {"adj_close": -12.0}),
    ],
)
def test_each_rule_is_named(spark, rule, values):
    assert first_failure(spark, [bar(**{"date": MON, "ticker": "NORD", "price": 12.0} | values)]) == rule


def test_repeated_key_fails_though_values_differ(spark):
    assert first_failure(spark, [bar(MON, "NORD", 12.0), bar(MON, "NORD", 12.5)]) == "dq_duplicate_key"


def test_sound_bars_pass(spark):
    flat = bar(TUE, "NORD", 7.0, high=7.0, low=7.0, volume=0)
    missing_open = bar(MON, "NORD", 7.0, open=float("nan"))
    assert not any(r["violations"] for r in check(spark, [flat, missing_open]).collect())


def test_no_bars_fail_only_if_tickers_are_expected(spark):
    assert first_failure(spark, []) == "dq_missing_tickers"
    assert check(spark, [], ()).count() == 16


def test_report_counts_later_rules_too(spark):
    batch = bars(spark, [bar(MON, "NORD", 12.0, volume=-1, low=-3.0), bar(TUE, "NORD", 12.0, low=-3.0)])
    report = {r["rule"]: r for r in rule_report(batch, spark.createDataFrame([("NORD",)], "ticker string")).collect()}
    assert {k: r["violations"] for k, r in report.items() if r["violations"]} == {"dq_negative_volume": 1, "dq_nonpositive_low": 2}
    assert [k for k, r in report.items() if r["first_failure"]] == ["dq_negative_volume"]


def test_groups_are_judged_alone(spark):
    rows = [("a", *bar(MON, "NORD", 12.0)), ("b", *bar(MON, "NORD", 12.0, close=None))]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in bars(spark, []).schema)
    expected = spark.createDataFrame([("a", "NORD"), ("b", "NORD"), ("c", "NORD")], "part string, ticker string")
    report = rule_report(spark.createDataFrame(rows, f"part string, {columns}"), expected, ["part"])
    assert {r["part"]: r["rule"] for r in report.where("first_failure").collect()} == {"b": "dq_null_close", "c": "dq_missing_tickers"}


def test_missing_tickers_are_named_and_the_others_counted(spark):
    expected = universe(spark, [f"T{k:03d}" for k in range(33)]).select("ticker")
    (row,) = rule_counts(bars(spark, [bar(dt.date(2024, 1, 2), "T000")]), expected).collect()
    assert row["r12"] == 32 and row["missing_tickers"][0] == "T001" and row["missing_tickers"][-1] == "and 12 more" and len(row["missing_tickers"]) == 21
