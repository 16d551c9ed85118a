"""Merged download windows against all possible choices."""

import datetime as dt
import itertools

import numpy as np

from barsmith.operators.planning import plan_start_dates
from barsmith.operators.windows import cheapest_starts, merge_extraction_groups
from tests.helpers import bar, bars, feed, feed_row, universe, weekdays


def brute_force(surplus, at_most):
    n = len(surplus)
    choices = [(0, *rest) for k in range(at_most) for rest in itertools.combinations(range(1, n), k)]

    def total(chosen):
        return sum(surplus[max(c for c in chosen if c <= d), d] for d in range(n))

    return list(min(choices, key=lambda c: (total(c), len(c), c)))


def test_choice_of_starts_equals_all_choices():
    rng = np.random.default_rng(3)
    for case in range(300):
        n = int(rng.integers(1, 9))
        counts = np.triu(rng.integers(0, 1 + case % 4, (n, n)), 1)  # bars in interval k of tickers planned for d
        surplus = counts[::-1].cumsum(axis=0)[::-1]
        for at_most in (1, 2, 3, 4):
            assert cheapest_starts(surplus, at_most) == brute_force(surplus, at_most), (surplus, at_most)


def test_tickers_join_the_latest_earlier_group(spark):
    days = weekdays(dt.date(2024, 1, 1), 30)
    tickers = ["A", "B", "C", "D", "E"]
    landed = feed(spark, [feed_row(d, t) for d in days for t in tickers])
    ends = {"A": 0, "B": 10, "C": 12, "D": 25, "E": 26}
    stored = bars(spark, [bar(d, t) for t in tickers for d in {days[0], days[ends[t]]}])
    plan = plan_start_dates(landed, universe(spark, tickers), stored)
    merged = merge_extraction_groups(landed, plan, at_most=3).orderBy("start_date").collect()
    assert [tuple(r) for r in merged] == [(days[0], 1, ["A"], 0), (days[10], 2, ["B", "C"], 2), (days[25], 2, ["D", "E"], 1)]
    assert merge_extraction_groups(landed, plan.limit(0)).count() == 0
