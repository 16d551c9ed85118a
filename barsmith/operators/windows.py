"""Fewest download windows: merge the start-date groups of a load for vendors that limit calls.

A ticker may join a group that starts earlier than planned; the bars in between are read
again for nothing.  The cheapest choice of start dates is found by dynamic programming over
the planned dates.  Spark counts the surplus; what the driver sees is one number per planned
date and market date, which the calendar bounds, however many tickers and bars there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.planning import source_bars, window_filter
from barsmith.session import checkpoint_root


def cheapest_starts(surplus: np.ndarray, at_most: int) -> list[int]:
    """Which of n start dates to keep, the first always among them, for the least surplus.

    ``surplus[i, d]`` is what the tickers planned for date d cost if they start at date i <= d.  Of equal
    totals the one with the fewest dates wins, then the one whose dates come first.
    """
    n = len(surplus)
    # cost[i, j]: the tickers of dates i to j - 1 all start at i.
    cost = np.hstack([np.zeros((n, 1), np.int64), np.triu(surplus).cumsum(axis=1)])
    cost = cost - np.take_along_axis(cost, np.arange(n)[:, None], axis=1)
    best, steps = [cost[:, n]], []
    for _ in range(1, min(at_most, n)):
        # One more date: from i on, the group of i ends where the next one, j > i, begins.
        total = np.where(np.arange(n)[None, :] > np.arange(n)[:, None], cost[:, :n] + best[-1][None, :], np.iinfo(np.int64).max // 4)
        steps.append(total.argmin(axis=1))
        best.append(total.min(axis=1))
    count = int(np.argmin([b[0] for b in best]))
    chosen = [0]
    for step in reversed(steps[:count]):
        chosen.append(int(step[chosen[-1]]))
    return chosen


def merge_extraction_groups(feed: DataFrame, plan: DataFrame, at_most: int = 4) -> DataFrame:
    """At most ``at_most`` groups for the planned tickers: start_date, n_tickers, tickers (by position), surplus_rows.

    ``plan`` is the result of ``plan_start_dates``.  No ticker starts later than planned.  Surplus rows are
    the source bars, incomplete ones included, between a ticker's new and its planned start.
    """
    checkpoint_root(plan.sparkSession)
    plan = plan.select("ticker", "pos", "start_date").checkpoint()
    starts = sorted(r[0] for r in plan.select("start_date").distinct().collect())
    if not starts:
        return plan.sparkSession.createDataFrame([], "start_date date, n_tickers bigint, tickers array<string>, surplus_rows bigint")
    early = window_filter(feed, starts[0], starts[-1]).join(plan.select("ticker", "start_date"), "ticker")
    counts = source_bars(early.where("date < start_date")).groupBy("start_date", "date").count().toPandas()
    surplus = np.zeros((len(starts), len(starts)), np.int64)
    days = np.array(starts, "datetime64[D]")
    planned = np.searchsorted(days, counts["start_date"].to_numpy("datetime64[D]"))
    reached = np.searchsorted(days, counts["date"].to_numpy("datetime64[D]"), "right") - 1
    np.add.at(surplus, (reached, planned), counts["count"].to_numpy(np.int64))
    surplus = surplus[::-1].cumsum(axis=0)[::-1]
    chosen = cheapest_starts(surplus, at_most)
    ends = [*chosen[1:], len(starts)]
    groups = [(starts[i], int(surplus[i, i:j].sum())) for i, j in zip(chosen, ends, strict=True)]
    joined = F.array_max(F.filter(F.array(*[F.lit(d) for d, _ in groups]), lambda d: d <= F.col("start_date")))
    merged = plan.groupBy(joined.alias("start_date")).agg(
        F.count("*").alias("n_tickers"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "ticker"))), lambda x: x["ticker"]).alias("tickers"),
    )
    return merged.join(F.broadcast(plan.sparkSession.createDataFrame(groups, "start_date date, surplus_rows bigint")), "start_date")

