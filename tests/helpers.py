"""Builders of small landed-feed and stored-bar frames for tests.

Tickers, prices, volumes and downloads built here are made up for the tests.
"""

import datetime as dt

from barsmith import schema as S

T0 = dt.datetime(2026, 9, 1, 22, 0, 0)


def feed_row(date, ticker, price=100.0, fetch_id=1, fetched_at=T0, volume=1000.0, **over):
    row = dict(
        fetch_id=fetch_id, fetched_at=fetched_at, date=date, ticker=ticker,
        adj_close=price, close=price, high=price + 1, low=price - 1, open=price, volume=volume,
    )
    row.update(over)
    return tuple(row[c] for c in S.FEED_COLS)


def feed(spark, rows):
    return spark.createDataFrame(rows, S.FEED_SCHEMA)


def bar(date, ticker, price=100.0, volume=1000, **over):
    row = dict(date=date, ticker=ticker, open=price, high=price + 1, low=price - 1, close=price, adj_close=price, volume=volume)
    row.update(over)
    return tuple(row[c] for c in S.BAR_COLS)


def bars(spark, rows):
    return spark.createDataFrame(rows, S.BAR_SCHEMA)


def universe(spark, tickers):
    rows = [(i, t, None, t, "USD", dt.date(2020, 1, 1), None) for i, t in enumerate(tickers)]
    return spark.createDataFrame(rows, S.UNIVERSE_SCHEMA)


def weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out
