"""Portfolio positions, valuation, returns, attribution and risk.

Valuation "as of" a date needs, per (portfolio, ticker), the position after
all trades up to that date and the latest clean close up to that date.  The
position is a running sum over the pair's trades and probe dates, where trades
sort before a probe of the same date.  Closes are carried forward once per
ticker and joined on ticker and date.  A pair's timeline is bounded by the
calendar, and the per-date sums are then ordinary grouped aggregates.

Portfolio, universe and trade sides are joined without broadcast hints: they
grow with the data, so adaptive execution decides from their measured size.
Only market dates (bounded by the calendar) are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.columns import safe_div
from barsmith.operators.calendar import number_dates
from barsmith.operators.planning import universe_entries
from barsmith.schema import TRADING_DAYS
from barsmith.session import checkpoint_root

#: Length of the lists of closes that positions are valued with.
DATES_PER_LIST = 64
#: About how many tickers' lists over the same dates meet their positions in one task.
TICKERS_PER_BLOCK = 8192
#: Most tickers of a portfolio whose returns one task compares with as many others.
TICKERS_PER_TILE = 512


def trade_side() -> F.Column:
    return F.upper(F.trim(F.col("side")))


def valid_trades(trades: DataFrame) -> DataFrame:
    """BUY/SELL trades with non-zero quantity, a resubmitted reference counted once.

    ``shares`` is +|quantity| for a buy and -|quantity| for a sell (a sell
    booked with a negative quantity is the same sell).
    """
    live = trades.where(trade_side().isin("BUY", "SELL") & (F.col("quantity") != 0))
    # The first booking of each reference: a partially aggregated min, joined
    # back on (external_ref, trade_id), which is unique -- a heavily
    # resubmitted reference never lands in a single task.
    firsts = live.groupBy("external_ref").agg(F.min("trade_id").alias("trade_id"))
    once = live.join(firsts, ["external_ref", "trade_id"], "left_semi")
    shares = F.when(trade_side() == "BUY", F.abs("quantity")).otherwise(-F.abs("quantity"))
    return once.select(
        "trade_id", "portfolio_id", "ticker", "trade_date", "executed_at", "price", "external_ref", shares.alias("shares")
    )


def positions(trades: DataFrame) -> DataFrame:
    daily = valid_trades(trades).groupBy("portfolio_id", "ticker", "trade_date").agg(
        F.sum("shares").alias("net_shares")
    )
    w = Window.partitionBy("portfolio_id", "ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position", F.sum("net_shares").over(w))


def closes_on(clean: DataFrame, dates: DataFrame) -> DataFrame:
    """Each ticker's latest clean close on every one of ``dates`` from its first bar on.

    A close is laid out over the days until the ticker's next one.  The work is done once per ticker,
    however many portfolios hold it, and is bounded by tickers times calendar days.
    """
    last_day = F.lit(dates.agg(F.max("date")).first()[0]).cast("date")
    following = F.lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    # `least` skips a missing next date, so the last close reaches to the last day asked for.
    spans = clean.where(F.col("close").isNotNull()).select(
        "ticker", "close", F.col("date").alias("_from"), F.least(F.date_sub(following, 1), last_day).alias("_until")
    )
    days = spans.where(F.col("_from") <= F.col("_until")).select(
        "ticker", "close", F.explode(F.sequence("_from", "_until")).alias("date")
    )
    return days.join(F.broadcast(dates.select("date").distinct()), "date", "left_semi")


def holdings_asof(valid: DataFrame, clean: DataFrame, probes: DataFrame) -> DataFrame:
    """Position and latest clean close of every ticker at each probe from its first trade on.

    ``probes`` holds (portfolio_id, date), on dates of the market calendar.  Returns (portfolio_id,
    ticker, date, position, close, value) with ``value`` NULL unless the position is
    non-zero and a close is known.
    """
    net = valid.groupBy("portfolio_id", "ticker", F.col("trade_date").alias("date")).agg(F.sum("shares").alias("net"))
    firsts = valid.groupBy("portfolio_id", "ticker").agg(F.min("trade_date").alias("_first"))
    probe_rows = probes.select("portfolio_id", "date").join(firsts, "portfolio_id").where(F.col("date") >= F.col("_first"))
    events = net.select("portfolio_id", "ticker", "date", F.lit(False).alias("_probe"), "net").unionByName(
        probe_rows.select("portfolio_id", "ticker", "date", F.lit(True).alias("_probe"), F.lit(0.0).alias("net"))
    )
    w = Window.partitionBy("portfolio_id", "ticker").orderBy("date", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    held = events.withColumn("position", F.sum("net").over(w)).where("_probe")
    value = F.when(F.col("position") != 0, F.col("position") * F.col("close"))
    traded = clean.join(firsts.select("ticker").distinct(), "ticker", "left_semi")
    return held.join(closes_on(traded, probes), ["ticker", "date"], "left").select(
        "portfolio_id", "ticker", "date", "position", "close", value.alias("value")
    )


def life_dates(portfolios: DataFrame, dates: DataFrame) -> DataFrame:
    """(portfolio_id, date) for market dates with inception <= date < closed_on.

    Each portfolio's life is expanded to calendar days with a narrow
    ``sequence`` explode and matched to market dates by an equi join on date.
    """
    last_day = dates.agg(F.max("date")).first()[0]
    if last_day is None:
        return dates.sparkSession.createDataFrame([], "portfolio_id bigint, date date")
    stop = F.least(F.coalesce(F.date_sub("closed_on", 1), F.lit(last_day)), F.lit(last_day))
    days = portfolios.where(F.col("inception_date") <= stop).select(
        "portfolio_id", F.explode(F.sequence("inception_date", stop)).alias("date")
    )
    return days.join(F.broadcast(dates.select("date")), "date").select("portfolio_id", "date")


def month_ends(portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    """(portfolio_id, date) of each portfolio's last market date in every calendar month of its life."""
    days = life_dates(portfolios, clean.select("date").distinct())
    return days.groupBy("portfolio_id", F.trunc("date", "month")).agg(F.max("date").alias("date")).select("portfolio_id", "date")


def daily_value(trades: DataFrame, portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    return value_on(valid_trades(trades), clean, life_dates(portfolios, clean.select("date").distinct()))


def value_on(valid: DataFrame, clean: DataFrame, probes: DataFrame) -> DataFrame:
    """Market value and number of priced tickers of a portfolio at each probe (portfolio_id, date).

    Dates are numbered, and a ticker's closes are kept as lists over ``DATES_PER_LIST`` numbers.  Positions
    and lists of the same dates meet in blocks of many tickers, where a portfolio's values are summed at once:
    a list crosses the network once, however many portfolios hold the ticker, and a holding as one row per list.
    """
    checkpoint_root(probes.sparkSession)
    calendar = number_dates(probes.select("date")).checkpoint()
    first_day, last = calendar.agg(F.min("date"), F.max("idx")).first()
    # The number of the first date on or after each day; the calendar bounds it.
    after = F.date_add(F.lag("date").over(Window.orderBy("idx")), 1)
    days = calendar.select("idx", "date", F.coalesce(after, "date").alias("_after")).select(
        "idx", F.explode(F.sequence("_after", "date")).alias("trade_date")
    )
    reached = F.when(F.col("trade_date") < F.lit(first_day), 1).otherwise(F.col("idx"))

    pair = Window.partitionBy("portfolio_id", "ticker").orderBy("trade_date")
    net = valid.groupBy("portfolio_id", "ticker", "trade_date").agg(F.sum("shares").alias("_net"))
    numbered = net.join(F.broadcast(days), "trade_date", "left").withColumn("idx", reached).where("idx IS NOT NULL")
    changes = numbered.select(
        "portfolio_id", "ticker", F.sum("_net").over(pair.rowsBetween(Window.unboundedPreceding, 0)).alias("_position"),
        F.col("idx").alias("_from"), F.coalesce(F.lead("idx").over(pair) - 1, F.lit(last)).alias("_until"),
    )
    part = F.floor(F.col("idx") / DATES_PER_LIST)
    spans = changes.where((F.col("_position") != 0) & (F.col("_from") <= F.col("_until"))).withColumn(
        "_part", F.explode(F.sequence(F.floor(F.col("_from") / DATES_PER_LIST), F.floor(F.col("_until") / DATES_PER_LIST)))
    )

    traded = clean.join(valid.select("ticker").distinct(), "ticker", "left_semi")
    # From a ticker's first bar on there is a close for every date, so a list has no gaps.
    lists = closes_on(traded, calendar).join(F.broadcast(calendar), "date").groupBy("ticker", part.alias("_part")).agg(
        F.min("idx").alias("_first"), F.max("idx").alias("_last"), F.array_sort(F.collect_list(F.struct("idx", "close")))["close"].alias("_closes")
    )
    tickers = clean.agg(F.approx_count_distinct("ticker")).first()[0]
    block = F.pmod(F.xxhash64("ticker"), F.lit(tickers // TICKERS_PER_BLOCK + 1)).alias("_block")
    met = spans.select("_part", block, "ticker", "portfolio_id", "_position", "_from", "_until").unionByName(
        lists.select("_part", block, "ticker", F.col("_first").alias("_from"), F.col("_last").alias("_until"), "_closes"),
        allowMissingColumns=True,
    ).repartition("_part", "_block")
    # A ticker's list comes before the positions in it.
    listed = Window.partitionBy("_part", "_block", "ticker").orderBy(F.col("_closes").isNull())
    found = F.first(F.struct("_from", "_until", "_closes")).over(listed.rowsBetween(Window.unboundedPreceding, 0))
    begin, end = F.greatest("_from", "_list._from"), F.least("_until", "_list._until")
    held = met.withColumn("_list", found).where(F.col("_position").isNotNull() & (begin <= end)).select(
        "portfolio_id", "_position", begin.alias("_begin"),
        F.posexplode(
            F.slice("_list._closes", (begin - F.col("_list._from") + 1).cast("int"), F.greatest(end - begin + 1, F.lit(0)).cast("int"))
        ).alias("_at", "_close"),
    )
    values = held.groupBy("portfolio_id", (F.col("_begin") + F.col("_at")).alias("idx")).agg(
        F.sum(F.col("_position") * F.col("_close")).alias("_mv"), F.count(F.lit(1)).alias("_n")
    )
    return probes.join(F.broadcast(calendar), "date", "left").join(values, ["portfolio_id", "idx"], "left").select(
        "portfolio_id",
        "date",
        F.coalesce("_mv", F.lit(0.0)).alias("market_value"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_priced"),
    )


def _flows_to_rows(valid: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Cash flow of priced trades assigned to the first row date on or after the trade.

    ``rows`` holds (portfolio_id, date); the result has ``keys`` + (date, flow,
    traded) where ``keys`` are grouping columns of the trades besides the
    portfolio (e.g. ticker).  Trades after the last row date are not assigned.
    """
    flows = valid.groupBy("portfolio_id", *keys, F.col("trade_date").alias("date")).agg(
        F.sum(F.when(F.col("price").isNotNull(), F.col("shares") * F.col("price"))).alias("flow"),
        F.max(F.lit(True)).alias("traded"),
    )
    markers = rows.select("portfolio_id", "date").distinct()
    if keys:
        markers = markers.join(valid.select("portfolio_id", *keys).distinct(), "portfolio_id")
    events = flows.select("portfolio_id", *keys, "date", F.lit(0).alias("_k"), "flow", "traded").unionByName(
        markers.select(
            "portfolio_id", *keys, "date", F.lit(1).alias("_k"), F.lit(None).cast("double").alias("flow"),
            F.lit(None).cast("boolean").alias("traded"),
        )
    )
    # From the last date back, the next marker is the latest one seen: a running frame, not one per row.
    back = Window.partitionBy("portfolio_id", *keys).orderBy(F.desc("date"), F.desc("_k"))
    ahead = back.rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.last(F.when(F.col("_k") == 1, F.col("date")), ignorenulls=True).over(ahead)
    assigned = events.withColumn("_row_date", nxt).where((F.col("_k") == 0) & F.col("_row_date").isNotNull())
    return assigned.groupBy("portfolio_id", *keys, F.col("_row_date").alias("date")).agg(
        F.sum("flow").alias("flow"), F.max("traded").alias("traded")
    )


def portfolio_returns(trades: DataFrame, portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    valid = valid_trades(trades)
    values = daily_value(trades, portfolios, clean)
    w = Window.partitionBy("portfolio_id").orderBy("date")
    with_prev = values.select(
        "portfolio_id", "date", "market_value", F.lag("market_value").over(w).alias("_vprev"),
        F.lag("date").over(w).alias("_dprev"),
    ).where(F.col("_dprev").isNotNull())
    flows = _flows_to_rows(valid, values, [])
    out = with_prev.join(flows.select("portfolio_id", "date", "flow"), ["portfolio_id", "date"], "left")
    flow = F.coalesce("flow", F.lit(0.0))
    ret = F.when(F.col("_vprev") > 0, (F.col("market_value") - F.col("_vprev") - flow) / F.col("_vprev"))
    return out.select("portfolio_id", "date", flow.alias("flow"), ret.alias("ret"))


def asset_allocation(trades: DataFrame, portfolios: DataFrame, clean: DataFrame, universe: DataFrame) -> DataFrame:
    latest = life_dates(portfolios, clean.select("date").distinct()).groupBy("portfolio_id").agg(F.max("date").alias("date"))
    held = holdings_asof(valid_trades(trades), clean, latest).where(F.col("value").isNotNull())
    first_entry = universe.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.min_by("asset_class", "pos").alias("asset_class")
    )
    classed = held.join(first_entry, "ticker", "left").withColumn(
        "asset_class", F.coalesce("asset_class", F.lit("unknown"))
    )
    per = classed.groupBy("portfolio_id", "date", "asset_class").agg(F.sum("value").alias("value"))
    market_value = F.sum("value").over(Window.partitionBy("portfolio_id", "date"))
    return per.withColumn("_total", market_value).select(
        "portfolio_id", "date", "asset_class", "value",
        F.when(F.col("_total") > 0, F.col("value") / F.col("_total")).alias("weight"),
    )


def contribution_to_return(trades: DataFrame, portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    """Per holding: (value at E - value at P - flow in (P, E]) / market value at P.

    E is a portfolio's last valued date of a calendar month, P the previous
    month end; the first valued month has no contribution.
    """
    valid = valid_trades(trades)
    by_date = Window.partitionBy("portfolio_id").orderBy("date")
    ends = value_on(valid, clean, month_ends(portfolios, clean)).select(
        "portfolio_id", "date", F.lag("date").over(by_date).alias("_p"), F.lag("market_value").over(by_date).alias("_mv_p")
    )
    held = holdings_asof(valid, clean, ends)
    # A ticker first traded since the month end before has no row there, and so no value.
    value_p = F.lag("value").over(Window.partitionBy("portfolio_id", "ticker").orderBy("date"))
    held = held.select("portfolio_id", "ticker", "date", "value", value_p.alias("_value_p"))
    flows = _flows_to_rows(valid, ends, ["ticker"])
    rows = held.join(flows, ["portfolio_id", "ticker", "date"], "left").join(ends, ["portfolio_id", "date"]).where(
        F.col("_p").isNotNull() & (F.col("value").isNotNull() | F.col("traded").isNotNull())
    )
    contrib = (
        F.coalesce("value", F.lit(0.0)) - F.coalesce("_value_p", F.lit(0.0)) - F.coalesce("flow", F.lit(0.0))
    ) / F.col("_mv_p")
    return rows.select(
        "portfolio_id", F.trunc("date", "month").alias("month"), "ticker",
        F.when(F.col("_mv_p") > 0, contrib).alias("contribution"),
    )


def portfolio_vs_benchmark(trades: DataFrame, portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    rets = portfolio_returns(trades, portfolios, clean).where(F.col("ret").isNotNull())
    port = rets.groupBy("portfolio_id", F.trunc("date", "month").alias("month")).agg(
        (F.product(1 + F.col("ret")) - 1).alias("port_ret")
    )
    benches = portfolios.where(F.col("benchmark_ticker").isNotNull()).select(
        "portfolio_id", F.col("benchmark_ticker").alias("ticker")
    )
    bench_bars = clean.join(benches.select("ticker").distinct(), "ticker")
    month_end = bench_bars.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.max_by("adj_close", "date").alias("_adj")
    )
    w = Window.partitionBy("ticker").orderBy("month")
    bench = month_end.select("ticker", "month", (F.col("_adj") / F.lag("_adj").over(w) - 1).alias("bench_ret")).where(
        F.col("bench_ret").isNotNull()
    )
    return (
        port.join(benches, "portfolio_id")
        .join(bench, ["ticker", "month"])
        .select("portfolio_id", "month", "port_ret", "bench_ret", (F.col("port_ret") - F.col("bench_ret")).alias("active"))
    )


def portfolio_var(trades: DataFrame, portfolios: DataFrame, clean: DataFrame, window: int = 250, min_n: int = 20) -> DataFrame:
    """Historical one-day 95% VaR from each portfolio's latest ``window`` returns.

    The per-portfolio list holds at most ``window`` values (a fixed bound).
    """
    rets = portfolio_returns(trades, portfolios, clean).where(F.col("ret").isNotNull())
    newest = Window.partitionBy("portfolio_id").orderBy(F.col("date").desc())
    recent = rets.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= window)
    per = recent.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("ret")).alias("_r"))
    k = F.ceil(F.col("n") * 0.05).cast("int")
    return per.select("portfolio_id", "n", F.when(F.col("n") >= min_n, -F.element_at("_r", k)).alias("var_95"))


def trade_exceptions(
    trades: DataFrame, portfolios: DataFrame, universe: DataFrame, clean: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Booked trades failing basic checks, with the failed checks in order."""
    ports = portfolios.select("portfolio_id", "inception_date", "closed_on", F.lit(True).alias("_port"))
    known = universe_entries(universe).select("ticker", F.lit(True).alias("_listed"))
    bars = clean.select("ticker", F.col("date").alias("trade_date"), F.col("close").alias("_close"))
    firsts = trades.groupBy("external_ref").agg(F.min("trade_id").alias("_min_id"))
    t = (
        trades.join(firsts, "external_ref", "left")
        .join(ports, "portfolio_id", "left")
        .join(known, "ticker", "left")
        .join(bars, ["ticker", "trade_date"], "left")
    )
    price_known = F.col("price").isNotNull() & ~F.isnan("price")
    checks = [
        ("bad_side", trade_side().isNull() | ~trade_side().isin("BUY", "SELL")),
        ("zero_quantity", F.col("quantity") == 0),
        ("missing_price", ~price_known),
        ("unknown_portfolio", F.col("_port").isNull()),
        ("unknown_ticker", F.col("_listed").isNull()),
        ("no_bar", F.col("_close").isNull()),
        ("price_off", price_known & F.col("_close").isNotNull() & (F.abs(safe_div(F.col("price"), F.col("_close")) - 1) > tolerance)),
        ("resubmitted", F.col("_min_id") < F.col("trade_id")),
        ("outside_life", (F.col("trade_date") < F.col("inception_date")) | (F.col("trade_date") >= F.col("closed_on"))),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return t.select("trade_id", issues.alias("issues")).where(F.size("issues") > 0)


def duplicate_trade_submissions(trades: DataFrame) -> DataFrame:
    content = F.struct(*[c for c in trades.columns if c not in ("trade_id", "booked_at")])
    return (
        trades.groupBy("external_ref")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("trade_id")).alias("trade_ids"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("n") >= 2)
        .select("external_ref", "n", "trade_ids", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"))
    )


def correlations(min_n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that correlates every pair of tickers between two tiles of a portfolio, or within one.

    All pairs come from a few matrix products over the dates.  Series with missing values, and pairs
    that hardly vary on their common dates, are computed singly, so that no rounding decides about them.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ticker")
        width = max((int(x.max()) + 1 for x in group["dates"] if x is not None and len(x)), default=0)

        def side(tile: int):
            part = group[group["tile"] == tile]
            known, raw = np.zeros((len(part), width)), np.zeros((len(part), width))
            for row, (dates, returns) in enumerate(zip(part["dates"], part["returns"], strict=True)):
                if dates is not None:
                    known[row, dates], raw[row, dates] = 1, returns
            odd = ~np.isfinite(raw).all(axis=1)
            flat = np.where(odd[:, None], 0, raw)
            mean = flat.sum(axis=1) / np.maximum(known.sum(axis=1), 1)
            return part["ticker"].to_numpy(), known, raw, (flat - mean[:, None]) * known, odd

        i, j = int(group["i"].iloc[0]), int(group["j"].iloc[0])
        (a, known_a, raw_a, x, odd_a), (b, known_b, raw_b, y, odd_b) = side(i), side(j)
        n, sum_x, sum_y = known_a @ known_b.T, x @ known_b.T, known_a @ y.T
        square_x, square_y, cross = x**2 @ known_b.T, known_a @ (y**2).T, x @ y.T
        some = np.maximum(n, 1)
        var_x, var_y = square_x - sum_x**2 / some, square_y - sum_y**2 / some
        enough = n >= min_n
        close = (var_x <= 1e-6 * square_x) | (var_y <= 1e-6 * square_y) | odd_a[:, None] | odd_b[None, :]
        corr = (cross - sum_x * sum_y / some) / np.sqrt(np.where(close, 1, var_x * var_y))
        p, q = np.triu_indices(len(a), 1) if i == j else (k.ravel() for k in np.indices(n.shape))
        for r, c in zip(*(k[(close & enough)[p, q]] for k in (p, q)), strict=True):
            common = (known_a[r] * known_b[c]).astype(bool)
            u, v = raw_a[r, common], raw_b[c, common]
            with np.errstate(invalid="ignore"):
                u, v = u - u[0], v - v[0]
                u, v = u - u.mean(), v - v.mean()
            enough[r, c] = u.any() and v.any()
            corr[r, c] = (u @ v) / np.sqrt((u @ u) * (v @ v)) if enough[r, c] else 0
        first, second = a[p], b[q]
        swap = first > second
        return pd.DataFrame({
            "portfolio_id": group["portfolio_id"].iloc[0], "ticker_a": np.where(swap, second, first), "ticker_b": np.where(swap, first, second),
            "n": n[p, q].astype(np.int64), "varies": enough[p, q], "corr": corr[p, q],
        })

    return compare


def pair_correlation(trades: DataFrame, clean: DataFrame, min_n: int = 20) -> DataFrame:
    """Correlation of daily returns for every pair of tickers a portfolio traded.

    The pairs are the output itself and are made where they are returned.  What crosses the network is
    one series of returns per holding; a portfolio of very many tickers is cut into tiles, and each
    pair of tiles is compared by itself.
    """
    from barsmith.operators.returns import nonnull_returns

    held = valid_trades(trades).where("portfolio_id IS NOT NULL AND ticker IS NOT NULL").select("portfolio_id", "ticker").distinct()
    rets = nonnull_returns(clean.join(held.select("ticker").distinct(), "ticker", "left_semi"))
    dates = F.broadcast(number_dates(clean.select("date")))
    series = rets.join(dates, "date").groupBy("ticker").agg(
        F.collect_list(F.col("idx").cast("int")).alias("dates"), F.collect_list("ret").alias("returns")
    )
    tiles = held.groupBy("portfolio_id").agg(F.ceil(F.count(F.lit(1)) / TICKERS_PER_TILE).cast("int").alias("_tiles"))
    tile = F.pmod(F.xxhash64("ticker"), F.col("_tiles")).cast("int")
    placed = held.join(tiles, "portfolio_id").select(
        "portfolio_id", "ticker", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_other")
    )
    met = placed.join(series, "ticker", "left").select(
        "portfolio_id", F.least("tile", "_other").alias("i"), F.greatest("tile", "_other").alias("j"), "tile", "ticker", "dates", "returns"
    )
    kind = "portfolio_id bigint, ticker_a string, ticker_b string, n bigint, varies boolean, corr double"
    pairs = met.groupBy("portfolio_id", "i", "j").applyInPandas(correlations(min_n), kind)
    # A missing value among the returns gives NaN, which comes back from Python as NULL.
    return pairs.select(
        "portfolio_id", "ticker_a", "ticker_b", "n", F.when(F.col("varies"), F.coalesce("corr", F.lit(float("nan")))).alias("corr")
    )


def portfolio_turnover(trades: DataFrame, portfolios: DataFrame, clean: DataFrame) -> DataFrame:
    """Monthly traded value over the month's average market value, per portfolio.

    traded_value sums |shares| x price over valid priced trades dated in the
    month; avg_value averages the portfolio's market values on its valued
    dates of the month; turnover is NULL when avg_value <= 0.
    """
    month = F.trunc("date", "month").alias("month")
    values = daily_value(trades, portfolios, clean).groupBy("portfolio_id", month).agg(
        F.avg("market_value").alias("avg_value")
    )
    traded = (
        valid_trades(trades)
        .where(F.col("price").isNotNull())
        .groupBy("portfolio_id", F.trunc("trade_date", "month").alias("month"))
        .agg(F.sum(F.abs(F.col("shares") * F.col("price"))).alias("_traded"))
    )
    out = values.join(traded, ["portfolio_id", "month"], "left")
    traded_value = F.coalesce("_traded", F.lit(0.0))
    return out.select(
        "portfolio_id",
        "month",
        traded_value.alias("traded_value"),
        "avg_value",
        F.when(F.col("avg_value") > 0, traded_value / F.col("avg_value")).alias("turnover"),
    )


def tracking_error(trades: DataFrame, portfolios: DataFrame, clean: DataFrame, min_n: int = 2) -> DataFrame:
    """Annualised tracking error and information ratio per portfolio and year.

    Active return on a date = the portfolio's daily return (net of flows) minus
    its benchmark ticker's daily return, on dates where both are known.  The
    benchmark side has one row per benchmark ticker and date.
    """
    from barsmith.operators.returns import nonnull_returns

    rets = portfolio_returns(trades, portfolios, clean).where(F.col("ret").isNotNull())
    benches = portfolios.where(F.col("benchmark_ticker").isNotNull()).select(
        "portfolio_id", F.col("benchmark_ticker").alias("ticker")
    )
    bench_rets = nonnull_returns(clean.join(benches.select("ticker").distinct(), "ticker")).select(
        "ticker", "date", F.col("ret").alias("bench_ret")
    )
    active = (
        rets.join(benches, "portfolio_id")
        .join(bench_rets, ["ticker", "date"])
        .withColumn("_active", F.col("ret") - F.col("bench_ret"))
    )
    per = active.groupBy("portfolio_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_active").alias("_m"), F.stddev_samp("_active").alias("_s")
    )
    year_root = TRADING_DAYS ** 0.5
    ok = (F.col("n") >= min_n) & (F.col("_s") > 0)
    return per.select(
        "portfolio_id",
        "year",
        "n",
        F.when(F.col("n") >= min_n, F.col("_s") * year_root).alias("tracking_error"),
        F.when(ok, F.col("_m") / F.col("_s") * year_root).alias("information_ratio"),
    )
