"""Which tickers are one security: renames that continue a price history, and second listings.

Neither compares all pairs.  A rename is the nearest price among the histories that begin on the
next market date, found by sorting.  Listings of one security meet in buckets of a locality-sensitive
hash of their returns, and only those that meet are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.calendar import number_dates
from barsmith.session import checkpoint_root

#: Market dates that one hash looks at: of 250 common dates in a row, one whole block is always common.
BLOCK = 125
#: Share of a block's dates that a listing must have to be hashed there.
PRESENT = 0.8


def continuations(bars: DataFrame, most: float = 0.1) -> DataFrame:
    """(name, next_name): names whose history another one continues on the next market date.

    The gap between the last close and the first open, as the absolute logarithm of their ratio, must be
    below ``most`` and the smallest for both sides; ties go to the first in text order.
    """
    dates = F.broadcast(number_dates(bars.select("date").distinct()))
    ends = bars.groupBy("name").agg(
        F.min("date").alias("first"), F.min_by("open", "date").alias("open"), F.max("date").alias("last"), F.max_by("close", "date").alias("close")
    )
    begun = ends.join(dates.withColumnRenamed("date", "first"), "first").select("idx", F.lit(True).alias("begins"), F.col("open").alias("price"), "name")
    ended = ends.join(dates.withColumnRenamed("date", "last"), "last").select(F.col("idx") + 1, F.lit(False), "close", "name")
    # Of names with equal prices on one date only the first can be the nearest.
    events = begun.union(ended).where(F.col("price") > 0).groupBy("idx", "begins", "price").agg(F.min("name").alias("name"))

    def nearest(begins: bool) -> F.Column:
        """The event of the other side with the smallest gap: the next one at or below the price, or above it."""
        other = F.when(F.col("begins") == begins, F.struct("price", "name"))
        found = []
        for order in (F.asc("price"), F.desc("price")):
            so_far = Window.partitionBy("idx").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
            best = F.last(other, ignorenulls=True).over(so_far)
            gap = F.abs(F.log(best["price"] / F.col("price")))
            found.append(F.when(gap < most, F.struct(gap.alias("gap"), best["name"].alias("name"))))
        return F.least(*found)["name"]

    near = events.select("begins", "name", F.when(F.col("begins"), nearest(False)).otherwise(nearest(True)).alias("other")).where("other IS NOT NULL")
    forward = near.where("NOT begins").select("name", F.col("other").alias("next_name"))
    return forward.join(near.where("begins").select(F.col("other").alias("name"), F.col("name").alias("next_name")), ["name", "next_name"])


def renamed_tickers(bars: DataFrame, most: float = 0.1) -> DataFrame:
    """One row per name of ``bars`` (name, date, open, close): next_name, current_name and n_renames up to it.

    Chains are followed by doubling: each pass joins the steps found so far with themselves.
    """
    checkpoint_root(bars.sparkSession)
    links = continuations(bars, most).checkpoint()
    hops = links.select("name", F.col("next_name").alias("current"), F.lit(1).cast("long").alias("n"))
    while True:
        ahead = hops.select(F.col("name").alias("current"), F.col("current").alias("_to"), F.col("n").alias("_n"))
        longer = hops.join(ahead, "current", "left").checkpoint()
        if longer.where("_to IS NOT NULL").isEmpty():
            break
        hops = longer.select("name", F.coalesce("_to", "current").alias("current"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"))
    return bars.select("name").distinct().join(links, "name", "left").join(hops, "name", "left").select(
        "name", "next_name", F.coalesce("current", "name").alias("current_name"), F.coalesce("n", F.lit(0)).alias("n_renames")
    )


def hash_size(listings: int, correlation: float, missed: float = 0.03) -> tuple[int, int]:
    """Bits of a hash and number of hashes, so that one block alone misses a matching pair with at most ``missed``.

    The bits grow with the number of listings, so unrelated ones rarely meet however many there are.
    """
    bits = math.ceil(math.log2(max(listings, 2))) + 8
    same = (1 - math.acos(correlation) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - same))


def same_security(returns: DataFrame, correlation: float = 0.95, least_common: int = 250) -> DataFrame:
    """Pairs of listings with nearly equal returns: ticker_a before ticker_b, n_common, correlation.

    ``returns`` holds (ticker, date, ret), one row per listing and date.  Every pair given has at least
    ``least_common`` common dates and the correlation over all of them; a few that have may be missed.
    """
    checkpoint_root(returns.sparkSession)
    known = returns.where("ret IS NOT NULL").select("ticker", "date", "ret").checkpoint()
    bits, hashes = hash_size(known.select("ticker").distinct().count(), correlation)
    block_size, present = BLOCK, PRESENT
    planes: dict[int, np.ndarray] = {}

    def sketch(series: pd.DataFrame) -> pd.DataFrame:
        """Codes of one listing: on which side of random planes the returns of a block lie."""
        rows = []
        for block, part in series.groupby(series["idx"] // block_size):
            x = np.zeros(block_size)
            x[part["idx"] % block_size] = part["ret"] - part["ret"].mean()
            if len(part) < present * block_size or not x.any():
                continue
            if block not in planes:
                planes[block] = np.random.default_rng(int(block)).normal(size=(block_size, hashes * bits))
            codes = (x @ planes[block] > 0).reshape(hashes, bits) @ (1 << np.arange(bits, dtype=np.int64))
            rows.append(pd.DataFrame({"ticker": series["ticker"].iloc[0], "block": int(block), "hash": range(hashes), "code": codes}))
        # Typed, since Arrow cannot turn an empty column of numbers into texts.
        none = pd.DataFrame({"ticker": pd.Series(dtype=str), "block": [], "hash": [], "code": []})
        return pd.concat(rows) if rows else none

    numbered = known.join(F.broadcast(number_dates(known.select("date").distinct())), "date").select("ticker", "idx", "ret")
    codes = numbered.groupBy("ticker").applyInPandas(sketch, "ticker string, block long, hash long, code long").checkpoint()
    bucket = ["block", "hash", "code"]
    met = codes.withColumnRenamed("ticker", "ticker_a").join(codes.withColumnRenamed("ticker", "ticker_b"), bucket).where("ticker_a < ticker_b")
    pairs = met.select("ticker_a", "ticker_b").distinct()
    left = known.select(F.col("ticker").alias("ticker_a"), "date", F.col("ret").alias("_a"))
    right = known.select(F.col("ticker").alias("ticker_b"), "date", F.col("ret").alias("_b"))
    both = pairs.join(left, "ticker_a").join(right, ["ticker_b", "date"]).groupBy("ticker_a", "ticker_b")
    exact = both.agg(F.count("*").alias("n_common"), F.nanvl(F.corr("_a", "_b"), F.lit(None)).alias("correlation"))
    return exact.where((F.col("n_common") >= least_common) & (F.col("correlation") >= correlation))
