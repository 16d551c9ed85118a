"""Merge restated bars into the store, and compact the store by year.

Plain Parquet has no MERGE, so a merge replaces the years that hold a changed
key: stored rows of other keys plus the batch rows, all of them or none (see
``BarStore.replace_years``).  Batch rows whose key has one stored row that equals them are
left out first, so years in which nothing changed are never rewritten.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.session import checkpoint_root
from barsmith.sources.store import BarStore


log = logging.getLogger(__name__)


class DuplicateBatchKeys(ValueError):
    pass


@dataclass
class MergeCounts:
    keys_updated: int
    keys_inserted: int


def merge_bars(spark: SparkSession, batch: DataFrame, store: BarStore) -> MergeCounts:
    """Replace stored rows of every batch key by the batch row; insert new keys.

    Fails, writing nothing, when a key occurs more than once in the batch.
    Merging the same batch twice leaves the table as after the first merge.
    """
    checkpoint_root(spark)
    batch = batch.select(*S.BAR_COLS).checkpoint(eager=True)
    dup = batch.groupBy(*S.KEY).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateBatchKeys(f"batch repeats key {dup[0]['date']}/{dup[0]['ticker']}; nothing written")
    touched = [r[0] for r in batch.select(F.year("date")).distinct().collect()]
    stored = store.read(with_year=True).where(F.col("year").isin(touched)).drop("year")
    # A key with several stored rows, equal or not, is replaced by its one batch row.
    stored = stored.groupBy(*S.KEY).agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in S.BAR_COLS[2:]]).where("n = 1")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in S.BAR_COLS]
    batch = batch.alias("new").join(stored.alias("old"), same, "left_anti").checkpoint(eager=True)
    years = sorted(r[0] for r in batch.select(F.year("date")).distinct().collect())
    if not years:
        return MergeCounts(0, 0)
    stored = store.read(with_year=True).where(F.col("year").isin(years))
    total = batch.count()
    batch_keys = batch.select(*S.KEY)
    updated = stored.select(*S.KEY).join(batch_keys, S.KEY, "left_semi").distinct().count()
    kept = stored.drop("year").join(batch_keys, S.KEY, "left_anti")
    store.replace_years(kept.unionByName(batch), stored.count() + total)
    log.info("merge: %d keys updated, %d inserted, years %s rewritten", updated, total - updated, years)
    return MergeCounts(updated, total - updated)


def compact_by_year(spark: SparkSession, source: DataFrame, store: BarStore) -> None:
    """Write the distinct rows of ``source`` to the store, in yearly partitions sorted by (ticker, date).

    ``source`` may be the store's own rows: an existing table is replaced only when the new one is
    complete.  It must not hold years that the source lacks, since those would stay.
    """
    checkpoint_root(spark)
    distinct = source.dropDuplicates(S.BAR_COLS).checkpoint(eager=True)
    n_rows = distinct.count()
    if not store.exists():
        store.create(distinct, n_rows)
        return
    years = distinct.select(F.year("date").alias("year")).distinct()
    if not store.read(with_year=True).select("year").distinct().join(years, "year", "left_anti").isEmpty():
        raise ValueError(f"the table at {store.path} holds years that the source lacks")
    store.replace_years(distinct, n_rows)
