"""The stored bar table as a catalog table, addressed by name.

Besides its yearly partitions the table is bucketed by (date, ticker), the key of a bar.  A load
that looks for unseen keys then moves only its own batch to where the stored keys lie: the
stored side of the anti join is never shuffled.  It takes the place of ``BarStore`` in loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.sources.store import TableExistsError


class CatalogStore:
    """A bar table in the session's catalog; ``buckets`` counts when the table is created."""

    def __init__(self, spark: SparkSession, name: str, buckets: int = 32):
        self.spark = spark
        self.path = self.name = name
        self.buckets = buckets

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, since: dt.date | None = None, with_year: bool = False) -> DataFrame:
        """Stored rows, optionally only dates >= ``since``; none if the table is absent."""
        columns = [*S.BAR_COLS, "year"] if with_year else S.BAR_COLS
        if not self.exists():
            return self.spark.createDataFrame([], S.BAR_SCHEMA).withColumn("year", F.year("date")).select(*columns)
        rows = self.spark.table(self.name)
        if since is not None:
            rows = rows.where((F.col("year") >= since.year) & (F.col("date") >= F.lit(since)))
        return rows.select(*columns)

    def keys(self, since: dt.date | None = None) -> DataFrame:
        return self.read(since).select(*S.KEY)

    def _write(self, rows: DataFrame, mode: str, buckets: int) -> None:
        # Dealt like the buckets, so that every task writes one file per year.
        dealt = rows.select(*S.BAR_COLS).withColumn("year", F.year("date")).repartition(buckets, *S.KEY)
        writer = dealt.write.format("parquet").mode(mode).partitionBy("year").bucketBy(buckets, *S.KEY)
        writer.sortBy(*S.KEY).saveAsTable(self.name)

    def create(self, rows: DataFrame, n_rows: int | None = None) -> None:
        if self.exists():
            raise TableExistsError(f"bar table {self.name} already exists")
        self._write(rows, "errorifexists", self.buckets)

    def append(self, rows: DataFrame, n_rows: int | None = None) -> None:
        described = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()}
        self._write(rows, "append", int(described["Num Buckets"]))
