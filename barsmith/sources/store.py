"""The stored bar table: Parquet partitioned by calendar year.

Daily bars partitioned by ticker or by date make millions of tiny files, so the
table is partitioned by ``year`` and rows are range-partitioned and sorted by
(ticker, date) inside each year.  Footer min/max statistics then prune by
ticker, the ``year`` directory prunes by date, and an anti join against the
stored keys reads only the years a batch touches.

Writes:

* ``create``   -- first load; refuses an existing table.
* ``append``   -- insert-only load of new keys.
* ``replace_years`` -- replaces exactly the years present in its input, all or none.
  Their new content is first written completely beside the table.  One marker file
  then makes it valid: from there on readers take those years from the new content,
  and this run, or the next write after a crash, moves it into the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schema as S
from barsmith.sources import fs

STORED_FILE_SCHEMA = T.StructType([*S.BAR_SCHEMA.fields, T.StructField("year", T.IntegerType())])


# Folder of the table that holds the markers; Spark's readers skip names with a leading underscore.
REPLACEMENTS = "_replacements"


class TableExistsError(RuntimeError):
    pass


# Rows per write task (~60 bytes a row before compression, so ~250 MB per task).
ROWS_PER_WRITE_TASK = 4_000_000


def write_partitions(n_rows: int | None) -> int | None:
    """Write tasks for ``n_rows`` rows; None leaves the session's shuffle setting."""
    if n_rows is None:
        return None
    return max(1, -(-n_rows // ROWS_PER_WRITE_TASK))


def with_layout(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Bar rows with ``year``, range-partitioned and sorted by (year, ticker, date).

    Range partitioning on (year, ticker) gives each task a contiguous ticker
    range of one year, so files do not straddle years and footer statistics
    prune by ticker.  With ``n_rows`` the number of tasks follows the data
    (about ``ROWS_PER_WRITE_TASK`` rows each) instead of a fixed setting.
    """
    rows = df.select(*S.BAR_COLS).withColumn("year", F.year("date").cast("int"))
    n = write_partitions(n_rows)
    ranged = rows.repartitionByRange(n, "year", "ticker") if n else rows.repartitionByRange("year", "ticker")
    return ranged.sortWithinPartitions("year", "ticker", "date")


class BarStore:
    """A path-addressed bar table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """True once a first write has finished, even one of no rows, or left rows."""
        return fs.exists(self.spark, f"{self.path}/_SUCCESS") or fs.has_data_files(self.spark, self.path)

    def read(self, since: dt.date | None = None, with_year: bool = False) -> DataFrame:
        """Stored rows, optionally only dates >= ``since`` (pruned by year folder)."""
        if not self.exists():
            empty = self.spark.createDataFrame([], STORED_FILE_SCHEMA)
            return empty if with_year else empty.select(*S.BAR_COLS)
        df = self.spark.read.schema(STORED_FILE_SCHEMA).parquet(self.path)
        unfinished = self._unfinished_replacement()
        if unfinished:
            new = self._staged(unfinished)
            df = df.join(F.broadcast(new.select("year").distinct()), "year", "left_anti").unionByName(new)
            df = df.select(*STORED_FILE_SCHEMA.names)
        if since is not None:
            df = df.where((F.col("year") >= since.year) & (F.col("date") >= F.lit(since)))
        return df if with_year else df.select(*S.BAR_COLS)

    def keys(self, since: dt.date | None = None) -> DataFrame:
        return self.read(since).select(*S.KEY)

    def create(self, df: DataFrame, n_rows: int | None = None) -> None:
        if self.exists():
            raise TableExistsError(f"bar table already exists at {self.path}")
        # Appending also works where an interrupted first write has left an empty folder.
        with_layout(df, n_rows).write.mode("append").partitionBy("year").parquet(self.path)

    def append(self, df: DataFrame, n_rows: int | None = None) -> None:
        self.finish_replacement()
        with_layout(df, n_rows).write.mode("append").partitionBy("year").parquet(self.path)

    def replace_years(self, df: DataFrame, n_rows: int | None = None) -> None:
        """Replace the years present in ``df``, which holds their complete new content, and no others.

        ``df`` may be computed from this table.  A crash leaves either the old or the new content of all its years.
        """
        self.finish_replacement()
        name = uuid.uuid4().hex[:12]
        with_layout(df, n_rows).write.partitionBy("year").parquet(self._staged_path(name))
        fs.touch(self.spark, f"{self.path}/{REPLACEMENTS}/{name}")
        self.finish_replacement()

    def finish_replacement(self) -> None:
        """Move the content of a valid replacement into the table; repeating it does no harm."""
        name = self._unfinished_replacement()
        if name:
            self._overwrite_years(self._staged(name))
            fs.touch(self.spark, f"{self.path}/{REPLACEMENTS}/{name}.done")

    def _overwrite_years(self, df: DataFrame) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(self.path)

    def _unfinished_replacement(self) -> str | None:
        found = fs.names(self.spark, f"{self.path}/{REPLACEMENTS}")
        return next((n for n in found if not n.endswith(".done") and f"{n}.done" not in found), None)

    def _staged_path(self, name: str) -> str:
        return f"{self.path}.replacement-{name}"

    def _staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(STORED_FILE_SCHEMA).parquet(self._staged_path(name))
