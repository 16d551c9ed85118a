"""A lasting summary of what the source holds per ticker, updated from new downloads only.

Planning a load needs each ticker's first complete source bar.  Finding it in the
feed takes a pass over every download ever landed; the ledger remembers it:

* ``keys``  -- the latest delivered version of each (date, ticker) and whether it is complete;
* ``years`` -- first and last covered date and number of covered dates per ticker and year;
* ``files`` -- the files read to their end, which no later update opens;
* ``read``  -- the downloads already read from the other files.

An update writes a new run folder with the keys of those calendar years that changed, and
a table that names the folder of every year.  One marker file then makes the run valid, so
a crash leaves the ledger as it was.  Folders of earlier runs stay as they are.

Versions are compared, and reading one again changes nothing, so downloads may arrive late,
in parts or in any order.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators.planning import complete_flag, window_filter
from barsmith.session import checkpoint_root
from barsmith.sources import fs

RUNS = "_runs"
KEYS = "ticker string, date date, fetched_at timestamp, fetch_id bigint, complete boolean"
YEARS = "year int, ticker string, first_date date, last_date date, covered_days bigint"


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (ticker, date): its latest version, complete if any row of that version is."""
    version = F.max(F.struct("fetched_at", "fetch_id", "complete")).alias("_v")
    return rows.groupBy("ticker", "date").agg(version).select("ticker", "date", "_v.*")


def covered(keys: DataFrame) -> DataFrame:
    """First and last covered date, and how many there are, per year and ticker."""
    return keys.where("complete").groupBy(F.year("date").alias("year"), "ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("covered_days")
    )


class CoverageLedger:
    """A path-addressed coverage ledger; an absent one is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _table(self, name: str, schema: str) -> DataFrame:
        """A table of the last valid run; empty if there is none."""
        run = max(fs.names(self.spark, f"{self.path}/{RUNS}"), default=None)
        if run is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{run}/{name}")

    def _folders(self) -> dict[int, str]:
        """The run that wrote each calendar year's current keys."""
        return {r["year"]: r["run"] for r in self._table("folders", "year int, run string").collect()}

    def _keys(self, years: list[int]) -> DataFrame:
        folders = self._folders()
        paths = [f"{self.path}/{folders[y]}/keys/year={y}" for y in years if y in folders]
        return self.spark.read.schema(KEYS).parquet(*paths) if paths else self.spark.createDataFrame([], KEYS)

    def update(self, feed: DataFrame, before: dt.datetime | None = None) -> int:
        """Read the downloads of ``feed`` that no earlier update has read; return how many there were.

        ``feed`` is a plain scan of landed files, which never change once landed.  With ``before``,
        downloads fetched at that time or later are left for another update.  Files read to their end
        are skipped by name before they are opened.  Only names of files and calendar years reach the driver.
        """
        checkpoint_root(self.spark)
        files, read = self._table("files", "file string"), self._table("read", "file string, fetch_id bigint")
        rows, finished = feed.withColumn("file", F.col("_metadata.file_path")), [r["file"] for r in files.collect()]
        if finished:
            rows = rows.where(~F.col("_metadata.file_path").isin(finished))
        due = F.lit(True) if before is None else F.col("fetched_at") < F.lit(before)
        held = rows.groupBy("file", "fetch_id").agg(F.max("fetched_at").alias("fetched_at")).withColumn("due", due)
        held = held.join(read.withColumn("known", F.lit(True)), ["file", "fetch_id"], "left").checkpoint()
        new = held.where("due AND known IS NULL").select("file", "fetch_id")
        lo, hi, n_new = new.agg(F.min("fetch_id"), F.max("fetch_id"), F.count_distinct("fetch_id")).first()
        if not n_new:
            return 0
        # The bounds reach the scan, which then skips stretches of a file without new downloads.
        fresh = rows.where(F.col("fetch_id").between(lo, hi)).join(new, ["file", "fetch_id"], "left_semi")
        fresh = fresh.where("date IS NOT NULL AND ticker IS NOT NULL").withColumn("complete", complete_flag())
        changes = latest_versions(fresh).checkpoint()
        years = [r[0] for r in changes.select(F.year("date")).distinct().collect()]

        run = f"{len(fs.names(self.spark, f'{self.path}/{RUNS}')):08d}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/{run}"
        merged = latest_versions(self._keys(years).unionByName(changes.select("ticker", "date", "fetched_at", "fetch_id", "complete")))
        merged.withColumn("year", F.year("date")).repartition("year", "ticker").write.partitionBy("year").parquet(f"{folder}/keys")
        folders = self._folders() | dict.fromkeys(years, run)
        self.spark.createDataFrame(list(folders.items()), "year int, run string").write.parquet(f"{folder}/folders")
        now = self.spark.read.schema(KEYS).parquet(*[f"{folder}/keys/year={y}" for y in years]) if years else changes
        unchanged = self._table("years", YEARS).where(~F.col("year").isin(years))
        unchanged.unionByName(covered(now)).write.parquet(f"{folder}/years")
        ends = held.groupBy("file").agg(F.bool_and("due").alias("ended"))
        files.unionByName(ends.where("ended").select("file")).write.parquet(f"{folder}/files")
        open_files = ends.where("NOT ended").select("file")
        held.where("due").join(open_files, "file", "left_semi").select("file", "fetch_id").write.parquet(f"{folder}/read")
        fs.touch(self.spark, f"{self.path}/{RUNS}/{run}")
        return n_new

    def coverage(self, floor: dt.date = S.DEFAULT_FLOOR, end: dt.date = S.DEFAULT_END) -> DataFrame:
        """First and last covered date in [floor, end) and number of covered dates, per ticker that has any.

        Years inside the window come from their summaries; keys are read only of a year that a bound cuts.
        """
        last = end - dt.timedelta(days=1)
        cut = {y for y, whole in ((floor.year, floor == dt.date(floor.year, 1, 1)), (last.year, end == dt.date(last.year + 1, 1, 1))) if not whole}
        inside = F.col("year").between(floor.year, last.year) & ~F.col("year").isin(list(cut))
        parts = self._table("years", YEARS).where(inside)
        if cut:
            parts = parts.unionByName(covered(window_filter(self._keys(sorted(cut)), floor, end)))
        return parts.groupBy("ticker").agg(
            F.min("first_date").alias("source_min_date"), F.max("last_date").alias("source_max_date"),
            F.sum("covered_days").alias("covered_days"),
        )
