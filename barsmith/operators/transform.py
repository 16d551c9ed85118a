"""Wide vendor quote panels to the typed long bar table.

A panel row holds one download's date with a column ``<field>__<suffix>`` per
field and ticker.  With thousands of tickers, a plan that names every column takes
minutes to make.  Landed panels are therefore read as files and reshaped column by column
in Arrow batches (:func:`read_panels`): the plan is the same for any number of tickers.

A panel that is already a DataFrame is reshaped by :func:`wide_to_long`, which
``inline``s one struct per ticker.  (SQL ``UNPIVOT`` would drop all-missing rows by
default, which would understate the incomplete-row counts.)
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.functions.columns import any_missing
from barsmith.operators.planning import clean_batch


LONG_SCHEMA = "fetch_id bigint, fetched_at timestamp, date date, ticker string, " + ", ".join(f"{f} double" for f in S.PANEL_FIELDS)
# Long rows that a task reshapes at once, at most.
BATCH_ROWS = 1 << 16


def column_suffixes(columns: list[str]) -> list[str]:
    """The ticker suffixes that column names hold, each once, in order."""
    parts = [name.split("__", 1) for name in columns if "__" in name]
    return list(dict.fromkeys(suffix for field, suffix in parts if field in S.PANEL_FIELDS))


def panel_suffixes(panel: DataFrame) -> list[str]:
    return column_suffixes(panel.columns)


def suffix_ticker(suffix: str) -> str:
    """Column suffix to ticker: upper case, '_' read as '.' (``rwe_b`` is ``RWE.B``)."""
    return suffix.upper().replace("_", ".")


def panel_tickers(panel: DataFrame) -> list[str]:
    return [suffix_ticker(s) for s in panel_suffixes(panel)]


def wide_to_long(panel: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per panel row and ticker with the six fields; all-missing rows kept."""
    keep = keep if keep is not None else ["fetch_id", "fetched_at", "date"]
    structs = []
    for suffix in panel_suffixes(panel):
        fields = [F.col(f"`{f}__{suffix}`").cast("double").alias(f) for f in S.PANEL_FIELDS]
        structs.append(F.struct(F.lit(suffix_ticker(suffix)).alias("ticker"), *fields))
    if not structs:
        return panel.select(*keep, F.lit(None).cast("string").alias("ticker"), *[F.lit(None).cast("double").alias(f) for f in S.PANEL_FIELDS]).limit(0)
    return panel.select(*keep, F.inline(F.array(*structs)))


def reshaped(panel: pa.Table) -> Iterator[pa.RecordBatch]:
    """The long rows of a wide table; a field that a ticker lacks is null."""
    suffixes, fixed = column_suffixes(panel.column_names), {"fetch_id": pa.int64(), "fetched_at": pa.timestamp("us", "UTC"), "date": pa.date32()}
    for top in range(0, panel.num_rows, BATCH_ROWS):
        rows = dict(zip(panel.column_names, panel.slice(top, BATCH_ROWS).columns, strict=True))
        n = len(rows["date"])
        at_once, missing = max(1, BATCH_ROWS // n), pa.chunked_array([pa.nulls(n, pa.float64())])
        keys = {name: rows[name].cast(kind).combine_chunks() for name, kind in fixed.items()}
        for k in range(0, len(suffixes), at_once):
            some = suffixes[k : k + at_once]
            columns = {name: pa.concat_arrays([key] * len(some)) for name, key in keys.items()}
            columns["ticker"] = pa.concat_arrays([pa.repeat(suffix_ticker(s), n) for s in some])
            for field in S.PANEL_FIELDS:
                values = [rows.get(f"{field}__{s}", missing) for s in some]
                columns[field] = pa.concat_arrays([v.cast(pa.float64()).combine_chunks() for v in values])
            yield pa.RecordBatch.from_pydict(columns)


def read_panels(spark: SparkSession, path: str) -> DataFrame:
    """Long rows of the landed panel files at ``path``: one per panel row and ticker, all-missing ones kept.

    A file holds downloads of one ticker group, so a task can hold it whole; its row groups are
    reshaped one at a time.  Files may name different tickers.
    """

    def reshape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                for group in range(file.num_row_groups):
                    yield from reshaped(file.read_row_group(group))

    files = spark.read.format("binaryFile").load(path).where(F.col("path").endswith(".parquet")).select("content")
    return files.mapInArrow(reshape, LONG_SCHEMA)


def clean_panel_rows(long: DataFrame) -> DataFrame:
    """Long panel rows without the incomplete ones, prices rounded; a kept fractional volume fails the job."""
    return clean_batch(long, extra=["fetch_id"], strict_volume=True)


def transform_quote_panel(panel: DataFrame) -> DataFrame:
    """:func:`clean_panel_rows` of a wide panel that is a DataFrame."""
    return clean_panel_rows(wide_to_long(panel, ["fetch_id", "date"]))


def panel_batch_summary(panel: DataFrame) -> DataFrame:
    """:func:`summarize_panel_rows` of a wide panel that is a DataFrame."""
    return summarize_panel_rows(wide_to_long(panel, ["fetch_id", "date"]))


def summarize_panel_rows(long: DataFrame) -> DataFrame:
    """Per download: long rows, incomplete and kept ones, and tickers kept."""
    incomplete = any_missing(long.schema, S.PANEL_FIELDS)
    return long.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("long_rows"),
        F.count_if(incomplete).alias("incomplete_rows"),
        F.count_if(~incomplete).alias("kept_rows"),
        F.count_distinct(F.when(~incomplete, F.col("ticker"))).alias("kept_tickers"),
    )
