"""Vendor downloads landed as text: CSV files, and JSON files with one object per line.

Both are read with the declared column types of the feed.  A damaged record never stops a load
and is never read in part: it is set aside with its file, its raw text and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schema as S

RAW = "_raw"
#: Quoted text may hold commas, doubled quotes and line breaks; only an unquoted empty field is null.
CSV = {"multiLine": "true", "lineSep": "\n", "escape": '"', "nullValue": "\u0000", "emptyValue": "", "dateFormat": "yyyy-MM-dd"}
JSON = {"dateFormat": "yyyy-MM-dd"}
BAD_DATE, BAD_NUMBER, CUT_OFF = "bad_date", "bad_number", "cut_off"


def _reason(fields: Column, schema: T.StructType) -> Column:
    """Why a record is damaged, from its fields read as text: cut off, a bad date, or a bad number."""
    def fails(*kinds):
        typed = [f for f in schema if isinstance(f.dataType, kinds)]
        return F.exists(F.array(*[fields[f.name].isNotNull() & fields[f.name].try_cast(f.dataType).isNull() for f in typed]), lambda x: x)

    return (
        F.when(fields.isNull() | fields[RAW].isNotNull(), CUT_OFF)
        .when(fails(T.DateType, T.TimestampType), BAD_DATE)
        .when(fails(T.LongType, T.DoubleType), BAD_NUMBER)
        .otherwise("unreadable")
    )


def read_landed(spark: SparkSession, path: str, file_format: str, schema: T.StructType = S.FEED_SCHEMA) -> DataFrame:
    """The records of landed ``csv`` or ``json`` files in the columns of ``schema``, with file, reason and raw.

    A sound record has no reason and no raw text.  A damaged one has null in all columns of ``schema``.
    """
    options = {"csv": CSV, "json": JSON}[file_format]
    with_raw = T.StructType([*schema.fields, T.StructField(RAW, T.StringType())])
    rows = spark.read.format(file_format).schema(with_raw).options(**options, columnNameOfCorruptRecord=RAW).load(path)
    text = ", ".join([*(f"`{f.name}` string" for f in schema), f"{RAW} string"])
    parse = F.from_csv if file_format == "csv" else F.from_json
    fields = parse(F.col(RAW), text, options | {"columnNameOfCorruptRecord": RAW})
    sound = F.col(RAW).isNull()
    return rows.select(
        *[F.when(sound, F.col(f.name)).alias(f.name) for f in schema],
        F.col("_metadata.file_path").alias("file"), F.when(~sound, _reason(fields, schema)).alias("reason"), F.col(RAW).alias("raw"),
    )


def set_damaged_aside(records: DataFrame, quarantine_path: str) -> None:
    """Append the damaged records to the quarantine table: file, reason and raw text."""
    records.where("reason IS NOT NULL").select("file", "reason", "raw").write.mode("append").parquet(quarantine_path)
