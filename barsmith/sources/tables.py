"""Typed readers for the landed tables.

Every table is read with a declared schema, never inferred, so a changed
landing fails loudly instead of silently changing types, and Parquet column
pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barsmith import schema as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_bar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed vendor downloads in long layout (one row per download, date, ticker)."""
    return read_table(spark, tables_dir, "bar_feed", S.FEED_SCHEMA)


def read_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_universe", S.UNIVERSE_SCHEMA)


def read_stored_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The already stored bars as landed (an unpartitioned insert-only table)."""
    return read_table(spark, tables_dir, "stored_prices", S.BAR_SCHEMA)


def read_corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corporate_actions", S.CORPORATE_ACTIONS_SCHEMA)


def read_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portfolios", S.PORTFOLIOS_SCHEMA)


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "portfolio_trades", S.TRADES_SCHEMA)


def read_econ(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "econ_observations", S.ECON_SCHEMA)


def read_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_sectors", S.SECTORS_SCHEMA)


def read_fx_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fx_rates", S.FX_SCHEMA)


def panel_schema(tickers_suffixes: list[str]) -> T.StructType:
    """Declared schema of a wide quote panel for the given column suffixes."""
    fields = [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
    ]
    for suffix in tickers_suffixes:
        for field in S.PANEL_FIELDS:
            fields.append(T.StructField(f"{field}__{suffix}", T.DoubleType()))
    return T.StructType(fields)


def read_quote_panel(spark: SparkSession, tables_dir: str, suffixes: list[str] | None = None) -> DataFrame:
    """Landed wide quote panels.

    The ticker set of a panel is part of its layout.  When ``suffixes`` is given
    the panel is read with that declared schema; otherwise the declared schema
    is built from the column names of all its files, which may hold different
    tickers (types are still forced to double for every measure column).
    """
    path = table_path(tables_dir, "quote_panel")
    if suffixes is None:
        names = spark.read.option("mergeSchema", "true").parquet(path).schema.fieldNames()
        seen: list[str] = []
        for n in names:
            if "__" in n:
                suffix = n.split("__", 1)[1]
                if suffix not in seen:
                    seen.append(suffix)
        suffixes = seen
    return spark.read.schema(panel_schema(suffixes)).parquet(path)
