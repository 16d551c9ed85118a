"""Wide panels to long bars, cleaning, rounding and whole volumes."""

import datetime as dt
import math
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.columns import round6
from barsmith.operators.planning import clean_batch
from barsmith.operators.transform import panel_batch_summary, read_panels, transform_quote_panel, wide_to_long
from barsmith.schema import PANEL_FIELDS
from barsmith.sources.tables import panel_schema, read_quote_panel


def panel(spark, suffixes, rows):
    return spark.createDataFrame(rows, panel_schema(suffixes))


def test_reshape_keeps_fields_and_tickers(spark):
    """Made-up quotes, with a different value in each field."""
    at, day = dt.datetime(2024, 3, 1), dt.date(2024, 2, 29)
    wide = panel(spark, ["fjord"], [(7, at, day, 41.25, 42.5, 44.0, 40.5, 43.0, 380.0)])
    (row,) = transform_quote_panel(wide).collect()
    assert row.asDict() == {
        "fetch_id": 7, "date": day, "ticker": "FJORD", "open": 43.0, "high": 44.0, "low": 40.5, "close": 42.5,
        "adj_close": 41.25, "volume": 380,
    }


def test_files_with_different_tickers_lose_none(spark, workdir):
    at, day = dt.datetime(2024, 3, 1), dt.date(2024, 2, 29)
    path = f"{workdir}/quote_panel.parquet"
    panel(spark, ["aa"], [(1, at, day, *[5.0] * 6)]).write.parquet(path)
    panel(spark, ["aa", "bb"], [(2, at, day, *[6.0] * 12)]).write.mode("append").parquet(path)
    long = transform_quote_panel(read_quote_panel(spark, workdir))
    assert sorted((r["fetch_id"], r["ticker"]) for r in long.collect()) == [(1, "AA"), (2, "AA"), (2, "BB")]


def test_landed_panels_of_any_width_are_reshaped(spark, workdir):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def land(n):
        """Three days of n tickers; made up for the test."""
        days = [dt.date(2024, 2, d) for d in (27, 28, 29)]
        columns = {"fetch_id": [7] * 3, "fetched_at": [at.replace(tzinfo=None)] * 3, "date": days}
        columns |= {f"{field}__t{i}": [i + 1.0, float("nan"), None] for i in range(n) for field in PANEL_FIELDS}
        pq.write_table(pa.table(columns), f"{workdir}/{n}.parquet")
        return read_panels(spark, f"{workdir}/{n}.parquet")

    long = land(5000)
    sums = long.groupBy("date").agg(F.count("*"), F.count_distinct("ticker"), F.sum("close"), F.count("volume")).orderBy("date").collect()
    assert [tuple(r)[1:3] for r in sums] == [(5000, 5000)] * 3
    assert sums[0][3] == 5000 * 5001 / 2 and math.isnan(sums[1][3]) and sums[2][3] is None
    assert long.where("ticker = 'T41' AND close = 42.0").first()["fetched_at"].replace(tzinfo=dt.timezone.utc) == at
    plans = [re.sub(r"#\d+|\S*parquet|plan_id=\d+", "", p._jdf.queryExecution().toString()) for p in (land(2), long)]
    assert len(plans[0]) == len(plans[1])


def test_dotted_ticker_survives_reshape(spark):
    rows = [(1, dt.datetime(2020, 2, 1), dt.date(2020, 1, 2), *([10.0] * 5), 5.0)]
    out = wide_to_long(panel(spark, ["brk_b"], rows)).collect()
    assert out[0]["ticker"] == "BRK.B"


def test_all_missing_rows_are_counted_then_dropped(spark):
    nan = float("nan")
    t = dt.datetime(2020, 2, 1)
    rows = [
        (1, t, dt.date(2020, 1, 2), 10.0, 10.0, 11.0, 9.0, 10.0, 5.0, nan, nan, nan, nan, nan, nan),
        (1, t, dt.date(2020, 1, 3), 10.0, 10.0, 11.0, 9.0, 10.0, 5.0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
    ]
    p = panel(spark, ["aaa", "bbb"], rows)
    summary = panel_batch_summary(p).collect()[0]
    assert (summary["long_rows"], summary["incomplete_rows"], summary["kept_rows"], summary["kept_tickers"]) == (4, 2, 2, 1)
    assert transform_quote_panel(p).count() == 2


def test_rounding_is_ties_to_even_on_micro_units(spark):
    df = spark.createDataFrame([(256.8674675,), (0.0000004,), (2.5e-6,), (3.5e-6,)], T.StructType([T.StructField("x", T.DoubleType())]))
    got = [r[0] for r in df.select(round6("x")).collect()]
    assert got == [256.867467, 0.0, 2e-6, 4e-6]


def test_fractional_volume_fails_instead_of_truncating(spark):
    rows = [(dt.date(2020, 1, 2), "SPY", 1.0, 2.0, 0.5, 1.0, 1.0, 1.5)]
    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    batch = clean_batch(spark.createDataFrame(rows, schema), strict_volume=True)
    for read in (batch.collect, batch.count, batch.select("ticker").collect):
        with pytest.raises(PySparkException):
            read()


def test_fractional_volume_flagged_when_lenient(spark):
    rows = [(dt.date(2020, 1, 2), "SPY", 1.0, 2.0, 0.5, 1.0, 1.0, 1.5)]
    schema = "date date, ticker string, open double, high double, low double, close double, adj_close double, volume double"
    out = clean_batch(spark.createDataFrame(rows, schema)).collect()[0]
    assert out["volume_fractional"] and out["volume"] is None
