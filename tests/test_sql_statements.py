"""Every job with a SQL statement of its result must return the same rows as DuckDB.

The statements are ``<job>.sql`` files beside the job's operator code; the
landed tables are registered in DuckDB as views under their names.
"""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pytest

import barsmith
from barsmith import jobs
from tests.conftest import data_dir

SQL_FILES = sorted(Path(barsmith.__file__).parent.rglob("*.sql"))
TABLES = ["bar_feed", "quote_panel", "ticker_universe", "stored_prices", "corporate_actions",
          "portfolios", "portfolio_trades", "econ_observations", "ticker_sectors", "fx_rates"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(got, want):
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_its_sql_statement(spark, duck, sql_file):
    con, folder = duck
    want = con.execute(sql_file.read_text()).fetchall()
    df = getattr(jobs, sql_file.stem)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    rows_equal(got, want)
