"""Bar tables addressed by name: absence, first load, appends, and the anti join on stored keys."""

import datetime as dt
import uuid

import pytest

from barsmith.operators.planning import new_rows
from barsmith.plans.ingest import run_ingest
from barsmith.sources.catalog import CatalogStore
from barsmith.sources.store import TableExistsError
from tests.helpers import bar, bars, feed, feed_row, universe

D = dt.date


@pytest.fixture()
def store(spark):
    made = CatalogStore(spark, f"bars_{uuid.uuid4().hex}", buckets=6)
    yield made
    spark.sql(f"DROP TABLE IF EXISTS {made.name}")


def test_loads_by_name(spark, store, workdir):
    assert not store.exists() and store.read().count() == 0 and store.read(with_year=True).columns[-1] == "year"
    listed = universe(spark, ["AA", "BB"])
    first = feed(spark, [feed_row(D(2023, 12, 29), t) for t in ("AA", "BB")])
    run_ingest(spark, first, listed, store, f"{workdir}/1")
    later = first.union(feed(spark, [feed_row(D(2024, 1, 2), t, fetch_id=2) for t in ("AA", "BB")]))
    for run in (2, 3):
        run_ingest(spark, later, listed, store, f"{workdir}/{run}")
    assert sorted((r["date"], r["ticker"]) for r in store.read().collect()) == [(D(y, m, d), t) for y, m, d in ((2023, 12, 29), (2024, 1, 2)) for t in ("AA", "BB")]
    assert store.keys(D(2024, 1, 1)).count() == 2
    with pytest.raises(TableExistsError):
        store.create(bars(spark, []))


def test_stored_keys_are_not_shuffled(spark, store):
    store.create(bars(spark, [bar(D(2024, 1, d), "AA") for d in range(1, 11)]))
    store.append(bars(spark, [bar(D(2024, 1, d), "AA") for d in range(11, 21)]))
    batch = bars(spark, [bar(D(2024, 1, d), "AA") for d in range(15, 26)])
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = new_rows(batch, store.keys())
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert fresh.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
