"""Whole ingest runs: group order, failure part-way, reruns and crash resume."""

import datetime as dt

import pytest

from barsmith.operators import planning as P
from barsmith.plans.ingest import IngestFailed, incremental_load, resume_load, run_ingest, run_ingest_report
from barsmith.sources.store import BarStore
from tests.helpers import bar, bars, feed, feed_row, universe, weekdays

D = dt.date


def setup(spark, workdir, bad_b=False):
    days = weekdays(D(2024, 1, 1), 30)
    stored = [bar(d, "AAA") for d in days[:5]] + [bar(d, "BBB") for d in days[:10]]
    src = []
    for d in days:
        src.append(feed_row(d, "AAA"))
        src.append(feed_row(d, "BBB", high=10.0 if (bad_b and d == days[20]) else 101.0))
        src.append(feed_row(d, "CCC"))
    store = BarStore(spark, f"{workdir}/stored")
    store.create(bars(spark, stored))
    return store, feed(spark, src), universe(spark, ["AAA", "BBB", "CCC"]), days


def test_failure_part_way_keeps_earlier_groups(spark, workdir):
    store, src, uni, days = setup(spark, workdir, bad_b=True)
    with pytest.raises(IngestFailed) as err:
        run_ingest(spark, src, uni, store, f"{workdir}/run1")
    assert err.value.rule == "dq_high_below_low"
    report = {r["first_pos"]: r for r in err.value.report.collect()}
    assert [report[i]["status"] for i in range(3)] == ["loaded", "failed", "skipped"]
    assert report[0]["rows_new"] == 25 and report[2]["rows_extracted"] is None
    counts = {r["ticker"]: r["count"] for r in store.read().groupBy("ticker").count().collect()}
    assert counts == {"AAA": 30, "BBB": 10}


def test_rerun_adds_nothing(spark, workdir):
    store, src, uni, _ = setup(spark, workdir)
    first = run_ingest(spark, src, uni, store, f"{workdir}/run1").collect()
    assert sum(r["rows_new"] for r in first) == 25 + 20 + 30
    after_first = store.read().count()
    second = run_ingest_report(spark, src, uni, store, f"{workdir}/run2").collect()
    assert all(r["rows_new"] == 0 for r in second if r["status"] == "loaded")
    assert store.read().count() == after_first


def test_resume_after_partial_append_equals_uninterrupted_load(spark, workdir):
    store, src, uni, _ = setup(spark, workdir)
    plan = P.plan_start_dates(src, uni, store.read())
    plan.write.parquet(f"{workdir}/plan")
    batch = P.clean_batch(P.extract_window(src, spark.read.parquet(f"{workdir}/plan")), strict_volume=True)
    partial = P.new_rows(batch, store.keys()).where("ticker = 'AAA'").checkpoint()
    store.append(partial)
    resume_load(spark, src, store, f"{workdir}/plan")

    other = BarStore(spark, f"{workdir}/other")
    other.create(bars(spark, [bar(d, "AAA") for d in weekdays(D(2024, 1, 1), 5)] + [bar(d, "BBB") for d in weekdays(D(2024, 1, 1), 10)]))
    incremental_load(spark, src, uni, other, f"{workdir}/run-other")
    assert sorted(map(tuple, store.read().collect())) == sorted(map(tuple, other.read().collect()))
