"""Insert-only appends, first loads, merges and compaction on the year-partitioned store."""

import datetime as dt
import os

import pytest

from barsmith import schema as S
from barsmith.operators.planning import new_rows
from barsmith.plans.merge import DuplicateBatchKeys, compact_by_year, merge_bars
from barsmith.sources import fs
from barsmith.sources.store import BarStore, TableExistsError
from tests.helpers import bar, bars

D = dt.date


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_create_refuses_existing_table(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2021, 1, 4), "SPY")]))
    assert store.exists()
    with pytest.raises(TableExistsError):
        store.create(bars(spark, [bar(D(2021, 1, 5), "SPY")]))
    assert [n for n in sorted(os.listdir(f"{workdir}/t")) if not n.startswith((".", "_"))] == ["year=2021"]


def test_same_batch_twice_adds_nothing_and_keeps_stored_values(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2021, 1, 4), "SPY", 100.0)]))
    batch = bars(spark, [bar(D(2021, 1, 4), "SPY", 999.0), bar(D(2021, 1, 5), "SPY", 101.0)]).checkpoint()
    for _ in range(2):
        store.append(new_rows(batch, store.keys()).checkpoint())
    got = rows_of(store.read())
    assert len(got) == 2
    assert [r[S.BAR_COLS.index("close")] for r in got] == [100.0, 101.0]


def test_append_matches_columns_by_name(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    df = bars(spark, [bar(D(2021, 1, 4), "SPY")])
    store.create(df.select(*reversed(S.BAR_COLS)))
    assert rows_of(store.read()) == rows_of(df)


def test_anti_join_prunes_stored_years(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2019, 1, 4), "SPY"), bar(D(2021, 1, 4), "SPY")]))
    plan = new_rows(bars(spark, [bar(D(2021, 1, 5), "SPY")]), store.keys(D(2021, 1, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_merge_replaces_inserts_and_is_idempotent(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2019, 5, 1), "SPY"), bar(D(2021, 1, 4), "SPY", 100.0), bar(D(2021, 1, 4), "SPY", 100.0)]))
    untouched = sorted(os.listdir(f"{workdir}/t/year=2019"))
    batch = bars(spark, [bar(D(2021, 1, 4), "SPY", 105.0), bar(D(2021, 1, 5), "SPY", 106.0)])
    counts = merge_bars(spark, batch, store)
    assert (counts.keys_updated, counts.keys_inserted) == (1, 1)
    once = rows_of(store.read())
    merge_bars(spark, batch, store)
    assert rows_of(store.read()) == once
    assert len(once) == 3
    assert sorted(os.listdir(f"{workdir}/t/year=2019")) == untouched


def test_merge_leaves_one_row_where_stored_rows_repeat_a_key(spark, workdir):
    store = BarStore(spark, f"{workdir}/stored")
    same, other = bar(D(2024, 1, 2), "AA", 10.0), bar(D(2024, 1, 3), "AA", 11.0)
    store.create(bars(spark, [same, same, other, bar(D(2024, 1, 3), "AA", 12.0)]))
    merge_bars(spark, bars(spark, [same, other]), store)
    assert sorted(tuple(r) for r in store.read().collect()) == [same, other]


def test_merge_rejects_repeated_batch_keys(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2021, 1, 4), "SPY")]))
    before = rows_of(store.read())
    batch = bars(spark, [bar(D(2021, 1, 5), "SPY", 1.0), bar(D(2021, 1, 5), "SPY", 2.0)])
    with pytest.raises(DuplicateBatchKeys):
        merge_bars(spark, batch, store)
    assert rows_of(store.read()) == before


def test_compaction_drops_identical_rows_only(spark, workdir):
    src = bars(spark, [bar(D(2021, 1, 4), "SPY"), bar(D(2021, 1, 4), "SPY"), bar(D(2021, 1, 4), "SPY", 7.0), bar(D(2022, 3, 1), "QQQ")])
    store = BarStore(spark, f"{workdir}/t")
    compact_by_year(spark, src, store)
    out = store.read(with_year=True)
    assert out.count() == 3
    assert sorted(r["year"] for r in out.select("year").distinct().collect()) == [2021, 2022]


class Crash(Exception):
    pass


def crash(*args):
    raise Crash


@pytest.mark.parametrize("stops_at", ["the marker", "the move"])
def test_interrupted_merge_leaves_the_old_or_the_new_table(spark, workdir, monkeypatch, stops_at):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(y, 2, 1), "KOLD", 10.0) for y in (2019, 2020, 2021)]))
    old = rows_of(store.read())
    batch = [bar(D(2020, 2, 1), "KOLD", 20.0), bar(D(2021, 2, 1), "KOLD", 30.0)]
    with monkeypatch.context() as patched:
        patched.setattr(*((fs, "touch") if stops_at == "the marker" else (BarStore, "_overwrite_years")), crash)
        with pytest.raises(Crash):
            merge_bars(spark, bars(spark, batch), store)
    merged = sorted([old[0], *batch])
    assert rows_of(store.read()) == (old if stops_at == "the marker" else merged)
    later = bar(D(2021, 2, 2), "KOLD", 31.0)
    store.append(bars(spark, [later]))
    assert rows_of(store.read()) == sorted([*(old if stops_at == "the marker" else merged), later])


def test_merge_of_equal_values_writes_nothing(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    rows = bars(spark, [bar(D(2021, 2, 1), "KOLD", 10.0)])
    store.create(rows)
    before = sorted(os.listdir(f"{workdir}/t/year=2021"))
    merge_bars(spark, rows, store)
    assert sorted(os.listdir(f"{workdir}/t/year=2021")) == before


def test_compaction_replaces_a_table_by_its_own_distinct_rows(spark, workdir):
    store = BarStore(spark, f"{workdir}/t")
    store.create(bars(spark, [bar(D(2021, 2, 1), "KOLD"), bar(D(2021, 2, 1), "KOLD"), bar(D(2022, 2, 1), "KOLD")]))
    compact_by_year(spark, store.read(), store)
    assert rows_of(store.read()) == [bar(D(2021, 2, 1), "KOLD"), bar(D(2022, 2, 1), "KOLD")]
    with pytest.raises(ValueError, match="years"):
        compact_by_year(spark, bars(spark, [bar(D(2021, 2, 1), "KOLD")]), store)
