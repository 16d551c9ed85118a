"""The coverage ledger equals a full scan, and opens no file twice.  Feeds here are made up for the tests."""

import datetime as dt
import glob

from barsmith import jobs
from barsmith import schema as S
from barsmith.operators.planning import source_start_dates
from barsmith.sources.ledger import CoverageLedger
from barsmith.sources.store import BarStore
from tests.helpers import feed, feed_row, universe

D = dt.date
NAN = float("nan")


def land(spark, folder, rows):
    feed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def at(day):
    return dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)


def coverage(ledger):
    return {r["ticker"]: tuple(r)[1:] for r in ledger.coverage(D(2020, 1, 1), D(2027, 1, 1)).collect()}


def test_updates_equal_a_full_scan_without_opening_old_files(spark, workdir):
    folder, ledger = f"{workdir}/feed", CoverageLedger(spark, f"{workdir}/ledger")
    scan = spark.read.schema(S.FEED_SCHEMA)
    land(spark, folder, [feed_row(D(2023, 1, d), "AA", fetch_id=5, fetched_at=at(5)) for d in (3, 4, 5)]
         + [feed_row(D(2024, 1, 3), "BB", fetch_id=5, fetched_at=at(5)), feed_row(D(2024, 1, 3), None, fetch_id=5, fetched_at=at(5))])
    assert ledger.update(scan.parquet(folder)) == 1
    assert coverage(ledger) == {"AA": (D(2023, 1, 3), D(2023, 1, 5), 3), "BB": (D(2024, 1, 3), D(2024, 1, 3), 1)}

    (old,) = glob.glob(f"{folder}/part-*")
    whole = open(old, "rb").read()
    with open(old, "wb") as f:  # an update that opened this file would fail
        f.write(b"damaged on purpose")
    # A later download takes the first date away and adds an earlier one; a late one is older than what is known.
    land(spark, folder, [feed_row(D(2023, 1, 3), "AA", fetch_id=6, fetched_at=at(6), close=NAN), feed_row(D(2022, 5, 2), "AA", fetch_id=6, fetched_at=at(6))])
    land(spark, folder, [feed_row(D(2023, 1, 4), "AA", fetch_id=4, fetched_at=at(4), close=None), feed_row(D(2021, 5, 3), "CC", fetch_id=4, fetched_at=at(4))])
    assert ledger.update(scan.parquet(folder)) == 2
    now = {"AA": (D(2022, 5, 2), D(2023, 1, 5), 3), "BB": (D(2024, 1, 3), D(2024, 1, 3), 1), "CC": (D(2021, 5, 3), D(2021, 5, 3), 1)}
    assert coverage(ledger) == now
    assert ledger.update(scan.parquet(folder)) == 0
    assert coverage(ledger) == now

    with open(old, "wb") as f:
        f.write(whole)
    spark.catalog.refreshByPath(folder)
    listed = universe(spark, ["AA", "BB", "CC", "DD"])
    for floor, end in [(D(2020, 1, 1), D(2027, 1, 1)), (D(2022, 5, 3), D(2024, 1, 3)), (D(2023, 1, 4), D(2023, 1, 5))]:
        full = {r["ticker"]: r["source_min_date"] for r in source_start_dates(scan.parquet(folder), listed, floor, end).collect()}
        known = {r["ticker"]: r["source_min_date"] for r in ledger.coverage(floor, end).collect()}
        assert {t: known.get(t) for t in full} == full


def test_parts_of_a_file_are_read_by_date_of_download(spark, workdir):
    folder, ledger = f"{workdir}/feed", CoverageLedger(spark, f"{workdir}/ledger")
    land(spark, folder, [feed_row(D(2024, 2, d), "AA", fetch_id=d, fetched_at=at(d)) for d in range(1, 7)])
    scan = spark.read.schema(S.FEED_SCHEMA).parquet(folder)
    assert [ledger.update(scan, at(d)) for d in (1, 3, 3, 5)] == [0, 2, 0, 2]
    assert coverage(ledger) == {"AA": (D(2024, 2, 1), D(2024, 2, 4), 4)}
    assert [ledger.update(scan), ledger.update(scan)] == [2, 0]
    assert coverage(ledger)["AA"][2] == 6


def test_a_lasting_store_is_loaded_up_to_a_given_day(spark, workdir):
    tables = f"{workdir}/tables"
    days = [D(2026, 12, 30), D(2027, 1, 4), D(2027, 1, 8)]
    land(spark, f"{tables}/bar_feed.parquet", [feed_row(d, "AA", fetched_at=dt.datetime(2027, 1, 8, 22)) for d in days])
    universe(spark, ["AA"]).write.parquet(f"{tables}/ticker_universe.parquet")

    def stored(path):
        return sorted(r["date"] for r in BarStore(spark, path).read().collect())

    jobs.ingest_into(spark, tables, f"{workdir}/bars", end=D(2027, 1, 8))
    assert stored(f"{workdir}/bars") == days[:2]
    jobs.ingest_into(spark, tables, f"{workdir}/bars", end=D(2027, 1, 9))
    assert stored(f"{workdir}/bars") == days
    jobs.ingest_into(spark, tables, f"{workdir}/late", floor=D(2027, 1, 1), end=D(2027, 1, 9))
    assert stored(f"{workdir}/late") == days[1:]
