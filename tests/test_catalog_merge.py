"""Merging updates into the Silver catalog table, date by date."""

import datetime as dt
import glob
import os
import uuid

import pytest

from tests.builders import silver_rows
from tests.compare import normalise
from triplake import schema, session
from triplake.operators import state
from triplake.plans import jobs
from triplake.sources import catalog

DAYS = [dt.date(2024, 9, day) for day in (1, 2, 3, 4)]


@pytest.fixture()
def table(spark):
    session.prepare(spark)
    name = f"trips_{uuid.uuid4().hex[:8]}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def trip(trip_id, day, minute=0, operator="A"):
    at = None if day is None else dt.datetime(day.year, day.month, day.day, 8, minute, tzinfo=dt.timezone.utc)
    return {"trip_id": trip_id, "trip_date": day, "event_timestamp": at, "operator": operator, "delay_status": "UNKNOWN"}


def files(spark, table):
    where = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    found = glob.glob(where.removeprefix("file:") + "/*/*.parquet")
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_only_touched_dates_are_rewritten(spark, table, tmp_path):
    catalog.create_silver(spark, table)
    held = [
        trip("stays", DAYS[0]), trip("moves", DAYS[1]), trip("twice", DAYS[2]), trip("twice", DAYS[2]),
        trip("other", DAYS[2]), trip(None, None), trip("no day", None),
    ]
    catalog.replace_dates(silver_rows(spark, held), table)
    before = files(spark, table)
    updates = silver_rows(spark, [trip("moves", DAYS[3], operator="B"), trip("twice", DAYS[3]), trip("new", DAYS[3])])
    expected = state.upsert_replace(silver_rows(spark, held), updates).select(*schema.SILVER_COLUMNS).collect()

    report = catalog.merge_in_place(spark, table, updates, str(tmp_path / "merge"))

    counts = {r["trip_date"]: tuple(r)[1:] for r in report.collect()}
    assert counts == {
        None: (2, 0, 0, 2), DAYS[0]: (1, 0, 0, 1), DAYS[1]: (1, 1, 0, 0), DAYS[2]: (3, 2, 0, 1), DAYS[3]: (0, 0, 4, 4),
    }
    after = files(spark, table)
    kept = {path for path in before if after.get(path) == before[path]}
    assert {path.split("trip_date=")[1].split("/")[0] for path in kept} == {"2024-09-01", "__HIVE_DEFAULT_PARTITION__"}
    got = spark.table(table).select(*schema.SILVER_COLUMNS).collect()
    assert normalise(got) == normalise(expected)


def test_rows_without_a_date_can_be_replaced(spark, table, tmp_path):
    catalog.create_silver(spark, table)
    catalog.replace_dates(silver_rows(spark, [trip("late", None)]), table)
    catalog.merge_in_place(spark, table, silver_rows(spark, [trip("late", DAYS[0])]), str(tmp_path / "merge"))
    assert [r["trip_date"] for r in spark.table(table).collect()] == [DAYS[0]]


def test_older_updates_can_be_left_out(spark, table, tmp_path):
    first = silver_rows(spark, [trip("a", DAYS[1], 30), trip("b", DAYS[1], 10)])
    catalog.merge_in_place(spark, table, first, str(tmp_path / "first"))
    second = silver_rows(spark, [trip("a", DAYS[1], 20, "old"), trip("b", DAYS[1], 20, "new")])
    catalog.merge_in_place(spark, table, second, str(tmp_path / "second"), keep_newer=True)
    assert {r["trip_id"]: r["operator"] for r in spark.table(table).collect()} == {"a": "A", "b": "new"}


def test_an_empty_merge_changes_nothing(spark, table, tmp_path):
    catalog.merge_in_place(spark, table, silver_rows(spark, [trip("a", DAYS[0])]), str(tmp_path / "first"))
    before = files(spark, table)
    report = catalog.merge_in_place(spark, table, silver_rows(spark, []), str(tmp_path / "second"))
    assert [tuple(r) for r in report.collect()] == [(DAYS[0], 1, 0, 0, 1)]
    assert files(spark, table) == before


def test_the_merged_table_equals_a_full_merge(spark, sf0001, table):
    catalog.create_silver(spark, table)
    catalog.replace_dates(jobs.read_silver_table(spark, sf0001), table)
    report = jobs.silver_merge_in_place(spark, sf0001, table)
    expected = jobs.upsert_replace(spark, sf0001)
    got = spark.table(table).select(*schema.SILVER_COLUMNS)
    assert normalise(got.collect()) == normalise(expected.collect())
    by_date = {r["trip_date"]: r["count"] for r in got.groupBy("trip_date").count().collect()}
    assert {r["trip_date"]: r["rows_after"] for r in report.collect() if r["rows_after"]} == by_date
