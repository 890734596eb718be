"""The feed of changed trips against the merged table and by hand."""

import datetime as dt

from tests.builders import bronze_rows, silver_rows
from tests.compare import normalise
from triplake import schema, session
from triplake.plans import jobs
from triplake.sources import storage
from triplake.sources.tables import read_silver_table
from triplake.streaming import changes
from triplake.streaming import jobs as stream_jobs
from triplake.streaming.sources import read_stream, stage_as_files

COLUMNS = ["trip_id", *changes.PUBLISHED]


def test_a_batch_publishes_changed_trips_only_and_state_outlives_a_restart(spark, tmp_path):
    session.prepare(spark)
    paths = storage.LakePaths(str(tmp_path))
    at = dt.datetime(2024, 9, 21, 10, tzinfo=dt.timezone.utc)
    silver = silver_rows(spark, [{"trip_id": t, "event_timestamp": at, "event_id": "s", "current_station_id": "A", "delay_status": "UNKNOWN"} for t in ("held", "late")])

    def run(updates):
        rows = [{"trip_id": t, "current_station_id": "A", "event_timestamp": f"2024-09-21T{hour}:00:00Z", "event_id": e} for t, hour, e in updates]
        stage_as_files(bronze_rows(spark, rows), f"{tmp_path}/source", 1)
        stream = read_stream(spark, f"{tmp_path}/source", schema.BRONZE_SCHEMA)
        changes.start_change_feed(stream, silver, paths, f"{tmp_path}/checkpoint").awaitTermination()
        found = changes.published_changes(spark, paths).collect()
        last = max((r["batch_id"] for r in found), default=-1)
        return last, sorted((r["trip_id"], r["event_id"]) for r in found if r["batch_id"] == last)

    # An equal row changes nothing, and an older update neither.
    assert run([("held", 10, "s"), ("late", "09", "x"), ("new", 10, "a"), ("new", 11, "b")]) == (0, [("new", "b")])
    # After the restart old and repeated updates publish nothing.
    assert run([("new", 11, "b"), ("new", 10, "c"), ("held", 11, "t")]) == (1, [("held", "t")])
    # At equal times an update replaces the starting row, and then the greater event id wins.
    assert run([("late", 10, "a")]) == (2, [("late", "a")])
    assert run([("late", 10, "s"), ("held", 11, "a")]) == (3, [("late", "s")])


def test_silver_with_the_feed_on_top_equals_the_merged_table(spark, sf0001):
    feed = stream_jobs.trip_change_feed(spark, sf0001).select(*COLUMNS)
    silver = read_silver_table(spark, sf0001)
    merged = jobs.upsert_newest(spark, sf0001).where("trip_id is not null").select(*COLUMNS)
    assert feed.count() == feed.select("trip_id").distinct().count() > 0
    begin = silver.select(*COLUMNS).where("trip_id is not null")
    expected = {r["trip_id"]: r for r in merged.collect()}
    starts = {}
    for r in begin.collect():
        starts.setdefault(r["trip_id"], []).append(r)
    changed = [r for t, r in expected.items() if r not in starts.get(t, [])]
    assert normalise(feed.collect()) == normalise(changed)
