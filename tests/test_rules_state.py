"""Delay rule, temporal guard, latest-per-trip and the two merge modes."""

import datetime as dt

import pytest

from tests.builders import bronze_rows, silver_rows
from triplake import schema, session
from triplake.operators import metrics, rules, state
from triplake.plans import load

UTC = dt.timezone.utc
LT = dt.datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


def row(trip="T1", ts="2024-09-21T10:00:00Z", **kw):
    base = {
        "trip_id": trip,
        "current_station_id": "S1",
        "event_timestamp": ts,
        "event_id": kw.pop("event_id", "e1"),
        "scheduled_departure": "2024-09-21T08:00:00Z",
        "scheduled_arrival": "2024-09-21T09:00:00Z",
    }
    base.update(kw)
    return base


def silver_of(spark, rows):
    b = bronze_rows(spark, rows)
    return rules.delay_rule(rules.temporal_valid(rules.usable_parsed(b)), 5, LT)


@pytest.mark.parametrize(
    "actual, delay, status",
    [
        ("2024-09-21T09:05:00Z", 5.0, "ON_TIME"),
        ("2024-09-21T09:05:01Z", 5.02, "DELAYED"),
        ("2024-09-21T08:58:00Z", -2.0, "ON_TIME"),
        ("2024-09-21T09:05:00.900Z", 5.0, "ON_TIME"),
    ],
)
def test_delay_boundaries(spark, actual, delay, status):
    r = silver_of(spark, [row(actual_arrival=actual, actual_departure="2024-09-21T08:00:00Z")]).first()
    assert (r["delay_minutes"], r["delay_status"]) == (delay, status)
    assert r["is_delayed"] == (status == "DELAYED")


def test_whole_seconds_before_subtracting(spark):
    r = silver_of(
        spark,
        [row(scheduled_arrival="2024-09-21T09:00:00.950Z", actual_arrival="2024-09-21T09:05:00.900Z")],
    ).first()
    assert r["delay_minutes"] == 5.0


def test_departure_fallback_and_unknown(spark):
    r = silver_of(spark, [row(actual_departure="2024-09-21T08:07:00Z")]).first()
    assert (r["delay_minutes"], r["delay_status"]) == (7.0, "DELAYED")
    r = silver_of(spark, [row()]).first()
    assert (r["delay_minutes"], r["is_delayed"], r["delay_status"]) == (None, None, "UNKNOWN")


def test_trip_date_is_the_utc_day_of_the_event(spark):
    r = silver_of(spark, [row(ts="2024-09-21T00:30:00+02:00")]).first()
    assert r["trip_date"] == dt.date(2024, 9, 20)


def test_guard_equal_and_null_sides_pass_and_reason_order(spark):
    parsed = rules.parse_timestamps(
        bronze_rows(
            spark,
            [
                row(trip="eq", actual_departure="2024-09-21T08:00:00Z", actual_arrival="2024-09-21T08:00:00Z"),
                row(trip="null", actual_arrival="2024-09-21T07:00:00Z"),
                row(trip="both", actual_departure="2024-09-21T08:00:00Z", actual_arrival="2024-09-21T07:00:00Z",
                    scheduled_arrival="2024-09-21T07:00:00Z"),
                row(trip="sched", scheduled_arrival="2024-09-21T07:00:00Z"),
            ],
        )
    )
    valid = {r["trip_id"] for r in rules.temporal_valid(parsed).collect()}
    rej = {r["trip_id"]: r["reason_human"] for r in rules.temporal_rejects(parsed).collect()}
    assert valid == {"eq", "null"}
    assert rej == {
        "both": "actual_arrival earlier than actual_departure",
        "sched": "scheduled_arrival earlier than scheduled_departure",
    }


def test_reject_text_times(spark):
    parsed = rules.parse_timestamps(
        bronze_rows(spark, [row(actual_departure="2024-09-21T10:00:00.120+02:00", actual_arrival="2024-09-21T07:00:00Z")])
    )
    r = rules.temporal_rejects(parsed).first()
    assert r["actual_departure"] == "2024-09-21 08:00:00.12"
    assert r["actual_arrival"] == "2024-09-21 07:00:00"
    assert r["actual_arrival"] and r["event_timestamp"] == "2024-09-21 10:00:00"


def test_quarantine_reasons(spark):
    b = bronze_rows(
        spark,
        [row(trip=None), row(trip="  "), row(current_station_id=" "), row(ts="yesterday"), row(trip="ok")],
    )
    got = sorted(r["quarantine_reason"] for r in rules.corrupt_bronze_quarantine(b).collect())
    assert got == ["bad_event_timestamp", "no_station", "no_trip_id", "no_trip_id"]


def test_latest_valid_update_wins(spark):
    rows = [
        row(ts="2024-09-21T10:00:00Z", event_id="a", actual_arrival="2024-09-21T09:01:00Z"),
        row(ts="2024-09-21T11:00:00Z", event_id="b", actual_departure="2024-09-21T08:30:00Z",
            actual_arrival="2024-09-21T08:10:00Z"),
        row(ts="2024-09-21T09:00:00Z", event_id="c"),
    ]
    latest = state.latest_per_trip(silver_of(spark, rows)).collect()
    assert [r["event_id"] for r in latest] == ["a"]


def test_timestamp_tie_goes_to_greater_event_id_and_nothing_is_filled(spark):
    rows = [row(event_id="e2"), row(event_id="e10", platform="7"), row(event_id=None, platform="9")]
    latest = state.latest_per_trip(silver_of(spark, rows)).first()
    assert latest["event_id"] == "e2" and latest["platform"] is None


def _s(trip, ts, pa, status="ON_TIME", date=None, eid="x"):
    ts_ = dt.datetime.fromisoformat(ts).replace(tzinfo=UTC)
    return {
        "trip_id": trip,
        "event_timestamp": ts_,
        "processed_at": dt.datetime.fromisoformat(pa).replace(tzinfo=UTC),
        "delay_status": status,
        "trip_date": date or ts_.date(),
        "event_id": eid,
    }


def test_replace_overwrites_even_when_older_and_newest_keeps_newer(spark):
    target = silver_rows(
        spark,
        [
            _s("A", "2024-09-21T12:00:00", "2024-09-22T00:00:00", "DELAYED"),
            _s("B", "2024-09-21T12:00:00", "2024-09-22T00:00:00"),
            _s("B", "2024-09-21T13:00:00", "2024-09-22T01:00:00"),
            _s(None, "2024-09-21T12:00:00", "2024-09-22T00:00:00", "UNKNOWN"),
        ],
    )
    source = silver_rows(
        spark,
        [
            _s("A", "2024-09-21T08:00:00", "2024-09-23T00:00:00"),
            _s("C", "2024-09-22T23:30:00", "2024-09-23T00:00:00"),
            _s("B", "2024-09-22T00:30:00", "2024-09-23T00:00:00", "DELAYED"),
        ],
    )
    rep = state.upsert_replace(target, source).collect()
    assert len(rep) == 5
    assert [r["delay_status"] for r in rep if r["trip_id"] == "A"] == ["ON_TIME"]
    assert sum(1 for r in rep if r["trip_id"] == "B" and r["delay_status"] == "DELAYED") == 2
    assert sum(1 for r in rep if r["trip_id"] is None) == 1
    new = state.upsert_newest(target, source).collect()
    by = {}
    for r in new:
        by.setdefault(r["trip_id"], []).append(r)
    assert by["A"][0]["delay_status"] == "DELAYED"
    assert len(by["B"]) == 1 and by["B"][0]["trip_date"] == dt.date(2024, 9, 22)
    assert len(by[None]) == 1 and "C" in by


def test_histogram_bands_and_empty_table(spark):
    rows = [{"delay_minutes": d, "delay_status": "X", "processed_at": LT} for d in [-2.0, 5.0, 5.02, 15.0, 30.0, 30.02, None]]
    hist = {r["band"]: r["trips"] for r in metrics.delay_histogram(silver_rows(spark, rows)).collect()}
    assert hist == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1}
    empty = silver_rows(spark, [])
    assert metrics.delay_histogram(empty).count() == 0
    p = metrics.punctuality(empty).first()
    assert (p["total_trips"], p["delayed_trips"], p["avg_delay_minutes"], p["on_time_pct"]) == (0, 0, None, None)


def test_one_trip_per_status_and_exact_rounding(spark):
    rows = [
        {"delay_minutes": 1.0, "delay_status": "ON_TIME"},
        {"delay_minutes": 6.01, "delay_status": "DELAYED"},
        {"delay_minutes": None, "delay_status": "UNKNOWN"},
    ]
    p = metrics.punctuality(silver_rows(spark, rows)).first()
    assert p["on_time_pct"] == 33.33
    # (1.0 + 6.01) / 2 = 3.505 exactly: half away from zero gives 3.51
    assert p["avg_delay_minutes"] == 3.51
    neg = metrics.punctuality(silver_rows(spark, [{"delay_minutes": -1.0}, {"delay_minutes": -0.01}])).first()
    assert neg["avg_delay_minutes"] == -0.51


def test_fold_equals_sequential_replay(spark, tmp_path):
    from triplake.sources import storage

    rows = [
        dict(row(trip="A", ts="2024-09-21T10:00:00Z", event_id="1"), ingest_date=dt.date(2024, 9, 21)),
        dict(row(trip="A", ts="2024-09-21T09:00:00Z", event_id="2", actual_arrival="2024-09-21T09:10:00Z"),
             ingest_date=dt.date(2024, 9, 23)),
        dict(row(trip="B", ts="2024-09-22T10:00:00Z", event_id="3"), ingest_date=dt.date(2024, 9, 22)),
        dict(row(trip="B", ts="2024-09-22T10:00:00Z", event_id="0", platform="2"), ingest_date=dt.date(2024, 9, 23)),
    ]
    bronze = spark.createDataFrame(
        [tuple(r.get(f) for f in schema.EVENT_FIELDS) + (r["ingest_date"],) for r in rows], schema.BRONZE_SCHEMA
    )
    # B ties with both of its updates; an update wins although this row was processed later.
    initial = silver_rows(
        spark,
        [
            _s("C", "2024-09-20T10:00:00", "2024-09-21T00:00:00"),
            _s("B", "2024-09-22T10:00:00", "2024-12-01T00:00:00", eid="9"),
        ],
    )
    paths = storage.LakePaths(str(tmp_path))
    store = storage.SilverStore(spark, paths.silver)
    replay = load.replay_by_ingest_day(spark, bronze, initial, store, paths)
    assert store.versions() == [0, 1, 2, 3]
    fold = load.fold_newest(initial, bronze)
    assert load.silver_differences(replay.silver, fold).count() == 0
    got = {r["trip_id"]: r for r in replay.silver.collect()}
    assert got["A"]["event_id"] == "1"
    # of tied updates the greater event_id wins, whichever day brought it
    assert (got["B"]["event_id"], got["B"]["platform"]) == ("3", None)


def test_merges_end_alike_however_updates_are_split(spark):
    start = silver_rows(spark, [_s("A", "2024-09-21T12:00:00", "2024-12-01T00:00:00", eid="z")])
    one, two, three = (
        silver_rows(spark, [_s("A", "2024-09-21T12:00:00", day, eid=eid)])
        for eid, day in [("2", "2024-09-22"), ("3", "2024-09-23"), ("1", "2024-09-24")]
    )
    for parts in ([one, two, three], [three, two, one], [one.union(two).union(three)], [two, one.union(three)]):
        silver = start
        for part in parts:
            silver = state.upsert_newest(silver, part)
        assert [r["event_id"] for r in silver.collect()] == ["3"]


def test_a_range_of_ingest_days_reaches_the_scan(spark, tmp_path):
    from triplake.sources import storage

    days = [dt.date(2024, 9, d) for d in (20, 21, 22)]
    bronze = bronze_rows(spark, [row(trip=str(d), ingest_date=d) for d in days])
    storage.append_bronze(bronze, str(tmp_path / "bronze"))
    stored = storage.read_bronze(spark, str(tmp_path / "bronze"))
    one = rules.usable_parsed(stored, days[1], days[1])
    assert [r["trip_id"] for r in one.collect()] == ["2024-09-21"]
    assert len(one.inputFiles()) == 3
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
