"""Storage round trips, the versioned Silver store and view, and the streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import bronze_rows, event, requests, silver_rows
from triplake import schema, session
from triplake.operators import contract as C
from triplake.plans import gate, load
from triplake.plans.view import SilverView
from triplake.sources import storage
from triplake.streaming import gate as sgate
from triplake.streaming import jobs as stream_jobs
from triplake.streaming import silver as ssilver
from triplake.streaming.sources import latest_batch, read_stream, received_schema, stage_as_files

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


def test_bronze_round_trip_keeps_text_and_doubles_on_append(spark, tmp_path):
    odd_ids = ["A/B", "it's", "Zürich–Hbf ✓", "x" * 300, None]
    rows = [{"trip_id": t, "current_station_id": "S", "event_timestamp": "2024-09-21T10:00:00+02:00"} for t in odd_ids]
    b = bronze_rows(spark, rows)
    path = str(tmp_path / "bronze")
    storage.append_bronze(b, path)
    back = storage.read_bronze(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    storage.append_bronze(b, path)
    assert storage.read_bronze(spark, path).count() == 2 * len(rows)
    assert storage.read_bronze(spark, str(tmp_path / "missing")).count() == 0


def test_dlq_round_trip_keeps_null_lists(spark, tmp_path):
    env = C.contract_rejected(requests(spark, [[event(platform=3), 5]]))
    env = env.withColumn("dlq_key", F.lit("k")).withColumn("reason", F.col("reason_code"))
    path = str(tmp_path / "dlq")
    storage.append_dlq(env, path)
    back = {r["reason_code"]: r for r in storage.read_dlq(spark, path).collect()}
    assert back["MALFORMED_PAYLOAD"]["errors"] is None
    assert back["SCHEMA_VALIDATION_FAILED"]["errors"][0]["field"] == "platform"
    odd = env.limit(1).crossJoin(spark.createDataFrame([("",), (None,), ("a/b=c",)], "r string"))
    storage.append_dlq(odd.withColumn("reason", F.col("r")), str(tmp_path / "odd"))
    reasons = [r["reason"] for r in storage.read_dlq(spark, str(tmp_path / "odd")).collect()]
    assert sorted(reasons, key=repr) == ["", "a/b=c", None]


def test_silver_store_versions_and_view(spark, tmp_path):
    store = storage.SilverStore(spark, str(tmp_path / "silver"))
    view = SilverView(spark, store, name="v_test")
    with pytest.raises(storage.SilverNotReady):
        view.refresh()
    d1 = dt.datetime(2024, 9, 21, 23, 0, tzinfo=UTC)
    first = silver_rows(spark, [{"trip_id": "A", "event_timestamp": d1, "trip_date": d1.date(), "delay_status": "ON_TIME"}])
    store.create_if_missing()
    store.commit(first)
    view.refresh()
    d2 = dt.datetime(2024, 9, 22, 0, 30, tzinfo=UTC)
    moved = silver_rows(spark, [{"trip_id": "A", "event_timestamp": d2, "trip_date": d2.date(), "delay_status": "DELAYED"}])
    store.commit(moved)
    assert view.query("SELECT delay_status FROM v_test").first()[0] == "ON_TIME"
    assert view.query("SELECT delay_status FROM v_test", refresh=True).first()[0] == "DELAYED"
    # the moved trip exists only in its new date partition
    assert [r["trip_date"] for r in store.read().collect()] == [dt.date(2024, 9, 22)]
    assert store.versions() == [0, 1, 2]


def test_gate_batch_stores_exactly_accepted_and_rejected(spark, tmp_path):
    paths = storage.LakePaths(str(tmp_path))
    req = requests(spark, [[event(), event(trip_id="T2"), event(trip_id=" ")], "[]", "bad"])
    boardrows = gate.gate_batch(spark, req, paths).orderBy("payload_id").collect()
    assert [(r["received"], r["accepted"], r["rejected"]) for r in boardrows] == [(3, 2, 1), (0, 0, 0), (1, 0, 1)]
    bronze = storage.read_bronze(spark, paths.bronze)
    assert sorted(r["trip_id"] for r in bronze.collect()) == ["T1", "T2"]
    dlq = storage.read_dlq(spark, paths.schema_dlq)
    assert sorted(r["reason"] for r in dlq.collect()) == ["MALFORMED_PAYLOAD", "SCHEMA_VALIDATION_FAILED"]
    # Bronze text reads back to the same instants
    parsed = load.parsed_usable(load.tag_bronze(bronze)).orderBy("trip_id").first()
    assert parsed["event_timestamp"].replace(tzinfo=None) == dt.datetime(2024, 10, 3, 6)


def test_gate_stream_survives_restart_and_equals_batch(spark, tmp_path):
    bodies = [[event(trip_id=f"T{i}"), i] for i in range(12)] + ["[]", "nope"]
    req = requests(spark, bodies)
    paths = storage.LakePaths(str(tmp_path / "lake"))
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    first, second = req.filter("payload_id < 1006"), req.filter("payload_id >= 1006")
    for part in (first, second):
        stage_as_files(part, src, 2, "payload_id")
        sgate.start_gate_stream(read_stream(spark, src, received_schema()), paths, ckpt).awaitTermination()
    # a restart with nothing new processes nothing and stores nothing twice
    sgate.start_gate_stream(read_stream(spark, src, received_schema()), paths, ckpt).awaitTermination()
    got = sorted(map(tuple, sgate.gate_results(spark, paths).collect()))
    want = sorted(map(tuple, C.request_scoreboard(req).collect()))
    assert got == want
    assert storage.read_bronze(spark, paths.bronze).count() == 12


def test_batch_and_stream_share_a_lake_and_a_rerun_replaces_its_own(spark, tmp_path):
    paths = storage.LakePaths(str(tmp_path / "lake"))
    batch, rest = (requests(spark, [[event(trip_id=t), 5]]) for t in ("batch", "stream"))
    gate.gate_batch(spark, batch, paths, "monday")
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    stage_as_files(rest, src, 1)
    sgate.start_gate_stream(read_stream(spark, src, received_schema()), paths, ckpt).awaitTermination()
    gate.gate_batch(spark, batch, paths, "monday")
    trips = [r["trip_id"] for r in storage.read_bronze(spark, paths.bronze).collect()]
    assert sorted(trips) == ["batch", "stream"]
    assert storage.read_dlq(spark, paths.schema_dlq).count() == 2


def test_running_totals_survive_a_restart(spark, tmp_path):
    late = requests(spark, [[event(), 1], "[]"], source="late")
    parts = [
        requests(spark, [[event(), event(trip_id=" ")], "nope"], source="early"),
        late.withColumn("payload_id", F.col("payload_id") + 100),
    ]
    totals, hours = (storage.LakePaths(str(tmp_path / name)) for name in ("totals", "hours"))
    src = str(tmp_path / "src")
    for part in parts:
        stage_as_files(part, src, 2, "payload_id")
        for start, paths in (
            (sgate.start_scoreboard_stream, totals),
            (sgate.start_dlq_monitor_stream, hours),
        ):
            stream = read_stream(spark, src, received_schema())
            start(stream, paths, f"{paths.root}/checkpoint").awaitTermination()
    board = latest_batch(spark.read.parquet(f"{totals.state}/{sgate.SCOREBOARD}")).collect()
    assert sorted(map(tuple, board)) == [("early", 2, 3, 1, 2, 1), ("late", 2, 2, 1, 1, 1)]
    rejected = latest_batch(spark.read.parquet(f"{hours.state}/{sgate.DLQ_MONITOR}")).collect()
    assert {r["window_start"].minute for r in rejected} == {0}
    assert sorted((r["reason_code"], r["rejected"], r["requests"]) for r in rejected) == [
        ("MALFORMED_PAYLOAD", 2, 2),
        ("SCHEMA_VALIDATION_FAILED", 1, 1),
    ]


def test_a_larger_backlog_takes_larger_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs.session, "new_work_dir", lambda spark, purpose: str(tmp_path / purpose))
    day = F.date_add(F.lit("2024-09-21").cast("date"), F.when(F.col("id") < 90, 0).otherwise(1))
    table = spark.range(120).select("id", day.alias("day"))
    sizes = []

    def start(stream, paths, checkpoint):
        def count(rows, batch_id):
            sizes.append(rows.count())

        writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()

    stream_jobs._two_phase(spark, table, "day", start, "backlog", table.schema, file_rows=5)
    assert sum(sizes) == 120
    assert 2 < len(sizes) <= 2 * stream_jobs.BACKLOG_BATCHES
    # Neither does one large day end in one micro-batch.
    assert max(sizes) < 60


def test_a_small_load_writes_its_updates_only(spark, tmp_path):
    at = dt.datetime(2024, 9, 21, 10, tzinfo=UTC)
    store = storage.SilverStore(spark, str(tmp_path / "silver"))
    trip = dict(event_timestamp=at, trip_date=at.date(), delay_status="ON_TIME")
    store.commit(silver_rows(spark, [dict(trip, trip_id=f"T{i}", event_id=f"{i * 7919 % 1000}") for i in range(3000)]))
    later = dict(trip, event_timestamp=at + dt.timedelta(hours=1), delay_status="DELAYED")
    older = dict(trip, event_timestamp=at - dt.timedelta(hours=1), delay_status="DELAYED")
    store.write_updates(silver_rows(spark, [dict(later, trip_id="T1"), dict(older, trip_id="T2")]), 1)
    store.write_updates(silver_rows(spark, [dict(later, trip_id="new")]), 2)
    assert store.versions() == [0, 1, 2]
    assert not store.merge_is_due(1)

    def delayed(version=None):
        return sorted(r["trip_id"] for r in store.read(version).where("delay_status = 'DELAYED'").collect())

    assert (delayed(0), delayed(1), delayed()) == ([], ["T1"], ["T1", "new"])
    assert (store.read(1).count(), store.read().count()) == (3000, 3001)
    # A copy loaded later leaves the load time as it is.
    for version, day in ((3, 22), (4, 23)):
        copy = dict(later, trip_id="T5", processed_at=dt.datetime(2024, 9, day, tzinfo=UTC))
        store.write_updates(silver_rows(spark, [copy]), version)
    assert store.read(4).where("trip_id = 'T5'").first()["processed_at"].day == 22
    # A table written whole starts anew.
    store.commit(store.read(origin=True))
    assert (delayed(), store.merge_is_due(5)) == (["T1", "T5", "new"], False)


def test_a_trip_that_flips_gives_one_alert(spark, tmp_path):
    def update(trip, hour, minutes_late):
        return dict(
            trip_id=trip, current_station_id="S", event_timestamp=f"2024-09-21T{hour}:00:00Z",
            scheduled_arrival="2024-09-21T09:00:00Z", actual_arrival=f"2024-09-21T09:{minutes_late}:00Z",
        )

    begun = dict(event_timestamp=dt.datetime(2024, 9, 21, 8, tzinfo=UTC), delay_status="DELAYED")
    paths = storage.LakePaths(str(tmp_path / "lake"))
    store = storage.SilverStore(spark, paths.silver)
    store.write_version(silver_rows(spark, [dict(begun, trip_id="known")]), 0)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    for hour, late in (("10", 20), ("11", "01"), ("12", 30)):
        rows = [update("flips", hour, late), update("known", hour, late)]
        rows += [update("recovers", hour, 20 if hour == "10" else "01")]
        stage_as_files(bronze_rows(spark, rows), src, 1)
        stream = read_stream(spark, src, schema.BRONZE_SCHEMA)
        ssilver.start_silver_stream(stream, store, paths, ckpt).awaitTermination()
    alerts = ssilver.emitted_alerts(spark, paths).collect()
    assert sorted((r["trip_id"], r["batch_id"]) for r in alerts) == [("flips", 0), ("recovers", 0)]
    standing = ssilver.standing_alerts(spark, paths, store.read()).collect()
    assert [(r["trip_id"], r["delay_minutes"]) for r in standing] == [("flips", 30.0)]


def test_silver_stream_equals_batch_newest_fold(spark, tmp_path):
    def mk(t, ts, day, eid, **kw):
        return dict(
            trip_id=t, current_station_id="S", event_timestamp=ts, event_id=eid, ingest_date=day,
            scheduled_arrival="2024-09-21T09:00:00Z", **kw
        )
    rows = [
        mk("A", "2024-09-21T10:00:00Z", dt.date(2024, 9, 21), "1", actual_arrival="2024-09-21T09:20:00Z"),
        mk("A", "2024-09-21T08:00:00Z", dt.date(2024, 9, 23), "2", actual_arrival="2024-09-21T08:59:00Z"),
        mk("B", "2024-09-21T11:00:00Z", dt.date(2024, 9, 22), "3", actual_arrival="2024-09-21T09:01:00Z"),
        mk("B", "bad", dt.date(2024, 9, 22), "4"),
    ]
    bronze = spark.createDataFrame(
        [tuple(r.get(f) for f in schema.EVENT_FIELDS) + (r["ingest_date"],) for r in rows], schema.BRONZE_SCHEMA
    )
    start = silver_rows(
        spark,
        [{"trip_id": "B", "event_timestamp": dt.datetime(2024, 9, 21, 12, tzinfo=UTC), "delay_status": "ON_TIME",
          "processed_at": dt.datetime(2024, 9, 21, tzinfo=UTC)}],
    )
    paths = storage.LakePaths(str(tmp_path / "lake"))
    store = storage.SilverStore(spark, paths.silver)
    store.write_version(start, 0)
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    for day in (dt.date(2024, 9, 23), dt.date(2024, 9, 21), dt.date(2024, 9, 22)):
        stage_as_files(bronze.filter(F.col("ingest_date") == day), src, 1)
        ssilver.start_silver_stream(read_stream(spark, src, schema.BRONZE_SCHEMA), store, paths, ckpt).awaitTermination()
    final = store.read()
    expected = load.fold_newest(start, bronze)
    assert load.silver_differences(final, expected).count() == 0
    alerts = ssilver.standing_alerts(spark, paths, final).collect()
    assert [r["trip_id"] for r in alerts] == ["A"]
    assert ssilver.latest_punctuality(spark, paths).first()["total_trips"] == 2


def test_legacy_one_document_per_file_layout(spark, tmp_path):
    import json

    root = tmp_path / "train_events"
    docs = [
        ("2024-09-21", "A_B", {"trip_id": "A/B", "current_station_id": "S1", "event_timestamp": "2024-09-21T10:00:00Z"}),
        ("2024-09-22", "C", {"trip_id": "C", "current_station_id": "S2", "event_timestamp": "2024-09-22T10:00:00Z",
                             "passengers_count": 12}),
    ]
    for day, folder, doc in docs:
        d = root / f"ingest_date={day}" / f"trip_id={folder}"
        d.mkdir(parents=True)
        (d / "20240921T100000000000Z_evt.json").write_text(json.dumps(doc, indent=2))
    rows = {r["trip_id"]: r for r in storage.read_bronze_documents(spark, str(root)).collect()}
    assert set(rows) == {"A/B", "C"}
    assert rows["A/B"]["ingest_date"] == dt.date(2024, 9, 21)
    assert rows["C"]["passengers_count"] == 12


def test_lake_status_counts_records(spark, tmp_path):
    from triplake.plans.status import lake_status

    paths = storage.LakePaths(str(tmp_path / "lake"))
    empty = {r["layer"]: (r["records"], r["ready"]) for r in lake_status(spark, paths).collect()}
    assert empty == {"bronze": (0, False), "schema_dlq": (0, False), "temporal_dlq": (0, False), "silver": (None, False)}
    req = requests(spark, [[event(), event(trip_id="T2", actual_departure="2024-10-03", actual_arrival="2024-10-02"), 5]])
    gate.gate_batch(spark, req, paths)
    store = storage.SilverStore(spark, paths.silver)
    load.load(spark, storage.read_bronze(spark, paths.bronze), store, paths)
    got = {r["layer"]: (r["records"], r["ready"], r["version"]) for r in lake_status(spark, paths).collect()}
    assert got == {
        "bronze": (2, True, None),
        "schema_dlq": (1, True, None),
        "temporal_dlq": (1, True, None),
        "silver": (1, True, 1),
    }
