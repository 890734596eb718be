"""Receipts for stored records, and where the elements of each feed end."""

import datetime as dt

import pytest

from tests.builders import requests, silver_rows
from triplake import session
from triplake.operators import connections, gate_metrics
from triplake.plans import gate, jobs
from triplake.sources import storage


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


def update(trip, at="2024-09-21T10:00:00Z", **more):
    return {"trip_id": trip, "current_station_id": "S", "event_timestamp": at, **more}


def test_each_key_leads_to_the_record_it_was_issued_for(spark, tmp_path):
    paths = storage.LakePaths(str(tmp_path))
    twice = [update("a/b"), update("a/b"), 7, update(" ")]
    rows = gate.gate_batch(spark, requests(spark, [twice, twice, "[]"]), paths).orderBy("payload_id").collect()
    assert [(r["received"], r["accepted"], r["rejected"]) for r in rows] == [(4, 2, 2), (4, 2, 2), (0, 0, 0)]
    assert (rows[2]["bronze_keys"], rows[2]["dlq_keys"]) == ([], [])
    keys = [k for r in rows for k in r["bronze_keys"] + r["dlq_keys"]]
    assert len(set(keys)) == len(keys) == 8
    assert all(k.startswith("train_events/ingest_date=2024-09-21/trip_id=a_b/") for k in rows[0]["bronze_keys"])
    reasons = [k.split("/")[2] for k in rows[0]["dlq_keys"]]
    assert reasons == ["reason=MALFORMED_PAYLOAD", "reason=SCHEMA_VALIDATION_FAILED"]
    stored = storage.find_record(spark, paths, rows[1]["bronze_keys"][1]).collect()
    assert [r["trip_id"] for r in stored] == ["a/b"]
    stored = storage.find_record(spark, paths, rows[1]["dlq_keys"][0]).collect()
    assert [r["original_payload"] for r in stored] == ["7"]
    assert storage.read_bronze(spark, paths.bronze).count() == 4


def test_every_element_of_a_feed_ends_in_one_place(spark):
    late = "2024-09-21T11:00:00Z"
    inverted = update("t1", late, actual_departure=late, actual_arrival="2024-09-21T09:00:00Z")
    first = requests(spark, [[update("t1"), update("t2"), inverted, 5]], source="north")
    # The same body later: the earlier request keeps its place in Silver.
    again = requests(spark, [[update("t2")], [update("t1", late)], "[]"], source="south")
    again = again.selectExpr("payload_id + 10 AS payload_id", "received_at + INTERVAL 1 HOUR AS received_at", "source", "content_type", "body")
    idle = requests(spark, ["[]"], source="idle")
    rows = gate_metrics.feed_funnel(first.union(again).union(idle)).collect()
    assert {r["source"]: tuple(r)[1:] for r in rows} == {
        "north": (4, 1, 1, 1, 1),
        "south": (2, 0, 0, 1, 1),
        "idle": (0, 0, 0, 0, 0),
    }


def test_feed_funnel_agrees_with_the_loaded_table(spark, sf0001):
    funnel = jobs.feed_funnel(spark, sf0001).collect()
    for r in funnel:
        assert r["received"] == r["contract_rejected"] + r["temporal_rejected"] + r["superseded"] + r["in_silver"]
    assert sum(r["received"] for r in funnel) == jobs.payload_unnest(spark, sf0001).count()
    assert sum(r["in_silver"] for r in funnel) == jobs.payloads_to_kpis(spark, sf0001).first()["total_trips"]


def test_latency_percentiles_lie_at_their_ranks(spark, sf0001):
    accepted = jobs._accepted_times(spark, sf0001).toPandas()
    difference = (accepted["received_at"] - accepted["event_timestamp"]).dt.total_seconds()
    accepted["latency"] = difference.astype("int64")
    groups = dict(list(accepted.groupby(["source", accepted["received_at"].dt.floor("h")])["latency"]))
    rows = jobs.gate_latency_by_hour(spark, sf0001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r["source"], r["hour"]].sort_values().tolist()
        assert r["events"] == len(values)
        for column, q in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            low, high = values.index(r[column]) + 1, len(values) - values[::-1].index(r[column])
            assert low - 1 <= -(-q * len(values) // 1) <= high + 1


def test_a_hub_station_counts_connections_without_listing_them(spark):
    # A third of all trains end or start at one station at about the same time.
    day = dt.datetime(2024, 9, 21, 8, tzinfo=dt.timezone.utc)

    def at(i, step, length):
        return day + dt.timedelta(seconds=i * step % length)

    trains = []
    for i in range(3000):
        hub = i % 3 == 0
        planned, leaves = at(i, 7, 3600), at(i, 11, 3600)
        trains.append({
            "trip_id": f"t{i % 2900}",
            "destination_station_id": "hub" if hub else f"s{i % 40}",
            "origin_station_id": "hub" if hub else f"s{(i + 7) % 40}",
            "scheduled_arrival": planned,
            "actual_arrival": None if i % 5 == 0 else planned + dt.timedelta(minutes=i % 23),
            "scheduled_departure": leaves,
            "actual_departure": None if i % 7 == 0 else leaves + dt.timedelta(minutes=i % 4),
        })
    expected = {}
    for a in trains:
        for b in trains:
            if a["destination_station_id"] != b["origin_station_id"] or a["trip_id"] == b["trip_id"]:
                continue
            wait = b["scheduled_departure"] - a["scheduled_arrival"]
            if dt.timedelta(minutes=5) <= wait <= dt.timedelta(minutes=30):
                counts = expected.setdefault(a["destination_station_id"], [0, 0, 0])
                known = a["actual_arrival"] and b["actual_departure"]
                counts[0] += 1
                counts[1] += bool(known)
                counts[2] += bool(known and b["actual_departure"] < a["actual_arrival"])
    found = connections.missed_connections(silver_rows(spark, trains)).collect()
    assert {r["station_id"]: list(r)[1:4] for r in found} == expected
    assert connections.missed_connections(silver_rows(spark, [])).count() == 0
