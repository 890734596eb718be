"""Jobs over small tables in a folder, with values worked out by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.builders import event, requests, silver_rows
from triplake import schema, session
from triplake.operators import gate_metrics
from triplake.plans import jobs

LATE = {"scheduled_arrival": "2024-10-03T05:00:00Z", "actual_arrival": "2024-10-03T05:09:00Z"}
ON_TIME = {"scheduled_arrival": "2024-10-03T05:00:00Z", "actual_arrival": "2024-10-03T05:00:00Z"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two requests: three good events, one without a trip, one that isn't JSON."""
    session.prepare(spark)
    path = str(tmp_path_factory.mktemp("tables"))
    events = [
        event(**LATE),
        event(trip_id="T2", operator="ÖBB", **LATE),
        event(trip_id="T3", operator="", **ON_TIME),
        event(trip_id=" "),
    ]
    requests(spark, [events, "nope"]).write.parquet(f"{path}/ingest_requests.parquet")
    day = dt.date(2024, 9, 21)
    rejects = [
        (key, day, "r", "s", "r", None, None, text)
        for key, text in [("good", json.dumps(event())), ("number", "5")]
    ]
    spark.createDataFrame(rejects, schema.DLQ_SCHEMA).write.parquet(f"{path}/schema_rejects.parquet")
    silver = [{"trip_id": "A", "delay_minutes": 7.0}, {"trip_id": "B", "delay_minutes": 3.0}]
    silver_rows(spark, silver).write.parquet(f"{path}/silver_trips.parquet")
    return path


def test_payloads_become_punctuality(spark, folder):
    row = jobs.payloads_to_kpis(spark, folder).first()
    assert (row["total_trips"], row["delayed_trips"]) == (3, 2)
    assert (row["avg_delay_minutes"], row["on_time_pct"]) == (6.0, 33.33)


def test_operator_defaults(spark, folder):
    row = jobs.operator_default_share(spark, folder).first().asDict()
    assert row.pop("source") == "gw-test"
    assert row == {
        "accepted": 3, "defaulted": 1, "explicit_default": 1, "empty_operator": 1, "defaulted_pct": 33.33
    }


def test_errors_and_volume(spark, folder):
    errors = jobs.contract_error_summary(spark, folder).collect()
    assert sorted((r["field"], r["errors"], r["requests"], r["share_pct"]) for r in errors) == [
        ("$", 1, 1, 50.0),
        ("trip_id", 1, 1, 50.0),
    ]
    hour = jobs.ingest_volume_hourly(spark, folder).first()
    assert (hour["requests"], hour["received"], hour["accepted"], hour["rejected"]) == (2, 5, 3, 2)


def test_volume_counts_each_body_once(spark):
    bodies = ["[]", "[1, 2, 3]", "{"]
    hour = gate_metrics.ingest_volume_hourly(requests(spark, bodies)).first()
    assert (hour["requests"], hour["body_bytes"], hour["received"]) == (3, 12, 4)


def test_identifiers_are_trimmed_or_marked(spark, tmp_path):
    events = [
        event(trip_id="\u3000 R 7\t", current_station_id=...),
        event(trip_id=7, current_station_id="\u00a0"),
    ]
    requests(spark, [events]).write.parquet(f"{tmp_path}/ingest_requests.parquet")
    found = sorted(tuple(r)[1:] for r in jobs.identifier_trim(spark, str(tmp_path)).collect())
    assert found == [(0, "R 7", "ok", None, "missing"), (1, None, "wrong_type", None, "blank")]


def test_times_are_read_or_marked(spark, tmp_path):
    times = {
        "event_timestamp": 1726900000,
        "scheduled_departure": "2024-02-30",
        "actual_departure": None,
        "scheduled_arrival": "2024-09-21 08:30+02:00",
        "actual_arrival": ...,
    }
    requests(spark, [event(**times)]).write.parquet(f"{tmp_path}/ingest_requests.parquet")
    found = jobs.timestamp_coercion(spark, str(tmp_path)).withColumn("at", F.unix_seconds("instant"))
    assert {r["field"]: (r["at"], r["status"]) for r in found.collect()} == {
        "event_timestamp": (1726900000, "ok"),
        "scheduled_departure": (None, "bad_datetime"),
        "actual_departure": (None, "null"),
        "scheduled_arrival": (1726900200, "ok"),
    }


def test_rejects_are_judged_again(spark, folder):
    found = {r["dlq_key"]: (r["outcome"], r["codes"]) for r in jobs.dlq_reprocess(spark, folder).collect()}
    assert found == {"good": ("recovered", []), "number": ("still_rejected", ["not_object"])}


def test_sql_takes_bound_values(spark, folder):
    sql = "SELECT trip_id FROM train_events WHERE delay_minutes > :least"
    assert [r[0] for r in jobs.adhoc_sql(spark, folder, sql, {"least": 5.0}).collect()] == ["A"]
