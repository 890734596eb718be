"""The contract gate: whole updates and the edge cases of each rule."""

import datetime as dt

import pytest

from tests.builders import event, requests
from triplake import session
from triplake.operators import contract as C

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


def board(spark, bodies):
    r = C.ingest_scoreboard(requests(spark, bodies)).first()
    return r["received"], r["accepted"], r["rejected"]


def errors_of(spark, obj):
    rows = C.contract_errors(requests(spark, [obj])).collect()
    return {(r["field"], r["code"]) for r in rows}


def accepted_row(spark, obj):
    rows = C.contract_accepted(requests(spark, [obj])).collect()
    assert len(rows) == 1, errors_of(spark, obj)
    return rows[0]


def test_text_after_the_first_value_is_not_json(spark):
    import json

    lines = "\n".join(json.dumps(event(trip_id=f"line-{i}")) for i in range(2))
    rows = C.malformed_elements(requests(spark, [lines, "1 2", "1, 2", "[] x", '{}, "w": {}'])).collect()
    assert [r["original_payload"] for r in rows] == [lines, "1 2", "1, 2", "[] x", '{}, "w": {}']
    assert board(spark, [lines]) == (1, 0, 1)
    assert board(spark, ["null", " 5 ", '"a"']) == (3, 0, 3)


@pytest.mark.parametrize("count", [1e20, 10**40, "9" * 41])
def test_huge_counts_are_out_of_range(spark, count):
    assert errors_of(spark, event(passengers_count=count)) == {("passengers_count", "out_of_range")}


def test_a_trailing_newline_is_no_part_of_a_value(spark):
    found = errors_of(spark, event(passengers_count="12\n", actual_arrival="2024-09-21T19:24:00Z\n"))
    assert {f for f, _ in found} == {"passengers_count", "actual_arrival"}


@pytest.mark.parametrize("raw", ["  T-1 ", "\tT-1\n", " T-1　", "\r\nT-1"])
def test_identifier_padding_is_trimmed(spark, raw):
    assert accepted_row(spark, event(trip_id=raw))["trip_id"] == "T-1"


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"trip_id": ""}, ("trip_id", "blank")),
        ({"trip_id": "\t"}, ("trip_id", "blank")),
        ({"trip_id": " 　"}, ("trip_id", "blank")),
        ({"trip_id": 123}, ("trip_id", "wrong_type")),
        ({"trip_id": ...}, ("trip_id", "missing")),
        ({"platform": 3}, ("platform", "wrong_type")),
        ({"operator": None}, ("operator", "wrong_type")),
        ({"passengers_count": -1}, ("passengers_count", "out_of_range")),
        ({"passengers_count": 12.5}, ("passengers_count", "wrong_type")),
        ({"passengers_count": "x"}, ("passengers_count", "wrong_type")),
        ({"passengers_count": 2**63}, ("passengers_count", "out_of_range")),
        ({"event_timestamp": "10:41:05"}, ("event_timestamp", "bad_datetime")),
        ({"event_timestamp": "2024-9-1"}, ("event_timestamp", "bad_datetime")),
        ({"event_timestamp": "2024-02-30T00:00:00Z"}, ("event_timestamp", "bad_datetime")),
        ({"event_timestamp": ...}, ("event_timestamp", "missing")),
        ({"actual_arrival": "soon"}, ("actual_arrival", "bad_datetime")),
        ({"actual_arrival": True}, ("actual_arrival", "bad_datetime")),
    ],
)
def test_single_rule_failures(spark, changes, expected):
    assert errors_of(spark, event(**changes)) == {expected}


@pytest.mark.parametrize(
    "value, expected",
    [(0, 0), ("12", 12), (12.0, 12), (None, None), (True, 1), ("+7", 7), (2**63 - 1, 2**63 - 1)],
)
def test_passenger_counts_that_pass(spark, value, expected):
    assert accepted_row(spark, event(passengers_count=value))["passengers_count"] == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-09-21T10:41:05", dt.datetime(2024, 9, 21, 10, 41, 5)),
        ("2024-09-21", dt.datetime(2024, 9, 21, 0, 0, 0)),
        ("2024-09-21T10:41Z", dt.datetime(2024, 9, 21, 10, 41, 0)),
        ("2024-09-21t10:41:05z", dt.datetime(2024, 9, 21, 10, 41, 5)),
        ("2024-09-21 10:41:05.250+02:00", dt.datetime(2024, 9, 21, 8, 41, 5, 250000)),
        (1726908065, dt.datetime(2024, 9, 21, 8, 41, 5)),
        ("1726908065", dt.datetime(2024, 9, 21, 8, 41, 5)),
        (1726908065123, dt.datetime(2024, 9, 21, 8, 41, 5, 123000)),
    ],
)
def test_datetime_forms_that_pass(spark, text, expected):
    got = accepted_row(spark, event(event_timestamp=text))["event_timestamp"]
    assert got.replace(tzinfo=None) == expected


def test_operator_defaults_only_when_absent(spark):
    assert accepted_row(spark, event(operator=...))["operator"] == "ÖBB"
    assert accepted_row(spark, event(operator=""))["operator"] == ""
    assert accepted_row(spark, event(operator="Westbahn"))["operator"] == "Westbahn"


def test_unknown_keys_are_dropped_and_duplicate_keys_keep_the_last(spark):
    row = accepted_row(spark, event(debug={"nested": [1, 2]}, extra="x"))
    assert "debug" not in row.asDict()
    body = '{"trip_id": "A", "trip_id": "B", "current_station_id": "S", "event_timestamp": "2024-09-21"}'
    assert accepted_row(spark, body)["trip_id"] == "B"


def test_two_bad_fields_give_one_envelope_in_contract_order(spark):
    bodies = [event(platform=3, trip_id="")]
    envs = C.contract_rejected(requests(spark, bodies)).collect()
    assert len(envs) == 1
    assert [e["field"] for e in envs[0]["errors"]] == ["trip_id", "platform"]
    assert len(envs[0]["reasons_human"]) == 2 and all(envs[0]["reasons_human"])


def test_empty_list_and_malformed_elements(spark):
    assert board(spark, ["[]"]) == (0, 0, 0)
    assert board(spark, ["[null, 1, [{}]]"]) == (3, 0, 3)
    mal = C.malformed_elements(requests(spark, ["[null, 1, [{}]]", "not json", "{}"])).collect()
    assert sorted(r["original_payload"] for r in mal) == ["1", "[{}]", "not json", "null"]
    assert all(r["reasons_human"] == ["payload is not a JSON object"] for r in mal)


def test_every_element_lands_in_exactly_one_output(spark):
    bodies = [[event(), event(platform=3), 7, None], event(trip_id=" "), "[]", "nope"]
    req = requests(spark, bodies)
    unnested = C.payload_unnest(req).select("payload_id", "pos")
    acc = C.contract_accepted(req).select("payload_id", "pos")
    rej = C.contract_rejected(req).select("payload_id", "pos")
    assert sorted(acc.union(rej).collect()) == sorted(unnested.collect())
    assert acc.join(rej, ["payload_id", "pos"]).count() == 0


def test_unnest_positions_and_raw_text(spark):
    rows = C.payload_unnest(requests(spark, [[1, {"a": 2}], "text", "[]", "null"])).orderBy(
        "payload_id", "pos"
    ).collect()
    assert [(r["payload_id"], r["pos"], r["is_json"]) for r in rows] == [
        (1000, 0, True), (1000, 1, True), (1001, 0, False), (1003, 0, True)
    ]
    assert rows[2]["element_json"] == "text"
    assert rows[3]["element_json"] == "null"


def test_record_keys(spark):
    from triplake.operators import gate_metrics

    req = requests(spark, [[event(trip_id="A/B'ü", event_id=""), event(current_station_id=None)]])
    keys = {r["kind"]: r["record_key"] for r in gate_metrics.record_keys(req).collect()}
    assert keys["bronze"] == "train_events/ingest_date=2024-09-21/trip_id=A_B'ü/20240921T090000123456Z_noevt.json"
    assert keys["dlq"] == (
        "schema_rejected/ingest_date=2024-09-21/reason=SCHEMA_VALIDATION_FAILED/20240921T090000123456Z.json"
    )


def test_scoreboard_laws(spark):
    bodies = [[event(), 1], "[]", "x", event(trip_id=5)]
    r = C.ingest_scoreboard(requests(spark, bodies)).first()
    assert r["requests"] == 4
    assert r["received"] == r["accepted"] + r["rejected"] == 4
    assert r["malformed"] == 2
    per = C.request_scoreboard(requests(spark, bodies)).orderBy("payload_id").collect()
    assert [(p["received"], p["accepted"], p["rejected"]) for p in per] == [(2, 1, 1), (0, 0, 0), (1, 0, 1), (1, 0, 1)]
