"""Approximate and open-ended queries checked against exact brute force."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import silver_rows
from triplake import session
from triplake.operators import forecast, metrics, quality, rules
from triplake.plans import jobs
from triplake.sources.tables import read_bronze_table, read_silver_table, read_table


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


def _valid(spark, d):
    return rules.temporal_valid(rules.usable_parsed(read_bronze_table(spark, d)))


def test_station_trip_estimates_within_bounds(spark, sf001):
    valid = _valid(spark, sf001)
    exact = {
        r[0]: (r[1], r[2])
        for r in valid.filter(F.col("current_station_id").isNotNull())
        .groupBy("current_station_id")
        .agg(F.countDistinct("trip_id"), F.count(F.lit(1)))
        .collect()
    }
    est = {r[0]: (r[1], r[2]) for r in quality.approx_station_trip_counts(valid).collect()}
    assert set(est) == set(exact)
    close = 0
    for k, (e_trips, e_updates) in exact.items():
        got, updates = est[k]
        assert updates == e_updates
        tol = 2 if e_trips < 20 else 0.15 * e_trips
        assert abs(got - e_trips) <= tol
        close += abs(got - e_trips) <= 0.05 * e_trips or e_trips < 20 and abs(got - e_trips) <= 2
    assert close >= 0.95 * len(exact)


def test_distinct_train_estimates_within_bounds(spark, sf001):
    valid = _valid(spark, sf001)
    exact = {
        r[0]: (r[1], r[2])
        for r in valid.groupBy("operator").agg(F.countDistinct("train_number"), F.countDistinct("trip_id")).collect()
    }
    for r in quality.approx_distinct_trains(valid).collect():
        for got, want in zip((r[1], r[2]), exact[r[0]]):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def test_heavy_hitters(spark, sf001):
    valid = _valid(spark, sf001)
    n = valid.count()
    counts = {r[0]: r[1] for r in valid.groupBy("current_station_id").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in quality.heavy_hitter_stations(valid, 0.05).collect()}
    for k, c in counts.items():
        if c >= 0.05 * n:
            assert k in got and abs(got[k] - c) <= 0.01 * n
        if c < 0.8 * 0.05 * n:
            assert k not in got


def test_percentiles_rank_condition(spark, sf001):
    silver = read_silver_table(spark, sf001)
    values = {}
    for op, d in silver.filter(F.col("delay_minutes").isNotNull()).select("operator", "delay_minutes").collect():
        values.setdefault(op, []).append(d)
    for r in metrics.delay_percentiles(silver).collect():
        vals = sorted(values[r["operator"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(i - target) <= max(1, 0.01 * n) for i in ranks)


def test_sample_law_and_repeatability(spark, sf001):
    silver = read_silver_table(spark, sf001)
    n = silver.count()
    a = metrics.sample_trips(silver, 0.1, 7)
    b = metrics.sample_trips(silver, 0.1, 7)
    k = a.count()
    assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    assert a.exceptAll(silver).count() == 0


def test_forecast_beats_departure_delay_baseline(spark, sf001):
    silver = read_silver_table(spark, sf001)
    r = forecast.holdout_evaluation(silver).first()
    assert r["held_out"] > 100
    assert r["model_mae"] < r["baseline_mae"]
    out = forecast.arrival_delay_forecast(silver)
    assert out.filter(F.col("predicted_arrival_delay").isNull()).count() == 0


def test_load_audit_law(spark, sf001):
    a = jobs.load_audit(spark, sf001).first()
    assert a["events_read"] == a["quarantined"] + a["temporal_rejected"] + a["valid_events"]
    assert a["silver_rows"] >= a["distinct_trips"]


def test_reload_changes_nothing_but_processed_at(spark, sf0001):
    assert jobs.reload_idempotence(spark, sf0001).count() == 0


def test_trip_lookup_exact_and_duplicates(spark, caplog):
    rows = [{"trip_id": "A/B'ü"}, {"trip_id": "dup"}, {"trip_id": "dup"}, {"trip_id": " A/B'ü"}]
    silver = silver_rows(spark, rows)
    assert metrics.trip_lookup(silver, "A/B'ü").count() == 1
    assert metrics.trip_lookup(silver, "a/b'ü").count() == 0
    assert metrics.trip_lookup(silver, None).count() == 0
    assert metrics.trip_lookup(silver, "dup").count() == 1
    assert "integrity error" in caplog.text
    with pytest.raises(metrics.TripIntegrityError):
        metrics.trip_lookup(silver, "dup", strict=True)


def test_telemetry_lower_median_brute_force(spark):
    import datetime as dt

    utc = dt.timezone.utc
    base = dt.datetime(2024, 9, 21, tzinfo=utc)
    lat = [5, -3, 10, 7]
    rows = [("g", base + dt.timedelta(seconds=s, microseconds=900000), base) for s in lat]
    df = spark.createDataFrame(rows, "source string, received_at timestamp, event_timestamp timestamp")
    from triplake.operators import gate_metrics

    r = gate_metrics.telemetry_latency(df).first()
    assert (r["events"], r["negative"], r["median_latency_s"], r["max_latency_s"]) == (4, 1, 5, 10)


def test_retried_payloads_brute_force(spark, sf001):
    req = read_table(spark, sf001, "ingest_requests").select("payload_id", "received_at", "source", "body").collect()
    groups = {}
    for r in req:
        groups.setdefault(r["body"], []).append(r)
    want = {}
    for rows in groups.values():
        if len(rows) >= 2:
            first = min(rows, key=lambda r: (r["received_at"], r["payload_id"]))
            want[first["payload_id"]] = len(rows)
    got = {r["first_payload_id"]: r["copies"] for r in jobs.retried_payloads(spark, sf001).collect()}
    assert got == want


def test_anomalies_have_reasons(spark, sf001):
    out = jobs.anomalous_event_detection(spark, sf001)
    assert out.filter(F.size("reasons") == 0).count() == 0


def test_station_name_tidying(spark):
    from tests.builders import bronze_rows

    rows = [
        {"current_station_id": "1", "current_station_name": n}
        for n in ["Weißenbach", "WEISSENBACH", " Weißenbach ", "Weiß  enbach"]
    ] + [{"current_station_id": "2", "current_station_name": "Solo"}]
    out = quality.station_name_conflicts(bronze_rows(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["current_station_id"], r["raw_names"], r["tidy_names"]) == ("1", 4, 2)
    assert r["names"] == sorted(r["names"])
