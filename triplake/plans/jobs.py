"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the lakehouse tables as ``<name>.parquet``:
``ingest_requests`` (raw request bodies), ``bronze_events``,
``silver_trips``, ``schema_rejects`` and ``temporal_rejects``.  Jobs that
write (roundtrips, loads, the gate) write under a fresh folder below the
cluster's shared checkpoint location and return what they wrote, read back.
Every job pins the session settings its results depend on (UTC, JSON key
handling) via :func:`triplake.session.prepare`.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema, session
from triplake.operators import (
    anomaly,
    connections,
    contract,
    forecast,
    gate_metrics,
    metrics,
    quality,
    rules,
    updates,
)
from triplake.plans import gate, load
from triplake.plans.view import SilverView, bind_frame
from triplake.sources import catalog, fs, storage
from triplake.sources.tables import read_bronze_table, read_silver_table, read_table, table_path

log = logging.getLogger(__name__)

# Load stamp used when a job is not given one: results are then repeatable.
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_silver_table(spark, data_dir)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_bronze_table(spark, data_dir)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "ingest_requests")


def merge_load_time(silver: DataFrame) -> dt.datetime:
    """A load stamp later than every processed_at already in ``silver``.

    The default stamp, or the midnight after the newest processed_at when
    that is later (one pruned aggregation over a single column).
    """
    newest = silver.agg(F.max("processed_at")).first()[0]
    if newest is None:
        return DEFAULT_LOAD_TIME
    if newest.tzinfo is None:
        newest = newest.replace(tzinfo=dt.timezone.utc)
    midnight = dt.datetime.combine(newest.astimezone(dt.timezone.utc).date(), dt.time(0), tzinfo=dt.timezone.utc)
    return max(DEFAULT_LOAD_TIME, midnight + dt.timedelta(days=1))


def _lake(spark: SparkSession, purpose: str) -> storage.LakePaths:
    return storage.LakePaths(session.new_work_dir(spark, purpose))


# --------------------------------------------------------------------------
# Silver metrics
# --------------------------------------------------------------------------


def punctuality(spark, data_dir):
    return metrics.punctuality(_silver(spark, data_dir))


def by_station(spark, data_dir, limit: int = 20):
    return metrics.by_station(_silver(spark, data_dir), limit)


def station_labels(spark, data_dir):
    return metrics.station_labels(_silver(spark, data_dir))


def by_operator(spark, data_dir):
    return metrics.by_operator(_silver(spark, data_dir))


def operator_ranking(spark, data_dir):
    return metrics.operator_ranking(_silver(spark, data_dir))


def delay_histogram(spark, data_dir):
    return metrics.delay_histogram(_silver(spark, data_dir))


def delayed_trips(spark, data_dir, min_delay: float = 5.0, limit: int = 50):
    return metrics.delayed_trips(_silver(spark, data_dir), min_delay, limit)


def worst_delays(spark, data_dir):
    return metrics.worst_delays(_silver(spark, data_dir))


def any_trip(spark, data_dir):
    return metrics.any_trip(_silver(spark, data_dir))


def trip_lookup(spark, data_dir, trip_id: str | None = None):
    """Look up ``trip_id``; by default the trip picked by :func:`any_trip`."""
    silver = _silver(spark, data_dir)
    if trip_id is None:
        row = metrics.any_trip(silver).first()
        trip_id = row[0] if row else None
    return metrics.trip_lookup(silver, trip_id)


def key_uniqueness(spark, data_dir):
    return metrics.key_uniqueness(_silver(spark, data_dir))


def daily_punctuality(spark, data_dir):
    return metrics.daily_punctuality(_silver(spark, data_dir))


def operator_daily_punctuality(spark, data_dir):
    return metrics.operator_daily_punctuality(_silver(spark, data_dir))


def route_punctuality(spark, data_dir):
    return metrics.route_punctuality(_silver(spark, data_dir))


def hourly_departure_delay(spark, data_dir):
    return metrics.hourly_departure_delay(_silver(spark, data_dir))


def train_number_punctuality(spark, data_dir):
    return metrics.train_number_punctuality(_silver(spark, data_dir))


def departure_vs_arrival_delay(spark, data_dir):
    return metrics.departure_vs_arrival_delay(_silver(spark, data_dir))


def passenger_weighted_delay(spark, data_dir):
    return metrics.passenger_weighted_delay(_silver(spark, data_dir))


def station_operator_matrix(spark, data_dir):
    return metrics.station_operator_matrix(_silver(spark, data_dir))


def delay_percentiles(spark, data_dir):
    return metrics.delay_percentiles(_silver(spark, data_dir))


def route_duration_drift(spark, data_dir):
    return metrics.route_duration_drift(_silver(spark, data_dir))


def missed_connections(spark, data_dir, min_transfer: int = 5, max_transfer: int = 30):
    return connections.missed_connections(_silver(spark, data_dir), min_transfer, max_transfer)


def sample_trips(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    return metrics.sample_trips(_silver(spark, data_dir), fraction, seed)


def silver_status_consistency(spark, data_dir):
    return metrics.silver_status_consistency(_silver(spark, data_dir))


def silver_partition_stats(spark, data_dir):
    return metrics.silver_partition_stats(_silver(spark, data_dir))


def arrival_delay_forecast(spark, data_dir):
    return forecast.arrival_delay_forecast(_silver(spark, data_dir))


# --------------------------------------------------------------------------
# Bronze rules, state and load
# --------------------------------------------------------------------------


def parse_timestamps(spark, data_dir):
    return rules.parse_timestamps(_bronze(spark, data_dir))


def corrupt_bronze_quarantine(spark, data_dir):
    """Quarantined Bronze rows, written to the quarantine store and read back."""
    bronze = _bronze(spark, data_dir)
    paths = _lake(spark, "quarantine")
    out = rules.corrupt_bronze_quarantine(bronze)
    storage.write_rows_json(out, paths.quarantine)
    return spark.read.schema(schema.QUARANTINE_SCHEMA).json(paths.quarantine)


def temporal_valid(spark, data_dir):
    return rules.temporal_valid(rules.usable_parsed(_bronze(spark, data_dir)))


def temporal_rejects(spark, data_dir):
    """Temporal rejects written as JSON lines (a rerun replaces them), read back."""
    bronze = _bronze(spark, data_dir)
    paths = _lake(spark, "temporal")
    target = f"{paths.temporal_dlq}/load=full"
    storage.write_rows_json(rules.temporal_rejects(rules.usable_parsed(bronze)), target)
    out = storage.read_temporal_rejects(spark, target)
    log.info("temporal rejects written: %d", out.count())
    return out


def delay_rule(spark, data_dir, threshold: int = schema.DEFAULT_THRESHOLD_MIN):
    valid = rules.temporal_valid(rules.usable_parsed(_bronze(spark, data_dir)))
    return rules.delay_rule(valid, threshold, DEFAULT_LOAD_TIME)


def latest_per_trip(spark, data_dir):
    return quality.latest_from_bronze(_bronze(spark, data_dir), schema.DEFAULT_THRESHOLD_MIN, DEFAULT_LOAD_TIME)


def _merge_job(spark, data_dir, mode: str) -> DataFrame:
    bronze = _bronze(spark, data_dir)
    silver = read_silver_table(spark, data_dir)
    load_time = merge_load_time(silver)
    source = quality.latest_from_bronze(bronze, schema.DEFAULT_THRESHOLD_MIN, load_time)
    merged = load.merge(silver, source, mode)
    store = storage.SilverStore(spark, _lake(spark, f"upsert-{mode}").silver)
    return store.read(store.commit(merged))


def upsert_replace(spark, data_dir):
    """Merge latest Bronze updates into Silver (overwrite matched rows); commit a version."""
    return _merge_job(spark, data_dir, "replace")


def upsert_newest(spark, data_dir):
    """Merge latest Bronze updates into Silver keeping the newest row; commit a version."""
    return _merge_job(spark, data_dir, "newest")


def silver_merge_in_place(spark, data_dir, table: str | None = None):
    """Merge the latest Bronze updates into a catalog table; what changed on each date.

    ``table`` is a Silver table to update; without one, a new table starts from silver_trips.
    """
    bronze = _bronze(spark, data_dir)
    if table is None:
        table = f"silver_trips_{uuid.uuid4().hex[:12]}"
        catalog.create_silver(spark, table)
        catalog.replace_dates(read_silver_table(spark, data_dir), table)
    load_time = merge_load_time(spark.table(table))
    source = quality.latest_from_bronze(bronze, schema.DEFAULT_THRESHOLD_MIN, load_time)
    return catalog.merge_in_place(spark, table, source, session.new_work_dir(spark, "merge"))


def bronze_roundtrip(spark, data_dir):
    """Append Bronze to an empty location by ingest day and read it back."""
    bronze = _bronze(spark, data_dir)
    path = _lake(spark, "bronze").bronze
    storage.append_bronze(bronze, path)
    return storage.read_bronze(spark, path)


def dlq_roundtrip(spark, data_dir):
    """Write the dead-letter envelopes by day and reason and read them back."""
    session.prepare(spark)
    dlq = read_table(spark, data_dir, "schema_rejects")
    path = _lake(spark, "dlq").schema_dlq
    storage.append_dlq(dlq, path)
    return storage.read_dlq(spark, path)


def silver_write(spark, data_dir):
    """Create a Silver table if missing and replace its contents with silver_trips."""
    silver = _silver(spark, data_dir)
    store = storage.SilverStore(spark, _lake(spark, "silver").silver)
    store.create_if_missing()
    return store.read(store.commit(silver))


def _full_load(spark, data_dir, purpose: str, load_time=None):
    bronze = _bronze(spark, data_dir)
    silver = read_silver_table(spark, data_dir)
    paths = _lake(spark, purpose)
    store = storage.SilverStore(spark, paths.silver)
    lt = load_time or merge_load_time(silver)
    result = load.load(spark, bronze, store, paths, load_time=lt, initial=silver)
    return result, silver, store, paths


def bronze_to_silver_load(spark, data_dir):
    """The full batch load into a copy of silver_trips; returns the new Silver."""
    result, *_ = _full_load(spark, data_dir, "load")
    log.info("load audit: %s", result.audit)
    return result.silver


def load_audit(spark, data_dir):
    result, *_ = _full_load(spark, data_dir, "audit")
    return load.audit_frame(spark, result.audit)


def reload_idempotence(spark, data_dir):
    """Differences between a load and a second load over its result (expect none)."""
    result, silver, store, paths = _full_load(spark, data_dir, "reload")
    first = result.silver
    second_time = merge_load_time(first) + dt.timedelta(days=1)
    second = load.load(spark, _bronze(spark, data_dir), store, paths, load_time=second_time)
    return load.silver_differences(first, second.silver)


def silver_change_diff(spark, data_dir):
    result, silver, *_ = _full_load(spark, data_dir, "diff")
    return load.silver_change_diff(silver, result.silver)


def batch_replay_fold(spark, data_dir):
    """Replay Bronze day by day (newest mode) from silver_trips; final Silver."""
    bronze = _bronze(spark, data_dir)
    silver = read_silver_table(spark, data_dir)
    paths = _lake(spark, "replay")
    store = storage.SilverStore(spark, paths.silver)
    return load.replay_by_ingest_day(spark, bronze, silver, store, paths).silver


def stale_updates(spark, data_dir):
    bronze = _bronze(spark, data_dir)
    silver = read_silver_table(spark, data_dir)
    latest = quality.latest_from_bronze(bronze, schema.DEFAULT_THRESHOLD_MIN, DEFAULT_LOAD_TIME)
    return quality.stale_updates(latest, silver)


# --------------------------------------------------------------------------
# Bronze analytics
# --------------------------------------------------------------------------


def _valid(spark, data_dir) -> DataFrame:
    return rules.temporal_valid(rules.usable_parsed(_bronze(spark, data_dir)))


def platform_usage(spark, data_dir):
    return quality.platform_usage(_valid(spark, data_dir))


def trips_changing_date(spark, data_dir):
    return quality.trips_changing_date(_valid(spark, data_dir))


def approx_station_trip_counts(spark, data_dir):
    return quality.approx_station_trip_counts(_valid(spark, data_dir))


def approx_distinct_trains(spark, data_dir):
    return quality.approx_distinct_trains(_valid(spark, data_dir))


def heavy_hitter_stations(spark, data_dir, share: float = 0.05):
    return quality.heavy_hitter_stations(_valid(spark, data_dir), share)


def station_dwell_times(spark, data_dir):
    return updates.station_dwell_times(_valid(spark, data_dir))


def _valid_with_delay(spark, data_dir, *keep: str) -> DataFrame:
    return rules.delay_rule(
        _valid(spark, data_dir), schema.DEFAULT_THRESHOLD_MIN, DEFAULT_LOAD_TIME, keep
    )


def late_data_restatement(spark, data_dir, horizons: tuple[int, ...] = updates.DEFAULT_HORIZONS):
    return updates.late_data_restatement(_valid_with_delay(spark, data_dir, "ingest_date"), horizons)


def trip_status_history(spark, data_dir):
    """The status periods of every trip, written as a table and read back."""
    periods = updates.trip_status_history(_valid_with_delay(spark, data_dir))
    path = _lake(spark, "history").status_history
    periods.write.mode("overwrite").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def trip_event_history(spark, data_dir):
    return quality.trip_event_history(rules.usable_parsed(_bronze(spark, data_dir)))


def resent_events(spark, data_dir):
    return quality.resent_events(_bronze(spark, data_dir))


def bronze_ingest_lag(spark, data_dir):
    return quality.bronze_ingest_lag(rules.parse_timestamps(_bronze(spark, data_dir)))


def station_name_conflicts(spark, data_dir):
    return quality.station_name_conflicts(_bronze(spark, data_dir))


def bronze_null_profile(spark, data_dir):
    return quality.bronze_null_profile(_bronze(spark, data_dir))


def duplicate_event_ids(spark, data_dir):
    return quality.duplicate_event_ids(_bronze(spark, data_dir))


def anomalous_event_detection(spark, data_dir):
    valid = _valid(spark, data_dir)
    return anomaly.anomalous_events(rules.delay_rule(valid, schema.DEFAULT_THRESHOLD_MIN, DEFAULT_LOAD_TIME))


# --------------------------------------------------------------------------
# Contract gate
# --------------------------------------------------------------------------


def payload_unnest(spark, data_dir):
    return contract.payload_unnest(_requests(spark, data_dir))


def malformed_elements(spark, data_dir):
    return contract.malformed_elements(_requests(spark, data_dir))


def identifier_trim(spark, data_dir):
    return contract.identifier_trim(_requests(spark, data_dir))


def timestamp_coercion(spark, data_dir):
    return contract.timestamp_coercion(_requests(spark, data_dir))


def contract_errors(spark, data_dir):
    return contract.contract_errors(_requests(spark, data_dir))


def contract_accepted(spark, data_dir):
    return contract.contract_accepted(_requests(spark, data_dir))


def contract_rejected(spark, data_dir):
    return contract.contract_rejected(_requests(spark, data_dir))


def ingest_scoreboard(spark, data_dir):
    return contract.ingest_scoreboard(_requests(spark, data_dir))


def record_keys(spark, data_dir):
    return gate_metrics.record_keys(_requests(spark, data_dir))


def ingest_volume_hourly(spark, data_dir):
    return gate_metrics.ingest_volume_hourly(_requests(spark, data_dir))


def contract_error_summary(spark, data_dir):
    return gate_metrics.contract_error_summary(_requests(spark, data_dir))


def retried_payloads(spark, data_dir):
    return gate_metrics.retried_payloads(_requests(spark, data_dir))


def operator_default_share(spark, data_dir):
    return gate_metrics.operator_default_share(_requests(spark, data_dir))


def _accepted_times(spark, data_dir) -> DataFrame:
    judged = contract.judged_elements(_requests(spark, data_dir))
    return judged.filter(F.col("verdict") == "accepted").select(
        "source", "received_at", contract.instant("event_timestamp").alias("event_timestamp")
    )


def telemetry_latency(spark, data_dir):
    return gate_metrics.telemetry_latency(_accepted_times(spark, data_dir))


def gate_latency_by_hour(spark, data_dir):
    return gate_metrics.gate_latency_by_hour(_accepted_times(spark, data_dir))


def feed_funnel(spark, data_dir):
    return gate_metrics.feed_funnel(_requests(spark, data_dir))


def ingest_receipt(spark, data_dir):
    """Run the gate over ingest_requests; per request the keys of its stored records."""
    requests = _requests(spark, data_dir)
    return gate.gate_batch(spark, requests, _lake(spark, "gate"))


def ingest_gate_batch(spark, data_dir):
    """Run the gate over ingest_requests into fresh Bronze and dead-letter stores."""
    return ingest_receipt(spark, data_dir).select("payload_id", "received", "accepted", "rejected")


def payloads_to_kpis(
    spark,
    data_dir,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
    lake: str | None = None,
    skip_gate: bool = False,
    skip_load: bool = False,
):
    """Gate -> Bronze -> load into an empty Silver -> refreshed view -> punctuality.

    With ``lake`` an existing lake folder is used; ``skip_gate`` reuses its
    Bronze and ``skip_load`` its current Silver version.
    """
    requests = _requests(spark, data_dir)
    paths = storage.LakePaths(lake) if lake else _lake(spark, "e2e")
    if not skip_gate:
        gate.gate_batch(spark, requests, paths)
    store = storage.SilverStore(spark, paths.silver)
    if not skip_load:
        bronze = storage.read_bronze(spark, paths.bronze)
        load.load(spark, bronze, store, paths, threshold, DEFAULT_LOAD_TIME)
    view = SilverView(spark, store)
    view.refresh()
    return metrics.punctuality(view.table())


# --------------------------------------------------------------------------
# Dead-letter stores
# --------------------------------------------------------------------------


def dlq_reason_summary(spark, data_dir):
    session.prepare(spark)
    return quality.dlq_reason_summary(read_table(spark, data_dir, "schema_rejects"))


def dlq_field_errors(spark, data_dir):
    session.prepare(spark)
    return quality.dlq_field_errors(read_table(spark, data_dir, "schema_rejects"))


def dlq_reprocess(spark, data_dir):
    """Re-judge stored envelopes; recovered events are appended to a Bronze store."""
    session.prepare(spark)
    dlq = read_table(spark, data_dir, "schema_rejects")
    paths = _lake(spark, "reprocess")
    storage.append_bronze(gate_metrics.recovered_events(dlq), paths.bronze)
    return gate_metrics.dlq_reprocess(dlq)


def temporal_reject_summary(spark, data_dir):
    session.prepare(spark)
    return quality.temporal_reject_summary(read_table(spark, data_dir, "temporal_rejects"))


def temporal_reject_dedup(spark, data_dir):
    """Compact the temporal dead-letter store into a new location and read it back."""
    session.prepare(spark)
    rejects = read_table(spark, data_dir, "temporal_rejects")
    path = _lake(spark, "temporal-compact").temporal_dlq
    compacted = quality.temporal_reject_dedup(rejects)
    storage.write_rows_json(compacted, path)
    return spark.read.schema(compacted.schema).json(path)


# --------------------------------------------------------------------------
# Serving
# --------------------------------------------------------------------------

LAYER_TABLES = [
    ("bronze", "bronze_events"),
    ("schema_dlq", "schema_rejects"),
    ("temporal_dlq", "temporal_rejects"),
    ("silver", "silver_trips"),
]


def layer_status(spark, data_dir):
    """Record counts and readiness of each layer (missing raw layers read as 0)."""
    session.prepare(spark)
    parts = []
    for layer, name in LAYER_TABLES:
        path = table_path(data_dir, name)
        if fs.exists(spark, path):
            parts.append(
                spark.read.parquet(path).agg(
                    F.lit(layer).alias("layer"),
                    F.count(F.lit(1)).alias("records"),
                    F.lit(True).alias("ready"),
                )
            )
        else:
            records = None if layer == "silver" else 0
            parts.append(spark.createDataFrame([(layer, records, False)], "layer string, records bigint, ready boolean"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ADHOC_EXAMPLE_SQL = (
    "SELECT operator, delay_status, count(*) AS trips, round(avg(delay_minutes), 2) AS avg_delay "
    "FROM train_events WHERE delay_minutes > :min_delay GROUP BY operator, delay_status"
)


def adhoc_sql(spark, data_dir, sql: str = ADHOC_EXAMPLE_SQL, args: dict | None = None):
    """Run user SQL with bound parameters against the Silver view ``train_events``."""
    silver = _silver(spark, data_dir)
    bind_frame(silver)
    return spark.sql(sql, args=args if args is not None else {"min_delay": 5.0})


def silver_view_refresh(spark, data_dir):
    """Show a view fixed on one version until refreshed, and the not-ready state.

    Steps: the view is not ready before Silver exists; bound to version 0
    (silver_trips); a load commits version 1; the view still reads version 0
    until ``refresh``.  Returns one row per step with the bound version and
    the row count the view returned.
    """
    silver = _silver(spark, data_dir)
    paths = _lake(spark, "view")
    store = storage.SilverStore(spark, paths.silver)
    view = SilverView(spark, store, name="train_events_view")
    steps = []
    try:
        view.refresh()
    except storage.SilverNotReady:
        steps.append(("before_create", None, None, "not_ready"))
    store.write_version(silver, 0)
    view.refresh()
    steps.append(("bound", view.version, view.table().count(), "ready"))
    load.load(spark, _bronze(spark, data_dir), store, paths, load_time=merge_load_time(silver))
    steps.append(("after_load_unrefreshed", view.version, view.table().count(), "ready"))
    view.refresh()
    steps.append(("after_refresh", view.version, view.table().count(), "ready"))
    return spark.createDataFrame(steps, "step string, version int, rows bigint, state string")
