"""Operational metrics of the contract gate over raw request bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.keys import bronze_key, dlq_key
from triplake.functions.numeric import int_div, pct_round2
from triplake.functions.timeparse import utc_hour_start
from triplake.operators import contract as C
from triplake.operators import rules


def record_keys(requests: DataFrame) -> DataFrame:
    """The storage key of every element: Bronze for accepted, dead-letter otherwise."""
    j = C.judged_elements(requests)
    accepted = F.col("verdict") == "accepted"
    key = F.when(
        accepted,
        bronze_key(
            F.col("received_at"),
            C.trimmed_identifier("trip_id"),
            F.when(C.fact("event_id").is_string, C.fact("event_id").text),
        ),
    ).otherwise(dlq_key(F.col("received_at"), F.col("verdict")))
    return j.select(
        "payload_id",
        "pos",
        F.when(accepted, F.lit("bronze")).otherwise(F.lit("dlq")).alias("kind"),
        key.alias("record_key"),
    )


def ingest_volume_hourly(requests: DataFrame) -> DataFrame:
    """Requests, body bytes and element verdicts per UTC hour of receipt."""
    judged = C.judged_elements(requests.where("received_at is not null"), keep_empty=True)
    judged = judged.withColumn("hour", utc_hour_start(F.col("received_at")))
    body_bytes = F.sum(F.when(C.stands_for_request(), F.col("body_bytes"))).alias("body_bytes")
    return C.verdict_counts(judged, "hour", more=(body_bytes,)).select(
        "hour", "requests", "body_bytes", "received", "accepted", "rejected"
    )


def contract_error_summary(requests: DataFrame) -> DataFrame:
    """Failures per (field, code), with malformed elements as ('$', 'not_object')."""
    failures = F.when(
        F.col("is_object"),
        F.transform("errors", lambda e: F.struct(e["field"].alias("field"), e["code"].alias("code"))),
    ).otherwise(F.array(F.struct(F.lit("$").alias("field"), F.lit("not_object").alias("code"))))
    grouped = (
        C.judged_elements(requests)
        .select("payload_id", F.inline(failures))
        .groupBy("field", "code")
        .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("payload_id").alias("requests"))
    )
    total = F.sum("errors").over(Window.partitionBy())
    return grouped.withColumn("share_pct", pct_round2(F.col("errors"), total))


def retried_payloads(requests: DataFrame) -> DataFrame:
    """Bodies received two or more times (exact text), with first receipt and spread.

    Bodies are grouped by their SHA-256 digest plus length, so the exchange
    carries 40 bytes per request instead of the body text.
    """
    first = F.min(F.struct("received_at", "payload_id"))
    return (
        requests.groupBy(F.sha2("body", 256).alias("_h"), F.octet_length("body").alias("_len"))
        .agg(
            first.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.countDistinct("source").alias("sources"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            F.col("_first.payload_id").alias("first_payload_id"),
            "copies",
            "first_received",
            "last_received",
            "sources",
        )
    )


def operator_default_share(requests: DataFrame) -> DataFrame:
    """Per source: accepted elements that omitted, sent 'ÖBB' or sent '' as operator."""
    j = C.judged_elements(requests).filter(F.col("verdict") == "accepted")
    op = C.fact("operator")
    g = j.groupBy("source").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count(F.when(~op.present, 1)).alias("defaulted"),
        F.count(F.when(op.present & (op.text == schema.DEFAULT_OPERATOR), 1)).alias("explicit_default"),
        F.count(F.when(op.present & (op.text == ""), 1)).alias("empty_operator"),
    )
    return g.withColumn("defaulted_pct", pct_round2(F.col("defaulted"), F.col("accepted")))


def _latency() -> Column:
    """Receipt minus emission time in whole seconds, negative for clocks ahead."""
    return int_div(F.unix_micros("received_at") - F.unix_micros("event_timestamp"), F.lit(1000000))


def gate_latency_by_hour(accepted: DataFrame) -> DataFrame:
    """Latency percentiles of accepted events per source and hour of receipt.

    ``accepted`` holds source, received_at and event_timestamp.  The sketches behind the
    percentiles have a fixed size and are off by a ten-thousandth of the ranks at most.
    """
    marks = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    hour = utc_hour_start(F.col("received_at")).alias("hour")
    latency = F.percentile_approx(_latency(), list(marks.values()), 10_000)
    found = accepted.groupBy("source", hour).agg(F.count("*").alias("events"), latency.alias("at"))
    return found.select(
        "source", "hour", "events", *[F.col("at")[i].alias(name) for i, name in enumerate(marks)]
    )


def feed_funnel(requests: DataFrame) -> DataFrame:
    """Per source: where its elements end on their way into an empty Silver table.

    Each is rejected by the contract or by the temporal guard, or it is the one that its
    trip keeps, or it gives way to another.  Elements are judged once; then each source
    puts forward its best element of every trip.
    """
    judged = C.judged_elements(requests, keep_empty=True)
    events = judged.select(
        "source", "received_at", "payload_id", "pos", "verdict", *C.normalised_event()
    )
    place = (
        F.when(F.col("verdict").isNull(), F.lit("none"))
        .when(F.col("verdict") != "accepted", F.lit("contract_rejected"))
        .when(rules.temporal_violation(), F.lit("temporal_rejected"))
        .otherwise(F.lit("valid"))
    )
    # The greatest wins: the newest update, and among equals the first received.
    rank = F.struct(
        "event_timestamp",
        "event_id",
        (-F.unix_micros("received_at")).alias("received"),
        (-F.col("payload_id")).alias("payload"),
        (-F.col("pos")).alias("pos"),
    )
    trip = F.when(F.col("place") == "valid", F.col("trip_id")).alias("trip")
    best = (
        events.withColumn("place", place)
        .groupBy("source", "place", trip)
        .agg(F.count("*").alias("n"), F.max(rank).alias("best"))
    )
    valid = F.col("place") == "valid"
    kept = valid & (F.col("best") == F.max("best").over(Window.partitionBy("place", "trip")))
    counted = best.select("source", "place", "n", F.when(kept, 1).otherwise(0).alias("kept"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("place") == name, F.col("n"))), F.lit(0))

    return counted.groupBy("source").agg(
        F.coalesce(F.sum(F.when(F.col("place") != "none", F.col("n"))), F.lit(0)).alias("received"),
        total("contract_rejected").alias("contract_rejected"),
        total("temporal_rejected").alias("temporal_rejected"),
        (total("valid") - F.sum("kept")).alias("superseded"),
        F.sum("kept").alias("in_silver"),
    )


def telemetry_latency(accepted: DataFrame) -> DataFrame:
    """Receipt minus emission time (whole seconds) of accepted events per source.

    ``accepted`` holds source, received_at and event_timestamp.  Events are
    counted per latency first; the lower median is the first latency at which
    half of them are reached, so no task holds or sorts a source's events.
    """
    counts = accepted.groupBy("source", _latency().alias("latency")).agg(F.count("*").alias("n"))
    each = Window.partitionBy("source")
    reached = F.sum("n").over(each.orderBy(F.col("latency").asc_nulls_last()))
    known = F.sum(F.when(F.col("latency").isNotNull(), F.col("n"))).over(each)
    counts = counts.withColumn("in_upper_half", 2 * reached >= known)
    return counts.groupBy("source").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.col("latency") < 0, F.col("n"))), F.lit(0)).alias("negative"),
        F.min(F.when(F.col("in_upper_half"), F.col("latency"))).alias("median_latency_s"),
        F.max("latency").alias("max_latency_s"),
    )


def dlq_reprocess(dlq: DataFrame) -> DataFrame:
    """Re-judge stored dead-letter payloads; each payload is one element."""
    judged = C.judge_texts(dlq.select("dlq_key", "ingest_date", "original_payload"), "original_payload")
    codes = F.array_sort(F.array_distinct(F.transform("errors", lambda e: e["code"])))
    recovered = F.col("verdict") == "accepted"
    return judged.select(
        "dlq_key",
        "ingest_date",
        F.when(recovered, F.lit("recovered")).otherwise(F.lit("still_rejected")).alias("outcome"),
        F.when(~F.col("is_object"), F.array(F.lit("not_object"))).otherwise(codes).alias("codes"),
        F.when(recovered, C.trimmed_identifier("trip_id")).alias("trip_id"),
    )


def recovered_events(dlq: DataFrame) -> DataFrame:
    """Dead-letter payloads that now pass, as Bronze events (times as instants).

    ``ingest_date`` is the envelope's day.
    """
    judged = C.judge_texts(dlq.select("dlq_key", "ingest_date", "original_payload"), "original_payload")
    return judged.filter(F.col("verdict") == "accepted").select(
        *C.normalised_event(), "ingest_date"
    )
