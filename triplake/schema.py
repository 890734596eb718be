"""Schemas, column orders and the fixed vocabulary of the data contract."""

from __future__ import annotations

from pyspark.sql import types as T

# The gate fills in this operator when a payload omits the key.
DEFAULT_OPERATOR = "ÖBB"

# The 15 event fields in contract order (also the order of error lists).
EVENT_FIELDS = [
    "trip_id",
    "current_station_id",
    "event_timestamp",
    "event_id",
    "train_number",
    "operator",
    "origin_station_id",
    "destination_station_id",
    "current_station_name",
    "scheduled_departure",
    "actual_departure",
    "scheduled_arrival",
    "actual_arrival",
    "passengers_count",
    "platform",
]

# The five datetime fields, in Bronze order.
TIME_FIELDS = [
    "event_timestamp",
    "scheduled_departure",
    "actual_departure",
    "scheduled_arrival",
    "actual_arrival",
]

IDENTIFIER_FIELDS = ["trip_id", "current_station_id"]

OPTIONAL_STRING_FIELDS = [
    "event_id",
    "train_number",
    "origin_station_id",
    "destination_station_id",
    "current_station_name",
    "platform",
]

# Silver's 20 columns in table order.
SILVER_COLUMNS = [
    "trip_id",
    "train_number",
    "operator",
    "origin_station_id",
    "destination_station_id",
    "current_station_id",
    "current_station_name",
    "scheduled_departure",
    "actual_departure",
    "scheduled_arrival",
    "actual_arrival",
    "event_timestamp",
    "passengers_count",
    "platform",
    "delay_minutes",
    "is_delayed",
    "delay_status",
    "trip_date",
    "processed_at",
    "event_id",
]


def _field_type(name: str, timestamps: bool) -> T.DataType:
    if name == "passengers_count":
        return T.LongType()
    if name in TIME_FIELDS and timestamps:
        return T.TimestampType()
    return T.StringType()


# Bronze as stored: times are ISO text; partitioned by ingest_date.
BRONZE_EVENT_SCHEMA = T.StructType(
    [T.StructField(f, _field_type(f, False)) for f in EVENT_FIELDS]
)
BRONZE_SCHEMA = T.StructType(
    BRONZE_EVENT_SCHEMA.fields + [T.StructField("ingest_date", T.DateType())]
)

# Quarantined Bronze rows: the stored columns plus the reason.
QUARANTINE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("quarantine_reason", T.StringType())]
)

_SILVER_TYPES = {
    "passengers_count": T.LongType(),
    "delay_minutes": T.DoubleType(),
    "is_delayed": T.BooleanType(),
    "trip_date": T.DateType(),
    "processed_at": T.TimestampType(),
    "event_timestamp": T.TimestampType(),
    "scheduled_departure": T.TimestampType(),
    "actual_departure": T.TimestampType(),
    "scheduled_arrival": T.TimestampType(),
    "actual_arrival": T.TimestampType(),
}
SILVER_SCHEMA = T.StructType(
    [T.StructField(c, _SILVER_TYPES.get(c, T.StringType())) for c in SILVER_COLUMNS]
)

ERROR_STRUCT = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# Contract dead-letter envelope as stored (partition columns included).
DLQ_SCHEMA = T.StructType(
    [
        T.StructField("dlq_key", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected_at_stage", T.StringType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("errors", T.ArrayType(ERROR_STRUCT)),
        T.StructField("reasons_human", T.ArrayType(T.StringType())),
        T.StructField("original_payload", T.StringType()),
    ]
)

# Temporal dead-letter rows: the event with times as UTC text plus the reason.
TEMPORAL_REJECT_SCHEMA = T.StructType(
    BRONZE_EVENT_SCHEMA.fields
    + [
        T.StructField("reason_code", T.StringType()),
        T.StructField("reason_human", T.StringType()),
    ]
)

# Stage and reason vocabulary of the dead-letter stores.
REJECTED_AT_STAGE = "ingestion_schema_validation"
REASON_SCHEMA = "SCHEMA_VALIDATION_FAILED"
REASON_MALFORMED = "MALFORMED_PAYLOAD"
MALFORMED_MESSAGE = "payload is not a JSON object"
TEMPORAL_REASON_CODE = "TEMPORAL_LOGIC_VIOLATION"
TEMPORAL_ACTUAL_MESSAGE = "actual_arrival earlier than actual_departure"
TEMPORAL_SCHEDULED_MESSAGE = "scheduled_arrival earlier than scheduled_departure"

# Field-level error codes and their human messages.
ERROR_MESSAGES = {
    "missing": "field is missing",
    "wrong_type": "expected a text value",
    "blank": "identifier has no visible characters",
    "bad_datetime": "not a recognisable date and time",
    "out_of_range": "must be zero or more",
}
# passengers_count has its own wording for a non-integer value.
WRONG_TYPE_COUNT_MESSAGE = "expected a whole number"

# Delay status values.
DELAYED = "DELAYED"
ON_TIME = "ON_TIME"
UNKNOWN = "UNKNOWN"

DEFAULT_THRESHOLD_MIN = 5
# Delay histogram band edges (minutes) and the band labels.
DEFAULT_BAND_EDGES = (5, 15, 30)
BAND_LABELS = [
    "1) 0-5 min (on time)",
    "2) 5-15 min",
    "3) 15-30 min",
    "4) 30+ min",
    "5) unknown",
]
