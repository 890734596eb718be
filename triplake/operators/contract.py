"""The data-contract gate, as column expressions over parsed JSON.

Request bodies are parsed once to ``VARIANT`` (``try_parse_json``); a JSON
list is exploded one level into elements.  Each object element is judged
field by field from two facts per field, both built-in expressions:

* its JSON type (``schema_of_variant`` of the field: null when the key is
  absent, ``VOID`` for a JSON null), and
* its text value (``try_variant_get(..., 'string')``).

Everything else -- trimming, datetime coercion, integer checks, the error
list and the normalised Bronze event -- derives from those facts in staged
projections (:func:`with_checks`), so the gate is a narrow, shuffle-free
pass with no Python worker, and each check is evaluated once per element.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.keys import dlq_key, unique_key
from triplake.functions.text import unicode_trim
from triplake.functions.timeparse import (
    EPOCH_TEXT,
    epoch_to_instant,
    parse_gate_datetime_text,
    utc_date,
)

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_TWO_POW_63 = "9223372036854775808"


# --------------------------------------------------------------------------
# Unnesting
# --------------------------------------------------------------------------


def parse_json(text: Column) -> Column:
    """The one JSON value that ``text`` holds, or null if it isn't exactly one.

    The parser stops after the first value.  Text behind it, such as a second
    event on the next line, breaks the list or the object put around it here.
    """
    listed = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>"
    )
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    value = F.coalesce(F.get(listed, F.lit(0)), F.parse_json(F.lit("null")))
    return F.when((F.size(listed) == 1) & keyed.isNotNull(), value)


def is_object(element: Column) -> Column:
    """True for a JSON object (``{}`` included); false for anything else or null.

    Casting to a one-field struct succeeds only for objects and costs one key
    lookup, unlike ``schema_of_variant``, which walks the whole value.
    """
    as_struct = F.try_variant_get(element, "$", "struct<__probe:variant>")
    return as_struct.isNotNull()


def unnest_payloads(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of every body, with its position and JSON text.

    Keeps payload_id, received_at and source and adds ``pos``, ``element``
    (variant), ``element_json``, ``is_json``, ``is_object`` and
    ``body_bytes``.  ``[]`` gives no row, or with ``keep_empty`` one row
    whose ``pos`` is null, so per-request counts need no second input.
    """
    parsed = requests.select(
        "payload_id", "received_at", "source", "body", parse_json(F.col("body")).alias("_v")
    )
    # Bodies and parsed values end here: behind the explode they would be
    # repeated for every element.
    listed = F.try_variant_get("_v", "$", "array<variant>")
    split = parsed.select(
        "payload_id",
        "received_at",
        "source",
        F.coalesce(listed, F.array("_v")).alias("_elements"),
        F.col("_v").isNotNull().alias("is_json"),
        F.when(F.col("_v").isNull(), F.col("body")).alias("_raw"),
        F.octet_length("body").alias("body_bytes"),
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    kept = ["payload_id", "received_at", "source", "is_json", "_raw", "body_bytes"]
    exploded = split.select(*kept, explode("_elements").alias("pos", "element"))
    text = F.coalesce(F.to_json("element"), F.lit("null"))
    return exploded.select(
        "payload_id",
        "received_at",
        "source",
        F.col("pos").cast("int").alias("pos"),
        "element",
        F.when(F.col("is_json"), text).otherwise(F.col("_raw")).alias("element_json"),
        "is_json",
        is_object(F.col("element")).alias("is_object"),
        "body_bytes",
    )


# --------------------------------------------------------------------------
# Field facts and checks
# --------------------------------------------------------------------------


@dataclass
class Fact:
    """JSON type (null when absent, 'VOID' for null) and text of one field."""

    vtype: Column
    text: Column

    @property
    def present(self) -> Column:
        return self.vtype.isNotNull()

    @property
    def is_null(self) -> Column:
        return self.vtype == "VOID"

    @property
    def is_string(self) -> Column:
        return self.vtype == "STRING"

    @property
    def is_number(self) -> Column:
        return self.vtype.isin(*_NUMERIC_TYPES) | F.startswith(self.vtype, F.lit("DECIMAL"))


def _col(field: str, kind: str) -> str:
    return f"_{field}__{kind}"


def fact(field: str) -> Fact:
    """The materialised facts of ``field`` (see :func:`with_checks`)."""
    return Fact(F.col(_col(field, "t")), F.col(_col(field, "s")))


def coerce_instant(f: Fact) -> Column:
    """A datetime field as an instant, or null when it is not usable.

    Strings are ISO dates/datetimes or numeric epoch text; JSON numbers are
    epoch seconds (milliseconds above 2e10 in magnitude).
    """
    from_text = F.when(f.text.rlike(EPOCH_TEXT), epoch_to_instant(f.text)).otherwise(
        parse_gate_datetime_text(f.text)
    )
    return F.when(f.is_string, from_text).when(f.is_number, epoch_to_instant(f.text))


def _count_integral_value(f: Fact) -> tuple[Column, Column]:
    """(is_integral, exact value as decimal(38,0), null on overflow)."""
    t, s = f.vtype, f.text
    is_dec = F.startswith(t, F.lit("DECIMAL"))
    dbl = s.try_cast("double")
    integral = (
        F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "BOOLEAN"), F.lit(True))
        .when(is_dec, s.rlike(r"^-?\d+(\.0+)?\z"))
        .when(t.isin("DOUBLE", "FLOAT"), (dbl == F.rint(dbl)) & ~F.isnan(dbl))
        .when(t == "STRING", s.rlike(r"^[+-]?\d+\z"))
        .otherwise(F.lit(False))
    )
    value = (
        F.when(t == "BOOLEAN", F.when(s == "true", F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)"))
        .when(is_dec, F.regexp_extract(s, r"^(-?\d+)", 1).try_cast("decimal(38,0)"))
        .when(t.isin("DOUBLE", "FLOAT"), dbl.try_cast("decimal(38,0)"))
        .otherwise(s.try_cast("decimal(38,0)"))
    )
    return integral, value


def with_checks(df: DataFrame, element_col: str = "element") -> DataFrame:
    """Add every field's facts, derived values and error code as columns.

    Three projections, each computing its expressions once: (1) JSON type and
    text per field; (2) trimmed identifiers, instants and the integer value
    of passengers_count; (3) one error code per field.  Later projections
    only reference earlier columns, so no check is evaluated twice.
    """
    e = F.col(element_col)
    stage1 = {}
    for name in schema.EVENT_FIELDS:
        fv = F.try_variant_get(e, f"$.{name}", "variant")
        stage1[_col(name, "t")] = F.schema_of_variant(fv)
        stage1[_col(name, "s")] = F.try_variant_get(fv, "$", "string")
    df = df.withColumns(stage1)

    stage2 = {}
    for name in schema.IDENTIFIER_FIELDS:
        f = fact(name)
        stage2[_col(name, "trim")] = F.when(f.is_string, unicode_trim(f.text))
    for name in schema.TIME_FIELDS:
        stage2[_col(name, "inst")] = coerce_instant(fact(name))
    integral, value = _count_integral_value(fact("passengers_count"))
    stage2[_col("passengers_count", "int")] = integral
    stage2[_col("passengers_count", "val")] = value
    df = df.withColumns(stage2)

    codes = {_col(name, "code"): _field_code(name) for name in schema.EVENT_FIELDS}
    # A non-deterministic column makes this projection a barrier for predicate
    # pushdown: a later filter on the verdict then reads the computed codes,
    # instead of being pushed below with every check inlined (and repeated).
    codes["_checked_in_partition"] = F.spark_partition_id()
    return df.withColumns(codes)


def identifier_status(name: str) -> Column:
    """'ok', 'blank', 'missing' or 'wrong_type' for a required identifier."""
    f = fact(name)
    return (
        F.when(~f.present, F.lit("missing"))
        .when(~f.is_string, F.lit("wrong_type"))
        .when(F.length(F.col(_col(name, "trim"))) == 0, F.lit("blank"))
        .otherwise(F.lit("ok"))
    )


def trimmed_identifier(name: str) -> Column:
    """The Unicode-trimmed identifier when its status is 'ok', else null."""
    return F.when(identifier_status(name) == "ok", F.col(_col(name, "trim")))


def datetime_status(name: str) -> Column:
    """'ok', 'null' (JSON null) or 'bad_datetime'; null when the key is absent."""
    f = fact(name)
    return (
        F.when(~f.present, F.lit(None).cast("string"))
        .when(f.is_null, F.lit("null"))
        .when(F.col(_col(name, "inst")).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad_datetime"))
    )


def instant(name: str) -> Column:
    return F.col(_col(name, "inst"))


def _field_code(name: str) -> Column:
    """The contract error code of one field, or null when it passes."""
    f = fact(name)
    if name in schema.IDENTIFIER_FIELDS:
        st = identifier_status(name)
        return F.when(st != "ok", st)
    if name == "event_timestamp":
        return (
            F.when(~f.present, F.lit("missing"))
            .when(f.is_null, F.lit("wrong_type"))
            .when(instant(name).isNull(), F.lit("bad_datetime"))
        )
    if name in schema.TIME_FIELDS:
        return F.when(f.present & ~f.is_null & instant(name).isNull(), F.lit("bad_datetime"))
    if name == "operator":
        return F.when(f.present & ~f.is_string, F.lit("wrong_type"))
    if name == "passengers_count":
        value = F.col(_col(name, "val"))
        limit = F.lit(_TWO_POW_63).cast("decimal(38,0)")
        in_range = value.isNotNull() & (value >= 0) & (value < limit)
        return (
            F.when(~f.present | f.is_null, F.lit(None).cast("string"))
            .when(~F.col(_col(name, "int")), F.lit("wrong_type"))
            .when(~in_range, F.lit("out_of_range"))
        )
    return F.when(f.present & ~f.is_null & ~f.is_string, F.lit("wrong_type"))


def code(name: str) -> Column:
    """The materialised error code of ``name`` (null when it passes)."""
    return F.col(_col(name, "code"))


def _message(name: str, c: Column) -> Column:
    """Human message of an error code: one lookup in a constant map."""
    messages = dict(schema.ERROR_MESSAGES)
    if name == "passengers_count":
        messages["wrong_type"] = schema.WRONG_TYPE_COUNT_MESSAGE
    table = F.create_map(*[F.lit(x) for kv in messages.items() for x in kv])
    return F.element_at(table, c)


def error_list() -> Column:
    """All field errors as array<struct<field, code, message>> in contract order."""
    entries = [
        F.when(
            code(name).isNotNull(),
            F.struct(
                F.lit(name).alias("field"),
                code(name).alias("code"),
                _message(name, code(name)).alias("message"),
            ),
        )
        for name in schema.EVENT_FIELDS
    ]
    return F.array_compact(F.array(*entries))


def normalised_event() -> list[Column]:
    """The 15 Bronze fields of an accepted element, times as instants."""
    cols = []
    for name in schema.EVENT_FIELDS:
        f = fact(name)
        if name in schema.IDENTIFIER_FIELDS:
            c = F.col(_col(name, "trim"))
        elif name in schema.TIME_FIELDS:
            c = instant(name)
        elif name == "passengers_count":
            c = F.col(_col(name, "val")).cast("bigint")
        elif name == "operator":
            c = F.when(~f.present, F.lit(schema.DEFAULT_OPERATOR)).otherwise(f.text)
        else:
            c = F.when(f.is_string, f.text)
        cols.append(c.alias(name))
    return cols


def _with_verdict(checked: DataFrame) -> DataFrame:
    passes = None
    for name in schema.EVENT_FIELDS:
        c = code(name).isNull()
        passes = c if passes is None else passes & c
    verdict = (
        F.when(F.col("element").isNull() & F.col("is_json"), F.lit(None).cast("string"))
        .when(~F.col("is_object"), F.lit(schema.REASON_MALFORMED))
        .when(passes, F.lit("accepted"))
        .otherwise(F.lit(schema.REASON_SCHEMA))
    )
    # Reading the barrier column keeps it (see with_checks), so filters on
    # the verdict stop above the checks and test the computed codes.
    barrier = F.col("_checked_in_partition") >= 0
    return checked.withColumn("errors", F.when(F.col("is_object"), error_list())).withColumn(
        "verdict", F.when(barrier, verdict)
    )


# --------------------------------------------------------------------------
# Gate outputs
# --------------------------------------------------------------------------


def judged_elements(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Unnested elements with their checks, error list and ``verdict``.

    ``verdict`` is 'accepted', 'SCHEMA_VALIDATION_FAILED' or
    'MALFORMED_PAYLOAD'; with ``keep_empty`` a body ``[]`` keeps one row
    whose pos and verdict are null.
    """
    checked = with_checks(unnest_payloads(requests, keep_empty))
    judged = _with_verdict(checked)
    return judged.withColumn(
        "verdict", F.when(F.col("pos").isNotNull(), F.col("verdict"))
    )


def judge_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Judge each text of ``text_col`` as one element (no list unnesting)."""
    e = df.withColumn("element", parse_json(F.col(text_col)))
    e = e.withColumn("is_json", F.col("element").isNotNull())
    e = with_checks(e.withColumn("is_object", is_object(F.col("element"))))
    return _with_verdict(e).withColumn(
        "verdict", F.coalesce(F.col("verdict"), F.lit(schema.REASON_MALFORMED))
    )


def payload_unnest(requests: DataFrame) -> DataFrame:
    """payload_id, pos, element_json, is_json: one row per element."""
    return unnest_payloads(requests).select("payload_id", "pos", "element_json", "is_json")


def malformed_elements(requests: DataFrame) -> DataFrame:
    """MALFORMED_PAYLOAD envelopes for elements that are not JSON objects."""
    e = unnest_payloads(requests).filter(~F.col("is_object"))
    return e.select(
        "payload_id",
        "pos",
        F.lit(schema.REJECTED_AT_STAGE).alias("rejected_at_stage"),
        F.lit(schema.REASON_MALFORMED).alias("reason_code"),
        F.array(F.lit(schema.MALFORMED_MESSAGE)).alias("reasons_human"),
        F.col("element_json").alias("original_payload"),
        utc_date(F.col("received_at")).alias("ingest_date"),
    )


def identifier_trim(requests: DataFrame) -> DataFrame:
    """Trimmed identifiers and their status for every object element."""
    e = with_checks(unnest_payloads(requests).filter(F.col("is_object")))
    out = [F.col("payload_id"), F.col("pos")]
    for f in schema.IDENTIFIER_FIELDS:
        out += [trimmed_identifier(f).alias(f), identifier_status(f).alias(f"{f}_status")]
    return e.select(*out)


def timestamp_coercion(requests: DataFrame) -> DataFrame:
    """Each present datetime field of every object element as an instant + status."""
    e = with_checks(unnest_payloads(requests).filter(F.col("is_object")))
    per_field = F.array(
        *[
            F.when(
                fact(f).present,
                F.struct(
                    F.lit(f).alias("field"),
                    F.when(datetime_status(f) == "ok", instant(f)).alias("instant"),
                    datetime_status(f).alias("status"),
                ),
            )
            for f in schema.TIME_FIELDS
        ]
    )
    return e.select("payload_id", "pos", F.explode(F.array_compact(per_field)).alias("x")).select(
        "payload_id", "pos", "x.field", "x.instant", "x.status"
    )


def contract_errors(requests: DataFrame) -> DataFrame:
    """One row per failing field of every object element."""
    j = judged_elements(requests).filter(F.col("is_object"))
    return j.select("payload_id", "pos", F.explode("errors").alias("e")).select(
        "payload_id", "pos", F.col("e.field").alias("field"), F.col("e.code").alias("code")
    )


def accepted_from_judged(judged: DataFrame) -> DataFrame:
    """Normalised events of the accepted rows of :func:`judged_elements`."""
    return judged.filter(F.col("verdict") == "accepted").select(
        "payload_id",
        "pos",
        utc_date(F.col("received_at")).alias("ingest_date"),
        *normalised_event(),
    )


def rejected_from_judged(judged: DataFrame, with_key: bool = False) -> DataFrame:
    """Dead-letter envelopes of the rejected rows of :func:`judged_elements`.

    With ``with_key`` the storage key (``dlq_key``) is added.
    """
    extra = [dlq_key(F.col("received_at"), F.col("verdict")).alias("dlq_key")] if with_key else []
    return judged.filter(F.col("verdict") != "accepted").select(
        *extra,
        "payload_id",
        "pos",
        utc_date(F.col("received_at")).alias("ingest_date"),
        *_envelope(),
    )


def _envelope() -> list[Column]:
    malformed = F.col("verdict") == schema.REASON_MALFORMED
    return [
        F.lit(schema.REJECTED_AT_STAGE).alias("rejected_at_stage"),
        F.col("verdict").alias("reason_code"),
        F.when(~malformed, F.col("errors")).alias("errors"),
        F.when(malformed, F.array(F.lit(schema.MALFORMED_MESSAGE)))
        .otherwise(F.transform("errors", lambda x: x["message"]))
        .alias("reasons_human"),
        F.col("element_json").alias("original_payload"),
    ]


def stored_elements(requests: DataFrame) -> DataFrame:
    """What the gate stores of each element, without the columns of the checks.

    ``record_key`` is the element's own key.  ``event`` is the normalised event of an accepted element and ``envelope``
    that of a rejected one; the other of the two is null.  A body ``[]`` keeps
    one row with neither.
    """
    judged = judged_elements(requests, keep_empty=True)
    accepted = F.col("verdict") == "accepted"
    name = F.when(accepted, trimmed_identifier("trip_id")).otherwise(F.col("verdict"))
    key = unique_key(F.col("received_at"), name, F.col("payload_id"), F.col("pos"), accepted)
    reason = F.col("verdict").alias("reason")
    return judged.select(
        "payload_id",
        "pos",
        "verdict",
        utc_date(F.col("received_at")).alias("ingest_date"),
        F.when(F.col("verdict").isNotNull(), key).alias("record_key"),
        F.when(accepted, F.struct(*normalised_event())).alias("event"),
        F.when(~accepted, F.struct(reason, *_envelope())).alias("envelope"),
    )


def contract_accepted(requests: DataFrame) -> DataFrame:
    """Contract-valid elements normalised to the 15-field event (times as instants)."""
    return accepted_from_judged(judged_elements(requests))


def contract_rejected(requests: DataFrame) -> DataFrame:
    """One dead-letter envelope per element failing the contract."""
    return rejected_from_judged(judged_elements(requests))


def stands_for_request() -> Column:
    """Whether a row is its request's first element, or its empty-list row."""
    return F.coalesce(F.col("pos"), F.lit(0)) == 0


def verdict_counts(judged: DataFrame, *keys: str, more: tuple[Column, ...] = ()) -> DataFrame:
    """Element counts by verdict over judged rows (``keep_empty`` rows count 0).

    ``more`` are further aggregates of the same groups.
    """
    v = F.col("verdict")
    return judged.groupBy(*keys).agg(
        F.count("pos").alias("received"),
        F.count(F.when(v == "accepted", 1)).alias("accepted"),
        F.count(F.when(v != "accepted", 1)).alias("rejected"),
        F.count(F.when(v == schema.REASON_MALFORMED, 1)).alias("malformed"),
        F.count(F.when(stands_for_request(), 1)).alias("requests"),
        *more,
    )


def receipts(elements: DataFrame) -> DataFrame:
    """Per request: element counts, and the keys of what was stored in the order received.

    ``elements`` are those of :func:`stored_elements`.
    """

    def keys(kept: Column) -> Column:
        placed = F.array_sort(F.collect_list(F.when(kept, F.struct("pos", "record_key"))))
        return F.transform(placed, lambda element: element["record_key"])

    accepted = F.col("verdict") == "accepted"
    more = (keys(accepted).alias("bronze_keys"), keys(~accepted).alias("dlq_keys"))
    return verdict_counts(elements, "payload_id", more=more).select(
        "payload_id", "received", "accepted", "rejected", "bronze_keys", "dlq_keys"
    )


def request_scoreboard(requests: DataFrame) -> DataFrame:
    """Per request: elements received, accepted and rejected ([] gives zeros)."""
    return verdict_counts(judged_elements(requests, keep_empty=True), "payload_id").select(
        "payload_id", "received", "accepted", "rejected"
    )


def ingest_scoreboard(requests: DataFrame) -> DataFrame:
    """Requests and elements received, accepted, rejected and malformed per source.

    Element rows are narrow by the time they are counted, and the count is a
    partial aggregation: each task ships one row per source to the exchange.
    """
    return verdict_counts(judged_elements(requests, keep_empty=True), "source").select(
        "source", "requests", "received", "accepted", "rejected", "malformed"
    )
