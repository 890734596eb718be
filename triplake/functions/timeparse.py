"""ISO 8601 parsing to instants and UTC rendering, independent of session zone.

Text is first checked against a strict pattern, then normalised so that it
always carries an explicit offset (no offset means UTC) and cast with
``try_cast``, which also rejects impossible calendar dates such as Feb 30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bronze stores YYYY-MM-DDTHH:MM:SS[.fraction][Z|+HH:MM|-HH:MM].
BRONZE_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# The gate is more lenient: a bare date; or date, then T/t/space, then HH:MM,
# optional :SS and fraction, then optional Z/z/+HH:MM/-HH:MM.
GATE_ISO = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[Tt ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?([Zz]|[+-]\d{2}:\d{2})?)?\z"
)
# Unix epoch as a numeric string: optional sign, digits, optional fraction.
EPOCH_TEXT = r"^[+-]?\d+(\.\d+)?\z"
# Epoch values above this magnitude are milliseconds, below it seconds.
EPOCH_MILLIS_ABOVE = 2e10


def _has_offset(col: Column) -> Column:
    return col.rlike(r"(Z|[+-]\d{2}:\d{2})\z")


def parse_iso_instant(col: Column) -> Column:
    """Strict Bronze ISO text to a timestamp; anything else gives null."""
    norm = F.when(_has_offset(col), col).otherwise(F.concat(col, F.lit("Z")))
    return F.when(col.rlike(BRONZE_ISO), norm.try_cast("timestamp"))


def parse_gate_datetime_text(col: Column) -> Column:
    """Lenient gate datetime text to a timestamp; null when it does not parse."""
    date = F.regexp_extract(col, GATE_ISO, 1)
    hm = F.regexp_extract(col, GATE_ISO, 2)
    sec = F.regexp_extract(col, GATE_ISO, 3)
    off = F.upper(F.regexp_extract(col, GATE_ISO, 4))
    norm = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(off == "", F.lit("Z")).otherwise(off),
    )
    return F.when(col.rlike(GATE_ISO), norm.try_cast("timestamp"))


def epoch_to_instant(num_text: Column) -> Column:
    """Unix seconds (or milliseconds above 2e10 in magnitude) to a timestamp."""
    v = num_text.try_cast("decimal(38,9)")
    seconds = F.when(F.abs(v) > F.lit(EPOCH_MILLIS_ABOVE), v / F.lit(1000)).otherwise(v)
    micros = F.floor(seconds * F.lit(1000000)).try_cast("bigint")
    # Keep to the years 0001..9999 that a timestamp can hold.
    ok = micros.between(F.lit(-62135596800000000), F.lit(253402300799999999))
    return F.when(ok, F.timestamp_micros(micros))


def seconds_between(end: Column, start: Column) -> Column:
    """end - start in seconds, each instant first cut to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0..23) of an instant."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def instant_to_text(ts: Column) -> Column:
    """UTC text yyyy-MM-dd HH:mm:ss, plus '.' and the fraction without
    trailing zeros when it is non-zero; null stays null."""
    secs = F.unix_seconds(ts)
    micros = F.unix_micros(ts) - secs * F.lit(1000000)
    day = utc_date(ts)
    sod = F.pmod(secs, F.lit(86400))
    hms = F.format_string(
        "%02d:%02d:%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )
    frac = F.regexp_replace(F.format_string("%06d", micros), "0+$", "")
    base = F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), hms)
    return F.when(
        ts.isNotNull(),
        F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac)),
    )
