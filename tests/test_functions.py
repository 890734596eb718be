"""Column helpers checked against exact Python arithmetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from triplake.functions.text import case_fold
from triplake import session
from triplake.functions.numeric import delay_minutes_from_seconds, round_ratio2
from triplake.functions.timeparse import instant_to_text, parse_iso_instant, utc_date


def _half_up(num: int, den: int) -> float:
    return float((Decimal(num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round_ratio_matches_decimal_half_up(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(2000)]
    # exact ties: numerators that land on .xx5
    pairs += [(2 * k + 1, 200) for k in range(-50, 50)] + [(0, 7), (-1, 200), (1, 200)]
    df = spark.createDataFrame(pairs, "num bigint, den bigint")
    got = df.select("num", "den", round_ratio2(F.col("num"), F.col("den")).alias("r")).collect()
    for r in got:
        assert r["r"] == _half_up(r["num"], r["den"]), (r["num"], r["den"], r["r"])


def test_delay_minutes_matches_decimal_half_up(spark):
    secs = list(range(-7200, 36001, 7)) + [299, 300, 301, -301, 0]
    df = spark.createDataFrame([(s,) for s in secs], "s bigint")
    for r in df.select("s", delay_minutes_from_seconds(F.col("s")).alias("m")).collect():
        assert r["m"] == _half_up(r["s"], 60), (r["s"], r["m"])


def test_iso_parsing_and_utc_rendering(spark):
    session.prepare(spark)
    rows = [
        ("2024-09-21T10:41:05+02:00", "2024-09-21 08:41:05"),
        ("2024-10-27T08:00:00", "2024-10-27 08:00:00"),
        ("2024-09-21T23:59:59.123400Z", "2024-09-21 23:59:59.1234"),
        ("2024-09-21T00:30:00-01:30", "2024-09-21 02:00:00"),
        ("2024-02-30T00:00:00Z", None),
        ("2024-09-21 10:41:05", None),
        ("10:41:05", None),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "s string, want string")
    out = df.select("want", instant_to_text(parse_iso_instant(F.col("s"))).alias("got")).collect()
    assert [r["got"] for r in out] == [r["want"] for r in out]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2024, 9, 21, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 9, 21)
    finally:
        session.prepare(spark)


def test_case_folding_equals_the_full_one(spark):
    names = ["ΟΔΟΣ", "οδοσ", "οδος", "STRAẞE", "straße", "ﬁn", "ılık", "İzmir", "I", "Éa", "ſ", "ŉ", None, ""]
    names += [chr(i) for i in [*range(32, 0x180), *range(0x391, 0x3CA), *range(0x410, 0x450)]]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    found = rows.select("name", case_fold(F.col("name")).alias("folded")).collect()
    assert [(r.name, r.folded) for r in found if r.folded != (r.name and r.name.casefold())] == []
