import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from areapulse.functions import (
    blank,
    bucket_right_closed,
    lenient_flag,
    month_from_text,
    parse_incident_time,
    text_blank,
    trimmed_int,
    unit_hash,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("01/02/2015 01:00:00 PM", datetime.datetime(2015, 1, 2, 13, 0, 0)),
        ("01/02/2015 11:00:00 AM", datetime.datetime(2015, 1, 2, 11, 0, 0)),
        ("03/04/2010 12:30:00 AM", datetime.datetime(2010, 3, 4, 0, 30, 0)),
        ("03/04/2010 12:30:00 PM", datetime.datetime(2010, 3, 4, 12, 30, 0)),
        ("02/29/2012 11:59:59 PM", datetime.datetime(2012, 2, 29, 23, 59, 59)),
        ("02/30/2013 01:00:00 AM", None),
        ("13/01/2013 01:00:00 AM", None),
        ("01/01/2013 00:10:00 AM", None),
        ("01/01/2013 13:10:00 PM", None),
        ("01/01/2013 01:10:60 PM", None),
        ("1/05/2013 01:00:00 PM", None),
        ("2013-01-05T13:00:00", None),
        ("01/05/2013 01:00:00 pm", None),
        ("01/05/2013 01:00:00 PM ", None),
        (None, None),
    ],
)
def test_parse_incident_time(spark, text, expected):
    assert _one(spark, parse_incident_time, text) == expected


def test_parse_is_a_time_without_zone(spark):
    df = spark.createDataFrame([("01/02/2015 01:00:00 PM",)], "v string").select(parse_incident_time("v").alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


@pytest.mark.parametrize("count, level", [(0, 0), (100, 0), (101, 1), (200, 1), (201, 2), (400, 2),
                                          (401, 3), (800, 3), (801, 4), (None, None)])
def test_bucket_right_closed(spark, count, level):
    got = _one(spark, lambda c: bucket_right_closed(c, [100, 200, 400, 800]), count, "v long")
    assert got == level


def test_unit_hash_matches_md5_rule(spark):
    df = spark.createDataFrame([(7, 2013, 1)], "area int, year int, month int")
    got = df.select(unit_hash(42, "area", "year", "month").alias("h")).first()["h"]
    want = int(hashlib.md5(b"42|7|2013|1").hexdigest()[:8], 16) / 2**32
    assert got == pytest.approx(want, abs=0)


@pytest.mark.parametrize("text, want", [("03/01/2013 ...", 3), ("12/...", 12), ("1/05/2013", None),
                                        ("2013-01-05T10:00:00", None), ("00/01/2013", None), (None, None)])
def test_month_from_text(spark, text, want):
    assert _one(spark, month_from_text, text) == want


@pytest.mark.parametrize("text, want", [(None, True), ("", True), ("   ", True), ("\t", False), ("7", False)])
def test_blank(spark, text, want):
    assert _one(spark, blank, text) is want


@pytest.mark.parametrize("text, want", [("", True), (" \t\r\n", True), (" ", False), ("x", False)])
def test_text_blank(spark, text, want):
    assert _one(spark, text_blank, text) is want


@pytest.mark.parametrize("text, want", [(" 07 ", 7), ("0721", 721), ("08A", None), (" ", None), (None, None)])
def test_trimmed_int(spark, text, want):
    assert _one(spark, trimmed_int, text) == want


@pytest.mark.parametrize("text, want", [("true", True), (" FALSE ", False), ("True", True), (" ", None),
                                        ("yes", None), (None, None)])
def test_lenient_flag(spark, text, want):
    assert _one(spark, lenient_flag, text) == want


def test_month_start_and_shift(spark):
    from areapulse.functions import month_start, shift_months

    df = spark.createDataFrame([(2013, 1), (2013, 13), (None, 2)], "y int, m int")
    got = [r.d for r in df.select(shift_months(month_start("y", "m"), -12).alias("d")).collect()]
    assert got == [datetime.date(2012, 1, 1), None, None]


def test_panels_sort_by_number(spark):
    from areapulse.operators.rankings import sort_panel

    df = spark.createDataFrame([(10, 2013, 1), (2, 2013, 1), (3, 2012, 5)], "area int, year int, month int")
    assert [r.area for r in sort_panel(df).collect()] == [3, 2, 10]


def test_correlation_of_a_constant_measure_is_null(spark, scratch):
    # Made-up tables: every area has the same income, so its correlation is undefined.
    import os

    from areapulse.plans.reports import measure_count_correlation
    from areapulse.sources import CENSUS_SCHEMA, HEALTH_SCHEMA, INCIDENT_SCHEMA
    from rows import incident

    data = os.path.join(scratch, "data")
    rows = [incident(i, community=str(1 + i % 3), year="2005", date="01/05/2005 10:00:00 AM") for i in range(7)]
    spark.createDataFrame(rows, INCIDENT_SCHEMA).write.parquet(os.path.join(data, "incidents.parquet"))
    census = [(str(a), f"A{a}", str(a), "1.0", "2.0", "3.0", "4.0", "500", str(10 * a)) for a in (1, 2, 3)]
    spark.createDataFrame(census, CENSUS_SCHEMA).write.parquet(os.path.join(data, "census_areas.parquet"))
    health = [(str(a), f"A{a}", str(a), "", None, None, None, None) for a in (1, 2, 3)]
    spark.createDataFrame(health, HEALTH_SCHEMA).write.parquet(os.path.join(data, "health_areas.parquet"))
    got = {(r.year, r.measure): r for r in measure_count_correlation(spark, data).collect()}
    assert got[(2005, "per_capita_income")].r is None
    assert got[(2005, "fertility_rate")].areas == 0 and got[(2005, "fertility_rate")].r is None
    assert got[(2005, "housing_crowd")].r is not None
    assert got[(2001, "housing_crowd")].r is None


def test_parse_matches_python_on_generated_text(spark):
    import random
    import re

    rng = random.Random(7)

    def field(width, hi):
        return str(rng.randint(0, hi)).zfill(width) if rng.random() < 0.95 else str(rng.randint(0, hi))

    texts = []
    for _ in range(3000):
        t = f"{field(2, 13)}/{field(2, 32)}/{field(4, 2030)} {field(2, 13)}:{field(2, 60)}:{field(2, 60)} "
        t += rng.choice(["AM", "PM", "am", "XM"])
        texts.append(t)
    layout = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M")

    def expected(t):
        if not layout.fullmatch(t):
            return None
        try:
            return datetime.datetime.strptime(t, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r.v: r.t for r in df.select("v", parse_incident_time("v").alias("t")).collect()}
    for t in texts:
        if t[6:10] == "0000":
            continue  # year zero has no Python datetime to compare with
        assert got[t] == expected(t), t
