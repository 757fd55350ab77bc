"""Column functions: wall-clock parsing, durations, ages, labels and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinlake.functions import (
    age_group,
    age_years,
    gender_display,
    half_up_mean,
    half_up_pct,
    is_active,
    minutes_between,
    parse_birth_date,
    parse_wall_clock,
    reference_id,
    utc_date,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2023-03-12T01:30:00-05:00", dt.datetime(2023, 3, 12, 1, 30)),
    ("2023-03-12T03:30:00-04:00", dt.datetime(2023, 3, 12, 3, 30)),
    ("2023-05-01T00:15:00Z", dt.datetime(2023, 5, 1, 0, 15)),
    ("2023-05-01T00:15:00.000+01:00", dt.datetime(2023, 5, 1, 0, 15)),
    ("2023-05-01T00:15:00", dt.datetime(2023, 5, 1, 0, 15)),
    ("2023-02-30T10:00:00Z", None),
    ("2023-05-01", None),
    ("not a time", None),
    (None, None),
])
def test_parse_wall_clock(spark, text, expected):
    assert _one(spark, parse_wall_clock(F.col("v")), text) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_and_minutes_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2023-03-12T01:30:00-05:00", "2023-03-12T03:30:00-04:00")],
                                   "s string, e string")
        r = df.select(parse_wall_clock("s").alias("s"),
                      minutes_between(parse_wall_clock("s"), parse_wall_clock("e")).alias("m")
                      ).first()
        assert r["s"] == dt.datetime(2023, 3, 12, 1, 30)
        assert r["m"] == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("s,e,minutes", [
    ("2023-01-01T10:00:59-05:00", "2023-01-02T10:01:01-05:00", 1441),
    ("2023-02-01T09:00:00-05:00", "2023-02-01T10:00:00-05:00", 60),
    ("2023-05-01T10:00:59Z", "2023-05-01T10:01:01Z", 1),
    ("2023-05-01T10:30:00Z", "2023-05-01T10:00:00Z", -30),
    ("2023-05-01T10:30:00Z", None, None),
])
def test_minutes_between(spark, s, e, minutes):
    df = spark.createDataFrame([(s, e)], "s string, e string")
    r = df.select(minutes_between(parse_wall_clock("s"), parse_wall_clock("e")).alias("m")).first()
    assert r["m"] == minutes


@pytest.mark.parametrize("text,expected", [
    ("1980-05-17", dt.date(1980, 5, 17)), ("1980", dt.date(1980, 1, 1)),
    ("1980-05", dt.date(1980, 5, 1)), ("1985-02-30", None), ("unknown", None),
    ("31/12/1979", None), (" 1980-05-17", None), (None, None),
])
def test_parse_birth_date(spark, text, expected):
    assert _one(spark, parse_birth_date(F.col("v")), text) == expected


def test_age_counts_calendar_years(spark):
    df = spark.createDataFrame([(dt.date(2006, 12, 31),), (None,)], "b date")
    got = [r["a"] for r in df.select(age_years("b", F.lit(dt.date(2024, 1, 1))).alias("a"))
           .collect()]
    assert got == [18, None]


@pytest.mark.parametrize("age,label", [(0, "0-17"), (17, "0-17"), (18, "18-34"), (49, "35-49"),
                                       (64, "50-64"), (65, "65+"), (None, "65+")])
def test_age_group(spark, age, label):
    assert _one(spark, age_group(F.col("v")), age, "v long") == label


@pytest.mark.parametrize("g,label", [("male", "Male"), ("female", "Female"), ("Male", "Other"),
                                     (" female", "Other"), ("F", "Other"), (None, "Other")])
def test_gender_display(spark, g, label):
    assert _one(spark, gender_display(F.col("v")), g) == label


@pytest.mark.parametrize("s,flag", [("active", True), ("Active", False), ("active ", False),
                                    ("stopped", False), (None, False)])
def test_is_active(spark, s, flag):
    assert _one(spark, is_active(F.col("v")), s) is flag


@pytest.mark.parametrize("n,d,pct", [(201, 20000, 1.01), (1, 3, 33.33), (2, 3, 66.67),
                                     (1, 8, 12.5), (1, 0, None), (0, 5, 0.0), (5, 5, 100.0),
                                     (1, 200000, 0.0), (1, 2000, 0.05)])
def test_half_up_pct_is_exact(spark, n, d, pct):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(half_up_pct("n", "d").alias("p")).first()["p"] == pct


@pytest.mark.parametrize("s,c,mean", [(1501, 2, 750.5), (-5, 2, -2.5), (-1, 3, -0.33),
                                      (2, 3, 0.67), (10, 0, None)])
def test_half_up_mean(spark, s, c, mean):
    df = spark.createDataFrame([(s, c)], "s long, c long")
    assert df.select(half_up_mean("s", "c").alias("m")).first()["m"] == mean


@pytest.mark.parametrize("ref,expected", [("urn:uuid:a", "a"), ("Patient/a", "Patient/a"),
                                          ("a", "a"), (None, None)])
def test_reference_id(spark, ref, expected):
    assert _one(spark, reference_id(F.col("v")), ref) == expected


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 2, 1, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t").alias("d")).first()["d"] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
