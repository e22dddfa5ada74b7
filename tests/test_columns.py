"""Column functions: timestamps, offsets, positional reading, labels and text casts."""

from datetime import date, datetime
from decimal import Decimal

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricegrid.functions import columns as C


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first().x


@pytest.mark.parametrize("text,expected", [
    ("2024-10-27T02:00:00.000+02:00", datetime(2024, 10, 27, 2)),
    ("2024-10-27T02:00:00.000+01:00", datetime(2024, 10, 27, 2)),
    ("2024-03-31T03:00:00Z", datetime(2024, 3, 31, 3)),
    ("2024-03-31T03:00:00-03:00", datetime(2024, 3, 31, 3)),
    ("2024-03-31T03:00:00", datetime(2024, 3, 31, 3)),
    ("2024-10-27T25:00:00.000+01:00", None),
    ("2024-10-27T24:00:00", None),
    ("2024-02-30T01:00:00", None),
    ("n/a", None),
    ("2024", None),
    (None, None),
])
def test_wall_clock(spark, text, expected):
    assert one(spark, C.wall_clock("t"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-10-27T02:00:00.000+02:00", 120), ("2024-10-27T02:00:00.000+01:00", 60),
    ("2024-10-27T02:00:00Z", 0), ("2024-10-27T02:00:00-03:00", -180),
    ("2024-10-27T02:00:00", None)])
def test_offset_minutes(spark, text, expected):
    assert one(spark, C.offset_minutes("t"), text) == expected


@pytest.mark.parametrize("text,day,hour", [
    ("2024-01-05T07:00:00", date(2024, 1, 5), 7),
    ("2024-01-05T25:00:00", date(2024, 1, 5), 25),
    ("2024-01-05", date(2024, 1, 5), 0),
    ("2024-01-05Txx:00", date(2024, 1, 5), None),
    ("2024-13-05T01:00", None, 1)])
def test_positional(spark, text, day, hour):
    assert one(spark, C.positional_date("t"), text) == day
    assert one(spark, C.positional_hour("t"), text) == hour


def test_hour_timestamp_and_key(spark):
    df = spark.createDataFrame([(date(2024, 3, 31), 2), (date(2024, 1, 5), 17)], "d date, h int")
    rows = df.select(C.hour_timestamp("d", "h").alias("ts"), C.hour_key("d", "h").alias("k")).collect()
    assert rows[0].ts == datetime(2024, 3, 31, 2) and rows[0].k == "2024-03-31-2"
    assert rows[1].k == "2024-01-05-17"


@pytest.mark.parametrize("cur,prev,expected", [
    (120.0, 100.0, 20.0), (50.0, -100.0, -150.0), (1.0, 0.0, None), (1.0, None, None)])
def test_pct_change(spark, cur, prev, expected):
    got = spark.createDataFrame([(cur, prev)], "c double, p double").select(
        C.pct_change("c", "p").alias("x")).first().x
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("value,decimals,label", [
    (52.4, 2, "52.40"), (0.125, 2, "0.13"), (2.675, 2, "2.68"), (33.25, 1, "33.3"),
    (-0.25, 1, "-0.3"), (None, 2, None)])
def test_round_label(spark, value, decimals, label):
    assert one(spark, C.round_label("t", decimals), value, "t double") == label


def test_hour_label(spark):
    assert one(spark, C.hour_label("t"), 7, "t int") == "07:00"


@pytest.mark.parametrize("text,expected", [
    ("-1.000005", Decimal("-1.00001")), (" 12.5 ", Decimal("12.50000")), ("NaN", None),
    ("", None), ("100000.5", None), ("99999.999994", Decimal("99999.99999")),
    ("abc", None), (None, None)])
def test_parse_price_decimal(spark, text, expected):
    assert one(spark, C.parse_price_decimal("t"), text) == expected


@pytest.mark.parametrize("text,expected", [
    (" 7", 7), ("23", 23), ("24", 24), ("-1", -1), ("7.5", None), ("", None), ("x", None)])
def test_parse_hour_text(spark, text, expected):
    assert one(spark, C.parse_hour_text("t"), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-05", date(2024, 1, 5)), (" 2024-01-05 ", date(2024, 1, 5)),
    ("05/01/2024", None), ("2024-1-5", None), ("2024-02-30", None), ("", None)])
def test_parse_iso_date_text(spark, text, expected):
    assert one(spark, C.parse_iso_date_text("t"), text) == expected


def test_weekday_names(spark):
    df = spark.createDataFrame([(date(2024, 1, 8),), (date(2024, 1, 14),)], "d date")
    rows = df.select(C.weekday_number("d").alias("n"), C.weekday_en("d").alias("en"),
                     C.weekday_es(C.weekday_number("d")).alias("es")).collect()
    assert (rows[0].n, rows[0].en, rows[0].es) == (0, "Monday", "Lunes")
    assert (rows[1].n, rows[1].en, rows[1].es) == (6, "Sunday", "Domingo")


def test_clean_price_reads_nan_as_null(spark):
    assert one(spark, C.clean_price("t"), float("nan"), "t double") is None
    assert one(spark, C.clean_price(F.col("t")), 3.5, "t double") == 3.5


def python_wall_clock(text):
    # The rule written with Python's parser: strip a trailing offset, then
    # read YYYY-MM-DDTHH:MM:SS with an optional fraction (microseconds kept).
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", text)
    if not m:
        return None
    try:
        base = datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(2) or ".")[1:7].ljust(6, "0")
    return base.replace(microsecond=int(frac))


stamps = st.builds(
    lambda y, mo, d, h, mi, s, frac, off: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{off}",
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
    st.integers(0, 59), st.integers(0, 59), st.sampled_from(["", ".000", ".5", ".123456"]),
    st.sampled_from(["", "Z", "+01:00", "+02:00", "-03:00", "+1:00"]))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(stamps, st.sampled_from(["n/a", "", "2024", "2024-10-27 02:00:00"])),
                min_size=1, max_size=30))
def test_wall_clock_matches_python_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(C.wall_clock("t").alias("x")).collect()]
    assert got == [python_wall_clock(t) for t in texts]
