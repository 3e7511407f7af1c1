"""Typing text values: what parses, what becomes NULL, and the quarantine list."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.functions import text
from tillroll.operators import profiling


def _one(spark, expr, value, dtype=T.StringType()):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("12", 12),
        (" 12 ", 12),
        ("\t-3.7 ", -3),
        ("3.7", 3),
        ("100321.0", 100321),
        ("+5e2", 500),
        ("1,204.50", None),
        ("twelve", None),
        ("n/a", None),
        ("", None),
        ("nan", None),
        ("99999999999", None),
        (None, None),
    ],
)
def test_integral_text(spark, value, expected):
    assert _one(spark, lambda c: text.parse_integral_text(c, T.IntegerType()), value) == expected


def test_big_ids_keep_every_digit(spark):
    assert _one(spark, lambda c: text.parse_integral_text(c, T.LongType()), "9007199254740993") == 9007199254740993


@pytest.mark.parametrize(
    "value, expected",
    [("20853", 20853.0), (" 1.5 ", 1.5), ("-.25", -0.25), ("1e3", 1000.0), ("Infinity", None),
     ("1.5d", None), ("1,204.50", None), ("", None), ("NULL", None)],
)
def test_decimal_text(spark, value, expected):
    assert _one(spark, text.parse_decimal_text, value) == expected


@pytest.mark.parametrize("value", ["nan", "NaN", " NAN "])
def test_decimal_nan(spark, value):
    assert math.isnan(_one(spark, text.parse_decimal_text, value))


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2024-03-01 10:30:05", datetime.datetime(2024, 3, 1, 10, 30, 5)),
        ("2024-03-01T10:30:05", datetime.datetime(2024, 3, 1, 10, 30, 5)),
        ("2024-03-01 10:30:05.25", datetime.datetime(2024, 3, 1, 10, 30, 5, 250000)),
        ("2024-03-01 10:30:05.1234567", None),
        ("2024-13-01 10:30:05", None),
        ("03/01/2024 10:30", None),
        ("10:30:05", None),
        (" 2024-03-01 10:30:05", None),
        ("", None),
    ],
)
def test_timestamp_text(spark, value, expected):
    assert _one(spark, text.parse_timestamp_text, value) == expected


@pytest.mark.parametrize(
    "value, expected",
    [
        ("10:30:05", datetime.datetime(2024, 12, 31, 10, 30, 5)),
        ("24:00:00", None),
        ("2024-03-01 10:30:05", datetime.datetime(2024, 3, 1, 10, 30, 5)),
        (" 10:30:05", None),
        ("NULL", None),
    ],
)
def test_anchored_timestamp(spark, value, expected):
    assert _one(spark, lambda c: text.anchored_timestamp(c, "2024-12-31"), value) == expected


def _text_frame(spark, rows):
    return spark.createDataFrame(rows, S.TEXT_EXPORT_SCHEMA)


def test_null_nan_counts_trims_and_ignores_markers(spark):
    row = ["x"] * 11
    row[8], row[9], row[10] = " NaN ", "n/a", None
    other = ["x"] * 11
    other[8] = ""
    out = profiling.null_nan_counts(_text_frame(spark, [tuple(row) + ("f", 1), tuple(other) + ("f", 2)])).first()
    assert (out["price"], out["quantity"], out["total_amount"], out["city"]) == (1, 0, 1, 0)


def test_missing_value_profile_rules(spark):
    from rows import frame, txn

    rows = [txn(city=" "), txn(city="null"), txn(city=""), txn(city="NULL"), txn(price=float("nan"), timestamp=None)]
    out = {r["column_name"]: r["missing"] for r in profiling.missing_value_profile(frame(spark, rows)).collect()}
    assert out["city"] == 2 and out["price"] == 1 and out["timestamp"] == 1 and out["quantity"] == 0
    assert len(out) == 11


def test_a_line_break_at_the_end_is_not_part_of_a_value(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "v string")
    parsed = rows.select(text.parse_timestamp_text(F.col("v")).isNull().alias("rejected")).collect()
    assert [r["rejected"] for r in parsed] == [True, False]
