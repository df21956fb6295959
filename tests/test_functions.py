"""Scalar rules: strict number parsing, empty text, case and province."""

from __future__ import annotations

import pytest

from tarmac.functions import (empty_to_null, null_default, parse_double, parse_int,
                              province_from_region, upper_text)

NUMBER_CASES = [
    ("12", 12, 12.0), ("+12", 12, 12.0), ("-007", -7, -7.0), (" 12", None, None),
    ("12 ", None, None), ("12.7", None, 12.7), (".5", None, 0.5), ("5.", None, 5.0),
    ("1e3", None, 1000.0), ("1.5d", None, None), ("1e999", None, None),
    ("9223372036854775808", None, 9.223372036854776e18), ("abc", None, None),
    ("", None, None), ("NaN", None, None), ("Infinity", None, None), ("1,5", None, None),
    ("12\n", None, None), (None, None, None),
]


def test_number_parsing(spark):
    df = spark.createDataFrame([(c[0],) for c in NUMBER_CASES], "s string")
    got = {r["s"]: (r["i"], r["d"]) for r in
           df.select("s", parse_int("s").alias("i"), parse_double("s").alias("d")).collect()}
    for text, as_int, as_double in NUMBER_CASES:
        assert got[text] == (as_int, as_double), text


PROVINCE_CASES = [
    ("US", "US-PA", "PA"), ("ca", "ca-on", "ON"), ("US", "US-U-A", "U-A"),
    ("US", "GB-ENG", "ENG"), ("USA", "US-PA", "A"), ("US", "US-", None),
    ("", "US-PA", None), ("US", "", None), (None, "US-PA", None), ("US", None, None),
]


def test_province_from_region(spark):
    df = spark.createDataFrame(PROVINCE_CASES, "country string, region string, want string")
    rows = df.select("want", province_from_region("region", "country").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_empty_to_null_and_default(spark):
    df = spark.createDataFrame([("",), (" ",), ("a",), (None,)], "s string")
    rows = df.select(empty_to_null("s").alias("e"), null_default("s").alias("d")).collect()
    assert [r["e"] for r in rows] == [None, " ", "a", None]
    assert [r["d"] for r in rows] == ["", " ", "a", " "]


@pytest.mark.parametrize("text,want", [
    ("straße", "STRAßE"), ("ﬁeld", "ﬁELD"), ("ᾳ", "ᾼ"), ("øresund ß ﬂ x", "ØRESUND ß ﬂ X"),
    ("café", "CAFÉ"), ("", ""), ("a😀b", "A😀B"), (None, None),
])
def test_upper_text_is_one_character_at_a_time(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(upper_text("s")).first()[0]
    assert got == want


def test_upper_text_is_idempotent(spark):
    df = spark.createDataFrame([("straße ﬁ ᾳ abc",)], "s string")
    once = df.select(upper_text("s").alias("s"))
    assert once.select(upper_text("s")).first()[0] == once.first()[0]


def test_parsing_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "s string").select(
        parse_int("s"), parse_double("s"), upper_text("s"), province_from_region("s", "s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
