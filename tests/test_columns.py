"""Column expressions on made-up edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rawtally.functions import (
    code_points,
    csv_field_count,
    csv_fields,
    gender_labels,
    is_digits_int32,
    is_int32,
    jtrim,
    packed_values,
    parses_decimal,
    trimmed_fields,
    unquote,
    words,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "value,expected",
    [("5", True), ("+5", True), ("-0", True), ("007", True), ("2147483647", True), ("2147483648", False),
     ("-2147483648", True), ("1.0", False), ("", False), ("x5", False), ("1_000", False), ("4294967299", False)],
)
def test_is_int32(spark, value, expected):
    assert one(spark, is_int32, value) is expected


@pytest.mark.parametrize("value,expected", [("020", True), ("+21", False), ("-1", False), ("2O", False), ("4294967299", False)])
def test_age_digits(spark, value, expected):
    assert one(spark, is_digits_int32, value) is expected


def test_trim_removes_control_characters(spark):
    assert one(spark, jtrim, "\t\x01 Ohio \n") == "Ohio"
    assert one(spark, jtrim, " Ohio") == " Ohio"
    assert one(spark, unquote, ' "Ohio" ') == "Ohio"


@pytest.mark.parametrize(
    "value,expected",
    [("0::Handgun||1::Rifle", ["Handgun", "Rifle"]), ("0::", []), ("0::a::b", []), ("::x", ["x"]), ("0::x::", ["x"]),
     ("0:Handgun|1:Rifle", []), ("0:: Rifle ||3::", [" Rifle "]), ("", []), ("0::a||0::a", ["a", "a"])],
)
def test_packed_values(spark, value, expected):
    assert one(spark, packed_values, value) == expected


def test_gender_labels(spark):
    assert one(spark, gender_labels, "0::Male||1::Female||2::Unknown||3::female") == ["Male", "Female"]


@pytest.mark.parametrize(
    "line,expected",
    [("a,b", ["a", "b"]), ("a,", ["a", ""]), ("", [""]), (",", ["", ""]), ('"x,y",z', ["x,y", "z"]),
     ('"a ""q"" b",,"",x', ['a "q" b', "", "", "x"]), ('1,"Unit 5, rear",3', ["1", "Unit 5, rear", "3"])],
)
def test_csv_fields(spark, line, expected):
    assert one(spark, csv_fields, line) == expected
    assert one(spark, csv_field_count, line) == len(expected)


def test_trimmed_fields_drop_trailing_empties(spark):
    assert one(spark, trimmed_fields, "a,b,,,") == ["a", "b"]
    assert one(spark, trimmed_fields, ",,x,") == ["", "", "x"]


@pytest.mark.parametrize("value,expected", [("18.5", True), (" -2 ", True), ("1e3", True), (".5", True), ("NaN", True),
                                            ('"18', False), ("", False), ("abc", False), ("1,5", False)])
def test_parses_decimal(spark, value, expected):
    assert one(spark, parses_decimal, value) is expected


def test_casefold(spark):
    from rawtally.functions import casefold

    for value in ("Straße", "STRASSE", "strasse", "ΣΊΣΥΦΟΣ"):
        assert one(spark, casefold, value) == value.casefold()


def test_words_and_code_points(spark):
    assert one(spark, words, "It's a Straße -- x-ray 2nd") == ["IT", "S", "A", "STRASSE", "--", "X-RAY", "ND"]
    assert one(spark, code_points, "a😀\tb") == ["a", "😀", "\t", "b"]
    assert one(spark, code_points, "") == [""]
