"""Tests for parsing Brazilian-formatted numbers."""

import math

import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from cotalake.functions.numbers import (
    grouped_percent,
    lenient_number,
    signed_log,
    strict_number,
    ungrouped_percent,
    whole_number,
)
from tests import brute_force
from tests.comparing import assert_same_rows

NUMBER_PARSERS = (lenient_number, strict_number, grouped_percent, ungrouped_percent)
PARSE_CASES = [
    ("1.234,56", 1234.56, 1234.56, 12.3456, None),
    ("8,50%", 8.5, None, 0.085, 0.085),
    ("8,50 %", 8.5, None, 0.085, 0.085),
    ("-0,75%", -0.75, None, -0.0075, -0.0075),
    ("1.234,56%", 1234.56, None, 12.3456, None),
    ("1.000.000", 1e6, 1e6, 1e4, None),
    ("10.5", 105.0, 105.0, 1.05, 0.105),
    ("\t\xa07,0\n", 7.0, 7.0, 0.07, 0.07),
    ("1e3", 1000.0, 1000.0, 10.0, 10.0),
    *(
        (text, None, None, None, None)
        for text in ("-", "12d", "1,2,3", "", "nan", "-1e999", None)
    ),
]


def texts(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], "text string"
    ).coalesce(1)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_handle_each_number_format(spark, settings, ansi):
    with settings({"spark.sql.ansi.enabled": ansi}):
        input_df = texts(spark, [row[0] for row in PARSE_CASES])
        assert_same_rows(
            input_df.select(
                "text", *(parser(F.col("text")) for parser in NUMBER_PARSERS)
            ),
            PARSE_CASES,
        )


@examples(max_examples=8, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("0123456789.,%+-eEd \xa0\n", max_size=7), min_size=60
    )
)
def test_parsers_match_python_reference(spark, values):
    parsed_df = texts(spark, values).select(
        "text", lenient_number(F.col("text")), strict_number(F.col("text"))
    )
    expected = [
        (text, brute_force.number(text), brute_force.number(text, "."))
        for text in values
    ]
    assert_same_rows(parsed_df, expected)


def test_whole_number_parses_only_exact_64_bit_integers(spark):
    expected = [
        ("1.200", 1200),
        ("12,00", 12),
        ("1,5e1", 15),
        ("-0", 0),
        ("9.223.372.036.854.775.807", 2**63 - 1),
        ("-9223372036854775808", -(2**63)),
        *(
            (text, None)
            for text in ("9223372036854775808", "12,5", "1e-30", "1e999999999", "3%")
        ),
    ]
    parsed_df = texts(spark, dict(expected)).select("text", whole_number(F.col("text")))
    assert_same_rows(parsed_df, expected)


def test_rejects_very_long_invalid_cell_in_linear_time(spark):
    input_df = texts(spark, ["1" * 1_000_000 + "x"])
    assert input_df.select(lenient_number(F.col("text"))).first()[0] is None


def test_signed_log_preserves_precision_at_large_magnitudes(spark):
    values = [-1e300, -1e12, -2.5, 0.0, 2.5, 1e12, 1e300]
    input_df = spark.createDataFrame([(value,) for value in values], "x double")
    assert_same_rows(
        input_df.select(signed_log(F.col("x"))), [(math.asinh(x),) for x in values]
    )
