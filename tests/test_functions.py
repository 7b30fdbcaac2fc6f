"""Tests for the timestamp, numeric, JSON and statistical distribution column expressions."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from liftlab.functions.distributions import (
    normal_p_value,
    student_critical_value,
    student_p_value,
)
from liftlab.functions.json_text import field_types, parse_document
from liftlab.functions.numbers import parse_number, round_metric
from liftlab.functions.times import parse_timestamp, to_week_start
from tests.support import make_df


def evaluate_column(spark, column, inputs, schema="text string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = (
        make_df(spark, rows, schema).select(column).toArrow().column(0).to_pylist()
    )
    return dict(zip(inputs, results))


def approx_values(expected, tolerance):
    return {
        key: None if value is None else pytest.approx(value, rel=tolerance)
        for key, value in expected.items()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_timestamp_ignores_session_time_zone_and_ansi_mode(
    spark, settings, zone, ansi
):
    settings({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    expected = {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05T18:22": datetime(2024, 1, 5, 18, 22),
        "2024-01-05T18:22Z": datetime(2024, 1, 5, 18, 22),
        "2024-01-05 18:22:31": datetime(2024, 1, 5, 18, 22, 31),
        "2024-01-05T18:22:31.123456789Z": datetime(2024, 1, 5, 18, 22, 31, 123456),
        "2024-01-05T22:22:31-03:00": datetime(2024, 1, 6, 1, 22, 31),
        "2024-01-05T18:22+0530": datetime(2024, 1, 5, 12, 52),
        "2024-01-05 18:22:31.5+01": datetime(2024, 1, 5, 17, 22, 31, 500000),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [None, "", "2024", "18:22", "now", "2024-1-5", "2023-02-29", "0000-01-01"]
    invalid += [
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T25:00",
        "2024-01-05T10:00 CET",
    ]
    expected.update(dict.fromkeys(invalid))
    assert evaluate_column(spark, parse_timestamp("text"), list(expected)) == expected


def test_weeks_start_on_monday_in_utc(spark):
    expected = {
        datetime(2024, 1, 7, 23, 59, 59): date(2024, 1, 1),
        datetime(2024, 1, 8): date(2024, 1, 8),
        datetime(1970, 1, 1): date(1969, 12, 29),
        None: None,
    }
    assert (
        evaluate_column(
            spark, to_week_start("time"), list(expected), "time timestamp_ntz"
        )
        == expected
    )


def test_parse_number_accepts_only_decimal_strings(spark):
    expected = {"2": 2.0, "-2.5": -2.5, ".5": 0.5, "1e3": 1000.0}
    expected.update(
        dict.fromkeys([None, "", "1,5", "two", "NaN", "Infinity", "2d", "0x10", " 2"])
    )
    assert (
        evaluate_column(spark, parse_number(F.col("text")), list(expected)) == expected
    )


def test_round_metric_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {
        0.000625: 0.00063,
        12.345624999999998: 12.34563,
        -1.000005: -1.00001,
        1.0000049: 1,
    }
    assert (
        evaluate_column(spark, round_metric("x"), list(expected), "x double")
        == expected
    )


def test_parse_document_requires_single_complete_json_value(spark):
    expected = {"[1, 2]": [1, 2], " [\n] ": []}
    invalid = [
        None,
        "",
        "[1",
        "[1]]",
        "[1] x",
        "[1],[2]",
        "[1],null",
        "[1,]",
        "null",
        "{}",
        "[01]",
    ]
    expected.update(dict.fromkeys(invalid))
    assert (
        evaluate_column(spark, parse_document("text", "array<int>"), list(expected))
        == expected
    )


def test_field_types_distinguishes_quoted_strings_from_other_json_types(spark):
    line = r'{"a":"1","b":1.5,"c":"{\"x\":1}","d":{"x":1,"x":2},"e\"":[],"f":"","b":null,"g":true}'
    actual = evaluate_column(spark, field_types("text"), [line, "[1]", line[:-9], "{}"])
    assert {field["field_name"]: field["json_type"] for field in actual[line]} == {
        "a": "string",
        "b": "null",
        "c": "string",
        "d": "object",
        'e"': "array",
        "f": "string",
        "g": "boolean",
    }
    assert (actual["[1]"], actual[line[:-9]], actual["{}"]) == (None, None, [])


def test_student_p_value_matches_closed_forms(spark):
    expected = {(math.inf, 3.0): 0, (-math.inf, 1e9): 0, (None, 3.0): None}
    for t in (0.0, 1e-6, -0.7, 1.0, 3.0, 40.0):
        expected[t, 1.0] = 1 - 2 * math.atan(abs(t)) / math.pi
        expected[t, 2.0] = 1 - abs(t) / math.sqrt(2 + t * t)
        expected[t, 1e15] = math.erfc(abs(t) / math.sqrt(2))
    actual = evaluate_column(
        spark, student_p_value("t", "dof"), list(expected), "t double, dof double"
    )
    assert actual == approx_values(expected, 1e-10)


def test_student_p_value_is_continuous_at_approximation_threshold(spark):
    points = [(t, dof) for t in (0.5, 2.0, 6.0) for dof in (999_999.999, 1e6)]
    actual = list(
        evaluate_column(
            spark, student_p_value("t", "d"), points, "t double, d double"
        ).values()
    )
    assert actual[0::2] == pytest.approx(actual[1::2], rel=1e-8, abs=0)


def test_student_critical_value_matches_t_table(spark):
    expected = {
        1.0: 12.7062047,
        2.0: 4.3026527,
        10.0: 2.2281389,
        1e10: 1.959964,
        None: None,
    }
    actual = evaluate_column(
        spark, student_critical_value("dof", 0.05), list(expected), "dof double"
    )
    assert actual == approx_values(expected, 1e-7)


def test_normal_p_value_matches_known_values(spark):
    expected = {0.0: 1.0, -1.959964: 0.05, None: None}
    actual = evaluate_column(spark, normal_p_value("z"), list(expected), "z double")
    assert actual == approx_values(expected, 1e-6)
