"""Tests for the scalar SQL expressions, using hand-picked edge cases and generated inputs."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hearthroll.functions import indicators, numbers, text, times
from hearthroll.functions.sql import literal
from tests import plain_values

few_large_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)

NUMBER_LIKE = r" ?[+-]?[019]{0,20}\.?[005]{0,4}([eE][+-]?[012]{1,2})?[ d]?"
DATE_LIKE = r"(202[46]-[01][0-3]-[0-3][019]|[01]?[0-3]/[0-3]?[019]/202[46])"
CLOCK_LIKE = r"([ T][012]?[0-4]:[056]0(:[056]9(\.5)?)?( [AP]M)?)?"


def evaluate_expression(spark, expression, values, arrow_type="string"):
    table = pa.table({"x": pa.array(values, arrow_type)})
    return (
        spark.createDataFrame(table)
        .selectExpr(f"{expression} AS y")
        .toArrow()["y"]
        .to_pylist()
    )


def check(spark, expression, cases, arrow_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), arrow_type),
                strict=True,
            )
        )
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id_returns_exact_integer_or_null(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    twelve_variants = [
        "12",
        " 12\xa0",
        "0012",
        "12.",
        "12.0",
        "+12",
        "1.2E+1",
        "1200e-2",
        ".12e2",
        "0" * 50 + "12." + "0" * 50,
    ]
    invalid_ids = [
        None,
        "",
        ".",
        "12.5",
        "0.1",
        "1,200",
        "12d",
        "Infinity",
        "NaN",
        "1 2",
        "١٢",
        "1e",
        "1e19",
        "12\n3",
    ]
    fractional_or_overflowing = [
        "12." + "0" * 60 + "1",
        "0." + "9" * 40,
        "1e-999999999",
        "1e999999999999",
        str(2**63),
    ]
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
        f"{2**53 + 1}e0": 2**53 + 1,
        "-0e99999": 0,
    }
    check(
        spark,
        numbers.parse_id("x"),
        dict.fromkeys(twelve_variants, 12)
        | dict.fromkeys(invalid_ids + fractional_or_overflowing)
        | boundary_cases,
    )


@few_large_examples
@given(st.lists(st.from_regex(NUMBER_LIKE, fullmatch=True), min_size=60))
def test_number_parsing_matches_exact_arithmetic(spark, texts):
    assert evaluate_expression(spark, numbers.parse_id("x"), texts) == [
        plain_values.whole(t) for t in texts
    ]
    assert evaluate_expression(spark, numbers.parse_count("x"), texts) == [
        plain_values.whole(t, 32) for t in texts
    ]
    values = map(plain_values.number, texts)
    assert evaluate_expression(spark, numbers.parse_number("x"), texts) == [
        None if v is None else float(v) for v in values
    ]


def test_format_decimal_omits_exponent_and_trailing_zeros(spark):
    cases = {66.0: "66", 100.0: "100", 12.75: "12.75", -0.0: "0"}
    cases |= {1e7: "10000000", 1.5e-5: "0.000015", 1e300: "1" + "0" * 300}
    check(
        spark,
        numbers.format_decimal("x"),
        cases | dict.fromkeys([None, math.inf, -math.inf, math.nan]),
        "double",
    )


@few_large_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_format_decimal_round_trips(spark, values):
    formatted = evaluate_expression(
        spark, numbers.format_decimal("x"), values, "double"
    )
    assert list(map(float, formatted)) == values
    assert set("".join(formatted)) <= set("-.0123456789")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_accepts_only_valid_supported_formats(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        " 2026-05-01\t": datetime(2026, 5, 1),
        "2026-03-08T02:30": datetime(2026, 3, 8, 2, 30),
        "2026-05-01 10:00:59.1234567": datetime(2026, 5, 1, 10, 0, 59, 123456),
        "2/29/2024": datetime(2024, 2, 29),
        "05/01/2026 0:05:09": datetime(2026, 5, 1, 0, 5, 9),
        "5/1/2026 12:12 AM": datetime(2026, 5, 1, 0, 12),
        "12/12/2026 12:00:12 PM": datetime(2026, 12, 12, 12, 0, 12),
        "12/12/2026 1:12:12 PM": datetime(2026, 12, 12, 13, 12, 12),
    }
    malformed = [
        None,
        "",
        "2026",
        "2026-5-1",
        "5/1/26",
        "2026-05-01 10",
        "2026-05-01 10:00Z",
        "5/1/2026 1:00 pm",
    ]
    out_of_range = [
        "0000-01-01",
        "2/29/2026",
        "13/1/2026",
        "2026-05-01 24:00",
        "5/1/2026 13:00 PM",
        "5/1/2026 0:30 AM",
    ]
    check(
        spark,
        times.parse_time("x"),
        valid_cases | dict.fromkeys(malformed + out_of_range),
    )


@few_large_examples
@given(st.lists(st.from_regex(DATE_LIKE + CLOCK_LIKE, fullmatch=True), min_size=60))
def test_timestamps_and_day_differences_match_python(spark, texts):
    parsed = [plain_values.parse_timestamp(t) for t in texts]
    assert evaluate_expression(spark, times.parse_time("x"), texts) == parsed
    day_diff_expr = times.full_days_before(times.parse_time("x"), "DATE '2026-06-01'")
    assert evaluate_expression(spark, day_diff_expr, texts) == [
        t and (datetime(2026, 6, 1) - t).days for t in parsed
    ]


def test_subtract_days_truncates_and_returns_null_on_overflow(spark):
    today = date(2026, 6, 1)
    max_days = (today - date.min).days
    min_days = (today - date.max).days
    cases = {
        12.9: today - timedelta(12),
        -2.5: today + timedelta(2),
        max_days + 0.9: date.min,
        min_days - 0.9: date.max,
    }
    null_cases = dict.fromkeys(
        [None, max_days + 1.0, min_days - 1.0, 1e300, math.inf, -math.inf, math.nan]
    )
    check(spark, times.subtract_days(literal(today), "x"), cases | null_cases, "double")


def test_review_answer_maps_nonblank_text_other_than_no_to_yes(spark):
    cases = {
        None: "",
        "　\n": "",
        " nO\xa0": "No",
        "N": "Yes",
        "0": "Yes",
        "No.": "Yes",
        "no\nyes": "Yes",
    }
    check(spark, indicators.review_answer("x"), cases)
    check(spark, indicators.review_answer(indicators.review_answer("x")), cases)


def test_is_blank_and_full_match_pattern_agree_on_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    is_space = [character in text.WHITE_SPACE for character in characters]
    assert evaluate_expression(spark, text.is_blank("x"), characters) == is_space
    assert (
        evaluate_expression(spark, f"x RLIKE {text.full_match_pattern('')}", characters)
        == is_space
    )


@few_large_examples
@given(st.lists(st.text(), min_size=20))
def test_literal_round_trips_arbitrary_text(spark, texts):
    texts = [*texts, "${spark.app.name}", "'; --", "\\u0041", "\\", "😀"]
    assert spark.range(1).selectExpr(literal(texts)).first()[0] == texts
