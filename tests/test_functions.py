"""Boundary value tests for the column functions. All malformed strings are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates, json_text, text
from tests.support import evaluate, utc

TEXT_CASES = {
    amounts.as_amount: {
        " 12.5 ": 12.5,
        "+5": 5.0,
        ".5": 0.5,
        "1.": 1.0,
        "1.2E+03": 1200.0,
        "1e999": None,
        "Infinity": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
        "\t5": None,
        "5\n": None,
        "１２": None,
        "1,234.50": None,
        "": None,
    },
    amounts.as_whole_number: {
        "1704067200123.789": 1704067200123,
        "1704067200123.99999999": 1704067200123,
        "-1.9": -1,
        " 7 ": 7,
        "-.5": 0,
        "1.704067200123E12": 1704067200123,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e30": None,
        "x": None,
    },
    amounts.as_cents: {
        "1.005": Decimal("1.01"),
        "-0.005": Decimal("-0.01"),
        " 1e2 ": Decimal(100),
        "1e-99999999": Decimal(0),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "1e16": None,
        "NaN": None,
    },
    amounts.read_money: {
        "1,234.50": 1234.5,
        "1,234.50/-": 1234.5,
        "Rs. 500": 500.0,
        "Rs. 5.00": 5.0,
        "(75.00)": -75.0,
        "Rs. -5": -5.0,
        "1.2E+03": 1200.0,
        "abc": None,
        "1e999": None,
    },
    amounts.legacy_scrub_text: {
        "1,234.50": 1234.5,
        "Rs. 500": 0.5,
        "Rs. 5.00": None,
        "(75.00)": 75.0,
        "abc": None,
    },
    dates.parse_date: {
        "2024-03-05 10:11:12.987": utc(2024, 3, 5, 10, 11, 12, 987_000),
        "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
        " 03/05/2024 ": utc(2024, 3, 5),
        "5-mAR-24": utc(2024, 3, 5),
        "31-Dec-99": utc(2099, 12, 31),
        "junk": None,
        "2024-02-30": None,
        "31/01/2024": None,
        "2024-3-5": None,
        "2024-03-05 10:11": None,
        "0000-01-01": None,
    },
    text.digits_only: {" 0012-34'": "001234", "none": "", "１２3": "3"},
    text.cheque_digits: {
        "000873": "873",
        " 873.0 ": "873",
        "000": "0",
        "873.00": None,
        "N/A": None,
        "873\n": None,
    },
    text.narration: {
        " card  Shop/12-é x": "CARD SHOP X",
        "NaN 1": None,
        "nan bread": "NAN BREAD",
        "123": None,
    },
    text.payee: {
        "CARD Corner Shop Northtown 12": "CARD CORNER SHOP NORTHTOWN",
        " xfer  from 007 REF 1": "007",
    },
    text.statement_name: {"landing/1/a.xlsx": "a.xlsx", "a.xlsx": "a.xlsx"},
}

NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | st.text('a1."\\|:,é😀\n '),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text('a1"\\|:'), children, max_size=4),
    max_leaves=12,
)


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    cases = {**TEXT_CASES[function], None: None}
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_legacy_scrub_drops_signs_and_misparses_exponents(spark):
    cases = {
        -250.75: 250.75,
        0.0: 0.0,
        0.001: 0.001,
        9999999.99: 9999999.99,
        1e7: 1.07,
        12345678.9: 1.234567897,
        -1.5e9: 1.59,
        0.0001: 1.04,
        2.5e-4: 2.54,
        2e23: 2.023,
        math.inf: None,
        None: None,
    }
    assert evaluate(spark, amounts.legacy_scrub, list(cases), "double") == list(
        cases.values()
    )


def test_cents_rounds_half_up_and_defaults_unrepresentable_values_to_zero(spark):
    values = [1.005, -2.675, 0.004, 1e16, math.nan, -math.inf, None]
    assert evaluate(spark, amounts.cents, values, "double") == [
        Decimal("1.01"),
        Decimal("-2.68"),
        0,
        0,
        0,
        0,
        0,
    ]


def test_parse_date_supports_day_first_format(spark):
    parsed = evaluate(
        spark,
        lambda column: dates.parse_date(column, [dates.DAY_FIRST]),
        ["31/01/2025", "3/5/2025"],
    )
    assert parsed == [utc(2025, 1, 31), utc(2025, 5, 3)]


def test_out_of_range_epochs_are_null(spark):
    epochs = [
        -1,
        253_402_300_799_999,
        253_402_300_800_000,
        -62_135_596_800_000,
        -62_135_596_800_001,
        2**63 - 1,
    ]
    assert evaluate(
        spark,
        lambda ms: dates.epoch_ms_to_timestamp_ntz(dates.valid_epoch_ms(ms)),
        epochs,
        "bigint",
    ) == [
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
        datetime(9999, 12, 31, 23, 59, 59, 999_000),
        None,
        datetime(1, 1, 1),
        None,
        None,
    ]


def test_timestamps_are_floored_in_utc(spark):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 500_000),
        utc(2024, 3, 1, 0, 0, 0, 999_999),
    ]
    formatted = evaluate(spark, dates.format_seconds, timestamps, "timestamp")
    assert formatted == ["1969-12-31 23:59:59", "2024-03-01 00:00:00"]
    assert evaluate(spark, dates.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2024, 3, 1),
    ]
    assert evaluate(spark, dates.utc_month, timestamps, "timestamp") == [
        None,
        date(2024, 3, 1),
    ]


def test_channel_is_unknown_when_details_have_no_words(spark):
    details = [" wire/12", "12 atm", "nan", "NaN", "123", None]
    assert evaluate(spark, text.channel, details) == [
        "WIRE",
        "ATM",
        "UNKNOWN",
        "NAN",
        "UNKNOWN",
        "UNKNOWN",
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(values=st.lists(JSON_VALUES, min_size=25, max_size=25))
def test_tagged_json_round_trips(spark, values):
    def round_trip(json_array):
        return F.transform(
            json_text.tagged_elements(json_text.tag_scalars(json_array)),
            json_text.untag,
        )

    [elements] = evaluate(spark, round_trip, [json.dumps(values, indent=1)])
    assert [json.dumps(json.loads(element)) for element in elements] == list(
        map(json.dumps, values)
    )


def test_json_validation_matches_strict_parser_on_mutated_input(spark):
    valid_json = '{"DATE": 1.50, "a\\"": [true, null, -0.5e+3, "x\\\\"], "b": {"DATE": "\\u00e9"}}'
    positions = range(len(valid_json) + 1)
    insertions = ["", *'"\\,:1}] ']
    candidates = [
        valid_json[:pos] + insertion + valid_json[pos + delete_count :]
        for pos in positions
        for delete_count in (0, 1)
        for insertion in insertions
    ]
    candidates += (
        [valid_json[:pos] for pos in positions]
        + [valid_json[pos:] for pos in positions]
        + ["NaN", "[Infinity]", "'a'"]
    )

    def get_json_type(candidate):
        try:
            return type(json.loads(candidate, parse_constant=int))
        except ValueError:
            return None

    def build_validity_checks(column):
        is_object = json_text.parse_object(column, ["DATE"]).isNotNull()
        return F.array(
            json_text.is_json(column),
            json_text.is_json(json_text.tag_scalars(column)),
            is_object,
        )

    expected = {
        candidate: [get_json_type(candidate) is not None] * 2
        + [get_json_type(candidate) is dict]
        for candidate in candidates
    }
    assert (
        dict(zip(candidates, evaluate(spark, build_validity_checks, candidates)))
        == expected
    )
