"""Fuzz the amount and date parsers against regex-free Python reference implementations.

All cell values are synthetic.
"""

import math
import random
import struct
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import takewhile
from string import digits

import pytest

from ledgerflow.functions import amounts, dates
from tests.support import evaluate

VALID_DATES = [
    "2024-02-29",
    "1582-10-05 23:59:59",
    "2025-03-09T02:30:00.987654321",
    "12/3/2025",
    "5-Mar-25",
]
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def parse_float_or_none(text):
    try:
        return float(text) if set(text) <= set(digits + "+-.eE ") else None
    except ValueError:
        return None


def finite_number(text):
    number = parse_float_or_none(text)
    return number if number is not None and math.isfinite(number) else None


def in_cents(text):
    number = finite_number(text)
    if number is None or abs(number) >= 1e16:
        return None
    return Decimal(text if number else 0).quantize(Decimal("0.01"), ROUND_HALF_UP)


def money(text):
    if parse_float_or_none(text) is not None:
        return finite_number(text)
    text = text.replace(",", "")
    prefix = "".join(takewhile(lambda char: char not in digits, text))
    integer_part = "".join(takewhile(digits.__contains__, text[len(prefix) :]))
    suffix = text[len(prefix + integer_part) :]
    fraction = (
        "".join(takewhile(digits.__contains__, suffix[1:]))
        if suffix.startswith(".")
        else ""
    )
    return (
        float(f"{integer_part}.{fraction}") * (-1 if set(prefix) & set("(-") else 1)
        if integer_part
        else None
    )


def scrubbed_text(text):
    return finite_number("".join(char for char in text if char in digits + "."))


def scrubbed(number):
    if number == 0 or 0.001 <= abs(number) < 1e7:
        return abs(number)
    normalized = Decimal(repr(number)).normalize()
    first_digit, *remaining_digits = normalized.as_tuple().digits
    return scrubbed_text(
        f"{first_digit}.{''.join(map(str, remaining_digits)) or 0}E{normalized.adjusted()}"
    )


def instant(text):
    text = text.strip(" ")
    mask = "".join("9" if char in digits else char for char in text)
    try:
        if mask == "9999-99-99":
            fields = text.split("-")
        elif mask[:19].replace("T", " ") == "9999-99-99 99:99:99" and mask[19:] in (
            "",
            "." + "9" * len(text[20:]),
        ):
            fields = [
                *text[:10].split("-"),
                *text[11:19].split(":"),
                text[20:26].ljust(6, "0"),
            ]
        elif mask in ("9/9/9999", "9/99/9999", "99/9/9999", "99/99/9999"):
            month, day, year = text.split("/")
            fields = [year, month, day]
        elif mask[:-6] in ("9-", "99-") and mask[-3:] == "-99":
            fields = [
                "20" + text[-2:],
                MONTHS.index(text[-6:-3].lower()) + 1,
                text[:-7],
            ]
        else:
            return None
        return (
            None
            if text.endswith(".")
            else datetime(*map(int, fields), tzinfo=timezone.utc)
        )
    except ValueError:
        return None


def assert_matches_reference(spark, function, reference, values, data_type="string"):
    results = zip(values, evaluate(spark, function, values, data_type))
    assert [
        (value, result, reference(value))
        for value, result in results
        if result != reference(value)
    ] == []


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (amounts.as_amount, finite_number),
        (amounts.as_cents, in_cents),
        (amounts.read_money, money),
        (amounts.legacy_scrub_text, scrubbed_text),
    ],
)
def test_amount_parsers_match_reference(spark, function, plain):
    rng = random.Random(0)
    cells = [
        "".join(
            rng.choices(digits * 2 + "0055...,,--+eE ()Rd\t\n٣", k=rng.randrange(9))
        )
        for _ in range(50_000)
    ]
    assert_matches_reference(spark, function, plain, cells)


def test_double_conversions_match_reference(spark):
    rng = random.Random(1)
    numbers = [
        rng.randrange(-(10**length), 10**length) / 1000
        for length in range(1, 16)
        for _ in range(2000)
    ]
    assert_matches_reference(
        spark, amounts.cents, lambda number: in_cents(repr(number)), numbers, "double"
    )

    numbers += [
        float(f"{rng.randrange(1000)}e{exponent}") for exponent in range(-300, 300)
    ]
    numbers += [number * 1.1 for number in numbers]
    numbers += filter(math.isfinite, struct.unpack("5000d", rng.randbytes(40_000)))
    assert_matches_reference(spark, amounts.legacy_scrub, scrubbed, numbers, "double")


def test_date_parser_matches_reference(spark):
    rng = random.Random(2)
    cells = []
    for _ in range(50_000):
        cell = rng.choice(VALID_DATES)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(cell) + 1)
            cell = (
                cell[:pos]
                + rng.choice([*digits * 3, *"-/:.T yZ\t", ""])
                + cell[pos + rng.choice([0, 1, 1, 1]) :]
            )
        cells.append(cell)
    assert_matches_reference(spark, dates.parse_date, instant, cells)
