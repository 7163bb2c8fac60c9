"""Column expressions for parsing numbers and monetary amounts and computing exact sums."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_DECIMAL_TYPE = "decimal(18,2)"
TOTAL_DECIMAL_TYPE = "decimal(38,2)"

# Stricter than Spark's cast, which also accepts "Infinity", "1d" and hexadecimal floats.
_DECIMAL_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_BLANK_AMOUNT = r"(?i)^ *+(?:nan *+)?\z"

# Magnitude range in which the JVM formats a double without scientific notation.
_PLAIN_FROM, _PLAIN_BELOW = 1e-3, 1e7


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf


def is_positive(number: Column) -> Column:
    """Check that a number is finite and positive. Spark orders NaN above all numbers, so `> 0` alone accepts it."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and maps the rest to NaN, so a potentially expensive `number`
    expression is referenced only once.
    """
    return F.nanvl(number % math.inf, F.lit(None))


def amount_or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0.0))


def is_decimal_number(text: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_DECIMAL_NUMBER)


def is_blank_amount(text: Column) -> Column:
    """Check for a missing amount: null, empty, only spaces, or the `NaN` that exports write for an empty cell."""
    return text.isNull() | text.rlike(_BLANK_AMOUNT)


def as_amount(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return finite_or_null(F.when(is_decimal_number(text), text.try_cast("double")))


def as_whole_number(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating the fraction. Return null on invalid input or overflow.

    The integer part is cast directly where possible, since a double has only 53 bits of precision.
    """
    is_plain_decimal = text.rlike(r"^ *+[+-]?\d++\.?\d*+ *+\z")
    return F.when(
        is_plain_decimal, F.substring_index(text, ".", 1).try_cast("bigint")
    ).otherwise(as_amount(text).try_cast("bigint"))


def as_cents(text: Column) -> Column:
    """Parse a decimal string, rounding half up to the nearest cent. Return null on invalid input or overflow."""
    magnitude = F.abs(as_amount(text))
    # Short-circuit tiny values: rescaling a decimal like 1e-99999999 would stall a task for minutes.
    return F.when(magnitude < 0.001, F.lit(0).cast(AMOUNT_DECIMAL_TYPE)).when(
        magnitude.isNotNull(), text.try_cast(AMOUNT_DECIMAL_TYPE)
    )


def read_money(text: Column) -> Column:
    """Parse a free-form amount such as `Rs. 1,234.50/-`. A `-` or `(` before the digits makes it negative."""
    numeric_text = F.regexp_extract(F.translate(text, ",", ""), r"\d++(?:\.\d++)?", 0)
    sign = F.when(text.rlike(r"^[^\d(-]*+[(-]"), -1).otherwise(1)
    return F.when(is_decimal_number(text), as_amount(text)).otherwise(
        sign * as_amount(numeric_text)
    )


def legacy_scrub_text(text: Column) -> Column:
    """Parse an amount as legacy loads did, keeping only digits and periods, so `Rs. 500` becomes 0.5."""
    return as_amount(F.regexp_replace(text, r"[^\d.]+", ""))


def uses_scientific_notation(amount: Column) -> Column:
    """Check whether the JVM formats this double in scientific notation, which the legacy scrub misparses."""
    magnitude = F.abs(amount)
    return (magnitude > 0) & ((magnitude < _PLAIN_FROM) | (magnitude >= _PLAIN_BELOW))


def legacy_scrub(amount: Column) -> Column:
    """Reproduce the legacy scrub on the string representation of a stored double.

    The sign is dropped and exponent digits are appended to the fraction: 10,000,000 is formatted as `1.0E7`
    and becomes 1.07.
    """
    magnitude = F.abs(amount)
    scrubbed = F.regexp_replace(
        _format_shortest_scientific(magnitude), r"(\.\d+?)0*e[+-]0*", "$1"
    )
    return finite_or_null(
        F.when(uses_scientific_notation(amount), scrubbed.try_cast("double")).otherwise(
            magnitude
        )
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Return the shortest round-trip scientific notation, zero-padded. A cast can emit extra digits before Java 19."""
    candidates = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    return F.coalesce(
        *[
            F.when(text.try_cast("double") == magnitude, text)
            for text in candidates[:-1]
        ],
        candidates[-1],
    )


def cents(amount: Column) -> Column:
    """Round a stored amount half up to the nearest cent. Null and unrepresentable amounts become 0."""
    return F.coalesce(
        amount.try_cast(AMOUNT_DECIMAL_TYPE), F.lit(0).cast(AMOUNT_DECIMAL_TYPE)
    )


def total(amount: Column) -> Column:
    """Sum decimal amounts exactly, regardless of row order. Return 0 for empty input."""
    return F.coalesce(
        F.sum(amount.cast(TOTAL_DECIMAL_TYPE)), F.lit(0).cast(TOTAL_DECIMAL_TYPE)
    )
