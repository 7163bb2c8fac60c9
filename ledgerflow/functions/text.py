"""Column expressions for parsing and normalizing account numbers, cheque numbers and transaction details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import NO_DETAILS

UNKNOWN_CHANNEL = "UNKNOWN"


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def digits_only(account: Column) -> Column:
    """Keep only ASCII digits, preserving leading zeros and nulls. Return "" if there are no digits."""
    return F.regexp_replace(account, r"\D+", "")


def digits_or_empty(account: Column) -> Column:
    """Apply `digits_only`, returning an empty string for a null account."""
    return F.coalesce(digits_only(account), F.lit(""))


def cheque_digits(cheque: Column) -> Column:
    """Normalize a cheque number, so `000873` and `873.0` (from a numeric cell) become `873`. Return null if invalid."""
    digits = F.regexp_extract(cheque, r"^ *+(\d++)(?:\.0)? *+\z", 1)
    return empty_as_null(F.regexp_replace(digits, r"^0+(?=\d)", ""))


def channel(details: Column) -> Column:
    """Extract the payment channel, such as `CARD`, `ATM` or `WIRE`, from the first word of the details."""
    first_word = F.upper(
        F.regexp_extract(F.when(details != NO_DETAILS, details), "[A-Za-z]+", 0)
    )
    return F.coalesce(empty_as_null(first_word), F.lit(UNKNOWN_CHANNEL))


def narration(details: Column) -> Column:
    """Normalize details to uppercase letters and single spaces. Return null if the result is empty or `NO_DETAILS`."""
    normalized = F.upper(F.trim(F.regexp_replace(details, "[^A-Za-z]+", " ")))
    return F.regexp_substr(normalized, F.lit(rf"^(?!{NO_DETAILS.upper()}\z).+"))


def payee(details: Column) -> Column:
    """Return the counterparty account of a transfer, falling back to the narration."""
    counterparty = empty_as_null(extract_transfer_counterparty(details))
    return F.coalesce(counterparty, narration(details))


def extract_transfer_counterparty(
    details: Column, direction: str = "TO|FROM"
) -> Column:
    """Extract the account after `XFER TO` or `XFER FROM`, restricted by `direction`. Return "" if there is no match."""
    return F.regexp_extract(details, rf"(?i)^ *+XFER ++(?:{direction}) ++(\d+)", 1)


def statement_name(path: Column) -> Column:
    """Extract the file name, which stays the same when a statement is redelivered to another folder."""
    return F.substring_index(path, "/", -1)


def stable_uuid(key: Column) -> Column:
    """Return the MD5 hash of `key` in 8-4-4-4-12 UUID format."""
    return F.regexp_replace(F.md5(key), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
