"""Decode topic messages into typed rows for the streaming pipeline.

All transformations are row-wise, so they work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates, json_text
from ledgerflow.operators.frames import concat_true_names, with_column_evaluated_once
from ledgerflow.schemas import AMOUNT_CELLS, TOPIC_POSITION

WATERMARK_DELAY_MS = 15 * dates.SECOND_MS

# The order in which messages were appended to the topic.
ARRIVAL_ORDER = ("appended_at", *TOPIC_POSITION)

_RAW_FIELDS_COLUMN = "_texts"


@dataclass(frozen=True)
class MessageField:
    """Mapping from a top-level message key to an output column, with an optional type conversion.

    A non-null value is invalid if it converts to null, unless it matches the `excused` predicate.
    """

    key: str
    column: str
    convert: Callable[[Column], Column] | None = None
    excused: Callable[[Column], Column] | None = None

    @property
    def text(self) -> Column:
        return F.col(_RAW_FIELDS_COLUMN)[self.key]

    @property
    def value(self) -> Column:
        return self.convert(self.text) if self.convert else self.text

    @property
    def is_bad(self) -> Column:
        conversion_failed = self.text.isNotNull() & self.value.isNull()
        return (
            conversion_failed & ~self.excused(self.text)
            if self.excused
            else conversion_failed
        )


def _as_epoch_ms(text: Column) -> Column:
    return dates.valid_epoch_ms(amounts.as_whole_number(text))


def epoch_field(key: str, column: str) -> MessageField:
    """Define an epoch-millisecond field, truncated to an integer and valid for years 1 to 9999."""
    return MessageField(key, column, _as_epoch_ms)


def _statement_fields(
    convert_date: Callable[[Column], Column],
) -> tuple[MessageField, ...]:
    return (
        MessageField("Account No", "account_no"),
        MessageField("DATE", "date_ms", convert_date),
        MessageField("TRANSACTION DETAILS", "transaction_details"),
        MessageField("CHQ.NO.", "chq_no"),
        MessageField("VALUE DATE", "value_date_ms", convert_date),
        MessageField("WITHDRAWAL AMT", "withdrawal_amt", amounts.as_amount),
        MessageField("DEPOSIT AMT", "deposit_amt", amounts.as_amount),
        MessageField("BALANCE AMT", "balance_amt", amounts.as_amount),
    )


TRANSACTION_FIELDS = _statement_fields(_as_epoch_ms)
STATEMENT_FIELDS = (
    *_statement_fields(amounts.as_whole_number),
    MessageField(".", "dot_mark"),
)
EVENT_FIELDS = (
    MessageField(
        "test_data",
        "test_data",
        lambda text: amounts.as_whole_number(text).try_cast("int"),
    ),
    MessageField(
        "event_timestamp", "event_ms", _as_epoch_ms, excused=amounts.is_decimal_number
    ),
)


def decode_lenient(messages: DataFrame, fields: Sequence[MessageField]) -> DataFrame:
    """Replace the payload with its fields. Anything but a JSON object is dropped, and invalid fields become null."""
    parsed_df = _parse(messages, fields).filter(F.col(_RAW_FIELDS_COLUMN).isNotNull())
    return parsed_df.withColumns({field.column: field.value for field in fields}).drop(
        _RAW_FIELDS_COLUMN, "payload"
    )


def decode_with_errors(
    messages: DataFrame, fields: Sequence[MessageField]
) -> DataFrame:
    """Decode every message, adding an error `reason` (null if valid) and its `bad_fields`.

    The reasons are `empty`, `malformed`, `not_object` and `bad_field`.
    """
    payload = F.col("payload")
    bad_keys = concat_true_names(
        {field.key: field.is_bad for field in fields if field.convert}
    )
    bad_fields = F.when(F.col("bad_fields") != "", F.col("bad_fields"))
    reason = (
        F.when(
            F.col(_RAW_FIELDS_COLUMN).isNotNull(),
            F.when(bad_fields.isNotNull(), "bad_field"),
        )
        .when(json_text.is_blank(payload), "empty")
        .when(json_text.is_json(payload), "not_object")
        .otherwise("malformed")
    )
    validated_df = with_column_evaluated_once(
        _parse(messages, fields), "bad_fields", bad_keys
    )
    values = {field.column: field.value for field in fields}
    return validated_df.withColumns(
        {**values, "reason": reason, "bad_fields": bad_fields}
    ).drop(_RAW_FIELDS_COLUMN)


def select_valid_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the valid rows from `decode_with_errors`, without the payload and error columns."""
    return decoded_df.filter(F.col("reason").isNull()).drop(
        "payload", "reason", "bad_fields"
    )


def select_invalid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid rows from `decode_with_errors` as raw messages with their error details."""
    invalid_df = decoded_df.filter(F.col("reason").isNotNull())
    return invalid_df.select(
        *TOPIC_POSITION, "appended_at", "payload", "reason", "bad_fields"
    )


def select_strict_failures(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that would fail strict decoding: all invalid messages except empty ones."""
    return select_invalid_messages(decoded_df).filter(F.col("reason") != "empty")


def drop_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out valid payloads from `decode_with_errors` to halve the stored row size; only invalid rows need them."""
    return decoded_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def decode_strict(messages: DataFrame, fields: Sequence[MessageField]) -> DataFrame:
    """Replace the payload with its fields. Empty messages are skipped; any other error fails the job."""
    error_message = F.format_string(
        "Bad message at partition %d, offset %d: %s",
        *TOPIC_POSITION,
        F.concat_ws(" ", "reason", "bad_fields"),
    )
    reason = F.when(F.col("reason") != "empty", F.raise_error(error_message)).otherwise(
        F.col("reason")
    )
    return select_valid_rows(
        with_column_evaluated_once(
            decode_with_errors(messages, fields), "reason", reason
        )
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode the transaction topic and trim account numbers. Dates are epoch milliseconds; amounts may be null."""
    return decode_lenient(messages, TRANSACTION_FIELDS).withColumn(
        "account_no", F.trim("account_no")
    )


def decode_booked_transactions(messages: DataFrame) -> DataFrame:
    """Return the rows from `decode_transactions` that have an account number and a valid date."""
    return decode_transactions(messages).filter(
        (F.col("account_no") != "") & (F.col("date_ms") > 0)
    )


def normalize_transactions(
    decoded_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in `keep`, followed by the eight columns of the transaction sink schema."""
    return decoded_df.select(
        *keep,
        "account_no",
        dates.epoch_ms_to_timestamp_ntz(F.col("date_ms")).alias("transaction_date"),
        "transaction_details",
        "chq_no",
        dates.epoch_ms_to_timestamp_ntz(F.col("value_date_ms")).alias("value_date"),
        *[amounts.amount_or_zero(F.col(name)).alias(name) for name in AMOUNT_CELLS],
    )


def normalize_events(decoded_df: DataFrame) -> DataFrame:
    """Select the two columns of the event sink schema."""
    return decoded_df.select(
        "test_data",
        dates.epoch_ms_to_timestamp_ntz(F.col("event_ms")).alias("event_timestamp"),
    )


def with_event_time(
    decoded_df: DataFrame, epoch_column: str, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Add `event_time` and its watermark. Late rows are dropped only by a downstream stateful operator."""
    timestamped_df = decoded_df.withColumn(
        "event_time", F.timestamp_millis(epoch_column)
    )
    return timestamped_df.withWatermark("event_time", f"{delay_ms} milliseconds")


def _parse(messages: DataFrame, fields: Sequence[MessageField]) -> DataFrame:
    """Add a struct of raw field strings, which is null unless the payload is a single JSON object."""
    parsed = F.col(_RAW_FIELDS_COLUMN)
    raw_fields = F.struct(
        *[json_text.member_text(parsed, field.key).alias(field.key) for field in fields]
    )
    tagged_df = messages.withColumn(
        _RAW_FIELDS_COLUMN,
        json_text.parse_object(F.col("payload"), [field.key for field in fields]),
    )
    return with_column_evaluated_once(
        tagged_df, _RAW_FIELDS_COLUMN, F.when(parsed.isNotNull(), raw_fields)
    )
