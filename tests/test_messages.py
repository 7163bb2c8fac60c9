"""Tests for decoding and encoding topic messages. All malformed payloads are synthetic."""

import json
import math
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from ledgerflow.operators import decoding, encoding
from ledgerflow.plans import queries as plans
from ledgerflow.schemas import CELL_COLUMN_BY_HEADER
from ledgerflow.sources import records, topics
from ledgerflow.streaming import queries as streaming
from ledgerflow.streaming.sql import TRANSACTION_SINK
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    make_message_table,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
    utc,
)


def make_messages_df(spark, *payloads):
    return make_df(
        spark, "transaction_messages", collect_rows(make_message_table(payloads))
    )


def collect_events(decoded_df):
    return collect_rows(
        decoded_df.orderBy("topic_offset").select("test_data", "event_ms")
    )


def expected_export_messages(data_dir):
    """Yield `(path, record number, record, expected message)` for each record, using Python's JSON parser."""
    for path, _, content in read_stored_rows(data_dir, "record_files"):
        try:
            elements = json.loads(content, parse_constant=int)
        except ValueError:
            continue
        for record_no, record in enumerate(
            elements if isinstance(elements, list) else [], 1
        ):
            if isinstance(record, dict):
                defaults = zip(
                    CELL_COLUMN_BY_HEADER.items(), ["", 0, "", "", 0, 0.0, 0.0, 0.0]
                )
                yield path, record_no, record, {
                    key: record.get(name, default) for (key, name), default in defaults
                }


@pytest.mark.parametrize("decode", [decoding.decode_lenient, decoding.decode_strict])
def test_lenient_and_strict_decoders_agree_on_valid_messages(spark, decode):
    messages_df = make_messages_df(
        spark,
        '{"test_data":10,"event_timestamp":1704067200123.789}',
        '{"test_data":" 11 ","event_timestamp":0,"extra":1}',
        '{"TEST_DATA":1,"meta":{"test_data":2}}',
        '{"test_data":1,"test_data":2.9,"event_timestamp":1e30}',
        None,
        " \n",
    )
    assert collect_events(decode(messages_df, decoding.EVENT_FIELDS)) == [
        (10, 1704067200123),
        (11, 0),
        (None, None),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("payload", "lenient", "complaint"),
    [
        ('{"test_data":"x","event_timestamp":5}', [(None, 5)], "bad_field test_data"),
        (
            '{"test_data":2147483648,"event_timestamp":true}',
            [(None, None)],
            "bad_field test_data,event_timestamp",
        ),
        ('{"test_data":NaN}', [], "malformed"),
        ('{"test_data":1} trailing', [], "malformed"),
        ("[{}]", [], "not_object"),
    ],
)
def test_invalid_message_is_tolerated_when_lenient_and_raises_with_offset_when_strict(
    spark, payload, lenient, complaint
):
    messages_df = make_messages_df(spark, None, payload).repartition(1)
    assert (
        collect_events(decoding.decode_lenient(messages_df, decoding.EVENT_FIELDS))
        == lenient
    )
    with pytest.raises(
        SparkRuntimeException, match=f"partition 0, offset 1: {complaint}"
    ):
        decoding.decode_strict(messages_df, decoding.EVENT_FIELDS).count()


def test_non_string_values_in_string_fields_decode_as_json_text(spark):
    messages_df = make_messages_df(
        spark,
        '{"Account No": 731001385550.0, "TRANSACTION DETAILS": [1, {"DATE": 2}], "CHQ.NO.": 873.0}',
    )
    decoded_df = decoding.decode_transactions(messages_df).select(
        "account_no", "transaction_details", "chq_no"
    )
    assert collect_rows(decoded_df) == [("731001385550.0", '[1,{"DATE":2}]', "873.0")]


def test_decoding_trims_only_ascii_spaces_from_account_number(spark):
    messages_df = make_messages_df(
        spark, json.dumps({"Account No": " \t0012-34'\u00a0 "})
    )
    assert collect_rows(
        decoding.decode_transactions(messages_df).select("account_no")
    ) == [("\t0012-34'\u00a0",)]


def test_messages_are_parsed_once_without_shuffle(spark, sample_dir):
    messages_df = spark.read.parquet(f"{sample_dir}/transaction_messages.parquet")
    plan = get_physical_plan(
        decoding.normalize_transactions(
            decoding.decode_booked_transactions(messages_df)
        )
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_missing_fields_get_defaults_and_explicit_nulls_are_preserved(spark):
    content = '[{}, {"account_no": null, "transaction_date": null, "chq_no": 873.0, "deposit_amt": null}]'
    files_df = make_df(spark, "record_files", [("a.json", utc(2025, 1, 1), content)])
    encoded_df = encoding.encode_records(records.split_record_files(files_df))
    default_date = datetime(1970, 1, 1)
    assert_same_rows(
        decoding.normalize_transactions(decoding.decode_transactions(encoded_df)),
        [
            ("", default_date, "", "", default_date, 0.0, 0.0, 0.0),
            (None, None, "", "873.0", default_date, 0.0, 0.0, 0.0),
        ],
    )


def test_publishing_record_files_preserves_json_types(spark, data_dir):
    field_names = list(CELL_COLUMN_BY_HEADER.values())[:8]
    expected = [
        (
            path,
            record_no,
            json.dumps(message),
            len(field_names - record.keys()),
            [record.get(name, 0) for name in field_names].count(None),
        )
        for path, record_no, record, message in expected_export_messages(data_dir)
    ]
    published = collect_rows(plans.publish_record_files(spark, data_dir))
    assert_same_rows(
        [(*row[:2], json.dumps(json.loads(row[2])), *row[3:]) for row in published],
        expected,
    )


def test_record_files_to_stream_sink_end_to_end(spark, data_dir):
    message_table = make_message_table(
        json.dumps(message) for *_, message in expected_export_messages(data_dir)
    )
    expected = run_duckdb_query(
        data_dir, TRANSACTION_SINK, transaction_messages=message_table
    )
    assert_same_rows(streaming.record_files_to_stream_sink(spark, data_dir), expected)


def test_warehouse_rows_round_trip_through_topic(spark, data_dir):
    expected = [
        (
            transaction_id,
            account,
            date and (date - utc(1970, 1, 1)) // timedelta(milliseconds=1),
            details,
            cheque,
            *[
                amount if amount is not None and math.isfinite(amount) else None
                for amount in amounts
            ],
        )
        for transaction_id, account, date, details, cheque, *amounts in read_stored_rows(
            data_dir, "warehouse_transactions"
        )
    ]
    replayed = collect_rows(plans.replay_warehouse_to_topic(spark, data_dir))
    assert_same_rows(
        [(transaction_id, *values) for transaction_id, _, *values in replayed], expected
    )
    for _, message, *values in replayed:
        assert "\n" not in message
        assert json.loads(message) == dict(
            zip(CELL_COLUMN_BY_HEADER, [*values[:4], None, *values[4:]])
        )


def test_folder_topic_offsets_are_contiguous_across_publishes(spark, tmp_path):
    topic = topics.FolderTopic(str(tmp_path / "topic"))
    batch_df = spark.range(0, 4, numPartitions=2).selectExpr("id", "'{}' AS payload")
    assert [
        topic.publish(batch_df),
        topic.publish(batch_df),
        topic.publish(batch_df, skip_published=True),
    ] == [4, 4, 0]
    offsets_df = topic.read(spark).select("topic_partition", "topic_offset")
    assert_same_rows(
        offsets_df,
        [(partition, offset) for partition in range(2) for offset in range(4)],
    )


def test_kafka_records_are_unkeyed_utf8_with_headers(spark):
    sent_df = spark.createDataFrame(
        [("a.json", 7, '{"x": "é"}')], "path string, record_no bigint, payload string"
    )
    kafka_df = topics.to_kafka_records(sent_df)
    assert kafka_df.columns == ["value", "headers"]
    assert_same_rows(
        topics.extract_published_columns(kafka_df, sent_df.schema), sent_df
    )

    received_df = kafka_df.selectExpr(
        "value", "3 AS partition", "9L AS offset", "timestamp_seconds(0) AS timestamp"
    )
    assert collect_rows(topics.from_kafka_records(received_df)) == [
        (3, 9, utc(1970, 1, 1), '{"x": "é"}')
    ]
    assert (
        topics.KafkaTopic("broker:9092", "payments").reader_options()["startingOffsets"]
        == "earliest"
    )
