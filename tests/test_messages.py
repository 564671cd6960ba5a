import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, timestamp_millis

from spokeline.operators.messages import decode_trips, encode_trips, rejected_messages
from spokeline.plans import topic_upkeep
from spokeline.schemas import TRIP_FIELDS
from spokeline.sources.topics import from_kafka_records, to_kafka_records
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_trip_load,
    collect_sorted_rows,
    make_trip_messages,
    make_trip,
)

START_TIME_JSON = '"start_time":"2024-10-01 08:00:00"'
MESSAGE_SCHEMA = "topic STRING, msg_key STRING, msg_value STRING"

# Synthetic, deliberately malformed messages and their expected rejection reasons.
REJECTION_CASES = [
    (None, "empty"),
    ("\u2003", "empty"),
    ("null", "not_object"),
    ("42", "not_object"),
    (f'[{{{START_TIME_JSON},"tripduration":"1"}}]', "not_object"),
    (f'{{{START_TIME_JSON},"tripduration":"1"', "not_object"),
    (f'{{{START_TIME_JSON},"tripduration":"1",}}', "not_object"),
    (f'{{{START_TIME_JSON},"tripduration":NaN}}', "not_object"),
    (f"{{{START_TIME_JSON},'tripduration':'1'}}", "not_object"),
    ("{}", "no_day"),
    ('{"Start_Time":"2024-10-01","tripduration":"1"}', "no_day"),
    ('{"start_time":"          x","tripduration":"1"}', "no_day"),
    (f'{{{START_TIME_JSON},"tripduration":true}}', "bad_duration"),
    (f'{{{START_TIME_JSON},"tripduration":"1","tripduration":null}}', "bad_duration"),
    (f'{{{START_TIME_JSON},"tripduration":1e999}}', "bad_duration"),
    (f'{{{START_TIME_JSON},"tripduration":"-0.1"}}', "negative_duration"),
]


def test_encoding_preserves_all_fields_with_minimal_json_escaping(spark):
    fields = make_trip(origin='a"\\/\t\n\x1fé\U0001f6b2', trip_id=" 7")
    rows = (
        encode_trips(make_trip_load(spark, [fields, {"trip_id": "\t"}]))
        .orderBy("row_no")
        .collect()
    )

    assert [row.msg_key for row in rows] == [" 7", "row-2"]
    assert (
        '"from_station_name":"a\\"\\\\/\\t\\n\\u001Fé\U0001f6b2",' in rows[0].msg_value
    )
    decoded_fields = list(json.loads(rows[0].msg_value).items())
    assert decoded_fields == [(name, fields.get(name, "")) for name in TRIP_FIELDS]
    assert json.loads(rows[1].msg_value)["trip_id"] == "\t"


def test_decoding_tolerates_irregular_payloads(spark):
    payloads = [
        f'{{{START_TIME_JSON},"tripduration":390,"to_station_name":12}} and more',
        f'{{{START_TIME_JSON},"tripduration":"1","tripduration":"-2","x":{{"start_time":"other text"}}}}',
        '{"start_time":"          ","tripduration":"1,5","from_station_name":null}',
        f'{{{START_TIME_JSON},"tripduration":"n/a"}}',
    ]
    assert collect_sorted_rows(decode_trips(make_trip_messages(spark, payloads))) == [
        (0, 0, "2024-10-01", 390.0, "", "12"),
        (0, 1, "2024-10-01", -2.0, "", ""),
        (0, 2, "          ", 15.0, "", ""),
    ]


def test_rejected_messages_report_first_failure_reason(spark):
    payloads = [payload for payload, _ in REJECTION_CASES] + [
        make_trip(duration="-0.0", origin="")
    ]
    assert_same_rows(
        rejected_messages(make_trip_messages(spark, payloads)).select(
            "msg_value", "reason"
        ),
        REJECTION_CASES,
    )


def test_quarantine_is_idempotent(spark, workspace):
    table = workspace.table("quarantine")
    topic_upkeep.quarantine(make_trip_messages(spark, ["ping", make_trip()]), table)
    topic_upkeep.quarantine(
        make_trip_messages(spark, ["ping", make_trip(), "{}"]), table
    )
    assert collect_sorted_rows(spark.table(table).select("log_offset")) == [(0,), (2,)]


def test_duplicate_commit_is_ignored_and_read_returns_snapshot(spark, workspace):
    topics = workspace.topics
    messages_df = make_dataframe(
        spark, [("a", "k", "v"), ("b", None, "")], MESSAGE_SCHEMA
    )
    assert topics.read("a").isEmpty()
    topics.publish(messages_df, "first")
    before_df = topics.read("a", "b").groupBy("topic").count()
    topics.publish(messages_df, "first")
    topics.publish(messages_df)
    after_df = topics.read("a", "b").groupBy("topic").count()
    assert collect_sorted_rows(before_df.union(after_df)) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 2),
    ]


def test_failed_write_raises_and_publishes_nothing(spark, workspace):
    messages_df = make_dataframe(
        spark, [("a", "k", "v"), ("../b", "k", "v")], MESSAGE_SCHEMA
    )
    with pytest.raises(ValueError, match="not a topic name"):
        workspace.topics.publish(messages_df)
    assert workspace.topics.read("a").isEmpty()


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = make_dataframe(
        spark,
        [("a", None, "é", "file.csv", 3)],
        f"{MESSAGE_SCHEMA}, source STRING, row_no BIGINT",
    )
    kafka_df = to_kafka_records(messages_df).withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(1),
            "offset": lit(9),
            "timestamp": timestamp_millis(lit(1_727_784_000_123)),
        }
    )
    appended_at = datetime(2024, 10, 1, 12, 0, 0, 123_000)
    expected = [("a", 1, 9, appended_at, None, "é", "file.csv", 3)]
    assert collect_sorted_rows(from_kafka_records(kafka_df)) == expected
