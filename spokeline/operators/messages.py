"""Serialize and deserialize trips as keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from spokeline.functions.evaluation import evaluate_once
from spokeline.functions.text import is_blank, is_not_blank, or_empty
from spokeline.functions.trip_fields import is_finite
from spokeline.operators.trips import with_metric_inputs
from spokeline.schemas import TRIP_FIELDS

_METRIC_FIELDS = ("start_time", "tripduration", "from_station_name", "to_station_name")
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_trips(df: DataFrame) -> DataFrame:
    """Replace the trip fields with ``msg_key`` and ``msg_value``.

    The key is the trip id, or ``row-<row_no>`` if the id is blank. The value is a compact JSON
    object of all trip fields as strings, with nulls written as empty strings.
    """
    fallback_key = concat(lit("row-"), col("row_no").cast("string"))
    payload_fields = [or_empty(field).alias(field) for field in TRIP_FIELDS]
    return df.withColumns(
        {
            "msg_key": when(is_not_blank("trip_id"), col("trip_id")).otherwise(
                fallback_key
            ),
            "msg_value": to_json(struct(*payload_fields)),
        }
    ).drop(*TRIP_FIELDS)


def fan_out(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Replicate each message once per topic, adding a ``topic`` column."""
    return messages.withColumn("topic", explode(lit(list(topics))))


def parse_trips(messages: DataFrame, *extra_fields: str) -> DataFrame:
    """Add the trip fields that the metrics need, any ``extra_fields``, and ``is_object``.

    Malformed messages are kept and never fail the job: if ``msg_value`` is not a strict JSON
    object, its fields are null. Duplicate JSON keys take the last value, and numbers are parsed
    as strings.
    """
    fields = (*_METRIC_FIELDS, *extra_fields)
    schema = ", ".join(f"{name} STRING" for name in (*fields, _CORRUPT_RECORD_COLUMN))
    parsed = col("_parsed")
    is_object = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    return messages.select(
        "*", evaluate_once(_parsed=from_json("msg_value", schema, _STRICT_JSON_OPTIONS))
    ).select(
        *messages.columns,
        is_object.alias("is_object"),
        *[when(is_object, parsed[name]).alias(name) for name in fields],
    )


def decode_trips(messages: DataFrame) -> DataFrame:
    """Decode trips, dropping unparseable messages. Blank days and negative durations are kept."""
    return (
        with_metric_inputs(parse_trips(messages))
        .filter(col("day").isNotNull() & is_finite(col("durationSec")))
        .select(
            "partition_no",
            "log_offset",
            "day",
            "durationSec",
            "fromStation",
            "toStation",
        )
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail trip validation, with the first failed check as ``reason``."""
    duration = col("durationSec")
    reason = (
        when(is_blank("msg_value"), "empty")
        .when(~col("is_object"), "not_object")
        .when(is_blank("day"), "no_day")
        .when(~is_finite(duration), "bad_duration")
        .when(duration < 0, "negative_duration")
    )
    return (
        with_metric_inputs(parse_trips(messages))
        .select(
            "partition_no", "log_offset", reason.alias("reason"), "msg_key", "msg_value"
        )
        .filter(col("reason").isNotNull())
    )
