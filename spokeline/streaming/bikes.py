"""Streaming jobs that track each bike's latest position and usage sessions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.clock import to_seconds
from spokeline.functions.text import is_not_blank
from spokeline.operators.messages import parse_trips
from spokeline.operators.trips import timed_trips, total_duration, trip_count
from spokeline.schemas import LOG_ORDER, TRIP_TOPIC
from spokeline.sources.catalog import identifier
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import StreamSettings, start_upserts

SESSION_GAP_SEC = 3600

_POSITIONS_SCHEMA = (
    "bikeid STRING, station STRING, start_time TIMESTAMP_NTZ, durationSec DOUBLE"
)
_SLOTS_SCHEMA = (
    "bikeid STRING, slot BIGINT, first_start TIMESTAMP_NTZ, last_start TIMESTAMP_NTZ, "
    "tripCount BIGINT, total_duration_sec DOUBLE"
)
_SESSIONS_VIEW = """
    CREATE VIEW IF NOT EXISTS {sessions} AS
    WITH marked AS (
        SELECT *, first_start - lag(last_start) OVER bike > INTERVAL {gap_sec:d} SECONDS AS resumes
        FROM {slots}
        WINDOW bike AS (PARTITION BY bikeid ORDER BY slot)
    ),
    numbered AS (
        SELECT *, count_if(resumes) OVER (PARTITION BY bikeid ORDER BY slot) AS session_no
        FROM marked
    )
    SELECT
        bikeid,
        min(first_start) AS first_start,
        max(last_start) AS last_start,
        sum(tripCount) AS tripCount,
        sum(total_duration_sec) AS total_duration_sec
    FROM numbered
    GROUP BY bikeid, session_no
"""


def start_bike_positions(
    topics: Topics,
    settings: StreamSettings,
    table: str,
    input_topic: str = TRIP_TOPIC,
) -> StreamingQuery:
    """Maintain the end station of each bike's latest trip, queryable as ``table``.

    Trips are ordered by start time first, so a late message never overwrites a newer position.
    """
    position = struct(
        col("toStation").alias("station"),
        col("started_at").alias("start_time"),
        "durationSec",
    )
    positions = (
        timed_trips(parse_trips(topics.stream(input_topic), "bikeid"))
        .filter(is_not_blank("bikeid") & is_not_blank("toStation"))
        .groupBy("bikeid")
        .agg(max_by(position, struct("started_at", *LOG_ORDER)).alias("latest"))
        .select("bikeid", "latest.*")
    )
    sink = KeyedTable(
        topics.spark, settings.folder("positions"), _POSITIONS_SCHEMA, ["bikeid"], table
    )
    return start_upserts(positions, settings, sink)


def start_bike_sessions(
    topics: Topics,
    settings: StreamSettings,
    table: str,
    input_topic: str = TRIP_TOPIC,
    gap_sec: int = SESSION_GAP_SEC,
) -> StreamingQuery:
    """Sessionize each bike's trips and expose the sessions as the view ``table``.

    A session ends when consecutive trips start more than ``gap_sec`` apart. Spark's session
    windows either drop late trips or emit every session in every batch. Instead, trips are
    aggregated into time slots of ``gap_sec``, since such a slot never spans two sessions. A batch
    upserts only the affected slots and the view merges adjacent ones, so a late trip can merge
    two sessions without a retraction.
    """
    slot = floor(to_seconds(col("started_at")) / gap_sec)
    slots = (
        timed_trips(parse_trips(topics.stream(input_topic), "bikeid"))
        .filter(is_not_blank("bikeid"))
        .groupBy("bikeid", slot.alias("slot"))
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            trip_count(),
            total_duration(),
        )
    )
    spark, slots_view = topics.spark, f"{table}_slots"
    sink = KeyedTable(
        spark, settings.folder("slots"), _SLOTS_SCHEMA, ["bikeid", "slot"], slots_view
    )
    view_names = {"sessions": identifier(table), "slots": identifier(slots_view)}
    spark.sql(_SESSIONS_VIEW.format(**view_names, gap_sec=gap_sec))
    return start_upserts(slots, settings, sink)
