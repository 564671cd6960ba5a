"""Deduplicated streaming daily totals: a resent or corrected trip replaces its previous version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    inline,
    lit,
    log10,
    max_by,
    nullif,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.text import is_not_blank
from spokeline.operators.messages import parse_trips
from spokeline.operators.metric_messages import (
    DAILY_TOTALS,
    MetricTopic,
    encode_metrics,
)
from spokeline.operators.trips import valid_trips
from spokeline.schemas import LOG_ORDER, TRIP_TOPIC
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.scratch import materialize
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import Batch, StreamSettings, current_batch_id, start

DISTINCT_TOTALS = tuple(
    metric.named(f"distinct-{metric.name}") for metric in DAILY_TOTALS
)

_CORRECTIONS_SCHEMA = "trip STRING, corrected STRUCT<day: STRING, durationSec: DOUBLE>"
_TOTALS_SCHEMA = "day STRING, magnitude BIGINT, trips BIGINT, seconds DOUBLE"


def start_distinct_totals(
    topics: Topics,
    settings: StreamSettings,
    input_topic: str = TRIP_TOPIC,
    metrics: tuple[MetricTopic, ...] = DISTINCT_TOTALS,
) -> StreamingQuery:
    """Publish the daily trip count and average duration over the latest version of each trip id.

    To retract a version, the job must know which one it counted. The state store holds the
    version counted when the trip first arrived, and a side table holds only the few trips
    corrected since, so a batch never scans the full trip history. A day with no remaining trips
    is deleted with a tombstone.
    """
    corrections_table = KeyedTable(
        topics.spark, settings.folder("corrections"), _CORRECTIONS_SCHEMA, ["trip"]
    )
    totals_table = KeyedTable(
        topics.spark, settings.folder("totals"), _TOTALS_SCHEMA, ["day", "magnitude"]
    )

    def publish_batch(batch: Batch) -> None:
        versions = materialize(batch.rows)
        existing_keys = versions.filter(col("first").isNotNull()).select("trip")
        changes = materialize(
            _find_changed_trips(
                versions, corrections_table.read(batch.id, existing_keys)
            )
        )
        corrected_trips = changes.filter(col("counted").isNotNull())
        corrections_table.upsert(
            corrected_trips.withColumnRenamed("latest", "corrected"), batch.id
        )
        updated_totals = totals_table.upsert(
            _compute_updated_totals(changes, totals_table.read(before=batch.id)),
            batch.id,
        )
        trip_count = nullif(F.sum("trips"), lit(0))
        daily_metrics = updated_totals.groupBy("day").agg(
            (F.sum("seconds") / trip_count).alias("avgTripDurationSec"),
            trip_count.alias("tripCount"),
        )
        topics.publish(
            encode_metrics(daily_metrics, metrics, tombstones=True), batch.commit_id
        )

    trips = valid_trips(parse_trips(topics.stream(input_topic), "trip_id"))
    return start(_get_trip_versions(trips), settings, publish_batch)


def _get_trip_versions(trips: DataFrame) -> DataFrame:
    """Return each trip's ``latest`` version and the last one from its first batch (null if new)."""
    version = struct("day", "durationSec")
    # A trip without an id is keyed by its log position, so it is never deduplicated.
    trip_key = when(is_not_blank("trip_id"), concat(lit("id "), "trip_id")).otherwise(
        concat_ws(" ", lit("message"), *LOG_ORDER)
    )
    latest_in_first_batch = F.max(
        struct((-col("batch_id")).alias("age"), *LOG_ORDER, "version")
    )
    seen_in_earlier_batch = -col("first.age") < col("last_batch_id")
    return (
        trips.withColumns({"batch_id": current_batch_id(), "version": version})
        .groupBy(trip_key.alias("trip"))
        .agg(
            max_by("version", struct(*LOG_ORDER)).alias("latest"),
            latest_in_first_batch.alias("first"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .select(
            "trip",
            "latest",
            when(seen_in_earlier_batch, col("first.version")).alias("first"),
        )
    )


def _find_changed_trips(versions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return trips that are new or whose ``latest`` version differs from the ``counted`` one."""
    return (
        versions.join(corrections, "trip", "left")
        .select("trip", "latest", coalesce("corrected", "first").alias("counted"))
        .filter(~col("latest").eqNullSafe(col("counted")))
    )


def _compute_updated_totals(
    changes: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Return all totals for the affected days, adding ``latest`` and retracting ``counted``."""
    deltas = changes.select(
        inline(
            array(_build_totals_delta("latest", 1), _build_totals_delta("counted", -1))
        )
    ).filter(col("day").isNotNull())
    affected_totals = previous_totals.join(
        deltas.select("day").distinct(), "day", "left_semi"
    )
    trip_count = F.sum("trips")
    return (
        deltas.unionByName(affected_totals)
        .groupBy("day", "magnitude")
        .agg(
            trip_count.alias("trips"),
            when(trip_count > 0, F.sum("seconds")).alias("seconds"),
        )
    )


def _build_totals_delta(version: str, sign: int) -> Column:
    """Build the signed delta that a trip version contributes to its day's totals.

    Durations are bucketed by magnitude and summed separately. Otherwise an extreme outlier would
    cause floating-point precision loss that retracting it could not undo.
    """
    duration = col(f"{version}.durationSec")
    return struct(
        col(f"{version}.day").alias("day"),
        floor(log10(duration + 1) / 6).alias("magnitude"),
        lit(sign).alias("trips"),
        (sign * duration).alias("seconds"),
    )
