"""Per-message history of the daily metrics, reconstructed from the trip topic's log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from spokeline.operators.messages import parse_trips
from spokeline.operators.ranking import rank_key
from spokeline.operators.running import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from spokeline.operators.trips import (
    has_start_station,
    timed_trips,
    trip_count,
    valid_trips,
)
from spokeline.schemas import LOG_ORDER
from spokeline.sources.scratch import materialize


def totals_changelog(log_df: DataFrame) -> DataFrame:
    """Compute the day's running trip count and mean duration after each valid trip message."""
    trips_df = materialize(
        valid_trips(parse_trips(log_df)).select(*LOG_ORDER, "day", "durationSec")
    )
    aggregates = {
        "tripCount": running_sum(lit(1)),
        "total_sec": running_sum(col("durationSec")),
    }
    return with_running_aggregates(trips_df, ["day"], LOG_ORDER, aggregates).select(
        "partition_no",
        "log_offset",
        "day",
        "tripCount",
        (col("total_sec") / col("tripCount")).alias("avgTripDurationSec"),
    )


def top_start_station_changes(log_df: DataFrame) -> DataFrame:
    """Find the messages that changed their day's top start station.

    Counts only increase, so the running minimum of the rank key gives the current top station. A
    message changes it when a different station's updated rank key is below that minimum.
    """
    trips_df = valid_trips(parse_trips(log_df)).filter(has_start_station())
    running_counts_df = with_running_aggregates(
        materialize(trips_df.select(*LOG_ORDER, "day", "fromStation")),
        ["day", "fromStation"],
        LOG_ORDER,
        {"tripCount": running_sum(lit(1))},
    )
    current_key = rank_key(col("tripCount"), col("fromStation"))
    previous_top = col("leader")
    running_top_df = with_running_aggregates(
        running_counts_df,
        ["day"],
        LOG_ORDER,
        {"leader": running_min(current_key).before_row()},
    )
    is_new_top = (current_key < previous_top) & (
        col("fromStation") != previous_top["name"]
    )
    return running_top_df.filter(previous_top.isNull() | is_new_top).select(
        "partition_no",
        "log_offset",
        "day",
        col("fromStation").alias("topStartStation"),
        "tripCount",
        previous_top["name"].alias("previous_station"),
    )


def late_arrivals(log_df: DataFrame) -> DataFrame:
    """Count each date's trips by ingestion delay in days, with the cumulative share received."""
    days_late = datediff(col("appended_at").cast("date"), "trip_date").cast("bigint")
    counts_df = (
        timed_trips(parse_trips(log_df))
        .groupBy("trip_date", days_late.alias("days_late"))
        .agg(trip_count())
    )
    date_window = Window.partitionBy("trip_date")
    running_count = F.sum("tripCount").over(date_window.orderBy("days_late"))
    return counts_df.withColumn(
        "known_share", running_count / F.sum("tripCount").over(date_window)
    )
