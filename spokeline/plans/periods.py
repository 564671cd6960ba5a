"""Demand over time: calendar rollups, rolling weekly windows and peak concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    floor,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from spokeline.functions.clock import (
    SECONDS_PER_DAY,
    from_seconds,
    to_seconds,
    ceil_seconds,
)
from spokeline.functions.trip_fields import explode_periods
from spokeline.operators.ranking import rank_key
from spokeline.operators.running import running_sum, with_running_aggregates
from spokeline.operators.trips import (
    has_start_station,
    timed_trips,
    total_duration,
    trip_count,
)
from spokeline.sources.scratch import materialize

_WEEK_DAYS = 7


def rollup(df: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and top start station per day, month, year and overall.

    Trips are pre-aggregated by day and station, so only the aggregates are exploded to each level.
    """
    daily_df = (
        timed_trips(df)
        .groupBy("day", "fromStation")
        .agg(trip_count(), total_duration())
    )
    station_totals_df = (
        daily_df.select("*", explode_periods("day", "day", "month", "year"))
        .groupBy("level", "period", "fromStation")
        .agg(
            F.sum("tripCount").alias("trips"),
            F.sum("total_duration_sec").alias("seconds"),
        )
    )
    top_start = F.min(
        when(has_start_station(), rank_key(col("trips"), col("fromStation")))
    )
    return station_totals_df.groupBy("level", "period").agg(
        F.sum("trips").alias("tripCount"),
        (F.sum("seconds") / F.sum("trips")).alias("avgTripDurationSec"),
        top_start["name"].alias("topStartStation"),
        top_start["count"].alias("topStartTripCount"),
    )


def rolling_weeks(df: DataFrame) -> DataFrame:
    """Compute trailing 7-day metrics and the prior week's trip count for each date with trips."""
    daily_df = timed_trips(df).groupBy("trip_date").agg(trip_count(), total_duration())
    # Explode each date's totals onto the next 13 dates to avoid an unpartitioned window.
    day_offset = col("age")
    daily_trips = col("tripCount")
    exploded_df = daily_df.withColumn(
        "age", explode(sequence(lit(0), lit(2 * _WEEK_DAYS - 1)))
    )
    is_current_week = day_offset < _WEEK_DAYS
    week_trips = F.sum(when(is_current_week, daily_trips))
    week_seconds = F.sum(when(is_current_week, col("total_duration_sec")))
    return (
        exploded_df.groupBy(date_add("trip_date", day_offset).alias("trip_date"))
        .agg(
            F.sum(when(day_offset == 0, daily_trips)).alias("tripCount"),
            week_trips.alias("week_trips"),
            (week_seconds / week_trips).alias("week_avg_duration_sec"),
            F.sum(when(is_current_week, 0).otherwise(daily_trips)).alias(
                "previous_week_trips"
            ),
        )
        .filter(daily_trips.isNotNull())
    )


def peak_concurrency(df: DataFrame) -> DataFrame:
    """Find each date's peak number of concurrent trips and when it was first reached.

    Concurrency is measured at trip start times. Start and end events are netted per second, so
    the running sum covers at most 86,400 rows per date. Only one total per date carries forward.
    """
    start = to_seconds(col("started_at"))
    end = start + ceil_seconds(col("durationSec"))
    events = array(
        struct(start.alias("second"), lit(1).alias("change")),
        struct(end.alias("second"), lit(-1).alias("change")),
    )
    deltas_df = materialize(
        timed_trips(df)
        .filter(col("durationSec") > 0)
        .select(inline(events))
        .groupBy("second")
        .agg(
            F.sum("change").alias("net_change"),
            (F.max("change") > 0).alias("has_start"),
        )
        .withColumn("day_no", floor(col("second") / SECONDS_PER_DAY))
    )
    aggregates = {"under_way": running_sum(col("net_change"))}
    concurrency_df = with_running_aggregates(
        deltas_df, [], ["second"], aggregates, segment="day_no"
    )
    event_time = from_seconds(col("second"))
    return (
        concurrency_df.filter("has_start")
        .groupBy(event_time.cast("date").alias("trip_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            min_by(event_time, struct(-col("under_way"), "second")).alias("peak_time"),
        )
    )
