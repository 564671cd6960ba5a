"""Reports on each bike's ride history: usage, relocations, rebalancing and overlaps.

After deduplication a bike has at most one ride per second, which bounds its rides per time bucket.
Ride-level operations are partitioned by bike and time bucket (``stretch``), never by bike alone.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    posexplode,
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
from spokeline.functions.text import is_not_blank
from spokeline.operators.ranking import latest_per_key
from spokeline.operators.running import running_max, with_running_aggregates
from spokeline.operators.trips import (
    ROUTE,
    has_start_station,
    timed_trips,
    total_duration,
)
from spokeline.schemas import LOAD_ORDER
from spokeline.sources.scratch import materialize

_TIME_BUCKET_SEC = 7 * SECONDS_PER_DAY

# Bin widths in seconds for the range join that matches overlapping rides, finest first.
_RANGE_JOIN_BIN_WIDTHS = (1 << 10, 1 << 15, 1 << 20)


def usage(df: DataFrame) -> DataFrame:
    """Compute each bike's ride count, total duration, active days and longest gap between rides."""
    start = col("start")
    day_index = floor(start / SECONDS_PER_DAY)
    bucket_stats = (
        _deduplicate_rides(df, "durationSec")
        .withColumns(
            {
                "idle": _idle_seconds_before(
                    "start", "start", "durationSec", _time_bucket_window()
                ),
                "opens_day": ~day_index.eqNullSafe(
                    lag(day_index).over(_time_bucket_window())
                ),
            }
        )
        .groupBy("bikeid", "stretch")
        .agg(
            count("*").alias("ride_count"),
            total_duration(),
            count_if("opens_day").alias("active_days"),
            F.min(start).alias("first"),
            F.max(start).alias("last"),
            max_by("durationSec", start).alias("last_duration"),
            F.max("idle").alias("idle_within"),
        )
    )
    bike_window = Window.partitionBy("bikeid").orderBy("stretch")
    idle_between_buckets = _idle_seconds_before(
        "first", "last", "last_duration", bike_window
    )
    longest_idle = F.max(greatest("idle_within", "idle"))
    return (
        bucket_stats.withColumn("idle", idle_between_buckets)
        .groupBy("bikeid")
        .agg(
            F.sum("ride_count").alias("ride_count"),
            F.sum("total_duration_sec").alias("total_duration_sec"),
            F.sum("active_days").alias("active_days"),
            from_seconds(F.min("first")).alias("first_start"),
            from_seconds(F.max("last")).alias("last_start"),
            when(longest_idle < 0, 0.0)
            .otherwise(longest_idle)
            .alias("longest_idle_sec"),
        )
    )


def relocations(df: DataFrame) -> DataFrame:
    """Find rides whose start station differs from the end station of the bike's previous ride."""
    ride = col("ride")
    prev_ride = col("previous")
    prev_station = col("previous.toStation")
    is_relocated = (
        has_start_station()
        & is_not_blank(prev_station)
        & (col("fromStation") != prev_station)
    )
    is_boundary = prev_ride.isNull() | col("next_start").isNull()
    candidates = (
        _deduplicate_rides(df, *ROUTE)
        .withColumn("ride", struct("start", "toStation"))
        .withColumns(
            {
                "previous": lag(ride).over(_time_bucket_window()),
                "next_start": _next_start(),
            }
        )
        .filter(is_relocated | is_boundary)
    )
    # The first and last rides of a bike's buckets share a window partition; others each get their own.
    boundary_window = Window.partitionBy(
        "bikeid", when(~is_boundary, col("start"))
    ).orderBy("start")
    return (
        candidates.withColumn(
            "previous", coalesce(prev_ride, lag(ride).over(boundary_window))
        )
        .filter(is_relocated)
        .select(
            "bikeid",
            from_seconds(col("start")).alias("start_time"),
            from_seconds(prev_ride["start"]).alias("previous_start_time"),
            prev_station.alias("left_at"),
            col("fromStation").alias("found_at"),
        )
    )


def rebalancing(df: DataFrame) -> DataFrame:
    """Count bikes relocated from and to each station, by the date of the bike's next ride."""
    endpoints = relocations(df).select(
        col("start_time").cast("date").alias("trip_date"),
        posexplode(array("left_at", "found_at")).alias("end", "station"),
    )
    return endpoints.groupBy("trip_date", "station").agg(
        count_if(col("end") == 0).alias("bikes_taken"),
        count_if(col("end") == 1).alias("bikes_brought"),
    )


def overlaps(df: DataFrame) -> DataFrame:
    """Find pairs of rides on the same bike where the later starts before the earlier ends.

    A sweep-line pass first selects the few candidates for a binned range join. Each earlier ride
    is exploded into the time bins it spans, at a bin width suited to its duration, and joined to
    the later rides that start in those bins. The cost therefore scales with the number of
    overlaps rather than quadratically with a bike's ride count.
    """
    start = col("start")
    duration = col("durationSec")
    width = col("width")
    candidates = _find_overlap_candidates(df)

    fine, medium, coarse = _RANGE_JOIN_BIN_WIDTHS
    span = col("reach") - start
    bin_width = when(span < medium, fine).when(span < coarse, medium).otherwise(coarse)
    spanned_bins = sequence(floor(start / width), floor(col("reach") / width))
    earlier_rides = (
        candidates.filter("overruns")
        .withColumn("width", bin_width)
        .withColumn("cell", explode(spanned_bins))
        .select(
            "bikeid",
            "width",
            "cell",
            start.alias("first"),
            duration.alias("first_duration"),
        )
    )
    later_rides = (
        candidates.filter("is_overrun")
        .withColumn("width", explode(lit(list(_RANGE_JOIN_BIN_WIDTHS))))
        .select("bikeid", "width", floor(start / width).alias("cell"), start, duration)
    )

    first_remaining_sec = col("first_duration") - (start - col("first"))
    return (
        earlier_rides.join(later_rides.hint("merge"), ["bikeid", "width", "cell"])
        .filter((start > col("first")) & (first_remaining_sec > 0))
        .select(
            "bikeid",
            from_seconds(col("first")).alias("first_start"),
            from_seconds(start).alias("second_start"),
            least(first_remaining_sec, duration).alias("overlap_sec"),
        )
    )


def _find_overlap_candidates(df: DataFrame) -> DataFrame:
    """Return rides that may overlap a later ride or that start before an earlier ride ends.

    ``reach`` is the last second at which a later overlapping ride could start.
    """
    start = col("start")
    end = start + ceil_seconds(col("durationSec"))
    rides = with_running_aggregates(
        materialize(_deduplicate_rides(df, "durationSec")),
        ["bikeid"],
        ["start"],
        {
            "busy_until": running_max(end).before_row(),
            "last": running_max(start).whole_group(),
        },
        segment="stretch",
    )
    range_end = least(end - 1, "last")
    next_bucket_start = (col("stretch") + 1) * _TIME_BUCKET_SEC
    flagged = rides.select(
        "bikeid",
        "start",
        "durationSec",
        range_end.alias("reach"),
        (range_end >= coalesce(_next_start(), next_bucket_start)).alias("overruns"),
        (start < col("busy_until")).alias("is_overrun"),
    )
    return materialize(flagged.filter(col("overruns") | col("is_overrun")))


def _deduplicate_rides(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the last loaded trip per ``bikeid`` and ``start`` (in seconds), with ``extra_cols``."""
    trips = (
        timed_trips(df)
        .filter(is_not_blank("bikeid"))
        .select(
            "bikeid",
            to_seconds(col("started_at")).alias("start"),
            *extra_cols,
            *LOAD_ORDER
        )
    )
    rides = latest_per_key(trips, ["bikeid", "start"], LOAD_ORDER).drop(*LOAD_ORDER)
    return rides.withColumn("stretch", floor(col("start") / _TIME_BUCKET_SEC))


def _time_bucket_window() -> WindowSpec:
    return Window.partitionBy("bikeid", "stretch").orderBy("start")


def _next_start() -> Column:
    return lead("start").over(_time_bucket_window())


def _idle_seconds_before(
    start: str, last_start: str, last_duration: str, window: WindowSpec
) -> Column:
    """Return the seconds from the end of the previous row's last ride to this row's start."""
    return col(start) - lag(last_start).over(window) - lag(last_duration).over(window)
