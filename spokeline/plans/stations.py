"""Station-level reports.

Trips are pre-aggregated, so a station's window partition has one row per date, hour of the week,
second of the day or station name, regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    greatest,
    hour,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from spokeline.functions.clock import (
    END_OF_CALENDAR_SEC,
    from_seconds,
    iso_weekday,
    to_seconds,
    ceil_seconds,
)
from spokeline.functions.text import is_not_blank, name_order
from spokeline.operators.metrics import TOP_STATIONS, CountKind, get_top_stations, tally
from spokeline.operators.trips import (
    ROUTE,
    has_route,
    has_start_station,
    mean_duration,
    explode_trip_stations,
    timed_trips,
    trip_count,
)


def hourly_demand(df: DataFrame) -> DataFrame:
    """Aggregate departures by station, weekday and hour, with their share of the station total."""
    hourly_df = (
        timed_trips(df)
        .filter(has_start_station())
        .groupBy(
            col("fromStation").alias("station"),
            iso_weekday("trip_date").alias("weekday"),
            hour("started_at").alias("start_hour"),
        )
        .agg(trip_count(), mean_duration())
    )
    station_total = F.sum("tripCount").over(Window.partitionBy("station"))
    return hourly_df.withColumn("station_share", col("tripCount") / station_total)


def net_flow(df: DataFrame) -> DataFrame:
    """Compute each station's daily net flow (arrivals minus departures) and its running total."""
    endpoints_df = (
        timed_trips(df)
        .filter(has_route())
        .select("trip_date", posexplode(array(*ROUTE)).alias("end", "station"))
    )
    daily_df = endpoints_df.groupBy("trip_date", "station").agg(
        count_if(col("end") == 0).alias("departures"),
        count_if(col("end") == 1).alias("arrivals"),
    )
    net_change = col("arrivals") - col("departures")
    window = Window.partitionBy("station").orderBy("trip_date")
    return daily_df.withColumns(
        {"net_flow": net_change, "running_net_flow": F.sum(net_change).over(window)}
    )


def stock_needs(df: DataFrame) -> DataFrame:
    """Compute the bikes and free docks a station needs at midnight to avoid rebalancing that day.

    Arrival time is the start time plus the duration rounded up, and may fall on a later date.
    Arrivals and departures within the same second cancel out.
    """
    start = to_seconds(col("started_at"))
    events = [
        struct(
            col(station).alias("station"),
            second.alias("second"),
            lit(delta).alias("bikes"),
        )
        for station, second, delta in (
            ("fromStation", start, -1),
            ("toStation", start + ceil_seconds(col("durationSec")), 1),
        )
    ]
    deltas_df = (
        timed_trips(df)
        .select(inline(array(*events)))
        .filter(is_not_blank("station") & (col("second") < END_OF_CALENDAR_SEC))
        .groupBy("station", "second")
        .agg(F.sum("bikes").alias("bikes"))
        .withColumn("trip_date", from_seconds(col("second")).cast("date"))
    )
    intraday_window = Window.partitionBy("trip_date", "station").orderBy("second")
    return (
        deltas_df.withColumn("gained", F.sum("bikes").over(intraday_window))
        .groupBy("trip_date", "station")
        .agg(
            greatest(-F.min("gained"), lit(0)).alias("bikes_needed"),
            greatest(F.max("gained"), lit(0)).alias("free_docks_needed"),
        )
    )


def busiest_streaks(df: DataFrame, top_n: int = TOP_STATIONS) -> DataFrame:
    """Find streaks of consecutive dates on which a station ranked in the ``top_n`` by traffic."""
    top_stations_df = get_top_stations(
        tally(timed_trips(df), [CountKind.TRAFFIC]), top_n
    )
    date = col("day").cast("date")
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    streak_key = date_sub(
        date, row_number().over(Window.partitionBy("station").orderBy("day"))
    )
    return (
        top_stations_df.withColumn("streak", streak_key)
        .groupBy("station", "streak")
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count("*").alias("streak_days"),
            F.min("rank").alias("best_rank"),
        )
        .drop("streak")
    )


def name_history(df: DataFrame) -> DataFrame:
    """List each station id's names with first and last seen times, flagging the most frequent."""
    names_df = (
        explode_trip_stations(timed_trips(df))
        .groupBy("station_id", "station_name")
        .agg(
            count("*").alias("use_count"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )
    frequency_window = Window.partitionBy("station_id").orderBy(
        desc("use_count"), name_order("station_name")
    )
    return names_df.withColumn("is_main", row_number().over(frequency_window) == 1)
