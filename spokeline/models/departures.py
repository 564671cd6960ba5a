"""Forecast daily departures per station.

A single station is too noisy to estimate seasonality from. Instead, the recent citywide level is
estimated from all stations and allocated by each station's longer-term share. Weekdays and
weekends are modelled separately.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    try_divide,
    when,
)

from spokeline.functions.clock import is_weekend
from spokeline.operators.lookup import join_lookup
from spokeline.operators.trips import has_start_station
from spokeline.sources.scratch import materialize

HORIZON_DAYS = 14

_LEVEL_HALF_LIFE_DAYS = 7
_SHARE_HALF_LIFE_DAYS = 21


def forecast(
    trips: DataFrame,
    first_date: date,
    last_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast departures after ``last_date`` from the timed trips between the two given dates.

    Returns one row per forecast date and station with past departures. ``forecast_trips`` is the
    median count, which minimizes absolute error. ``actual_trips`` is the observed count, or 0.
    """
    trip_date = col("trip_date")
    departures = col("departures")
    horizon = (last_date + timedelta(days=1), last_date + timedelta(days=horizon_days))
    daily_counts = materialize(
        trips.filter(has_start_station() & trip_date.between(first_date, horizon[1]))
        .groupBy(col("fromStation").alias("station"), trip_date)
        .agg(count("*").alias("departures"))
    )

    def decay_weight(half_life_days: int) -> Column:
        return F.pow(0.5, datediff(lit(last_date), trip_date) / half_life_days)

    def explode_date_range(start: date, end: date) -> Column:
        return explode(sequence(lit(start), lit(end))).alias("trip_date")

    weekend_flag = is_weekend(trip_date).alias("is_weekend")
    station_totals = (
        daily_counts.filter(trip_date <= last_date)
        .groupBy("station", weekend_flag)
        .agg(
            F.sum(departures * decay_weight(_SHARE_HALF_LIFE_DAYS)).alias("usual"),
            F.sum(departures * decay_weight(_LEVEL_HALF_LIFE_DAYS)).alias("recent"),
        )
    )
    # Take the weights from a full calendar so that dates with no trips also lower the level.
    calendar = (
        trips.sparkSession.range(1, numPartitions=1)
        .select(explode_date_range(first_date, last_date))
        .select(weekend_flag, decay_weight(_LEVEL_HALF_LIFE_DAYS).alias("recent_days"))
    )
    city_scale = (
        station_totals.unionByName(calendar, allowMissingColumns=True)
        .groupBy("is_weekend")
        .agg(
            try_divide(F.sum("recent") / F.sum("recent_days"), F.sum("usual")).alias(
                "scale"
            )
        )
    )

    def estimate_mean(day_filter: Column) -> Column:
        return coalesce(F.max(when(day_filter, col("usual") * col("scale"))), lit(0.0))

    station_means = (
        join_lookup(station_totals, city_scale, ["is_weekend"])
        .groupBy("station")
        .agg(
            estimate_mean(col("is_weekend")).alias("weekend_mean"),
            estimate_mean(~col("is_weekend")).alias("workday_mean"),
        )
    )
    mean = when(is_weekend(trip_date), col("weekend_mean")).otherwise(
        col("workday_mean")
    )
    return (
        station_means.select("*", explode_date_range(*horizon))
        .join(daily_counts, ["station", "trip_date"], "left")
        .select(
            "station",
            trip_date,
            coalesce(departures, lit(0)).alias("actual_trips"),
            _poisson_median(mean).alias("forecast_trips"),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution as floor(mean + 1/3) (Choi, 1994)."""
    return floor(mean + 1 / 3).cast("double")
