"""Batch reports over the raw trip data."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans import (
    bikes,
    daily,
    loads,
    network,
    periods,
    quality,
    routes,
    sketches,
    stations,
)
from spokeline.sources.datasets import raw_trips


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four daily metrics in a single pass over the trips."""
    return daily.all_metrics(raw_trips(spark, data_dir))


def avg_duration_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip duration per day."""
    return daily.average_duration(raw_trips(spark, data_dir))


def trip_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per day."""
    return daily.count_trips(raw_trips(spark, data_dir))


def station_departures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and day."""
    return daily.departures(raw_trips(spark, data_dir))


def top_start_station_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular start station for each day."""
    return daily.top_start_station(raw_trips(spark, data_dir))


def station_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures plus arrivals per station and day."""
    return daily.traffic(raw_trips(spark, data_dir))


def top_three_stations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest stations for each day."""
    return daily.busiest_stations(raw_trips(spark, data_dir))


def daily_metrics_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics after deduplicating reloaded trips and applying corrections."""
    return daily.deduplicated_metrics(raw_trips(spark, data_dir))


def rider_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip count and average duration by user type, gender and birth decade."""
    return daily.rider_segments(raw_trips(spark, data_dir))


def duration_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail duration percentiles, which are robust to outliers."""
    return daily.duration_percentiles(raw_trips(spark, data_dir))


def sample_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 trips per day as input for test runs."""
    return daily.sample(raw_trips(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip count, average duration and top start station by day, month, year and overall."""
    return periods.rollup(raw_trips(spark, data_dir))


def rolling_week_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day metrics for each date, with a week-over-week comparison."""
    return periods.rolling_weeks(raw_trips(spark, data_dir))


def peak_concurrent_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per date for fleet sizing."""
    return periods.peak_concurrency(raw_trips(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, including each route's reverse flow."""
    return routes.origin_destination_matrix(raw_trips(spark, data_dir))


def top_three_routes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes by trip count for each day."""
    return routes.top_routes(raw_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are unusually long for their route, e.g. due to improperly docked bikes."""
    return routes.duration_outliers(raw_trips(spark, data_dir))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures by weekday and hour."""
    return stations.hourly_demand(raw_trips(spark, data_dir))


def station_net_flow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow of bikes to plan rebalancing."""
    return stations.net_flow(raw_trips(spark, data_dir))


def station_stock_needs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many bikes and free docks each station needs at the start of each day."""
    return stations.stock_needs(raw_trips(spark, data_dir))


def station_top_three_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive dates on which a station ranked among the three busiest."""
    return stations.busiest_streaks(raw_trips(spark, data_dir))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each station ID, since renames split metrics across names."""
    return stations.name_history(raw_trips(spark, data_dir))


def bike_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, ride time and longest idle period per bike for maintenance planning."""
    return bikes.usage(raw_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where bikes were relocated between consecutive trips."""
    return bikes.relocations(raw_trips(spark, data_dir))


def station_rebalancing_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes moved into and out of each station per day outside of recorded trips."""
    return bikes.rebalancing(raw_trips(spark, data_dir))


def bike_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent records where two trips on the same bike overlap in time."""
    return bikes.overlaps(raw_trips(spark, data_dir))


def metric_coverage_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that contribute to each metric."""
    return quality.metric_coverage(raw_trips(spark, data_dir))


def trip_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 12 trip fields for missing, distinct and longest values."""
    return quality.field_profile(raw_trips(spark, data_dir))


def duration_clock_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose reported duration does not match their start and end timestamps."""
    return quality.clock_mismatches(raw_trips(spark, data_dir))


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips loaded more than once, either as exact duplicates or as conflicting versions."""
    return quality.repeated_trip_ids(raw_trips(spark, data_dir))


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that duplicate an earlier load and inflate the counts."""
    return loads.repeated_loads(raw_trips(spark, data_dir))


def approx_distinct_bikes_and_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bike and route counts per day, per month and overall."""
    return sketches.distinct_bikes_and_routes(raw_trips(spark, data_dir))


def approx_station_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration quantiles for each start station."""
    return sketches.station_duration_quantiles(raw_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of all trips, with approximate counts."""
    return sketches.frequent_routes(raw_trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the trip graph."""
    return network.station_pagerank(raw_trips(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs and names that refer to the same physical station."""
    return network.identity_groups(raw_trips(spark, data_dir))


def daily_metrics_by_physical_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics with renames and spelling variants resolved to a single station."""
    return network.metrics_by_physical_station(raw_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: communities of stations whose trips are mostly internal."""
    return network.service_areas(raw_trips(spark, data_dir))


def ride_times_from_busiest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical ride time from the busiest station to every other station."""
    return network.ride_times_from_busiest(raw_trips(spark, data_dir))
