"""Approximate aggregates from mergeable sketches, whose size does not grow with the trip count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from spokeline.functions.sketches import get_max_items_tracked
from spokeline.functions.text import is_not_blank
from spokeline.functions.trip_fields import explode_periods
from spokeline.operators.trips import (
    ROUTE,
    has_route,
    has_start_station,
    routed_trips,
    timed_trips,
    trip_count,
    valid_trips,
)

FREQUENT_ROUTE_SHARE = 0.001

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Partial sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def distinct_bikes_and_routes(df: DataFrame) -> DataFrame:
    """Estimate distinct bike and route counts per day, per month and overall.

    HyperLogLog sketches are built once per day and then unioned for the longer periods.
    """
    bike_hash = when(is_not_blank("bikeid"), xxhash64("bikeid"))
    route_hash = when(has_route(), xxhash64(*ROUTE))
    daily_df = (
        timed_trips(df)
        .select("day", bike_hash.alias("bike"), route_hash.alias("route"))
        .groupBy("day")
        .agg(
            trip_count(),
            hll_sketch_agg("bike", _HLL_PRECISION).alias("bikes"),
            hll_sketch_agg("route", _HLL_PRECISION).alias("routes"),
        )
    )
    return (
        daily_df.select("*", explode_periods("day", "day", "month"))
        .groupBy("level", "period")
        .agg(
            F.sum("tripCount").alias("tripCount"),
            hll_sketch_estimate(hll_union_agg("bikes")).alias("bike_estimate"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("route_estimate"),
        )
    )


def station_duration_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration per start station."""
    quantiles = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
    estimates = percentile_approx(
        "durationSec", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        valid_trips(df)
        .filter(has_start_station())
        .groupBy(col("fromStation").alias("station"))
        .agg(
            trip_count(),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)]
        )
    )


def frequent_routes(
    df: DataFrame, min_share: float = FREQUENT_ROUTE_SHARE
) -> DataFrame:
    """Find all routes with at least ``min_share`` of the trips, using a top-k sketch.

    The count error is at most ``min_share / 4`` of all trips, so the threshold is set to
    ``0.75 * min_share``. False positives are possible, but none has a share below ``min_share / 2``.
    """
    max_items_tracked = lit(get_max_items_tracked(error_share=min_share / 4))
    sketches_df = (
        routed_trips(df)
        .select(_route_key().alias("route"))
        .withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            trip_count(),
            call_function(
                "approx_top_k_accumulate", col("route"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    candidates = call_function(
        "approx_top_k_estimate", merged_sketch, lit(math.ceil(2 / min_share))
    )
    # Without a grouping key, Spark would try to finalize a sketch even for empty input.
    overall_df = sketches_df.groupBy(col("tripCount") > 0).agg(
        F.sum("tripCount").alias("total_trips"), candidates.alias("candidates")
    )
    route = from_json("item", "ARRAY<STRING>")
    return (
        overall_df.select("total_trips", inline("candidates"))
        .filter(col("count") >= 0.75 * min_share * col("total_trips"))
        .select(
            route[0].alias("fromStation"),
            route[1].alias("toStation"),
            col("count").alias("trip_estimate"),
            "total_trips",
        )
    )


def _route_key() -> Column:
    """Serialize the route as a JSON string, since the sketch does not support composite keys."""
    return to_json(array(*ROUTE))
