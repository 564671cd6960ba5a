"""Route-level reports. A route is an ordered pair of start and end station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, when

from spokeline.functions.text import name_order
from spokeline.operators.lookup import join_lookup
from spokeline.operators.percentiles import exact_percentiles
from spokeline.operators.ranking import top_per_group
from spokeline.operators.trips import ROUTE, mean_duration, routed_trips, trip_count

TOP_ROUTES = 3
MIN_TRIPS_FOR_OUTLIERS = 10
OUTLIER_IQR_MULTIPLIER = 3


def origin_destination_matrix(df: DataFrame) -> DataFrame:
    """Compute each route's trip count, mean duration, origin share and reverse trip count.

    The windows run on one row per route, so a partition has at most one row per destination
    (origin window) or two rows (station pair window).
    """
    routes_df = routed_trips(df).groupBy(*ROUTE).agg(trip_count(), mean_duration())
    route_trips = col("tripCount")
    origin_total = F.sum(route_trips).over(Window.partitionBy("fromStation"))
    pair_total = F.sum(route_trips).over(
        Window.partitionBy(least(*ROUTE), greatest(*ROUTE))
    )
    is_round_trip = col("fromStation") == col("toStation")
    return routes_df.withColumns(
        {
            "origin_share": route_trips / origin_total,
            "reverse_trips": when(is_round_trip, route_trips).otherwise(
                pair_total - route_trips
            ),
        }
    )


def top_routes(df: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """Return each day's ``top_n`` routes by trip count, breaking ties by ascending station name."""
    counts_df = routed_trips(df).groupBy("day", *ROUTE).agg(trip_count())
    order_by = [desc("tripCount"), *map(name_order, ROUTE)]
    return top_per_group(counts_df, ["day"], order_by, top_n).select(
        "day", "rank", *ROUTE, "tripCount"
    )


def duration_outliers(
    df: DataFrame,
    min_trips: int = MIN_TRIPS_FOR_OUTLIERS,
    iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER,
) -> DataFrame:
    """Find trips whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their route."""
    trips_df = routed_trips(df).select("load_id", "row_no", *ROUTE, "durationSec")
    quartiles_df = exact_percentiles(
        trips_df, ROUTE, "durationSec", {"lower": 25, "upper": 75}
    )
    threshold = col("upper") + iqr_multiplier * (col("upper") - col("lower"))
    thresholds_df = quartiles_df.filter(col("row_count") >= min_trips).select(
        *ROUTE, threshold.alias("limit_sec")
    )
    return (
        join_lookup(trips_df, thresholds_df, ROUTE)
        .filter(col("durationSec") > col("limit_sec"))
        .select(*trips_df.columns, "limit_sec")
    )
