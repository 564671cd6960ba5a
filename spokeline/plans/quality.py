"""Data quality reports for the loaded trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    posexplode,
    when,
)

from spokeline.functions.clock import parse_timestamp
from spokeline.functions.text import fingerprint, is_blank, is_not_blank, or_empty
from spokeline.operators.lookup import join_lookup
from spokeline.operators.trips import (
    has_route,
    has_start_station,
    is_valid,
    timed_trips,
    with_metric_inputs,
)
from spokeline.schemas import LOAD_ORDER, TRIP_FIELDS

CLOCK_TOLERANCE_SEC = 60


def metric_coverage(df: DataFrame) -> DataFrame:
    """Count the rows per load that pass each of the metrics' input filters."""
    return (
        with_metric_inputs(df)
        .groupBy("load_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_valid()).alias("valid_trips"),
            count_if(is_valid() & has_start_station()).alias("with_start"),
            count_if(is_valid() & has_route()).alias("with_both"),
        )
    )


def field_profile(df: DataFrame) -> DataFrame:
    """Compute the null, blank and exact distinct counts and maximum length of each trip field."""
    value = col("value")
    frequency = col("frequency")
    value_counts_df = (
        df.select(posexplode(array(*TRIP_FIELDS)).alias("field_no", "value"))
        .groupBy("field_no", "value")
        .agg(count("*").alias("frequency"))
    )
    profiles_df = value_counts_df.groupBy("field_no").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        F.sum(when(value.isNotNull() & is_blank(value), frequency)).alias(
            "blank_count"
        ),
        count_if(is_not_blank(value)).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )
    # Left join from the field names so that every field has a row, even for empty input.
    field_names = posexplode(lit(list(TRIP_FIELDS))).alias("field_no", "field")
    fields_df = df.sparkSession.range(1, numPartitions=1).select(field_names)
    return fields_df.join(profiles_df, "field_no", "left").drop("field_no").fillna(0)


def clock_mismatches(
    df: DataFrame, tolerance_sec: float = CLOCK_TOLERANCE_SEC
) -> DataFrame:
    """Find trips whose reported duration and start-to-end time differ by over ``tolerance_sec``."""
    elapsed_sec = (parse_timestamp(col("end_time")) - col("started_at")).cast("bigint")
    return (
        timed_trips(df)
        .select(
            "load_id",
            "row_no",
            "trip_id",
            "durationSec",
            elapsed_sec.alias("clock_sec"),
        )
        .filter(F.abs(col("durationSec") - col("clock_sec")) > tolerance_sec)
    )


def repeated_trip_ids(df: DataFrame) -> DataFrame:
    """Find duplicate trip ids. A ``version_count`` above 1 indicates conflicting records."""
    with_id_df = df.filter(is_not_blank("trip_id"))
    # Duplicates are rare, so count by id alone before comparing full rows.
    duplicate_ids_df = (
        with_id_df.groupBy("trip_id").count().filter(col("count") > 1).select("trip_id")
    )
    versions_df = with_id_df.select(
        "trip_id",
        *LOAD_ORDER,
        fingerprint(*map(or_empty, TRIP_FIELDS)).alias("version")
    )
    return (
        join_lookup(versions_df, duplicate_ids_df, ["trip_id"], "left_semi")
        .groupBy("trip_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("load_id").alias("load_count"),
            count_distinct("version").alias("version_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
