"""A catalog table of the four daily metrics, refreshed incrementally as loads arrive.

A ranking cannot be updated from the top three alone, so state is kept in two auxiliary tables,
both partitioned by refresh number. ``<table>_tallies`` stores the partial aggregates, clustered
by day. ``<table>_counted`` is a bitmap of the rows included in those aggregates. It is written
last and serves as the commit marker for a refresh.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, shiftright, when, zeroifnull

from spokeline.operators.lookup import join_lookup
from spokeline.operators.metrics import (
    DAILY_METRICS_SCHEMA,
    sum_counts,
    build_metrics_from_counts,
    tally,
)
from spokeline.operators.trips import ROUTE, valid_trips
from spokeline.sources import catalog, table_rewrites
from spokeline.sources.scratch import materialize, scratch_scope
from spokeline.sources.versioned_table import VersionedTable

_REFRESH_COLUMN = "refresh_no"
_COUNTS_SCHEMA = (
    "day STRING, kind STRING, station STRING, count BIGINT, total_duration_sec DOUBLE"
)
_PROCESSED_BITMAP_SCHEMA = "load_id BIGINT, word_no BIGINT, bits BIGINT"
_WORD_SHIFT = 6
# Maximum number of days to push down as an IN filter, which lets the scan skip all other days.
_MAX_PUSHDOWN_DAYS = 1000


def refresh(
    df: DataFrame, table: str, provider: str = catalog.DEFAULT_PROVIDER
) -> DataFrame:
    """Upsert metrics for the loaded rows, recomputing only the affected days.

    Rows may arrive out of order, be replayed or come from partial loads; none is counted twice.
    Returns the table's rows with a ``refresh_action`` of ``inserted``, ``updated`` or ``kept``.
    """
    spark = df.sparkSession
    refresh_ddl = f"{_REFRESH_COLUMN} BIGINT"
    metrics_table = VersionedTable.ensure(
        spark, table, DAILY_METRICS_SCHEMA, "day", refresh_ddl, provider
    )
    state_tables = {
        f"{table}_tallies": _COUNTS_SCHEMA,
        f"{table}_counted": _PROCESSED_BITMAP_SCHEMA,
    }
    for name, schema in state_tables.items():
        catalog.create_table(
            spark, name, f"{schema}, {refresh_ddl}", [_REFRESH_COLUMN], True, provider
        )
    counts_table, bitmap_table = state_tables

    with scratch_scope():
        _count_new_rows(df, counts_table, bitmap_table)
    last_committed = _get_last_refresh_no(spark, bitmap_table)
    last_merged = (
        metrics_table.stored_rows().agg(F.max(_REFRESH_COLUMN)).first()[0] or 0
    )
    counts_df = spark.table(counts_table).filter(col(_REFRESH_COLUMN) <= last_committed)
    action = when(col("tripCount").isNull(), "inserted").otherwise("updated")
    stale_days_df = materialize(
        counts_df.filter(col(_REFRESH_COLUMN) > last_merged)
        .select("day")
        .distinct()
        .join(spark.table(table), "day", "left")
        .select("day", action.alias("refresh_action"))
    )
    if last_committed > last_merged:
        updates_df = build_metrics_from_counts(
            sum_counts(_filter_by_days(counts_df, stale_days_df))
        )
        metrics_table.merge(
            updates_df.withColumn(_REFRESH_COLUMN, lit(last_committed).cast("bigint")),
            [_REFRESH_COLUMN],
        )
    return (
        spark.table(table)
        .join(stale_days_df, "day", "left")
        .fillna({"refresh_action": "kept"})
    )


def _count_new_rows(df: DataFrame, counts_table: str, bitmap_table: str) -> None:
    """Aggregate the unprocessed valid trips, then mark them as processed in the bitmap."""
    spark = df.sparkSession
    word_keys = ["load_id", "word_no"]
    processed_df = spark.table(bitmap_table).filter(
        catalog.build_range_filter(df, "load_id")
    )
    trips_df = valid_trips(df).select(
        "load_id",
        shiftright("row_no", _WORD_SHIFT).alias("word_no"),
        expr(f"shiftleft(1L, int(row_no & {(1 << _WORD_SHIFT) - 1}))").alias("bit"),
        "day",
        "durationSec",
        *ROUTE,
    )
    bitmap_df = processed_df.groupBy(*word_keys).agg(bit_or("bits").alias("bits"))
    is_new = zeroifnull("bits").bitwiseAND(col("bit")) == 0
    new_trips_df = join_lookup(trips_df, bitmap_df, word_keys, "left").filter(is_new)

    refresh_no = lit(_get_last_refresh_no(spark, bitmap_table) + 1)
    new_counts_df = (
        tally(new_trips_df)
        .repartitionByRange("day", "station")
        .sortWithinPartitions("day")
    )
    new_bitmap_df = new_trips_df.groupBy(*word_keys).agg(bit_or("bit").alias("bits"))
    for output_df, table in (
        (new_counts_df, counts_table),
        (new_bitmap_df, bitmap_table),
    ):
        table_rewrites.replace_partitions(
            output_df.withColumn(_REFRESH_COLUMN, refresh_no), table, _REFRESH_COLUMN
        )


def _get_last_refresh_no(spark: SparkSession, bitmap_table: str) -> int:
    partition_names = catalog.partitions(spark, bitmap_table)
    return max((int(name.partition("=")[2]) for name in partition_names), default=0)


def _filter_by_days(counts_df: DataFrame, days_df: DataFrame) -> DataFrame:
    days = [row.day for row in days_df.take(_MAX_PUSHDOWN_DAYS + 1)]
    if len(days) > _MAX_PUSHDOWN_DAYS:
        return counts_df.join(days_df, "day", "left_semi")
    return counts_df.filter(col("day").isin(days))
