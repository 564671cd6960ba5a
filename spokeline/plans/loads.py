"""Detection of loads that duplicate all or part of an earlier load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from spokeline.functions.text import fingerprint, or_empty
from spokeline.operators.lookup import join_lookup
from spokeline.operators.running import running_min, with_running_aggregates
from spokeline.schemas import TRIP_FIELDS
from spokeline.sources.scratch import materialize


def repeated_loads(df: DataFrame) -> DataFrame:
    """Find loads whose rows all appear at the same positions in a single earlier load.

    To avoid pairwise comparisons, look up the first load containing each row. If all rows of a
    load resolve to the same load, that is its original. Otherwise, no load before the latest
    match can contain them all, so the search repeats with that match as its lower bound. It never
    goes past the load itself, and takes one iteration for a new load or a plain rerun.
    """
    row_hash = fingerprint(col("row_no").cast("string"), *map(or_empty, TRIP_FIELDS))
    hashes_df = materialize(df.select("load_id", row_hash.alias("content")))

    load_ranges_df = hashes_df.groupBy("content").agg(
        F.min("load_id").alias("holder"), F.max("load_id").alias("last_holder")
    )
    shared_hashes_df = load_ranges_df.filter(col("holder") < col("last_holder")).drop(
        "last_holder"
    )
    matches_df = join_lookup(hashes_df, shared_hashes_df, ["content"], "left")
    iterations = [
        _get_containing_load_range(
            matches_df.withColumn("holder", coalesce("holder", "load_id"))
        )
    ]

    earliest = col("earliest_holder")
    latest = col("latest_holder")
    is_candidate = latest < col("load_id")
    while not (
        unresolved_df := iterations[-1].filter(is_candidate & (earliest < latest))
    ).isEmpty():
        iterations.append(
            _find_first_containing_loads(
                hashes_df, unresolved_df.select("load_id", latest.alias("floor"))
            )
        )

    duplicates_df = reduce(DataFrame.unionByName, iterations).filter(
        is_candidate & (earliest == latest)
    )
    originals_df = iterations[0].select(
        col("load_id").alias("latest_holder"), col("row_count").alias("original_rows")
    )
    return duplicates_df.join(originals_df, "latest_holder").select(
        "load_id",
        latest.alias("original_load_id"),
        "row_count",
        (col("row_count") == col("original_rows")).alias("is_complete"),
    )


def _find_first_containing_loads(
    hashes_df: DataFrame, lower_bounds_df: DataFrame
) -> DataFrame:
    """Match each row of the given loads to the first load at or after ``floor`` that contains it.

    This is a forward as-of join: candidate and probe rows are unioned and scanned in descending
    load order with a running minimum of the candidate load id. Returns each load's match range.
    """
    probes_df = materialize(join_lookup(hashes_df, lower_bounds_df, ["load_id"]))
    candidates_df = join_lookup(
        hashes_df, probes_df.select("content").distinct(), ["content"], "left_semi"
    )
    combined_df = candidates_df.unionByName(
        probes_df, allowMissingColumns=True
    ).withColumns(
        {"depth": -coalesce("floor", "load_id"), "is_search": col("floor").isNotNull()}
    )
    min_load_id = running_min(when(~col("is_search"), col("load_id")))
    matches_df = with_running_aggregates(
        combined_df, ["content"], ["depth", "is_search"], {"holder": min_load_id}
    )
    return _get_containing_load_range(matches_df.filter("is_search"))


def _get_containing_load_range(matches_df: DataFrame) -> DataFrame:
    """Return each load's row count and its earliest and latest matching load (``holder``)."""
    return materialize(
        matches_df.groupBy("load_id").agg(
            count("*").alias("row_count"),
            F.min("holder").alias("earliest_holder"),
            F.max("holder").alias("latest_holder"),
        )
    )
