import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    octet_length,
    repeat,
    spark_partition_id,
    when,
)

from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, join_lookup
from spokeline.operators.percentiles import exact_percentiles
from spokeline.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from tests.support import assert_same_rows, make_dataframe

ROW_SCHEMA = "key STRING, step INT, value INT"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"hot": 400, "one": 1, "two": 2, "some": 37}
    return {
        key: [rng.randint(-50, 50) for _ in range(size)] for key, size in sizes.items()
    }


def groups_to_dataframe(spark, groups):
    rows = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    return make_dataframe(spark, rows, ROW_SCHEMA)


def test_running_aggregates_carry_across_segments(spark, groups, many_tasks):
    value = col("value")
    aggregates = {
        "sum": running_sum(value),
        "max_before": running_max(value).before_row(),
        "total": running_sum(value).whole_group(),
    }
    expected = [
        (
            key,
            step,
            values[step],
            cumulative_sum,
            max(values[:step], default=None),
            sum(values),
        )
        for key, values in groups.items()
        for step, cumulative_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(
        with_running_aggregates(
            groups_to_dataframe(spark, groups), ["key"], ["step"], aggregates
        ),
        expected,
    )


def test_running_sum_distributes_hot_key_across_partitions(spark, groups, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = groups_to_dataframe(spark, {"hot": groups["hot"]})
    summed_df = with_running_aggregates(
        df, ["key"], ["step"], {"sum": running_sum(col("value"))}
    )
    partition_sizes = Counter(
        row.task for row in summed_df.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= len(groups["hot"]) / 2


def test_running_aggregates_skip_join_for_single_segment_groups(spark, groups, capsys):
    df = groups_to_dataframe(spark, groups).withColumn("segment", length("key"))
    numbered_df = with_running_aggregates(
        df, ["key"], ["step"], {"place": running_sum(lit(1))}, "segment"
    )
    assert all(row.place == row.step + 1 for row in numbered_df.collect())
    numbered_df.explain()
    # Adaptive query execution eliminates the join when it finds that one side is empty.
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert "Join" not in final_plan


def test_running_aggregates_drop_null_keys_and_keep_null_values_and_duplicates(
    spark, many_tasks
):
    valid_rows = [
        ("a", 1, None, 0),
        ("a", 2, 5, 1),
        ("a", 2, 5, 1),
        ("a", 3, None, 4),
        ("", 1, None, 4),
    ]
    # A row with a null segment is omitted from the output but aggregated first in its group.
    null_key_or_segment_rows = [(None, 1, 1, 0), (None, 2, 1, 1), ("a", 0, 1, None)]
    df = make_dataframe(
        spark, valid_rows + null_key_or_segment_rows, f"{ROW_SCHEMA}, segment INT"
    )
    cumulative_sum = running_sum(col("value"))

    def apply_aggregates(df, **aggregates):
        return with_running_aggregates(
            df, ["key"], ["step"], aggregates, "segment"
        ).drop("value", "segment")

    expected_sums = [
        ("a", 1, 1),
        ("a", 2, 6),
        ("a", 2, 11),
        ("a", 3, 11),
        ("", 1, None),
    ]
    assert_same_rows(apply_aggregates(df, sum=cumulative_sum), expected_sums)
    expected_totals = [(*row, 11 if row[0] else None) for row in expected_sums]
    assert_same_rows(
        apply_aggregates(df, sum=cumulative_sum, total=cumulative_sum.whole_group()),
        expected_totals,
    )
    assert_same_rows(apply_aggregates(df.limit(0), sum=cumulative_sum), [])


def test_exact_percentiles_use_nearest_rank(spark, groups, many_tasks):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (key, len(values))
        + tuple(
            sorted(values)[math.ceil(len(values) * p / 100) - 1]
            for p in percentiles.values()
        )
        for key, values in groups.items()
    ]
    result = exact_percentiles(
        groups_to_dataframe(spark, groups), ["key"], "value", percentiles
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, groups, set_conf, how):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    df = groups_to_dataframe(spark, {**groups, None: [1, 2]})
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("two", 2), ("unused", 3)], "key STRING, label INT"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_across_partitions(
    spark, groups, many_tasks, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    joined_df = join_lookup(
        groups_to_dataframe(spark, groups),
        make_dataframe(spark, [("hot",)], "key STRING"),
        ["key"],
    )
    partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) <= len(groups["hot"]) / 2


def test_salting_distributes_identical_rows_across_partitions(
    spark, many_tasks, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    df = spark.range(10_000, numPartitions=1).select((col("id") < 0).alias("key"))
    joined_df = join_lookup(
        df, make_dataframe(spark, [(False,)], "key BOOLEAN"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) <= 5000


def get_sort_memory_bytes(plan):
    """Sum the peak memory of the sorts that precede an executed plan's first hash shuffle."""
    is_pre_shuffle_sort = (
        plan.nodeName() == "Sort" and "hashpartitioning" not in plan.toString()
    )
    node_bytes = (
        plan.metrics().apply("peakMemory").value() if is_pre_shuffle_sort else 0
    )
    children = plan.children()
    return node_bytes + sum(
        get_sort_memory_bytes(children.apply(index)) for index in range(children.size())
    )


@pytest.mark.parametrize(
    ("has_text", "used"),
    [("key > 0", "text"), ("key = 0", "id")],
    ids=["rows of rare keys", "unused columns"],
)
def test_salting_avoids_buffering_unnecessary_data(spark, set_conf, has_text, used):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.adaptive.enabled", "false")
    n_texts, text_bytes = 30_000, 8_000
    df = (
        spark.range(2 * n_texts, numPartitions=1)
        .withColumn("key", col("id") * (col("id") % 2))
        .withColumn("text", when(expr(has_text), repeat(lit("x"), text_bytes)))
    )
    aggregates = [count("*"), F.sum(octet_length(col(used).cast("string")))]
    result = join_lookup(
        df, make_dataframe(spark, [(0,)], "key LONG"), ["key"], "left"
    ).agg(*aggregates)

    assert result.collect() == df.agg(*aggregates).collect()
    assert (
        0
        < get_sort_memory_bytes(result._jdf.queryExecution().executedPlan())
        < n_texts * text_bytes / 2
    )


def test_lookup_reports_uncompressed_size(spark):
    df = spark.range(1000).withColumn("text", lit("x" * 1000))
    assert Lookup.store(df).size_bytes > 1000 * 1000
    assert Lookup.store(df.filter("id < 0")).is_empty
