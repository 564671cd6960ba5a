"""Test queries against reference SQL on small synthetic tables with ties, skew and extreme values.

Lookup broadcasting and shuffle partition coalescing are disabled to mimic large inputs.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from spokeline import schemas
from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING
from spokeline.queries import named_queries
from spokeline.queries.sql_statements import sql_statements
from tests.support import make_arrow_table, assert_same_rows, run_duckdb, make_trip

NAMES = ["Hub"] * 5 + [
    "B",
    "a",
    "a ",
    "\U0001f6b2",
    "\uff5e",
    "\u00a0",
    "\u2003",
    "",
    None,
]
DURATIONS = [
    "0",
    "-0.0",
    "0.5",
    "60",
    "1,024",
    "3600",
    "40000.25",
    "3e6",
    "-1",
    "NaN",
    None,
]
STARTS = [
    f"{datetime(2024, 10, 1) + timedelta(days=days, seconds=seconds):%Y-%m-%d %H:%M:%S}"
    for days in (0, 1, 2, 9, 33, 34, 70)
    for seconds in (0, 1, 60, 1024, 3600, 5400, 7200, 10801, 86399)
] + [
    "1969-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "2024-11-31 08:00:00",
    "not-a-date",
    None,
]

QUERIES = [
    "bike_overlapping_trips",
    "bike_relocations",
    "bike_usage",
    "compact_trip_topic",
    "daily_metrics_deduplicated",
    "daily_totals_changelog",
    "duration_percentiles_by_day",
    "peak_concurrent_trips_by_day",
    "period_rollup",
    "repair_trip_topics",
    "repeated_loads",
    "repeated_trip_ids",
    "rolling_week_metrics",
    "route_duration_outliers",
    "route_matrix",
    "station_stock_needs_by_day",
    "station_top_three_streaks",
    "stream_bike_sessions",
    "stream_distinct_trip_totals",
    "stream_station_sliding_hour",
    "stream_unmirrored_messages",
    "top_start_leader_changes",
    "top_three_routes_by_day",
    "topic_offset_gaps",
]


def random_trip(rng):
    return make_trip(
        rng.choice(STARTS),
        (
            rng.choice(DURATIONS + ["300", "330", "360"] * 5)
            if rng.random() > 0.01
            else "1e300"
        ),
        rng.choice(NAMES),
        rng.choice(NAMES),
        trip_id=rng.choice(
            ["hot", str(rng.randrange(80)), str(rng.randrange(80)), " ", None]
        ),
        bikeid=rng.choice(["hot", "hot", str(rng.randrange(30)), "1", "", None]),
    )


def random_loads(rng):
    """Generate one large load and many small loads sampled from two versions of four rows."""
    loads = [{row_no: random_trip(rng) for row_no in range(1, 600)}]
    versions = {row_no: [random_trip(rng), random_trip(rng)] for row_no in range(1, 5)}
    for _ in range(40):
        row_numbers = rng.sample(sorted(versions), rng.randint(1, 4))
        loads.append({row_no: rng.choice(versions[row_no]) for row_no in row_numbers})
    load_timestamps = [datetime(2024, 11, 30), datetime(2024, 12, 1)]
    return [
        {
            **fields,
            "load_id": load_id,
            "row_no": row_no,
            "loaded_at": rng.choice(load_timestamps),
        }
        for load_id, rows in enumerate(loads)
        for row_no, fields in rows.items()
    ]


def random_messages(rng):
    payloads = [json.dumps(random_trip(rng)) for _ in range(300)]
    key_value_pairs = [
        (rng.choice(["k", "row-1", "row-", str(n), None]), v)
        for n, v in enumerate(payloads)
    ]
    key_value_pairs += [(None, None), (None, ""), ("", None)] * 30
    return [
        (
            topic,
            partition_no,
            offset,
            datetime(2024, 11, 15)
            + timedelta(
                seconds=30 * rng.randint(-20, 20), microseconds=rng.choice([0, 0, 1])
            ),
            *rng.choice(key_value_pairs),
        )
        for topic in ("Topic1", "Topic2", "Other")
        for partition_no in range(2)
        for offset in [*range(60, 200), *rng.sample(range(200, 500), 200), 2**40]
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(7)
    tables = {
        "raw_trips": make_arrow_table(random_loads(rng), schemas.RAW_TRIPS_SCHEMA),
        "trip_messages": make_arrow_table(
            random_messages(rng), schemas.MESSAGE_LOG_SCHEMA
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=100)
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_dir, many_tasks, set_conf, name
):
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    set_conf("spark.sql.files.maxPartitionBytes", "16384")
    expected = run_duckdb(odd_dir, sql_statements()[name])
    assert expected.num_rows > 0
    assert_same_rows(named_queries()[name](spark, odd_dir), expected)
