"""Test sketch estimates and sampling against exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from spokeline.operators.metric_messages import get_latest_metrics, explode_top_stations
from spokeline.plans import daily, sketches
from spokeline.queries import reports, streams
from spokeline.streaming.stations import ESTIMATED_STATIONS, start_estimated_stations
from tests.support import (
    query_with_shared_terms,
    make_trip_load,
    collect_sorted_rows,
    make_trip_messages,
    make_trip,
)

EDGE_CASE_TRIPS = [
    make_trip(duration="0", origin="ab", end="c", bikeid="1"),
    make_trip(duration="1e300", origin="a", end="bc", bikeid="1 "),
    make_trip(duration="5", origin="a", end='"\\\n\U0001f6b2', bikeid=None),
    make_trip("2024-11-01 00:00:00", origin=" ", bikeid="\t"),
    make_trip(duration="NaN"),
    {},
]


def test_sketches_are_exact_on_small_edge_case_input(spark):
    trips_df = make_trip_load(spark, EDGE_CASE_TRIPS)
    assert collect_sorted_rows(sketches.distinct_bikes_and_routes(trips_df)) == [
        ("all", "all", 4, 2, 3),
        ("day", "2024-10-01", 3, 2, 3),
        ("day", "2024-11-01", 1, 0, 0),
        ("month", "2024-10", 3, 2, 3),
        ("month", "2024-11", 1, 0, 0),
    ]
    assert collect_sorted_rows(sketches.station_duration_quantiles(trips_df)) == [
        ("a", 2, 5, 1e300, 1e300),
        ("ab", 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(sketches.frequent_routes(trips_df)) == [
        ("a", '"\\\n\U0001f6b2', 1, 3),
        ("a", "bc", 1, 3),
        ("ab", "c", 1, 3),
    ]
    assert sketches.frequent_routes(make_trip_load(spark, [{}])).isEmpty()


def test_distinct_estimates(spark, data_dir):
    exact = query_with_shared_terms(
        data_dir,
        """
        SELECT level, period, count(*),
            count(DISTINCT bikeid) FILTER (regexp_matches(bikeid, $not_blank)),
            count(DISTINCT (fromStation, toStation)) FILTER (has_route)
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS level,
                unnest([day, left(day, 7), 'all']) AS period
            FROM timed_trips
        )
        GROUP BY level, period
        """,
    )
    estimated = collect_sorted_rows(
        reports.approx_distinct_bikes_and_routes(spark, data_dir)
    )
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:3] == exact_row[:3]
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_quantile_estimates(spark, data_dir):
    durations_sql = "SELECT fromStation, list_sort(list(durationSec)) FROM valid_trips WHERE has_start"
    durations = dict(
        query_with_shared_terms(data_dir, f"{durations_sql} GROUP BY fromStation")
    )
    estimated = collect_sorted_rows(
        reports.approx_station_duration_quantiles(spark, data_dir)
    )
    assert {row[0]: row[1] for row in estimated} == {
        key: len(v) for key, v in durations.items()
    }
    for station, trip_count, *estimates in estimated:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor(trip_count * (quantile - 0.005)), 1)
            max_rank = math.ceil(trip_count * (quantile + 0.005))
            assert (
                durations[station][min_rank - 1]
                <= estimate
                <= durations[station][max_rank - 1]
            )


def assert_frequent_routes(estimated_rows, exact_counts, min_support):
    total = sum(exact_counts.values())
    estimates = {(src, dst): estimate for src, dst, estimate, _ in estimated_rows}
    assert {row[-1] for row in estimated_rows} == {total}
    assert {
        route for route in exact_counts if exact_counts[route] >= min_support * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact_counts[route]
            >= min_support / 2 * total
            >= abs(estimate - exact_counts[route])
        )


def test_frequent_routes(spark, data_dir):
    counts_sql = "SELECT fromStation, toStation, count(*) FROM valid_trips WHERE has_route GROUP BY ALL"
    counts = {
        (src, dst): trip_count
        for src, dst, trip_count in query_with_shared_terms(data_dir, counts_sql)
    }
    assert_frequent_routes(
        collect_sorted_rows(reports.approx_frequent_routes(spark, data_dir)),
        counts,
        0.001,
    )


def test_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    destinations = ["just in"] * 100 + ["just out"] * 49 + [str(n) for n in range(4851)]
    routes_df = sketches.frequent_routes(
        make_trip_load(spark, [make_trip(end=dst) for dst in destinations]), 0.02
    )
    assert_frequent_routes(
        collect_sorted_rows(routes_df),
        Counter(("Alder", dst) for dst in destinations),
        0.02,
    )


def assert_busiest_stations(estimated_rows, exact_rows):
    """Check ranked station estimates against exact (day, station, count) rows."""
    counts_by_day = defaultdict(dict)
    for day, station, count in exact_rows:
        counts_by_day[day][station] = count
    assert {row[0] for row in estimated_rows} == counts_by_day.keys()
    for day, counts in counts_by_day.items():
        total = sum(counts.values())
        _, ranks, stations, estimates, totals = zip(
            *[row for row in estimated_rows if row[0] == day]
        )
        assert ranks == (1, 2, 3)[: len(counts)] and len(set(stations)) == len(ranks)
        assert set(totals) == {total} and list(estimates) == sorted(
            estimates, reverse=True
        )
        exact_counts = [counts.pop(station) for station in stations]
        assert list(estimates) == pytest.approx(exact_counts, abs=0.01 * total)
        assert max(counts.values(), default=0) <= min(exact_counts) + 0.02 * total


def test_estimated_busiest_stations(spark, data_dir):
    traffic = query_with_shared_terms(
        data_dir,
        "-- trips: topic_trips\nSELECT day, station, count FROM ranked_traffic",
    )
    assert_busiest_stations(
        collect_sorted_rows(streams.stream_approx_top_three_stations(spark, data_dir)),
        traffic,
    )


def test_estimated_busiest_stations_when_cardinality_exceeds_sketch_capacity(
    spark, workspace
):
    trips = [("flat day  ", f"from {n}", f"to {n}") for n in range(3000)]
    trips += [("one hub   ", "Hub", f"to {n}") for n in range(3000)]
    workspace.topics.publish(
        make_trip_messages(
            spark, [make_trip(day, "1", src, dst) for day, src, dst in trips]
        )
    )
    start_estimated_stations(workspace.topics, workspace.stream).awaitTermination()

    metrics_df = get_latest_metrics(
        workspace.topics.read(ESTIMATED_STATIONS.name), [ESTIMATED_STATIONS]
    )
    traffic = Counter(
        (day, station) for day, *stations in trips for station in stations
    )
    assert_busiest_stations(
        collect_sorted_rows(explode_top_stations(metrics_df)),
        [(*key, n) for key, n in traffic.items()],
    )


def test_sample_is_deterministic_and_keeps_all_rows_of_small_strata(spark):
    trips_df = make_trip_load(spark, [make_trip()] * 50 + EDGE_CASE_TRIPS)
    sampled_rows = collect_sorted_rows(daily.sample(trips_df))
    assert Counter(row[2:] for row in sampled_rows) == {
        ("2024-10-01", 53 / 20): 20,
        ("2024-11-01", 1): 1,
    }
    assert (
        collect_sorted_rows(
            daily.sample(trips_df.orderBy(desc("row_no")).repartition(3))
        )
        == sampled_rows
    )
    assert collect_sorted_rows(daily.sample(trips_df, seed=1)) != sampled_rows


def test_sample_is_not_biased_towards_early_rows(spark, data_dir):
    positions_sql = """
        SELECT load_id, row_no, day, count(*) OVER (PARTITION BY day),
            row_number() OVER (PARTITION BY day ORDER BY loaded_at, load_id, row_no)
        FROM valid_trips
    """
    positions = {
        row[:3]: row[3:] for row in query_with_shared_terms(data_dir, positions_sql)
    }
    sampled_rows = collect_sorted_rows(reports.sample_trips_by_day(spark, data_dir))
    assert sum(row[3] for row in sampled_rows) == pytest.approx(len(positions))
    sampled_positions = [positions[row[:3]] for row in sampled_rows]
    in_first_half = [
        position <= trip_count / 2
        for trip_count, position in sampled_positions
        if trip_count > 40
    ]
    assert (
        len(in_first_half) < 1000
        or 0.44 <= sum(in_first_half) / len(in_first_half) <= 0.56
    )
