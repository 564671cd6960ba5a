"""Test the four daily metrics in batch and streaming modes against hand-computed results."""

import json
import random

from spokeline.operators.metric_messages import ALL_METRICS, get_latest_metrics
from spokeline.plans import daily
from spokeline.streaming.daily_metrics import start_daily_metrics
from spokeline.streaming.runner import StreamSettings
from tests.support import (
    assert_same_rows,
    crash_once,
    make_trip_load,
    collect_sorted_rows,
    make_trip_messages,
    make_trip,
)

TRIPS = [
    make_trip("2019-10-01 00:01:00", "600.0", "Alder", "Birch"),
    make_trip("2019-10-01 08:00:00", "1,200.0", "Birch", "Alder"),
    make_trip("2019-10-01 23:58:00", "300.0", "Cedar", "Cedar"),
    make_trip("2019-10-01 09:00:00", "0", "Birch", ""),
    make_trip("2019-10-01 10:00:00", "900.0", "", "Dock"),
    make_trip("2019-10-01 11:00:00", "-5", "Dock", "Dock"),
    make_trip("2019-10-01 12:00:00", "n/a", "Dock", "Dock"),
    make_trip("2019-10-02 07:00:00", "100.0", "Dock", "Alder"),
    make_trip("2019-10", "50.0", "Alder", "Birch"),
    make_trip("2019-10-03 06:00:00", "40.0", " ", ""),
]
LATE_TRIP = make_trip("2019-10-01 13:00:00", "1,200.0", "Alder", "Dock")

OTHER_DAYS_METRICS = [
    ("2019-10-02", 100.0, 1, "Dock", 1, [("Alder", 1), ("Dock", 1)]),
    ("2019-10-03", 40.0, 1, None, None, None),
]
METRICS_BEFORE_LATE_TRIP = [
    ("2019-10-01", 600.0, 5, "Birch", 2, [("Alder", 2), ("Birch", 2), ("Cedar", 2)])
]
METRICS_AFTER_LATE_TRIP = [
    ("2019-10-01", 700.0, 6, "Alder", 2, [("Alder", 3), ("Birch", 2), ("Cedar", 2)])
]


def read_metric_log(workspace):
    return workspace.topics.read(*[metric.name for metric in ALL_METRICS])


def test_batch_metrics(spark):
    assert (
        collect_sorted_rows(
            daily.all_metrics(make_trip_load(spark, [*TRIPS, LATE_TRIP]))
        )
        == METRICS_AFTER_LATE_TRIP + OTHER_DAYS_METRICS
    )


def test_duplicate_load_doubles_counts_and_preserves_averages_and_ranks(spark):
    metrics = collect_sorted_rows(
        daily.all_metrics(make_trip_load(spark, TRIPS * 2), size=2)
    )
    assert metrics[0] == (
        "2019-10-01",
        600.0,
        10,
        "Birch",
        4,
        [("Alder", 4), ("Birch", 4)],
    )


def test_restart_after_crash_updates_only_day_with_late_data(spark, workspace):
    def run_stream():
        start_daily_metrics(workspace.topics, workspace.stream).awaitTermination()

    workspace.topics.publish(make_trip_messages(spark, TRIPS))
    run_stream()
    initial_log_df = read_metric_log(workspace)
    assert (
        collect_sorted_rows(get_latest_metrics(initial_log_df))
        == METRICS_BEFORE_LATE_TRIP + OTHER_DAYS_METRICS
    )

    workspace.topics.publish(
        make_trip_messages(spark, [LATE_TRIP, "ping"], first_offset=len(TRIPS))
    )
    crash_once(run_stream, workspace.topics, "publish")
    run_stream()

    assert (
        collect_sorted_rows(get_latest_metrics(read_metric_log(workspace)))
        == METRICS_AFTER_LATE_TRIP + OTHER_DAYS_METRICS
    )
    updates = collect_sorted_rows(
        read_metric_log(workspace)
        .exceptAll(initial_log_df)
        .select("topic", "msg_value")
    )
    stations = [
        {"station": name, "count": count}
        for name, count in METRICS_AFTER_LATE_TRIP[0][-1]
    ]
    assert [(topic, json.loads(value)) for topic, value in updates] == [
        ("avg-duration-by-day", {"day": "2019-10-01", "avgTripDurationSec": 700.0}),
        (
            "top-start-station-by-day",
            {"day": "2019-10-01", "topStartStation": "Alder", "tripCount": 2},
        ),
        ("top3-stations-by-day", {"day": "2019-10-01", "topStations": stations}),
        ("trip-count-by-day", {"day": "2019-10-01", "tripCount": 6}),
    ]


def test_streaming_metrics_match_batch_result(spark, workspace, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    rng = random.Random(5)
    names = ["B", "a", "a|b", "a\tb", "\U0001f6b2", "\uff5e", ""]
    trips = [
        make_trip(
            f"2024-10-{rng.randint(10, 21)}",
            str(rng.randint(0, 99)),
            *rng.choices(names, k=2),
        )
        for _ in range(100)
    ]
    settings = StreamSettings(workspace.stream.state_dir, interval="0 seconds")
    query = start_daily_metrics(workspace.topics, settings)
    try:
        for offset in range(0, len(trips), 25):
            workspace.topics.publish(
                make_trip_messages(spark, trips[offset : offset + 25], offset)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    expected = daily.all_metrics(make_trip_load(spark, trips))
    assert_same_rows(get_latest_metrics(read_metric_log(workspace)), expected)
