import os
import re
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from spokeline import schemas
from spokeline.operators.metric_messages import get_latest_metrics
from spokeline.sources.keyed_table import KeyedTable
from spokeline.sources.topics import FileTopicStore, KafkaTopicStore
from spokeline.streaming import bikes, distinct_totals
from spokeline.streaming.distinct_totals import DISTINCT_TOTALS, start_distinct_totals
from spokeline.streaming.ingest import rejected_files, start_ingest
from spokeline.streaming.landing import start_landing
from spokeline.streaming.mirror import MirrorMonitor
from tests.support import (
    HEADER,
    LOG_START,
    crash_once,
    make_dataframe,
    collect_sorted_rows,
    make_trip_messages,
    make_trip,
)


@pytest.fixture(autouse=True)
def little_state(set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")


def runs(spark, workspace, start_job, batches, *job_args):
    """For each batch of trips, publish it, restart the job, and yield once the job catches up."""
    for batch_index, trips in enumerate(batches):
        workspace.topics.publish(
            make_trip_messages(spark, trips, first_offset=100 * batch_index)
        )
        start_job(workspace.topics, workspace.stream, *job_args).awaitTermination()
        yield


def test_keyed_table_upserts_compacts_and_ignores_replayed_batch(
    spark, workspace, tmp_path
):
    schema = "key STRING, value INT"
    view = workspace.table("latest")

    def open_table():
        return KeyedTable(spark, str(tmp_path), schema, ["key"], view, fold_after=2)

    open_table().upsert(make_dataframe(spark, [("a", 0), ("b", 0)], schema), 0)
    table = open_table()
    for batch_id in range(1, 5):
        stored_df = table.upsert(
            make_dataframe(spark, [("a", batch_id)], schema), batch_id
        )
        assert collect_sorted_rows(stored_df) == [("a", batch_id)]
    table.upsert(make_dataframe(spark, [("a", -1)], schema), 4)

    assert (
        collect_sorted_rows(spark.table(view))
        == collect_sorted_rows(table.read())
        == [("a", 4), ("b", 0)]
    )
    assert collect_sorted_rows(table.read(before=4)) == [("a", 3), ("b", 0)]
    # Batches 0 and 1 are both superseded, but batch 0 is retained because another run wrote it.
    assert sorted(int(path.name[:12]) for path in tmp_path.glob("0*")) == [0, 2, 3, 4]


def backdate_batch(workspace, batch_id):
    """Edit the checkpoint so that an uncommitted batch replays with a 1970 timestamp."""
    offsets_dir = Path(urlparse(workspace.stream.folder("checkpoint")).path) / "offsets"
    offset_file = offsets_dir / str(batch_id)
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1", offset_file.read_text())
    )
    (offsets_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_corrections_replace_earlier_versions_of_a_trip(spark, workspace):
    def make_version(day, duration, trip_id="7"):
        return make_trip(f"2024-10-0{day}", duration, trip_id=trip_id)

    def run_job():
        start_distinct_totals(workspace.topics, workspace.stream).awaitTermination()

    def read_totals():
        messages_df = workspace.topics.read(
            *[metric.name for metric in DISTINCT_TOTALS]
        )
        return collect_sorted_rows(get_latest_metrics(messages_df, DISTINCT_TOTALS))

    batches = [
        [
            make_version(1, "5"),
            make_version(1, "1e300"),
            make_version(1, "10", " "),
            make_version(1, "20", " "),
        ],
        [make_version(2, "70")],
    ]
    results = [
        read_totals() for _ in runs(spark, workspace, start_distinct_totals, batches)
    ]
    assert results[1] == [("2024-10-01", 15.0, 2), ("2024-10-02", 70.0, 1)]

    stale_df = make_trip_messages(spark, [make_version(4, "1")], first_offset=50)
    workspace.topics.publish(
        make_trip_messages(spark, [make_version(3, "90")], first_offset=200).union(
            stale_df
        )
    )
    crash_once(run_job, distinct_totals, "materialize")
    backdate_batch(workspace, batch_id=2)
    crash_once(run_job, workspace.topics, "publish")
    run_job()
    assert read_totals() == [("2024-10-01", 15.0, 2), ("2024-10-03", 90.0, 1)]


def test_late_trip_merges_two_sessions(spark, workspace):
    def make_bike_trip(start_time):
        return make_trip(f"2024-10-01 {start_time}", "10", bikeid="1")

    table = workspace.table("sessions")
    batches = [
        [
            make_bike_trip("08:00:00"),
            make_bike_trip("10:00:00"),
            make_bike_trip("11:00:01"),
        ],
        [make_bike_trip("09:00:00")],
    ]
    trip_counts = [
        [row.tripCount for row in spark.table(table).orderBy("first_start").collect()]
        for _ in runs(spark, workspace, bikes.start_bike_sessions, batches, table)
    ]
    assert trip_counts == [[1, 1, 1], [3, 1]]


def test_late_message_does_not_overwrite_newer_bike_position(spark, workspace):
    def make_bike_trip(hour, end_station):
        return make_trip(f"2024-10-01 {hour}:00:00", end=end_station, bikeid="1")

    table = workspace.table("positions")
    batches = [
        [make_bike_trip(12, "Alder"), make_bike_trip(12, "Birch")],
        [make_bike_trip(11, "Cedar"), make_bike_trip(13, " ")],
    ]
    for _ in runs(spark, workspace, bikes.start_bike_positions, batches, table):
        assert collect_sorted_rows(spark.table(table)) == [
            ("1", "Birch", datetime(2024, 10, 1, 12), 600.0)
        ]


def test_landed_trips_are_visible_after_every_run(spark, workspace):
    table = workspace.table("trips")
    batches = [[], [make_trip(), make_trip(), "ping"], [make_trip()]]
    row_counts = [
        spark.table(table).count()
        for _ in runs(spark, workspace, start_landing, batches, table)
    ]
    assert row_counts == [0, 2, 3]


@pytest.mark.parametrize("start_job", [start_landing, bikes.start_bike_sessions])
def test_restart_reregisters_table_missing_from_catalog(spark, workspace, start_job):
    table = workspace.table("rides")
    batches = [[make_trip(bikeid="1")], [make_trip(bikeid="2")]]
    for expected_count, _ in enumerate(
        runs(spark, workspace, start_job, batches, table), start=1
    ):
        assert spark.table(table).count() == expected_count
        spark.sql(f"DROP SCHEMA {workspace.schema} CASCADE")


def test_ingest_publishes_files_exactly_once_despite_crash(spark, workspace, tmp_path):
    def run_job():
        start_ingest(
            str(tmp_path), workspace.topics, workspace.stream
        ).awaitTermination()

    (tmp_path / "first.csv").write_text(f"{HEADER}\n1\n2\n")
    (tmp_path / "narrow.csv").write_text("trip_id\n3\n")
    crash_once(run_job, workspace.topics, "publish")
    (tmp_path / "old copy.csv").write_text(f"{HEADER}\n1\n2\n")
    os.utime(tmp_path / "old copy.csv", (1, 1))
    run_job()

    key_counts = collect_sorted_rows(
        workspace.topics.read("Topic1", "Topic2").groupBy("topic", "msg_key").count()
    )
    assert key_counts == [
        (topic, key, 2) for topic in ("Topic1", "Topic2") for key in "12"
    ]
    ((file, status, _),) = collect_sorted_rows(
        rejected_files(spark, workspace.stream).read()
    )
    assert (Path(file).name, status) == ("narrow.csv", "too_few_columns")


def publish_at(spark, workspace, *messages):
    """Publish messages given as (topic number, seconds after LOG_START, key) tuples."""
    rows = [
        (f"Topic{topic}", 0, seconds, LOG_START + timedelta(seconds=seconds), key, None)
        for topic, seconds, key in messages
    ]
    workspace.topics.publish(make_dataframe(spark, rows, schemas.MESSAGE_LOG_SCHEMA))


def test_mirror_monitor_waits_for_lagging_topic(spark, workspace):
    table = workspace.table("alerts")
    monitor = MirrorMonitor(workspace.topics, workspace.stream, table)

    def read_alert_keys():
        return [
            key for (key,) in collect_sorted_rows(spark.table(table).select("msg_key"))
        ]

    publish_at(spark, workspace, (1, 0, "in time"), (1, 1, "slow"), (1, 500, "last"))
    monitor.start().awaitTermination()
    assert read_alert_keys() == []

    publish_at(
        spark, workspace, (2, 60, "in time"), (2, 62, "slow"), (2, 100, "waiting")
    )
    monitor.start().awaitTermination()
    assert read_alert_keys() == ["slow"]

    monitor.finish()
    monitor.finish()
    assert read_alert_keys() == ["last", "slow", "slow", "waiting"]


def test_mirror_monitor_stops_waiting_for_idle_topic_after_max_lag(spark, workspace):
    table = workspace.table("alerts")
    publish_at(spark, workspace, (1, 0, "old"), (1, 500, "new"))
    monitor = MirrorMonitor(workspace.topics, workspace.stream, table, max_lag_sec=300)
    monitor.start().awaitTermination()
    assert collect_sorted_rows(spark.table(table).select("msg_key")) == [("old",)]


def test_mirror_monitor_reads_whole_commits_regardless_of_batch_size(spark, workspace):
    table = workspace.table("alerts")
    messages = [
        (topic, 100 * n, f"key {n}") for n in (9, 0, 5, 2, 7, 1) for topic in (1, 2)
    ]
    publish_at(spark, workspace, *messages[::2], (1, 300, "lost"), *messages[::-2])
    topics = FileTopicStore(
        spark, workspace.folder("topics"), {"maxFilesPerTrigger": "1"}
    )
    MirrorMonitor(topics, workspace.stream, table).start().awaitTermination()
    assert collect_sorted_rows(spark.table(table).select("msg_key")) == [("lost",)]


def test_bounded_batches_ingest_all_files_regardless_of_age(spark, workspace, tmp_path):
    table = workspace.table("trips")
    topics = FileTopicStore(spark, str(tmp_path), {"maxFilesPerTrigger": "1"})
    for commit_id in ("fresh", "restored"):
        topics.publish(
            make_trip_messages(spark, [make_trip(), make_trip()]).repartitionByRange(
                2, "log_offset"
            ),
            commit_id,
        )
        for file in tmp_path.glob("*/restored/*"):
            os.utime(file, (1, 1))
        query = start_landing(topics, workspace.stream, table, provider="orc")
        query.awaitTermination()
    assert spark.table(table).count() == 4
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]


def test_kafka_streams_start_at_earliest_offset_with_bounded_batches(spark):
    session = MagicMock()
    KafkaTopicStore(session, "broker.example:9092").stream("one", "two")
    options = session.readStream.format("kafka").options.call_args.kwargs
    assert (options["subscribe"], options["startingOffsets"]) == ("one,two", "earliest")
    assert int(options["maxOffsetsPerTrigger"]) > 0
