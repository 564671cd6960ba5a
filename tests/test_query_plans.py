"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from spokeline.queries import messages, predictions, reports


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        result = query(spark, data_dir)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_plan_nodes(plan, node_pattern):
    return re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE)


def test_daily_metrics_use_single_scan_of_four_columns(plan_of):
    plan = plan_of(reports.daily_metrics)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 4


def test_rankings_apply_partial_limit_before_shuffle(plan_of):
    for query in (reports.top_three_stations_by_day, reports.sample_trips_by_day):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_decoding_parses_once_pushes_down_filter_and_does_not_shuffle(plan_of):
    plan = plan_of(messages.decode_trip_messages)
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,Topic1)" in plan
    assert not find_plan_nodes(plan, "Exchange")


def test_duration_prediction_does_not_shuffle_trips(plan_of):
    plan = plan_of(predictions.predict_trip_duration)
    assert not find_plan_nodes(plan, "(Exchange|BroadcastNestedLoopJoin)")


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_distinct_bikes_and_routes,
        reports.bike_relocations,
        reports.bike_usage,
        reports.period_rollup,
        reports.rolling_week_metrics,
        reports.route_matrix,
        reports.station_top_three_streaks,
        messages.reconcile_topics,
    ],
    ids=lambda query: query.__name__,
)
def test_report_scans_input_once_and_stays_distributed(plan_of, query):
    plan = plan_of(query)
    assert len(find_plan_nodes(plan, "Scan parquet")) == 1
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)
