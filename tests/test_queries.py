"""Compare each query that has an exact result with its reference SQL."""

import json

import pytest

from spokeline.queries import named_queries
from spokeline.queries.messages import backfill_metric_topics
from spokeline.queries.sql_statements import sql_statements
from spokeline.queries.tables import trips_table_compact
from tests.support import (
    query_with_shared_terms,
    assert_same_rows,
    collect_sorted_rows,
    run_duckdb,
)

STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = named_queries()[name](spark, data_dir)
    expected = run_duckdb(data_dir, STATEMENTS[name])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def test_backfill_publishes_one_message_per_metric_and_day(spark, data_dir):
    expected = []
    for (
        day,
        avg_duration,
        trip_count,
        top_start,
        top_start_count,
        top_stations,
    ) in query_with_shared_terms(
        data_dir, "-- trips: topic_trips\nSELECT * FROM metrics_by_day"
    ):
        expected.append(("avg-duration-by-day", day, avg_duration, None, None, None))
        expected.append(("trip-count-by-day", day, None, trip_count, None, None))
        if top_start:
            expected.append(
                (
                    "top-start-station-by-day",
                    day,
                    None,
                    top_start_count,
                    top_start,
                    None,
                )
            )
        if top_stations:
            expected.append(
                ("top3-stations-by-day", day, None, None, None, top_stations)
            )

    result = backfill_metric_topics(spark, data_dir).toArrow()
    assert_same_rows(result.drop_columns("value"), expected)
    for row in result.to_pylist():
        fields = {
            name: row[name] for name in result.column_names[3:] if row[name] is not None
        }
        assert json.loads(row["value"]) == {"day": row["key"], **fields}


def test_compaction_preserves_totals_and_writes_one_file_per_date(spark, data_dir):
    result = trips_table_compact(spark, data_dir).toArrow()
    totals_sql = "SELECT trip_date, count(*), sum(durationSec), 1 FROM timed_trips GROUP BY trip_date"
    assert_same_rows(
        result.drop_columns("files_before"),
        query_with_shared_terms(data_dir, totals_sql),
    )
    assert all(
        file_count >= 1
        for (file_count,) in collect_sorted_rows(result.select(["files_before"]))
    )
