"""Test helpers for building small synthetic inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline import schemas
from spokeline.queries.sql_statements import prepend_ctes

HEADER = ",".join(schemas.TRIP_FIELDS)
LOG_START = datetime(2024, 10, 1, 12)


def make_arrow_table(rows, schema_ddl):
    """Build an Arrow table from tuple or dict rows and a Spark DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, rows, schema_ddl):
    return spark.createDataFrame(
        make_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    )


def make_trip(
    start="2024-10-01 08:00:00", duration="600", origin="Alder", end="Birch", **fields
):
    return {
        "start_time": start,
        "tripduration": duration,
        "from_station_name": origin,
        "to_station_name": end,
        **fields,
    }


def make_trip_load(spark, trips, load_id=1):
    """Build a raw trips DataFrame for a single load."""
    defaults = {"load_id": load_id, "loaded_at": LOG_START + timedelta(days=load_id)}
    rows = [
        {**defaults, "row_no": row_no, **fields}
        for row_no, fields in enumerate(trips, 1)
    ]
    return make_dataframe(spark, rows, schemas.RAW_TRIPS_SCHEMA)


def make_trip_messages(spark, values, first_offset=0):
    """Build a DataFrame of consecutive trip topic messages from trip dicts or raw payloads."""
    rows = [
        {
            "topic": schemas.TRIP_TOPIC,
            "partition_no": 0,
            "log_offset": offset,
            "appended_at": LOG_START + timedelta(seconds=offset),
            "msg_value": json.dumps(value) if isinstance(value, dict) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return make_dataframe(spark, rows, schemas.MESSAGE_LOG_SCHEMA)


def crash_once(job, target, step_name):
    """Run ``job``, injecting a failure right after the named step on ``target`` completes."""
    original_step = getattr(target, step_name)

    def run_step_then_crash(*args):
        original_step(*args)
        raise RuntimeError("simulated crash")

    with patch.object(target, step_name, run_step_then_crash):
        with pytest.raises(Exception, match="simulated crash"):
            job()


def run_duckdb(data_dir, statement):
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def query_with_shared_terms(data_dir, statement):
    """Run a SQL statement that may reference the shared CTEs and return its sorted rows."""
    return collect_sorted_rows(run_duckdb(data_dir, prepend_ctes(statement)))


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, converting structs to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = collect_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _close(*pair)]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _sort_key(row):
    rounded = [
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in rounded]


def _close(actual, expected):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
