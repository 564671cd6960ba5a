from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, when

from spokeline import schemas
from spokeline.plans import customers, daily, metrics_table, trip_tables
from spokeline.sources import catalog, table_rewrites, versioned_table
from spokeline.sources.sql_scripts import run_sql, split_statements
from spokeline.sources.versioned_table import VersionedTable
from tests.support import (
    assert_same_rows,
    crash_once,
    make_dataframe,
    make_trip_load,
    collect_sorted_rows,
    make_trip,
)

# Synthetic customer records.
ACCOUNTS = [
    (None, None, "", " "),
    (1, "Ada", "One", "ada@example.com"),
    (1, "Ada", "One", "ada@example.com"),
    (2, "Bo", "Two", None),
]


def make_edits(spark, *edits):
    """Build a customer edits DataFrame from (day of October, type, customer ID, first name)."""
    rows = [(day, datetime(2024, 10, day), *rest, None, None) for day, *rest in edits]
    return make_dataframe(spark, rows, schemas.CUSTOMER_EDITS_SCHEMA)


def list_data_files(spark, table):
    """Return the Parquet files for all versions of a versioned table."""
    location = catalog.describe(spark, f"{table}__store")["Location"]
    return set(Path(urlparse(location).path).rglob("*.parquet"))


def inject_statement_failure(spark, keyword, skip=0):
    """Patch spark.sql to fail once on a statement containing `keyword`, after `skip` matches."""
    original_sql = spark.sql
    failure_flags = iter([False] * skip + [True])

    def patched_sql(statement):
        if keyword in statement and next(failure_flags, False):
            raise RuntimeError("catalog is down")
        return original_sql(statement)

    return patch.object(spark, "sql", patched_sql)


@pytest.fixture
def customer_table(spark, workspace):
    table = workspace.table("customers")
    customers.load_table(
        make_dataframe(spark, ACCOUNTS, schemas.CUSTOMERS_SCHEMA), table
    )
    return table


def test_load_fails_if_default_table_already_exists(spark):
    accounts_df = make_dataframe(spark, ACCOUNTS, schemas.CUSTOMERS_SCHEMA)
    customers.load_table(accounts_df)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        customers.load_table(accounts_df)
    assert collect_sorted_rows(spark.table("db.customers")) == ACCOUNTS
    versioned_table.drop_table(spark, "db.customers")


def test_merge_creates_new_version_and_ignores_stale_edits(spark, customer_table):
    initial_edits = [
        (5, "upsert", 1, "Ann"),
        (5, "delete", 2, None),
        (6, "DELETE", 1, None),
    ]
    late_edits = [(4, "upsert", 2, "Back"), (7, "upsert", None, "Nobody")]
    assert customers.merge_edits(make_edits(spark, *initial_edits), customer_table) == 2
    assert (
        customers.merge_edits(
            make_edits(spark, initial_edits[0], *late_edits), customer_table
        )
        == 3
    )

    merged_rows = [ACCOUNTS[0], (1, "Ann", None, None)]
    table = VersionedTable(spark, customer_table)
    assert collect_sorted_rows(spark.table(customer_table)) == merged_rows
    with pytest.raises(ValueError, match="versions 1 to 3"):
        table.read(4)

    with pytest.raises(AnalysisException, match="EXPECT_TABLE_NOT_VIEW"):
        spark.sql(f"INSERT INTO {customer_table} VALUES (9, '', '', '')")
    assert (
        table.append(make_dataframe(spark, ACCOUNTS[3:], schemas.CUSTOMERS_SCHEMA)) == 4
    )
    snapshots = [
        collect_sorted_rows(table.read(version)) for version in table.versions()
    ]
    assert snapshots == [ACCOUNTS, merged_rows, merged_rows, merged_rows + ACCOUNTS[3:]]
    assert collect_sorted_rows(
        table.changes(1, 4).select("first_name", "change_type", "copies")
    ) == [
        ("Ada", "update_before", 2),
        ("Ann", "update_after", 1),
    ]


def test_failed_merge_does_not_affect_table_or_later_merges(spark, customer_table):
    deletes_df = make_edits(spark, (5, "delete", 1, None), (5, "delete", 2, None))
    for keyword in ("RENAME TO", "CREATE VIEW", "ALTER VIEW"):
        with inject_statement_failure(spark, keyword), pytest.raises(
            RuntimeError, match="catalog is down"
        ):
            customers.merge_edits(deletes_df, customer_table)
        assert collect_sorted_rows(spark.table(customer_table)) == ACCOUNTS
    with pytest.raises(Exception, match="disk full"):
        failing_df = deletes_df.withColumn(
            "email", raise_error("disk full").cast("string")
        )
        customers.merge_edits(failing_df, customer_table)

    assert (
        customers.merge_edits(
            make_edits(spark, (4, "upsert", 1, "Ann")), customer_table
        )
        == 2
    )
    merged_rows = [ACCOUNTS[0], (1, "Ann", None, None), ACCOUNTS[3]]
    assert collect_sorted_rows(spark.table(customer_table)) == merged_rows


def test_expire_deletes_only_files_unreferenced_by_retained_versions(
    spark, customer_table, monkeypatch
):
    monkeypatch.setattr(versioned_table, "FOLD_AFTER_LAYERS", 2)
    table = customers.enable_versioning(spark, customer_table)
    v1_files = list_data_files(spark, customer_table)
    customers.merge_edits(make_edits(spark, (5, "delete", 1, None)), customer_table)
    v2_files = list_data_files(spark, customer_table) - v1_files
    assert (
        table.expire(1) == []
        and list_data_files(spark, customer_table) == v1_files | v2_files
    )

    customers.merge_edits(make_edits(spark, (6, "delete", 2, None)), customer_table)
    customers.merge_edits(
        make_edits(spark, (4, "upsert", 1, "Too late")), customer_table
    )
    all_files = list_data_files(spark, customer_table)
    (skipped_path,) = table.expire(2)

    assert skipped_path.endswith("customers__store/part-*") and table.expire(2) == []
    assert list_data_files(spark, customer_table) == all_files - v2_files
    assert [collect_sorted_rows(table.read(version)) for version in (3, 4)] == [
        ACCOUNTS[:1]
    ] * 2
    with pytest.raises(ValueError, match="versions 3 to 4"):
        table.read(2)


def test_versioning_requires_columnar_format(spark, workspace):
    table = workspace.table("customers")
    accounts_df = make_dataframe(spark, ACCOUNTS, schemas.CUSTOMERS_SCHEMA)
    customers.load_table(accounts_df, table, provider="json")
    with pytest.raises(ValueError, match="no Parquet or ORC table"):
        customers.merge_edits(make_edits(spark, (5, "delete", 1, None)), table)
    customers.rebuild_table(accounts_df, table, provider="orc")
    customers.merge_edits(make_edits(spark, (5, "delete", 2, None)), table)
    assert collect_sorted_rows(spark.table(table)) == ACCOUNTS[:3]
    assert all(file.endswith(".orc") for file in spark.table(table).inputFiles())


def test_conversion_preserves_name_and_data_and_rolls_back_on_failure(spark, workspace):
    table = workspace.table("trips")
    station_names = [None, "", " a ", 'q"', "b\\", "l\nf", "c\r", "é,🚲"]
    trips_df = make_trip_load(spark, [make_trip(origin=name) for name in station_names])
    trips_df = trips_df.withColumn(
        "loaded_at", expr("loaded_at + INTERVAL 1 MICROSECOND")
    )
    trip_tables.load_raw_table(trips_df, table)
    for provider in ("csv", "json"):
        table_rewrites.convert(spark, table, provider)
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        table_rewrites.convert(spark, table, "clay")
    with inject_statement_failure(spark, "RENAME TO", skip=1), pytest.raises(
        RuntimeError
    ):
        table_rewrites.convert(spark, table, "orc")

    assert catalog.get_provider(spark, table) == "json"
    assert_same_rows(spark.table(table), trips_df)


def test_rebuild_purges_all_versions_without_affecting_other_tables(
    spark, workspace, customer_table
):
    other_table = workspace.table("other")
    run_sql(spark, [f"SELECT * FROM {customer_table}"], into=other_table)
    customers.merge_edits(make_edits(spark, (5, "upsert", 3, "Cy")), customer_table)
    old_files = list_data_files(spark, customer_table)

    customers.rebuild_table(spark.table(other_table), customer_table)

    assert old_files and not any(file.exists() for file in old_files)
    assert (
        collect_sorted_rows(spark.table(customer_table))
        == collect_sorted_rows(spark.table(other_table))
        == ACCOUNTS
    )


def test_every_sql_statement_runs_in_order(spark, workspace):
    table = workspace.table("notes")
    script = f"""
        CREATE TABLE {table} (note VARCHAR); -- it's a comment; no statement
        INSERT INTO {table} VALUES ('a;b'), ('{{c}}');
    """
    query = f"SELECT upper(note) AS loud FROM {table}"
    stored_df = run_sql(spark, [script, query], into=f"{table}2", provider="orc")
    assert collect_sorted_rows(stored_df) == [("A;B",), ("{C}",)]
    assert catalog.get_provider(spark, f"{table}2") == "orc"
    with pytest.raises(Exception, match="stop here"):
        run_sql(spark, [f"SELECT raise_error('stop here'); DROP TABLE {table}"])
    assert spark.catalog.tableExists(table)


def test_only_varchar_types_without_length_are_rewritten_to_string():
    ddl_template = "/**/ create table t (a {0}, b VARCHAR(3), c {0} COMMENT 'VARCHAR,', d ARRAY<{0}>)"
    query = "SELECT varchar, '--' FROM t"
    script = f"{ddl_template.format('varchar')};; {query}; -- the end"
    assert split_statements(script) == [ddl_template.format("STRING"), query]


def test_typed_load_stores_every_row_once_across_reruns(spark, workspace):
    table = workspace.table("trips")
    quarantine_table = workspace.table("misfits")
    initial_df = make_trip_load(
        spark,
        [make_trip(), make_trip("2024-11-31 08:00:00"), make_trip(duration=None), {}],
    )
    trip_tables.load_typed_table(initial_df, table, quarantine_table)
    trip_tables.load_typed_table(
        initial_df.union(make_trip_load(spark, [make_trip()], 2)),
        table,
        quarantine_table,
    )

    assert collect_sorted_rows(spark.table(table).select("load_id", "row_no")) == [
        (1, 1),
        (2, 1),
    ]
    assert_same_rows(spark.table(quarantine_table), initial_df.filter("row_no > 1"))
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table}")) == [
        ("trip_date=2024-10-01",)
    ]


def test_upsert_is_atomic_and_writes_only_changed_rows(spark, workspace):
    table = workspace.table("current_trips")
    initial_df = make_trip_load(
        spark, [make_trip(trip_id="a"), make_trip(trip_id="b")], 1
    )
    unrelated_df = make_trip_load(spark, [make_trip(trip_id="c")], 2)
    corrections = [
        make_trip("2024-10-09", trip_id="a"),
        make_trip(duration="?", trip_id="b"),
    ]
    updates_df = make_trip_load(
        spark, [*corrections, make_trip(trip_id="d"), make_trip(trip_id=" ")], 3
    )

    trip_tables.upsert_trips(initial_df.union(unrelated_df), table)
    files_before = set(spark.table(table).inputFiles())
    rows_before = collect_sorted_rows(spark.table(table))
    with inject_statement_failure(spark, "ALTER VIEW"), pytest.raises(RuntimeError):
        trip_tables.upsert_trips(updates_df, table)
    assert collect_sorted_rows(spark.table(table)) == rows_before
    trip_tables.upsert_trips(updates_df, table)
    files_after = set(spark.table(table).inputFiles())
    trip_tables.upsert_trips(initial_df.union(updates_df), table)

    assert collect_sorted_rows(
        spark.table(table).select("trip_id", "load_id", "day")
    ) == [
        ("a", 3, "2024-10-09"),
        ("b", 1, "2024-10-01"),
        ("c", 2, "2024-10-01"),
        ("d", 3, "2024-10-01"),
    ]
    new_file_metadata = [
        pq.read_metadata(urlparse(file).path) for file in files_after - files_before
    ]
    assert (
        files_before < files_after
        and sum(metadata.num_rows for metadata in new_file_metadata) == 2
    )
    assert set(spark.table(table).inputFiles()) == files_after


def test_compaction_preserves_rows_and_splits_large_partition(spark, workspace):
    table = workspace.table("trips")
    df = spark.range(600, numPartitions=6).select("id", (col("id") % 2).alias("part"))
    catalog.create_table(spark, table, "id BIGINT, part BIGINT", partition_by=["part"])
    catalog.append(df, table)

    failing_df = df.withColumn(
        "id", when(df.id == 599, raise_error("stopped")).otherwise(0)
    )
    with pytest.raises(Exception, match="stopped"):
        table_rewrites.replace_partitions(failing_df, table, "part")
    assert_same_rows(spark.table(table), df)

    max_partition_bytes = (
        table_rewrites.file_counts(spark, table, "part")
        .agg(F.max("size_bytes"))
        .first()[0]
    )
    file_counts = collect_sorted_rows(
        table_rewrites.compact(
            spark, table, "part", target_bytes=max_partition_bytes // 2 + 1
        )
    )
    assert all(before == 6 and after <= 2 for _, before, after in file_counts)
    catalog.append(df, table)
    assert [
        after
        for *_, after in collect_sorted_rows(
            table_rewrites.compact(spark, table, "part")
        )
    ] == [1, 1]
    assert_same_rows(spark.table(table), df.union(df))


def test_refresh_is_idempotent_and_recovers_from_crash(spark, workspace):
    table = workspace.table("daily_metrics")
    initial_trips = [make_trip("2024-10-01"), make_trip("2024-10-02")]
    extended_load_df = make_trip_load(
        spark, [*initial_trips, make_trip("2024-10-02", origin="Cedar")], 5
    )
    all_trips_df = extended_load_df.union(
        make_trip_load(spark, [make_trip("2024-10-03")], 4)
    )

    def refresh_and_get_actions():
        metrics_df = metrics_table.refresh(all_trips_df, table)
        return [
            action
            for _, action in collect_sorted_rows(
                metrics_df.select("day", "refresh_action")
            )
        ]

    metrics_table.refresh(make_trip_load(spark, initial_trips, 5), table)
    crash_once(refresh_and_get_actions, table_rewrites, "replace_partitions")
    assert refresh_and_get_actions() == ["kept", "updated", "inserted"]
    assert refresh_and_get_actions() == ["kept"] * 3
    assert_same_rows(spark.table(table), daily.all_metrics(all_trips_df))


def test_refresh_counts_rows_that_arrive_out_of_order(spark, workspace):
    table = workspace.table("daily_metrics")
    trips_df = make_trip_load(spark, [make_trip()] * 130)
    metrics_table.refresh(trips_df.filter("row_no > 62"), table)
    metrics_df = metrics_table.refresh(trips_df, table)
    assert collect_sorted_rows(metrics_df.select("tripCount", "refresh_action")) == [
        (130, "updated")
    ]
