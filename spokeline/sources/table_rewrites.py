"""Crash-safe partition overwrite, compaction and format conversion for plain catalog tables.

Files are written to a new location, and the table or partition is switched to it only after the
write completes. An interrupted job therefore never loses or duplicates rows. Replaced files are
retained until their table is dropped. Concurrent writes to a table are not supported.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from spokeline.operators.lookup import join_lookup
from spokeline.sources import catalog
from spokeline.sources.catalog import identifier, to_sql_literal
from spokeline.sources.folders import Folder, unique_name
from spokeline.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_CONCURRENT_CATALOG_CALLS = 8


def replace_partitions(df: DataFrame, table: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged.

    ``partition_by`` must be a non-null date or numeric column. The swap is atomic per partition.
    """
    spark = df.sparkSession
    name = identifier(table)
    details = catalog.describe(spark, table)
    catalog.require_columnar_format(table, details.get("Provider", ""))
    # Scans of the table's directory skip this path, and dropping the table removes it.
    folder = Folder(spark, f"{details['Location']}/_rewrites/{unique_name('files')}")
    writer = df.to(spark.table(table).schema).write.partitionBy(partition_by)
    writer.save(folder.path, details["Provider"])

    def partition_spec(partition: str) -> str:
        return f"PARTITION ({identifier(partition_by)} = {to_sql_literal(partition.partition('=')[2])})"

    def location_clause(partition: str) -> str:
        return f"LOCATION {to_sql_literal(f'{folder.path}/{partition}')}"

    existing = set(catalog.partitions(spark, table))
    written = folder.names()
    statements = [
        f"ALTER TABLE {name} {partition_spec(partition)} SET {location_clause(partition)}"
        for partition in written
        if partition in existing
    ]
    add_clauses = [
        f"{partition_spec(p)} {location_clause(p)}"
        for p in written
        if p not in existing
    ]
    if add_clauses:
        statements.append(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    with ThreadPoolExecutor(_CONCURRENT_CATALOG_CALLS) as pool:
        list(pool.map(spark.sql, statements))
    spark.catalog.refreshTable(table)


def file_counts(spark: SparkSession, table: str, partition_by: str) -> DataFrame:
    """Return each partition's data file count (``files``) and total size (``size_bytes``)."""
    return (
        spark.table(table)
        .select(partition_by, "_metadata.file_name", "_metadata.file_size")
        .distinct()
        .groupBy(partition_by)
        .agg(count("*").alias("files"), F.sum("file_size").alias("size_bytes"))
    )


def compact(
    spark: SparkSession,
    table: str,
    partition_by: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions that have more files than the target file size requires.

    Returns ``files_before`` and ``files_after`` for every partition.
    """
    stats_before = materialize(file_counts(spark, table, partition_by))
    target_file_count = ceil(col("size_bytes") / target_bytes)
    fragmented_df = stats_before.filter(col("files") > target_file_count).select(
        partition_by, target_file_count.alias("_files")
    )
    # Collects only one value per partition, like a catalog listing, for partition pruning below.
    partitions = [row[0] for row in fragmented_df.collect()]
    if partitions:
        df = spark.table(table).filter(col(partition_by).isin(partitions))
        file_bucket = pmod(xxhash64(*df.columns), col("_files"))
        repartitioned_df = join_lookup(df, fragmented_df, [partition_by]).repartition(
            partition_by, file_bucket
        )
        replace_partitions(repartitioned_df, table, partition_by)
    stats_after = file_counts(spark, table, partition_by)
    return stats_before.select(partition_by, col("files").alias("files_before")).join(
        stats_after.select(partition_by, col("files").alias("files_after")),
        partition_by,
    )


def convert(spark: SparkSession, table: str, provider: str) -> str:
    """Convert a table to another file format, preserving its name and partitioning.

    The converted copy replaces the original only if their checksums match. Returns the backup
    name of the original table, which is retained until its owner drops it.
    """
    df = spark.table(table)
    staging_table = unique_name(f"{table}_converted")
    partition_by = [
        field.name for field in spark.catalog.listColumns(table) if field.isPartition
    ]
    catalog.create_table(
        spark, staging_table, df.schema.toDDL(), partition_by, provider=provider
    )
    try:
        observation = Observation()
        catalog.append(
            df.observe(observation, _checksum(df).alias("checksum")), staging_table
        )
        if (
            spark.table(staging_table).agg(_checksum(df)).first()[0]
            != observation.get["checksum"]
        ):
            raise ValueError(f"{provider} cannot hold the values of {table} unchanged")
        with catalog.set_aside(
            spark, table, unique_name(f"{table}_earlier")
        ) as backup_table:
            catalog.rename_table(spark, staging_table, table)
    except Exception:
        catalog.purge_table(spark, staging_table)
        raise
    return backup_table


def _checksum(df: DataFrame) -> Column:
    """Build an aggregate expression for an order-independent checksum of all rows, as a string."""
    columns = [col(catalog.quoted(name)) for name in df.columns]
    row_hash = xxhash64(*columns, *[column.isNull() for column in columns])
    return F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
