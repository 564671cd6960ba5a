"""Manage schemas and tables in the session catalog. Table names use the form ``schema.table``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

DEFAULT_SCHEMA = "db"
DEFAULT_PROVIDER = "parquet"

# Spark's text format defaults trim values, lose timestamp precision and conflate null with "".
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": "\N{SYMBOL FOR NULL}",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def quoted(name: str) -> str:
    """Quote a single SQL identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def identifier(name: str) -> str:
    """Quote each part of a dot-separated SQL identifier."""
    return ".".join(map(quoted, name.split(".")))


def to_sql_literal(text: str) -> str:
    """Escape text as a SQL string literal for DDL clauses that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create the schema if it does not exist, at ``location`` or in the default warehouse."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} {_location_clause(location)}"
    )


def create_schema_for_table(spark: SparkSession, table: str) -> None:
    """Create the table's schema if it does not exist. Does nothing for unqualified names."""
    schema = table.rpartition(".")[0]
    if schema:
        create_schema(spark, schema)


def create_table(
    spark: SparkSession,
    table: str,
    schema_ddl: str,
    partition_by: Sequence[str] = (),
    exist_ok: bool = False,
    provider: str = DEFAULT_PROVIDER,
    location: str | None = None,
) -> None:
    """Create a table and, if needed, its schema. Fails if the table exists, unless ``exist_ok``.

    ``provider`` is any format the catalog supports. Creates an empty managed table, or an
    external table over the files at ``location`` if one is given.
    """
    create_schema_for_table(spark, table)
    if_not_exists = "IF NOT EXISTS" if exist_ok else ""
    options = _LOSSLESS_OPTIONS.get(provider.lower(), {})
    clauses = [
        _list_clause(
            "OPTIONS",
            [f"{name} {to_sql_literal(value)}" for name, value in options.items()],
        ),
        _list_clause("PARTITIONED BY", [quoted(name) for name in partition_by]),
        _location_clause(location),
    ]
    spark.sql(
        f"CREATE TABLE {if_not_exists} {identifier(table)} ({schema_ddl}) "
        f"USING {identifier(provider)} {' '.join(clauses)}"
    )


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table within its schema."""
    spark.sql(f"ALTER TABLE {identifier(table)} RENAME TO {identifier(new_name)}")


@contextmanager
def set_aside(spark: SparkSession, table: str, new_name: str) -> Iterator[str]:
    """Rename a table so the ``with`` block can reuse its name. Rolls back the rename on failure."""
    rename_table(spark, table, new_name)
    try:
        yield new_name
    except BaseException:
        rename_table(spark, new_name, table)
        raise


def purge_table(spark: SparkSession, table: str) -> None:
    """Drop an unversioned table from the catalog and purge its data."""
    spark.sql(f"DROP TABLE {identifier(table)} PURGE")


def append(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to an unversioned table, matching columns by name."""
    if partition_by:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        df = df.hint("rebalance", *partition_by)
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def append_new(
    df: DataFrame,
    table: str,
    key_columns: Sequence[str],
    partition_by: Sequence[str] = (),
    provider: str = DEFAULT_PROVIDER,
    target_filter: Column | None = None,
) -> None:
    """Append rows whose keys are not in the table, creating it from ``df``'s schema if needed.

    The write is idempotent, and a retry completes a partial write. Only existing rows matching
    ``target_filter`` are compared. The filter defaults to the range of the first key column in
    ``df``, so that column should identify the load or file.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target_filter = (
            build_range_filter(df, key_columns[0])
            if target_filter is None
            else target_filter
        )
        existing_df = spark.table(table).filter(target_filter)
        if not existing_df.isEmpty():
            df = df.join(existing_df, list(key_columns), "left_anti")
    else:
        schema_ddl = df.schema.toNullable().toDDL()
        create_table(spark, table, schema_ddl, partition_by, provider=provider)
    append(df, table, partition_by)


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build an inclusive range predicate from the column's min and max values in ``df``."""
    return col(column).between(*df.agg(F.min(column), F.max(column)).first())


def describe(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table's catalog metadata, such as its ``Location`` and ``Provider``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {identifier(table)}").collect()
    return {row.col_name: row.data_type for row in rows}


def get_provider(spark: SparkSession, table: str) -> str:
    """Return the table's format in lowercase."""
    return describe(spark, table).get("Provider", "").lower()


def require_columnar_format(table: str, provider: str) -> None:
    """Raise ``ValueError`` unless the format is Parquet or ORC, which allow direct file rewrites."""
    if provider.lower() not in ("parquet", "orc"):
        raise ValueError(
            f"{table} is no Parquet or ORC table; change it with its own format's SQL"
        )


def partitions(spark: SparkSession, table: str) -> list[str]:
    """List the table's partitions as ``column=value`` strings."""
    return [
        row.partition
        for row in spark.sql(f"SHOW PARTITIONS {identifier(table)}").collect()
    ]


def _list_clause(keyword: str, items: Sequence[str]) -> str:
    return f"{keyword} ({', '.join(items)})" if items else ""


def _location_clause(location: str | None) -> str:
    return f"LOCATION {to_sql_literal(location)}" if location else ""
