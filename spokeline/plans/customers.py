"""Manage the catalog's customer table. It has no constraints, so ids may be duplicated or null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from spokeline.functions.text import ascii_lower, is_not_blank, trim_spaces_and_controls
from spokeline.schemas import CUSTOMERS_SCHEMA
from spokeline.sources import catalog
from spokeline.sources.catalog import DEFAULT_PROVIDER
from spokeline.sources.versioned_table import VersionedTable, drop_table

CUSTOMER_TABLE = f"{catalog.DEFAULT_SCHEMA}.customers"

_EDIT_ORDER_TYPES = {"edited_at": "TIMESTAMP_NTZ", "edit_id": "BIGINT"}


def load_table(
    customers: DataFrame, table: str = CUSTOMER_TABLE, provider: str = DEFAULT_PROVIDER
) -> None:
    """Create and populate the table, creating its schema if needed. Fails if the table exists."""
    catalog.create_table(
        customers.sparkSession, table, CUSTOMERS_SCHEMA, provider=provider
    )
    catalog.append(customers, table)


def rebuild_table(
    customers: DataFrame, table: str = CUSTOMER_TABLE, provider: str = DEFAULT_PROVIDER
) -> None:
    """Drop the table and its data, then recreate and reload it under the same name."""
    drop_table(customers.sparkSession, table)
    load_table(customers, table, provider)


def enable_versioning(
    spark: SparkSession, table: str = CUSTOMER_TABLE
) -> VersionedTable:
    """Enable versioning of future writes and return the table. Existing data becomes version 1."""
    hidden_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _EDIT_ORDER_TYPES.items()
    )
    return VersionedTable.ensure(
        spark, table, CUSTOMERS_SCHEMA, "customer_id", hidden_schema
    )


def merge_edits(edits: DataFrame, table: str = CUSTOMER_TABLE) -> int:
    """Apply upserts and deletes as a new table version, and return the version number.

    The latest edit per customer wins: a delete removes all rows with that id, and an upsert
    replaces them with one row. Edits with no id or an unsupported type are ignored. The merge is
    idempotent, and out-of-order delivery across merges does not change the result. Only the
    edited customers are written.
    """
    edit_type = col("edit_type")
    valid_edits = edits.filter(edit_type.isin("upsert", "delete"))
    return enable_versioning(edits.sparkSession, table).merge(
        valid_edits, list(_EDIT_ORDER_TYPES), edit_type == "delete"
    )


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Find email addresses shared by multiple customer ids, ignoring ASCII case and padding."""
    return (
        customers.filter(col("customer_id").isNotNull() & is_not_blank("email"))
        .groupBy(ascii_lower(trim_spaces_and_controls("email")).alias("email"))
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count("*").alias("row_count"),
            F.min("customer_id").alias("first_customer_id"),
        )
        .filter(col("customer_count") > 1)
    )
