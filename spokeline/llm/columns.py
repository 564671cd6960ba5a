"""Column expressions shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
)

from spokeline.sources.folders import unique_name

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_INPUT_ROW_COLUMN = "input_row"


def to_utf8_bytes(column: str | Column) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return _text_or_empty(column).cast("binary")


def to_valid_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(_text_or_empty(column))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    temp_name = unique_name("result")
    # Spark inlines a projected expression into every filter on it, but never a generator's output.
    extended_df = df.withColumn(temp_name, explode_outer(array(struct_column)))
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def pack(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in one struct to avoid name collisions with the working columns."""
    aliased_columns = [column.alias(name) for name, column in working_columns.items()]
    return df.select(struct("*").alias(_INPUT_ROW_COLUMN), *aliased_columns)


def get_packed_column(name: str) -> Column:
    """Return an input column from the struct created by ``pack``."""
    return col(_INPUT_ROW_COLUMN)[name]


def unpack(df: DataFrame, results: Mapping[str, Column] | None = None) -> DataFrame:
    """Restore the columns nested by ``pack``, and add or replace the columns in ``results``."""
    if not results:
        return df.select(f"{_INPUT_ROW_COLUMN}.*")
    temp_name = unique_name("results")
    fields = struct(*[column.alias(field) for field, column in results.items()])
    restored_df = df.select(f"{_INPUT_ROW_COLUMN}.*", fields.alias(temp_name))
    return restored_df.withColumns(
        {field: col(temp_name)[field] for field in results}
    ).drop(temp_name)


def _text_or_empty(column: str | Column) -> Column:
    # The cast is needed because a stored all-null column may have any type.
    text = col(column) if isinstance(column, str) else column
    return coalesce(text.cast("string"), lit(""))
