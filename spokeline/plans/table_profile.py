"""Column-level profiling of a catalog table's schema and data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField

from spokeline.sources.catalog import quoted


def profile_columns(spark: SparkSession, table: str) -> DataFrame:
    """Return a row per column with its type, null count and maximum string length, in one scan."""
    df = spark.table(table)
    profiles = [
        _build_column_profile(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _build_column_profile(position: int, field: StructField) -> Column:
    column = col(quoted(field.name))
    max_length = (
        F.max(length(column)) if isinstance(field.dataType, StringType) else lit(None)
    )
    return struct(
        lit(field.name).alias("column_name"),
        lit(position).cast("bigint").alias("column_no"),
        lit(field.dataType.simpleString()).alias("data_type"),
        lit(field.nullable).alias("is_nullable"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        max_length.cast("bigint").alias("max_length"),
    )
