"""Split, preprocess and run user SQL scripts against the catalog. Parsing is left to Spark."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokeline.sources.catalog import DEFAULT_PROVIDER, create_schema_for_table

_COMMENT = r"--[^\n]*|/\*.*?\*/"
# Semicolons and type names are ignored inside string literals, quoted identifiers and comments.
_QUOTED_OR_COMMENT = rf"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|{_COMMENT}"""
_FLAGS = re.DOTALL | re.IGNORECASE

_STATEMENT = re.compile(rf"(?:{_QUOTED_OR_COMMENT}|[^;])+", _FLAGS)
_CREATE_TABLE_WITH_COLUMNS = re.compile(
    r"\s*CREATE\s+TABLE\s+(IF\s+NOT\s+EXISTS\s+)?[^\s(]+\s*\(", _FLAGS
)
_BARE_VARCHAR = re.compile(
    rf"({_QUOTED_OR_COMMENT})|\bVARCHAR(?=\s*(?:[,)>]|--|/\*)|\s+(?:NOT|COMMENT|DEFAULT)\b)",
    _FLAGS,
)


def run_sql(
    spark: SparkSession,
    scripts: Sequence[str],
    into: str | None = None,
    provider: str = DEFAULT_PROVIDER,
) -> DataFrame:
    """Run all statements in the scripts in order and return the result of the last one.

    Intermediate queries are also executed, and execution stops at the first failure. ``VARCHAR``
    columns declared without a length become ``STRING``. If ``into`` is set, the result is saved
    as a new table of that name and read back from it.
    """
    statements = [
        statement for script in scripts for statement in split_statements(script)
    ]
    if not statements:
        raise ValueError("no SQL statement given")
    for statement in statements[:-1]:
        # Spark runs commands eagerly but queries lazily, so force execution with a noop write.
        if (result := spark.sql(statement)).columns:
            result.write.format("noop").mode("append").save()
    result = spark.sql(statements[-1])
    if into is None:
        return result
    create_schema_for_table(spark, into)
    result.write.format(provider).saveAsTable(into)
    return spark.table(into)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons, rewriting bare ``VARCHAR`` column types to ``STRING``."""
    statements = []
    for statement in _STATEMENT.findall(script):
        without_comments = re.sub(_COMMENT, " ", statement, flags=_FLAGS)
        if _CREATE_TABLE_WITH_COLUMNS.match(without_comments):
            statement = _BARE_VARCHAR.sub(lambda match: match[1] or "STRING", statement)
        if without_comments.strip():
            statements.append(statement.strip())
    return statements
