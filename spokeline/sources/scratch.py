"""Scratch space in the folder that the cluster shares, ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so they outlive any executor. A session that
names no such folder uses one in its warehouse.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spokeline.session import default_conf, is_local_mode
from spokeline.sources.folders import Folder, StagedFolder, unique_name

# Shuffle files are never reread after materialization, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass
class Scope:
    """Tracks the materialized tables to delete when a ``scratch_scope`` block exits."""

    outer: "Scope | None"
    folders: list[StagedFolder] = field(default_factory=list)

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from this scope's cleanup and move it to the outer scope, if any."""
        self.folders.remove(_table_folders[table])
        if self.outer:
            self.outer.folders.append(_table_folders[table])
        return table


_current_scope: ContextVar[Scope | None] = ContextVar("current_scope", default=None)
_application_folders: dict[tuple[str, str], Folder] = {}
_table_folders: WeakKeyDictionary[DataFrame, StagedFolder] = WeakKeyDictionary()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's topics, tables or model."""
    return Folder(spark, _shared_path(spark)).child(unique_name(prefix)).path


def scratch_folder(spark: SparkSession, prefix: str) -> StagedFolder:
    """Create an empty directory shared by all executors and deleted on application exit."""
    key = (spark.sparkContext.applicationId, _shared_path(spark))
    if key not in _application_folders:
        folder = StagedFolder(Folder(spark, _shared_path(spark)), "spokeline")
        _application_folders[key] = folder.discard_on_exit()
    return StagedFolder(_application_folders[key], prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint()``, the result is columnar and has accurate size statistics. Spark can
    use them to choose join strategies, and size estimates do not compound in an iterative job.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    if scope := _current_scope.get():
        scope.folders.append(folder)
    with default_conf(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(folder.path)
    table = spark.read.schema(df.schema).parquet(folder.path)
    _table_folders[table] = folder
    return table


def materialize_observed(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when they will not be read again."""
    for table in tables:
        _table_folders.pop(table).discard()


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the tables materialized within the block when it exits.

    Tables materialized outside any scope are retained until they are released or the application
    exits, because a lazily evaluated DataFrame may still depend on them.
    """
    scope = Scope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.discard()


def _shared_path(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{warehouse_dir}/scratch.files"
