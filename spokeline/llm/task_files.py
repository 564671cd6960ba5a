"""Direct binary file I/O from Spark tasks, with a manifest-based commit protocol.

Each task attempt writes to unique file names. A file is committed only once it is listed in the
folder's manifest, which Spark builds from successful attempts only. Orphaned files from lost
executors are therefore never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spokeline.executors import resolve_spark_uri
from spokeline.sources.folders import Folder

_MANIFEST = "manifest"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves identically on every executor."""
    return Folder(spark, path).path


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create the folder and return its qualified path. Fail if it already has committed output."""
    if has_manifest(spark, path):
        raise FileExistsError(f"{path} holds a finished output")
    return Folder(spark, path).create().path


def make_attempt_file_name(suffix: str) -> str:
    """Generate a unique file name that sorts by the current task's partition id."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a file for writing, on any file system that Arrow supports."""
    filesystem, path = _resolve_path(uri)
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_path(uri)
    return filesystem.open_input_file(path)


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Write the entries as the folder's manifest and return the committed manifest."""
    # Use append mode because a failed job may have left an empty manifest directory.
    entries.write.mode("append").parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(entries.sparkSession, folder)


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a committed manifest."""
    return bool(Folder(spark, folder).child(_MANIFEST).names())


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's committed manifest entries."""
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    return resolve_spark_uri(quote(uri, safe=":/@"))
