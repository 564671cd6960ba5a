"""Running Arrow functions of this package on the executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.sources.scratch import scratch_folder

# Spark's default of 64 MB lets one batch and its results crowd out a Python worker's memory.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_shipped_app_ids: set[str] = set()


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """A column function from a function of Arrow arrays that returns one value per row."""
    _prepare_executors(SparkSession.active())

    def call(*columns: pa.Array) -> pa.Array:
        result = function(*columns)
        _release_unused_memory()
        return result

    call.__name__ = get_function_name(function)
    return arrow_udf(call, result_type)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    columns: str,
) -> DataFrame:
    """Map each partition's Arrow batches to dicts with the ``columns`` of a DDL string."""
    _prepare_executors(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in function(_iter_non_empty_batches(batches)):
            yield pa.RecordBatch.from_pydict(values, schema)
        _release_unused_memory()

    map_partition.__name__ = get_function_name(function)
    return rows.mapInArrow(map_partition, columns)


def get_function_name(function: Callable) -> str:
    """The name under which a function, or a partial application of it, shows in query plans."""
    return getattr(function, "func", function).__name__


def resolve_spark_uri(uri: str) -> tuple[FileSystem, str]:
    """The file system and path by which a task reaches one of Spark's percent-encoded URIs."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _iter_non_empty_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The batches that have rows, each once the memory of earlier work is returned."""
    for batch in batches:
        if batch.num_rows:
            _release_unused_memory()
            yield batch


def _release_unused_memory() -> None:
    """Hand the memory that Arrow has freed back to the operating system.

    Arrow's pool keeps it otherwise, and NumPy and Python cannot use it. Spark reuses its workers,
    so each step would need its own memory on top of the most that any earlier one took.
    """
    pa.default_memory_pool().release_unused()


def _prepare_executors(spark: SparkSession) -> None:
    """Bound the batches, and let executors import the package where it is not installed."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package = Path(__file__).parent
    application = spark.sparkContext.applicationId
    # A package that is no folder came in an archive, which Spark has shipped already.
    if application not in _shipped_app_ids and package.is_dir():
        archive = scratch_folder(spark, "code").write_file(
            "spokeline_code.zip", _zip_package(package)
        )
        spark.sparkContext.addPyFile(archive)
        _shipped_app_ids.add(application)


def _zip_package(package: Path) -> bytes:
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return content.getvalue()
