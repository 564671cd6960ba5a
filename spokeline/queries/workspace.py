"""An isolated workspace for running jobs against stored input data."""

from collections.abc import Callable, Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.clock import timestamp_literal
from spokeline.sources import catalog
from spokeline.sources.folders import unique_name
from spokeline.sources.scratch import work_folder
from spokeline.sources.topics import FileTopicStore
from spokeline.streaming.runner import StreamSettings

# Log append time at which a streaming job is stopped and restarted during a replay.
RESTART_AT = "2024-11-15"


class Workspace:
    """Isolated topics, streaming state and a catalog schema in the cluster's shared directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = work_folder(spark, "workspace")
        self.topics = FileTopicStore(spark, self.folder("topics"))
        self.stream = StreamSettings(self.folder("stream"))

    @cached_property
    def schema(self) -> str:
        """The name of the workspace's catalog schema, which is created on first access."""
        name = unique_name(catalog.DEFAULT_SCHEMA)
        catalog.create_schema(self._spark, name, self.folder("tables"))
        return name

    def folder(self, name: str) -> str:
        """Return a path under the workspace root."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the table name qualified with the workspace's schema."""
        return f"{self.schema}.{name}"

    def runs(
        self,
        log_df: DataFrame,
        start_job: Callable[[], StreamingQuery],
        restart_at: str = RESTART_AT,
    ) -> Iterator[int]:
        """Replay a stored log through a job in two runs, yielding each run number on completion."""
        for run_no, batch_df in enumerate(
            split_by_time(log_df, "appended_at", restart_at), start=1
        ):
            self.topics.publish(batch_df)
            start_job().awaitTermination()
            yield run_no

    def replay(
        self, log_df: DataFrame, start_job: Callable[[], StreamingQuery]
    ) -> None:
        """Replay an entire stored log through a job, with one restart mid-replay."""
        for _ in self.runs(log_df, start_job):
            pass


def split_by_time(
    df: DataFrame, time_column: str, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows before the cutoff timestamp and rows at or after it."""
    return split_by_condition(df, col(time_column) < timestamp_literal(cutoff))


def split_by_condition(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into matching and non-matching rows. The condition must never be null."""
    return df.filter(condition), df.filter(~condition)
