"""Build and configure the Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every streaming run recompiles its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan for the UI on every AQE update, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "spokeline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master, memory and catalog come from ``spark-submit``."""
    settings = {**_SESSION_SETTINGS, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    for key, value in _get_unset_settings(spark, local_defaults(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the local filesystem."""
    return spark.sparkContext.master.startswith("local")


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings tuned for local mode, or an empty dict on a cluster."""
    if not is_local_mode(spark):
        return {}
    cores = str(spark.sparkContext.defaultParallelism)
    return {
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }


@contextmanager
def default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys not already set on the session."""
    applied_defaults = _get_unset_settings(spark, defaults)
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
