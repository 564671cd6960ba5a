"""Stream the trip topic into a landing table in the catalog."""

from pyspark.sql.streaming import StreamingQuery

from spokeline.functions.text import or_empty
from spokeline.operators.messages import parse_trips
from spokeline.operators.trips import ROUTE, valid_trips
from spokeline.schemas import TRIP_TOPIC
from spokeline.sources import catalog
from spokeline.sources.folders import Folder
from spokeline.sources.topics import Topics
from spokeline.streaming.runner import StreamSettings, build_stream_writer


def start_landing(
    topics: Topics,
    settings: StreamSettings,
    table: str,
    input_topic: str = TRIP_TOPIC,
    provider: str = catalog.DEFAULT_PROVIDER,
) -> StreamingQuery:
    """Append every valid trip to ``table`` exactly once, creating the table if it does not exist.

    No shuffle is needed. The file sink's commit log makes replayed batches idempotent. A new table
    is stored next to the checkpoint, so a restart finds it even if its catalog entry is lost.
    """
    trips = valid_trips(parse_trips(topics.stream(input_topic), "trip_id")).select(
        "partition_no",
        "log_offset",
        "appended_at",
        or_empty("trip_id").alias("trip_id"),
        "day",
        "durationSec",
        *ROUTE,
    )
    spark = topics.spark
    schema = trips.schema.toNullable().toDDL()
    table_dir = Folder(spark, settings.folder("trips")).create()
    catalog.create_table(
        spark, table, schema, exist_ok=True, provider=provider, location=table_dir.path
    )
    return build_stream_writer(trips, settings).format(provider).toTable(table)
