"""Results as JSON messages on changelog topics, where the last message of a key is its value."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    first,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from spokeline.operators.metrics import STATION_LIST_TYPE, CountKind
from spokeline.operators.ranking import latest_per_key
from spokeline.schemas import LOG_ORDER


@dataclass(frozen=True)
class MetricTopic:
    """A topic keyed by day, whose values are JSON objects of ``day`` and ``members``.

    ``members`` maps each member to its type. A member has the name of the result column that it
    holds, unless ``columns`` maps it to another.
    """

    name: str
    tally: CountKind
    members: Mapping[str, str]
    columns: Mapping[str, str] = field(default_factory=dict)

    def named(self, name: str) -> "MetricTopic":
        """The same metric on another topic."""
        return replace(self, name=name)

    def encode(self) -> Column:
        """A day's message value, or null if the day has no value for this metric."""
        values = {
            member: col(self.columns.get(member, member)) for member in self.members
        }
        payload = struct(
            "day", *[value.alias(member) for member, value in values.items()]
        )
        return when(next(iter(values.values())).isNotNull(), to_json(payload))

    def decode(self) -> dict[str, Column]:
        """The result columns in a message; null for messages of other topics."""
        schema = ", ".join(f"{member} {kind}" for member, kind in self.members.items())
        payload = when(col("topic") == self.name, from_json("msg_value", schema))
        return {
            self.columns.get(member, member): payload[member] for member in self.members
        }


AVERAGE_DURATION = MetricTopic(
    "avg-duration-by-day", CountKind.TRIPS, {"avgTripDurationSec": "DOUBLE"}
)
TRIP_COUNT = MetricTopic("trip-count-by-day", CountKind.TRIPS, {"tripCount": "BIGINT"})
TOP_START_STATION = MetricTopic(
    "top-start-station-by-day",
    CountKind.DEPARTURES,
    {"topStartStation": "STRING", "tripCount": "BIGINT"},
    columns={"tripCount": "topStartTripCount"},
)
BUSIEST_STATIONS = MetricTopic(
    "top3-stations-by-day", CountKind.TRAFFIC, {"topStations": STATION_LIST_TYPE}
)

DAILY_TOTALS = (AVERAGE_DURATION, TRIP_COUNT)
ALL_METRICS = (*DAILY_TOTALS, TOP_START_STATION, BUSIEST_STATIONS)


def encode_metrics(
    days: DataFrame,
    metrics: Sequence[MetricTopic] = ALL_METRICS,
    tombstones: bool = False,
) -> DataFrame:
    """One (topic, msg_key, msg_value) row per day and metric.

    A day without a value sends nothing, or with ``tombstones`` a null that withdraws the day.
    """
    routed = [
        struct(lit(metric.name).alias("topic"), metric.encode().alias("msg_value"))
        for metric in metrics
    ]
    messages = days.select(col("day").alias("msg_key"), inline(array(*routed)))
    return messages if tombstones else messages.filter(col("msg_value").isNotNull())


def get_latest_values(log: DataFrame) -> DataFrame:
    """The last message of each topic and key, unless it withdraws the key."""
    messages = log.select("topic", "msg_key", "msg_value", *LOG_ORDER)
    latest = latest_per_key(messages, ["topic", "msg_key"], LOG_ORDER)
    return latest.filter(col("msg_value").isNotNull())


def get_latest_metrics(
    log: DataFrame, metrics: Sequence[MetricTopic] = ALL_METRICS
) -> DataFrame:
    """What a consumer of the metric topics ends up with: one row per day."""
    columns = [
        first(value, ignorenulls=True).alias(name)
        for metric in metrics
        for name, value in metric.decode().items()
    ]
    return get_latest_values(log).groupBy(col("msg_key").alias("day")).agg(*columns)


def explode_top_stations(days: DataFrame) -> DataFrame:
    """Replace ``topStations`` with one row per listed station, numbered from 1 in ``rank``."""
    others = [name for name in days.columns if name not in ("day", "topStations")]
    listed = days.select("*", posexplode("topStations").alias("position", "entry"))
    rank = (col("position") + 1).cast("bigint").alias("rank")
    return listed.select("day", rank, "entry.*", *others)
