"""Predict trip duration.

Log duration is modelled as a global mean plus additive effects, fitted from general to specific.
Each effect is the mean residual after the previous ones, shrunk toward zero for small samples.
Unseen routes and stations get a zero effect, so their trips fall back to the more general effects.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from spokeline.functions.clock import is_weekend
from spokeline.functions.text import ascii_lower, or_empty, trim_spaces_and_controls
from spokeline.operators.lookup import Lookup, join_lookup
from spokeline.operators.trips import ROUTE, has_route
from spokeline.sources.scratch import materialize, scratch_scope


class _Effect(NamedTuple):
    """One coefficient per ``keys`` group, shrunk toward zero by the pseudo-count ``prior_trips``."""

    name: str
    keys: tuple[str, ...]
    prior_trips: float


_EFFECTS = (
    _Effect("rider", ("rider", "is_weekend", "is_round_trip"), 10),
    _Effect("origin", ("fromStation",), 10),
    _Effect("destination", ("toStation",), 10),
    # Both directions of a route cover the same distance, so their trips are pooled.
    _Effect("station_pair", ("one_end", "other_end"), 0.5),
)
_FEATURES = [key for effect in _EFFECTS for key in effect.keys]
# Cap the log estimate so that exponentiating it does not overflow.
_MAX_LOG_ESTIMATE = 709.0


def train(trips: DataFrame, path: str) -> None:
    """Fit the model in a single pass over timed trips and save it to a new folder."""
    with scratch_scope():
        group_stats = materialize(
            _with_features(trips)
            .groupBy(*_FEATURES)
            .agg(
                count("*").alias("trips"), F.sum(log1p("durationSec")).alias("log_sum")
            )
        )
        overall_mean = coalesce(F.sum("log_sum") / F.sum("trips"), lit(0.0))
        group_stats.agg(overall_mean.alias("log_mean")).write.parquet(f"{path}/overall")

        group_stats = _with_overall_mean(group_stats, path)
        residual_sum = F.sum(col("log_sum") - col("trips") * col("log_estimate"))
        for effect in _EFFECTS:
            effect_size = residual_sum / (F.sum("trips") + effect.prior_trips)
            coefficients = Lookup.store(
                group_stats.groupBy(*effect.keys).agg(effect_size.alias("effect"))
            )
            coefficients.rows.write.parquet(f"{path}/{effect.name}")
            group_stats = _add_effect(group_stats, effect, coefficients)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_sec`` to timed trips based on their stations, start time and user type."""
    scored = _with_overall_mean(_with_features(trips), path)
    for effect in _EFFECTS:
        schema = scored.select(*effect.keys).schema.add("effect", "double")
        coefficients = trips.sparkSession.read.schema(schema).parquet(
            f"{path}/{effect.name}"
        )
        scored = _add_effect(scored, effect, Lookup.measure(coefficients))
    predicted = greatest(expm1(least("log_estimate", lit(_MAX_LOG_ESTIMATE))), lit(0.0))
    return scored.select(*trips.columns, predicted.alias("predicted_sec"))


def _with_overall_mean(df: DataFrame, path: str) -> DataFrame:
    overall_stats = (
        df.sparkSession.read.schema("log_mean DOUBLE")
        .parquet(f"{path}/overall")
        .first()
    )
    return df.withColumn("log_estimate", lit(overall_stats.log_mean))


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "rider": ascii_lower(trim_spaces_and_controls(or_empty("usertype"))),
            "is_weekend": is_weekend("trip_date"),
            "is_round_trip": has_route() & (col("fromStation") == col("toStation")),
            "one_end": least(*ROUTE),
            "other_end": greatest(*ROUTE),
        }
    )


def _add_effect(df: DataFrame, effect: _Effect, coefficients: Lookup) -> DataFrame:
    estimate = col("log_estimate") + coalesce("effect", lit(0.0))
    joined = join_lookup(df, coefficients, effect.keys, "left")
    return joined.withColumn("log_estimate", estimate).drop("effect")
