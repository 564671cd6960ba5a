"""Classify riders as casual customers or subscribers by trip start time, route and duration."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, hour, lit, log2, when

from spokeline.functions.clock import is_weekend
from spokeline.models import UNBOUNDED_MAX_ITER
from spokeline.operators.trips import ROUTE
from spokeline.sources.scratch import materialize_observed, scratch_scope

_FEATURES = [*ROUTE, "time_of_week", "duration_class"]
_NUM_HASH_FEATURES = 1 << 16
_BUCKETS_PER_DOUBLING = 2
# L2 regularization strength, measured in trips. Shrinks rare stations toward the average.
_PRIOR_TRIPS = 5.0
# The optimizer stops when an iteration's relative loss improvement falls below this.
_TOLERANCE = 1e-6


def is_customer() -> Column:
    """Return true for a casual customer, false for a subscriber and null for any other type."""
    usertype = col("usertype")
    return when(usertype.isin("Customer", "Subscriber"), usertype == "Customer")


def train(trips: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on timed trips with a known user type and save it to a new path.

    Trips with identical features and label are pre-aggregated into one row, weighted by count.
    """
    labelled = _with_features(trips.filter(is_customer().isNotNull())).select(
        *_FEATURES, is_customer().cast("double").alias("label")
    )
    # One synthetic row per class, with empty features, keeps the odds finite if a class is absent.
    smoothing_rows = trips.sparkSession.range(2, numPartitions=1).select(
        *[lit("").alias(name) for name in _FEATURES],
        col("id").cast("double").alias("label")
    )
    with scratch_scope():
        training_df, observed_metrics = materialize_observed(
            labelled.unionByName(smoothing_rows).groupBy(*labelled.columns).count(),
            trips=F.sum("count"),
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_TRIPS / observed_metrics["trips"],
            standardization=False,
            tol=_TOLERANCE,
            maxIter=UNBOUNDED_MAX_ITER,
        )
        regression.fit(_hash_features(training_df)).save(model_path)


def score(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``customer_probability`` to timed trips. The recorded user type is not used."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(_with_features(trips))
    )
    probability = vector_to_array("probability")[1]
    return scored.select(*trips.columns, probability.alias("customer_probability"))


def _with_features(trips: DataFrame) -> DataFrame:
    duration_bucket = floor(log2(col("durationSec") + 1) * _BUCKETS_PER_DOUBLING)
    return trips.withColumns(
        {
            "time_of_week": concat_ws(" ", is_weekend("trip_date"), hour("started_at")),
            "duration_class": duration_bucket.cast("string"),
        }
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(df)
