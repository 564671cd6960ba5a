"""Train models on earlier trips and evaluate them on a time-based holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeline.models import departures, duration, station_profiles, user_type
from spokeline.operators.trips import timed_trips
from spokeline.queries.workspace import Workspace, split_by_time
from spokeline.sources.datasets import raw_trips

HOLDOUT_FROM = "2024-12-01"
FORECAST_TRAINING_DATES = (date(2024, 10, 1), date(2024, 12, 17))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of each holdout trip."""
    model_path = Workspace(spark).folder("model")
    train_df, holdout_df = split_by_time(
        _read_timed_trips(spark, data_dir), "started_at", HOLDOUT_FROM
    )
    duration.train(train_df, model_path)
    predictions_df = duration.score(holdout_df, model_path)
    return predictions_df.select("load_id", "row_no", "durationSec", "predicted_sec")


def classify_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout trip's user type label, if known, and casual customer probability."""
    model_path = Workspace(spark).folder("model")
    train_df, holdout_df = split_by_time(
        _read_timed_trips(spark, data_dir), "started_at", HOLDOUT_FROM
    )
    user_type.train(train_df, model_path)
    return user_type.score(holdout_df, model_path).select(
        "load_id",
        "row_no",
        user_type.is_customer().alias("is_customer"),
        "customer_probability",
    )


def forecast_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual departures per station."""
    return departures.forecast(
        _read_timed_trips(spark, data_dir), *FORECAST_TRAINING_DATES
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to three clusters by daily usage pattern, e.g. morning, evening, leisure."""
    return station_profiles.cluster_stations(_read_timed_trips(spark, data_dir))


def _read_timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_trips(raw_trips(spark, data_dir))
