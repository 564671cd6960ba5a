"""Evaluate the models on held-out trips and edge cases."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from spokeline.models import departures, duration, station_profiles, user_type
from spokeline.operators.lookup import BROADCAST_LIMIT_SETTING
from spokeline.operators.trips import timed_trips
from spokeline.queries import predictions
from tests.support import (
    query_with_shared_terms,
    assert_same_rows,
    make_dataframe,
    make_trip_load,
    collect_sorted_rows,
    make_trip,
)

MIN_TRAINING_TRIPS = 10_000


@pytest.fixture(scope="module")
def ample_data(data_dir):
    ((trip_count,),) = query_with_shared_terms(
        data_dir, "SELECT count(*) FROM timed_trips WHERE day < '2024-12-01'"
    )
    if trip_count < MIN_TRAINING_TRIPS:
        pytest.skip("too few trips to judge accuracy")
    return data_dir


def make_timed_trips(spark, trips):
    return timed_trips(make_trip_load(spark, trips))


def test_duration_model_outperforms_median_baseline(spark, ample_data):
    result = predictions.predict_trip_duration(spark, ample_data).toArrow()
    holdout_sql = (
        "SELECT load_id, row_no, durationSec FROM timed_trips WHERE day >= '2024-12-01'"
    )
    assert_same_rows(
        result.drop_columns("predicted_sec"),
        query_with_shared_terms(ample_data, holdout_sql),
    )

    baseline_sql = (
        "SELECT median(durationSec) FROM timed_trips WHERE day < '2024-12-01'"
    )
    ((median,),) = query_with_shared_terms(ample_data, baseline_sql)
    actual = np.log1p(result["durationSec"])
    predicted = np.log1p(result["predicted_sec"])
    assert (
        np.abs(predicted - actual).mean()
        <= 0.7 * np.abs(np.log1p(median) - actual).mean()
    )


def test_saved_duration_model_scores_unseen_and_blank_stations(spark, workspace):
    model_dir = workspace.folder("model")
    train_trips = [make_trip(duration="100"), make_trip(duration="900", end="Far")] * 30
    duration.train(make_timed_trips(spark, train_trips), model_dir)
    test_trips = [
        make_trip(duration="0"),
        make_trip(end="Far"),
        make_trip(origin=None, end="New", usertype="?"),
    ]
    scored_df = duration.score(make_timed_trips(spark, test_trips), model_dir).select(
        "row_no", "predicted_sec"
    )
    assert [seconds for _, seconds in collect_sorted_rows(scored_df)] == pytest.approx(
        [100, 900, 300], rel=0.05
    )


def test_duration_predictions_match_with_and_without_broadcast(
    spark, workspace, set_conf
):
    model_dir = workspace.folder("model")
    rare_route_trips = [
        make_trip(duration=str(60 * number), end=f"Dock {number}")
        for number in range(10)
    ]
    train_trips = [make_trip()] * 30 + rare_route_trips
    duration.train(make_timed_trips(spark, train_trips), model_dir)
    test_df = make_timed_trips(
        spark, [*train_trips, make_trip(origin=None, end="New", usertype="?")]
    )
    expected = duration.score(test_df, model_dir)
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    assert_same_rows(duration.score(test_df, model_dir), expected)


def test_user_type_model_meets_auc_threshold(spark, ample_data):
    result = predictions.classify_user_type(spark, ample_data).toArrow()
    holdout_sql = """
        SELECT load_id, row_no,
            CASE usertype WHEN 'Customer' THEN true WHEN 'Subscriber' THEN false END
        FROM timed_trips WHERE day >= '2024-12-01'
    """
    assert_same_rows(
        result.drop_columns("customer_probability"),
        query_with_shared_terms(ample_data, holdout_sql),
    )

    scored_pdf = result.to_pandas()
    assert scored_pdf.customer_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    is_customer = labelled_pdf.is_customer.astype(bool)
    mean_rank = labelled_pdf.customer_probability.rank()[is_customer].mean()
    roc_auc = (mean_rank - (is_customer.sum() + 1) / 2) / (~is_customer).sum()
    assert roc_auc >= 0.75


def test_user_type_model_predicts_equal_probabilities_without_labels(spark, workspace):
    model_dir = workspace.folder("model")
    trips = [make_trip(usertype="customer"), make_trip(origin=None)]
    user_type.train(make_timed_trips(spark, trips), model_dir)
    scored_df = user_type.score(make_timed_trips(spark, trips), model_dir)
    assert [row.customer_probability for row in scored_df.collect()] == pytest.approx(
        [0.5, 0.5]
    )


def test_forecast_outperforms_station_mean_baseline(spark, ample_data):
    departures_sql = """
        SELECT fromStation, trip_date, count(*) FROM timed_trips WHERE has_start GROUP BY ALL
    """
    counts, means = {}, {}
    for station, day, trip_count in query_with_shared_terms(ample_data, departures_sql):
        counts[station, day] = trip_count
        if date(2024, 10, 1) <= day <= date(2024, 12, 17):
            means[station] = means.get(station, 0) + trip_count / 78
    forecast_dates = [date(2024, 12, 18) + timedelta(days) for days in range(14)]

    result = collect_sorted_rows(
        predictions.forecast_station_departures(spark, ample_data)
    )

    expected = [
        (*key, counts.get(key, 0)) for key in sorted(product(means, forecast_dates))
    ]
    assert [row[:3] for row in result] == expected
    error = sum(abs(forecast - actual) for _, _, actual, forecast in result)
    assert error <= 0.95 * sum(
        abs(means[station] - actual) for station, _, actual, _ in result
    )


def test_forecast_uses_only_training_dates(spark):
    weekday_trips = [
        make_trip(f"2024-10-{day:02} 08:00:00") for day in (7, 8, 9, 10, 11)
    ] * 4
    out_of_range_trips = [make_trip("2024-10-14 08:00:00")] * 50 + [
        make_trip("2024-10-06 08:00:00", origin="Closed")
    ]
    trips_df = make_timed_trips(
        spark,
        [
            *weekday_trips,
            *out_of_range_trips,
            make_trip("2024-10-07 08:00:00", origin=" "),
        ],
    )
    result = collect_sorted_rows(
        departures.forecast(trips_df, date(2024, 10, 7), date(2024, 10, 12), 2)
    )
    assert result == [
        ("Alder", date(2024, 10, 13), 0, 0),
        ("Alder", date(2024, 10, 14), 50, 4),
    ]


def squared_distances(profiles, labels):
    labels = np.array(labels)
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    return ((profiles - np.array([centroids[label] for label in labels])) ** 2).sum(
        axis=1
    )


def cluster_hour_counts(spark, hour_counts):
    trips = [
        make_trip(f"2024-10-01 {hour:02}:00:00", origin=f"station {number}")
        for number, counts in enumerate(hour_counts)
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]
    rare_or_blank_station_trips = [make_trip(origin="Rare")] * 23 + [
        make_trip(origin="\t")
    ] * 30
    return collect_sorted_rows(
        station_profiles.cluster_stations(
            make_timed_trips(spark, trips + rare_or_blank_station_trips)
        )
    )


def test_clusters_have_near_optimal_inertia(spark):
    counts = np.random.default_rng(0).integers(6, 30, size=(8, 4))
    profiles = counts / counts.sum(axis=1, keepdims=True)
    min_inertia = min(
        squared_distances(profiles, assignment).sum()
        for assignment in product(range(3), repeat=8)
    )

    _, trip_counts, labels, distances = zip(*cluster_hour_counts(spark, counts))

    assert list(trip_counts) == list(counts.sum(axis=1)) and set(labels) == {0, 1, 2}
    assert np.square(distances) == pytest.approx(squared_distances(profiles, labels))
    assert np.square(distances).sum() <= 1.25 * min_inertia


def test_cluster_inertia_is_close_to_best_kmeans_restart_on_dataset(spark, ample_data):
    result = collect_sorted_rows(
        predictions.cluster_station_profiles(spark, ample_data)
    )
    hours_sql = "SELECT fromStation, list(hour(started_at)) FROM timed_trips WHERE has_start GROUP BY 1"
    stations = [
        row
        for row in query_with_shared_terms(ample_data, hours_sql)
        if len(row[1]) >= station_profiles.MIN_TRIPS
    ]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in stations]
    )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(profiles, 3, replace=False)
        for _ in range(30):
            labels = np.square(profiles[:, None] - centroids).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        return squared_distances(profiles, labels).sum()

    assert [row[:2] for row in result] == [
        (name, len(hours)) for name, hours in stations
    ]
    _, _, labels, distances = zip(*result)
    assert np.square(distances) == pytest.approx(squared_distances(profiles, labels))
    assert np.square(distances).sum() <= 1.25 * min(
        map(compute_kmeans_inertia, range(50))
    )


def test_equal_profiles_share_a_cluster(spark):
    _, _, labels, distances = zip(
        *cluster_hour_counts(spark, [[24, 0], [48, 0], [12, 12]])
    )
    assert labels in [(0, 0, 1), (1, 1, 0)] and distances == (0, 0, 0)


def test_empty_cluster_is_reseeded_with_farthest_profile(spark):
    stations = [("a", 0.1, 0), ("b", 0.2, 0), ("c", 0.9, 0), ("d", 0.5, 2)]
    rows = [
        (name, [share, 1 - share] + [0.0] * 22, cluster)
        for name, share, cluster in stations
    ]
    assigned_df = make_dataframe(
        spark, rows, "station STRING, profile ARRAY<DOUBLE>, cluster INT"
    )
    reassigned_df = station_profiles.fill_empty_clusters(assigned_df, 3).select(
        "station", "cluster"
    )
    assert collect_sorted_rows(reassigned_df) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
        ("d", 2),
    ]
