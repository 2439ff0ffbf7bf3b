"""Tests that check models against reference solutions and held-out trips, and guard against data leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows, rows_of, read_shared_view, to_pandas
from made_up import (
    KNOWN_ZIPS,
    SUNDAY,
    areas,
    make_edge_case_tables,
    make_trip,
    write_tables,
)
from tripflow.functions.rules import FitLimits
from tripflow.models import risk
from tripflow.models.tariff import fit_tariff
from tripflow.operators.cleaning import filter_finite, valid_trips
from tripflow.queries import models
from tripflow.queries.inputs import CORRECTIONS, read, read_trips
from tripflow.schemas import DROPOFF, PICKUP

CUTOFF = datetime(2024, 3, 11)


def write_tables_modified_since(folder, since, get_overrides):
    """Write the edge-case tables, applying `get_overrides` to trips picked up at or after `since`."""
    tables = make_edge_case_tables()
    trips = [
        row | get_overrides(row) if row[PICKUP] and row[PICKUP] >= since else row
        for row in tables["taxi_trips"]
    ]
    return write_tables(folder, **tables | {"taxi_trips": trips})


def read_trips_with_districts(data_dir, view):
    trips = read_shared_view(data_dir, view)
    districts = read_shared_view(data_dir, "zip_areas").set_index("zip").district
    return trips.assign(
        origin=trips.pickup_zip.map(districts),
        destination=trips.dropoff_zip.map(districts),
    )


def within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def test_monthly_fare_coefficients_match_least_squares_solution(spark, any_data):
    trips = read_shared_view(any_data, "finite_trips").query("minutes <= 180")
    expected = []
    for month, group in trips.groupby(trips.pickup_date.dt.to_period("M")):
        if len(group) >= 100:
            design_matrix = np.column_stack(
                [np.ones(len(group)), group.trip_distance, group.minutes]
            )
            coefficients, (residual_sum_of_squares,), *_ = np.linalg.lstsq(
                design_matrix, group.fare_amount
            )
            expected.append(
                (
                    month.start_time.date(),
                    len(group),
                    *coefficients,
                    math.sqrt(residual_sum_of_squares / len(group)),
                )
            )
    assert expected
    assert_same_rows(models.fare_formula_fit(spark, any_data), expected, margin=1e-7)


@pytest.mark.parametrize(
    "miles",
    [lambda _: 0.1, lambda minutes: 0.3 * minutes + 0.1],
    ids=["constant", "in step"],
)
def test_fare_coefficients_are_null_when_distance_is_constant_or_collinear(
    spark, tmp_path, miles
):
    rows = [
        make_trip(n, seconds=60 * n, trip_distance=miles(n), fare_amount=3.0 + n % 7)
        for n in range(1, 121)
    ]
    result_df = models.fare_formula_fit(spark, write_tables(tmp_path, taxi_trips=rows))
    assert rows_of(result_df) == [
        (SUNDAY.date().replace(day=1), 120, None, None, None, None)
    ]


def test_duration_predictions_beat_median_pace_baseline(spark, medium_data):
    trips = read_shared_view(medium_data, "finite_trips")
    training_trips = trips[trips[PICKUP] < CUTOFF]
    predictions = to_pandas(models.trip_duration_prediction(spark, medium_data))
    assert len(predictions) == len(trips) - len(training_trips)
    baseline = (
        predictions.trip_distance
        * (training_trips.minutes / training_trips.trip_distance).median()
    )
    assert (
        predictions.predicted_minutes - predictions.minutes
    ).abs().median() < 0.75 * (baseline - predictions.minutes).abs().median()


def test_duration_predictions_are_positive_and_do_not_leak_dropoff_or_fare(
    spark, odd_data, tmp_path
):
    def increase_duration_and_fare(row):
        has_valid_duration = row[DROPOFF] and row[DROPOFF] - row[PICKUP] >= timedelta(
            seconds=1
        )
        dropoff = (
            row[DROPOFF] + timedelta(hours=1) if has_valid_duration else row[DROPOFF]
        )
        return {
            DROPOFF: dropoff,
            "fare_amount": row["fare_amount"] and 3 * row["fare_amount"],
        }

    original, perturbed = (
        rows_of(
            models.trip_duration_prediction(spark, data_dir).select(
                "trip_id", PICKUP, "predicted_minutes"
            )
        )
        for data_dir in (
            odd_data,
            write_tables_modified_since(tmp_path, CUTOFF, increase_duration_and_fare),
        )
    )
    assert original and all(0 < minutes < math.inf for *_, minutes in original)
    assert_same_rows(original, perturbed)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_data):
    trips = read_trips_with_districts(medium_data, "valid_trips")
    counts = trips.groupby(["origin", trips[PICKUP].dt.floor("h")]).size()
    forecast = to_pandas(models.district_demand_forecast(spark, medium_data))
    assert (
        len(forecast)
        == len(forecast[["district", "hour_start"]].drop_duplicates())
        == 12 * 168
    )

    def get_ride_counts(hours):
        return counts.reindex(
            pd.MultiIndex.from_arrays([forecast.district, hours]), fill_value=0
        ).to_numpy()

    actual = get_ride_counts(forecast.hour_start)
    last_week = get_ride_counts(forecast.hour_start - timedelta(days=7))
    assert list(forecast.actual_rides) == list(actual)
    assert np.linalg.norm(forecast.forecast_rides - actual) < 0.9 * np.linalg.norm(
        last_week - actual
    )


def test_forecast_does_not_leak_holdout_week(spark, odd_data, tmp_path):
    perturbed_dir = write_tables_modified_since(
        tmp_path, datetime(2024, 3, 25), lambda _: {"pickup_zip": KNOWN_ZIPS[2]}
    )
    original, perturbed = (
        rows_of(models.district_demand_forecast(spark, data_dir).drop("actual_rides"))
        for data_dir in (odd_data, perturbed_dir)
    )
    assert len(original) == 3 * 168 and all(
        0 <= rides < math.inf for *_, rides in original
    )
    assert_same_rows(original, perturbed)


def test_forecast_is_robust_to_one_off_demand_spike(spark, tmp_path):
    mondays = [
        datetime(2024, 3, 25, 8) - timedelta(weeks=weeks_ago)
        for weeks_ago in range(1, 9)
    ]
    rows = [make_trip(start=monday) for monday in mondays] * 10 + [
        make_trip(start=mondays[2])
    ] * 5000
    data_dir = write_tables(tmp_path, taxi_trips=rows, zip_areas=areas())
    forecast = to_pandas(models.district_demand_forecast(spark, data_dir))
    assert (
        forecast.forecast_rides.sum() == forecast.forecast_rides.max()
        and 10 <= forecast.forecast_rides.max() < 15
    )


def test_segments_are_ordered_and_tighter_than_distance_quintiles(spark, any_data):
    segments = to_pandas(models.trip_segments(spark, any_data))
    feature_cols = ["trip_distance", "minutes", "fare_amount"]
    assert len(segments) == len(read_shared_view(any_data, "finite_trips"))
    assert segments.groupby(feature_cols).segment.nunique().max() == 1
    mean_distances = segments.groupby("segment").trip_distance.mean()
    assert (
        list(mean_distances.index) == [1, 2, 3, 4, 5]
        and mean_distances.is_monotonic_increasing
    )
    log_features = np.log(segments[feature_cols])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    quintiles = pd.qcut(segments.trip_distance.rank(method="first"), 5, labels=False)
    assert within_cluster_sum_of_squares(
        scaled_features, segments.segment
    ) <= within_cluster_sum_of_squares(scaled_features, quintiles)


def test_segments_are_independent_of_row_order(spark, odd_data, tmp_path):
    reversed_dir = write_tables(
        tmp_path, taxi_trips=make_edge_case_tables()["taxi_trips"][::-1]
    )
    assert_same_rows(
        models.trip_segments(spark, odd_data), models.trip_segments(spark, reversed_dir)
    )


def test_identical_trips_form_one_segment_and_one_zip_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        taxi_trips=[make_trip(pickup_zip=zip_code) for zip_code in KNOWN_ZIPS[:2]] * 30,
    )
    assert {row.segment for row in models.trip_segments(spark, data_dir).collect()} == {
        1
    }
    assert_same_rows(
        models.zip_rhythm_clusters(spark, data_dir),
        [(zip_code, 30, 0, 1) for zip_code in KNOWN_ZIPS[:2]],
    )


def test_each_zip_is_assigned_to_nearest_centroid(spark, any_data):
    trips = read_shared_view(any_data, "valid_trips")
    counts = pd.crosstab(trips.pickup_zip, trips.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 24]
    clusters = (
        to_pandas(models.zip_rhythm_clusters(spark, any_data))
        .set_index("pickup_zip")
        .sort_index()
    )
    assert clusters.trips.to_dict() == counts.sum(axis=1).to_dict()
    assert clusters.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert list(clusters.cluster.drop_duplicates()) == [1, 2, 3, 4]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters.cluster).mean()
    for zip_code, profile in profiles.iterrows():
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert distances[clusters.cluster[zip_code] - 1] <= distances.min() + 1e-6


def test_district_imputation_beats_most_frequent_baseline(spark, medium_data):
    trips = read_trips_with_districts(medium_data, "finite_trips").fillna(
        {"origin": ""}
    )
    is_training = (trips[PICKUP] < CUTOFF) & trips.destination.notna()
    mode_by_origin = (
        trips[is_training]
        .groupby("origin")
        .destination.agg(lambda destinations: destinations.mode()[0])
    )
    holdout_trips = trips[~is_training].dropna(subset="destination")
    predictions = to_pandas(models.dropoff_district_imputation(spark, medium_data))
    labeled = predictions.dropna(subset="known_district")
    assert (len(predictions), len(labeled)) == (
        (~is_training).sum(),
        len(holdout_trips),
    )
    baseline_accuracy = (
        holdout_trips.origin.map(mode_by_origin) == holdout_trips.destination
    ).mean()
    assert (
        labeled.predicted_district == labeled.known_district
    ).mean() >= baseline_accuracy + 0.03


def test_district_imputation_does_not_leak_dropoff_zip(spark, odd_data, tmp_path):
    original, perturbed = (
        rows_of(
            models.dropoff_district_imputation(spark, data_dir).drop("known_district")
        )
        for data_dir in (
            odd_data,
            write_tables_modified_since(
                tmp_path, CUTOFF, lambda _: {"dropoff_zip": None}
            ),
        )
    )
    assert original and {district for _, district in original} <= set("ABC")
    assert_same_rows(original, perturbed)


def test_correction_risk_scores_meet_minimum_auc(spark, medium_data):
    scores = to_pandas(models.correction_risk_scores(spark, medium_data))
    num_positives = scores.corrected.sum()
    num_negatives = (~scores.corrected).sum()
    u_statistic = (
        scores.risk.rank()[scores.corrected].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert (
        num_positives >= 100 and u_statistic / (num_positives * num_negatives) >= 0.66
    )


def test_risk_model_raises_when_not_converged(spark, small_data):
    trips_df = filter_finite(read_trips(spark, small_data))
    corrections_df = read(spark, small_data, CORRECTIONS)
    with pytest.raises(risk.NotConvergedError):
        risk.fit_risk_model(
            trips_df, risk.get_corrected_trip_ids(corrections_df), max_iterations=2
        )


def test_fit_limits_can_be_relaxed(frame):
    low_fare_trips, high_fare_trips = (
        [
            make_trip(
                seconds=60 * m, trip_distance=float(d), fare_amount=base_fare + d + m
            )
            for d in (1, 2, 5)
            for m in (8, 20)
        ]
        for base_fare in (3.0, 2003.0)
    )
    trips_df = valid_trips(frame(low_fare_trips + high_fare_trips))
    assert fit_tariff(trips_df).base_fare == pytest.approx(3)
    assert fit_tariff(
        trips_df, FitLimits(max_fare=math.inf)
    ).base_fare == pytest.approx(1003)


def test_risk_scores_are_probabilities_with_ground_truth_labels(spark, odd_data):
    changes = read_shared_view(odd_data, "effective_changes")
    holdout_trips = read_shared_view(odd_data, "finite_trips").query(
        "received_at >= '2024-03-01'"
    )
    expected = list(
        zip(
            holdout_trips.trip_id,
            holdout_trips.fare_amount,
            holdout_trips.trip_id.isin(changes.trip_id),
            strict=True,
        )
    )
    actual = rows_of(models.correction_risk_scores(spark, odd_data))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_injected_anomalies_score_highest_with_correct_main_factor(spark, tmp_path):
    def make_typical_trip(trip_id, miles=2.0, minutes=10.0, markup=1.0, **overrides):
        miles = miles + trip_id % 5 / 20
        minutes = minutes + trip_id % 7 / 4
        fare = (3 + 2.5 * miles + 0.4 * minutes) * markup
        start = SUNDAY + timedelta(minutes=17 * trip_id)
        return make_trip(
            trip_id,
            start,
            60 * minutes,
            trip_distance=miles,
            fare_amount=fare,
            **overrides
        )

    anomalies = {
        "fare": make_typical_trip(1000, markup=3),
        "duration": make_typical_trip(1001, minutes=70),
        "distance": make_typical_trip(1002, miles=9, minutes=44),
        "route": make_typical_trip(1003, dropoff_zip=KNOWN_ZIPS[2]),
    }
    data_dir = write_tables(
        tmp_path,
        taxi_trips=[*map(make_typical_trip, range(1000)), *anomalies.values()],
        zip_areas=areas(),
    )
    ranked = to_pandas(models.trip_anomaly_scores(spark, data_dir)).sort_values(
        "anomaly_score", ascending=False
    )
    assert dict(zip(ranked.main_factor[:4], ranked.trip_id[:4], strict=True)) == {
        factor: row["trip_id"] for factor, row in anomalies.items()
    }


def test_every_valid_trip_has_finite_anomaly_score(spark, any_data):
    scores_df = models.trip_anomaly_scores(spark, any_data)
    assert not any("taxi_trips" in path for path in scores_df.inputFiles())
    scores = to_pandas(scores_df)
    assert len(scores) == len(read_shared_view(any_data, "valid_trips"))
    for factor, column in (
        ("fare", scores.fare_amount),
        ("distance", scores.trip_distance),
    ):
        non_finite_rows = scores[~np.isfinite(column)]
        assert (non_finite_rows.anomaly_score == scores.anomaly_score.max()).all()
        assert (non_finite_rows.main_factor == factor).all()
    assert np.isfinite(scores.anomaly_score).all() and scores.main_factor.notna().all()
    assert scores.anomaly_score.median() < 3


def test_extreme_fares_and_nan_coordinates_do_not_distort_other_scores(spark, tmp_path):
    rows = [
        make_trip(
            n, seconds=300 + n, trip_distance=1 + n % 9 / 4, fare_amount=5 + n % 9 / 2
        )
        for n in range(200)
    ]
    nan_areas = [area | {"x_miles": math.nan} for area in areas()]
    data_dir = write_tables(
        tmp_path,
        taxi_trips=[*rows, make_trip(-1, fare_amount=1e200)],
        zip_areas=nan_areas,
    )
    scores = (
        to_pandas(models.trip_anomaly_scores(spark, data_dir))
        .set_index("trip_id")
        .anomaly_score
    )
    assert scores.drop(-1).max(skipna=False) < 5 < scores[-1] < math.inf
