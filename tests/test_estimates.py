"""Tests that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of, read_shared_view, to_pandas
from made_up import SUNDAY, make_trip, write_rows, write_tables
from tripflow.operators import sampling
from tripflow.queries import corrections, estimates
from tripflow.schemas import PICKUP, ROUTE, WEEKDAY
from tripflow.sources.literals import create_small_dataframe

NO_ZIP = "(none)"


def is_near(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (
        exact > 0 or estimate == 0
    )


def test_daily_distinct_counts(spark, any_data):
    trips_pdf = read_shared_view(any_data, "valid_trips")
    trips_by_date = dict(list(trips_pdf.groupby(trips_pdf.pickup_date.dt.date)))
    actual = rows_of(estimates.approx_daily_distincts(spark, any_data))
    assert sorted(row[0] for row in actual) == sorted(trips_by_date)
    for date, rides, *approx_counts in actual:
        day_pdf = trips_by_date[date]
        exact = (
            day_pdf.trip_id.nunique(),
            day_pdf.cab_id.nunique(),
            len(day_pdf[list(ROUTE)].dropna().drop_duplicates()),
        )
        assert rides == len(day_pdf) and all(map(is_near, approx_counts, exact))


def test_duplicates_do_not_change_distinct_counts_beyond_sketch_capacity(
    spark, tmp_path
):
    rows = [make_trip(trip_id, cab_id=None) for trip_id in range(60_000)]
    baseline, with_duplicates = (
        rows_of(
            estimates.approx_daily_distincts(
                spark, write_tables(tmp_path / name, taxi_trips=trips)
            )
        )
        for name, trips in (("once", rows), ("twice", rows[::-1] + rows))
    )
    assert baseline[0][2:] == with_duplicates[0][2:]
    assert is_near(baseline[0][2], len(rows)) and baseline[0][3:] == (0, 1)


def test_zip_quantiles(spark, any_data):
    trips_by_zip = dict(
        list(
            read_shared_view(any_data, "finite_trips")
            .fillna({"pickup_zip": NO_ZIP})
            .groupby("pickup_zip")
        )
    )
    actual_pdf = to_pandas(estimates.approx_zip_quantiles(spark, any_data)).fillna(
        {"pickup_zip": NO_ZIP}
    )
    assert sorted(actual_pdf.pickup_zip) == sorted(trips_by_zip)
    for row in actual_pdf.to_dict("records"):
        group_pdf = trips_by_zip[row["pickup_zip"]]
        assert row["trips"] == len(group_pdf)
        for measure, values in (
            ("fare", group_pdf.fare_amount),
            ("minutes", group_pdf.minutes),
        ):
            for label, quantile in (("p50", 0.5), ("p95", 0.95)):
                estimate = row[f"{measure}_{label}"]
                assert values.min() <= estimate <= values.max()
                assert (values < estimate).sum() <= (quantile + 0.01) * len(
                    group_pdf
                ) + 1
                assert (values <= estimate).sum() >= (quantile - 0.01) * len(
                    group_pdf
                ) - 1


def test_frequent_routes(spark, any_data):
    exact = read_shared_view(any_data, "routed_trips").groupby(list(ROUTE)).size()
    total = exact.sum()
    actual_pdf = to_pandas(estimates.approx_frequent_routes(spark, any_data)).set_index(
        list(ROUTE)
    )
    assert actual_pdf.index.is_unique and set(actual_pdf.routed_trips) == {total}
    assert (
        set(exact[exact >= 0.002 * total].index)
        <= set(actual_pdf.index)
        <= set(exact[exact >= 0.001 * total].index)
    )
    assert (
        actual_pdf.estimated_rides - exact[actual_pdf.index]
    ).abs().max() <= 0.001 * total


def test_rolling_active_cabs(spark, any_data):
    district_by_zip = read_shared_view(any_data, "zip_areas").set_index("zip").district
    trips_pdf = read_shared_view(any_data, "valid_trips")
    trips_pdf = trips_pdf.assign(
        district=trips_pdf.pickup_zip.map(district_by_zip)
    ).dropna(subset=["district", "cab_id"])
    active_cabs = (
        trips_pdf.groupby(["district", trips_pdf.pickup_date.dt.date])
        .cab_id.agg(set)
        .to_dict()
    )
    actual = rows_of(estimates.approx_rolling_active_cabs(spark, any_data))
    assert sorted(row[:2] for row in actual) == sorted(active_cabs)
    for district, date, *counts in actual:
        for estimate, window_days in zip(counts, (7, 28), strict=True):
            daily_cabs = (
                active_cabs.get((district, date - timedelta(days=offset)), set())
                for offset in range(window_days)
            )
            assert is_near(estimate, len(set().union(*daily_cabs)))


def test_weekday_estimate_is_deterministic_and_within_sampling_error(spark, any_data):
    trips_pdf = read_shared_view(any_data, "finite_trips")
    actual = sorted(rows_of(estimates.sampled_weekday_estimate(spark, any_data)))
    assert [row[0] for row in actual] == list(range(1, 8))
    for weekday, sample_size, estimated_rides, estimated_fare in actual:
        fares = trips_pdf.fare_amount[trips_pdf[WEEKDAY] == weekday]
        assert estimated_rides == 10 * sample_size and abs(
            estimated_rides - len(fares)
        ) <= 15 * math.sqrt(len(fares))
        assert abs(estimated_fare - fares.sum()) <= 15 * math.sqrt((fares**2).sum())
    assert_same_rows(estimates.sampled_weekday_estimate(spark, any_data), actual)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path, taxi_trips=[make_trip(start=SUNDAY)] * 10_000)
    assert (
        850
        < min(rows_of(estimates.sampled_weekday_estimate(spark, data_dir)))[1]
        < 1150
    )


def test_partitions_with_same_file_name_are_sampled_independently(spark, tmp_path):
    for partition in range(200):
        write_rows(
            tmp_path / "taxi_trips.parquet" / f"part={partition}" / "0.parquet",
            "taxi_trips",
            [make_trip()] * 5,
        )
    assert (
        70
        < min(rows_of(estimates.sampled_weekday_estimate(spark, str(tmp_path))))[1]
        < 130
    )


def test_bernoulli_sample_of_single_file_is_independent_of_path(spark, tmp_path):
    def write_and_sample(name):
        write_rows(
            tmp_path / name,
            "taxi_trips",
            [make_trip(trip_id) for trip_id in range(300)],
        )
        return sampling.bernoulli_sample(spark.read.parquet(str(tmp_path / name)), 10)

    assert_same_rows(
        write_and_sample("first.parquet"), write_and_sample("elsewhere/second.parquet")
    )


def test_stratified_sample_is_input_subset_with_expected_sizes_and_weights(
    spark, any_data
):
    columns = ["trip_id", "pickup_zip", PICKUP, "fare_amount"]
    trips_pdf = read_shared_view(any_data, "finite_trips")[columns].fillna(
        {"pickup_zip": NO_ZIP}
    )
    sample_pdf = to_pandas(corrections.stratified_trip_sample(spark, any_data)).fillna(
        {"pickup_zip": NO_ZIP}
    )
    stratum_sizes = trips_pdf.groupby("pickup_zip").size()
    assert (
        sample_pdf.groupby("pickup_zip").size().to_dict()
        == np.ceil(stratum_sizes / 100).to_dict()
    )
    assert sample_pdf.groupby("pickup_zip").weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    assert Counter(sample_pdf[columns].itertuples(index=False)) <= Counter(
        trips_pdf.itertuples(index=False)
    )


def test_stratified_sample_is_unbiased_with_duplicates_and_order_independent(spark):
    rows = [(None, 0)] * 25_000 + [(None, value) for value in range(1, 50_001)]
    input_dfs = [
        create_small_dataframe(spark, ordered_rows, "stratum string, value int")
        for ordered_rows in (rows, rows[::-1])
    ]
    sample_dfs = [sampling.stratified_sample(df, ["stratum"], 100) for df in input_dfs]
    assert_same_rows(*sample_dfs)
    values = pd.Series([row[1] for row in rows_of(sample_dfs[0])])
    assert len(values) == 750 and 200 < (values == 0).sum() < 300
    assert values[values > 0].mean() == pytest.approx(25_000, rel=0.1)


def test_fallback_returns_same_sample_when_stratum_has_too_few_candidates(
    spark, monkeypatch
):
    df = spark.range(5000).withColumn("stratum", F.col("id") % 3)
    expected_df = sampling.stratified_sample(df, ["stratum"], 100)
    monkeypatch.setattr(sampling, "SAFETY_DEVIATIONS", -1)
    assert_same_rows(sampling.stratified_sample(df, ["stratum"], 100), expected_df)
