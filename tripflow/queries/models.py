"""Queries that fit models. Predictive models are trained on data before a cutoff and applied to the remaining data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.models import (
    anomalies,
    clusters,
    duration,
    forecast,
    imputation,
    risk,
    tariff,
)
from tripflow.operators.areas import with_area, with_districts
from tripflow.operators.cleaning import filter_finite
from tripflow.queries.inputs import CORRECTIONS, read, read_areas, read_trips
from tripflow.schemas import DROPOFF, MINUTES, PICKUP, ROUTE

PICKUP_CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)
ARRIVAL_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
FORECAST_START = datetime(2024, 3, 25, tzinfo=UTC)


def fare_formula_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each month's effective base fare, price per mile and price per minute."""
    return tariff.fit_monthly_prices(read_trips(spark, data_dir))


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = PICKUP_CUTOFF
) -> DataFrame:
    """Return predicted and actual duration in minutes for trips picked up at or after `cutoff`."""
    trips = with_districts(
        filter_finite(read_trips(spark, data_dir)), read_areas(spark, data_dir)
    )
    is_training = F.col(PICKUP) < cutoff
    model = duration.fit_duration_model(trips.filter(is_training))
    return model.predict(trips.filter(~is_training)).select(
        "trip_id",
        PICKUP,
        "trip_distance",
        F.col(MINUTES).alias("minutes"),
        "predicted_minutes",
    )


def district_demand_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly pickups per district for one week."""
    return forecast.forecast_week(
        read_trips(spark, data_dir), read_areas(spark, data_dir), start
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by distance, duration and fare into segments numbered from 1 (shortest) to 5."""
    return clusters.segment_trips(read_trips(spark, data_dir)).select(
        "trip_id",
        "trip_distance",
        F.col(MINUTES).alias("minutes"),
        "fare_amount",
        "segment",
    )


def zip_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup ZIPs by hourly demand profile into four groups, such as commuter and nightlife areas."""
    return clusters.cluster_hourly_profiles(read_trips(spark, data_dir))


def dropoff_district_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = PICKUP_CUTOFF
) -> DataFrame:
    """Predict the dropoff district where it is missing, and for a holdout set picked up at or after `cutoff`."""
    areas = read_areas(spark, data_dir)
    trips = with_area(
        filter_finite(read_trips(spark, data_dir)),
        areas,
        "dropoff_zip",
        {"known_district": "district"},
    )
    is_training = (F.col(PICKUP) < cutoff) & F.isnotnull("known_district")
    model = imputation.fit_district_model(trips.filter(is_training), areas)
    return model.predict(trips.filter(~is_training)).select(
        "trip_id", "known_district", "predicted_district"
    )


def correction_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Return the predicted correction risk and the actual outcome for trips received at or after `cutoff`."""
    trips = filter_finite(read_trips(spark, data_dir))
    is_training = F.col("received_at") < cutoff
    corrected_ids = risk.get_corrected_trip_ids(read(spark, data_dir, CORRECTIONS))
    scored_trips = risk.fit_risk_model(trips.filter(is_training), corrected_ids).score(
        trips.filter(~is_training)
    )
    risk_scores = scored_trips.select("trip_id", "fare_amount", "risk")
    return risk.with_corrected_flag(risk_scores, corrected_ids).select(
        "trip_id", "fare_amount", "corrected", "risk"
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's anomaly score over route, time, distance, duration and fare, and its main factor."""
    trips = read_trips(spark, data_dir).drop(DROPOFF, "cab_id", "received_at")
    return anomalies.score_anomalies(trips, read_areas(spark, data_dir)).select(
        "trip_id",
        PICKUP,
        *ROUTE,
        "trip_distance",
        F.col(MINUTES).alias("minutes"),
        "fare_amount",
        "anomaly_score",
        "main_factor",
    )
