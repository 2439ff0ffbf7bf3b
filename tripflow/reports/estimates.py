"""Estimates from sketches and samples, with memory use and shuffle size independent of the number of trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_date
from tripflow.operators.areas import with_area
from tripflow.operators.cleaning import filter_finite, filter_valid_routes, valid_trips
from tripflow.operators.sampling import bernoulli_sample
from tripflow.schemas import MINUTES, PICKUP, ROUTE, WEEKDAY
from tripflow.sources.tables import Store, Table

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_LG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 250
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256


def estimate_daily_distinct_counts(trips: DataFrame) -> DataFrame:
    """Estimate the number of distinct trips, cabs and routes per pickup date.

    A theta sketch is exact at low cardinality, and its estimate depends only on the set of values.
    """

    def estimate_distinct(column: Column | str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_LG_K))

    return trips.groupBy(calendar_date(PICKUP).alias("pickup_date")).agg(
        F.count("*").alias("total_rides"),
        estimate_distinct("trip_id").alias("distinct_trips"),
        estimate_distinct("cab_id").alias("distinct_cabs"),
        estimate_distinct(_format_route()).alias("distinct_routes"),
    )


def estimate_quantiles_by_zip(trips: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of fare and duration per pickup ZIP."""

    def estimate_quantiles(column: str) -> Column:
        return F.percentile_approx(column, [0.5, 0.95], QUANTILE_ACCURACY)

    fare_quantiles = estimate_quantiles("fare_amount")
    duration_quantiles = estimate_quantiles(MINUTES)
    return (
        filter_finite(trips)
        .groupBy("pickup_zip")
        .agg(
            F.count("*").alias("trips"),
            fare_quantiles[0].alias("fare_p50"),
            fare_quantiles[1].alias("fare_p95"),
            duration_quantiles[0].alias("minutes_p50"),
            duration_quantiles[1].alias("minutes_p95"),
        )
    )


def find_frequent_routes(trips: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find all routes that account for at least 1 / `inverse_support` of the trips with a valid route.

    Routes with less than half that share are never returned. A frequent-items sketch with 20 x `inverse_support`
    counters has an error below a quarter of that share, so the threshold is set at three quarters of it.
    """
    num_counters = F.lit(20 * inverse_support)
    num_candidates = F.lit(2 * inverse_support)
    sketch = F.call_function("approx_top_k_accumulate", _format_route(), num_counters)
    partial_sketches = (
        filter_valid_routes(trips)
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("trips"))
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail on an empty sketch.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("trips").alias("routed_trips"),
    )
    top_routes = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_candidates
    )
    return (
        merged.select(F.inline(top_routes), "routed_trips")
        .filter(F.col("count") * inverse_support >= 0.75 * F.col("routed_trips"))
        .select(
            F.substring_index("item", ">", 1).alias("pickup_zip"),
            F.substring_index("item", ">", -1).alias("dropoff_zip"),
            F.col("count").alias("estimated_rides"),
            "routed_trips",
        )
    )


def store_cab_sketches(trips: DataFrame, areas: DataFrame, store: Store) -> Table:
    """Store a HyperLogLog sketch of the active cabs for each pickup district and date."""
    table = store.table(
        "daily_cab_sketches",
        "A combinable sketch of the active cabs per district and date.",
    )
    table.overwrite(
        with_area(trips, areas, "pickup_zip", {"district": "district"})
        .dropna(subset=["district", "cab_id"])
        .groupBy("district", calendar_date(PICKUP).alias("pickup_date"))
        .agg(F.hll_sketch_agg("cab_id", SKETCH_LG_K).alias("cabs"))
    )
    return table


def estimate_rolling_active_cabs(
    sketches: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct cabs per district over each trailing window in `window_days`, using only daily sketches."""
    age = F.col("age")

    def estimate_active_cabs(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("cabs")))
        ).alias(f"cabs_{days}d")

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy("district", F.date_add("pickup_date", age).alias("pickup_date"))
        .agg(
            F.min(age).alias("age"),
            *(estimate_active_cabs(days) for days in window_days),
        )
        .filter(age == 0)
        .drop("age")
    )


def estimate_weekday_totals(raw_scan: DataFrame, scale_factor: int = 10) -> DataFrame:
    """Estimate rides and fares for all seven weekdays from a 1 / `scale_factor` sample of a raw Parquet scan."""
    sample_totals = (
        filter_finite(
            valid_trips(
                bernoulli_sample(
                    raw_scan, scale_factor, [PICKUP, "trip_distance", "fare_amount"]
                )
            )
        )
        .groupBy(WEEKDAY)
        .agg(F.count("*").alias("sampled_rides"), F.sum("fare_amount").alias("fare"))
    )
    weekdays = raw_scan.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias(WEEKDAY)
    )
    return (
        weekdays.join(sample_totals, WEEKDAY, "left")
        .fillna(0)
        .select(
            WEEKDAY,
            "sampled_rides",
            (F.col("sampled_rides") * scale_factor).alias("estimated_rides"),
            (F.col("fare") * scale_factor).alias("estimated_fare"),
        )
    )


def _format_route() -> Column:
    pickup, dropoff = ROUTE
    return F.concat(pickup, F.lit(">"), dropoff)
