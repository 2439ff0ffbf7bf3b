"""Source data quality reports: rule failures, malformed ZIPs, duplicates and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.measures import is_finite
from tripflow.functions.rules import fails, is_plausible, passes_rules, quality_rules
from tripflow.functions.times import DAY, HOUR, calendar_date, epoch_seconds
from tripflow.functions.zips import clean_zip
from tripflow.operators.areas import with_area
from tripflow.operators.cleaning import enrich, valid_trips
from tripflow.schemas import DROPOFF, PICKUP, ROUTE, TRIP_COLUMNS
from tripflow.sources.literals import create_small_dataframe
from tripflow.sources.scratch import materialize


def count_rule_failures_by_arrival(raw: DataFrame) -> DataFrame:
    """Count the rows that fail each quality rule, and those that fail multiple rules, per arrival date."""
    failures = {name: fails(rule) for name, rule in quality_rules().items()}
    failure_count = sum(failed.cast("int") for failed in failures.values())
    return (
        enrich(raw)
        .groupBy(calendar_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(failure_count == 0).alias("valid_rows"),
            *(
                F.count_if(failed).alias(f"failed_{name}")
                for name, failed in failures.items()
            ),
            F.count_if(failure_count > 1).alias("multi_failure_rows"),
        )
    )


def count_faults_by_cab(
    raw: DataFrame, min_faults: int = 5, num_stddevs: float = 4
) -> DataFrame:
    """Count invalid and implausible rows per cab, and flag suspect meters with `needs_check`.

    `expected_faults` is the cab's row count times the fleet-wide fault rate. A meter is flagged when its faults
    exceed that by more than `num_stddevs` Poisson standard deviations, which rarely happens by chance.
    """
    cab_counts = materialize(
        enrich(raw)
        .dropna(subset="cab_id")
        .groupBy("cab_id")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(fails(passes_rules())).alias("invalid_rows"),
            F.count_if(passes_rules() & ~is_plausible()).alias("implausible_rows"),
        )
    )
    faults = F.col("invalid_rows") + F.col("implausible_rows")
    expected = F.col("expected_faults")
    fleet_rate = cab_counts.select(F.sum(faults) / F.sum("total_rows")).scalar()
    return cab_counts.withColumn(
        "expected_faults", F.col("total_rows") * fleet_rate
    ).withColumn(
        "needs_check",
        (faults >= min_faults) & (faults > expected + num_stddevs * F.sqrt(expected)),
    )


def count_zip_statuses(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Count raw pickup and dropoff ZIPs by status: ok, repaired, unlisted, rejected or missing.

    Values are aggregated first, so each distinct value is cleaned and looked up only once per side.
    """
    zips_by_side = F.create_map(
        F.lit("pickup"), "pickup_zip", F.lit("dropoff"), "dropoff_zip"
    )
    zip_counts = (
        raw.select(F.explode(zips_by_side).alias("side", "raw"))
        .groupBy("side", "raw")
        .count()
    )
    enriched = with_area(
        zip_counts.withColumn("clean", clean_zip(F.col("raw"))),
        areas,
        "clean",
        {"listed": "zip"},
    )
    status = (
        F.when(F.isnull("raw"), "missing")
        .when(F.isnull("clean"), "rejected")
        .when(F.isnull("listed"), "unlisted")
        .when(F.col("clean") != F.col("raw").cast("string"), "repaired")
        .otherwise("ok")
    )
    return enriched.groupBy("side", status.alias("status")).agg(
        F.sum("count").alias("row_count"),
        F.count("raw").alias("distinct_values"),
        F.min_by("raw", F.struct(-F.col("count"), "raw")).alias("top_value"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mean of each trip column in a single scan.

    Min, max and mean use epoch seconds for timestamps and length for strings, and ignore non-finite values.
    """
    field_by_type = {"timestamp": "instant", "string": "text"}
    field_types = {"instant": "timestamp", "text": "string", "number": "double"}

    def build_value_struct(position: int, name: str) -> Column:
        value_field = field_by_type.get(
            raw.schema[name].dataType.typeName().removesuffix("_ntz"), "number"
        )
        fields = (
            (F.col(name) if field == value_field else F.lit(None))
            .cast(dtype)
            .alias(field)
            for field, dtype in field_types.items()
        )
        return F.struct(F.lit(position).alias("position"), *fields)

    value_structs = F.array(
        *(
            build_value_struct(position, name)
            for position, name in enumerate(TRIP_COLUMNS)
        )
    )
    value_counts = (
        raw.select(F.inline(value_structs)).groupBy("position", *field_types).count()
    )

    measure = F.coalesce(epoch_seconds("instant"), F.length("text"), "number")
    finite = F.when(is_finite(measure), measure)
    profile = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(measure.isNull(), F.col("count"))).alias("null_count"),
        F.count(measure).alias("distinct_count"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
        (
            F.sum(finite * F.col("count"))
            / F.sum(F.when(finite.isNotNull(), F.col("count")))
        ).alias("mean_value"),
    )
    columns = create_small_dataframe(
        raw.sparkSession,
        list(enumerate(TRIP_COLUMNS)),
        "position int, column_name string",
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        columns.join(profile, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Find valid trips that are duplicates after cleaning, counting rows (`copies`) and raw variants (`spellings`)."""
    with_raw_values = raw.withColumn("_spelling", F.struct(PICKUP, DROPOFF, *ROUTE))
    return (
        valid_trips(with_raw_values)
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("_spelling").alias("spellings"),
        )
        .filter(F.col("copies") > 1)
    )


def summarize_arrival_lags(trips: DataFrame) -> DataFrame:
    """Summarize the lag from dropoff to ingestion per dropoff date; `early` indicates clock skew."""
    lag = epoch_seconds("received_at") - epoch_seconds(DROPOFF)
    return trips.groupBy(calendar_date(DROPOFF).alias("dropoff_date")).agg(
        F.count("*").alias("trips"),
        F.count_if(lag < 0).alias("early"),
        F.count_if(lag.between(0, HOUR)).alias("within_hour"),
        F.count_if(lag.between(HOUR + 1, DAY)).alias("within_day"),
        F.count_if(lag > DAY).alias("later"),
        F.max(lag).alias("max_lag_seconds"),
    )
