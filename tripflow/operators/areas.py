"""ZIP code lookups against the postal areas table.

These joins use no broadcast hints. Spark broadcasts the lookup table when its size on disk allows, and
otherwise shuffles and splits the skewed partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.schemas import ROUTE


def with_area(
    df: DataFrame, areas: DataFrame, zip_col: str, column_map: Mapping[str, str]
) -> DataFrame:
    """Left-join area columns on `zip_col`, mapped as {output name: area column}. Unmatched ZIPs get nulls."""
    lookup = areas.select(
        F.col("zip").alias(zip_col),
        *(F.col(old).alias(new) for new, old in column_map.items())
    )
    return df.join(lookup, zip_col, "left").select(*df.columns, *column_map)


def with_districts(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `pickup_district` and `dropoff_district`."""
    df = with_area(df, areas, "pickup_zip", {"pickup_district": "district"})
    return with_area(df, areas, "dropoff_zip", {"dropoff_district": "district"})


def with_straight_miles(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add `straight_miles`, the Euclidean distance between the two area centroids, or null if either is unknown."""
    coords_df = with_area(df, areas, "pickup_zip", {"_x1": "x_miles", "_y1": "y_miles"})
    coords_df = with_area(
        coords_df, areas, "dropoff_zip", {"_x2": "x_miles", "_y2": "y_miles"}
    )
    dx = F.col("_x2") - F.col("_x1")
    dy = F.col("_y2") - F.col("_y1")
    return coords_df.select(
        *df.columns, F.sqrt(dx * dx + dy * dy).alias("straight_miles")
    )


def filter_between_known_areas(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Keep rows whose pickup and dropoff ZIPs differ and both appear in `areas`."""
    df = df.filter(F.col("pickup_zip") != F.col("dropoff_zip"))
    for zip_col in ROUTE:
        df = df.join(areas.select(F.col("zip").alias(zip_col)), zip_col, "left_semi")
    return df
