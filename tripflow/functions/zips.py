"""ZIP code normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid ZIP code: ASCII digits, optionally padded with spaces or exported as a number such as 41234.0.
ZIP_PATTERN = r"\A *([0-9]+)(?:\.0+)? *\z"


def clean_zip(raw_zip: Column) -> Column:
    """Extract the digits of a string or numeric ZIP code, preserving leading zeros. Return null if invalid."""
    return F.nullif(F.regexp_extract(raw_zip.cast("string"), ZIP_PATTERN, 1), F.lit(""))
