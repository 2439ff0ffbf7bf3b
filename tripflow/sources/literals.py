"""Build small DataFrames from in-memory values, such as a preview or model parameters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow, which avoids Python workers and gives Spark size statistics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
