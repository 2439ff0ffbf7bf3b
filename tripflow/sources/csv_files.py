"""Read and parse raw trip CSV files.

Files are read as text lines and validated before parsing. On its own, Spark's CSV reader would accept `NaN` as a
fare, skip a header only at the top of a file, and report a malformed line only if all columns are selected.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.inputs import FILES_PER_BATCH, read_folder_stream

# Timestamps and ZIP codes stay as raw strings; the cleaning step handles them.
CSV_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TRIP_COLUMNS[:4]]
    + [StructField(name, DoubleType()) for name in TRIP_COLUMNS[4:]]
)
HEADER = ",".join(CSV_SCHEMA.names)

# A valid line has four text fields followed by two empty or decimal fields. Any field may be quoted.
_TEXT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_DECIMAL_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++))?"
_NUMERIC_FIELD_PATTERN = rf'(?:{_DECIMAL_PATTERN}|"{_DECIMAL_PATTERN}")'
_VALID_LINE_PATTERN = rf"\A(?:{_TEXT_FIELD_PATTERN},){{4}}{_NUMERIC_FIELD_PATTERN},{_NUMERIC_FIELD_PATTERN}\z"

_CSV_OPTIONS = {"escape": '"', "nullValue": "", "emptyValue": ""}

# File names that Spark would ignore are escaped by wrapping them in tildes, as are names already wrapped in tildes.
_NEEDS_ESCAPE_PATTERN = re.compile(r"[_.].*|.*\._COPYING_|~.*~", re.DOTALL)
_ESCAPED_NAME_PATTERN = r"(?s)\A~(.*)~\z"


def escape_file_name(file_name: str) -> str:
    """Escape a file name for the landing folder. The readers report the original `file_name`."""
    return f"~{file_name}~" if _NEEDS_ESCAPE_PATTERN.fullmatch(file_name) else file_name


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all data lines in a folder as `file_name`, `line` and a `malformed` flag."""
    return _extract_data_lines(spark.read.text(folder, lineSep="\n"))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like `read_lines`, but stream each file once as it lands. Only move complete files into the folder."""
    return _extract_data_lines(
        read_folder_stream(
            spark,
            folder,
            files_per_batch,
            lambda reader: reader.text(folder, lineSep="\n"),
        )
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into `file_name` and the six trip columns. Empty fields become null."""
    parsed = F.from_csv("line", CSV_SCHEMA.toDDL(), _CSV_OPTIONS)
    return lines_df.filter(~F.col("malformed")).select(
        "file_name", F.inline(F.array(parsed))
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the `file_name` and raw text of each malformed line."""
    return lines_df.filter("malformed").select("file_name", "line")


def _extract_data_lines(text_df: DataFrame) -> DataFrame:
    # Spark percent-encodes file names but leaves plus signs as is, which URL decoding would turn into spaces.
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    file_name = F.regexp_replace(decoded_name, _ESCAPED_NAME_PATTERN, "$1")
    line = F.col("line")
    return (
        text_df.select(
            file_name.alias("file_name"), F.rtrim("value", F.lit("\r")).alias("line")
        )
        .filter(~line.isin("", HEADER))
        .withColumn("malformed", ~line.rlike(_VALID_LINE_PATTERN))
    )
