"""CSV export of reports: a folder with one CSV file and its header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = "\x00"

# Writer options: comma separator, fields with commas, quotes or line breaks
# quoted with doubled inner quotes, null as an empty field, ISO timestamps.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with one file, so that there is one header
    line. The rows of a sorted report keep their order. Only the last step of
    the report, after its last shuffle, runs in the one task that writes."""
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported folder back with the report's declared types.

    Spark takes empty text for null, so it is read as a mark and put back."""
    rows = spark.read.options(**{**CSV_OPTIONS, "emptyValue": EMPTY}, multiLine="true").schema(schema).csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
