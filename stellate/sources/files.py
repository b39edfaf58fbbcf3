"""CSV and JSON files read straight from a path into records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options for delivered CSV: header line, doubled quotes inside quoted
# fields, embedded line breaks, no trimming, every value kept as text.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


# Common spellings of the encodings Spark's CSV reader accepts by canonical name.
CHARSET_ALIASES = {"latin-1": "iso-8859-1", "latin1": "iso-8859-1", "utf8": "utf-8", "ascii": "us-ascii"}


def read_csv_files(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    schema: T.StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """CSV files under ``path`` with their header names, all columns text.

    Without a schema every column is read as a string (no type inference,
    so ``00501`` keeps its zeros). ``multiline`` allows quoted line breaks;
    such files cannot be split, so turn it off for large single-line files.
    """
    charset = CHARSET_ALIASES.get(encoding.lower(), encoding.lower())
    opts = {**CSV_READ_OPTIONS, "encoding": charset, "multiLine": str(multiline).lower()}
    reader = spark.read.options(**opts)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "false").csv(path)


def read_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON documents under ``path``: arrays of records, one row per element.

    Each file is one whole document (``multiLine``). Nested objects stay
    structs; :func:`flatten_columns` gives dotted names.
    """
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_columns(spark: SparkSession, path: str) -> DataFrame:
    """JSON documents holding an object of equal-length arrays: row i takes
    element i of every array."""
    doc = spark.read.option("multiLine", "true").json(path)
    names = doc.columns
    return doc.select(F.inline(F.arrays_zip(*[F.col(c) for c in names]))).toDF(*names)


def flatten_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns to top-level columns named with dotted paths."""
    def walk(schema: T.StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, T.StructType):
                yield from walk(f.dataType, path)
            else:
                yield path

    cols = [F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)) for path in walk(df.schema, [])]
    return df.select(*cols)
