"""The calendar dimension: one generated row per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.functions import date_key

DEFAULT_START = date(2020, 1, 1)
DEFAULT_END = date(2025, 12, 31)


def calendar_dimension(
    spark: SparkSession, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Day of week counts Monday as 0; Saturday and Sunday are weekend days;
    month and day names are full English names. A reversed range is empty.
    """
    if end < start:
        days = spark.range(0).select(F.lit(None).cast("date").alias("date"))
    else:
        n = (end - start).days + 1
        days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekday(d).isin(5, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )
