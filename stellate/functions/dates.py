"""Date parsing and the integer date keys of the calendar dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F



def instant(value: datetime) -> Column:
    """A fixed wall-clock time in the session's time zone, wherever the driver
    runs; a plain literal would shift with the driver's own zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_order_date(col: Column | str) -> Column:
    """The day named by ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text, else null.

    Parsing is strict: impossible days such as 2023-02-30, other layouts,
    padding, empty text and null all give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    return F.when(s.rlike(_DAY), F.to_date(s.try_cast("timestamp")))


def date_key(day: Column | str) -> Column:
    """Integer key ``year * 10000 + month * 100 + day`` of a date."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(key: Column | str) -> Column:
    """``yyyyMM`` of an integer date key; the fact table's partition value."""
    k = F.col(key) if isinstance(key, str) else key
    return (k / 100).cast("int")
