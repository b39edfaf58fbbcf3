"""Column expressions shared by the cleaning, loading and reporting jobs."""

from stellate.functions.text import UNICODE_WHITESPACE, is_blank, utrim
from stellate.functions.numbers import NUMERIC_PATTERN, parse_number
from stellate.functions.dates import date_key, instant, month_key, parse_order_date

__all__ = [
    "UNICODE_WHITESPACE",
    "utrim",
    "is_blank",
    "NUMERIC_PATTERN",
    "parse_number",
    "parse_order_date",
    "date_key",
    "instant",
    "month_key",
]
