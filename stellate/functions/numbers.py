"""Lenient parsing of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellate.functions.text import utrim

# A numeric text, once trimmed: optional sign, digits with an optional point
# and fraction (or a point and fraction alone), optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same with nothing behind it; ``$`` lets a line break follow.
_EXACT = NUMERIC_PATTERN.removesuffix("$") + r"\z"


def parse_number(col: Column | str, default: float) -> Column:
    """The number a text spells, else ``default``.

    Only the pattern above counts: ``NaN``, ``n/a``, ``1,299.00``, ``1d``, the
    empty string and null all give the default. A plain cast would accept
    ``1d`` and ``NaN``, so the pattern guards it.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    t = utrim(s)
    # Most texts need no trimming, which costs more than the pattern.
    return (
        F.when(s.rlike(_EXACT), s.try_cast("double"))
        .when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))
        .otherwise(F.lit(float(default)))
    )
