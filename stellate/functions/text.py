"""Text helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: every code point of general category Zs or of
# bidirectional class B, S or WS (tab, line breaks, no-break space,
# ideographic space, ...). Python's str.isspace() uses exactly that rule,
# so the set is derived from it rather than typed out.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def utrim(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; inner spaces stay.

    ``F.trim`` only removes ASCII spaces, so tabs, newlines and no-break
    spaces would survive it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True for a non-null value that is empty after :func:`utrim`."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.length(utrim(c)) == 0)
