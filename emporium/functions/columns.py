"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage code generation; no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text accepted by the feeds: exactly four digits, dash, two digits, dash,
# two digits.  Parsing then rejects days that do not exist (2023-02-31, month 13).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real day; else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, ISO_DATE_FORMAT))


def is_valid_iso_date(c) -> Column:
    """True when :func:`iso_date` gives a date, false otherwise (never null)."""
    return iso_date(c).isNotNull()


def is_blank(c) -> Column:
    """True for text made only of white space (including the empty string)."""
    return F.coalesce(_col(c).rlike(r"^\s*$"), F.lit(False))


def is_missing(c, text: bool = True) -> Column:
    """Null, or for text columns null or blank."""
    c = _col(c)
    if text:
        return c.isNull() | is_blank(c)
    return c.isNull()


def round_whole(c) -> Column:
    """Round a decimal half away from zero to a whole number (2.5 -> 3, -2.5 -> -3).

    Decimal rounding in Spark is HALF_UP on the magnitude, which is exactly
    half away from zero.  The value never passes through a binary float.
    """
    return F.round(_col(c), 0).cast("bigint")


def feed_order(prefix: str = "") -> Column:
    """The ordering key of a delivered feed row: ``(batch_no, line_no)``."""
    return F.struct(F.col(prefix + "batch_no").alias("batch_no"), F.col(prefix + "line_no").alias("line_no"))
