"""Text renderings used by reports and export documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """Decimal text of a double that reads back to the same value (e.g. ``100.0``)."""
    return _col(c).cast("string")


def half_up_1dp(c) -> Column:
    """One-decimal text, rounding half up on the decimal value (12.25 gives 12.3).

    ``format_string`` alone rounds the binary value; rounding first makes the text match
    the decimal reading. NULL stays NULL.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.1f", F.round(c, 1)))


def hours_minutes(seconds) -> Column:
    """``%02dh %02dmin`` of a non-negative duration in seconds, seconds dropped."""
    s = _col(seconds)
    return F.format_string("%02dh %02dmin", (s / 3600).cast("long"), ((s % 3600) / 60).cast("long"))
