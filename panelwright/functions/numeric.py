"""Arithmetic that never raises under ANSI mode.

Division by zero and impossible casts give NULL rather than an error, so a
single bad source row cannot abort a job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a, b) -> Column:
    """``a / b`` as a double, NULL when either side is NULL or ``b`` is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def round_half_even(c, digits: int) -> Column:
    """Round to ``digits`` places, halves to even (``round`` would go up)."""
    return F.bround(_col(c), digits)


def gross_up(value, percent) -> Column:
    """``value / (0.01 * (100 - percent))``: undo a percentage left out."""
    return safe_divide(value, F.lit(0.01) * (F.lit(100.0) - _col(percent).cast("double")))
