"""Rounding modes used in reports: half-even for statistics, half-up for chart percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio rounded half-even to ``decimals`` places.

    Scaling before dividing preserves exact ties, which calling ``bround`` on the quotient would
    not. Adding zero normalises negative zero.
    """
    scale = float(10**decimals)
    return rint(numerator * scale / denominator) / scale + 0.0


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change to one decimal place, or 100 if there is no positive baseline."""
    return when(
        previous > 0, rounded_ratio((current - previous) * 100, previous, 1)
    ).otherwise(100.0)


def whole_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, rounded half-up."""
    return F.round(part / total * 100).cast("bigint")
