"""Aggregate and rounding expressions shared by the reports.

Means and shares are rounded half up from exact integer sums and counts, so the result
never depends on intermediate decimal precision (no double rounding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers, as DECIMAL(20,0)."""
    exact = (a - F.pmod(a, b)).cast("decimal(20,0)") / b.cast("decimal(20,0)")
    return exact.cast("decimal(20,0)")


def round_ratio(num: Column, den: Column, places: int, result_type: str) -> Column:
    """num / den rounded half up to ``places`` decimals (num >= 0, den > 0); null when
    den is 0 or null."""
    scale = 10 ** places
    k = _int_div(num.cast("long") * F.lit(2 * scale) + den.cast("long"), den.cast("long") * 2)
    return F.when(den > 0, (k / F.lit(scale)).cast(result_type))


def mean_from_sum(total: Column, n: Column) -> Column:
    """Mean to 4 places, half up, as DECIMAL(7,4), from an integer sum and count."""
    return round_ratio(total, n, 4, "decimal(7,4)")


def mean_rating(rating: Column | str = "rating_value") -> Column:
    """Aggregate: mean star rounded half up to 4 places, as DECIMAL(7,4)."""
    c = F.col(rating) if isinstance(rating, str) else rating
    return mean_from_sum(F.sum(c.cast("long")), F.count(c))


def percent(n: Column, total: Column, places: int = 2,
            result_type: str = "decimal(5,2)") -> Column:
    """100 * n / total rounded half up to ``places`` decimals, kept decimal."""
    return round_ratio(n.cast("long") * 100, total, places, result_type)
