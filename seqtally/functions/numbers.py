"""Numeric column functions: report percentages, legend labels, map scale."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(x) -> Column:
    """Round a double to one decimal, half to even on its exact binary value.

    ``format_number`` rounds the exact value half-even, which is how the
    report's figures were always rounded (0.15 -> 0.1, 0.25 -> 0.2); the
    built-in ``round``/``bround`` work on a decimal conversion and disagree
    near ties.
    """
    return F.regexp_replace(F.format_number(_col(x), 1), ",", "").cast("double")


def percent(num, den, offset: float = 0.0) -> Column:
    """(num / den) * 100 - offset, rounded to one decimal; NULL when den is 0."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    value = ratio * F.lit(100.0)
    if offset:
        value = value - F.lit(float(offset))
    return round1(value)


def thousands(n) -> Column:
    """An integer with comma thousands separators and no decimals: 1234 -> '1,234'."""
    return F.format_number(_col(n), 0)


def log_count(n) -> Column:
    """Natural logarithm of a count, the colour scale of the maps."""
    return F.log(_col(n).cast("double"))


def hover_text(name, n) -> Column:
    """Map label: 'Country : <ISO name><br>Count: <count with comma thousands>'."""
    return F.concat(F.lit("Country : "), _col(name), F.lit("<br>Count: "), thousands(n))


def count_rows(rows_in: str | None = None, where: Column | None = None) -> Column:
    """Number of rows, or of those that meet ``where``.

    ``rows_in`` names the column of a pre-counted table that says how many rows each of its rows stands for.
    """
    if rows_in is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    counted = F.col(rows_in) if where is None else F.when(where, F.col(rows_in))
    return F.coalesce(F.sum(counted), F.lit(0))
