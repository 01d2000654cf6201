"""Date column functions: strict ISO days and a date-quality classification."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A calendar day at the start of the text, alone or followed by a space or 'T'.
# "\z" is the very end of the text; "$" would also match before a final newline.
ISO_DAY = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\z|[ T])"
ISO_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
ISO_YEAR = r"^[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(c) -> Column:
    """The date when the text starts with a real YYYY-MM-DD day; NULL otherwise.

    The pattern guards the cast, which on its own would accept '2021' or
    '2021-6-4'; the cast then rejects impossible days such as 2021-02-30.
    """
    return F.regexp_extract(_col(c), ISO_DAY, 1).try_cast("date")


def day_month(c) -> Column:
    """'YYYY-MM' of a parsed day."""
    return F.date_format(_col(c), "yyyy-MM")


def date_class(c) -> Column:
    """'day', 'month', 'year', 'blank' or 'other' for a raw date text."""
    col = _col(c)
    return (
        F.when(col.isNull() | (col == ""), F.lit("blank"))
        .when(iso_day(col).isNotNull(), F.lit("day"))
        .when(col.rlike(ISO_MONTH), F.lit("month"))
        .when(col.rlike(ISO_YEAR), F.lit("year"))
        .otherwise(F.lit("other"))
    )
