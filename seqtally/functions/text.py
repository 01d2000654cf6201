"""Text column functions shared by the report's queries (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Country value that marks a stray header line loaded as data.
HEADER_COUNTRY = "country"

# Platforms reported on their own; every other value falls into OTHER.
REPORTED_PLATFORMS = ("ILLUMINA", "OXFORD_NANOPORE")
OTHER_PLATFORM = "OTHER"

# Country values that the counts leave out (after the region is stripped).
UNREPORTED_COUNTRIES = ("not collected", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Missing values read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def strip_region(c) -> Column:
    """Text before the first ':' (whole value without one), untrimmed: 'USA : Texas' -> 'USA '."""
    return F.substring_index(_col(c), ":", 1)


def bucket_platform(c) -> Column:
    """ILLUMINA and OXFORD_NANOPORE kept exactly; anything else, NULL and lower case included, is OTHER."""
    col = _col(c)
    return F.when(col.isin(*REPORTED_PLATFORMS), col).otherwise(F.lit(OTHER_PLATFORM))


def month_key(c) -> Column:
    """First seven characters of a date text, not validated; '' for blank."""
    return F.substring(as_text(c), 1, 7)


def accession_prefix(c) -> Column:
    """First three characters of an accession; they name the receiving archive."""
    return F.substring(as_text(c), 1, 3)


def is_header_country(c) -> Column:
    """True only for the literal header word; NULL-safe so missing values stay."""
    return _col(c).eqNullSafe(HEADER_COUNTRY)


def is_reported_country(c) -> Column:
    return ~_col(c).isin(*UNREPORTED_COUNTRIES)
