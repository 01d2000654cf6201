"""Column functions (built-in Spark expressions only, so they stay in codegen)."""

from seqtally.functions.dates import ISO_DAY, date_class, day_month, iso_day
from seqtally.functions.numbers import count_rows, hover_text, log_count, percent, round1, thousands
from seqtally.functions.text import (
    HEADER_COUNTRY,
    OTHER_PLATFORM,
    REPORTED_PLATFORMS,
    UNREPORTED_COUNTRIES,
    accession_prefix,
    as_text,
    bucket_platform,
    is_header_country,
    is_reported_country,
    month_key,
    strip_region,
)

__all__ = [
    "HEADER_COUNTRY",
    "ISO_DAY",
    "OTHER_PLATFORM",
    "REPORTED_PLATFORMS",
    "UNREPORTED_COUNTRIES",
    "accession_prefix",
    "as_text",
    "bucket_platform",
    "count_rows",
    "date_class",
    "hover_text",
    "day_month",
    "is_header_country",
    "is_reported_country",
    "iso_day",
    "log_count",
    "month_key",
    "percent",
    "round1",
    "strip_region",
    "thousands",
]
