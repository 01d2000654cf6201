"""Read-run statistics agree with their check SQL on the sample tables."""

import pytest

from seqtally.checking import compare_with_sql
from seqtally.operators import cleaning, read_counts as rc

CASES = [
    (cleaning.clean_reads, cleaning.CLEAN_READS_SQL),
    (rc.counts_per_country, rc.COUNTS_PER_COUNTRY_SQL),
    (rc.counts_per_month, rc.COUNTS_PER_MONTH_SQL),
    (rc.cumulative_read_series, rc.CUMULATIVE_READ_SERIES_SQL),
    (rc.monthly_country_counts, rc.MONTHLY_COUNTRY_COUNTS_SQL),
    (rc.distinct_country_count, rc.DISTINCT_COUNTRY_COUNT_SQL),
    (rc.data_freeze_date, rc.DATA_FREEZE_DATE_SQL),
    (rc.period_growth, rc.PERIOD_GROWTH_SQL),
    (rc.country_period_growth, rc.COUNTRY_PERIOD_GROWTH_SQL),
    (rc.new_countries_in_period, rc.NEW_COUNTRIES_IN_PERIOD_SQL),
    (rc.top_countries_in_period, rc.TOP_COUNTRIES_IN_PERIOD_SQL),
    (rc.platform_counts, rc.PLATFORM_COUNTS_SQL),
    (rc.archive_counts, rc.ARCHIVE_COUNTS_SQL),
    (rc.archive_share, rc.ARCHIVE_SHARE_SQL),
    (rc.monthly_archive_share, rc.MONTHLY_ARCHIVE_SHARE_SQL),
    (rc.country_platform_counts, rc.COUNTRY_PLATFORM_COUNTS_SQL),
    (rc.monthly_platform_counts, rc.MONTHLY_PLATFORM_COUNTS_SQL),
    (rc.instrument_model_counts, rc.INSTRUMENT_MODEL_COUNTS_SQL),
    (rc.collection_publication_matrix, rc.COLLECTION_PUBLICATION_MATRIX_SQL),
    (rc.submission_lag_by_country, rc.SUBMISSION_LAG_BY_COUNTRY_SQL),
    (rc.sample_run_fanout, rc.SAMPLE_RUN_FANOUT_SQL),
    (cleaning.clean_analyses, cleaning.CLEAN_ANALYSES_SQL),
    (cleaning.distinct_fresh_analyses, cleaning.DISTINCT_FRESH_ANALYSES_SQL),
    (cleaning.analyses_merge_rows, cleaning.ANALYSES_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(job(spark, folder), folder, sql) == []


def test_cumulative_law(spark, sf001):
    rows = rc.cumulative_read_series(spark, sf001).orderBy("month").collect()
    total = rc.platform_counts(spark, sf001).where("report_platform = 'TOTAL'").first()["count"]
    assert rows[-1]["cumulative"] == total == sum(r["count"] for r in rows)
    assert rows[0]["month"] <= rows[-1]["month"]


def test_platform_order_and_total(spark, sf001):
    rows = rc.platform_counts(spark, sf001).orderBy("position").collect()
    assert [r["report_platform"] for r in rows] == ["TOTAL", "ILLUMINA", "OXFORD_NANOPORE", "OTHER"]
    assert rows[0]["count"] == sum(r["count"] for r in rows[1:])


def test_distinct_count_equals_country_rows(spark, sf001):
    n = rc.distinct_country_count(spark, sf001).first()["country_count"]
    assert n == rc.counts_per_country(spark, sf001).count()
