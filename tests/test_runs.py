"""Run-level analyses agree with their check SQL; snapshot upserts obey their laws."""

import pytest

from seqtally.checking import compare_with_sql
from seqtally.operators import runs

CASES = [
    (runs.analysis_coverage_by_country, runs.ANALYSIS_COVERAGE_BY_COUNTRY_SQL),
    (runs.analysed_runs_without_reads, runs.ANALYSED_RUNS_WITHOUT_READS_SQL),
    (runs.platform_coverage, runs.PLATFORM_COVERAGE_SQL),
    (runs.analyses_span, runs.ANALYSES_SPAN_SQL),
    (runs.latest_analysis_per_run, runs.LATEST_ANALYSIS_PER_RUN_SQL),
    (runs.run_snapshot_history, runs.RUN_SNAPSHOT_HISTORY_SQL),
    (runs.snapshot_new_runs, runs.SNAPSHOT_NEW_RUNS_SQL),
    (runs.duplicate_read_runs, runs.DUPLICATE_READ_RUNS_SQL),
    (runs.sequence_monthly_counts, runs.SEQUENCE_MONTHLY_COUNTS_SQL),
    (runs.input_row_counts, runs.INPUT_ROW_COUNTS_SQL),
    (runs.date_quality_audit, runs.DATE_QUALITY_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(job(spark, folder), folder, sql) == []


def test_upserting_snapshots_one_at_a_time_equals_latest_state(spark, sf0001):
    fresh = runs.fresh_rows(spark, sf0001)
    dates = sorted(r[0] for r in fresh.select("snapshot_date").distinct().collect())
    table = fresh.limit(0)
    for d in dates:
        table = runs.upsert_snapshot(table, fresh.where(fresh.snapshot_date == d)).checkpoint()
    # re-applying a snapshot changes nothing
    again = runs.upsert_snapshot(table, fresh.where(fresh.snapshot_date == dates[0]))
    want = sorted(tuple(r) for r in runs.latest_analysis_per_run(spark, sf0001).collect())
    assert sorted(tuple(r) for r in table.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_snapshot_cumulative_is_running_sum(spark, sf001):
    rows = runs.snapshot_new_runs(spark, sf001).orderBy("snapshot_date").collect()
    total = 0
    for r in rows:
        total += r["new_runs"]
        assert r["cumulative_runs"] == total


def test_audit_counts_add_to_table_rows(spark, odd):
    audit = runs.date_quality_audit(spark, odd)
    per = {(r[0], r[1]): r[2] for r in audit.groupBy("dataset", "column_name").sum("row_count").collect()}
    n = spark.read.parquet(f"{odd}/read_runs.parquet").count()
    assert per[("read_runs", "first_public")] == per[("read_runs", "collection_date")] == n
