"""Physical plans stay in the JVM, broadcast only small lookups, and window only above aggregates."""

import pytest

from seqtally.operators import cleaning, geo, read_counts, runs, sketches
from seqtally.plans import summary

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    cleaning.clean_reads,
    cleaning.clean_analyses,
    read_counts.counts_per_country,
    read_counts.cumulative_read_series,
    read_counts.monthly_platform_counts,
    read_counts.submission_lag_by_country,
    read_counts.top_countries_in_period,
    read_counts.sample_run_fanout,
    runs.analysis_coverage_by_country,
    runs.latest_analysis_per_run,
    runs.snapshot_new_runs,
    runs.duplicate_read_runs,
    geo.map_all_reads,
    geo.continent_month_counts,
    sketches.approx_top_countries,
    summary.report_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_map_lookups_are_broadcast(spark, sf0001):
    plan = _plan(geo.map_all_reads(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_series_window_sits_above_an_aggregate(spark, sf0001):
    plan = _plan(read_counts.cumulative_read_series(spark, sf0001))
    window_at = plan.index("Window")
    assert "HashAggregate" in plan[window_at:]


def test_period_guard_reaches_the_scan(spark, sf0001):
    plan = _plan(read_counts.period_growth(spark, sf0001))
    assert "LessThan(first_public," in plan


def test_duplicates_are_combined_before_the_shuffle(spark, sf0001):
    plan = _plan(runs.duplicate_read_runs(spark, sf0001))
    first_exchange = plan.rindex("Exchange hashpartitioning")
    assert "partial_count" in plan[first_exchange:]
    assert "REPARTITION_BY_COL" not in plan


def test_dimension_over_the_bound_falls_back_to_shuffle_joins(spark, sf0001, monkeypatch):
    want = sorted(tuple(r) for r in geo.map_all_reads(spark, sf0001).collect())
    monkeypatch.setattr(geo, "DIMENSION_MAX_ROWS", 10)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = geo.map_all_reads(spark, sf0001)
        plan = _plan(df)
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert got == want
