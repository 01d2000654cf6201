"""Figures at every snapshot agree with their check SQL; later snapshots never lose runs."""

import pytest

from seqtally.checking import compare_with_sql
from seqtally.operators import timeline
from seqtally.plans import incremental

CASES = [
    (timeline.analysis_backlog, timeline.ANALYSIS_BACKLOG_SQL),
    (timeline.report_history_backfill, timeline.REPORT_HISTORY_BACKFILL_SQL),
    (incremental.incremental_report_update, incremental.INCREMENTAL_REPORT_UPDATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(job(spark, folder), folder, sql) == []


def test_oldest_waiting_run_of_few_runs(spark):
    # made-up runs for the test: R1 is analysed before it is published, R2 late, R3 never
    reads = spark.createDataFrame(
        [("R1", "2021-03-01", "Peru"), ("R2", "2021-01-05", None), ("R3", "2021-02-01", "Peru"), ("R4", "2021", "Peru")],
        "run_accession string, first_public string, country string",
    )
    history = spark.createDataFrame([("R1", "Peru")], "run_accession string, country string")
    fresh = spark.createDataFrame(
        [("R9", "2021-01-01", None), ("R9", "2021-01-10", None), ("R2", "2021-02-10", None), ("R2", "2021-03-02", "x")],
        "run_id string, snapshot_date string, country string",
    )
    rows = timeline.backlog(reads, history, fresh).orderBy("snapshot_date").collect()
    assert [(str(r[0]), r[1], r[2], r[3], r[4] and str(r[4]), r[5]) for r in rows] == [
        ("2021-01-01", 0, 0, 0, None, None),
        ("2021-01-10", 1, 0, 1, "2021-01-05", 5.0),
        ("2021-02-10", 2, 1, 1, "2021-02-01", 9.0),
        ("2021-03-02", 3, 2, 1, "2021-02-01", 29.0),
    ]


def test_update_repeated_or_continued_counts_nothing_twice(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    once = sorted(incremental.incremental_report_update(spark, sf0001, first, second).collect())
    assert sorted(incremental.incremental_report_update(spark, sf0001, first, second).collect()) == once
    # the saved later export is the previous report of the next update
    third = incremental.incremental_report_update(spark, sf0001, second, str(tmp_path / "third"))
    assert third.where("previous_count <> count").isEmpty()
