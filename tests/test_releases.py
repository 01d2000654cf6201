"""Release days, nearby runs, states at a date, the cube and the catalogue agree with their check SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqtally.checking import compare_with_sql
from seqtally.operators import as_of, cube, releases, run_records, sketches
from seqtally.checking import duckdb_rows

CASES = [
    (releases.release_campaigns, releases.RELEASE_CAMPAIGNS_SQL),
    (releases.unusual_release_days, releases.UNUSUAL_RELEASE_DAYS_SQL),
    (releases.sequence_nearby_reads, releases.SEQUENCE_NEARBY_READS_SQL),
    (as_of.analyses_at_report_dates, as_of.ANALYSES_AT_REPORT_DATES_SQL),
    (cube.read_count_cube, cube.READ_COUNT_CUBE_SQL),
    (run_records.run_catalogue, run_records.RUN_CATALOGUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(job(spark, folder), folder, sql) == []


def days(spark, rows):
    """Made-up (country code, ISO day, run) rows."""
    return spark.createDataFrame(rows, "code string, day string, run string").withColumn("day", F.col("day").cast("date")).distinct()


def test_a_campaign_ends_after_fourteen_whole_quiet_days(spark):
    rows = [("PER", "2021-03-01", "A"), ("PER", "2021-03-15", "A"), ("PER", "2021-03-15", "B"), ("PER", "2021-03-30", "A"), ("CHL", "2021-03-20", "C")]
    got = sorted((r[0], str(r[1]), str(r[2]), r[3], r[4]) for r in releases.campaigns(days(spark, rows)).collect())
    assert got == [("CHL", "2021-03-20", "2021-03-20", 1, 1), ("PER", "2021-03-01", "2021-03-15", 2, 2), ("PER", "2021-03-30", "2021-03-30", 1, 1)]
    assert releases.campaigns(days(spark, rows).limit(0)).collect() == []


def test_silence_counts_as_unusual_only_after_full_activity(spark):
    start = dt.date(2021, 1, 1)
    rows = [("PER", str(start + dt.timedelta(i)), f"R{i}") for i in range(30)] + [("PER", "2021-02-05", x) for x in "AB"]
    got = [(str(r["day"]), r["runs"], r["low"], r["high"]) for r in releases.unusual_days(days(spark, rows)).orderBy("day").collect()]
    assert got == [("2021-01-31", 0, 1, 1), ("2021-02-05", 2, 0, 1)]
    assert releases.unusual_days(days(spark, rows).limit(0)).collect() == []


def test_a_run_with_several_days_is_counted_once(spark):
    rows = [("PER", d, "A") for d in ("2021-01-01", "2021-01-03", "2021-01-20")] + [("PER", "2021-01-05", "B"), ("CHL", "2021-01-03", "C")]
    asked = days(spark, [("PER", f"2021-01-{d:02}", "") for d in range(1, 28)] + [("BOL", "2021-01-03", "")])
    got = {(r["code"], r["day"].day): r["nearby"] for r in releases.nearby_run_counts(days(spark, rows), asked).collect()}
    near = lambda day: len({run for code, d, run in rows if code == "PER" and abs(int(d[-2:]) - day) <= 3})
    assert got == {("PER", d): near(d) for d in range(1, 28)} | {("BOL", 3): 0}


def test_a_later_snapshot_changes_no_earlier_date(spark, sf0001):
    from seqtally import tables

    history, fresh = (tables.load(spark, sf0001, t) for t in (tables.ANALYSED_HISTORY, tables.ANALYSED_RUNS))
    dates = ["2023-01-01", "2022-06-30", dt.date(2023, 1, 1)]
    before = as_of.states_at(history, fresh.where("snapshot_date <= '2023-01-01'"), dates)
    assert sorted(before.collect()) == sorted(as_of.states_at(history, fresh.unionByName(fresh), dates).collect())


def test_states_of_runs_with_missing_values_and_repeated_rows(spark):
    from seqtally import tables

    # made-up runs: A is in the history and two snapshots, B repeats a row, C has no real snapshot day, D comes after the last date
    history = spark.createDataFrame([("A", None, None, "old", None, None, None), ("H", None, None, None, None, "country", None)], tables.SCHEMAS[tables.ANALYSED_HISTORY])
    fresh = spark.createDataFrame(
        [(run, None, model, None, None, None, None, day) for run, model, day in (
            ("A", "a", "2022-02-01"), ("A", "b", "2022-02-01"), ("A", None, "2022-08-01"),
            ("B", "a", "2022-05-01"), ("B", "a", "2022-05-01"), ("C", "a", "2022"), ("D", "a", "2023-01-01"))],
        tables.SCHEMAS[tables.ANALYSED_RUNS],
    )
    got = as_of.states_at(history, fresh, ["2022-09-01", "2022-01-01", "2022-03-01", "2022-06-01"])
    assert sorted((str(r["report_date"]), r["run_id"], r["model"], str(r["snapshot_date"])) for r in got.collect()) == [
        ("2022-01-01", "A", "old", "None"),
        ("2022-03-01", "A", "b", "2022-02-01"),
        ("2022-06-01", "A", "b", "2022-02-01"),
        ("2022-06-01", "B", "a", "2022-05-01"),
        ("2022-09-01", "A", "", "2022-08-01"),
        ("2022-09-01", "B", "a", "2022-05-01"),
    ]
    none = as_of.states_at(history, fresh, [])
    assert none.columns == got.columns and none.isEmpty()


def test_states_at_dates_take_one_shuffle(spark, sf0001):
    plan = as_of.analyses_at_report_dates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "partial_max" in plan[plan.index("Exchange"):]


def test_cube_is_saved_and_sums_to_the_total(spark, sf0001, tmp_path):
    rows = cube.read_count_cube(spark, sf0001, str(tmp_path / "cube"))
    assert spark.read.parquet(str(tmp_path / "cube")).count() == rows.count()
    subsets = rows.groupBy(*[F.col(c).isNull().alias(c) for c in cube.DIMENSIONS]).agg(F.sum("count").alias("count"))
    assert subsets.count() == 16 and subsets.select("count").distinct().count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_overlap_within_its_bounds(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    samples = {}
    for table in ("read_runs", "read_runs_later"):
        rows = duckdb_rows(folder, f"""SELECT DISTINCT substr(coalesce(first_public, ''), 1, 7), sample_accession FROM {table}
                                       WHERE coalesce(country, '') <> 'country' AND coalesce(sample_accession, '') <> ''""")[1]
        samples[table] = {month: {s for m, s in rows if month in (m, None)} for month in {m for m, _ in rows} | {None}}
    got = sketches.sample_overlap_by_month(spark, folder, str(tmp_path / "s")).collect()
    assert {r["month"] for r in got} == samples["read_runs"].keys() | samples["read_runs_later"].keys()
    for r in got:
        old, new = (samples[t].get(r["month"], set()) for t in ("read_runs", "read_runs_later"))
        for estimate, exact in zip(r[1:], (old, new, old & new, new - old, old - new)):
            assert abs(estimate - len(exact)) <= 0.03 * len(exact) + 0.005 * len(old | new)
    # the saved summaries answer without the exports
    assert sorted(map(str, sketches.sample_overlap_by_month(spark, "/nowhere", str(tmp_path / "s")).collect())) == sorted(map(str, got))
