"""Whole-report jobs: one-pass summary, text, snapshot and report builds with manifests."""

import os

import pytest

from seqtally.checking import compare_rows, compare_with_sql
from seqtally.operators import cleaning, geo, read_counts, runs
from seqtally.plans import build, summary
from seqtally.sources import files


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_summary_matches_check_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(summary.report_summary(spark, folder), folder, summary.REPORT_SUMMARY_SQL) == []


def test_summary_equals_the_single_queries(spark, sf001):
    row = summary.report_summary(spark, sf001).first().asDict()
    growth = read_counts.period_growth(spark, sf001).first()
    assert (row["old_count"], row["all_count"], row["pct_increase"]) == tuple(growth)
    platforms = {r["report_platform"]: r["count"] for r in read_counts.platform_counts(spark, sf001).collect()}
    assert (row["total"], row["illumina"], row["oxford_nanopore"], row["other"]) == (
        platforms["TOTAL"], platforms["ILLUMINA"], platforms["OXFORD_NANOPORE"], platforms["OTHER"])
    assert tuple(runs.analyses_span(spark, sf001).first()) == (row["analyses_count"], row["min_date"], row["max_date"])


def test_report_text_has_five_sections_in_order(spark, sf0001):
    lines = summary.report_text(spark, sf0001).orderBy("line_no").collect()
    sections = []
    for r in lines:
        if not sections or sections[-1] != r["section"]:
            sections.append(r["section"])
    assert sections == ["Summary", "Data mobilisation", "Figure 1", "Figure 2", "Figure 3"]
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))


def test_snapshot_build_round_trips(spark, sf0001, tmp_path):
    out = str(tmp_path / "snap")
    manifest = {r[0]: r[1] for r in build.snapshot_build(spark, sf0001, out).collect()}
    reads, analyses = build.reopen_snapshot(spark, out)
    assert compare_rows([tuple(r) for r in reads.collect()], [tuple(r) for r in cleaning.clean_reads(spark, sf0001).collect()]) == []
    assert compare_rows([tuple(r) for r in analyses.collect()], [tuple(r) for r in cleaning.clean_analyses(spark, sf0001).collect()]) == []
    assert manifest["snapshot_reads"] == reads.count()
    counts = files.read_delimited(spark, os.path.join(out, "counts_per_country"), "country string, count long", header=False)
    assert compare_rows([tuple(r) for r in counts.collect()], [tuple(r) for r in read_counts.counts_per_country(spark, sf0001).collect()]) == []
    assert manifest["counts_per_country"] == counts.count()
    with open(sorted(p for p in (tmp_path / "snap" / "counts_per_month").iterdir() if p.name.startswith("part-"))[0]) as fh:
        assert fh.readline().rstrip("\n") == "month\tcount"


def test_extract_reuse_returns_built_rows(spark, sf0001, tmp_path):
    loc = str(tmp_path / "extract")
    first = build.reads_extract_reuse(spark, sf0001, loc)
    assert first.count() == spark.read.parquet(os.path.join(sf0001, "read_runs.parquet")).count()
    other = os.path.join(os.path.dirname(sf0001), "sf0.01")
    reused = build.reads_extract_reuse(spark, other, loc)  # a changed input does not replace a complete extract
    assert reused.count() == first.count()


def test_report_text_carries_the_summary_figures(spark, sf0001):
    row = summary.report_summary(spark, sf0001).first().asDict()
    text = "\n".join(r["line"] for r in summary.report_text(spark, sf0001).orderBy("line_no").collect())
    figures = [figure for section in summary.REPORT_FIGURES.values() for figure in section if figure[1]]
    assert {column for _, column in figures} == set(row)
    for label, column in figures:
        assert f"{label}: {row[column]}\n" in text + "\n"


def test_snapshot_growth_survives_later_changes(spark, sf0001, tmp_path):
    want = tuple(read_counts.period_growth(spark, sf0001).first())
    assert tuple(build.snapshot_period_growth(spark, sf0001).first()) == want
    saved = str(tmp_path / "saved")
    build.snapshot_build(spark, sf0001, saved)
    assert tuple(build.snapshot_period_growth(spark, "no such folder", saved).first()) == want


def test_saved_reads_prune_months_outside_a_period(spark, sf0001, tmp_path):
    out = str(tmp_path / "snap")
    build.snapshot_build(spark, sf0001, out)
    in_period = build.snapshot_reads_published(spark, out, "2021-06-14", "2021-07-10")
    plan = in_period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(publication_year" in plan
    growth = read_counts.growth(in_period, "2021-06-14", "2021-07-10").first()
    reopened = build.reopen_snapshot(spark, out)[0]
    assert reopened.columns == cleaning.clean_reads(spark, sf0001).columns
    lo = read_counts.growth(build.snapshot_reads_published(spark, out, None, "2021-07-10"), "2021-06-14", "2021-07-10").first()
    assert tuple(lo) == tuple(read_counts.period_growth(spark, sf0001).first())
    assert growth["all_count"] - growth["old_count"] == lo["all_count"] - lo["old_count"]


def test_report_maps_equal_the_map_queries(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    build.report_build(spark, sf0001, out)
    schema = "country string, country_code string, count bigint, log_count double, text string"
    cases = {
        "map_all_world": geo.map_all_reads(spark, sf0001),
        "map_new_eu": geo.map_new_reads(spark, sf0001, continents=("EU",)),
        "map_new_world": geo.map_new_reads(spark, sf0001),
        "map_analysed_eu": geo.map_analysed_runs(spark, sf0001, ("EU",)),
    }
    for dataset, want in cases.items():
        got = files.read_delimited(spark, os.path.join(out, dataset), schema)
        assert compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], rel=1e-12) == [], dataset


def test_series_file_has_month_and_count_in_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "series")
    rows = build.cumulative_read_series(spark, sf0001, out).collect()
    folder = os.path.join(out, "cumulative_series")
    lines = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines[0] == "month\tcount"  # one header for all part files
    months = [line.split("\t")[0].strip('"') for line in lines[1:]]
    assert months == sorted(months) == [r["month"] for r in rows]
