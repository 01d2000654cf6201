"""Laws of the results: idempotence, independence from partitioning, written order."""

import os

from seqtally import tables
from seqtally.checking import compare_rows
from seqtally.operators import cleaning, geo, read_counts, runs
from seqtally.plans import build


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_twice_changes_nothing(spark, odd):
    once = cleaning.clean_reads(spark, odd)
    twice = cleaning.clean_read_rows(once.drop("report_platform"))
    assert compare_rows(_rows(twice), _rows(once)) == []


def test_deduplicating_twice_changes_nothing(spark, odd):
    once = cleaning.distinct_fresh_analyses(spark, odd)
    twice = cleaning.distinct_analysis_rows(once)
    assert compare_rows(_rows(twice), _rows(once)) == []
    assert once.count() == once.distinct().count()


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    raw = tables.load(spark, odd, tables.READ_RUNS)
    shuffled = raw.repartition(13)
    for job in (read_counts.country_counts, read_counts.month_counts, read_counts.platform_totals):
        a = job(cleaning.clean_read_rows(raw))
        b = job(cleaning.clean_read_rows(shuffled))
        assert compare_rows(_rows(a), _rows(b)) == []
    fresh = tables.load(spark, odd, tables.ANALYSED_RUNS)
    a = runs.latest_state(cleaning.fill_text(fresh, tables.ANALYSIS_COLUMNS))
    b = runs.latest_state(cleaning.fill_text(fresh.repartition(7), tables.ANALYSIS_COLUMNS))
    assert compare_rows(_rows(a), _rows(b)) == []
    dim = geo.CountryDimension.load(spark, odd)
    a = geo.country_map(raw, dim, report=False)[0]
    b = geo.country_map(shuffled, dim, report=False)[0]
    assert compare_rows(_rows(a), _rows(b)) == []


def test_country_count_file_is_in_key_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "snap")
    build.snapshot_build(spark, sf0001, out)
    folder = os.path.join(out, "counts_per_country")
    keys = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            keys += [line.rstrip("\n").split("\t")[0] for line in fh]
    unquoted = [k[1:-1] if k.startswith('"') and k.endswith('"') else k for k in keys]
    assert unquoted == sorted(unquoted, key=lambda k: k.encode("utf-8"))
    assert len(unquoted) == read_counts.counts_per_country(spark, sf0001).count()
