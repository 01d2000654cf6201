"""Disagreements and recovered countries, against rows compared in Python."""

from collections import defaultdict

import pytest

from seqtally import tables
from seqtally.functions import iso_day
from seqtally.operators import cleaning, geo, run_records
from seqtally.sources.json_pages import metadata_page_rows


def _rows(spark, folder):
    """(source, run, sample, country, platform, day) of every row, and the code of every spelling."""
    reads = cleaning.fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS)
    analyses, feed = cleaning.merged_analyses(spark, folder), metadata_page_rows(spark, folder)
    rows = []
    for source, df, run, sample, platform in (
        ("archive", reads, "run_accession", "sample_accession", "instrument_platform"),
        ("analyses", analyses, "run_id", None, "platform"),
        ("feed", feed, "run_id", "sample_accession", "instrument_platform"),
    ):
        for r in df.withColumn("day", iso_day("first_public")).collect():
            if r["country"] != "country":
                rows.append((source, r[run], r[sample] if sample else "", r["country"], r[platform], r["day"]))
    dimension = tables.load(spark, folder, tables.COUNTRY_CODES).collect()
    codes = {}
    for key in ("common_name", "name"):
        codes |= {r[key].lower(): r["alpha_3"] for r in dimension if r[key]}
    aliases = dict(geo.ALIASES)

    def code(country):
        if country in geo.MAP_SENTINELS or country in geo.MISSING_WORDS:
            return None
        spelling = country.split(":")[0]
        return aliases.get(spelling) or codes.get(spelling.lower())

    return rows, code


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_conflicts_and_recovered_countries(spark, request, which):
    folder = request.getfixturevalue(which)
    rows, code = _rows(spark, folder)
    sources, values = defaultdict(set), defaultdict(lambda: (set(), set(), set()))
    own, samples, of_run, of_sample = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(set)
    for source, run, sample, country, platform, day in rows:
        c = code(country)
        sources[run].add(source)
        for seen, value in zip(values[run], (c, platform, day)):
            seen.update([value] if value else [])
        if source == "archive":
            own[run].add(c)
            samples[run].add(sample)
            of_sample[sample].add(c)
        else:
            of_run[run].add(c)
    want = {
        run: (*[s in sources[run] for s in ("archive", "analyses", "feed")],
              [name for name, seen in zip(run_records.COMPARED, values[run]) if len(seen) > 1])
        for run in sources if run
    }
    assert {r[0]: tuple(r)[1:] for r in run_records.run_source_reconciliation(spark, folder).collect()} == want

    recovered = {}
    for run, seen in own.items():
        if seen == {None}:
            found = set(of_run[run]) if run else set()
            found.update(*[of_sample[s] for s in samples[run] if s])
            found = sorted(found - {None})
            recovered[run] = (found, found[0] if len(found) == 1 else None)
    assert {r[0]: tuple(r)[1:] for r in run_records.missing_country_recovery(spark, folder).collect()} == recovered
