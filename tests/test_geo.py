"""Map datasets and country lookups agree with their check SQL."""


import pytest

from seqtally.checking import compare_with_sql
from seqtally.operators import geo

CASES = [
    (geo.map_all_reads, geo.MAP_ALL_READS_SQL),
    (geo.map_all_reads_eu, geo.MAP_ALL_READS_EU_SQL),
    (geo.map_new_reads, geo.MAP_NEW_READS_SQL),
    (geo.map_new_reads_eu, geo.MAP_NEW_READS_EU_SQL),
    (geo.map_analysed_runs_eu, geo.MAP_ANALYSED_RUNS_EU_SQL),
    (geo.map_analysed_runs, geo.MAP_ANALYSED_RUNS_SQL),
    (geo.map_sequences, geo.MAP_SEQUENCES_SQL),
    (geo.legend_stats, geo.LEGEND_STATS_SQL),
    (geo.resolve_country_code, geo.RESOLVE_COUNTRY_CODE_SQL),
    (geo.unresolved_countries, geo.UNRESOLVED_COUNTRIES_SQL),
    (geo.country_data_sources, geo.COUNTRY_DATA_SOURCES_SQL),
    (geo.continent_counts, geo.CONTINENT_COUNTS_SQL),
    (geo.continent_month_counts, geo.CONTINENT_MONTH_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_check_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert compare_with_sql(job(spark, folder), folder, sql) == []


def test_eu_map_is_subset_of_world(spark, sf001):
    world = {tuple(r) for r in geo.map_all_reads(spark, sf001).collect()}
    eu = {tuple(r) for r in geo.map_all_reads_eu(spark, sf001).collect()}
    assert eu and eu <= world


def test_continent_filter_on_hand_rows(spark):
    # made-up dimension and country values for the test
    dim = spark.createDataFrame(
        [
            ("CA", "CAN", "Canada", None, "NA"),
            ("NA", "NAM", "Namibia", None, "AF"),
            ("AQ", "ATA", "Antarctica", None, None),
            ("RU", "RUS", "Russian Federation", None, "EU"),
        ],
        "alpha_2 string, alpha_3 string, name string, common_name string, continent string",
    )
    rows = spark.createDataFrame(
        [("Canada",), ("Namibia",), ("Antarctica",), ("NA",), ("Russia:Moscow",), ("Atlantis",), (None,)],
        "country string",
    )
    d = geo.CountryDimension(spark, dim)
    north_america, unresolved = geo.country_map(rows, d, continents=["NA"], report=False)
    assert [r["country"] for r in north_america.collect()] == ["Canada"]
    assert {r["country"] for r in unresolved.collect()} == {"Atlantis"}
    russia = geo.country_map(rows, d, continents=["EU"], report=False)[0].first()
    assert russia["text"] == "Country : Russian Federation<br>Count: 1"
    empty = geo.country_map(rows, d, continents=["US"], report=False)[0]
    assert empty.count() == 0
    assert tuple(geo.legend(empty).first()) == (None,) * 6


def test_unresolved_policy(spark):
    # made-up dimension and spellings for the test
    dim = geo.CountryDimension(
        spark,
        spark.createDataFrame([("ES", "ESP", "Spain", None, "EU")], "alpha_2 string, alpha_3 string, name string, common_name string, continent string"),
    )
    rows = spark.createDataFrame([("Spain",), ("Atlantis",), (" Spain",)], "country string")
    with pytest.raises(geo.UnresolvedCountries, match="Atlantis"):
        geo.country_map(rows, dim, on_unresolved="error")
    kept, unresolved = geo.country_map(rows, dim, on_unresolved="ignore")
    assert [r["country"] for r in kept.collect()] == ["Spain"]
    assert sorted(r["country"] for r in unresolved.collect()) == [" Spain", "Atlantis"]
