"""Approximate, graph, forecast and suggestion queries checked against exact brute force."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from seqtally.checking import duckdb_rows
from seqtally.operators import components, forecast, read_counts, sketches, spelling
from seqtally.operators.sqltext import CLEANED_READS_CTE, day_sql, with_ctes

REPORTED = with_ctes(CLEANED_READS_CTE) + "SELECT * FROM cleaned_reads WHERE country NOT IN ('not collected', '')"


def reported_rows(folder):
    cols, rows = duckdb_rows(folder, REPORTED)
    return pd.DataFrame(rows, columns=cols)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_estimates_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    df = reported_rows(folder)
    est = sketches.approx_distinct_countries(spark, folder).first()[0]
    exact = df.country.nunique()
    assert abs(est - exact) <= 0.05 * exact
    per = {r[0]: r[1] for r in sketches.approx_distinct_samples_per_country(spark, folder).collect()}
    truth = df[df.sample_accession != ""].groupby("country").sample_accession.nunique().to_dict()
    assert set(per) == set(truth)
    for k, v in truth.items():
        assert abs(per[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lag_quantile_ranks_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    sql = with_ctes(CLEANED_READS_CTE) + (
        f"SELECT country, {day_sql('first_public')} - {day_sql('collection_date')} AS lag FROM cleaned_reads "
        f"WHERE country NOT IN ('not collected', '') AND {day_sql('first_public')} IS NOT NULL "
        f"AND {day_sql('collection_date')} IS NOT NULL"
    )
    lags = defaultdict(list)
    for c, lag in duckdb_rows(folder, sql)[1]:
        lags[c].append(lag)
    got = {r["country"]: r for r in sketches.approx_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for c, values in lags.items():
        values.sort()
        n = len(values)
        assert got[c]["n"] == n
        for q, col in ((0.5, "p50_lag"), (0.9, "p90_lag")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[c][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_meet_thresholds(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = reported_rows(folder).country.value_counts()
    n = counts.sum()
    got = {r[0]: r[1] for r in sketches.approx_top_countries(spark, folder).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for c, est in got.items():
        assert counts[c] >= 0.005 * n
        assert abs(est - counts[c]) <= 0.001 * n


def _groups_by_union_find(folder):
    reads = pd.read_parquet(os.path.join(folder, "read_runs.parquet")).fillna("")
    reads = reads[reads.country != "country"]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for run in reads.run_accession:
        parent.setdefault(run, run)
    for key in ("sample_accession", "experiment_accession"):
        first = {}
        for run, k in zip(reads.run_accession, reads[key]):
            if k == "":
                continue
            if k in first:
                union(first[k], run)
            else:
                first[k] = run
    roots = {r: find(r) for r in parent}
    sizes = Counter(roots.values())
    return sorted((r, g, sizes[g]) for r, g in roots.items())


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_sample_groups_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(tuple(r) for r in components.run_sample_groups(spark, folder).collect())
    assert got == _groups_by_union_find(folder)


def test_components_on_a_long_chain(spark):
    # a path 0-1-2-...-40 has diameter 40; the star rounds must still join it
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)], "u string, v string")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert set(roots.values()) == {"n000"} and len(roots) == 40


def test_forecast_matches_least_squares(spark, sf001):
    cleaned = read_counts.read_runs_clean(spark, sf001)
    actual = forecast.monthly_actuals(cleaned).toPandas().sort_values("t")
    last = actual.iloc[-1]
    complete = pd.Timestamp(last.last_day) == pd.Timestamp(last.last_day) + pd.offsets.MonthEnd(0)
    t_end = int(last.t) if complete else int(last.t) - 1
    fit = actual[actual.t <= t_end]
    slope, intercept = np.polyfit(fit.t.astype(float), fit["count"].astype(float), 1)
    out = forecast.monthly_read_forecast(spark, sf001).where("kind = 'forecast'").orderBy("month").toPandas()
    assert len(out) == forecast.HORIZON
    want = [max(intercept + slope * (t_end + s), 0.0) for s in range(1, forecast.HORIZON + 1)]
    assert np.allclose(out["count"], want, rtol=1e-6, atol=1e-6)
    months = forecast.monthly_read_forecast(spark, sf001).where("kind = 'actual'").count()
    assert months == len(actual)


def _cosine_by_hand(a, b, known_texts):
    def grams(text):
        t = "  " + " ".join("".join(ch if ch.isalnum() else " " for ch in text.lower().translate(str.maketrans(spelling.ACCENTED, spelling.PLAIN))).split()) + " "
        return Counter(t[i : i + 3] for i in range(len(t) - 2))

    docs = [grams(k) for k in known_texts]
    df = Counter(g for d in docs for g in d)
    n = len(known_texts)

    def vec(text):
        return {g: tf * (math.log((1 + n) / (df.get(g, 0) + 1)) + 1) for g, tf in grams(text).items()}

    va, vb = vec(a), vec(b)
    dot = sum(w * vb.get(g, 0.0) for g, w in va.items())
    return dot / (math.sqrt(sum(w * w for w in va.values())) * math.sqrt(sum(w * w for w in vb.values())))


def test_suggestions_match_brute_force(spark):
    # made-up spellings for the test
    dim = spark.createDataFrame(
        [
            ("ES", "ESP", "Spain", None, "EU"),
            ("TR", "TUR", "Türkiye", None, "AS"),
            ("VN", "VNM", "Viet Nam", "Vietnam", "AS"),
            ("CZ", "CZE", "Czechia", None, "EU"),
        ],
        "alpha_2 string, alpha_3 string, name string, common_name string, continent string",
    )
    rows = spark.createDataFrame(
        [(" Spain",), ("Turkiye",), ("Viet-nam",), ("Atlantis",), ("Spain",), ("Czech Republic",)], "country string"
    )
    got = {r["country"]: r for r in spelling.spelling_suggestions(spark, rows, dim).collect()}
    assert set(got) == {" Spain", "Turkiye", "Viet-nam", "Atlantis"}
    assert got[" Spain"]["suggested_code"] == "ESP"
    assert got["Turkiye"]["suggested_code"] == "TUR"
    assert got["Viet-nam"]["suggested_code"] == "VNM"
    assert got["Atlantis"]["suggested_code"] is None
    known = ["Spain", "Türkiye", "Viet Nam", "Vietnam", "Czechia", "Russia", "USA", "Czech Republic",
             "South Korea", "State of Palestine", "Iran", "West Bank"]
    # Spain and Czech Republic also resolve in the data; they are already in the list
    assert math.isclose(got["Turkiye"]["score"], round(_cosine_by_hand("Turkiye", "Türkiye", known), 4), abs_tol=1e-4)


def test_forecast_edges(spark):
    from seqtally import tables
    from seqtally.operators import cleaning

    schema = tables.SCHEMAS[tables.READ_RUNS]
    # made-up read runs for the test
    none_dated = cleaning.clean_read_rows(spark.createDataFrame([("R1", "E", "", "", "", "", "bad", "Spain")], schema))
    assert forecast.forecast(forecast.monthly_actuals(none_dated)).count() == 0
    one_month = cleaning.clean_read_rows(spark.createDataFrame([("R1", "E", "", "", "", "", "2021-06-30", "Spain")], schema))
    rows = forecast.forecast(forecast.monthly_actuals(one_month)).orderBy("month").collect()
    assert [r["kind"] for r in rows] == ["actual"] + ["forecast"] * forecast.HORIZON
    assert all(r["lower"] is None and r["upper"] is None for r in rows)
