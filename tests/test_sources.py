"""Landed lines, feed pages and written datasets: check SQL, brute force and round trips."""

import csv
import json
import os

import pandas as pd
import pytest

from seqtally.checking import compare_rows
from seqtally.sources import files, json_pages as jp


def _parse_csv_lines_by_hand(folder):
    lines = pd.read_parquet(os.path.join(folder, "export_lines.parquet"))
    out = []
    for r in lines.itertuples():
        if not r.file_name.endswith(".csv"):
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        fields = next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))
        fields = (fields + [""] * 8)[:8]
        if fields[3] == "country":
            continue
        out.append((r.file_name, r.line_no, *fields))
    return out


def _harvest_by_hand(folder, keep_skip=False):
    pages = pd.read_parquet(os.path.join(folder, "metadata_pages.parquet"))
    best = {}
    for r in pages.itertuples():
        if r.http_status != 200 or not r.body.lstrip().startswith("["):
            continue
        key = (r.fetched_at, r.fetch_id)
        if r.skip not in best or key > best[r.skip][0]:
            best[r.skip] = (key, r.body)
    out = []
    for skip, (_, body) in best.items():
        for obj in json.loads(body):
            vals = []
            for k, _name in jp.PAGE_FIELDS:
                v = obj.get(k)
                vals.append("" if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
            out.append(((skip,) if keep_skip else ()) + tuple(vals))
    return out


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_page_harvest_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in jp.metadata_page_rows(spark, folder).collect()]
    assert compare_rows(got, _harvest_by_hand(folder)) == []


def test_page_edge_cases(spark):
    # made-up feed pages for the test
    pages = spark.createDataFrame(
        [
            (1, 0, 200, "2025-01-01 00:00:00", "[]"),
            (2, 0, 200, "2025-01-01 00:00:01", '[{"ena_run":"R1","clean_country":null,"first_public":0,"instrument_platform":false,"x":1}]'),
            (3, 1000, 504, "2025-01-01 00:00:02", '{"detail":"timeout"}'),
            (4, 1000, 200, "2025-01-01 00:00:03", '{"detail":"not a page"}'),
            (5, 2000, 200, "2025-01-01 00:00:04", '[{"ena_run":"R2","experiment_accession":"\\u00dcX"}]'),
            (6, 2000, 200, "2025-01-01 00:00:05", "[]"),
        ],
        "fetch_id long, skip long, http_status int, fetched_at string, body string",
    ).withColumn("fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).to_timestamp("fetched_at"))
    rows = [tuple(r) for r in jp.harvest(pages).collect()]
    assert rows == [("R1", "", "", "", "false", "0")]


def test_delimited_round_trip_keeps_text(spark, tmp_path):
    # made-up values with spaces, quotes, separators and empty strings
    rows = [(" a ", 'q "x"', "t\tab", ""), ("", ",", "Ü", "  ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = str(tmp_path / "out")
    assert files.write_delimited(df, path, sep="\t", header=True) == 2
    back = files.read_delimited(spark, path, df.schema, sep="\t", header=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_materialize_once_reuses_complete_extract(spark, tmp_path):
    path = str(tmp_path / "extract")
    first = files.materialize_once(spark, path, lambda: spark.range(3).toDF("x"))
    again = files.materialize_once(spark, path, lambda: spark.range(10).toDF("x"))
    assert first.count() == again.count() == 3
    os.remove(os.path.join(path, "_SUCCESS"))  # as if the write had been interrupted
    rebuilt = files.materialize_once(spark, path, lambda: spark.range(5).toDF("x"))
    assert rebuilt.count() == 5


def test_array_bodies_may_start_with_whitespace(spark):
    import pyspark.sql.functions as F

    # made-up feed pages for the test
    pages = spark.createDataFrame(
        [(1, 0, 200, "2025-01-01 00:00:00", '\n  [{"ena_run":"R1"}]'), (2, 1000, 200, "2025-01-01 00:00:01", '\t{"detail":"x"}')],
        "fetch_id long, skip long, http_status int, fetched_at string, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    assert [r["run_id"] for r in jp.harvest(pages).collect()] == ["R1"]
