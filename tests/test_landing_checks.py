"""Damaged landed lines and the types in feed pages, against plain Python; all lines and pages are made up."""

import json

import pytest
from pyspark.sql import functions as F

from seqtally import tables
from seqtally.checking import compare_with_sql
from seqtally.sources import json_pages, quarantine

TSV = ["\t".join(tables.READ_COLUMNS), "R1\t\t\t\t\t\t\tPeru\r", "R1\t\t\t\t\t\tPeru", "R1" + "\t" * 8, "\t\t\t\t\t\t\tPeru", "", 'R"1\t"\t\t\t\t\t\tPeru']
CSV = {
    ",".join(tables.ANALYSIS_COLUMNS): "header",
    'R1,A,"x, ""y""",Peru,,,,2022-01-07\r': None,
    'R1,A,x"y,Peru,,,,': None,
    '"R1","","","","","","",""': None,
    '"R1",A,"x,Peru,,,,': "bad quote",
    'R1,A,"x"y,Peru,,,,': "bad quote",
    'R1,A,"x""",Peru,,,': "too few fields",
    'R1,A,"x,,,,",Peru,,,,,': "too many fields",
    '"",A,x,Peru,,,,': "no accession",
    ",,,,,,,": "no accession",
    "R1": "too few fields",
    "": "too few fields",
    "R1," + '"' + "a" * 50_000 + '"' + "," * 6: None,
    '"' * 9_999 + "," * 7: "bad quote",
}


def test_damaged_lines_and_saved_tables(spark, tmp_path):
    lines = [(i, "a.tsv", i, line) for i, line in enumerate(TSV)] + [(100 + i, "b.csv", i, line) for i, line in enumerate(CSV)]
    lines += [(999, "c.txt", 1, "x")]
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(lines, tables.SCHEMAS[tables.EXPORT_LINES]).write.parquet(f"{folder}/export_lines.parquet")
    got = {r["line_id"]: r["reason"] for r in quarantine.landing_quarantine(spark, folder, out).collect()}
    want = {2: "too few fields", 3: "too many fields", 4: "no accession", 5: "too few fields"}
    want |= {100 + i: reason for i, reason in enumerate(CSV.values()) if reason not in (None, "header")}
    assert got == want
    counts = {r["file_name"]: (r["sound"], r["damaged"]) for r in spark.read.parquet(f"{out}/file_counts").collect()}
    assert counts == {"a.tsv": (2, 4), "b.csv": (5 - 1, len(want) - 4)}
    assert quarantine.landing_quarantine(spark, folder, out).count() == len(want)  # a rerun replaces its tables


def test_feed_types_match_check_sql(spark, sf001):
    assert compare_with_sql(json_pages.feed_schema_profile(spark, sf001), sf001, json_pages.FEED_SCHEMA_PROFILE_SQL) == []


def test_feed_types_of_odd_pages(spark, tmp_path):
    bodies = [
        (200, '[{"a":1,"a":"x","b":{"c":1,"c":2}}, 5, "{}", null, [{"z":1}], {}]'),
        (200, '[{"\\u00e4":null,"A":true,"a":[1e400]},{"a":0.5,"q\\"x.y":""}]'),
        (200, "[]"),
        (200, '{"a":1}'),
        (500, '[{"never":1}]'),
        (200, '[{"a":'),
        (200, ' \n[{"a":12345678901234567890123456789012345678901234567890}]'),
    ]
    pages = spark.createDataFrame([(i, 0, 10, s, b) for i, (s, b) in enumerate(bodies)], "fetch_id long, skip long, page_limit int, http_status int, body string")
    pages = pages.withColumn("fetched_at", F.timestamp_seconds(F.col("fetch_id") * 60))
    pages.select("fetch_id", "skip", "page_limit", "http_status", "fetched_at", "body").write.parquet(str(tmp_path / "metadata_pages.parquet"))
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    objects = [(i, e) for i in (0, 1, 2, 6) for e in json.loads(bodies[i][1]) if isinstance(e, dict)]
    want = {}
    for i, e in objects:
        for key in {k for _, o in objects for k in o}:
            n, first, last = want.get((key, kind := kinds[type(e[key])] if key in e else "missing"), (0, i, i))
            want[key, kind] = n + 1, min(first, i), max(last, i)
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    got = json_pages.feed_schema_profile(spark, str(tmp_path)).withColumns({c: F.unix_timestamp(c) / 60 for c in ("first_seen", "last_seen")})
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == want
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before
