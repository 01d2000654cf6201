"""Readers for landed export files (any Hadoop-compatible path, globs allowed).

Files are read by position with an explicit all-text schema; header lines are
recognised by their country field wherever they stand, so files with and
without a header, or with a second header from an appended download, read the
same. Older analysis layouts are aligned to the current eight columns by name.
"""

from __future__ import annotations

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import as_text
from seqtally.operators.cleaning import history_as_analyses
from seqtally.operators.geo import MISSING_WORDS
from seqtally.sources.export_lines import CSV_OPTIONS, TSV_OPTIONS, text_schema
from seqtally.sources.json_pages import flatten_pages, valid_fetches

# The analysis layout used before snapshots existed (no snapshot_date).
LEGACY_ANALYSIS_COLUMNS = tables.ANALYSIS_COLUMNS[:-1]


def _read_by_position(spark: SparkSession, path: str, columns, options: dict, multiline: bool = False) -> DataFrame:
    df = spark.read.schema(text_schema(columns)).options(header="false", multiLine=multiline, **{k: v for k, v in options.items() if k != "mode"}).csv(path)
    return df.select([as_text(c).alias(c) for c in columns]).where(F.col("country") != "country")


def read_reads_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A read-run export (tab-separated, quotes ordinary) in the eight read columns."""
    return _read_by_position(spark, path, tables.READ_COLUMNS, TSV_OPTIONS)


def read_analyses_csv(spark: SparkSession, path: str, layout: str = "current", multiline: bool = True) -> DataFrame:
    """An analysis extract (comma-separated, quoted fields) aligned to the eight analysis columns.

    ``layout`` names the file's column order: ``current`` (eight columns),
    ``legacy`` (seven, without snapshot_date) or ``history`` (the older
    run_accession/sample_accession layout). Quoted fields may hold newlines, so each
    file is read by one task; without ``multiline`` they may not, and large files are split.
    """
    if layout == "current":
        return _read_by_position(spark, path, tables.ANALYSIS_COLUMNS, CSV_OPTIONS, multiline)
    if layout == "legacy":
        df = _read_by_position(spark, path, LEGACY_ANALYSIS_COLUMNS, CSV_OPTIONS, multiline)
        return df.withColumn("snapshot_date", F.lit(""))
    if layout == "history":
        return history_as_analyses(_read_by_position(spark, path, tables.HISTORY_COLUMNS, CSV_OPTIONS, multiline))
    raise ValueError(f"unknown analysis layout {layout!r}")


def read_by_header(spark: SparkSession, path: str, sep: str = "\t", multiline: bool = True) -> DataFrame:
    """Any delimited file or dataset by its header names, all text; missing-value words become NULL.

    The names come from the first line of the first file that has one; rows that repeat
    them are headers wherever they stand, so one header for all part files
    reads like one in each. ``multiline`` is as in ``read_analyses_csv``.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": multiline}
    # Part files follow one another by name.
    for file in sorted(unquote(f) for f in spark.read.text(path).inputFiles()):
        header = spark.read.options(header="false", **options).csv(file).first()
        if header is not None:
            break
    else:
        raise ValueError(f"{path} has no header line")
    names = spark.read.options(header="true", **options).csv(file).columns
    rows = spark.read.schema(text_schema(names)).options(header="false", **options).csv(path)
    is_header = functools.reduce(lambda a, b: a & b, [F.col(f"`{c}`").eqNullSafe(v) for c, v in zip(names, header)])
    return rows.where(~is_header).select(
        [F.when(F.col(f"`{c}`").isin(*MISSING_WORDS), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in names]
    )


def read_json_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed page files, each one JSON array, flattened to six text fields in parallel.

    Every key is read as text, so numbers and booleans keep their JSON text;
    missing and null values become ''. Empty arrays, error objects and cut-off files
    contribute no rows.
    """
    pages = spark.read.text(path, wholetext=True).select(
        F.lit(0).alias("skip"), F.lit(200).alias("http_status"), F.col("value").alias("body")
    )
    return flatten_pages(valid_fetches(pages))
