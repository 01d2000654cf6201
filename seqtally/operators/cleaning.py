"""Cleaning and merging of the raw metadata tables.

These are narrow transformations (projections and filters) except for the
exact de-duplication of the fresh analysis extract, which is one shuffle on
all eight columns with map-side partial de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import as_text, bucket_platform, is_header_country, strip_region
from seqtally.operators.sqltext import (
    CLEANED_READS_CTE,
    FRESH_ANALYSES_CTE,
    MERGED_ANALYSES_CTE,
    with_ctes,
)


def fill_text(df: DataFrame, columns) -> DataFrame:
    """Project ``columns`` in order with missing values read as ''."""
    return df.select([as_text(c).alias(c) for c in columns])


def drop_header_rows(df: DataFrame, column: str = "country") -> DataFrame:
    """Drop stray header lines (the column holds its own name); NULL survives."""
    return df.where(~is_header_country(column))


def clean_read_rows(raw: DataFrame, keep=()) -> DataFrame:
    """Cleaned read runs: NULL as '', header rows dropped, region stripped, platform bucket added.

    With ``keep``, ``raw`` may have only some of the read columns; the columns in ``keep`` stay as they are.
    """
    columns = [c for c in tables.READ_COLUMNS if not keep or c in raw.columns]
    filled = raw.select(*[as_text(c).alias(c) for c in columns], *keep)
    return (
        filled.where(F.col("country") != "country")
        .withColumn("country", strip_region("country"))
        .withColumn("report_platform", bucket_platform("instrument_platform"))
    )


def history_as_analyses(history: DataFrame) -> DataFrame:
    """Align the older seven-column history layout to the eight analysis columns by name."""
    return history.select(
        as_text("run_accession").alias("run_id"),
        as_text("instrument_platform").alias("platform"),
        as_text("instrument_model").alias("model"),
        as_text("country").alias("country"),
        as_text("first_public").alias("first_public"),
        F.lit("").alias("first_created"),
        as_text("collection_date").alias("collection_date"),
        F.lit("").alias("snapshot_date"),
    )


def distinct_analysis_rows(fresh: DataFrame) -> DataFrame:
    """Exact de-duplication of the fresh extract over its eight values (NULL as '')."""
    return fill_text(fresh, tables.ANALYSIS_COLUMNS).distinct()


def merge_analysis_rows(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Bag union of every history row and each distinct fresh row, header rows removed.

    Only the fresh extract is de-duplicated: a run analysed in several
    snapshots, or present in both sources, is counted once per row.
    """
    old = history_as_analyses(history).where(F.col("country") != "country")
    new = distinct_analysis_rows(fresh.where(~is_header_country("country")))
    return old.unionByName(new)


def clean_analysis_rows(merged: DataFrame) -> DataFrame:
    """Header rows dropped and region stripped; no platform bucket."""
    return merged.where(F.col("country") != "country").withColumn(
        "country", strip_region("country")
    )


# -- jobs over a folder of tables ---------------------------------------------


def read_runs_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_read_rows(tables.load(spark, folder, tables.READ_RUNS))


def merged_analyses(spark: SparkSession, folder: str) -> DataFrame:
    return merge_analysis_rows(
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )


def clean_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned read runs (nine columns, repeats kept)."""
    return read_runs_clean(spark, folder)


def clean_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Merged analyses with header rows dropped and the region stripped."""
    return clean_analysis_rows(merged_analyses(spark, folder))


def distinct_fresh_analyses(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct row of the fresh analysed-run extract once (header rows dropped)."""
    fresh = tables.load(spark, folder, tables.ANALYSED_RUNS)
    return distinct_analysis_rows(fresh.where(~F.col("run_id").eqNullSafe("run_id")))


def analyses_merge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History plus de-duplicated fresh extract under the eight-column layout."""
    return merged_analyses(spark, folder)


CLEAN_READS_SQL = with_ctes(CLEANED_READS_CTE) + "SELECT * FROM cleaned_reads"

CLEAN_ANALYSES_SQL = (
    with_ctes(MERGED_ANALYSES_CTE)
    + """SELECT run_id, platform, model, split_part(country, ':', 1) AS country, first_public,
       first_created, collection_date, snapshot_date
FROM merged_analyses"""
)

DISTINCT_FRESH_ANALYSES_SQL = with_ctes(FRESH_ANALYSES_CTE) + "SELECT DISTINCT * FROM fresh_analyses"

ANALYSES_MERGE_SQL = with_ctes(MERGED_ANALYSES_CTE) + "SELECT * FROM merged_analyses"
