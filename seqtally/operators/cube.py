"""Read runs by every combination of country, month, platform and archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally.functions import accession_prefix, month_key
from seqtally.operators.cleaning import read_runs_clean
from seqtally.operators.sqltext import CLEANED_READS_CTE, with_ctes
from seqtally.session import fresh_folder
from seqtally.sources import files

DIMENSIONS = ("country", "month", "report_platform", "archive")


def count_cube(cleaned: DataFrame) -> DataFrame:
    """``count`` for each value combination of each subset of the dimensions; NULL means all.

    Rows are counted per full combination first, so only that table is multiplied by the subsets.
    """
    keyed = cleaned.select(
        "country", month_key("first_public").alias("month"), "report_platform", accession_prefix("experiment_accession").alias("archive")
    )
    combinations = keyed.groupBy(*DIMENSIONS).count()
    return combinations.cube(*DIMENSIONS).agg(F.sum("count").alias("count"))


def read_count_cube(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the cube as a table in ``out_dir`` (default: a new shared folder) and open it."""
    cube = count_cube(read_runs_clean(spark, folder))
    path = out_dir or fresh_folder(spark, "read_count_cube")
    files.write_counted(cube, path)
    return spark.read.schema(cube.schema).parquet(path)


READ_COUNT_CUBE_SQL = (
    with_ctes(CLEANED_READS_CTE)
    + """SELECT country, month, report_platform, archive, count(*) AS count
FROM (SELECT country, substr(first_public, 1, 7) AS month, report_platform, substr(experiment_accession, 1, 3) AS archive
      FROM cleaned_reads)
GROUP BY CUBE (country, month, report_platform, archive)"""
)
