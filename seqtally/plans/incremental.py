"""A report's saved counts, brought up to date with each later export.

Every export has its own folder with its reads and counts. A folder whose
counts are complete is used as it is, so an update that is repeated counts
nothing twice, and one that broke off is simply run again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import is_reported_country, month_key, percent
from seqtally.operators.cleaning import clean_read_rows
from seqtally.operators.read_counts import PLATFORM_ORDER, tally
from seqtally.operators.sqltext import CLEANED_READS_CTE, percent_sql, with_ctes
from seqtally.session import fresh_folder
from seqtally.sources import files


def item_counts(reads: DataFrame) -> DataFrame:
    """Counts per country, month, platform and archive as (dataset, item, count), from one scan of raw reads."""
    cleaned = clean_read_rows(tally(reads), keep=("rows",))

    def item(dataset: str, value, counts=F.lit(True)):
        return F.struct(F.lit(dataset).alias("dataset"), value.alias("item"), F.when(counts, F.col("rows")).alias("rows"))

    items = cleaned.select(
        F.inline(
            F.array(
                item("counts_per_country", F.col("country"), is_reported_country("country")),
                item("counts_per_month", month_key("first_public")),
                item("platform_counts", F.lit("TOTAL")),
                item("platform_counts", F.col("report_platform")),
                item("archive_counts", F.col("experiment_accession")),
            )
        )
    ).where("rows IS NOT NULL")
    platforms = reads.sparkSession.createDataFrame(
        [("platform_counts", p, 0) for p in PLATFORM_ORDER], "dataset string, item string, rows bigint"
    )
    return items.unionByName(platforms).groupBy("dataset", "item").agg(F.sum("rows").alias("count"))


def saved_counts(spark: SparkSession, reads: DataFrame, report: str) -> DataFrame:
    """The counts saved in the folder ``report``; reads and counts are saved first where they are missing."""
    saved = files.materialize_once(spark, posixpath.join(report, "reads"), lambda: reads, label="reads")
    return files.materialize_once(spark, posixpath.join(report, "counts"), lambda: item_counts(saved), label="counts")


def compare_counts(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Both counts of every item, 0 where absent, and the increase in percent."""
    both = previous.select("dataset", "item", F.col("count").alias("previous_count"), F.lit(0).alias("count")).unionByName(
        current.select("dataset", "item", F.lit(0).alias("previous_count"), "count")
    )
    moved = both.groupBy("dataset", "item").agg(
        F.sum("previous_count").alias("previous_count"), F.sum("count").alias("count")
    )
    return moved.withColumn("pct_increase", percent("count", "previous_count", offset=100))


def incremental_report_update(
    spark: SparkSession, folder: str, previous_report: str | None = None, report: str | None = None
) -> DataFrame:
    """Every count of the report before and after a later export, and how far it moved.

    ``previous_report`` is the folder an earlier update saved; without one, the
    earlier export is saved first. ``report`` receives the later export's reads
    and counts, and is the ``previous_report`` of the next update.
    """
    previous_report = previous_report or fresh_folder(spark, "report_counts")
    report = report or fresh_folder(spark, "report_counts")
    previous = saved_counts(spark, tables.load(spark, folder, tables.READ_RUNS), previous_report)
    current = saved_counts(spark, tables.load(spark, folder, tables.READ_RUNS_LATER), report)
    return compare_counts(previous, current)


_ITEMS = """SELECT 'counts_per_country' AS dataset, country AS item, {side} AS side FROM {reads}
  WHERE country NOT IN ('not collected', '')
  UNION ALL SELECT 'counts_per_month', substr(first_public, 1, 7), {side} FROM {reads}
  UNION ALL SELECT 'platform_counts', report_platform, {side} FROM {reads}
  UNION ALL SELECT 'platform_counts', 'TOTAL', {side} FROM {reads}
  UNION ALL SELECT 'archive_counts', substr(experiment_accession, 1, 3), {side} FROM {reads}"""

INCREMENTAL_REPORT_UPDATE_SQL = (
    with_ctes(
        CLEANED_READS_CTE,
        CLEANED_READS_CTE.replace("cleaned_reads", "later_reads").replace("FROM read_runs", "FROM read_runs_later"),
    )
    + f""", items AS (
  {_ITEMS.format(reads='cleaned_reads', side=0)}
  UNION ALL {_ITEMS.format(reads='later_reads', side=1)}
  UNION ALL SELECT 'platform_counts', unnest(['TOTAL', 'ILLUMINA', 'OXFORD_NANOPORE', 'OTHER']), NULL),
moved AS (
  SELECT dataset, item, count(*) FILTER (WHERE side = 0) AS previous_count, count(*) FILTER (WHERE side = 1) AS count
  FROM items GROUP BY ALL)
SELECT *, {percent_sql('count', 'previous_count', 100)} AS pct_increase FROM moved"""
)
