"""Headline figures of the report and their wording.

``summary_row`` computes every figure in one global aggregate over the union
of two narrow projections (cleaned reads, merged analyses), so each input is
scanned once and no two single-row results have to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally.functions import accession_prefix, count_rows, is_reported_country, iso_day, percent
from seqtally.operators.cleaning import merged_analyses, read_runs_clean
from seqtally.operators.read_counts import EUROPEAN_ARCHIVE, OTHER_ARCHIVES, PERIOD_FROM, PERIOD_TO
from seqtally.operators.runs import ONT
from seqtally.operators.sqltext import CLEANED_READS_CTE, MERGED_ANALYSES_CTE, day_sql, percent_sql, with_ctes

SUMMARY_COLUMNS = (
    "old_count",
    "all_count",
    "pct_increase",
    "country_count",
    "analysed_count",
    "read_count",
    "data_freeze",
    "total",
    "illumina",
    "oxford_nanopore",
    "other",
    "ena_pct",
    "other_pct",
    "analyses_count",
    "min_date",
    "max_date",
)


def summary_row(
    cleaned_reads: DataFrame, analyses: DataFrame, period_from: str, period_to: str, rows_in: str | None = None
) -> DataFrame:
    """Every headline figure in one row; ``rows_in`` names the row count column of pre-counted reads."""
    reads = cleaned_reads.select(
        F.lit(True).alias("is_read"),
        F.col("country"),
        iso_day("first_public").alias("day"),
        F.col("instrument_platform").alias("platform"),
        F.col("report_platform"),
        accession_prefix("experiment_accession").alias("prefix"),
        (F.col(rows_in) if rows_in else F.lit(1)).cast("bigint").alias("n"),
    )
    analysed = analyses.select(
        F.lit(False).alias("is_read"),
        F.lit(None).cast("string").alias("country"),
        iso_day("first_public").alias("day"),
        F.col("platform"),
        F.lit(None).cast("string").alias("report_platform"),
        F.lit(None).cast("string").alias("prefix"),
        F.lit(1).cast("bigint").alias("n"),
    )
    rows = reads.unionByName(analysed)
    r, a = F.col("is_read"), ~F.col("is_read")
    lo, hi = F.lit(period_from).cast("date"), F.lit(period_to).cast("date")

    def rows_where(condition):
        return count_rows("n", condition)

    agg = rows.agg(
        rows_where(r & (F.col("day") < lo)).alias("old_count"),
        rows_where(r & (F.col("day") < hi)).alias("all_count"),
        F.count_distinct(F.when(r & is_reported_country("country"), F.col("country"))).alias("country_count"),
        rows_where(a & (F.col("platform") == ONT)).alias("analysed_count"),
        rows_where(r & (F.col("platform") == ONT)).alias("read_count"),
        F.max(F.when(r, F.col("day"))).alias("data_freeze"),
        rows_where(r).alias("total"),
        rows_where(F.col("report_platform") == "ILLUMINA").alias("illumina"),
        rows_where(F.col("report_platform") == "OXFORD_NANOPORE").alias("oxford_nanopore"),
        rows_where(F.col("report_platform") == "OTHER").alias("other"),
        rows_where(F.col("prefix").isin(*EUROPEAN_ARCHIVE)).alias("erx"),
        rows_where(F.col("prefix").isin(*OTHER_ARCHIVES)).alias("drx_srx"),
        rows_where(a).alias("analyses_count"),
        F.min(F.when(a, F.col("day"))).alias("min_date"),
        F.max(F.when(a, F.col("day"))).alias("max_date"),
    )
    agg = (
        agg.withColumn("pct_increase", percent("all_count", "old_count", offset=100))
        .withColumn("ena_pct", percent("erx", "total"))
        .withColumn("other_pct", percent("drx_srx", "total"))
    )
    return agg.select(*SUMMARY_COLUMNS)


def report_summary(
    spark: SparkSession, folder: str, period_from: str = PERIOD_FROM, period_to: str = PERIOD_TO
) -> DataFrame:
    """Every headline figure for a period, in one row, with one scan of each input."""
    return summary_row(read_runs_clean(spark, folder), merged_analyses(spark, folder), period_from, period_to)


def _text(c) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


# Section -> (label, column or columns); the text lists each figure after its label.
REPORT_FIGURES = {
    "Summary": (
        ("Reads at the start of the period", "old_count"),
        ("Reads at its end", "all_count"),
        ("Growth in percent", "pct_increase"),
        ("Nanopore runs analysed", "analysed_count"),
        ("Nanopore runs submitted", "read_count"),
    ),
    "Data mobilisation": (
        ("Latest publication day", "data_freeze"),
        ("Reporting countries", "country_count"),
        ("Runs, all platforms", "total"),
        ("Runs, Illumina", "illumina"),
        ("Runs, Oxford Nanopore", "oxford_nanopore"),
        ("Runs, other platforms", "other"),
    ),
    "Figure 1": (
        ("Received in Europe (ERX), percent", "ena_pct"),
        ("Received in America or Japan (SRX, DRX), percent", "other_pct"),
    ),
    "Figure 2": (("New runs on the map", None),),
    "Figure 3": (
        ("Analysed runs on the map", "analyses_count"),
        ("First publication day", "min_date"),
        ("Last publication day", "max_date"),
    ),
}


def report_lines(summary: DataFrame, period_from: str) -> DataFrame:
    """The five report sections as ordered (line_no, section, line) rows; counts have no separators."""
    lines = []
    for section, figures in REPORT_FIGURES.items():
        lines.append((section, F.lit(f"[{section}]")))
        for label, column in figures:
            value = _text(column) if column else F.lit(f"published after {period_from}")
            lines.append((section, F.concat(F.lit(f"{label}: "), value)))
    rows = [
        F.struct(F.lit(n).alias("line_no"), F.lit(section).alias("section"), line.alias("line"))
        for n, (section, line) in enumerate(lines, 1)
    ]
    return summary.select(F.inline(F.array(*rows)))


def report_text(
    spark: SparkSession, folder: str, period_from: str = PERIOD_FROM, period_to: str = PERIOD_TO
) -> DataFrame:
    """The headline figures worded as the five-section report text."""
    return report_lines(report_summary(spark, folder, period_from, period_to), period_from)


_DAY = day_sql("first_public")

REPORT_SUMMARY_SQL = (
    with_ctes(CLEANED_READS_CTE, MERGED_ANALYSES_CTE)
    + f""", r AS (
  SELECT count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_FROM}') AS old_count,
         count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_TO}') AS all_count,
         count(DISTINCT country) FILTER (WHERE country NOT IN ('not collected', '')) AS country_count,
         count(*) FILTER (WHERE instrument_platform = '{ONT}') AS read_count,
         max({_DAY}) AS data_freeze,
         count(*) AS total,
         count(*) FILTER (WHERE report_platform = 'ILLUMINA') AS illumina,
         count(*) FILTER (WHERE report_platform = 'OXFORD_NANOPORE') AS oxford_nanopore,
         count(*) FILTER (WHERE report_platform = 'OTHER') AS other,
         count(*) FILTER (WHERE substr(experiment_accession, 1, 3) = 'ERX') AS erx,
         count(*) FILTER (WHERE substr(experiment_accession, 1, 3) IN ('DRX', 'SRX')) AS drx_srx
  FROM cleaned_reads),
a AS (
  SELECT count(*) FILTER (WHERE platform = '{ONT}') AS analysed_count, count(*) AS analyses_count,
         min({_DAY}) AS min_date, max({_DAY}) AS max_date
  FROM merged_analyses)
SELECT old_count, all_count, {percent_sql('all_count', 'old_count', 100)} AS pct_increase, country_count,
       analysed_count, read_count, data_freeze, total, illumina, oxford_nanopore, other,
       {percent_sql('erx', 'total')} AS ena_pct, {percent_sql('drx_srx', 'total')} AS other_pct,
       analyses_count, min_date, max_date
FROM r, a"""
)
