"""Figures at every analysis snapshot, read off running totals over calendar days.

All rows are first counted per day. The windows without a partition key run
above these counts, so they hold one row per calendar day, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.functions import accession_prefix, is_reported_country, iso_day, percent
from seqtally.operators.cleaning import clean_read_rows, distinct_analysis_rows, drop_header_rows, history_as_analyses
from seqtally.operators.read_counts import EUROPEAN_ARCHIVE, OTHER_ARCHIVES
from seqtally.operators.runs import ONT
from seqtally.operators.sqltext import CLEANED_READS_CTE, MERGED_ANALYSES_CTE, day_sql, percent_sql, with_ctes

# History rows are older than every snapshot; days after every snapshot.
BEFORE_ALL = "0001-01-01"
NEVER = "9999-12-31"


def _snapshots(fresh: DataFrame) -> DataFrame:
    day = iso_day("snapshot_date")
    return fresh.where(day.isNotNull()).select(day.alias("day"), F.lit(True).alias("snapshot")).distinct()


def _until(order: str = "day"):
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def backlog(reads: DataFrame, history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per snapshot: published runs, how many were analysed by then, and how long the others had waited."""
    reads, history, fresh = [drop_header_rows(df) for df in (reads, history, fresh)]
    no_day = F.lit(None).cast("date")
    marks = (
        reads.select("run_accession", iso_day("first_public").alias("published"), no_day.alias("analysed"))
        .unionByName(history.select("run_accession", no_day.alias("published"), F.lit(BEFORE_ALL).cast("date").alias("analysed")))
        .unionByName(
            fresh.select(
                F.col("run_id").alias("run_accession"), no_day.alias("published"), iso_day("snapshot_date").alias("analysed")
            )
        )
    )
    runs = marks.groupBy("run_accession").agg(F.min("published").alias("published"), F.min("analysed").alias("analysed"))
    per_days = runs.where("published IS NOT NULL").groupBy("published", "analysed").count()

    # A publication day has waiting runs until the last of them is analysed. The oldest
    # such day changes only where a later day's runs wait longer than all before them.
    waits = per_days.groupBy("published").agg(
        F.max(F.coalesce("analysed", F.lit(NEVER).cast("date"))).alias("until")
    )
    earlier = Window.orderBy("published").rowsBetween(Window.unboundedPreceding, -1)
    waits = waits.withColumn("others_until", F.max("until").over(earlier))
    oldest = waits.where("others_until IS NULL OR until > others_until").select(
        F.greatest("others_until", "published").alias("day"), F.col("published").alias("oldest")
    )

    day_sum = F.col("count") * F.unix_date("published")
    events = (
        per_days.select(F.col("published").alias("day"), F.col("count").alias("published"), day_sum.alias("published_days"))
        .unionByName(
            per_days.where("analysed IS NOT NULL").select(
                F.greatest("published", "analysed").alias("day"),
                F.col("count").alias("analysed"),
                day_sum.alias("analysed_days"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(oldest, allowMissingColumns=True)
        .unionByName(_snapshots(fresh), allowMissingColumns=True)
    )
    sums = ("published", "published_days", "analysed", "analysed_days")
    per_day = events.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("oldest").alias("oldest"), F.max("snapshot").alias("snapshot")
    )
    state = per_day.select(
        "day",
        "snapshot",
        *[F.coalesce(F.sum(c).over(_until()), F.lit(0)).alias(c) for c in sums],
        F.last("oldest", ignorenulls=True).over(_until()).alias("oldest"),
    ).where("snapshot")
    waiting = F.col("published") - F.col("analysed")
    waited = F.unix_date("day") * waiting - (F.col("published_days") - F.col("analysed_days"))
    return state.select(
        F.col("day").alias("snapshot_date"),
        "published",
        "analysed",
        waiting.alias("waiting"),
        F.when(waiting > 0, F.col("oldest")).alias("oldest_waiting"),
        F.when(waiting > 0, waited / waiting).alias("mean_wait_days"),
    )


def analysis_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Published, analysed and waiting read runs at each analysis snapshot."""
    return backlog(
        tables.load(spark, folder, tables.READ_RUNS),
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )


def period_figures(reads: DataFrame, history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Headline figures of every period between two snapshots, as they stood at the period's end.

    Reads count from the day after their publication and analyses from their
    snapshot on. A country counts from its first dated read.
    """
    prefix = accession_prefix("experiment_accession")
    per_country = (
        clean_read_rows(reads)
        .withColumn("data_freeze", iso_day("first_public"))
        .where("data_freeze IS NOT NULL")
        .groupBy("country", "data_freeze")
        .agg(
            F.count(F.lit(1)).alias("all_count"),
            F.count_if(F.col("report_platform") == "ILLUMINA").alias("illumina"),
            F.count_if(F.col("report_platform") == "OXFORD_NANOPORE").alias("oxford_nanopore"),
            F.count_if(F.col("report_platform") == "OTHER").alias("other"),
            F.count_if(prefix.isin(*EUROPEAN_ARCHIVE)).alias("erx"),
            F.count_if(prefix.isin(*OTHER_ARCHIVES)).alias("drx_srx"),
        )
    )
    first = F.row_number().over(Window.partitionBy("country").orderBy("data_freeze")) == 1
    published = per_country.withColumn(
        "country_count", (first & is_reported_country("country")).cast("bigint")
    ).select(F.date_add("data_freeze", 1).alias("day"), "*").drop("country")

    old = history_as_analyses(drop_header_rows(history)).withColumn("day", F.lit(BEFORE_ALL).cast("date"))
    new = distinct_analysis_rows(drop_header_rows(fresh)).withColumn("day", iso_day("snapshot_date"))
    first_public = iso_day("first_public")
    analysed = (
        old.unionByName(new)
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(
            F.count_if(F.col("platform") == ONT).alias("analysed_count"),
            F.count(F.lit(1)).alias("analyses_count"),
            F.min(first_public).alias("min_date"),
            F.max(first_public).alias("max_date"),
        )
    )

    sums = ("all_count", "country_count", "illumina", "oxford_nanopore", "other", "erx", "drx_srx",
            "analysed_count", "analyses_count")
    figures = {c: F.sum for c in sums} | {"data_freeze": F.max, "min_date": F.min, "max_date": F.max}
    events = published.unionByName(analysed, allowMissingColumns=True).unionByName(
        _snapshots(drop_header_rows(fresh)), allowMissingColumns=True
    )
    per_day = events.groupBy("day").agg(
        *[total(c).alias(c) for c, total in figures.items()], F.max("snapshot").alias("snapshot")
    )
    state = per_day.select(
        "day", "snapshot", *[total(c).over(_until()).alias(c) for c, total in figures.items()]
    ).where("snapshot").fillna(0, list(sums))
    before = Window.orderBy("day")
    periods = state.withColumn("period_from", F.lag("day").over(before)).withColumn(
        "old_count", F.lag("all_count").over(before)
    )
    return periods.where("period_from IS NOT NULL").select(
        "period_from",
        F.col("day").alias("period_to"),
        "old_count",
        "all_count",
        percent("all_count", "old_count", offset=100).alias("pct_increase"),
        "country_count",
        "data_freeze",
        "illumina",
        "oxford_nanopore",
        "other",
        percent("erx", "all_count").alias("ena_pct"),
        percent("drx_srx", "all_count").alias("other_pct"),
        "analysed_count",
        "analyses_count",
        "min_date",
        "max_date",
    )


def report_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures of every past report period, under today's rules."""
    return period_figures(
        tables.load(spark, folder, tables.READ_RUNS),
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )


_PUBLISHED, _SNAPSHOT = day_sql("first_public"), day_sql("snapshot_date")

ANALYSIS_BACKLOG_SQL = f"""WITH snapshots AS (
  SELECT DISTINCT {_SNAPSHOT} AS s FROM analysed_runs
  WHERE country IS DISTINCT FROM 'country' AND {_SNAPSHOT} IS NOT NULL),
published AS (
  SELECT run_accession AS run, min({_PUBLISHED}) AS p FROM read_runs
  WHERE country IS DISTINCT FROM 'country' GROUP BY 1 HAVING p IS NOT NULL),
analysed AS (
  SELECT run, min(a) AS a FROM (
    SELECT run_accession AS run, DATE '{BEFORE_ALL}' AS a FROM analysed_history WHERE country IS DISTINCT FROM 'country'
    UNION ALL SELECT run_id, {_SNAPSHOT} FROM analysed_runs WHERE country IS DISTINCT FROM 'country') m
  GROUP BY 1),
runs AS (SELECT p, a FROM published LEFT JOIN analysed USING (run))
SELECT s AS snapshot_date, count(p) AS published, count(p) FILTER (WHERE a <= s) AS analysed,
       count(p) FILTER (WHERE a IS NULL OR a > s) AS waiting,
       min(p) FILTER (WHERE a IS NULL OR a > s) AS oldest_waiting,
       avg(s - p) FILTER (WHERE a IS NULL OR a > s) AS mean_wait_days
FROM snapshots LEFT JOIN runs ON p <= s GROUP BY s"""

REPORT_HISTORY_BACKFILL_SQL = (
    with_ctes(CLEANED_READS_CTE, MERGED_ANALYSES_CTE)
    + f""", snapshots AS (
  SELECT DISTINCT {_SNAPSHOT} AS s FROM analysed_runs
  WHERE country IS DISTINCT FROM 'country' AND {_SNAPSHOT} IS NOT NULL),
periods AS (SELECT * FROM (SELECT lag(s) OVER (ORDER BY s) AS f, s AS t FROM snapshots) x WHERE f IS NOT NULL),
r AS (
  SELECT t, count(d) FILTER (WHERE d < f) AS old_count, count(d) AS all_count,
         count(DISTINCT country) FILTER (WHERE country NOT IN ('not collected', '')) AS country_count,
         max(d) AS data_freeze,
         count(d) FILTER (WHERE report_platform = 'ILLUMINA') AS illumina,
         count(d) FILTER (WHERE report_platform = 'OXFORD_NANOPORE') AS oxford_nanopore,
         count(d) FILTER (WHERE report_platform = 'OTHER') AS other,
         count(d) FILTER (WHERE substr(experiment_accession, 1, 3) = 'ERX') AS erx,
         count(d) FILTER (WHERE substr(experiment_accession, 1, 3) IN ('DRX', 'SRX')) AS drx_srx
  FROM periods LEFT JOIN (SELECT *, {_PUBLISHED} AS d FROM cleaned_reads) c ON d < t GROUP BY t),
a AS (
  SELECT t, count(run_id) FILTER (WHERE platform = '{ONT}') AS analysed_count, count(run_id) AS analyses_count,
         min({_PUBLISHED}) AS min_date, max({_PUBLISHED}) AS max_date
  FROM periods LEFT JOIN (
    SELECT *, CASE WHEN source = 'history' THEN DATE '{BEFORE_ALL}' ELSE {_SNAPSHOT} END AS d FROM (
      SELECT *, CASE WHEN snapshot_date = '' AND first_created = '' THEN 'history' END AS source
      FROM merged_analyses) m) c ON d <= t GROUP BY t)
SELECT f AS period_from, t AS period_to, old_count, all_count,
       {percent_sql('all_count', 'old_count', 100)} AS pct_increase, country_count, data_freeze,
       illumina, oxford_nanopore, other, {percent_sql('erx', 'all_count')} AS ena_pct,
       {percent_sql('drx_srx', 'all_count')} AS other_pct, analysed_count, analyses_count, min_date, max_date
FROM periods JOIN r USING (t) JOIN a USING (t)"""
)
