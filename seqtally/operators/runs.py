"""Run-level analyses: coverage, snapshot history, duplicates and data audits.

Joins here are between large tables keyed by run accession. Each side is
first reduced by an aggregate with map-side partial aggregation, so copies of
a run (one group of copies may be a large share of all rows) collapse inside
each task before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.functions import (
    as_text,
    date_class,
    is_header_country,
    is_reported_country,
    iso_day,
    month_key,
    percent,
    strip_region,
)
from seqtally.operators.cleaning import drop_header_rows, fill_text, merged_analyses, read_runs_clean
from seqtally.operators.sqltext import (
    CLEANED_READS_CTE,
    FRESH_ANALYSES_CTE,
    MERGED_ANALYSES_CTE,
    day_sql,
    percent_sql,
    with_ctes,
)

# Order in which the state of an analysed run is chosen: latest snapshot first,
# then the greatest of these values in byte order.
LATEST_ORDER = (
    "snapshot_date",
    "first_created",
    "country",
    "platform",
    "model",
    "first_public",
    "collection_date",
)

ONT = "OXFORD_NANOPORE"


def fresh_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fresh extract with NULL as '' and header rows (run_id 'run_id') dropped."""
    fresh = fill_text(tables.load(spark, folder, tables.ANALYSED_RUNS), tables.ANALYSIS_COLUMNS)
    return fresh.where(F.col("run_id") != "run_id")


# -- coverage -------------------------------------------------------------------------------


def analysed_run_ids(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Distinct run ids of the merged analyses.

    De-duplicating the fresh extract cannot change which run ids occur, so the
    ids are taken straight from both sources (header rows dropped) and only the
    one id column is shuffled.
    """
    old = history.where(~is_header_country("country")).select(as_text("run_accession").alias("run_accession"))
    new = fresh.where(~is_header_country("country")).select(as_text("run_id").alias("run_accession"))
    return old.unionByName(new).distinct()


def coverage_by_country(cleaned_reads: DataFrame, analysed_ids: DataFrame) -> DataFrame:
    """Per reported country: distinct runs, how many of them were analysed, and the share.

    (run, country) pairs are de-duplicated with map-side partial aggregation
    before any shuffle, so copies of a run collapse inside each task; the join
    then sees at most a few rows per run.
    """
    pairs = (
        cleaned_reads.where(is_reported_country("country"))
        .select("run_accession", "country")
        .distinct()
    )
    flagged = analysed_ids.withColumn("analysed", F.lit(True))
    out = pairs.join(flagged, "run_accession", "left").groupBy("country").agg(
        F.count(F.lit(1)).alias("runs"), F.count("analysed").alias("analysed")
    )
    return out.withColumn("coverage_pct", percent("analysed", "runs"))


def analysis_coverage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    ids = analysed_run_ids(
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )
    return coverage_by_country(read_runs_clean(spark, folder), ids)


def analysed_runs_without_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Analysed run accessions that match no read run, with their analysed row counts.

    One aggregate over both sides instead of an anti-join: copies of a run
    are combined before the shuffle on either side.
    """
    analysed = merged_analyses(spark, folder).select("run_id", F.lit(1).alias("analysis_rows"), F.lit(False).alias("read"))
    reads = tables.load(spark, folder, tables.READ_RUNS).select(
        F.col("run_accession").alias("run_id"), F.lit(0).alias("analysis_rows"), F.lit(True).alias("read")
    )
    per_run = (
        analysed.unionByName(reads)
        .where(F.col("run_id") != "")
        .groupBy("run_id")
        .agg(F.sum("analysis_rows").alias("analysis_rows"), F.max("read").alias("read"))
    )
    return per_run.where(~F.col("read")).drop("read")


def platform_coverage(spark: SparkSession, folder: str, platform: str = ONT) -> DataFrame:
    """Analysed rows and read rows on one platform, counted independently in one aggregate.

    The two inputs are projected to (source, platform) and unioned, so a single
    global aggregate returns both counts without joining two one-row results.
    """
    analysed = merged_analyses(spark, folder).select(
        F.lit("analysed").alias("source"), F.col("platform")
    )
    reads = read_runs_clean(spark, folder).select(
        F.lit("read").alias("source"), F.col("instrument_platform").alias("platform")
    )
    both = analysed.unionByName(reads).where(F.col("platform") == platform)
    return both.agg(
        F.count_if(F.col("source") == "analysed").alias("analysed_count"),
        F.count_if(F.col("source") == "read").alias("read_count"),
    )


def analyses_span(spark: SparkSession, folder: str) -> DataFrame:
    """Merged analysed rows and the first and last publication day they span."""
    day = iso_day("first_public")
    return merged_analyses(spark, folder).agg(
        F.count(F.lit(1)).alias("analyses_count"),
        F.min(day).alias("min_date"),
        F.max(day).alias("max_date"),
    )


# -- snapshots -------------------------------------------------------------------------------


def latest_state(rows: DataFrame) -> DataFrame:
    """One row per run: its greatest snapshot, ties broken by the other values in byte order.

    ``max`` over a struct is associative, commutative and idempotent, so this
    one aggregate equals upserting the snapshots one at a time in date order,
    in any grouping, and re-applying a snapshot changes nothing. It is also
    partially aggregated before the shuffle.
    """
    best = rows.groupBy("run_id").agg(F.max(F.struct(*LATEST_ORDER)).alias("s"))
    return best.select("run_id", *[F.col(f"s.{c}").alias(c) for c in tables.ANALYSIS_COLUMNS[1:]])


def upsert_snapshot(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot into a table keyed by run_id, keeping each run's latest state."""
    cols = list(tables.ANALYSIS_COLUMNS)
    return latest_state(table.select(cols).unionByName(snapshot.select(cols)))


def latest_analysis_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state(fresh_rows(spark, folder))


def run_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per analysed run: rows, snapshots, first and last snapshot, country spellings.

    The distinct counts use per-run sets (bounded by the number of snapshots)
    instead of distinct aggregates, which would expand every row per distinct
    column before the shuffle.
    """
    return fresh_rows(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set("snapshot_date")).cast("bigint").alias("snapshot_count"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.size(F.collect_set("country")).cast("bigint").alias("country_versions"),
    )


def snapshot_new_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: runs present, runs seen for the first time, cumulative distinct runs."""
    per_run = fresh_rows(spark, folder).groupBy("run_id").agg(
        F.min("snapshot_date").alias("first_snapshot"),
        F.collect_set("snapshot_date").alias("snapshots"),
    )
    appearances = per_run.select(
        F.explode("snapshots").alias("snapshot_date"), "first_snapshot"
    )
    per_snapshot = appearances.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("snapshot_date") == F.col("first_snapshot")).alias("new_runs"),
    )
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_snapshot.withColumn("cumulative_runs", F.sum("new_runs").over(running))


# -- read-run quality -----------------------------------------------------------------------


def duplicate_read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run accessions exported more than once, and how many distinct versions they have.

    Counting exact versions first lets each task collapse its copies before
    the shuffle (map-side partial aggregation), so even a run copied into a
    large share of all rows reaches the second aggregate as a few version rows.
    """
    rows = fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS)
    versions = rows.where(F.col("country") != "country").groupBy(*tables.READ_COLUMNS).count()
    per_run = versions.groupBy("run_accession").agg(
        F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("versions")
    )
    return per_run.where(F.col("occurrences") > 1)


def sequence_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Assembled sequences per reported country and publication month."""
    seq = fill_text(tables.load(spark, folder, tables.SEQUENCE_RECORDS), tables.SEQUENCE_COLUMNS)
    seq = seq.where(F.col("country") != "country").withColumn("country", strip_region("country"))
    return (
        seq.where(is_reported_country("country"))
        .groupBy("country", month_key("first_public").alias("month"))
        .count()
    )


def input_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every input of the report (stray header rows are not data).

    The fresh extract is counted per distinct row, which gives its own rows and
    those it adds to the merged analyses in one scan.
    """

    def data(name: str) -> DataFrame:
        return drop_header_rows(tables.load(spark, folder, name))

    one = F.lit(1).cast("bigint")
    distinct = fill_text(data(tables.ANALYSED_RUNS), tables.ANALYSIS_COLUMNS).groupBy(*tables.ANALYSIS_COLUMNS).count()
    rows = (
        data(tables.READ_RUNS).select(one.alias(tables.READ_RUNS))
        .unionByName(
            data(tables.ANALYSED_HISTORY).select(one.alias(tables.ANALYSED_HISTORY), one.alias("merged_analyses")),
            allowMissingColumns=True,
        )
        .unionByName(
            distinct.select(F.col("count").alias(tables.ANALYSED_RUNS), one.alias("merged_analyses")),
            allowMissingColumns=True,
        )
    )
    totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in rows.columns])
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("dataset"), F.col(c).alias("row_count")) for c in rows.columns]))
    )


DATED_TABLES = (
    tables.READ_RUNS,
    tables.ANALYSED_RUNS,
    tables.ANALYSED_HISTORY,
    tables.SEQUENCE_RECORDS,
)


def date_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts ('day', 'month', 'year', 'blank', 'other') of every date value."""
    values = None
    for name in DATED_TABLES:
        df = tables.load(spark, folder, name).select(
            F.lit(name).alias("dataset"),
            F.inline(
                F.array(
                    F.struct(F.lit("first_public").alias("column_name"), F.col("first_public").alias("value")),
                    F.struct(F.lit("collection_date").alias("column_name"), F.col("collection_date").alias("value")),
                )
            ),
        )
        values = df if values is None else values.unionByName(df)
    return values.groupBy("dataset", "column_name", date_class("value").alias("date_class")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# -- check SQL -----------------------------------------------------------------------------

_DAY = day_sql("first_public")

ANALYSIS_COVERAGE_BY_COUNTRY_SQL = (
    with_ctes(CLEANED_READS_CTE, MERGED_ANALYSES_CTE)
    + f"""SELECT country, runs, analysed, {percent_sql('analysed', 'runs')} AS coverage_pct FROM (
  SELECT r.country, count(*) AS runs, count(a.run_id) AS analysed
  FROM (SELECT DISTINCT country, run_accession FROM cleaned_reads WHERE country NOT IN ('not collected', '')) r
  LEFT JOIN (SELECT DISTINCT run_id FROM merged_analyses) a ON a.run_id = r.run_accession
  GROUP BY r.country) c"""
)

ANALYSED_RUNS_WITHOUT_READS_SQL = (
    with_ctes(MERGED_ANALYSES_CTE)
    + """SELECT run_id, count(*) AS analysis_rows FROM merged_analyses
WHERE run_id <> '' AND run_id NOT IN (SELECT run_accession FROM read_runs)
GROUP BY run_id"""
)

PLATFORM_COVERAGE_SQL = (
    with_ctes(CLEANED_READS_CTE, MERGED_ANALYSES_CTE)
    + f"""SELECT (SELECT count(*) FROM merged_analyses WHERE platform = '{ONT}') AS analysed_count,
       (SELECT count(*) FROM cleaned_reads WHERE instrument_platform = '{ONT}') AS read_count"""
)

ANALYSES_SPAN_SQL = (
    with_ctes(MERGED_ANALYSES_CTE)
    + f"SELECT count(*) AS analyses_count, min({_DAY}) AS min_date, max({_DAY}) AS max_date FROM merged_analyses"
)

LATEST_ANALYSIS_PER_RUN_SQL = (
    with_ctes(FRESH_ANALYSES_CTE)
    + """SELECT run_id, platform, model, country, first_public, first_created, collection_date, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY snapshot_date DESC, first_created DESC, country DESC,
         platform DESC, model DESC, first_public DESC, collection_date DESC) AS rk
  FROM fresh_analyses) r WHERE rk = 1"""
)

RUN_SNAPSHOT_HISTORY_SQL = (
    with_ctes(FRESH_ANALYSES_CTE)
    + """SELECT run_id, count(*) AS row_count, count(DISTINCT snapshot_date) AS snapshot_count,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT country) AS country_versions
FROM fresh_analyses GROUP BY run_id"""
)

SNAPSHOT_NEW_RUNS_SQL = (
    with_ctes(FRESH_ANALYSES_CTE)
    + """, pairs AS (SELECT DISTINCT run_id, snapshot_date FROM fresh_analyses),
firsts AS (SELECT run_id, min(snapshot_date) AS first_snapshot FROM pairs GROUP BY run_id),
per AS (SELECT p.snapshot_date, count(*) AS runs, count(*) FILTER (WHERE p.snapshot_date = f.first_snapshot) AS new_runs
        FROM pairs p JOIN firsts f USING (run_id) GROUP BY p.snapshot_date)
SELECT snapshot_date, runs, new_runs,
       CAST(sum(new_runs) OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_runs
FROM per"""
)

_READ_COLS = ", ".join(tables.READ_COLUMNS)
_FILLED_READS = ", ".join(f"coalesce({c}, '') AS {c}" for c in tables.READ_COLUMNS)

DUPLICATE_READ_RUNS_SQL = f"""WITH r AS (SELECT {_FILLED_READS} FROM read_runs WHERE coalesce(country, '') <> 'country'),
v AS (SELECT {_READ_COLS}, count(*) AS n FROM r GROUP BY {_READ_COLS})
SELECT run_accession, CAST(sum(n) AS BIGINT) AS occurrences, count(*) AS versions
FROM v GROUP BY run_accession HAVING sum(n) > 1"""

SEQUENCE_MONTHLY_COUNTS_SQL = """SELECT split_part(coalesce(country, ''), ':', 1) AS country,
       substr(coalesce(first_public, ''), 1, 7) AS month, count(*) AS count
FROM sequence_records
WHERE coalesce(country, '') <> 'country'
  AND split_part(coalesce(country, ''), ':', 1) NOT IN ('not collected', '')
GROUP BY 1, 2"""

INPUT_ROW_COUNTS_SQL = (
    with_ctes(MERGED_ANALYSES_CTE)
    + """SELECT 'read_runs' AS dataset, count(*) AS row_count FROM read_runs WHERE country IS DISTINCT FROM 'country'
UNION ALL SELECT 'analysed_runs', count(*) FROM analysed_runs WHERE country IS DISTINCT FROM 'country'
UNION ALL SELECT 'analysed_history', count(*) FROM analysed_history WHERE country IS DISTINCT FROM 'country'
UNION ALL SELECT 'merged_analyses', count(*) FROM merged_analyses"""
)

_CLASS = """CASE WHEN value IS NULL OR value = '' THEN 'blank'
            WHEN {day} IS NOT NULL THEN 'day'
            WHEN regexp_full_match(value, '[0-9]{{4}}-[0-9]{{2}}') THEN 'month'
            WHEN regexp_full_match(value, '[0-9]{{4}}') THEN 'year'
            ELSE 'other' END""".format(day=day_sql("value"))

DATE_QUALITY_AUDIT_SQL = (
    "WITH v AS ("
    + "\n  UNION ALL ".join(
        f"SELECT '{t}' AS dataset, 'first_public' AS column_name, first_public AS value FROM {t}"
        f" UNION ALL SELECT '{t}', 'collection_date', collection_date FROM {t}"
        for t in DATED_TABLES
    )
    + f")\nSELECT dataset, column_name, {_CLASS} AS date_class, count(*) AS row_count FROM v GROUP BY 1, 2, 3"
)
