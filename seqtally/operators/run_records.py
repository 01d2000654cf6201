"""What several sources say about the same run: disagreements, countries to fill in, and one trusted row.

Each source is reduced to the values that are compared. A run's values meet in
one aggregate that is combined before the shuffle, so a run with very many
rows reaches it as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import accession_prefix, iso_day
from seqtally.operators.cleaning import drop_header_rows, fill_text, history_as_analyses
from seqtally.operators.geo import LOOKUP_CTES, CountryDimension, coded_sql, with_code
from seqtally.operators.sqltext import MERGED_ANALYSES_CTE, day_sql
from seqtally.session import fresh_folder
from seqtally.sources import files
from seqtally.sources.json_pages import METADATA_PAGE_HARVEST_SQL, metadata_page_rows

COMPARED = ("country", "platform", "first_public")


def _records(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Rows of (run, sample, country, platform, first_public) per source, header rows dropped.

    Repeats in the fresh analyses stay: no result here depends on them.
    """
    reads = fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS)
    history = history_as_analyses(tables.load(spark, folder, tables.ANALYSED_HISTORY))
    fresh = fill_text(tables.load(spark, folder, tables.ANALYSED_RUNS), tables.ANALYSIS_COLUMNS)
    sources = {
        "archive": reads.select(
            F.col("run_accession").alias("run"),
            F.col("sample_accession").alias("sample"),
            "country",
            F.col("instrument_platform").alias("platform"),
            "first_public",
        ),
        "analyses": history.unionByName(fresh).select(
            F.col("run_id").alias("run"), F.lit("").alias("sample"), "country", "platform", "first_public"
        ),
        "feed": metadata_page_rows(spark, folder).select(
            F.col("run_id").alias("run"),
            F.col("sample_accession").alias("sample"),
            "country",
            F.col("instrument_platform").alias("platform"),
            "first_public",
        ),
    }
    return {name: drop_header_rows(rows) for name, rows in sources.items()}


def run_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the sources that know it and the fields on which its rows disagree."""
    sources = _records(spark, folder)
    rows = None
    for name, records in sources.items():
        named = records.where("run <> ''").withColumn("source", F.lit(name))
        rows = named if rows is None else rows.unionByName(named)
    values = with_code(rows, CountryDimension.load(spark, folder).spelling_codes(rows)).select(
        "run",
        "source",
        F.col("code").alias("country"),
        F.when(F.col("platform") != "", F.col("platform")).alias("platform"),
        iso_day("first_public").alias("first_public"),
    )
    # Two different values exist exactly when the least and the greatest differ.
    runs = values.groupBy("run").agg(
        *[F.bool_or(F.col("source") == name).alias(f"in_{name}") for name in sources],
        *[(F.min(c) != F.max(c)).alias(c) for c in COMPARED],
    )
    return runs.select(
        F.col("run").alias("run_accession"),
        *[f"in_{name}" for name in sources],
        F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in COMPARED])).alias("conflicts"),
    )


def _recovered(records: dict[str, DataFrame], codes: DataFrame) -> DataFrame:
    """(run_accession, candidates, recovered_code) of the read runs without a code of their own."""
    # The reads are used once: all that follows needs only the codes of each run and sample.
    pairs = with_code(records["archive"], codes).groupBy("run", "sample").agg(F.collect_set("code").alias("codes"))
    pairs = files.stored(pairs, "run_codes")
    # One row per sample holds its codes (at most one per country), however many runs share it.
    of_samples = (
        pairs.where("sample <> '' AND size(codes) > 0")
        .select("sample", F.explode("codes").alias("code"))
        .groupBy("sample")
        .agg(F.collect_set("code").alias("codes"))
    )
    uncoded = pairs.where("size(codes) = 0").select("run", "sample")
    others = records["analyses"].select("run", "country").unionByName(records["feed"].select("run", "country")).where("run <> ''")
    evidence = (
        pairs.select("run", F.lit(True).alias("is_read"), (F.size("codes") > 0).alias("placed"), F.lit(None).cast("string").alias("code"))
        .unionByName(uncoded.join(of_samples, "sample").select("run", F.explode("codes").alias("code")), allowMissingColumns=True)
        .unionByName(with_code(others, codes, "inner").select("run", "code"), allowMissingColumns=True)
    )
    runs = evidence.groupBy("run").agg(
        F.bool_or("is_read").alias("is_read"), F.bool_or("placed").alias("placed"), F.array_sort(F.collect_set("code")).alias("candidates")
    )
    return runs.where("is_read AND NOT placed").select(
        F.col("run").alias("run_accession"),
        "candidates",
        F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("recovered_code"),
    )


def missing_country_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Country codes for the read runs without one, from other records of the run or its samples."""
    records = _records(spark, folder)
    return _recovered(records, CountryDimension.load(spark, folder).spelling_codes(*records.values()))


def run_catalogue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per archived run with typed dates, ISO country and analysis state, saved in ``out_dir`` and opened.

    A value on which the run's rows disagree is NULL. A run whose own rows name no country gets
    the recovered one. Everything that is known about a run meets in one aggregate.
    """
    records = _records(spark, folder)
    dim = CountryDimension.load(spark, folder)
    codes = dim.spelling_codes(*records.values())
    reads = drop_header_rows(fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS))
    text = lambda column: F.when(F.col(column) != "", F.col(column))
    prefix = accession_prefix("experiment_accession")
    values = {
        "sample_accession": text("sample_accession"),
        "archive": F.when(prefix != "", prefix),
        "instrument_platform": text("instrument_platform"),
        "published": iso_day("first_public"),
        "collected": iso_day("collection_date"),
        "own_code": F.col("code"),
    }
    history = history_as_analyses(tables.load(spark, folder, tables.ANALYSED_HISTORY)).select("run_id", "country", "snapshot_date")
    fresh = fill_text(tables.load(spark, folder, tables.ANALYSED_RUNS), ("run_id", "country", "snapshot_date"))
    facts = (
        with_code(reads, codes)
        .select("run_accession", F.lit(True).alias("is_read"), *[value.alias(name) for name, value in values.items()])
        .unionByName(
            drop_header_rows(history.unionByName(fresh)).select(
                F.col("run_id").alias("run_accession"), F.lit(True).alias("analysed"), iso_day("snapshot_date").alias("snapshot")
            ),
            allowMissingColumns=True,
        )
        .unionByName(_recovered(records, codes).select("run_accession", "recovered_code"), allowMissingColumns=True)
    )
    runs = facts.groupBy("run_accession").agg(
        F.bool_or("is_read").alias("is_read"),
        *[F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in values],
        F.coalesce(F.bool_or("analysed"), F.lit(False)).alias("analysed"),
        F.min("snapshot").alias("first_analysed"),
        F.max("recovered_code").alias("recovered_code"),
    )
    runs = runs.where("is_read").withColumn("country_code", F.coalesce("own_code", "recovered_code"))
    catalogue = dim.describe(runs).select(
        "run_accession", "sample_accession", "archive", "instrument_platform", "published", "collected",
        "country_code", "continent", "analysed", "first_analysed",
    )
    path = out_dir or fresh_folder(spark, "run_catalogue")
    files.write_counted(catalogue, path)
    return spark.read.schema(catalogue.schema).parquet(path)


# -- check SQL -------------------------------------------------------------------


def _one(expression: str) -> str:
    return f"CASE WHEN min({expression}) = max({expression}) THEN min({expression}) END"


RUN_CATALOGUE_SQL = f"""WITH {MERGED_ANALYSES_CTE},
{LOOKUP_CTES},
feed AS ({METADATA_PAGE_HARVEST_SQL}),
reads AS (SELECT * REPLACE (coalesce(sample_accession, '') AS sample_accession) FROM read_runs WHERE coalesce(country, '') <> 'country'),
{coded_sql('coded_reads', 'reads')},
{coded_sql('coded_analyses', 'merged_analyses')},
{coded_sql('coded_feed', 'feed')},
unplaced AS (SELECT run_accession FROM coded_reads GROUP BY ALL HAVING count(code) = 0),
candidates AS (
  SELECT run_accession, code FROM unplaced u JOIN coded_analyses a ON a.run_id = u.run_accession AND a.run_id <> ''
  UNION SELECT run_accession, code FROM unplaced u JOIN coded_feed f ON f.run_id = u.run_accession AND f.run_id <> '' AND f.country <> 'country'
  UNION SELECT u.run_accession, s.code FROM unplaced u JOIN coded_reads r USING (run_accession)
        JOIN coded_reads s ON s.sample_accession = r.sample_accession AND s.sample_accession <> ''),
recovered AS (SELECT run_accession, min(code) AS code FROM candidates GROUP BY ALL HAVING count(DISTINCT code) = 1),
runs AS (
  SELECT run_accession, {_one("nullif(sample_accession, '')")} AS sample_accession,
         {_one("nullif(substr(experiment_accession, 1, 3), '')")} AS archive,
         {_one("nullif(instrument_platform, '')")} AS instrument_platform,
         {_one(day_sql('first_public'))} AS published, {_one(day_sql('collection_date'))} AS collected, {_one('code')} AS code
  FROM coded_reads GROUP BY run_accession),
analysed AS (SELECT run_id, min({day_sql('snapshot_date')}) AS first_analysed FROM merged_analyses GROUP BY run_id)
SELECT r.run_accession, r.sample_accession, r.archive, r.instrument_platform, r.published, r.collected,
       coalesce(r.code, c.code) AS country_code, d.continent, a.run_id IS NOT NULL AS analysed, a.first_analysed
FROM runs r LEFT JOIN recovered c USING (run_accession) LEFT JOIN analysed a ON a.run_id = r.run_accession
LEFT JOIN country_codes d ON d.alpha_3 = coalesce(r.code, c.code)"""
