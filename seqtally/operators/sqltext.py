"""Check SQL fragments (DuckDB dialect) that state what the queries return.

Each query module keeps its own check SQL as a constant beside its code;
these fragments are the shared pieces: the cleaned read runs, the merged
analyses and the day/rounding/label expressions. The SQL is used by tests to
check the Spark plans against an independent engine over the same tables.
"""

from __future__ import annotations


def day_sql(expr: str) -> str:
    """A real YYYY-MM-DD day at the start of the text (alone or before ' '/'T'), else NULL."""
    return (
        "TRY_CAST(NULLIF(regexp_extract("
        f"{expr}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:$|[ T])', 1), '') AS DATE)"
    )


def round1_sql(expr: str) -> str:
    """One decimal, half to even on the exact double value."""
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"


def percent_sql(num: str, den: str, offset: int = 0) -> str:
    tail = f" - {offset}" if offset else ""
    return round1_sql(
        f"CASE WHEN {den} = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100{tail} END"
    )


def thousands_sql(expr: str) -> str:
    return f"format('{{:,}}', {expr})"


def strip_sql(expr: str) -> str:
    return f"split_part({expr}, ':', 1)"


READ_COLUMNS_SQL = (
    "run_accession, experiment_accession, collection_date, instrument_platform, "
    "instrument_model, sample_accession, first_public, country"
)

# Read runs with NULL as '', stray header rows dropped, region stripped, platform bucket added.
CLEANED_READS_CTE = """cleaned_reads AS (
  SELECT coalesce(run_accession, '') AS run_accession,
         coalesce(experiment_accession, '') AS experiment_accession,
         coalesce(collection_date, '') AS collection_date,
         coalesce(instrument_platform, '') AS instrument_platform,
         coalesce(instrument_model, '') AS instrument_model,
         coalesce(sample_accession, '') AS sample_accession,
         coalesce(first_public, '') AS first_public,
         split_part(coalesce(country, ''), ':', 1) AS country,
         CASE WHEN instrument_platform IN ('ILLUMINA', 'OXFORD_NANOPORE')
              THEN instrument_platform ELSE 'OTHER' END AS report_platform
  FROM read_runs
  WHERE coalesce(country, '') <> 'country'
)"""

# Every history row mapped by name, plus each distinct fresh row; stray headers dropped.
MERGED_ANALYSES_CTE = """merged_analyses AS (
  SELECT coalesce(run_accession, '') AS run_id,
         coalesce(instrument_platform, '') AS platform,
         coalesce(instrument_model, '') AS model,
         coalesce(country, '') AS country,
         coalesce(first_public, '') AS first_public,
         '' AS first_created,
         coalesce(collection_date, '') AS collection_date,
         '' AS snapshot_date
  FROM analysed_history
  WHERE coalesce(country, '') <> 'country'
  UNION ALL
  SELECT DISTINCT coalesce(run_id, '') AS run_id,
         coalesce(platform, '') AS platform,
         coalesce(model, '') AS model,
         coalesce(country, '') AS country,
         coalesce(first_public, '') AS first_public,
         coalesce(first_created, '') AS first_created,
         coalesce(collection_date, '') AS collection_date,
         coalesce(snapshot_date, '') AS snapshot_date
  FROM analysed_runs
  WHERE coalesce(country, '') <> 'country'
)"""

# The fresh extract with NULL as '' and stray header rows (run_id 'run_id') dropped.
FRESH_ANALYSES_CTE = """fresh_analyses AS (
  SELECT coalesce(run_id, '') AS run_id,
         coalesce(platform, '') AS platform,
         coalesce(model, '') AS model,
         coalesce(country, '') AS country,
         coalesce(first_public, '') AS first_public,
         coalesce(first_created, '') AS first_created,
         coalesce(collection_date, '') AS collection_date,
         coalesce(snapshot_date, '') AS snapshot_date
  FROM analysed_runs
  WHERE coalesce(run_id, '') <> 'run_id'
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
