"""Input tables of the report and their column layouts.

Every metadata column is text exactly as exported. Tables are Parquet files
named after the table inside one folder (``<folder>/<name>.parquet``); the
folder is always an argument.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Column order of a read-run export (archive search result, one row per run).
READ_COLUMNS = (
    "run_accession",
    "experiment_accession",
    "collection_date",
    "instrument_platform",
    "instrument_model",
    "sample_accession",
    "first_public",
    "country",
)

# Column order of the analysed-run extract (current eight-column layout).
ANALYSIS_COLUMNS = (
    "run_id",
    "platform",
    "model",
    "country",
    "first_public",
    "first_created",
    "collection_date",
    "snapshot_date",
)

# Column order of the historical analysed-run file (older seven-column layout).
HISTORY_COLUMNS = (
    "run_accession",
    "sample_accession",
    "instrument_platform",
    "instrument_model",
    "first_public",
    "country",
    "collection_date",
)

# Column order of the assembled-sequence export used for maps.
SEQUENCE_COLUMNS = ("accession", "country", "collection_date", "first_public")

READ_RUNS = "read_runs"
READ_RUNS_LATER = "read_runs_later"
ANALYSED_RUNS = "analysed_runs"
ANALYSED_HISTORY = "analysed_history"
SEQUENCE_RECORDS = "sequence_records"
METADATA_PAGES = "metadata_pages"
EXPORT_LINES = "export_lines"
COUNTRY_CODES = "country_codes"



def _text(columns) -> str:
    return ", ".join(f"{c} string" for c in columns)


# Declared schemas of the inputs: reads never infer a schema from file footers,
# and a file with other physical types fails loudly instead of changing a result.
SCHEMAS = {
    READ_RUNS: _text(READ_COLUMNS),
    READ_RUNS_LATER: _text(READ_COLUMNS),
    ANALYSED_RUNS: _text(ANALYSIS_COLUMNS),
    ANALYSED_HISTORY: _text(HISTORY_COLUMNS),
    SEQUENCE_RECORDS: _text(SEQUENCE_COLUMNS),
    METADATA_PAGES: "fetch_id bigint, skip bigint, page_limit int, http_status int, fetched_at timestamp, body string",
    EXPORT_LINES: "line_id bigint, file_name string, line_no bigint, line string",
    COUNTRY_CODES: "alpha_2 string, alpha_3 string, name string, common_name string, continent string",
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Catalyst prunes columns and pushes filters into the scan; tables without a
    declared schema are read with the schema of their files.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def load_catalog_table(spark: SparkSession, table: str, columns) -> DataFrame:
    """Read the named columns of a table registered in the session catalog (a warehouse extract)."""
    return spark.table(table).select(*columns)
