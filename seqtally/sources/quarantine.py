"""Landed lines checked before use: sound rows are saved, damaged lines set aside with a reason."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import as_text
from seqtally.session import fresh_folder
from seqtally.sources import files
from seqtally.sources.export_lines import (
    ANALYSIS_EXTRACT_SCHEMA,
    CSV_OPTIONS,
    READ_EXPORT_SCHEMA,
    TSV_OPTIONS,
    files_ending,
    without_cr,
)

log = logging.getLogger("seqtally.quarantine")

FIELDS = 8
# A field in quotes ends at a quote before the next comma or the line's end; '""' inside is one quote.
# Repeated parts never give back what they matched, so long lines need no deep stack.
_QUOTED = r'"(?:[^"]++|"")*+"(?=,|\z)'
_PLAIN = r'(?!")[^,]*+'
SOUND_CSV = rf"\A(?:{_QUOTED}|{_PLAIN})(?:,(?:{_QUOTED}|{_PLAIN}))*+\z"


def _csv_fields(line: Column) -> Column:
    """Number of fields of a line with sound quotes: the commas outside quoted fields, plus one."""
    return F.regexp_count(F.regexp_replace(line, rf"(?<=\A|,){_QUOTED}", ""), F.lit(",")) + 1


def _judged(lines: DataFrame, schema, options: dict, bad_quote: Column, fields: Column) -> DataFrame:
    """``lines`` without headers, plus ``row`` (the parsed fields) and ``reason`` (NULL for sound lines)."""
    text = F.col("text")
    parsed = lines.withColumn("text", without_cr(F.col("line"))).withColumn("row", F.from_csv(text, schema.simpleString(), options))
    country, first = as_text(F.col("row.country")), as_text(F.col("row")[schema[0].name])
    reason = (
        F.when(bad_quote, "bad quote")
        .when(fields < FIELDS, "too few fields")
        .when(fields > FIELDS, "too many fields")
        .when(first == "", "no accession")
    )
    return parsed.where(country != "country").withColumn("reason", reason).drop("text")


def check_landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged lines of read exports (.tsv) and of analysis extracts (.csv): the input columns, ``row`` and ``reason``."""
    text = F.col("text")
    reads = _judged(
        files_ending(lines, ".tsv"), READ_EXPORT_SCHEMA, TSV_OPTIONS, F.lit(False), F.size(F.split(text, "\t", -1))
    )
    analyses = _judged(files_ending(lines, ".csv"), ANALYSIS_EXTRACT_SCHEMA, CSV_OPTIONS, ~text.rlike(SOUND_CSV), _csv_fields(text))
    return reads, analyses


def landing_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Damaged landed lines with their reasons.

    ``out_dir`` (default: a new shared folder) receives the tables ``reads`` and
    ``analyses`` with the sound rows, ``damaged`` with the rest, and ``file_counts``
    with the number of both per file.
    """
    out_dir = out_dir or fresh_folder(spark, "landing_quarantine")
    at = lambda name: posixpath.join(out_dir, name)
    judged = check_landed_lines(tables.load(spark, folder, tables.EXPORT_LINES))
    for name, rows, columns in zip(("reads", "analyses"), judged, (tables.READ_COLUMNS, tables.ANALYSIS_COLUMNS)):
        sound = rows.where("reason IS NULL").select("file_name", "line_no", *[as_text(F.col(f"row.{c}")).alias(c) for c in columns])
        files.write_counted(sound, at(name))
    kept = ["line_id", "file_name", "line_no", "reason", "line"]
    every = judged[0].select(kept).unionByName(judged[1].select(kept))
    damaged = every.where("reason IS NOT NULL")
    rows = files.write_counted(damaged, at("damaged"))
    counts = every.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("sound"), F.count_if(F.col("reason").isNotNull()).alias("damaged")
    )
    files.write_counted(counts, at("file_counts"))
    log.log(logging.WARNING if rows else logging.INFO, "%d damaged lines set aside in %s", rows, at("damaged"))
    return spark.read.schema(damaged.schema).parquet(at("damaged"))
