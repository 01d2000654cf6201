"""Reports and maps straight from landed export files (``export_lines``)."""

from __future__ import annotations

import functools
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.operators import geo, read_counts
from seqtally.operators.cleaning import clean_read_rows, distinct_analysis_rows
from seqtally.operators.read_counts import PERIOD_FROM, PERIOD_TO
from seqtally.plans.summary import SUMMARY_COLUMNS, report_lines, summary_row
from seqtally.session import fresh_folder
from seqtally.sources import files
from seqtally.sources.delimited import read_analyses_csv, read_reads_tsv
from seqtally.sources.export_lines import files_ending, parse_analyses_export_lines, parse_read_export_lines

log = logging.getLogger("seqtally.landed")

# Columns of the two kinds of landed files.
LAYOUTS = {".tsv": tables.READ_COLUMNS, ".csv": tables.ANALYSIS_COLUMNS}


def landed_file_maps(
    spark: SparkSession,
    folder: str,
    file_names=None,
    date_column: str | None = "collection_date",
    period_from: str | None = "2020-01-01",
    period_to: str | None = "2021-01-01",
    continents=None,
    on_unresolved: str = "drop",
) -> DataFrame:
    """Per file and country: rows within a period on any date column, with ISO code and label.

    ``file_names`` limits the files (default: all); without a period every row
    counts. Spellings without a code are listed in a dataset and left out, or
    with ``on_unresolved="error"`` stop the job, which then names them all.
    """
    if on_unresolved not in ("drop", "error"):
        raise ValueError(f"on_unresolved must be drop or error, not {on_unresolved!r}")
    dated = period_from is not None or period_to is not None
    if dated and not date_column:
        raise ValueError("a period needs the date column it applies to")
    lines = tables.load(spark, folder, tables.EXPORT_LINES)
    parts = []
    for suffix, parse in ((".tsv", parse_read_export_lines), (".csv", parse_analyses_export_lines)):
        rows = parse(spark, folder)
        if file_names is not None:
            rows = rows.where(F.col("file_name").isin(*file_names))
        if dated:
            if date_column not in LAYOUTS[suffix]:
                # A file counts even if it holds nothing but its header, or nothing at all.
                chosen = not files_ending(lines, suffix).isEmpty() if file_names is None else any(f.endswith(suffix) for f in file_names)
                if chosen:
                    raise ValueError(f"{suffix} files have no column {date_column!r}")
                continue
            if period_from is not None:
                rows = rows.where(F.col(date_column) > period_from)
            if period_to is not None:
                rows = rows.where(F.col(date_column) < period_to)
        parts.append(rows.select("file_name", "country"))
    if not parts:
        raise ValueError(f"no landed file has a column {date_column!r}")

    dim = geo.CountryDimension.load(spark, folder)
    counts = geo.spelling_counts(functools.reduce(DataFrame.unionByName, parts), "file_name")
    resolved = files.stored(dim.resolve(counts), "landed_spellings")
    unresolved = resolved.where("country_code IS NULL").select("file_name", "country", F.col("count").alias("row_count"))
    if on_unresolved == "error":
        names = sorted((r["file_name"], r["country"]) for r in unresolved.toLocalIterator())
        if names:
            raise geo.UnresolvedCountries(f"{len(names)} country spellings resolve to no code: {names!r}")
    else:
        geo.report_unresolved(unresolved)
    return geo.map_rows(resolved, dim, continents, keys=("file_name",))


def _summary_items(summary: DataFrame) -> DataFrame:
    """One row per column of the summary: its number in ``value`` or its date in ``day``."""
    kinds = dict(summary.dtypes)
    items = []
    for c in SUMMARY_COLUMNS:
        is_date = kinds[c] == "date"
        items.append(
            F.struct(
                F.lit(c).alias("item"),
                (F.lit(None) if is_date else F.col(c)).cast("double").alias("value"),
                (F.col(c) if is_date else F.lit(None)).cast("date").alias("day"),
            )
        )
    return summary.select(F.inline(F.array(*items)))


def landed_file_report(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
) -> DataFrame:
    """The whole report from landed lines; every number of it as (dataset, item, value, day).

    ``out_dir`` receives the parsed reads and analyses, each dataset and the
    report text. A rerun there uses the saved reads and analyses, even if
    other files have landed since; one whose saving broke off is built again.
    """
    return _report(
        spark,
        out_dir or fresh_folder(spark, "landed_file_report"),
        lambda: parse_read_export_lines(spark, folder),
        lambda: parse_analyses_export_lines(spark, folder),
        geo.CountryDimension.load(spark, folder),
        period_from,
        period_to,
    )


def export_file_report(
    spark: SparkSession,
    reads_tsv: str,
    analyses_csv: str,
    country_codes: DataFrame,
    out_dir: str,
    history_csv: str | None = None,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
) -> DataFrame:
    """``landed_file_report`` from the files themselves: a read export and a fresh analysis extract.

    Repeated rows of the fresh extract count once. ``history_csv`` adds analyses in the
    older layout. Headers are optional. Paths may name folders or patterns.
    """

    def analyses() -> DataFrame:
        fresh = distinct_analysis_rows(read_analyses_csv(spark, analyses_csv))
        return fresh if history_csv is None else read_analyses_csv(spark, history_csv, "history").unionByName(fresh)

    dim = geo.CountryDimension(spark, country_codes)
    return _report(spark, out_dir, lambda: read_reads_tsv(spark, reads_tsv), analyses, dim, period_from, period_to)


def _report(spark: SparkSession, out_dir: str, parse_reads, parse_analyses, dim, period_from: str, period_to: str) -> DataFrame:
    def saved_input(name: str, parse, columns) -> DataFrame:
        return files.materialize_once(spark, posixpath.join(out_dir, name), lambda: parse().select(*columns), label=name)

    def saved(name: str, rows: DataFrame) -> DataFrame:
        path = posixpath.join(out_dir, name)
        files.write_counted(rows, path)
        return spark.read.schema(rows.schema).parquet(path)

    reads = saved_input("reads", parse_reads, tables.READ_COLUMNS)
    analyses = saved_input("analyses", parse_analyses, tables.ANALYSIS_COLUMNS)

    tally = files.stored(read_counts.tally(reads), "read_tally")
    cleaned = clean_read_rows(tally, keep=("rows",))
    window = geo.in_text_window("first_public", period_from, period_to)
    read_maps, _ = geo.country_maps(tally, dim, {"all": None, "new": window}, rows_in="rows")
    analysed_maps, _ = geo.country_maps(analyses, dim, {"analysed": None})

    figures = {
        "counts_per_country": read_counts.country_counts(cleaned, rows_in="rows"),
        "counts_per_month": read_counts.month_counts(cleaned, rows_in="rows"),
    }
    for name, spellings in (read_maps | analysed_maps).items():
        figures[f"map_{name}_world"] = geo.map_rows(spellings, dim)
        figures[f"map_{name}_eu"] = geo.map_rows(spellings, dim, ("EU",))
    summary = saved("report_summary", summary_row(cleaned, analyses, period_from, period_to, rows_in="rows"))
    files.write_lines_in_order(report_lines(summary, period_from), posixpath.join(out_dir, "report_text"))

    numbers = [_summary_items(summary).select(F.lit("report_summary").alias("dataset"), "item", "value", "day")]
    for name, rows in figures.items():
        item = "month" if name == "counts_per_month" else "country"
        numbers.append(
            saved(name, rows).select(
                F.lit(name).alias("dataset"),
                F.col(item).alias("item"),
                F.col("count").cast("double").alias("value"),
                F.lit(None).cast("date").alias("day"),
            )
        )
    log.info("report written to %s", out_dir)
    return functools.reduce(DataFrame.unionByName, numbers)
