"""Jobs that write the report's datasets and return a manifest of what they wrote.

Row counts in a manifest are observed while each dataset is written (an
``Observation`` on the write), never by a second pass. Each raw input is
read once for its snapshot and once, by a few columns, for a small table of
counts, from which all read figures and maps follow; the merged analyses are
stored once for their outputs.
Independent outputs are written as concurrent Spark jobs of one session.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.operators import cleaning, geo, read_counts
from seqtally.operators.read_counts import PERIOD_FROM, PERIOD_TO
from seqtally.plans.summary import report_lines, summary_row
from seqtally.session import fresh_folder, stable_folder
from seqtally.sources import files, json_pages

log = logging.getLogger("seqtally.build")

MANIFEST_SCHEMA = "dataset string, row_count bigint"


def _manifest(spark: SparkSession, written: dict) -> DataFrame:
    return spark.createDataFrame(sorted(written.items()), MANIFEST_SCHEMA)


# The saved read snapshot is partitioned by this column: the first four
# characters of first_public, so later period queries read only their years.
SNAPSHOT_PARTITION = "publication_year"
SNAPSHOT_READS_SCHEMA = (
    ", ".join(f"{c} string" for c in (*tables.READ_COLUMNS, "report_platform"))
    + f", {SNAPSHOT_PARTITION} string"
)
SNAPSHOT_ANALYSES_SCHEMA = ", ".join(f"{c} string" for c in tables.ANALYSIS_COLUMNS)


def _snapshot_reads(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_READS_SCHEMA).parquet(posixpath.join(out_dir, "snapshot_reads"))


def reopen_snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reopen the saved cleaned tables and register them as the views ``reads`` and ``analyses``."""
    reads = _snapshot_reads(spark, out_dir).drop(SNAPSHOT_PARTITION)
    analyses = spark.read.schema(SNAPSHOT_ANALYSES_SCHEMA).parquet(posixpath.join(out_dir, "snapshot_analyses"))
    reads.createOrReplaceTempView("reads")
    analyses.createOrReplaceTempView("analyses")
    return reads, analyses


def snapshot_reads_published(
    spark: SparkSession, out_dir: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Saved cleaned reads that can have a publication day in [lo, hi), reading only those years.

    A day in [lo, hi) starts with a year text between lo[:4] and hi[:4], so
    the year partitions outside that range are pruned unread; callers still
    apply their exact day test.
    """
    reads = _snapshot_reads(spark, out_dir)
    year = F.col(SNAPSHOT_PARTITION)
    if lo is not None:
        reads = reads.where(year >= F.lit(lo[:4]))
    if hi is not None:
        reads = reads.where(year <= F.lit(hi[:4]))
    return reads.drop(SNAPSHOT_PARTITION)


def _run_all(writers: dict, parallel: int) -> dict:
    """Run independent writes as concurrent Spark jobs; return their observed row counts.

    A writer returns the row count of its dataset, or a dict of counts when it
    writes several. The jobs share one SparkContext; running a few at once
    overlaps their scheduling and small final stages instead of leaving cores
    idle between them.
    """
    if parallel <= 1:
        results = {name: write() for name, write in writers.items()}
    else:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = {name: pool.submit(write) for name, write in writers.items()}
            results = {name: f.result() for name, f in futures.items()}
    counts = {}
    for name, result in results.items():
        counts.update(result if isinstance(result, dict) else {name: result})
    return counts


def _snapshot_table_writers(spark: SparkSession, folder: str, out_dir: str, merged: DataFrame) -> dict:
    """Writers of the cleaned read snapshot (partitioned by year) and the cleaned analyses."""
    return {
        "snapshot_reads": lambda: files.write_counted(
            cleaning.read_runs_clean(spark, folder).withColumn(
                SNAPSHOT_PARTITION, F.substring("first_public", 1, 4)
            ),
            posixpath.join(out_dir, "snapshot_reads"),
            partition_by=(SNAPSHOT_PARTITION,),
        ),
        "snapshot_analyses": lambda: files.write_counted(
            cleaning.clean_analysis_rows(merged), posixpath.join(out_dir, "snapshot_analyses")
        ),
    }


def _count_file_writers(tally: DataFrame, out_dir: str) -> dict:
    """Country counts (no header, key order) and month counts (header month, count)."""
    reads = cleaning.clean_read_rows(tally, keep=("rows",))
    return {
        "counts_per_country": lambda: files.write_delimited(
            read_counts.country_counts(reads, rows_in="rows").orderBy("country"),
            posixpath.join(out_dir, "counts_per_country"),
            header=False,
        ),
        "counts_per_month": lambda: files.write_delimited(
            read_counts.month_counts(reads, rows_in="rows").orderBy("month"),
            posixpath.join(out_dir, "counts_per_month"),
            header=True,
        ),
    }


def snapshot_build(
    spark: SparkSession, folder: str, out_dir: str | None = None, parallel: int = 4
) -> DataFrame:
    """Clean both inputs, write the country and month count files, save both cleaned tables."""
    out_dir = out_dir or fresh_folder(spark, "snapshot_build")
    merged = cleaning.merged_analyses(spark, folder)
    tally = files.stored(read_counts.tally(tables.load(spark, folder, tables.READ_RUNS)), "read_tally")
    writers = _snapshot_table_writers(spark, folder, out_dir, merged)
    written = _run_all(writers | _count_file_writers(tally, out_dir), parallel)
    reopen_snapshot(spark, out_dir)
    return _manifest(spark, written)


def report_build(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
    parallel: int = 4,
) -> DataFrame:
    """One whole report for a period: statistics, text, series and six maps; returns the manifest."""
    out_dir = out_dir or fresh_folder(spark, "report_build")
    merged = files.stored(cleaning.merged_analyses(spark, folder), "merged_analyses")
    written = {
        "merged_analyses": files.write_delimited(
            merged, posixpath.join(out_dir, "merged_analyses"), sep=",", header=True
        )
    }
    dim = geo.CountryDimension.load(spark, folder)
    tally = files.stored(read_counts.tally(tables.load(spark, folder, tables.READ_RUNS)), "read_tally")

    def maps_of(rows, subsets: dict, datasets: dict, rows_in=None):
        """One per-spelling aggregate of ``rows`` feeds the world and EU maps of every subset."""

        def write():
            per_subset, _ = geo.country_maps(rows, dim, subsets, rows_in=rows_in)
            counts = {}
            for subset, prefix in datasets.items():
                for suffix, continents in (("world", None), ("eu", ("EU",))):
                    map_df = geo.map_rows(per_subset[subset], dim, continents)
                    dataset = f"{prefix}_{suffix}"
                    counts[dataset] = files.write_delimited(map_df, posixpath.join(out_dir, dataset), header=True)
            return counts

        return write

    writers = _snapshot_table_writers(spark, folder, out_dir, merged) | _count_file_writers(tally, out_dir)
    writers["read_maps"] = maps_of(
        tally,
        {"all": None, "new": geo.in_text_window("first_public", period_from, period_to)},
        {"all": "map_all", "new": "map_new"},
        rows_in="rows",
    )
    writers["analysed_maps"] = maps_of(merged, {"analysed": None}, {"analysed": "map_analysed"})
    reads = cleaning.clean_read_rows(tally, keep=("rows",))
    monthly = read_counts.month_counts(reads, rows_in="rows")
    writers["cumulative_series"] = lambda: files.write_delimited(
        read_counts.cumulative_series(monthly).orderBy("month"),
        posixpath.join(out_dir, "cumulative_series"),
        header=True,
    )
    summary = summary_row(reads, merged, period_from, period_to, rows_in="rows")
    writers["report_text"] = lambda: files.write_lines_in_order(
        report_lines(summary, period_from), posixpath.join(out_dir, "report_text")
    )
    written.update(_run_all(writers, parallel))
    reopen_snapshot(spark, out_dir)
    log.info("report written to %s", out_dir)
    return _manifest(spark, written)


def snapshot_period_growth(
    spark: SparkSession,
    folder: str,
    snapshot: str | None = None,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
) -> DataFrame:
    """Period growth from a saved read snapshot; later publication years are not read.

    Without a snapshot folder, the cleaned reads are saved first.
    """
    if snapshot is None:
        snapshot = fresh_folder(spark, "read_snapshot")
        reads = read_counts.read_runs_clean(spark, folder)
        year = F.substring(F.coalesce("first_public", F.lit("")), 1, 4)
        reads.withColumn(SNAPSHOT_PARTITION, year).write.partitionBy(SNAPSHOT_PARTITION).parquet(
            posixpath.join(snapshot, "snapshot_reads")
        )
    return read_counts.growth(snapshot_reads_published(spark, snapshot, hi=period_to), period_from, period_to)


def analyses_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge history and the de-duplicated fresh extract; write it as CSV with a header; return it."""
    out_dir = out_dir or fresh_folder(spark, "analyses_merge")
    merged = files.stored(cleaning.merged_analyses(spark, folder), "merged_analyses")
    rows = files.write_delimited(merged, posixpath.join(out_dir, "merged_analyses"), sep=",", header=True)
    log.info("merged analyses: %d data rows written to %s", rows, out_dir)
    return merged


def metadata_page_harvest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the latest valid fetch of every page offset; write the rows as TSV with a header."""
    out_dir = out_dir or fresh_folder(spark, "metadata_page_harvest")
    rows = files.stored(json_pages.metadata_page_rows(spark, folder), "page_rows")
    files.write_delimited(rows, posixpath.join(out_dir, "metadata_rows"), sep="\t", header=True)
    return rows


def cumulative_read_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Monthly counts and their running total; the series file (header month, count) is written in month order.

    The file holds the monthly counts the growth chart accumulates; the
    returned rows also carry the running total.
    """
    out_dir = out_dir or fresh_folder(spark, "cumulative_read_series")
    series = files.stored(read_counts.cumulative_read_series(spark, folder), "series").orderBy("month")
    files.write_delimited(series.select("month", "count"), posixpath.join(out_dir, "cumulative_series"), header=True)
    return series


def build_read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every read_runs row as exported, repeats and stray headers included, NULL as ''."""
    return cleaning.fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS)


def reads_extract_reuse(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The read-run extract at ``location``: reused when complete, else built once and stored.

    Without a location, the extract lives below the shared folder under a name
    derived from the input folder, so a restarted report finds it again.
    """
    location = location or stable_folder(spark, "reads_extract", folder)
    return files.materialize_once(
        spark, location, lambda: build_read_extract(spark, folder), label="read extract"
    )
