"""Command line: build one whole report, from tables or from export files.

    python -m seqtally --tables <folder> --period 2021-06-14:2021-07-10 --out <folder>
    python -m seqtally --reads reads.tsv --analyses analyses.csv --country-codes codes.parquet \\
        --period 2021-06-14:2021-07-10 --out <folder>
"""

from __future__ import annotations

import argparse
import datetime as dt

from seqtally.plans.build import report_build
from seqtally.plans.landed import export_file_report
from seqtally.session import local_session


def _period(text: str) -> tuple[str, str]:
    start, _, end = text.partition(":")
    for day in (start, end):
        dt.date.fromisoformat(day)
    if start >= end:
        raise argparse.ArgumentTypeError("the period must start before it ends")
    return start, end


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="seqtally", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--reads", help="read export (tab-separated), instead of --tables")
    parser.add_argument("--analyses", help="fresh analysis extract (comma-separated)")
    parser.add_argument("--history", help="earlier analyses in the older layout (comma-separated)")
    parser.add_argument("--country-codes", help="country code table (Parquet)")
    parser.add_argument("--period", required=True, type=_period, help="YYYY-MM-DD:YYYY-MM-DD")
    parser.add_argument("--out", required=True, help="output folder of the report; a rerun reuses the inputs saved there")
    parser.add_argument("--master", default=None, help="local[N] for a local run; omit under spark-submit")
    args = parser.parse_args(argv)
    exports = (args.reads, args.analyses, args.country_codes)
    if args.tables and any((*exports, args.history)) or not args.tables and not all(exports):
        parser.error("give either --tables, or --reads, --analyses and --country-codes")
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("seqtally").getOrCreate()
    start, end = args.period
    if args.tables:
        report_build(spark, args.tables, args.out, start, end).show(truncate=False)
    else:
        codes = spark.read.parquet(args.country_codes)
        numbers = export_file_report(spark, args.reads, args.analyses, codes, args.out, args.history, start, end)
        numbers.where("dataset = 'report_summary'").drop("dataset").show(100, truncate=False)


if __name__ == "__main__":
    main()
