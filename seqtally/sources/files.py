"""Writing and reusing datasets on any Hadoop-compatible file system."""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from seqtally.session import fresh_folder

log = logging.getLogger("seqtally.files")

# Writer options that keep text byte for byte: no trimming, '' stays '', quotes doubled.
DELIMITED_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
}


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A dataset is complete when its writer left the _SUCCESS marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(), **options) -> int:
    """Write ``df`` and return its row count, observed during the write itself (no second pass)."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back: computed once, never stale, nothing cached."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True) -> int:
    """Write delimited text; return data rows.

    With ``header``, the first part file holds the one header line of the
    dataset, so the part files joined in name order are one proper file.
    """
    obs = Observation()
    lines = df.observe(obs, F.count(F.lit(1)).alias("rows")).select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    if header:
        names = df.sparkSession.range(0, 1, 1, 1).select([F.lit(c).alias(c) for c in df.columns])
        lines = names.union(lines)
    lines.write.mode("overwrite").options(sep=sep, header="false", **DELIMITED_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "\t", header: bool = True) -> DataFrame:
    """Read back what ``write_delimited`` wrote, with an explicit schema; missing values as ''.

    Values may hold newlines, so each part file is read by one task. The
    header is the row whose every value is its column's name.
    """
    types = dict(spark.createDataFrame([], schema).dtypes)
    texts = (
        spark.read.schema(", ".join(f"`{c}` string" for c in types))
        .options(sep=sep, header="false", quote='"', escape='"', multiLine="true")
        .csv(path)
    )
    if header:
        is_header = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(c) for c in types])
        texts = texts.where(~is_header)
    return texts.select(
        [F.coalesce(c, F.lit("")).alias(c) if t == "string" else F.col(c).cast(t).alias(c) for c, t in types.items()]
    )


def write_lines_in_order(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line") -> int:
    """Write text lines so that reading the part files in name order gives ``order_col`` order.

    A range partitioning on the order column keeps the lines spread over
    tasks while part-file order follows line order.
    """
    ordered = lines.repartitionByRange(order_col).sortWithinPartitions(order_col)
    return write_counted(ordered.select(text_col), path, "text")


def materialize_once(spark: SparkSession, path: str, build, label: str = "extract") -> DataFrame:
    """Reuse a complete dataset at ``path``; otherwise build it, write it with a marker, and read it.

    An interrupted write leaves no _SUCCESS marker and is rebuilt from scratch.
    The data row count is logged; Parquet has no header line to subtract.
    """
    if is_complete(spark, path):
        df = spark.read.parquet(path)
        log.info("%s reused at %s with %d data rows", label, path, df.count())
    else:
        rows = write_counted(build(), path)
        df = spark.read.parquet(path)
        log.info("%s built at %s with %d data rows", label, path, rows)
    return df
