"""What changed between two exports of the same read runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.operators.cleaning import fill_text


def _export(rows: DataFrame) -> DataFrame:
    return fill_text(rows, tables.READ_COLUMNS).where(F.col("country") != "country").select(*tables.READ_COLUMNS)


def export_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Runs that are new, changed or withdrawn in ``later``, with the columns and countries that differ.

    Repeated rows collapse before the shuffle, and rows that both exports have
    are only kept for runs that changed. Those runs are marked where all rows of
    a run meet for their comparison, so no second pass over the rows finds them.
    """
    both = _export(earlier).withColumn("old", F.lit(True)).withColumn("new", F.lit(False)).unionByName(
        _export(later).withColumn("old", F.lit(False)).withColumn("new", F.lit(True))
    )
    rows = both.groupBy(*tables.READ_COLUMNS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    of_run = Window.partitionBy("run_accession")
    moved = rows.withColumn("same", F.min("old").over(of_run) & F.min("new").over(of_run)).where("NOT same")

    def values(side: str, column: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col(side), F.col(column))))

    compared = tables.READ_COLUMNS[1:]
    runs = moved.groupBy("run_accession").agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        *[values(side, c).alias(f"{side}_{c}") for c in compared for side in ("old", "new")],
    )
    differing = F.array_compact(
        F.array(*[F.when(F.col(f"old_{c}") != F.col(f"new_{c}"), c) for c in compared])
    )
    changed = F.col("old") & F.col("new")
    return runs.select(
        "run_accession",
        F.when(changed, "changed").when(F.col("new"), "new").otherwise("withdrawn").alias("change"),
        F.when(changed, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("old_country").alias("countries_before"),
        F.col("new_country").alias("countries_after"),
    )


def read_export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """New, changed and withdrawn read runs between an export and a later one."""
    return export_changes(
        tables.load(spark, folder, tables.READ_RUNS), tables.load(spark, folder, tables.READ_RUNS_LATER)
    )
