"""Approximate aggregates for dashboards over very large exports.

All of them are mergeable sketches evaluated with partial aggregation: each
task summarises its rows into a fixed-size sketch, and only sketches cross
the shuffle, whatever the skew of the key.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import as_text, is_reported_country, iso_day, month_key
from seqtally.operators.cleaning import drop_header_rows, read_runs_clean
from seqtally.session import fresh_folder
from seqtally.sources import files

# log2 of the HLL sketch size: 2^14 slots give about 0.8% relative standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch (relative error 1 / accuracy).
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error is below 3.5 / this times N.
TOP_ITEMS_TRACKED = 10_000
# log2 of the theta sketch size: 2^16 values keep the error of an intersection or a difference
# below 3% of it plus 0.5% of the union by more than six standard deviations.
THETA_LG_K = 16


def _reported(spark: SparkSession, folder: str) -> DataFrame:
    return read_runs_clean(spark, folder).where(is_reported_country("country"))


def distinct_estimate(column: str) -> F.Column:
    """Estimated distinct count from a mergeable HLL sketch (the sketch itself can be stored and unioned)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("double")


def approx_distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _reported(spark, folder).agg(distinct_estimate("country").alias("country_count_estimate"))


def approx_distinct_samples_per_country(spark: SparkSession, folder: str) -> DataFrame:
    rows = _reported(spark, folder).where(F.col("sample_accession") != "")
    return rows.groupBy("country").agg(distinct_estimate("sample_accession").alias("sample_estimate"))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    coll, pub = iso_day("collection_date"), iso_day("first_public")
    lags = (
        _reported(spark, folder)
        .where(coll.isNotNull() & pub.isNotNull())
        .select("country", F.datediff(pub, coll).alias("lag"))
    )
    q = lags.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "country",
        "n",
        F.col("q")[0].cast("int").alias("p50_lag"),
        F.col("q")[1].cast("int").alias("p90_lag"),
    )


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.01, k_slack: float = 0.75) -> DataFrame:
    """Values holding at least ``share`` of the rows, with estimated counts, from one sketch pass.

    A frequent-items sketch keeps the top candidates; values are kept when the
    estimate reaches ``k_slack * share`` of the rows, a cut that the sketch's
    error bound (far below ``(1 - k_slack) * share``) cannot move across either
    the inclusion or the exclusion threshold.
    """
    cut = share * k_slack
    top_k = int(1 / cut) + 1
    one = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k({column}, {top_k}, {TOP_ITEMS_TRACKED})").alias("top"),
    )
    items = one.select("n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * F.lit(cut)).select(
        F.col("t.item").alias(column), F.col("t.count").cast("double").alias("count_estimate")
    )


def approx_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Reported countries holding at least 1% of cleaned read runs, with estimated counts."""
    return heavy_hitters(_reported(spark, folder), "country")


def sample_summaries(reads: DataFrame) -> DataFrame:
    """(month, samples): one theta sketch of the sample accessions per publication month."""
    named = drop_header_rows(reads).where(as_text("sample_accession") != "")
    return named.groupBy(month_key("first_public").alias("month")).agg(
        F.theta_sketch_agg("sample_accession", THETA_LG_K).alias("samples")
    )


def sample_overlap(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per month, and with month NULL overall: estimated samples in each export, in both and in one only."""

    def with_total(summaries: DataFrame) -> DataFrame:
        total = summaries.agg(F.theta_union_agg("samples", THETA_LG_K).alias("samples"))
        return summaries.unionByName(total.select(F.lit(None).cast("string").alias("month"), "samples"))

    old = with_total(earlier).withColumnRenamed("samples", "old")
    new = with_total(later).select(F.col("month").alias("new_month"), F.col("samples").alias("new"))
    both = old.join(new, F.col("month").eqNullSafe(F.col("new_month")), "full")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    only = lambda a, b: F.coalesce(estimate(F.theta_difference(a, b)), estimate(a), F.lit(0.0))
    return both.select(
        F.coalesce("month", "new_month").alias("month"),
        F.coalesce(estimate("old"), F.lit(0.0)).alias("earlier"),
        F.coalesce(estimate("new"), F.lit(0.0)).alias("later"),
        F.coalesce(estimate(F.theta_intersection("old", "new")), F.lit(0.0)).alias("shared"),
        only("new", "old").alias("gained"),
        only("old", "new").alias("lost"),
    )


def sample_overlap_by_month(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Samples that two archive exports share, gained and lost, from summaries saved in ``out_dir``.

    A summary that is already there is used again, without reading its export.
    """
    out_dir = out_dir or fresh_folder(spark, "sample_summaries")
    saved = [
        files.materialize_once(
            spark, posixpath.join(out_dir, name), lambda name=name: sample_summaries(tables.load(spark, folder, name)), f"samples of {name}"
        )
        for name in (tables.READ_RUNS, tables.READ_RUNS_LATER)
    ]
    return sample_overlap(*saved)
