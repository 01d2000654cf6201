"""Connected submission groups: runs linked through shared samples or experiments.

Links are first reduced to stars (each run of a sample points to the sample's
smallest run), which is linear in the number of runs, never all pairs within
a sample. When those stars already form a forest (no run in two groups), no
round is needed at all. The run graph is then solved with the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014), which converges in a logarithmic number of rounds. Every round
is a few grouped aggregates and joins; the edge set is written to the shared
checkpoint folder each round, so lineage stays short and a lost executor only
recomputes the current round.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.operators.cleaning import fill_text
from seqtally.session import fresh_folder
from seqtally.sources import files

log = logging.getLogger("seqtally.components")

MAX_ROUNDS = 64


def shared_key_links(reads: DataFrame, keys=("sample_accession", "experiment_accession")) -> DataFrame:
    """Edges (run, smallest run sharing the same value of one of ``keys``); empty values link nothing.

    Every key value becomes a star around its smallest run, so a value shared
    by many runs adds one edge per run instead of one per pair. All keys are
    handled by one aggregate over (key name, value); the hot sample is
    partially aggregated inside each task before the shuffle.
    """
    tagged = reads.select(
        "run_accession",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in keys])
        ).alias("k"),
    ).select("run_accession", "k.key", "k.value").where(F.col("value") != "")
    # Copies of a row collapse in each task before the shuffle.
    tagged = tagged.distinct()
    hubs = tagged.groupBy("key", "value").agg(F.min("run_accession").alias("hub"))
    edges = tagged.join(hubs, ["key", "value"]).select(
        F.col("run_accession").alias("u"), F.col("hub").alias("v")
    )
    return edges.where(F.col("u") != F.col("v"))


def _normalised(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
    out = both.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    return _normalised(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # edges are normalised: u > v, so v ranges over the smaller neighbours of u
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return _normalised(neighbours.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """Every child has one parent and no parent is itself a child (one job, stops at the first violation)."""
    parent_is_child = edges.join(
        edges.select(F.col("u").alias("v")), "v", "left_semi"
    ).select("u")
    two_parents = edges.groupBy("u").count().where(F.col("count") > 1).select("u")
    return parent_is_child.unionByName(two_parents).limit(1).count() == 0


def _store(df: DataFrame, path: str) -> DataFrame:
    """Write a round's edges to the shared folder and continue from the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node with an edge; root is the smallest node of its component.

    Links that already form stars are returned as they are. Each round's edge
    set is written once to the shared folder and read back, which computes it
    once and cuts the lineage; superseded rounds written by this call are
    removed.
    """
    spark = edges.sparkSession
    work = fresh_folder(spark, "components")
    fs, _ = files.fs_path(spark, work)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    current = _store(_normalised(edges), posixpath.join(work, "round=0"))
    if _is_star_forest(current):
        return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    for rounds in range(1, max_rounds + 1):
        nxt = _store(_small_star(_large_star(current)), posixpath.join(work, f"round={rounds}"))
        fs.delete(jvm_path(posixpath.join(work, f"round={rounds - 1}")), True)
        current = nxt
        if _is_star_forest(current):
            log.info("connected components converged after %d rounds", rounds)
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def sample_groups(reads: DataFrame) -> DataFrame:
    """run_accession, group_id (smallest run of its group), group_size (distinct runs).

    Group sizes are counted over the linked runs only (the edge list plus each
    root); all runs are then shuffled once, to meet their group, and a run
    without links is its own group of one.
    """
    runs = reads.select("run_accession").distinct()
    roots = connected_components(shared_key_links(reads))
    members = roots.select(F.col("node").alias("run_accession"), F.col("root").alias("group_id")).unionByName(
        roots.select(F.col("root").alias("run_accession"), F.col("root").alias("group_id")).distinct()
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    linked = members.join(sizes, "group_id")
    labelled = runs.join(linked, "run_accession", "left")
    return labelled.select(
        "run_accession",
        F.coalesce("group_id", "run_accession").alias("group_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
    )


def run_sample_groups(spark: SparkSession, folder: str) -> DataFrame:
    reads = fill_text(tables.load(spark, folder, tables.READ_RUNS), tables.READ_COLUMNS)
    return sample_groups(reads.where(F.col("country") != "country"))
