"""Nearest vectors by inner product, with a permutation index.

A few vectors of the table serve as pivots. Every vector is represented by
the order in which it meets them, nearest first, and posted under each pivot
with its place in that order. A query opens the files of its own nearest
pivots only and adds up how far the places differ (Spearman's footrule). The
vectors with the least sums are compared with the query exactly.

Inner products are made distances first: each vector gets one more component
that brings it to the greatest length in the table, and queries get a zero
there. The nearest vector is then the one with the largest inner product.

Equal vectors are searched and found once, whatever their number. The index is
cut into blocks of bounded size, each searched by one task at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from seqtally import tables
from seqtally.llm.rows import written
from seqtally.llm.vectors import dimension, is_finite, matrix

NEAREST = 20
PIVOTS = 256  # places fit into one byte
OPENED_FILES = 64  # pivot files that a query reads
BLOCK_VECTORS = 16_384
CANDIDATES = 1_024  # compared exactly, per query and block
QUERIES = 8_192  # searched by one task at a time


def _longer(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with one more component, which gives all of them the same length."""
    missing = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, missing])


def _pivot_places(vectors: DataFrame, pivots: np.ndarray, length: float | None) -> DataFrame:
    """``vectors`` plus ``places``: for each pivot, how many pivots are nearer (one byte each).

    Without ``length`` they are queries.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch["vector"])
            own = np.column_stack([own, np.zeros(len(own))]) if length is None else _longer(own, length)
            nearest_first = np.argsort(-(own @ pivots.T), axis=1, kind="stable")
            places = np.empty(nearest_first.shape, np.uint8)
            np.put_along_axis(places, nearest_first, np.arange(len(pivots), dtype=np.uint8)[None, :], axis=1)
            yield batch.append_column("places", pa.array([p.tobytes() for p in places], pa.binary()))

    return vectors.mapInArrow(rank, StructType([*vectors.schema, StructField("places", BinaryType())]))


def _search_block(found: int, id_type: pa.DataType):
    schema = pa.schema({"query": pa.string(), "class": pa.string(), "first_id": id_type, "score": pa.float64()})

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(block) or not len(queries):
            return schema.empty_table()
        block = block.sort_by("first_id")  # so that the smaller id comes first among equal scores
        vectors, wanted = matrix(block["vector"]), matrix(queries["vector"])
        places = np.frombuffer(b"".join(block["places"].to_pylist()), np.uint8).reshape(len(block), -1)
        files = np.ascontiguousarray(places.T)  # one file per pivot: each vector's place for it
        rows, scores, sizes = [], [], []
        for query, own in zip(wanted, queries["places"].to_pylist()):
            opened = np.argsort(np.frombuffer(own, np.uint8))[:OPENED_FILES]
            footrule = np.zeros(len(block), np.uint16)
            for place, pivot in enumerate(opened):
                place = np.uint8(place)
                footrule += np.maximum(files[pivot], place) - np.minimum(files[pivot], place)
            near = np.arange(len(block))
            if len(near) > CANDIDATES:
                near = np.sort(np.argpartition(footrule, CANDIDATES)[:CANDIDATES])
            exact = np.einsum("ij,j->i", vectors[near], query)
            best = np.argsort(-exact, kind="stable")[:found]
            rows.append(near[best])
            scores.append(exact[best])
            sizes.append(len(best))
        at = pa.array(np.concatenate(rows))
        return pa.table(
            {
                "query": queries["key"].take(pa.array(np.repeat(np.arange(len(queries)), sizes))),
                "class": block["key"].take(at),
                "first_id": block["first_id"].take(at),
                "score": np.concatenate(scores),
            },
            schema=schema,
        )

    return search


def nearest_vectors(
    rows: DataFrame, is_query: Column, k: int = NEAREST, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows found for each row with ``is_query``.

    Nearness is the largest inner product, equal ones by smaller id. Vectors
    that are null, empty, zero or hold a null or non-finite component take no part,
    nor do rows without an id. Rows repeated with id and vector count once, and a
    query never finds a row with its own id. The other rows are all found if there
    are ``k`` or fewer. Vectors of different lengths are an error.
    """
    spark = rows.sparkSession
    vector = F.col(vector_column)
    kept = rows.where(is_finite(vector_column) & F.exists(vector_column, lambda x: x != 0) & F.col(id_column).isNotNull())
    # 96 bits name a vector; equal vectors form a class.
    key = F.concat_ws(":", F.hex(F.xxhash64(vector)), F.hex(F.hash(vector)))
    kept = kept.select(F.col(id_column).alias("id"), key.alias("key"), vector.alias("vector"), is_query.alias("is_query"))
    width = dimension(kept, "vector")
    id_type = rows.schema[id_column].dataType.simpleString()
    if width is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")

    # No query needs more than the first k others of a class. Spark applies this limit before the shuffle, too.
    by_id = F.dense_rank().over(Window.partitionBy("key").orderBy("id"))
    members = written(kept.withColumn("nth", by_id).where(F.col("nth") <= k + 1).dropDuplicates(["key", "id"]), "vector-classes")
    classes = members.where("nth = 1").select("key", F.col("id").alias("first_id"), "vector")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, length = classes.agg(F.count("key"), F.sqrt(F.max(squares))).first()
    sample = classes.orderBy("key").limit(PIVOTS).select("vector").collect()
    pivots = _longer(np.array([r["vector"] for r in sample], np.float64), length)

    queries = kept.where("is_query").select("key", "id").distinct()
    asked = kept.where("is_query").groupBy("key").agg(F.first("vector").alias("vector"))
    asked = written(_pivot_places(asked, pivots, None), "vector-queries")
    blocks, parts = math.ceil(n / BLOCK_VECTORS), max(1, math.ceil(asked.count() / QUERIES))
    part_of = lambda count, *salt: F.pmod(F.xxhash64("key", *salt), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    index = _pivot_places(classes, pivots, length).withColumn("block", part_of(blocks)).withColumn("part", every(parts))
    asked = asked.withColumn("part", part_of(parts, F.lit(1))).withColumn("block", every(blocks))
    arrow_id = pa.schema(index.limit(0).select("first_id").toArrow().schema).field(0).type
    found = (
        index.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInArrow(_search_block(k + 1, arrow_id), f"query string, class string, first_id {id_type}, score double")
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))
    found = found.withColumn("nth", best).where(F.col("nth") <= k + 1)
    # One list per distinct query vector, shared by all queries that have it.
    lists = (
        found.join(members.select(F.col("key").alias("class"), "id"), "class")
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("near"))
        .select(F.col("query").alias("key"), F.slice("near", 1, k + 1).alias("near"))
    )
    answers = queries.join(lists, "key").select(
        F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)).alias("at", "one")
    )
    return answers.select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    return nearest_vectors(tables.load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
