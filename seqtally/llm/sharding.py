"""Reproducible shuffling into shards of equal row counts.

Every row gets a global number in ``doc_id`` order, and a keyed permutation of
0..n-1 moves that number to a random-looking place. The place alone gives the
shard and the slot in it, so any row's position can be computed without
looking at the others, and the same seed always gives the same shuffle.

The permutation is a Feistel network over the mixed-radix digits of the
number. Its domain a*b is the smallest near-square grid that holds n, so
a place beyond n-1 is rare; cycle walking then applies the network again
until the place is inside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.llm.rows import free_name, numbered

FEISTEL_ROUNDS = 4


def _network(x: Column, a: int, b: int, seed: int) -> Column:
    """One pass of the network over the grid a x b; each round can be undone, so no two x meet."""
    left, right = F.call_function("div", x, F.lit(b)), x % b
    for i in range(FEISTEL_ROUNDS):
        if i % 2:
            right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), F.lit(b))) % b
        else:
            left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), F.lit(a))) % a
    return left * b + right


def permuted(x: Column, n: int, seed: int = 0) -> Column:
    """The place of number ``x`` (0..n-1) in a shuffle of 0..n-1 chosen by ``seed``."""
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    b = max(1, -(-n // a))
    x = x.cast("bigint")
    place = _network(x, a, b, seed)
    outside = a * b - n
    if not outside:
        return place
    # A walk that starts inside leaves the `outside` surplus places after at most that many steps.
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        place,
        lambda at, _: F.when(at < n, at).otherwise(_network(at, a, b, seed)),
    )
    return F.when(place < n, place).otherwise(walk)


def assign_shards(rows: DataFrame, order: list[str], shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` plus ``row_number``, ``shard`` (0..shards-1) and ``slot`` (0, 1, ... in each shard).

    Where ``rows`` already has such a column, the new one gets a free name (``rows.free_name``).
    ``order`` names the columns that fix the numbering; rows equal in all of
    them may swap places. Shard sizes differ by one row at most. An empty
    table gives an empty result. Pass only the columns that must travel.
    """
    number, at = free_name(rows, "row_number"), free_name(rows, "_place")
    placed = numbered(rows, order, "shards", number)
    place = permuted(F.col(number), placed.count(), seed)
    return placed.withColumn(at, place).select(
        *rows.columns,
        number,
        (F.col(at) % shards).cast("int").alias(free_name(rows, "shard")),
        F.call_function("div", F.col(at), F.lit(shards)).alias(free_name(rows, "slot")),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text.

    A missing text has no bytes and the checksum of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = tables.load(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(narrow, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
