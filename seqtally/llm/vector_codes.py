"""Compact codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers after scaling, so a dimension has few distinct values
in a block of vectors. Each block is stored with one dictionary per dimension
and the places of its values there. To compare a block with a codebook, the
squared differences of every distinct value to all entries are tabulated once;
a part's distances are then rows of these tables, gathered and added up.

Codebooks begin with the parts of the first vectors and move to the mean of
the parts assigned to them in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.llm.rows import written
from seqtally.llm.vectors import dimension, is_finite, matrix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK_VECTORS = 4_096
TILE = 256  # vectors whose distances are added up at once, which keeps them in the processor's cache
LARGEST = 1 << 26  # of a scaled component; sums of squared differences then stay far below 64 bits
BROADCAST_LABELS = 100_000

BLOCKS = "ids array<{id}>, labels array<{label}>, sizes array<int>, dictionaries binary, places binary"


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down."""
    numbers = np.floor(vectors * SCALE)
    if np.abs(numbers).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must stay within {LARGEST // SCALE}")
    return numbers.astype(np.int64)


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per block of vectors: ids and labels, and per dimension its distinct values and each vector's place among them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(first, BLOCK_VECTORS)
                found = [np.unique(column, return_inverse=True) for column in scaled(matrix(block["vector"])).T]
                in_one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [
                        in_one(block["id"]),
                        in_one(block["label"]),
                        pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                        pa.array([np.concatenate([values for values, _ in found]).tobytes()], pa.binary()),
                        pa.array([np.array([at for _, at in found], np.uint16).tobytes()], pa.binary()),
                    ],
                    ["ids", "labels", "sizes", "dictionaries", "places"],
                )

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(encode, BLOCKS.format(id=kinds["id"], label=kinds["label"]))


def _assign(sizes: list[int], dictionaries: bytes, places: bytes, codebooks: np.ndarray) -> Iterator[tuple]:
    """Per part: (values of its dimensions, nearest entry and squared distance of each vector)."""
    cuts = np.cumsum([0, *sizes])
    values = np.frombuffer(dictionaries, np.int64)
    places = np.frombuffer(places, np.uint16).reshape(len(sizes), -1)
    width = codebooks.shape[2]
    for part, entries in enumerate(codebooks):
        tables_, columns = [], []
        for d in range(width):
            own = values[cuts[part * width + d] : cuts[part * width + d + 1]]
            tables_.append((own[:, None] - entries[None, :, d]) ** 2)
            columns.append(places[part * width + d])
        if sum(int(t.max()) for t in tables_) < 1 << 31:
            tables_ = [t.astype(np.int32) for t in tables_]
        nearest, distance = np.empty(places.shape[1], np.int64), np.empty(places.shape[1], np.int64)
        for first in range(0, places.shape[1], TILE):
            tile = slice(first, first + TILE)
            total = tables_[0][columns[0][tile]]
            for table, column in zip(tables_[1:], columns[1:]):
                total += table[column[tile]]
            nearest[tile] = total.argmin(axis=1)  # the lower index of equal ones
            distance[tile] = total[np.arange(len(total)), nearest[tile]]
        parts = np.stack([values[cuts[part * width + d] :][columns[d]] for d in range(width)])
        yield parts, nearest, distance


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                assigned = _assign(block["sizes"], block["dictionaries"], block["places"], codebooks)
                for part, (values, nearest, _) in enumerate(assigned):
                    counts[part] += np.bincount(nearest, minlength=entries)
                    order = np.argsort(nearest, kind="stable")
                    used, starts = np.unique(nearest[order], return_index=True)
                    sums[part, used] += np.add.reduceat(values[:, order], starts, axis=1).T
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {
                "part": pa.array(part, pa.int32()),
                "entry": pa.array(entry, pa.int32()),
                "n": counts[part, entry],
                "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64())),
            }
        )

    found = blocks.select("sizes", "dictionaries", "places").mapInArrow(tally, "part int, entry int, n bigint, sums array<bigint>")
    totals = found.groupBy("part", "entry").agg(F.sum("n"), F.array(*[F.sum(F.get("sums", F.lit(d))) for d in range(width)]))
    moved = codebooks.copy()
    for part, entry, n, sums in totals.collect():  # at most one row per codebook entry
        moved[part, entry] = [total // n for total in sums]
    return moved


def compress_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """(id, label, code, error) of every vector, and the codebooks (part, entry, component).

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance between the scaled vector and its entries. Vectors that are null,
    empty or hold a null or non-finite component are left out; repeated rows
    stay. The codebooks begin with the vectors of the 256 smallest ids (null
    first, equal ids by vector), or of all if there are fewer. Vectors must have
    equal lengths, divisible by ``parts``.
    """
    kept = rows.where(is_finite(vector_column)).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    width = dimension(kept, "vector") or 0
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    first = kept.orderBy("id", "vector").limit(ENTRIES).select("vector").collect()
    codebooks = scaled(np.array([r["vector"] for r in first], np.float64).reshape(len(first), width))
    codebooks = codebooks.reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    blocks = written(_blocks(kept), "vector-blocks")
    for _ in range(rounds if first else 0):
        codebooks = _moved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                assigned = _assign(*(batch[c][i].as_py() for c in ("sizes", "dictionaries", "places")), codebooks)
                nearest, distance = zip(*[found[1:] for found in assigned])
                codes = np.stack(nearest, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][i].values, batch["labels"][i].values, pa.array([c.tobytes().hex() for c in codes]), pa.array(sum(distance))],
                    ["id", "label", "code", "error"],
                )

    kinds = dict(kept.dtypes)
    return blocks.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as comma-joined decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    coded, codebooks = compress_vectors(tables.load(spark, folder, "embeddings"))
    coded = written(coded, "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    if of_label.count() <= BROADCAST_LABELS:
        of_label = F.broadcast(of_label)
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
