"""Packing tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a remainder;
everything else stays whole. Pieces are dealt to cells of bounded size, and
each cell is packed best fit decreasing. Dual feasible functions give a lower
bound on the sequences that any packing of the cell needs; a cell that meets
its bound is certified. The cells with a gap, and the emptiest sequence of each
certified cell, then exchange their pieces and are packed again, as long as
that saves sequences.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.llm.rows import written

SEQUENCE_TOKENS = 2048
SEPARATOR = 0  # id after each document
CELL_PIECES = 50_000
TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 700_000  # per Python worker
REMEMBERED_BYTES = 64  # of a word
BATCH_CHARACTERS = 2_000_000  # tokenized at once; a longer text is never split

PIECES = "piece int, start bigint, length bigint, ids binary"

# Byte -> byte: A-Z to a-z and white space to a space, as the vocabulary has neither.
_PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if chr(b) in "\t\n\v\f\r" else b for b in range(256))
_LETTER, _MARK, _SPACE = 1, 2, 3
_KINDS = np.array([(_SPACE if b == 32 else _LETTER if chr(b).isalpha() else _MARK) if b < 128 else 0 for b in range(256)], np.uint8)
_SPECIAL = b"\xff"  # in no UTF-8 text; stands before the id of a special string


class _WordIds:
    """Ids of words and of the marks after them, as little-endian 32-bit integers; common ones are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content.encode(): b" %b%d " % (_SPECIAL, i) for i, token in added.items()}
        self.known: dict[bytes, bytes] = {}

    def _encode(self, word: bytes) -> bytes:
        if word.startswith(_SPECIAL):
            ids = [int(word[1:])]
        elif word.isalpha():  # ASCII letters only, which need no normalising
            ids = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.known.get, words))
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                found[i] = ids = self._encode(word.strip())
                # The commonest words come first, and long ones hardly come again.
                if len(self.known) < REMEMBERED_WORDS and len(word) <= REMEMBERED_BYTES:
                    self.known[word] = ids
        return found


_word_ids = functools.lru_cache(maxsize=1)(_WordIds)


def _word_starts(codes: np.ndarray) -> np.ndarray:
    """Where a word begins, with the space before it, or the marks or digits after an ASCII letter.

    The vocabulary joins nothing across these places, so what lies between
    them can be encoded by itself.
    """
    kinds = _KINDS[codes]
    starts = kinds == _SPACE
    starts[1:] |= (kinds[1:] == _MARK) & (kinds[:-1] == _LETTER)
    return np.flatnonzero(starts)


def token_ids(texts: list[str | None], tokenizer_path: str) -> list[bytes]:
    """Each text's ids, as the tokenizer gives them without special tokens, in little-endian 32-bit integers.

    Each different word of the batch is looked up once.
    """
    ids = _word_ids(tokenizer_path)
    raw = []
    for text in texts:
        own = (text or "").encode("utf-8", "replace")
        for content, mark in ids.special.items():
            own = own.replace(content, mark)
        raw.append(b" " + own)
    ends = np.cumsum([0, *map(len, raw)])
    codes = b"".join(raw).translate(_PLAIN_BYTES)
    starts = _word_starts(np.frombuffer(codes, np.uint8))
    bounds = pa.py_buffer(np.append(starts, len(codes)))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(codes)]).dictionary_encode()
    joined = pa.array(ids.of(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
    places = np.append(0, np.cumsum(pc.binary_length(joined)))[np.searchsorted(starts, ends)].tolist()
    encoded = (joined.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [encoded[start:end] for start, end in itertools.pairwise(places)]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids): each document's ids plus a separator, cut every ``capacity`` ids.

    A missing or empty text is the separator alone. Repeated rows are separate documents.
    """
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.array([len(text or "") for text in batch["text"]], np.int64)
            for _, part in batch.groupby(sizes.cumsum() // BATCH_CHARACTERS):
                rows = []
                for key, ids in zip(part["key"], token_ids(list(part["text"]), tokenizer_path)):
                    ids += separator
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        rows.append((key, piece, start, len(own) // 4, own))
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_column).cast("string").alias("key"), F.col(text_column).alias("text"))
    pieces = source.mapInPandas(cut, f"key string, {PIECES}")
    return pieces.select(F.col("key").cast(docs.schema[id_column].dataType).alias(id_column), "piece", "start", "length", "ids")


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that hold ``lengths``, from dual feasible functions.

    Such a function maps lengths so that no bin's total can pass 1; the sum
    over all pieces is then at most the number of bins. Two families are
    tried: one that ignores small pieces and counts large ones as whole bins,
    and one that rounds down to multiples of 1/k after scaling by k + 1.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    small = np.arange(0, capacity // 2 + 1)  # pieces under this length are ignored
    below = np.where(small > 0, total[np.maximum(small - 1, 0)], 0)
    whole = number[-1] - number[capacity - small]
    best = int(np.max(whole + -(-(total[capacity - small] - below) // capacity)))
    for k in range(1, 101):
        scaled = (k + 1) * sizes
        exact = scaled % capacity == 0
        # in units of 1 / (k * capacity)
        value = np.where(exact, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece: longest first, each into the fullest bin that still holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, opened
            opened += 1
        bins[i], offsets[i] = b, capacity - room
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)
    return bins, offsets


def _pack_cells(pieces: DataFrame, cells: int, exchange: int, capacity: int) -> DataFrame:
    """``_row`` and ``length`` packed within each cell; ``_open`` marks what takes part in the next exchange."""

    def pack(cell: pd.DataFrame) -> pd.DataFrame:
        lengths = cell["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths)
        gap = len(fill) > least_bins(lengths, capacity)
        first = (exchange << 50) + (int(cell["_cell"].iloc[0]) << 20)
        return pd.DataFrame(
            {
                "_row": cell["_row"],
                "length": lengths,
                "sequence_id": first + bins,
                "offset": offsets,
                "_open": gap & (fill[bins] < capacity) | (bins == fill.argmin()) & (fill.min() < capacity),
            }
        )

    dealt = pieces.select("_row", "length", F.pmod(F.xxhash64("_row", F.lit(exchange)), F.lit(cells)).alias("_cell"))
    return dealt.groupBy("_cell").applyInPandas(
        pack, "_row bigint, length bigint, sequence_id bigint, offset bigint, _open boolean"
    )


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, cell_pieces: int = CELL_PIECES) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; needs ``length`` from 1 to ``capacity``.

    Other columns travel along, so pass ids or only what stands for them.
    Sequence ids are unique but not consecutive; offsets in a sequence follow
    on from 0 without a gap. An empty table gives an empty result.
    """
    stored = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    cells = lambda n: max(1, math.ceil(n / cell_pieces))
    packed = written(_pack_cells(stored, cells(stored.count()), 0, capacity), "packing")
    for exchange in itertools.count(1):
        loose = packed.where("_open")
        n, before = loose.agg(F.count("_row"), F.countDistinct("sequence_id")).first()
        if before < 2:
            break
        again = written(_pack_cells(loose, cells(n), exchange, capacity), "packing")
        if again.agg(F.countDistinct("sequence_id")).first()[0] >= before:
            break
        packed = written(packed.where("NOT _open").unionByName(again), "packing")
    return stored.join(packed.select("_row", "sequence_id", "offset"), "_row").drop("_row")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, checksum of its ids, place."""
    pieces = tokenized_pieces(docs, tokenizer_path or default_tokenizer())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_sequences(pieces)


def packed_document_table(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(tables.load(spark, folder, "documents"))
