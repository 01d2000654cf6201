"""Document fingerprints by winnowing.

All runs of K characters are hashed, and of every W neighbouring hashes the
least is kept, the rightmost if several are equal, together with its
position. Two texts that share a passage of at least K + W - 1 characters
therefore always share a fingerprint entry, and no match is shorter than K
characters.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from seqtally.llm.rows import numbered
from seqtally.llm.texts import SEGMENT, code_points, substring_hashes

# Small enough that a text of 20 characters keeps several entries.
K = 6
W = 4

RANGES_PER_PARTITION = 4
ROWS_AT_ONCE = 200  # fingerprints are larger than their texts
NO_ID = -(1 << 63)
REVISED = (
    "key bigint, n_chars bigint, revised_sha256 string, fingerprint string, revised_fingerprint string, "
    "near_revised double, near_next double"
)

_LOW = np.uint64(0xFFFFFFFF)


def _window_minima(keys: np.ndarray, w: int) -> np.ndarray:
    """The least key of every window of ``w``, from the minima of ever wider windows."""
    w = min(w, len(keys))
    width = 1
    while width < w:
        step = min(width, w - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return keys


def winnow(text: str | np.ndarray | None, k: int = K, w: int = W) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) kept for a text or its code points, by position.

    A text shorter than k is hashed whole; an empty or missing one has no
    entries. Long texts are taken in overlapping segments, which gives the
    same entries as the whole.
    """
    codes = text if isinstance(text, np.ndarray) else code_points(text or "")
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    k = min(k, len(codes))
    grams = len(codes) - k + 1
    found = []
    for first in range(0, max(1, grams - w + 1), SEGMENT):
        n = min(grams - first, SEGMENT + w - 1)
        hashes = substring_hashes(codes[first : first + n + k - 1], slice(0, n), slice(k, n + k))
        # Of equal hashes the rightmost has the least key.
        keys = (hashes & ~_LOW) | np.arange(n - 1, -1, -1, dtype=np.uint64)
        minima = _window_minima(keys, w)
        # Windows that keep the same position are neighbours.
        minima = minima[np.append(True, minima[1:] != minima[:-1])]
        positions = first + n - 1 - (minima & _LOW).astype(np.int64)
        again = int(bool(found) and found[-1][1][-1] == positions[0])
        found.append(((minima >> np.uint64(32)).astype(np.int64)[again:], positions[again:]))
    hashes, positions = zip(*found)
    return (hashes[0], positions[0]) if len(found) == 1 else (np.concatenate(hashes), np.concatenate(positions))


def winnow_revised(
    codes: np.ndarray, before: np.ndarray, entries: tuple[np.ndarray, np.ndarray], k: int = K, w: int = W
) -> tuple[np.ndarray, np.ndarray]:
    """``winnow(codes)``, given the code points and entries of an earlier version.

    Only what follows the beginning that both share is hashed again.
    """
    n = min(len(codes), len(before))
    differs = codes[:n] != before[:n]
    shared = int(differs.argmax()) if differs.any() else n
    same = shared - k - w + 2  # windows that lie wholly in the shared beginning
    if same <= w:
        return winnow(codes, k, w)
    first = same - w + 1  # an entry from here on may belong to a window that began earlier
    hashes, positions = winnow(codes[first:], k, w)
    new, old = positions + first >= same, entries[1] < same
    return np.concatenate([entries[0][old], hashes[new]]), np.concatenate([entries[1][old], positions[new] + first])


def fingerprint(text: Column, k: int = K, w: int = W) -> Column:
    """Fingerprint of a text column: array of (hash, position), by position."""

    @pandas_udf("hashes array<bigint>, positions array<bigint>")
    def entries(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([winnow(t, k, w) for t in texts], columns=["hashes", "positions"])

    return entries(text)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The hashes of a fingerprint as a sorted set."""
    ordered = np.sort(hashes.astype(np.uint32))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the hashes in two sorted sets that both have; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    at = np.searchsorted(a, b)
    both = int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
    return both / (len(a) + len(b) - both)


def fingerprint_text(hashes: np.ndarray) -> str:
    """The hashes of a fingerprint in order, as base64 of little-endian 32-bit numbers."""
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def _range_of(key: Column, cuts: list[int]) -> Column:
    """Number of the range [cut, next cut) that holds ``key``: first among groups of cuts, then inside one."""
    width = math.isqrt(len(cuts)) + 1
    upto = lambda values: F.greatest(F.size(F.filter(values, lambda cut: cut <= key)), F.lit(1)) - 1
    group = upto(F.lit(cuts[::width]))
    return group * width + upto(F.slice(F.lit(cuts), group * width + 1, width))


def _with_followers(docs: DataFrame) -> DataFrame:
    """``key`` and text in key order within ranges; each range ends with a copy of the row that follows it (``guest``)."""
    spark = docs.sparkSession
    ids = numbered(docs.select("key"), ["key"], "order")
    n = ids.count()
    ranges = max(1, min(n, RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    # One key per range, whatever the number of rows.
    cuts = sorted({r["key"] for r in ids.where(F.col("row_number") % -(-max(n, 1) // ranges) == 0).select("key").collect()}) or [0]
    own = _range_of(F.col("key"), cuts)
    place = lambda number, guest: F.struct(number.cast("int").alias("range"), F.lit(guest).alias("guest"))
    before = F.pmod(F.col("own") - 1, F.lit(len(cuts)))
    places = F.when(F.col("key").isin(cuts), F.array(place(F.col("own"), False), place(before, True)))
    placed = docs.withColumn("own", own).select("key", "text", F.inline(F.coalesce(places, F.array(place(F.col("own"), False)))))
    return placed.repartition("range").sortWithinPartitions("range", "guest", "key", "text")


def revision_likeness(
    docs: DataFrame, revise: Callable[[str, str], str], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Fingerprints of every text and of a revised version, and how alike they and the next text are.

    ``revise`` makes the new version of a text from it and the next one. Documents follow one another by
    id (an integer; missing ones first), equal ids by text; after the last comes
    the first. Missing texts count as empty. Result: id, n_chars, revised_sha256,
    fingerprint, revised_fingerprint, near_revised, near_next.

    Texts are shuffled once. A task holds two neighbouring texts at a time and hashes each once.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # range, key, text, code points, entries, distinct hashes
        for batch in batches:
            rows = []
            for key, text, number, guest in batch.itertuples(index=False):
                codes = code_points(text)
                entries = winnow(codes)
                now = (number, key, text, codes, entries, distinct(entries[0]), guest)
                if last and last[0] == number and not last[-1]:
                    rows.append(_compared(last, now, revise))
                last = now
                if len(rows) == ROWS_AT_ONCE:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    names = [column.split()[0] for column in REVISED.split(", ")]
    source = docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    compared = _with_followers(source).mapInPandas(compare, REVISED)
    return compared.select(F.when(F.col("key") != NO_ID, F.col("key")).alias(id_column), *names[1:])


def _compared(own: tuple, following: tuple, revise: Callable[[str, str], str]) -> tuple:
    _, key, text, codes, entries, own_hashes, _ = own
    revised = revise(text, following[2])
    hashes, _ = winnow_revised(code_points(revised), codes, entries)
    return (
        key,
        len(codes),
        hashlib.sha256(revised.encode()).hexdigest(),
        fingerprint_text(entries[0]),
        fingerprint_text(hashes),
        likeness(own_hashes, distinct(hashes)),
        likeness(own_hashes, following[5]),
    )
