"""Fast text primitives for Python workers: words, and hashes of all substrings of one kind.

A word is a run of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased and nothing else folded.
"""

from __future__ import annotations

import numpy as np

# Byte -> byte: A-Z to a-z, other ASCII outside letters and digits to a space, the rest unchanged.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
SPACE = 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
SEGMENT = 1 << 20  # characters hashed at once, so that memory does not grow with the text


def word_codes(text: str | None) -> bytes:
    """A text as UTF-8 with one space for every character that is in no word."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES)


def normalised_words(text: str | None) -> bytes:
    """The words of a text as UTF-8, joined by single spaces; empty without words."""
    return b" ".join(word_codes(text).split())


def word_bounds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of each word in the bytes of ``normalised_words``."""
    if not len(words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    spaces = np.flatnonzero(words == SPACE)
    return np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(words)]])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        ones = np.ones(1, np.uint64)
        _powers = tuple(
            np.concatenate([ones, np.cumprod(np.full(size, b, np.uint64))]) for b in (_BASE, _INVERSE)
        )
    return _powers


def substring_hashes(codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hash of each ``codes[start:end]``, equal for equal contents wherever they stand."""
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run; no words, none."""
    words = np.frombuffer(normalised_words(text), np.uint8)
    starts, ends = word_bounds(words)
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(starts) >= size:
        starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    return np.unique(substring_hashes(words, starts, ends))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
