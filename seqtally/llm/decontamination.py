"""Finding benchmark questions and answers inside documents.

Every run of 13 words of a benchmark item is a window (a shorter item is one
window). An Aho-Corasick automaton holds all windows and reads each
document's normalised text once, whatever the number of windows. Positions
of the matches are mapped back to the original text.
"""

from __future__ import annotations

import functools
import math
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from seqtally import tables
from seqtally.llm.rows import free_name, written
from seqtally.llm.texts import SPACE, normalised_words

WINDOW_WORDS = 13
CONTAMINATED_SHARE = 20  # contaminated from one hit word in so many on
PART_BYTES = 500_000  # benchmark text per automaton, which takes about 500 times as much memory
SCANNED_TOGETHER = 32_000_000  # characters scanned with one automaton before the next one is built

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCAN = "n_words bigint, hit_words array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def _automaton(items: list[tuple[str, str]], window: int):
    """Automaton over " word ... word " strings; each value is (words, items that have the window)."""
    import ahocorasick

    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised_words(text).decode("latin-1").split(" ")
        if words == [""]:
            continue
        for i in range(max(1, len(words) - window + 1)):
            run = words[i : i + window]
            windows.setdefault(f" {' '.join(run)} ", (len(run), set()))[1].add(item)
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    if windows:
        automaton.make_automaton()
    return automaton if windows else None


@functools.lru_cache(maxsize=1)  # one automaton in memory at a time
def _part_automaton(file: str, window: int):
    """The automaton of one part of the benchmark, from the copy of its file on this machine."""
    import pyarrow.parquet as pq
    from pyspark import SparkFiles

    rows = pq.read_table(SparkFiles.get(file)).to_pylist()
    return _automaton([(row["item"], row["text"]) for row in rows], window)


class _Text:
    """A text with the benchmark windows found in it so far."""

    def __init__(self, text: str | None):
        self.text, self.words = text, normalised_words(text)
        self.found: list[tuple[int, int]] = []  # end of a match in the normalised words, number of its words
        self.items: set[str] = set()

    def scan(self, automaton) -> None:
        if self.words and automaton:
            # One character per byte keeps positions simple; the automaton was built the same way.
            for end, (n, items) in automaton.iter(f" {self.words.decode('latin-1')} "):
                self.found.append((end, n))
                self.items |= items

    def result(self) -> tuple[int, list[int], list[str], list[dict]]:
        n_words = self.words.count(b" ") + 1 if self.words else 0
        if not self.found:
            return n_words, [], [], []
        spaces = np.flatnonzero(np.frombuffer(self.words, np.uint8) == SPACE)
        ends, lengths = np.array(self.found).T
        last = np.searchsorted(spaces, ends - 1)  # word before the closing space
        change = np.zeros(n_words + 1, np.int64)
        np.add.at(change, last + 1, -1)
        np.add.at(change, last + 1 - lengths, 1)
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        bounds = [m.span() for m in _WORD.finditer(self.text)]
        first = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
        runs = zip(hit[first], hit[np.append(first[1:], len(hit)) - 1])
        spans = [{"start": bounds[a][0], "end": bounds[b][1]} for a, b in runs]
        return n_words, hit.tolist(), sorted(self.items), spans


def _groups(batches: Iterator[pd.Series], size: int) -> Iterator[list[pd.Series]]:
    """Batches of texts, some at a time: until they hold ``size`` characters."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += int(batch.str.len().sum())
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _scanner(files: list[str], window: int):
    """A column function that scans a text for the benchmark parts in ``files``."""
    # With one part, its automaton stays; with several, more text is scanned with each before the next is built.
    size = SCANNED_TOGETHER if len(files) > 1 else 0

    @pandas_udf(SCAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, size):
            texts = [[_Text(text) for text in batch] for batch in group]
            for file in files:
                automaton = _part_automaton(file, window)
                for batch in texts:
                    for text in batch:
                        text.scan(automaton)
            for batch in texts:
                yield pd.DataFrame([text.result() for text in batch], columns=["n_words", "hit_words", "items", "spans"])

    return scan


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
    into: str | None = None,
) -> DataFrame:
    """``docs`` plus a column of n_words, hit_words (indexes), items, spans (code points), contaminated.

    It is named ``into``, by default ``free_name(docs, "contamination")``.
    ``benchmark`` has item_id and text. It is written in parts of about
    ``part_bytes``, which Spark copies to the machines; workers build the
    automaton of one part at a time, so neither its size nor the number of parts changes the
    result. Items without words, and documents without words, match nothing. An
    item without an id counts as the item ''. A document is contaminated when
    at least one word in 20 lies in a window.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = written(items.repartition(max(1, math.ceil(size / part_bytes)), "item", "text"), "benchmark").inputFiles()
    for part in parts:
        spark.sparkContext.addFile(part)
    scan = _scanner([posixpath.basename(part) for part in parts], window)
    into = into or free_name(docs, "contamination")
    found, hits = docs.withColumn(into, scan(F.col(text_column))), F.size(F.col(into)["hit_words"])
    contaminated = (hits > 0) & (hits * CONTAMINATED_SHARE >= F.col(into)["n_words"])
    return found.withColumn(into, F.col(into).withField("contaminated", contaminated))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, tables.load(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        F.size("contamination.hit_words").cast("bigint").alias("n_hit"),
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        "contamination.contaminated",
    )
