"""The best documents for each of many queries, by the words they share.

Documents are turned into blocks with one list per query word: the documents
that have it, and how often. Only words of the queries are kept, so a block is
far smaller than its texts. Counts over all blocks give the weight of a word.

Within a block, a query first adds up its short lists document by document.
The sums behave like one more list with a known greatest value, next to the
long lists. All of them are then read side by side in document order: the greatest
values of each stretch of documents bound the scores there, and a stretch that
cannot reach the best scores so far is skipped. What one block finds raises
the bar for the next.

Scores are whole numbers, so the result does not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.llm.rows import written
from seqtally.llm.texts import SEGMENT, SPACE, substring_hashes, word_codes

BEST = 20
BLOCK_DOCUMENTS = 4_096
STRETCH = 64  # documents that are skipped or scored together
LONG_SHARE = 16  # a list is long if it holds at least one document in so many
VISITED = 8  # stretches scored before the bar is raised again
QUERY_BYTES = 4_000_000  # of query text searched at once; more text takes further passes

NO_ID = np.iinfo(np.int64).min
INDEX = (
    "ids array<bigint>, lengths binary, terms array<int>, holders array<int>, documents binary, times binary"
)


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """(number of the text, words of it): long texts in several pieces, cut between words."""
    for i, text in enumerate(texts):
        words, start = word_codes(text), 0
        while len(words) - start > SEGMENT:
            cut = words.rfind(b" ", start + 1, start + SEGMENT)
            cut = cut if cut > 0 else words.find(b" ", start + SEGMENT)
            if cut < 0:
                break
            yield i, words[start:cut]
            start = cut
        yield i, words[start:]


def words_of(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, hash) of every word, some texts at a time."""
    def hashed(group: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(b" " + b" ".join(words for _, words in group) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(joined == SPACE)) + 1
        starts, ends = edges[::2], edges[1::2]
        first = np.cumsum([1, *(len(words) + 1 for _, words in group[:-1])])
        owner = np.searchsorted(first, starts, side="right") - 1
        return np.array([i for i, _ in group])[owner], substring_hashes(joined, starts, ends)

    group, size = [], 0
    for piece in _pieces(texts):
        group.append(piece)
        size += len(piece[1])
        if size >= SEGMENT:
            yield hashed(group)
            group, size = [], 0
    if group:
        yield hashed(group)


class _Vocabulary:
    """Query words by number, found by their hash."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, bool)  # most words are ruled out by a few bits
        self.maybe[self.hashes & np.uint64(0xFFFFF)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions of known words, their numbers)"""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFFF)])
        number = np.searchsorted(self.hashes, hashes[at])
        known = self.hashes[np.minimum(number, len(self.hashes) - 1)] == hashes[at]
        return at[known], number[known]


def _index_block(ids: pa.Array, texts: list[str | None], vocabulary: _Vocabulary) -> list:
    lengths, found = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
    for owner, hashes in words_of(texts):
        lengths += np.bincount(owner, minlength=len(texts))
        at, number = vocabulary.find(hashes)
        found.append(number * BLOCK_DOCUMENTS + owner[at])
    postings, times = np.unique(np.concatenate(found), return_counts=True)
    terms, holders = np.unique(postings // BLOCK_DOCUMENTS, return_counts=True)
    documents = (postings % BLOCK_DOCUMENTS).astype(np.uint16)
    return [ids.to_pylist(), lengths.tobytes(), terms, holders, documents.tobytes(), times.astype(np.uint32).tobytes()]


def _index(docs: DataFrame, vocabulary) -> DataFrame:
    """One row per block of documents: ids, number of words, and the list of each query word that occurs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in INDEX.split(", ")]
        kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        for batch in batches:
            for first in range(0, len(batch), BLOCK_DOCUMENTS):
                part = batch.slice(first, BLOCK_DOCUMENTS)
                row = _index_block(part["id"], part["text"].to_pylist(), vocabulary.value)
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)

    return docs.mapInArrow(build, INDEX)


class _Block:
    """The lists of one block with the scores they give: long ones as rows over all documents, short ones as they are."""

    def __init__(self, row: dict, weights: np.ndarray, n_documents: int, n_words: int):
        self.ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
        length = np.frombuffer(row["lengths"], np.int64)
        holders = np.array(row["holders"], np.int64)
        terms = np.array(row["terms"], np.int64)
        documents = np.frombuffer(row["documents"], np.uint16).astype(np.int64)
        times = np.frombuffer(row["times"], np.uint32).astype(np.int64)
        measure = 100 - 25 + 25 * length * n_documents // max(n_words, 1)
        scores = np.repeat(weights[terms], holders) * (10**9 * times // (1000 * times + 12 * measure[documents]))
        self.stretches = -(-len(self.ids) // STRETCH)
        ends = np.cumsum(holders)
        is_long = holders * LONG_SHARE >= len(self.ids)
        self.long = {t: i for i, t in enumerate(terms[is_long].tolist())}
        self.rows = np.zeros((len(self.long), self.stretches * STRETCH), np.int64)
        in_long = np.repeat(is_long, holders)
        self.rows[np.repeat(np.arange(len(self.long)), holders[is_long]), documents[in_long]] = scores[in_long]
        self.greatest = self.rows.reshape(len(self.long), -1, STRETCH).max(axis=2)
        self.short = {
            t: (documents[end - n : end], scores[end - n : end])
            for t, n, end, long in zip(terms.tolist(), holders.tolist(), ends.tolist(), is_long.tolist())
            if not long
        }

    def search(self, query: dict[int, int], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) among ``best`` and this block, for a query of {word: times}."""
        sums = np.zeros(self.stretches * STRETCH, np.int64)
        for term in query.keys() & self.short.keys():
            documents, scores = self.short[term]
            sums[documents] += query[term] * scores
        long = [self.long[t] for t in query if t in self.long]
        times = np.array([query[t] for t in query if t in self.long], np.int64)
        sums = sums.reshape(-1, STRETCH)
        bound = sums.max(axis=1) + times @ self.greatest[long]
        left = np.flatnonzero(bound)
        while len(left):
            bar = best[0][-1] if len(best[0]) == k else 1
            left = left[bound[left] >= bar]
            now, left = left[:VISITED], left[VISITED:]
            if not len(now):
                break
            total = sums[now].ravel()
            if long:
                documents = (now[:, None] * STRETCH + np.arange(STRETCH)).ravel()
                total = total + times @ self.rows[np.ix_(long, documents)]
            good = np.flatnonzero(total >= bar)
            if len(good):
                scores = np.concatenate([best[0], total[good]])
                ids = np.concatenate([best[1], self.ids[now[good // STRETCH] * STRETCH + good % STRETCH]])
                first = np.lexsort((ids, -scores))[:k]
                best = scores[first], ids[first]
        return best


def _best_of_part(docs: DataFrame, items: list[tuple[int, str]], k: int) -> DataFrame:
    """(item, doc_id, score) for the given (item, text): at least the ``k`` best of each."""
    context = docs.sparkSession.sparkContext
    owner, hashes = (np.concatenate(x) for x in zip((np.empty(0, int), np.empty(0, np.uint64)), *words_of([t for _, t in items])))
    known = _Vocabulary(hashes)
    queries = [(item, {}) for item, _ in items]
    for i, term in zip(owner.tolist(), np.searchsorted(known.hashes, hashes).tolist()):
        queries[i][1][term] = queries[i][1].get(term, 0) + 1

    index = written(_index(docs, context.broadcast(known)), "word-lists")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x, np.int64) for x in batch["lengths"].to_pylist()]
            n, words = sum(int(np.count_nonzero(x)) for x in lengths), sum(int(x.sum()) for x in lengths)
            yield pa.RecordBatch.from_pydict({"documents": [n], "words": [words]})

    sizes = index.select("lengths").mapInArrow(measure, "documents bigint, words bigint")
    n_documents, n_words = sizes.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    weights = np.zeros(len(known.hashes), np.int64)
    holders = index.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders"))
    for term, n in holders.collect():  # at most one row per query word
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
    shared = context.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch.slice(i, 1).to_pylist()[0], weights, n_documents, n_words)
                best = [block.search(query, own, k) for (_, query), own in zip(queries, best)]
        item = np.repeat([item for item, _ in queries], [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate(x) for x in zip(*best))
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(item, pa.int64()), "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores}
        )

    return index.mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def best_documents(
    docs: DataFrame, queries: DataFrame, k: int = BEST, id_column: str = "doc_id", text_column: str = "text", query_bytes: int = QUERY_BYTES
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each query, highest score first.

    ``queries`` has item_id and text; repeated ones count once. Equal scores
    rank by document id, a missing id first. Only scores above 0 count, so a query
    without words, or whose words occur nowhere, has no rows. Repeated
    documents are ranked each. Queries are searched in parts of about ``query_bytes``.
    """
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    items = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    items = written(items.withColumn("item", F.monotonically_increasing_id()), "queries")
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / query_bytes))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).select("item", "text").collect()
        if own:
            best = _best_of_part(source, [tuple(row) for row in own], k)
            best = written(best, "found") if parts > 1 else best
            found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return best_documents(tables.load(spark, folder, "documents"), tables.load(spark, folder, "benchmark"))
