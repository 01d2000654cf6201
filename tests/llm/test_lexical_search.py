"""Ranked word search against a plain computation, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from seqtally.llm import lexical_search

R = random.Random(3)
WORDS = ["".join(R.choice("abcdeé9") for _ in range(R.randint(1, 4))) for _ in range(400)]
ODD = [None, "", " \n", "...", "Ab aB AB ab", "É é", "x" * 3_000, "tie one", "tie one", "tie one"]


def prose(n):
    return "".join(R.choices(WORDS, [1 / (i + 1) for i in range(400)])[0] + R.choice([" ", ", ", ".\n"]) for _ in range(n))


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n, words = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counted for t in c)
    want = []
    for item, text in set(items):
        found = []
        for (i, c), size in zip(counted, sizes):
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 100 - 25 + 25 * size * n // words
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                found.append((-score, -1 if i is None else i, i))
        want += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(want, key=str)


@pytest.fixture
def small_batches(spark):
    """Rows reach the workers 70 at a time, so that each task has several blocks."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 70)
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("query_bytes", [10**6, 300])
def test_ranks_equal_the_plain_computation(spark, small_batches, query_bytes):
    texts = [*ODD, *(prose(R.randint(1, 120)) for _ in range(700)), prose(4_000)]
    docs = [(i * 7 % 1000 if i != 20 else None, t) for i, t in enumerate(texts)] + [(5, "twin tie")] * 3
    items = [("a", prose(12)), ("a", prose(3)), ("b", "tie tie TWIN"), (None, "É ab"), ("c", None), ("d", "..."), ("e", "nowhere")]
    items += [(f"q{i}", prose(R.randint(1, 25))) for i in range(20)] + [("b", "tie tie TWIN")]
    docs_df = spark.createDataFrame([(*d, "x", 0) for d in docs], "doc_id bigint, text string, id string, score int")
    queries = spark.createDataFrame(items, "item_id string, text string")
    got = lexical_search.best_documents(docs_df, queries, 5, query_bytes=query_bytes)
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, [x for x in items if x[1] is not None], 5)


def test_long_texts_are_cut_between_words(monkeypatch):
    texts = [*ODD, prose(500), " ".join(["long" * 100, "a"] * 5), None, prose(3), ""]
    count = lambda: Counter((i, h) for owner, hashes in lexical_search.words_of(texts) for i, h in zip(owner.tolist(), hashes.tolist()))
    whole = count()
    monkeypatch.setattr(lexical_search, "SEGMENT", 50)
    assert count() == whole and sum(whole.values()) == sum(len(terms(t)) for t in texts)


def test_search_with_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("q", "b")], "item_id string, text string")
    assert lexical_search.best_documents(docs.limit(0), queries).collect() == []
    assert lexical_search.best_documents(docs, queries.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in lexical_search.best_documents(docs, queries).collect()] == [("q", 1, 1)]
