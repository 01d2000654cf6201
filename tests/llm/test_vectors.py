"""Vector search and vector codes against brute-force versions, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqtally.llm import vector_codes, vector_search

R = np.random.default_rng(5)
SCHEMA = "vec_id bigint, embedding array<float>, label int, key string"
BAD = [None, [], [0.5, None, 0.1, 0.2], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0]]


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, None if v is None else [None if x is None else float(x) for x in v], i % 3 or None, "x") for i, v in enumerate(vectors)], SCHEMA)


def kept_rows(df):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in df.collect()]
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def brute_nearest(df, every, k):
    rows = {(i, tuple(v)) for i, v, _ in kept_rows(df) if any(v)}
    want = []
    for q, v in sorted(rows):
        if q % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return want


def test_search_finds_all_of_a_small_table_with_copies_and_odd_vectors(spark):
    lengths = R.uniform(0.1, 3, (150, 1))  # inner products, not angles, decide
    vectors = [*BAD, [0.0] * 4, *(R.normal(size=(150, 4)) * lengths), *([[1.0, 2.0, 0.5, 0.25]] * 60)]
    df = table(spark, vectors)
    df = df.unionByName(df.where("vec_id > 200"))
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 5 == 0, k=7).orderBy("query_id", "rank").collect()
    want = brute_nearest(df, 5, 7)
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert [r["score"] for r in got] == pytest.approx([w[3] for w in want], rel=1e-12)


def test_search_of_few_or_no_vectors(spark):
    df = table(spark, [[1, 0], [0, 1], [1, 1]])
    assert [tuple(r) for r in vector_search.nearest_vectors(df, F.col("vec_id") == 0).collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]
    for empty in (df.limit(0), table(spark, BAD)):
        assert vector_search.nearest_vectors(empty, F.col("vec_id") == 0).collect() == []
    with pytest.raises(ValueError, match="same number"):
        vector_search.nearest_vectors(table(spark, [[1, 0], [0, 1, 2]]), F.lit(True))


def test_search_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 3_000)
    monkeypatch.setattr(vector_search, "QUERIES", 100)
    vectors = R.normal(size=(10_000, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = table(spark, vectors)
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 50 == 0).toPandas()
    assert found.groupby("query_id")["rank"].agg(list).map(lambda x: sorted(x) == list(range(1, 21))).all()
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[q].astype(float)
        scores[q] = -9
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 200 * 20 and hits / len(found) >= 0.9


def brute_codes(rows, parts, rounds):
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    numbers = [[math.floor(1024 * x) for x in v] for _, v, _ in rows]
    width = len(numbers[0]) // parts if rows else 0
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for v in numbers[:256]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min((far(v, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            own = [(cut(v)[p], nearest(cut(v)[p], p)[1]) for v in numbers]
            groups = {i: [v for v, at in own if at == i] for i in {at for _, at in own}}
            books[p] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else e for i, e in enumerate(books[p])]
    coded = []
    for (key, _, label), v in zip(rows, numbers):
        found = [nearest(part, p) for p, part in enumerate(cut(v))]
        coded.append((key, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label))
    text = ",".join(str(x) for book in books for e in book for x in e)
    totals = {label: sum(r[2] for r in coded if r[3] == label) for label in {r[3] for r in coded}}
    return [(*r[:3], totals[r[3]], hashlib.sha256(text.encode()).hexdigest()) for r in coded]


def test_codes_match_the_plain_computation(spark, folder_of):
    vectors = [*BAD, *np.round(R.normal(size=(380, 8)), 2), *([[0.25, -1, 3, 0, 0, 0, 0, 7]] * 30), [0.0] * 8, [-5000.0] * 8]
    df = table(spark, vectors)
    got = vector_codes.compressed_embeddings(spark, folder_of(embeddings=(df.collect(), df.schema)))
    assert sorted(map(tuple, got.collect())) == brute_codes(kept_rows(df), 4, 4)


def test_codes_of_few_or_no_vectors(spark, folder_of):
    for vectors in (BAD, [[1, 2, 3, 4]], [[1, 2, 3, 4]] * 3):
        df = table(spark, vectors)
        got = vector_codes.compressed_embeddings(spark, folder_of(embeddings=(df.collect(), df.schema))).collect()
        assert sorted(map(tuple, got)) == (brute_codes(kept_rows(df), 4, 4) if kept_rows(df) else [])
