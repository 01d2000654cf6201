"""Repeated passages against a version that compares every run of lines with every other."""

import random

import corpus_pipeline
from seqtally.llm.line_dedup import remove_repeated_passages


def removed_by_hand(docs, least):
    """Lines that lie in a run of ``least`` words or more which occurs at an earlier place."""
    lines = [(key, text.split("\n")) for key, text in docs]
    places = [(d, p) for d, (_, ls) in enumerate(lines) for p in range(len(ls))]
    removed = set()
    for d, p in places:
        for e, q in places:
            if (e, q) >= (d, p):
                break
            n = 0
            while p + n < len(lines[d][1]) and q + n < len(lines[e][1]) and lines[d][1][p + n] == lines[e][1][q + n]:
                n += 1
            if sum(len(line.split()) for line in lines[d][1][p : p + n]) >= least:
                removed |= {(lines[d][0], p + i) for i in range(n)}
    return removed


def test_later_copies_of_passages_go(spark):
    r = random.Random(3)
    kinds = ["", "a", "b b", "c c c", "d d d d d d", "e é", "  "] + [f"own {i}" for i in range(40)]
    for least in (6, 1):
        docs = []
        for i in range(40):
            text = [r.choice(kinds[: r.choice([7, 7, 47])]) for _ in range(r.randint(1, 12))]
            if docs and r.random() < 0.5:
                other = r.choice(docs)[1].split("\n")
                at = r.randrange(len(other))
                text[r.randrange(len(text)) :] = other[at : at + r.randint(1, 9)]
            docs.append((i, "\n".join(text)))
        rows = [(k, t, 1) for k, t in docs] + [(docs[4][0], docs[4][1], 1), (99, None, 1), (100, "", 1)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, pos int")
        got = remove_repeated_passages(df, least).collect()
        assert len(got) == len(rows)
        want = removed_by_hand([*docs, (100, "")], least)
        texts = dict(docs) | {99: None, 100: ""}
        for row in got:
            found = {(row.doc_id, i) for s in row.deduplicated.removed for i in range(s.start, s.end + 1)}
            assert found == {x for x in want if x[0] == row.doc_id}, (row, texts[row.doc_id])
            text = texts[row.doc_id]
            kept = text and [x for i, x in enumerate(text.split("\n")) if (row.doc_id, i) not in want]
            assert row.deduplicated.text == (text if not text else "\n".join(kept) if kept else None)


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, folder_of):
    # Made-up texts: four clean ones, copies, a near copy, benchmark text and texts without letters.
    r = random.Random(8)
    prose = lambda n: " ".join("".join(r.choice(["ba", "ke", "lo", "mi"]) for _ in range(r.randint(1, 4))) for _ in range(n))
    clean = [prose(120) for _ in range(4)]
    question = prose(30)
    near = clean[1].split(" ")
    near[60] = "changed"
    texts = [*clean, clean[0], " ".join(near), f"{question} {prose(20)}", None, "", "123 %%", f"{prose(70)}\n{clean[2]}"]
    docs = [(i, t, "aa", "s", len(t or ""), "x") for i, t in enumerate(texts)] + [(3, clean[3], "aa", "s", 1, "x")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, length string"
    folder = folder_of(documents=(docs, schema), benchmark=([(1, question)], "item_id bigint, text string"))
    got = corpus_pipeline.run(spark, folder).toPandas()
    assert sorted(got["doc_id"]) == [0, 1, 2, 3, 10]
    empty = folder_of(documents=([], schema), benchmark=([], "item_id bigint, text string"))
    assert corpus_pipeline.run(spark, empty).count() == 0
