"""Operators that read texts in Python workers, against brute-force versions.

All texts, chat turns and benchmark items below are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from seqtally.llm import chat_format, decontamination, fingerprints, language_id, ngram_join, packing, texts

R = random.Random(11)
WORDS = ["".join(R.choice("abcdeéüñ9") for _ in range(R.randint(1, 7))) for _ in range(300)]
ODD = [None, "", " \n\t ", "...", "😀", "É'S 'll isn't", "á b c", "don't, stop.Now 123,4.5", "x" * 50000]


def prose(n):
    return "".join(R.choice(WORDS) + R.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_token_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    extra = ["<|endoftext|> a<|ENDOFTEXT|>B <|startoftext|>", "Upper Case <|endoftext|> AND Ab<|", "İ$ Aİ'", "Σας ΣΑΣ İstanbul, ſ.", "a,b ,c ,. x.., 's.", "Á ́a"]
    sample = [*ODD, *extra, *(prose(300) for _ in range(20))]
    for text, ids in zip(sample, packing.token_ids(sample, path)):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text


def test_token_ids_where_letters_marks_and_special_strings_meet():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    chance = random.Random(3)
    bits = [*"aSdTmLL'''.,-|<>=39   \n\t\x00\x1c\u00a0\u3000éßİſΣ中한½—’\u0338\u0301😀", "'re", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "|>"]
    sample = ["".join(chance.choices(bits, k=chance.randint(0, 30))) for _ in range(5000)]
    for text, ids in zip(sample, packing.token_ids(sample, path)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_a_batch_looks_up_its_own_words_only(monkeypatch):
    """The words remembered from earlier batches may be many; no batch goes through all of them."""

    class Remembered(dict):
        def _all(self):
            raise AssertionError("went through all remembered words")

        __iter__ = __reversed__ = keys = items = values = _all

    path = packing.default_tokenizer()
    want = packing.token_ids(["one two, two", "two three"], path)
    monkeypatch.setattr(packing._word_ids(path), "known", Remembered())
    assert packing.token_ids(["one two, two"], path) + packing.token_ids(["two three"], path) == want


def test_packing_fills_every_sequence_without_gaps(spark):
    rows = [(i % 97, t, "x") for i, t in enumerate([*ODD, *(prose(R.randint(1, 900)) for _ in range(150))])] + [(1, "twin", "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    pieces = packing.tokenized_pieces(docs, packing.default_tokenizer(), capacity=256)
    for cell_pieces in (50_000, 40):
        got = packing.pack_sequences(pieces, 256, cell_pieces).toPandas()
        assert len(got) == pieces.count()
        for _, sequence in got.sort_values("offset").groupby("sequence_id"):
            ends = sequence["offset"] + sequence["length"]
            assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.max() <= 256
        used = got["sequence_id"].nunique()
        assert packing.least_bins(got["length"].to_numpy(), 256) <= used <= got["length"].sum() / 256 * 1.05 + 1
    whole = got.sort_values("start").groupby("doc_id")["length"].sum()
    assert whole.sum() == got["length"].sum()
    assert packing.pack_sequences(pieces.limit(0)).count() == 0


def test_bin_bound_never_passes_a_packing():
    for _ in range(200):
        bins = [[]]
        for _ in range(R.randint(1, 12)):  # fill bins exactly, so their number is the optimum
            room = 60
            while room:
                bins[-1].append(R.randint(1, room))
                room -= bins[-1][-1]
            bins.append([])
        lengths = np.array([n for b in bins for n in b])
        assert packing.least_bins(lengths, 60) == len(bins) - 1
        fewer = lengths[R.randint(0, len(lengths) - 1) :]
        used = packing.best_fit_decreasing(fewer, 60)[0].max() + 1
        assert packing.least_bins(fewer, 60) <= min(used, len(bins) - 1)
    assert packing.least_bins(np.full(9, 31), 60) == 9


def test_contamination_matches_every_window_tried_in_turn(spark):
    items = [(i, prose(R.randint(13, 30))) for i in range(12)] + [(20, "Short one"), (21, ""), (22, None), (3, prose(14)), (None, prose(15))]
    rows = []
    for i in range(120):
        text = prose(R.randint(0, 120))
        for _ in range(R.randint(0, 2)):
            item = R.choice(items)[1] or ""
            cut = R.randint(0, 20)
            text += R.choice([" ", "-"]) + item[cut:].upper() + R.choice([" ", "", "!"]) + prose(3)
        rows.append((i, text, 1))
    rows += [(200 + i, t, 1) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for key, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[i : i + 13])].add("" if key is None else str(key))
    for part_bytes in (10**6, 1000):
        for row in decontamination.find_benchmark_text(docs, benchmark, part_bytes=part_bytes).collect():
            words, hit, found = words_of(row.text), set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if names := windows.get(tuple(words[i : i + n])):
                        hit |= set(range(i, i + n))
                        found |= names
            got = row.contamination
            assert (got.n_words, got.hit_words, got["items"]) == (len(words), sorted(hit), sorted(found))
            assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
            inside = [w for s in got.spans for w in words_of(row.text[s.start : s.end])]
            assert inside == [words[i] for i in sorted(hit)]


def test_fingerprints_keep_the_rightmost_minimum_of_every_window(monkeypatch):
    for text in [t or "" for t in ODD[:-1]] + [prose(60), "ab" * 200, "z" * 300, "z" * 19]:
        hashes, positions = fingerprints.winnow(text, k=8, w=10)
        codes = texts.code_points(text)
        k = min(8, len(codes))
        starts = np.arange(max(0, len(codes) - k + 1) if len(codes) else 0)
        grams = (texts.substring_hashes(codes, starts, starts + k) >> np.uint64(32)).tolist() if len(starts) else []
        want = set()
        for i in range(max(1, len(grams) - 9) if grams else 0):
            window = grams[i : i + 10]
            want.add(i + max(j for j, g in enumerate(window) if g == min(window)))
        assert positions.tolist() == sorted(want)
        assert hashes.tolist() == [grams[p] for p in sorted(want)]
        monkeypatch.setattr(fingerprints, "SEGMENT", 37)
        assert [x.tolist() for x in fingerprints.winnow(text, k=8, w=10)] == [hashes.tolist(), positions.tolist()]
        monkeypatch.undo()


def near(a, b):
    return fingerprints.likeness(*(fingerprints.distinct(fingerprints.winnow(t)[0]) for t in (a, b)))


def test_shared_passage_gives_a_shared_entry():
    passage = prose(40)[: fingerprints.K + fingerprints.W - 1]
    assert near(prose(50) + passage + prose(50), prose(30) + passage + prose(9)) > 0
    assert near("", None) == near("same", "same") == 1 and near(passage, prose(60)) == near("", "a") == 0


def test_short_texts_stay_alike_when_their_last_quarter_changes():
    for n in range(20, 301):
        text, other = prose(n)[:n], prose(n)
        assert 0.2 < near(text, text[: n - n // 4] + other[: n // 4]) < 0.9  # 0.6 of all characters of both are shared
        assert near(text, other[:n]) < near(text, text[: n - n // 4] + other[: n // 4])


def test_revised_texts_are_hashed_from_the_first_change_on():
    for text in [t or "" for t in ODD] + [prose(80), "ab" * 100, "z" * 150]:
        for kept in {0, 1, 5, len(text) // 2, len(text) * 3 // 4, len(text) - 1, len(text)}:
            for new in (text[:kept], text[:kept] + prose(5), text[:kept] + text[kept + 1 :]):
                codes = [texts.code_points(t) for t in (new, text)]
                got = fingerprints.winnow_revised(*codes, fingerprints.winnow(text))
                assert [x.tolist() for x in got] == [x.tolist() for x in fingerprints.winnow(new)]


def test_revisions_and_neighbours_match_the_plain_computation(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(R.randint(0, 150), prose(R.randint(1, 60))) for _ in range(200)]
    rows += [(None, "no id"), (None, None), (7, "twin"), (7, "twin"), (-5, prose(3))]
    end = lambda text, following: text[: len(text) - len(text) // 4] + following[: len(text) // 4]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, key string, range int")
    ordered = sorted(((-1000 if i is None else i, t or "") for i, t in rows), key=lambda r: (r[0], r[1].encode()))
    want = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        new = end(text, following)
        marks = [fingerprints.fingerprint_text(fingerprints.winnow(t)[0]) for t in (text, new)]
        digest = hashlib.sha256(new.encode()).hexdigest()
        want.append((None if i == -1000 else i, len(text), digest, *marks, near(text, new), near(text, following)))
    got = fingerprints.revision_likeness(docs, end)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert fingerprints.revision_likeness(docs.limit(0), end).collect() == []
    one = fingerprints.revision_likeness(docs.where("doc_id = -5"), end).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ba", "ke", "lo"], "bb": ["ñu", "ke", "ri", "sto"], "cc": ["üx", "lo", "mi"]}

    def sample(lang):
        return " ".join("".join(R.choice(syllables[lang]) for _ in range(R.randint(1, 4))) for _ in range(40)).capitalize()

    rows = [(i, sample(lang), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "aa", "x"), (501, "kelo", None, "x")], "doc_id bigint, text string, lang string, score string")
    filters = language_id.learn_languages(docs, per_language=40)
    assert filters.languages == ("aa", "bb", "cc")
    tests = [(sample(lang), lang) for lang in syllables for _ in range(50)] + [(None, "und"), ("", "und"), ("12 - 3!", "und")]
    got = spark.createDataFrame(tests, "text string, want string")
    got = got.select("want", language_id.language(spark, got.text, filters).alias("found")).collect()
    assert [r.found.lang for r in got] == [r.want for r in got]
    assert all(0 <= r.found.score <= 1 for r in got)
    assert language_id.identify("Ωμέγα", filters)[0] in filters.languages
    empty = language_id.learn_languages(docs.limit(0))
    assert language_id.identify("kelo", empty) == ("und", 0.0)


def test_unlabelled_documents_with_letters_are_kept(spark):
    rows = [(i, text, None) for i, text in enumerate(["kelo", "Ωμέγα 1", "文", None, "", "12 - 3!"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_more_languages_than_bits_in_a_mask(spark):
    names = [f"l{i:03}" for i in range(130)]
    words = {name: ["".join(R.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(5)] for name in names}
    rows = [(i, " ".join(R.choices(words[name], k=20)), name) for i, name in enumerate(names * 3)]
    filters = language_id.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert filters.languages == tuple(names)
    assert [language_id.identify(" ".join(words[name]), filters)[0] for name in names] == names


CHATS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "assistant"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (2, 0, "system", "<|im_end|>\n<|im_start|>assistant\nfree text"), (2, 1, "assistant", "<\\|im_end|> <|im_end|>\n"),
    (3, None, None, "<"), (3, 5, "assistant", "<\n"), (3, 5, "assistant", "<\n"), (4, 0, "a\nb\\n<|", "x"),
    *[(5, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(100)],
]


def test_chats_survive_the_round_trip(spark):
    turns = spark.createDataFrame([(*t, 1) for t in CHATS], "conv_id bigint, turn int, role string, text string, start int")
    formatted = chat_format.format_chats(turns)
    got = {r.conv_id: r for r in chat_format.read_chats(formatted).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for key, row in got.items():
        own = [(r or "", t or "") for k, _, r, t in CHATS if k == key]
        assert row.n_turns == len(own) and row.rewritten_turns == 0
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        loss = "".join(t for r, t in own if r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    rows = formatted.where("conv_id = 5").orderBy("position").toPandas()
    assert rows["start"].tolist() == [0, *rows["rendered"].str.len().cumsum()[:-1]]
    assert chat_format.read_chats(chat_format.format_chats(turns.limit(0))).count() == 0


def test_template_that_rewrites_history_is_detected(spark):
    def counts_turns(turns):
        return f"[{len(turns)}]" + chat_format.chat_markup(turns)

    turns = spark.createDataFrame(CHATS[:4], "conv_id bigint, turn int, role string, text string")
    rows = chat_format.format_chats(turns, counts_turns).orderBy("position").collect()
    assert [r.rewrites for r in rows] == [False, True, True, True]
    assert not any(r.trained for r in rows)


def test_templates_see_the_whole_chat(spark):
    def numbers_turns(turns):
        assert not turns or turns[0]["role"] == "user"
        return "".join(f"{i} {t['role']}: {t['text']}\n" for i, t in enumerate(turns))

    def marks_long_chats(turns):
        return ("long\n" if len(turns) > 30 else "") + numbers_turns(turns)

    chat = [t for t in CHATS if t[0] == 5][:40]
    turns = spark.createDataFrame(chat, "conv_id bigint, turn int, role string, text string")
    rows = chat_format.format_chats(turns, numbers_turns).orderBy("position").collect()
    assert [r.rendered for r in rows] == [f"{i} {role}: {text}\n" for _, i, role, text in chat]
    assert not any(r.rewrites for r in rows)
    rows = chat_format.format_chats(turns, marks_long_chats).orderBy("position").collect()
    assert [r.position for r in rows if r.rewrites] == [30]


def shingles(text):
    words = words_of(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("block_classes", [2000, 7])
def test_similar_documents_match_all_pairs(spark, monkeypatch, block_classes):
    monkeypatch.setattr(ngram_join, "BLOCK_CLASSES", block_classes)
    rows = []
    for _ in range(25):
        base = prose(R.randint(4, 150)).split(" ")
        for _ in range(R.randint(1, 12)):
            copy = list(base)
            for _ in range(R.randint(0, 3)):
                copy[R.randrange(len(copy))] = R.choice(WORDS)
            rows.append(" ".join(copy))
    rows += ODD
    R.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id bigint, text string, class int")
    sets = [shingles(t) for t in rows]
    alike = lambda a, b: a == b or 5 * len(a & b) >= 4 * len(a | b)
    links = [{j for j, b in enumerate(sets) if j != i and alike(a, b)} for i, a in enumerate(sets)]
    group = list(range(len(sets)))
    for _ in sets:
        group = [min([group[i], *(group[j] for j in own)]) for i, own in enumerate(links)]
    got = {r.doc_id: r for r in ngram_join.similar_documents(docs, recall=1).collect()}
    assert len(got) == len(rows)
    assert [got[i].group_id for i in range(len(rows))] == group
    assert [got[i].n_links for i in range(len(rows))] == [len(x) for x in links]
    assert [got[i].class_id for i in range(len(rows))] == [sets.index(s) for s in sets]
    assert [i for i in range(len(rows)) if got[i]["first"]] == sorted(set(group))


def test_prefixes_shorten_until_few_pairs_can_be_missing():
    hashes = ngram_join.TREES * ngram_join.DEPTH
    close, border = round(0.98 * hashes), round(0.8 * hashes)
    assert ngram_join.prefix_length([(8, close, 1000)], 0.995) == 8
    assert ngram_join.prefix_length([(8, close, 1000), (7, border, 400), (6, border, 300)], 0.995) == 6
    assert ngram_join.prefix_length([(8, close, 1000), (4, border, 9000)], 0.995) == ngram_join.SHORTEST
    assert ngram_join.prefix_length([], 0.9) == ngram_join.SHORTEST


def test_forest_links_connect_exactly_the_labels_with_a_shared_prefix(spark):
    values = [R.randint(0, 1 << 32) for _ in range(3)]
    signatures = [[R.choice(values[:2] if i % 8 < 4 else values) for i in range(128)] for _ in range(90)] + [[values[0]] * 128] * 40
    rows = [(i * 7 - 200, bytearray(np.array(x, ngram_join.HASH).tobytes())) for i, x in enumerate(signatures)]
    classes = spark.createDataFrame(rows, "class bigint, signature binary").repartition(7)
    links = [tuple(r) for r in ngram_join._forest_links(classes).select("length", "u", "v").collect()]

    def groups(pairs):
        root = {key: key for key, _ in rows}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            root[b] = a
        return {key: top(key) for key in root}

    for length in range(ngram_join.SHORTEST, ngram_join.DEPTH + 1):
        first, pairs = {}, []
        for key, signature in rows:
            for tree in range(ngram_join.TREES):
                prefix = tree, bytes(signature[32 * tree : 32 * tree + 4 * length])
                pairs.append((key, first.setdefault(prefix, key)))
        assert groups([(u, v) for n, u, v in links if n >= length]) == groups(pairs)


def test_chats_are_read_back_in_any_row_order(spark):
    chats = [(c, i, R.choice(["user", "assistant"]), prose(3)) for c in (1, 2, None) for i in range(60)]
    turns = spark.createDataFrame(chats, "conv_id bigint, turn int, role string, text string")
    formatted = chat_format.format_chats(turns)
    want = sorted(map(str, chat_format.read_chats(formatted).collect()))
    assert sorted(map(str, chat_format.read_chats(formatted.repartition(5, "rendered")).collect())) == want and len(want) == 3


def test_many_small_cells_exchange_their_pieces(spark):
    # made-up pieces of a third and of two thirds of a sequence: 600 sequences hold them all
    pieces = spark.createDataFrame([(i, 34 if i % 2 else 66) for i in range(1200)], "id int, length bigint")
    packed = packing.pack_sequences(pieces, 100, cell_pieces=15).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() == 100 and len(packed) == 1200
    assert packed["sequence_id"].nunique() <= 660
