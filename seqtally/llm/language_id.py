"""Language identification with Bloom filters that answer for all languages at once.

The filters of all languages share their hash functions and are stored bit
sliced: slot i holds one bit per language, in as many 64-bit masks as needed. Looking an n-gram up therefore
reads a few slots, and the AND of their bitmasks names every language whose
filter contains the n-gram. A text's n-grams are counted per language; the
counts are corrected for each filter's false positives, and the highest wins.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf

from seqtally import tables
from seqtally.llm.texts import SEGMENT, code_points, mixed

GRAM = 4  # characters, word boundaries included
HASHES = 3
SLOTS = 1 << 21
SAMPLE_PER_LANGUAGE = 3_000  # labelled texts a language is learned from, on average at most
LEAST_SHARE = 0.002  # of a language's texts that hold an n-gram of its filter
LEAST_RATIO = 0.2  # of the n-gram's share in the language that uses it most
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilters:
    languages: tuple[str, ...]  # bit 0, 1, ...
    slots: np.ndarray  # uint64 bitmask per slot, one row of them for each 64 languages
    false_positives: np.ndarray  # chance per language that its filter claims an unknown n-gram


@functools.cache
def _folding() -> np.ndarray:
    """Code point -> its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x323B0):  # letters end before this code point
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _letters(text: str | None) -> np.ndarray:
    """Lower-case letters with one space for everything between words, and one at both ends."""
    codes = _folding()[code_points(f" {text or ''} ")]
    space = codes == 32
    return codes[~(space & np.append(False, space[:-1]))]


def _gram_hashes(letters: np.ndarray) -> np.ndarray:
    n = len(letters) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = packed * np.uint64(0x110001) + letters[i : i + n]
    return mixed(packed)


def _slot_numbers(hashes: np.ndarray, i: int, slots: int) -> np.ndarray:
    """The i-th slot of each n-gram, from one hash by double hashing."""
    return ((hashes + np.uint64(i) * ((hashes >> np.uint64(32)) | np.uint64(1))) % np.uint64(slots)).astype(np.int64)


def _by_language(values: dict[str, float]) -> Column:
    """The value of each row's language."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("language")]


def learn_languages(
    docs: DataFrame,
    per_language: int = SAMPLE_PER_LANGUAGE,
    slots: int = SLOTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Filters learned from labelled rows; rows without a language or text are skipped.

    Each language is learned from whole texts of about ``per_language``
    rows chosen by a hash of their id, or all rows if there are fewer. Without
    labelled rows there are no languages.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    sizes = {r.language: r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageFilters((), np.zeros((0, slots), np.uint64), np.zeros(0))
    sampled = _by_language({name: min(1.0, per_language / n) * 1_000_000 for name, n in sizes.items()})
    keep = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < sampled

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                per_text = [np.unique(_gram_hashes(_letters(text))) for text in texts]
                gram, n = np.unique(np.concatenate(per_text), return_counts=True)
                yield pd.DataFrame({"language": language, "gram": gram.view(np.int64), "texts": n})
            yield pd.DataFrame({"language": list(batch["language"]), "gram": None, "texts": 1})

    sample = labelled.where(keep).select("language", "text")
    seen = sample.mapInPandas(grams, "language string, gram bigint, texts bigint").groupBy("language", "gram")
    seen = seen.agg(F.sum("texts").alias("texts")).persist()
    learned = {r.language: r.texts for r in seen.where("gram IS NULL").collect()}
    share = F.col("texts") / _by_language({name: learned.get(name, 1) for name in languages})
    number = _by_language({name: i for i, name in enumerate(languages)})
    shares = seen.where("gram IS NOT NULL").select(
        "gram",
        share.alias("share"),
        F.floor(number / 64).alias("row"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"), number % 64).alias("bit"),
    )
    shares = shares.where(F.col("share") >= LEAST_SHARE)
    masks = shares.groupBy("gram").agg(F.collect_list(F.struct("share", "row", "bit")).alias("uses"), F.max("share").alias("most"))
    rows = range(-(-len(languages) // 64))

    def mask_of(row: int) -> Column:
        uses = F.filter("uses", lambda u: (u["row"] == row) & (u["share"] >= F.col("most") * LEAST_RATIO))
        return F.aggregate(uses, F.lit(0).cast("bigint"), lambda mask, u: mask.bitwiseOR(u["bit"]))

    masks = masks.select("gram", *[mask_of(row).alias(f"mask{row}") for row in rows]).toPandas()  # bounded by the n-grams of the sample
    seen.unpersist()
    filters = np.zeros((len(rows), slots), np.uint64)
    gram = masks["gram"].to_numpy(np.int64).view(np.uint64)
    for i in range(HASHES):
        places = _slot_numbers(gram, i, slots)
        for row in rows:
            np.bitwise_or.at(filters[row], places, masks[f"mask{row}"].to_numpy(np.int64).view(np.uint64))
    filled = [np.mean((filters[b // 64] >> np.uint64(b % 64)) & np.uint64(1)) for b in range(len(languages))]
    return LanguageFilters(languages, filters, np.array(filled) ** HASHES)


def identify(text: str | None, filters: LanguageFilters) -> tuple[str, float]:
    """(language, score): the language that claims most n-grams, and the share of the n-grams it claims."""
    letters = _letters(text)
    if len(letters) < 2 or not filters.languages:  # at most the space that stands for everything else
        return UNDETERMINED, 0.0
    claimed, n = np.zeros(len(filters.languages)), 0
    for first in range(0, len(letters), SEGMENT):
        hashes = _gram_hashes(letters[first : first + SEGMENT + GRAM - 1])
        places = [_slot_numbers(hashes, i, filters.slots.shape[1]) for i in range(HASHES)]
        masks = [functools.reduce(np.bitwise_and, [row[p] for p in places]) for row in filters.slots]
        claimed += [np.count_nonzero(masks[b // 64] & np.uint64(1 << b % 64)) for b in range(len(claimed))]
        n += len(hashes)
    true = (claimed - n * filters.false_positives) / (1 - np.minimum(filters.false_positives, 0.999))
    best = int(np.argmax(true))
    return filters.languages[best], float(np.clip(true[best] / max(n, 1), 0, 1))


def language(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; ``und`` and 0 if it is null or has no letter."""
    shared = spark.sparkContext.broadcast(filters)  # SLOTS * 8 bytes for each 64 languages

    @pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([identify(t, shared.value) for t in batch], columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Predicted language of every document; one fold in ``folds`` is held out from learning."""
    docs = tables.load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
    filters = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(spark, F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
