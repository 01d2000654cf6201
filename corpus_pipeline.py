"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept and decides about
all of them: texts in no known language go, passages that repeat earlier ones
are cut out, one document of each near-duplicate group stays, documents with
benchmark text go, and what remains is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.llm import decontamination, language_id, line_dedup, ngram_join, packing
from seqtally.llm.rows import free_name, row_identity, written

# Least share of a text's n-grams that its language must know.
KNOWN_SHARE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts that look like none of the corpus's languages.

    Where no document names its language, every text with a letter stays.
    """
    filters = language_id.learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "_found")
    found = docs.withColumn(name, language_id.language(spark, F.col("text"), filters))
    known = (F.col(name)["lang"] != language_id.UNDETERMINED) & (F.col(name)["score"] >= KNOWN_SHARE)
    return found.where(known).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of passages; a document of which nothing is left goes."""
    name = free_name(docs, "deduplicated")
    text = F.col(name)["text"]
    cut = line_dedup.remove_repeated_passages(docs, into=name).where(text.isNotNull())
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    found = written(ngram_join.similar_documents(docs), "similar")
    firsts = found.where("first").groupBy("row_key").count()
    key = free_name(docs, "_row_key")
    kept = docs.withColumn(key, row_identity()).join(firsts.select(F.col("row_key").alias(key)), key, "left_semi")
    if not firsts.where("count > 1").isEmpty():  # rows repeated with id and text
        kept = kept.dropDuplicates([key])
    return kept.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least one word in 20 is benchmark text."""
    name = free_name(docs, "contamination")
    found = decontamination.find_benchmark_text(docs, tables.load(spark, sf_dir, "benchmark"), into=name)
    return found.where(~F.col(name)["contaminated"]).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's pieces in sequences of 2048 tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_passages),
    ("ngram_join", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = tables.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
