"""Code suggestions for country spellings that no lookup resolves.

Similarity is learned from the known spellings: ISO names, common names,
aliases, and the spellings in the data that already resolve. Each text is
normalised (lower case, accents folded, punctuation to spaces) and cut into
character trigrams weighted by TF-IDF, where the inverse document frequency
is learned over the known spellings; suggestions rank by cosine similarity.

Pairs are formed only through an equi-join on shared trigrams, so a spelling
meets just the known spellings it has something in common with; no pair
without a shared trigram is ever produced and no candidate list is capped.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import strip_region
from seqtally.operators.geo import ALIASES, DIMENSION_MAX_ROWS, CountryDimension, mappable
from seqtally.sources import files

# Accented Latin letters folded to their base letter by Unicode decomposition;
# the two letters without a decomposition are folded by hand.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįłñńňòóôõöøōőřśšşťùúûüūůűųýÿžźż"
_NO_DECOMPOSITION = {"ł": "l", "ø": "o"}
PLAIN = "".join(
    _NO_DECOMPOSITION.get(ch, unicodedata.normalize("NFKD", ch)[0]) for ch in ACCENTED
)


def normalise(c) -> F.Column:
    text = F.translate(F.lower(c), ACCENTED, PLAIN)
    text = F.regexp_replace(text, "[^a-z0-9]+", " ")
    return F.trim(text)


def trigram_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    """(key, gram, tf) for the character trigrams of the normalised, space-padded text."""
    padded = F.concat(F.lit("  "), normalise(F.col(text)), F.lit(" "))
    grams = df.select(
        key,
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)
            )
        ).alias("gram"),
    )
    return grams.groupBy(key, "gram").agg(F.count(F.lit(1)).alias("tf"))


def known_spellings(dim_table: DataFrame, aliases_df: DataFrame, resolved: DataFrame) -> DataFrame:
    """(cand, code, source) for every spelling whose code is known."""
    names = dim_table.select(F.col("name").alias("cand"), F.col("alpha_3").alias("code"), F.lit("name").alias("source"))
    commons = dim_table.where(F.col("common_name").isNotNull()).select(
        F.col("common_name").alias("cand"), F.col("alpha_3").alias("code"), F.lit("common_name").alias("source")
    )
    alias_rows = aliases_df.select(F.col("spelling").alias("cand"), F.col("alpha_3").alias("code"), F.lit("alias").alias("source"))
    observed = resolved.select(F.col("country").alias("cand"), F.col("country_code").alias("code"), F.lit("observed").alias("source"))
    both = names.unionByName(commons).unionByName(alias_rows).unionByName(observed)
    return both.groupBy("cand", "code").agg(F.min("source").alias("source"))


def suggest(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Best known spelling for each unknown spelling by TF-IDF trigram cosine.

    ``unknown`` has a ``country`` column; ``known`` has (cand, code, source).
    """
    # Known spellings and both vector tables are small (bounded by the
    # dimension and the spelling vocabulary) and each is used several times.
    known = files.stored(known.withColumn("cand_id", F.concat_ws("\u0001", "cand", "code")), "known_spellings")
    n_known = known.count()
    k_grams = trigram_counts(known, "cand_id", "cand")
    idf = k_grams.groupBy("gram").agg(
        (F.log(F.lit(1.0 + n_known) / (F.count(F.lit(1)) + 1.0)) + 1.0).alias("idf")
    )
    unseen_idf = F.log(F.lit(1.0 + n_known)) + 1.0
    k_vec = files.stored(k_grams.join(idf, "gram").withColumn("w", F.col("tf") * F.col("idf")), "known_vectors")
    k_norm = k_vec.groupBy("cand_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("k_norm"))
    u_grams = trigram_counts(unknown, "country", "country")
    u_vec = u_grams.join(idf, "gram", "left").withColumn(
        "w", F.col("tf") * F.coalesce(F.col("idf"), unseen_idf)
    )
    u_norm = u_vec.groupBy("country").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("u_norm"))
    k_side = k_vec.select("gram", "cand_id", F.col("w").alias("kw"))
    if k_side.count() <= DIMENSION_MAX_ROWS:
        k_side = F.broadcast(k_side)
    dots = (
        u_vec.select("country", "gram", F.col("w").alias("uw"))
        .join(k_side, "gram")
        .groupBy("country", "cand_id")
        .agg(F.sum(F.col("uw") * F.col("kw")).alias("dot"))
    )
    scored = (
        dots.join(u_norm, "country")
        .join(k_norm, "cand_id")
        .join(known, "cand_id")
        .withColumn("score", F.col("dot") / (F.col("u_norm") * F.col("k_norm")))
    )
    best = scored.groupBy("country").agg(
        F.max(F.struct("score", "code", "cand", "source")).alias("b")
    )
    best = best.select(
        "country",
        F.col("b.code").alias("suggested_code"),
        F.col("b.cand").alias("matched_text"),
        F.col("b.source").alias("matched_source"),
        F.round(F.col("b.score"), 4).alias("score"),
    )
    return unknown.join(best, "country", "left")


def spelling_suggestions(spark: SparkSession, rows: DataFrame, dim_table: DataFrame) -> DataFrame:
    """Unresolved spellings of ``rows`` with their row counts and a suggested ISO code."""
    dim = CountryDimension(spark, dim_table)
    counts = mappable(rows).groupBy(strip_region("country").alias("country")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # One row per spelling, reused by the unknown list, the known list and its size check.
    resolved = files.stored(dim.resolve(counts), "spellings")
    unknown = resolved.where(F.col("country_code").isNull()).select("country", "row_count")
    known = known_spellings(
        dim_table,
        spark.createDataFrame(list(ALIASES), "spelling string, alpha_3 string"),
        resolved.where(F.col("country_code").isNotNull()),
    )
    named = suggest(unknown, known)
    return dim.describe(named, "suggested_code").select(
        "country",
        "row_count",
        "suggested_code",
        F.col("code_name").alias("suggested_name"),
        "matched_text",
        "matched_source",
        "score",
    )


def country_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    reads = tables.load(spark, folder, tables.READ_RUNS)
    dim_table = tables.load(spark, folder, tables.COUNTRY_CODES)
    return spelling_suggestions(spark, reads, dim_table)
