"""Removing passages that repeat line for line across documents.

Only runs of lines matter that occur more than once, so the text is first
reduced to stretches of repeated lines, and equal stretches to their first
copy. A suffix array over the remaining sequences of line ids comes from
prefix doubling: suffixes ranked by their first n lines are ranked by 2n lines
through pairs of ranks, and a suffix that no other one matches drops out.
Suffixes with a common beginning of some length form one interval of the
array; two ranks identify it. Every interval of enough words is a passage:
its first copy stays and the later ones are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.llm.rows import free_name, numbered, row_identity, written

LEAST_WORDS = 50  # of a repeated passage


def _stretches(docs: DataFrame, least_words: int) -> DataFrame:
    """Maximal runs of lines that each occur more than once in the corpus: doc_id, row_key, start, ids, words."""
    line = F.posexplode(F.split("text", "\n")).alias("pos", "line")
    lines = docs.select("doc_id", "row_key", line).select(
        "doc_id", "row_key", "pos", F.xxhash64("line").alias("id"), F.regexp_count("line", F.lit(r"\S+")).alias("words")
    )
    lines = written(lines, "lines")
    # Written, so that both sides of the join are plain shuffles and a very common line can be split.
    repeated = written(lines.groupBy("id").count().where("count > 1").select("id"), "repeated-ids")
    in_text = Window.partitionBy("row_key").orderBy("pos")
    kept = lines.join(repeated, "id").repartition("row_key").dropDuplicates(["row_key", "pos"])
    runs = kept.withColumn("run", F.col("pos") - F.row_number().over(in_text)).groupBy("row_key", "run")
    runs = runs.agg(
        F.first("doc_id").alias("doc_id"),
        F.array_sort(F.collect_list(F.struct("pos", "id", "words"))).alias("lines"),
        F.sum("words").alias("total"),
    )
    return runs.where(F.col("total") >= least_words).select(
        "doc_id", "row_key", F.col("lines")[0]["pos"].alias("start"), F.col("lines.id").alias("ids"), F.col("lines.words").alias("words")
    )


def _suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """(level, row_key, pos, rank): order of the suffixes at ``pos`` by their first 2**level lines.

    Equal ranks mean equal lines. Only suffixes that share these lines with another one are listed.
    """
    by_line = lines.groupBy("id").count().where("count > 1").select("id")
    current = written(lines.join(by_line, "id").select("row_key", "pos", F.col("id").alias("rank")), "ranks")
    levels, level = current.withColumn("level", F.lit(0)), 0
    while 2 ** (level + 1) <= longest and not current.isEmpty():
        ahead = Window.partitionBy("row_key").orderBy("pos").rangeBetween(2**level, 2**level)
        pairs = current.withColumn("next", F.first("rank").over(ahead)).where("next IS NOT NULL")
        shared = pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next")
        named = numbered(shared, ["rank", "next"], "rank-pairs")
        current = written(
            pairs.join(named, ["rank", "next"]).select("row_key", "pos", F.col("row_number").alias("rank")), "ranks"
        )
        level += 1
        levels = levels.unionByName(current.withColumn("level", F.lit(level)))
    return levels


def _passages(lines: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, row_key, start, end): shortest runs of ``least_words`` that begin or that end at each line.

    Any longer passage is covered by the runs inside it. Both ends are found by one
    running search over cumulated words: bounds and queries are sorted together.
    """
    stretch = Window.partitionBy("row_key", "run").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    after = F.sum("words").over(stretch)
    event = "struct<forward:boolean,value:bigint,query:boolean,tie:int,bound:int>"

    def row(forward: bool, value: Column, query: bool, tie: Column) -> Column:
        bound = F.lit(None) if query else F.col("pos")
        return F.struct(F.lit(forward), value, F.lit(query), tie, bound).cast(event)

    sums = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("words"))
    events = sums.select(
        "doc_id",
        "row_key",
        "run",
        F.inline(
            F.array(
                row(True, F.col("after"), False, F.col("pos")),
                row(True, F.col("before") + least_words, True, F.col("pos")),
                row(False, -F.col("before"), False, -F.col("pos")),
                row(False, least_words - F.col("after"), True, -F.col("pos")),
            )
        ),
    )
    search = Window.partitionBy("row_key", "run", "forward").orderBy(F.desc("value"), "query", F.desc("tie"))
    found = F.last("bound", ignorenulls=True).over(search.rowsBetween(Window.unboundedPreceding, 0))
    runs = events.withColumn("found", found).where("query AND found IS NOT NULL")
    return runs.select(
        "doc_id",
        "row_key",
        F.when(F.col("forward"), F.col("tie")).otherwise(F.col("found")).alias("start"),
        F.when(F.col("forward"), F.col("found")).otherwise(-F.col("tie")).alias("end"),
    ).distinct()


def _later_copies(runs: DataFrame, same: list[str]) -> DataFrame:
    """Rows of ``runs`` that agree with an earlier one in ``same``; earlier by doc_id, then place."""
    at = F.struct("doc_id", "row_key", "start")
    first = runs.groupBy(*same).agg(F.min(at).alias("first"), F.count("start").alias("n")).where("n > 1")
    return runs.join(first, same).where(at != F.col("first")).select("row_key", "start", "end")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """(row_key, runs): line runs of each document that repeat an earlier passage.

    ``docs`` has doc_id, row_key and text. Runs are (start, end) line numbers
    from 0, end included, merged and in order; documents without any are left out.
    """
    stretches = written(_stretches(docs, least_words), "stretches")
    whole = stretches.withColumn("end", F.col("start") + F.size("ids") - 1)
    copies = _later_copies(whole, ["ids"])
    firsts = whole.groupBy("ids").agg(F.min(F.struct("doc_id", "row_key", "start", "words")).alias("first"))
    lines = firsts.select(
        "first.doc_id", "first.row_key", F.col("first.start").alias("run"), F.posexplode(F.arrays_zip("ids", "first.words")).alias("i", "line")
    ).select("doc_id", "row_key", "run", (F.col("run") + F.col("i")).alias("pos"), F.col("line.ids").alias("id"), F.col("line.words").alias("words"))
    lines = written(lines, "repeated-lines")
    passages = written(
        _passages(lines, least_words)
        .withColumn("length", F.col("end") - F.col("start") + 1)
        .withColumn("level", F.floor(F.log2(F.col("length") + 0.5)).cast("int")),
        "passages",
    )
    ranks = _suffix_ranks(lines, passages.agg(F.coalesce(F.max("length"), F.lit(0))).first()[0])
    left = ranks.select("level", "row_key", F.col("pos").alias("start"), F.col("rank").alias("left"))
    right = ranks.select("level", "row_key", F.col("pos").alias("tail"), F.col("rank").alias("right"))
    intervals = (
        passages.withColumn("tail", F.expr("end + 1 - shiftleft(1, level)"))
        .join(left, ["level", "row_key", "start"])
        .join(right, ["level", "row_key", "tail"])
    )
    deleted = copies.unionByName(_later_copies(intervals, ["length", "left", "right"]))

    by_start = Window.partitionBy("row_key").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("start") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    merged = deleted.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_start)).groupBy("row_key", "run")
    merged = merged.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))


def without_runs(text: Column, runs: Column) -> Column:
    """``text`` without the lines of ``runs``; null if none is left."""
    lines = F.split(text, "\n")
    begins = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["end"] + 1))
    ends = F.concat(F.transform(runs, lambda r: r["start"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    return F.when(F.size(kept) > 0, F.array_join(kept, "\n"))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, into: str | None = None) -> DataFrame:
    """``docs`` plus a column of text (what remains), removed (line runs), removed_lines.

    It is named ``into``, by default ``free_name(docs, "deduplicated")``.
    A passage of at least ``least_words`` words that occurred before, in
    ``doc_id`` order, is deleted line by line; whatever is shorter stays. The remaining text is null if
    nothing is left and for a null text. Rows that agree in doc_id and text
    count as one document and get the same result. ``docs`` keeps all its columns.
    """
    key, cut = free_name(docs, "_row_key"), free_name(docs, "_runs")
    keyed = docs.withColumn(key, row_identity())
    runs = repeated_passages(keyed.select("doc_id", F.col(key).alias("row_key"), "text"), least_words)
    joined = keyed.join(runs.select(F.col("row_key").alias(key), F.col("runs").alias(cut)), key, "left")
    removed = F.coalesce(cut, F.array().cast("array<struct<start:int,end:int>>"))
    count = F.aggregate(removed, F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1)
    result = F.struct(
        F.when(F.col(cut).isNull(), F.col("text")).otherwise(without_runs(F.col("text"), F.col(cut))).alias("text"),
        removed.alias("removed"),
        count.alias("removed_lines"),
    )
    return joined.select(*docs.columns, result.alias(into or free_name(docs, "deduplicated")))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    docs = tables.load(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "deduplicated.*")
