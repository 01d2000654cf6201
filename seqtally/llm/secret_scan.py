"""Secrets in text: credential patterns plus strings that look random.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings. A fourth search looks at every long unbroken string: a
window slides over its characters while the counts of the characters inside
are kept up to date, which gives the window's Shannon entropy at each step.
Windows above the limit of the string's character class mark a random part.
Strings of an allow-list (words, numbers, UUIDs, dates, file names) are
not reported, nor is anything that a pattern already covers.

All positions are code points of the original text, end exclusive.
"""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from seqtally import tables

# kind -> (pattern, group whose length counts, least length). In sort order.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ENTROPY = "entropy"
KINDS = (*PATTERNS, ENTROPY)

PIECES = "array<struct<order:int,gap:int,match:int,counts:boolean,string:string>>"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = ascii_letters + digits + "+/_=-"  # of candidates
# A window's counts lie side by side in a few long numbers, so that a step rewrites little.
COUNT_BITS, COUNTS_PER_NUMBER = 5, 12
# Character class -> least bits per character of a window that counts as random.
HEX_CLASS, HEX_BITS = r"^[0-9a-fA-F-]+$", 3.0
SINGLE_CASE_CLASS, SINGLE_CASE_BITS = r"^([0-9a-z+/_=-]+|[0-9A-Z+/_=-]+)$", 3.7
MIXED_BITS = 3.8
# Candidates that are never secrets. Repeated groups are possessive: no stack or retries on long strings.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$",  # words and paths without digits
    r"^[0-9+/_=-]+$",  # numbers, dates, phone numbers
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^/?([A-Za-z]++[0-9]{0,4}+[/_=-]++)++[A-Za-z]*[0-9]{0,4}$",  # paths and slugs of numbered words
)


def _pieces(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of a pattern with what lies before each: lengths only, but for candidate strings.

    The text between the matches and the matches themselves lie end to end, so
    each match starts where all lengths before it end. ``counts`` tells matches that are long enough.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
    )
    lengths = F.transform(
        found,
        lambda x: F.struct(
            F.lit(order).alias("order"),
            F.length(x["gap"]).alias("gap"),
            F.coalesce(F.length(x["match"]), F.lit(0)).alias("match"),
            F.coalesce(F.length(x["counted"]) >= least, F.lit(False)).alias("counts"),
            (x["match"] if order == KINDS.index(ENTROPY) else F.lit(None).cast("string")).alias("string"),
        ),
    )
    return F.when(text.rlike(pattern), lengths).otherwise(F.array().cast(PIECES))


def _random_part(candidate: Column) -> Column:
    """(first, last) end position of the windows above the class limit; 0, 0 if there is none.

    With g(n) = n log2 n, a window of w characters has log2 w - sum(g(count)) / w
    bits per character. Moving it by one character changes two counts, so
    the sum changes by two differences of g. The counts of all characters of the
    alphabet move along with the window.
    """
    gain = [(n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0) for n in range(WINDOW)]
    gains = F.array(*[F.lit(x) for x in gain])
    limit = (
        F.when(candidate.rlike(HEX_CLASS), HEX_BITS)
        .when(candidate.rlike(SINGLE_CASE_CLASS), SINGLE_CASE_BITS)
        .otherwise(MIXED_BITS)
    )
    letters = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    given = F.struct(letters.alias("letters"), ((math.log2(WINDOW) - limit) * WINDOW).alias("most"))

    def slide(letters: Column, most: Column) -> Column:
        def step(acc: Column, entering: Column) -> Column:
            end = acc["end"] + 1
            leaving = F.when(end > WINDOW, F.get(letters, end - WINDOW - 1))
            without = F.when(leaving.isNull(), acc["counts"]).otherwise(_changed(acc["counts"], leaving, -1))
            lost = F.when(leaving.isNull(), 0.0).otherwise(F.get(gains, _count(acc["counts"], leaving) - 1))
            gained = F.get(gains, _count(acc["counts"], entering) - F.when(leaving == entering, 1).otherwise(0))
            total = acc["total"] + gained - lost
            hot = (end >= WINDOW) & (total <= most + 1e-9)
            return F.struct(
                _changed(without, entering, 1).alias("counts"),
                end.alias("end"),
                total.alias("total"),
                F.when(hot & (acc["first"] == 0), end).otherwise(acc["first"]).alias("first"),
                F.when(hot, end).otherwise(acc["last"]).alias("last"),
            )

        start = F.struct(
            F.array_repeat(F.lit(0).cast("bigint"), -(-len(ALPHABET) // COUNTS_PER_NUMBER)).alias("counts"),
            F.lit(0).alias("end"),
            F.lit(0.0).alias("total"),
            F.lit(0).alias("first"),
            F.lit(0).alias("last"),
        )
        return F.aggregate(letters, start, step)

    # An array of one element, so that letters and limit are looked up once and not at every step.
    return F.get(F.transform(F.array(given), lambda x: slide(x["letters"], x["most"])), F.lit(0))


def _bit(letter: Column) -> Column:
    return (letter % COUNTS_PER_NUMBER) * COUNT_BITS


def _count(counts: Column, letter: Column) -> Column:
    """How often the ``letter``-th character of the alphabet is in the window."""
    number = F.get(counts, F.floor(letter / COUNTS_PER_NUMBER).cast("int"))
    return F.call_function("shiftright", number, _bit(letter)).bitwiseAND(2**COUNT_BITS - 1).cast("int")


def _changed(counts: Column, letter: Column, by: int) -> Column:
    change = F.call_function("shiftleft", F.lit(by).cast("bigint"), _bit(letter))
    return F.transform(counts, lambda n, i: F.when(i == F.floor(letter / COUNTS_PER_NUMBER), n + change).otherwise(n))


def _edges(end: Column) -> Column:
    """Where a match begins and ends, and what that changes: patterns cover text, candidates open it to the search."""
    start = end - F.col("match")
    is_candidate = F.col("order") == KINDS.index(ENTROPY)

    def edge(at: Column, change: int) -> Column:
        return F.struct(
            at.alias("at"),
            F.when(is_candidate, 0).otherwise(change).alias("covers"),
            F.when(is_candidate, change).otherwise(0).alias("opens"),
            F.when(is_candidate & F.lit(change > 0), F.struct(start.alias("start"), "string")).alias("candidate"),
            F.when(~is_candidate & F.lit(change > 0), _span(start, F.col("order"), end)).alias("pattern_span"),
        )

    return F.when(F.col("counts"), F.array(edge(start, 1), edge(end, -1)))


def _span(start: Column, order: Column, end: Column) -> Column:
    kind = F.get(F.lit(list(KINDS)), order)
    return F.struct(start.alias("start"), order.alias("order"), end.alias("end"), kind.alias("kind"))


def _random_span(start: Column, string: Column) -> Column:
    """The random part of a string that starts at ``start``; null if it has none or is on the allow-list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    part = F.when(~allowed, _random_part(string))
    spans = F.transform(  # of one element, so that the part is computed once
        F.array(part),
        lambda x: F.when(x["last"] > 0, _span(start + x["first"] - WINDOW, F.lit(KINDS.index(ENTROPY)), start + x["last"])),
    )
    return F.get(spans, F.lit(0))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, pattern_spans, random_spans) for every row; both arrays of (start, order, end, kind), by start.

    A missing or empty text has no spans. Repeated rows are scanned each on
    their own; other columns are left out.

    Matches become rows of lengths, and running sums over a text's matches give their places. One more
    pass over their edges finds the parts of candidate strings that no pattern
    covers. So the work grows with the number of matches, and texts are never shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rules = {**PATTERNS, ENTROPY: (CANDIDATE, 0, WINDOW)}
    pieces = F.concat(*[_pieces(text, KINDS.index(kind), *rule) for kind, rule in rules.items()])
    rows = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), pieces.alias("pieces"))
    matches = rows.select("id", "row", F.posexplode_outer("pieces").alias("nth", "piece")).select("id", "row", "nth", "piece.*")
    of_kind = Window.partitionBy("row", "order").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.repartition("row").withColumn("until", F.sum(F.col("gap") + F.col("match")).over(of_kind).cast("int"))
    edges = placed.select("id", "row", F.inline_outer(_edges(F.col("until"))))

    by_place = Window.partitionBy("row").orderBy("at")
    upto = by_place.rowsBetween(Window.unboundedPreceding, 0)
    parts = edges.select(
        "id",
        "row",
        "pattern_span",
        "at",
        (F.lead("at").over(by_place) - F.col("at")).alias("length"),
        F.sum("covers").over(upto).alias("covered"),
        F.sum("opens").over(upto).alias("open"),
        F.last("candidate", ignorenulls=True).over(upto).alias("candidate"),
    )
    searched = (F.col("covered") == 0) & (F.col("open") > 0) & (F.col("length") >= WINDOW)
    string = F.substring(F.col("candidate.string"), F.col("at") - F.col("candidate.start") + 1, F.col("length"))
    parts = parts.withColumn("string", F.when(searched, string))
    random = F.when(F.col("string").isNotNull(), _random_span(F.col("at"), F.col("string")))
    found = parts.select("id", "row", "pattern_span", random.alias("random_span")).groupBy("row").agg(
        F.first("id").alias(id_column),
        F.array_sort(F.collect_list("pattern_span")).alias("pattern_spans"),
        F.array_sort(F.collect_list("random_span")).alias("random_spans"),
    )
    return found.drop("row")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(tables.load(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(spans_text(F.col("pattern_spans")), 256).alias("base_sha256"),
        spans_text(F.array_sort(F.concat("pattern_spans", "random_spans"))).alias("spans"),
    )
