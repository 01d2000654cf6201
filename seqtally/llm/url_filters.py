"""Allow and block rules for URLs, matched through hashed host and path expressions.

A rule names a host, with all its subdomains, and the beginning of a path. A
URL is expanded into every expression a rule could have: its host's suffixes
joined to its path's prefixes. Expressions meet the rules by an equality join
on a short prefix of their SHA-256 digest; the full digest then confirms the
match. The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seqtally import tables

PREFIX_DIGITS = 8  # hexadecimal digits of a digest that take part in the join
BROADCAST_RULES = 100_000  # up to this many rules are sent to every executor

# (host, start of the path, verdict)
DEFAULT_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
RULE_SCHEMA = "host string, path string, verdict string"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(_ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """One row per distinct URL: url, host, path, rule (null if none fits) and verdict.

    ``rules`` has host, path and verdict. Of equally long rules the one with
    the longer host wins; of rules for the same expression, ``block`` does.
    URLs without a rule get ``default``. A null URL has an empty host and path.
    Each distinct URL is judged once, so a URL or host that fills a third
    of the table costs no more than its distinct paths.
    """
    rules = rules.select(
        _ascii_lower(F.coalesce("host", F.lit(""))).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        "verdict",
    ).where(F.col("rule_host") != "")
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict"))  # 'block' > 'allow'
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", "rule_path"), 256))
    # Only shapes (host labels, path length) that some rule has are worth expanding.
    shapes = [
        (r.labels, r.chars)
        for r in rules.select(
            F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars")
        )
        .distinct()
        .collect()
    ]
    parts = urls.select(F.col(url_column).alias("url")).distinct()
    parts = parts.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    expressions = F.array(
        *[
            F.when(
                (F.size(labels) >= n) & (F.length("path") >= chars),
                F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, chars)),
            )
            for n, chars in shapes
        ]
    ).cast("array<string>")
    expanded = parts.select("url", F.explode(F.array_compact(expressions)).alias("expression")).withColumn(
        "url_digest", F.sha2("expression", 256)
    )
    table = rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    if rules.count() <= BROADCAST_RULES:
        table = F.broadcast(table)
    matches = expanded.withColumn("prefix", F.substring("url_digest", 1, PREFIX_DIGITS)).join(table, "prefix")
    best = (
        matches.where(F.col("url_digest") == F.col("digest"))
        .groupBy("url")
        .agg(
            F.max(
                F.struct(
                    F.length("expression").alias("length"),
                    F.length("rule_host").alias("host_length"),
                    F.col("expression").alias("rule"),
                    "verdict",
                )
            ).alias("best")
        )
        .withColumnRenamed("url", "judged_url")
    )
    return parts.join(best, F.col("url").eqNullSafe(F.col("judged_url")), "left").select(
        "url",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str, rules=DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """The rule and verdict that apply to the URL of every page."""
    pages = tables.load(spark, folder, "pages").select("page_id", F.col("url").alias("page_url"))
    judged = judge_urls(pages, spark.createDataFrame(list(rules), RULE_SCHEMA), default, "page_url")
    return pages.join(judged, F.col("page_url").eqNullSafe(F.col("url"))).select(
        "page_id", "host", "path", "rule", "verdict"
    )
