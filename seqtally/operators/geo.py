"""Country resolution and the per-country map datasets.

Plan shape, for every map: filter the raw rows, count them per spelling
(hash aggregate with map-side partial counts, which absorbs the hot
``United Kingdom:England`` key), and only then resolve the few distinct
spellings against the country dimension. Every lookup depends only on the
spelling, so resolving after aggregating gives the same result as resolving
each row, at a cost bounded by the number of spellings rather than rows.

The dimension and alias tables are broadcast only after their row count has
been checked against ``DIMENSION_MAX_ROWS``; a larger dimension falls back
to a shuffle join chosen by Spark.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import count_rows, hover_text, log_count, month_key, strip_region, thousands
from seqtally.operators.cleaning import merge_analysis_rows
from seqtally.operators.read_counts import PERIOD_FROM, PERIOD_TO
from seqtally.operators.sqltext import MERGED_ANALYSES_CTE, thousands_sql
from seqtally.session import fresh_folder
from seqtally.sources import files

log = logging.getLogger("seqtally.geo")

# Spellings that are not the ISO name of their country, mapped to ISO alpha-3.
ALIASES = (
    ("Russia", "RUS"),
    ("USA", "USA"),
    ("Czech Republic", "CZE"),
    ("South Korea", "KOR"),
    ("State of Palestine", "PSE"),
    ("Iran", "IRN"),
    ("West Bank", "PSE"),
)

# Values a delimited-file reader treats as missing (the common NA word list).
MISSING_WORDS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Country values that maps leave out before the region is stripped.
MAP_SENTINELS = ("not collected", "-")

# Largest dimension or alias table that is broadcast to every task.
DIMENSION_MAX_ROWS = 100_000


def alias_table(spark: SparkSession, aliases=ALIASES) -> DataFrame:
    return spark.createDataFrame(list(aliases), "spelling string, alpha_3 string")


class CountryDimension:
    """ISO country list prepared for lookups: unique keys, size-checked broadcast.

    ``codes`` holds one row per alpha_3 with its ISO name and continent;
    ``names`` and ``common_names`` map a lower-cased spelling to one code;
    ``aliases`` map an exact spelling to a code.
    """

    def __init__(self, spark: SparkSession, dimension: DataFrame, aliases=ALIASES):
        # One size check bounds every lookup derived from the dimension; the
        # alias list is a literal of known length.
        small = dimension.count() <= DIMENSION_MAX_ROWS
        wrap = F.broadcast if small else (lambda df: df)
        self.codes = wrap(
            dimension.groupBy("alpha_3").agg(
                F.min("alpha_2").alias("alpha_2"),
                F.min("name").alias("code_name"),
                F.min("continent").alias("continent"),
            )
        )
        self.names = wrap(
            dimension.groupBy(F.lower("name").alias("name_key")).agg(
                F.min("alpha_3").alias("name_code")
            )
        )
        self.common_names = wrap(
            dimension.where(F.col("common_name").isNotNull())
            .groupBy(F.lower("common_name").alias("common_key"))
            .agg(F.min("alpha_3").alias("common_code"))
        )
        alias_rows = alias_table(spark, aliases).groupBy("spelling").agg(
            F.min("alpha_3").alias("alias_code")
        )
        self.aliases = F.broadcast(alias_rows) if len(aliases) <= DIMENSION_MAX_ROWS else alias_rows

    @classmethod
    def load(cls, spark: SparkSession, folder: str, aliases=ALIASES) -> "CountryDimension":
        return cls(spark, tables.load(spark, folder, tables.COUNTRY_CODES), aliases)

    def resolve(self, df: DataFrame, column: str = "country") -> DataFrame:
        """Add ``country_code`` and ``matched_by``: alias (exact), else name, else common name (case-insensitive)."""
        key = F.lower(F.col(column))
        out = (
            df.join(self.aliases, F.col(column) == F.col("spelling"), "left")
            .join(self.names, key == F.col("name_key"), "left")
            .join(self.common_names, key == F.col("common_key"), "left")
        )
        return out.select(
            *[F.col(c) for c in df.columns],
            F.coalesce("alias_code", "name_code", "common_code").alias("country_code"),
            F.when(F.col("alias_code").isNotNull(), F.lit("alias"))
            .when(F.col("name_code").isNotNull(), F.lit("name"))
            .when(F.col("common_code").isNotNull(), F.lit("common_name"))
            .alias("matched_by"),
        )

    def spelling_codes(self, *inputs: DataFrame) -> DataFrame:
        """(spelling, code) for the ``country`` columns of the inputs; spellings without a code are left out.

        Written and counted, so that a small table is broadcast and a large one joined like any other.
        """
        spellings = functools.reduce(
            DataFrame.unionByName, [mappable(df.select("country")).select(strip_region("country").alias("spelling")) for df in inputs]
        ).distinct()
        coded = self.resolve(spellings.withColumnRenamed("spelling", "name"), "name").where("country_code IS NOT NULL")
        coded = coded.select(F.col("name").alias("spelling"), F.col("country_code").alias("code"))
        spark = coded.sparkSession
        path = fresh_folder(spark, "spelling_codes")
        small = files.write_counted(coded, path) <= DIMENSION_MAX_ROWS
        stored = spark.read.schema(coded.schema).parquet(path)
        return F.broadcast(stored) if small else stored

    def describe(self, df: DataFrame, code: str = "country_code") -> DataFrame:
        """Add the ISO name and continent of a resolved code."""
        out = df.join(self.codes, F.col(code) == F.col("alpha_3"), "left")
        return out.select(*[F.col(c) for c in df.columns], "code_name", "continent")


class UnresolvedCountries(ValueError):
    """Raised when spellings resolve to no code and the caller asked for an error."""


def is_mappable(column: str = "country"):
    """True where the raw country is present and not a sentinel or missing-value word."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*MAP_SENTINELS, *MISSING_WORDS)


def mappable(rows: DataFrame, column: str = "country") -> DataFrame:
    """Rows whose raw country a map can use."""
    return rows.where(is_mappable(column))


def with_code(rows: DataFrame, codes: DataFrame, how: str = "left") -> DataFrame:
    """Add ``code``, the ISO code of the row's country as ``CountryDimension.spelling_codes`` found it.

    It is NULL where the country is missing or unresolved; with ``how="inner"`` these rows go.
    """
    spelling = F.when(is_mappable("country"), strip_region("country"))
    return rows.join(codes, spelling == F.col("spelling"), how).select(*[rows[c] for c in rows.columns], "code")


def spelling_counts(rows: DataFrame, *extra) -> DataFrame:
    """Mappable rows counted per spelling (text before the first ':', untrimmed)."""
    return mappable(rows).groupBy(strip_region("country").alias("country"), *extra).count()


def map_rows(resolved: DataFrame, dim: CountryDimension, continents=None, keys=()) -> DataFrame:
    """Map dataset rows from resolved spelling counts; ``keys`` are further columns to keep, such as a file name."""
    described = dim.describe(resolved.where(F.col("country_code").isNotNull()))
    if continents:
        described = described.where(F.col("continent").isin(*continents))
    return described.select(
        *keys,
        "country",
        "country_code",
        "count",
        log_count("count").alias("log_count"),
        hover_text("code_name", "count").alias("text"),
    )


def country_maps(
    rows: DataFrame,
    dim: CountryDimension,
    subsets: dict,
    report: bool = True,
    on_unresolved: str = "report",
    rows_in: str | None = None,
) -> tuple[dict, DataFrame]:
    """Resolved spelling counts of several row subsets from one scan of ``rows``.

    ``subsets`` maps a name to a row condition (``None`` for every row); the
    first subset is the one whose unresolved spellings are checked. Returns
    ``{name: (country, count, country_code, matched_by)}`` with the spellings
    having at least one row in that subset, and the unresolved spellings.

    ``on_unresolved``: ``report`` logs the unresolved spellings and leaves
    them out, ``error`` raises naming them, ``ignore`` leaves them out
    silently (``report=False`` is the same as ``ignore``). The per-spelling
    aggregate is stored (one row per spelling), so that the check and every
    subset share the one scan. ``rows_in`` names the row count column of pre-counted ``rows``.
    """
    if on_unresolved not in ("report", "error", "ignore"):
        raise ValueError(f"on_unresolved must be report, error or ignore, not {on_unresolved!r}")
    aggregates = [count_rows(rows_in, cond).alias(f"n_{name}") for name, cond in subsets.items()]
    counts = mappable(rows).groupBy(strip_region("country").alias("country")).agg(*aggregates)
    resolved = files.stored(dim.resolve(counts), "spellings")
    first = f"n_{next(iter(subsets))}"
    unresolved = resolved.where(F.col("country_code").isNull() & (F.col(first) > 0)).select(
        "country", F.col(first).alias("row_count")
    )
    if on_unresolved == "error":
        names = sorted(r["country"] for r in unresolved.select("country").toLocalIterator())
        if names:
            raise UnresolvedCountries(f"{len(names)} country spellings resolve to no code: {names!r}")
    elif report and on_unresolved == "report":
        report_unresolved(unresolved)
    per_subset = {
        name: resolved.where(F.col(f"n_{name}") > 0).select(
            "country", F.col(f"n_{name}").alias("count"), "country_code", "matched_by"
        )
        for name in subsets
    }
    return per_subset, unresolved


def country_map(
    rows: DataFrame,
    dim: CountryDimension,
    continents=None,
    report: bool = True,
    on_unresolved: str = "report",
):
    """Map dataset of raw rows, and the spellings that nothing resolves (see ``country_maps``)."""
    per_subset, unresolved = country_maps(rows, dim, {"all": None}, report, on_unresolved)
    return map_rows(per_subset["all"], dim, continents), unresolved


def report_unresolved(unresolved: DataFrame) -> int:
    """Write all spellings that no lookup resolves, with their row counts; log where; return how many."""
    path = fresh_folder(unresolved.sparkSession, "unresolved_countries")
    rows = files.write_counted(unresolved, path)
    if rows:
        log.warning("%d unresolved country spellings, listed in %s", rows, path)
    return rows


# -- jobs -------------------------------------------------------------------------


# Each map reports unresolved spellings and leaves them out, or stops at them (see ``country_maps``).


def map_all_reads(spark: SparkSession, folder: str, continents=None, on_unresolved: str = "report") -> DataFrame:
    """Per-country counts of all read runs, for the world map or a continent subset."""
    dim = CountryDimension.load(spark, folder)
    return country_map(tables.load(spark, folder, tables.READ_RUNS), dim, continents, on_unresolved=on_unresolved)[0]


def map_all_reads_eu(spark: SparkSession, folder: str) -> DataFrame:
    """The Europe map of all read runs (the report's second map panel)."""
    return map_all_reads(spark, folder, continents=("EU",))


def in_text_window(column: str, period_from: str, period_to: str):
    """from < value < to compared as text; NULL never passes."""
    c = F.col(column)
    return (c > F.lit(period_from)) & (c < F.lit(period_to))


def window_on_text(rows: DataFrame, column: str, period_from: str, period_to: str) -> DataFrame:
    """Rows inside the text window; as a filter it reaches the Parquet scan."""
    return rows.where(in_text_window(column, period_from, period_to))


def map_new_reads(
    spark: SparkSession,
    folder: str,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
    continents=None,
    on_unresolved: str = "report",
) -> DataFrame:
    """Per-country counts of read runs published inside the period."""
    dim = CountryDimension.load(spark, folder)
    rows = window_on_text(
        tables.load(spark, folder, tables.READ_RUNS), "first_public", period_from, period_to
    )
    return country_map(rows, dim, continents, on_unresolved=on_unresolved)[0]


def map_new_reads_eu(spark: SparkSession, folder: str) -> DataFrame:
    """The Europe map of read runs published inside the default period."""
    return map_new_reads(spark, folder, continents=("EU",))


def map_analysed_runs(spark: SparkSession, folder: str, continents=None, on_unresolved: str = "report") -> DataFrame:
    """Per-country counts of analysed runs (history plus de-duplicated fresh extract)."""
    dim = CountryDimension.load(spark, folder)
    merged = merge_analysis_rows(
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )
    return country_map(merged, dim, continents, on_unresolved=on_unresolved)[0]


def map_analysed_runs_eu(spark: SparkSession, folder: str) -> DataFrame:
    """The Europe map of analysed runs."""
    return map_analysed_runs(spark, folder, continents=("EU",))


def map_sequences(
    spark: SparkSession,
    folder: str,
    continents=None,
    date_column: str | None = None,
    period_from: str | None = None,
    period_to: str | None = None,
    on_unresolved: str = "report",
) -> DataFrame:
    """Per-country counts of assembled sequences, optionally inside a text window on one date column."""
    if (period_from or period_to) and not date_column:
        raise ValueError("a date window needs the date column it applies to")
    rows = tables.load(spark, folder, tables.SEQUENCE_RECORDS)
    if date_column:
        rows = window_on_text(rows, date_column, period_from, period_to)
    dim = CountryDimension.load(spark, folder)
    return country_map(rows, dim, continents, on_unresolved=on_unresolved)[0]


def legend(map_df: DataFrame) -> DataFrame:
    """Minimum, truncated mean and maximum count with comma-separated labels; NULLs for an empty map."""
    stats = map_df.agg(
        F.min("count").alias("min_count"),
        F.floor(F.avg("count")).cast("bigint").alias("mean_count"),
        F.max("count").alias("max_count"),
    )
    return stats.select(
        "min_count",
        "mean_count",
        "max_count",
        thousands("min_count").alias("min_label"),
        thousands("mean_count").alias("mean_label"),
        thousands("max_count").alias("max_label"),
    )


def legend_stats(spark: SparkSession, folder: str, continents=None) -> DataFrame:
    return legend(map_all_reads(spark, folder, continents))


def resolve_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each mappable spelling of the read runs with its code and the lookup that matched."""
    dim = CountryDimension.load(spark, folder)
    spellings = (
        mappable(tables.load(spark, folder, tables.READ_RUNS))
        .select(strip_region("country").alias("country"))
        .distinct()
    )
    return dim.resolve(spellings)


def _labelled_spelling_counts(spark: SparkSession, folder: str) -> DataFrame:
    reads = tables.load(spark, folder, tables.READ_RUNS)
    merged = merge_analysis_rows(
        tables.load(spark, folder, tables.ANALYSED_HISTORY),
        tables.load(spark, folder, tables.ANALYSED_RUNS),
    )
    sequences = tables.load(spark, folder, tables.SEQUENCE_RECORDS)
    parts = [
        ("read_runs", reads),
        ("merged_analyses", merged),
        ("sequence_records", sequences),
    ]
    counted = [
        spelling_counts(df.where(F.col("country") != "country")).withColumn("dataset", F.lit(name))
        for name, df in parts
    ]
    out = counted[0]
    for other in counted[1:]:
        out = out.unionByName(other)
    return out


def unresolved_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings no lookup resolves, per input, with their row counts."""
    dim = CountryDimension.load(spark, folder)
    resolved = dim.resolve(_labelled_spelling_counts(spark, folder))
    return resolved.where(F.col("country_code").isNull()).select(
        "dataset", "country", F.col("count").alias("row_count")
    )


def country_data_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per ISO code: mappable read runs, assembled sequences and analysed runs side by side."""
    dim = CountryDimension.load(spark, folder)
    resolved = dim.resolve(_labelled_spelling_counts(spark, folder)).where(
        F.col("country_code").isNotNull()
    )

    def rows_of(name):
        return F.coalesce(F.sum(F.when(F.col("dataset") == name, F.col("count"))), F.lit(0))

    return resolved.groupBy("country_code").agg(
        rows_of("read_runs").alias("read_rows"),
        rows_of("sequence_records").alias("sequence_rows"),
        rows_of("merged_analyses").alias("analysed_rows"),
    )


def continent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mappable read runs per continent and the number of codes contributing."""
    dim = CountryDimension.load(spark, folder)
    reads = tables.load(spark, folder, tables.READ_RUNS).where(F.col("country") != "country")
    resolved = dim.describe(
        dim.resolve(spelling_counts(reads)).where(F.col("country_code").isNotNull())
    )
    return resolved.groupBy("continent").agg(
        F.count_distinct("country_code").alias("code_count"),
        F.sum("count").alias("read_count"),
    )


def continent_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mappable read runs per continent and publication month."""
    dim = CountryDimension.load(spark, folder)
    reads = tables.load(spark, folder, tables.READ_RUNS).where(F.col("country") != "country")
    counts = spelling_counts(reads, month_key("first_public").alias("month"))
    resolved = dim.describe(dim.resolve(counts).where(F.col("country_code").isNotNull()))
    return resolved.groupBy("continent", "month").agg(F.sum("count").alias("count"))


# -- check SQL -------------------------------------------------------------------


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_ALIASES_CTE = (
    "aliases AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{s}', '{c}')" for s, c in ALIASES)
    + ") AS t(spelling, alpha_3))"
)
LOOKUP_CTES = (
    _ALIASES_CTE
    + """,
name_lookup AS (SELECT lower(name) AS k, min(alpha_3) AS code FROM country_codes GROUP BY 1),
common_lookup AS (SELECT lower(common_name) AS k, min(alpha_3) AS code FROM country_codes
                  WHERE common_name IS NOT NULL GROUP BY 1)"""
)
_MAPPABLE = f"country IS NOT NULL AND country NOT IN ({_quoted(MAP_SENTINELS + MISSING_WORDS)})"


def _resolved_sql(source: str, extra: str = "") -> str:
    """Spelling counts of ``source`` (a relation with a raw country column), resolved."""
    inner_extra = f", {extra}" if extra else ""
    outer_extra = f", s.{extra}" if extra else ""
    return f"""resolved AS (
  SELECT s.country{outer_extra}, s.count,
         coalesce(a.alpha_3, n.code, c.code) AS country_code,
         CASE WHEN a.alpha_3 IS NOT NULL THEN 'alias' WHEN n.code IS NOT NULL THEN 'name'
              WHEN c.code IS NOT NULL THEN 'common_name' END AS matched_by
  FROM (SELECT split_part(country, ':', 1) AS country{inner_extra}, count(*) AS count
        FROM {source} WHERE {_MAPPABLE} GROUP BY ALL) s
  LEFT JOIN aliases a ON s.country = a.spelling
  LEFT JOIN name_lookup n ON lower(s.country) = n.k
  LEFT JOIN common_lookup c ON lower(s.country) = c.k)"""


def coded_sql(name: str, source: str) -> str:
    """``source`` plus ``code``, the code of its raw country or NULL, as the relation ``name``."""
    return f"""{name} AS (
  SELECT r.*, coalesce(a.alpha_3, n.code, c.code) AS code FROM {source} r
  LEFT JOIN aliases a ON {_MAPPABLE} AND split_part(country, ':', 1) = a.spelling
  LEFT JOIN name_lookup n ON {_MAPPABLE} AND lower(split_part(country, ':', 1)) = n.k
  LEFT JOIN common_lookup c ON {_MAPPABLE} AND lower(split_part(country, ':', 1)) = c.k)"""


def map_sql(source: str, continents=None, prefix_ctes: str = "") -> str:
    where = f" AND d.continent IN ({_quoted(continents)})" if continents else ""
    return (
        "WITH "
        + (prefix_ctes + ",\n" if prefix_ctes else "")
        + LOOKUP_CTES
        + ",\n"
        + _resolved_sql(source)
        + f"""
SELECT r.country, r.country_code, r.count, ln(r.count) AS log_count,
       'Country : ' || d.name || '<br>Count: ' || {thousands_sql('r.count')} AS text
FROM resolved r LEFT JOIN country_codes d ON d.alpha_3 = r.country_code
WHERE r.country_code IS NOT NULL{where}"""
    )


MAP_ALL_READS_SQL = map_sql("read_runs")
MAP_ALL_READS_EU_SQL = map_sql("read_runs", ("EU",))
MAP_NEW_READS_SQL = map_sql(
    f"(SELECT * FROM read_runs WHERE first_public > '{PERIOD_FROM}' AND first_public < '{PERIOD_TO}')"
)
MAP_NEW_READS_EU_SQL = map_sql(
    f"(SELECT * FROM read_runs WHERE first_public > '{PERIOD_FROM}' AND first_public < '{PERIOD_TO}')", ("EU",)
)
MAP_ANALYSED_RUNS_SQL = map_sql("merged_analyses", prefix_ctes=MERGED_ANALYSES_CTE)
MAP_ANALYSED_RUNS_EU_SQL = map_sql("merged_analyses", ("EU",), prefix_ctes=MERGED_ANALYSES_CTE)
MAP_SEQUENCES_SQL = map_sql("sequence_records")

LEGEND_STATS_SQL = f"""SELECT min(count) AS min_count, CAST(floor(avg(count)) AS BIGINT) AS mean_count,
       max(count) AS max_count, {thousands_sql('min(count)')} AS min_label,
       {thousands_sql('CAST(floor(avg(count)) AS BIGINT)')} AS mean_label,
       {thousands_sql('max(count)')} AS max_label
FROM ({map_sql('read_runs')}) m"""

RESOLVE_COUNTRY_CODE_SQL = (
    "WITH "
    + LOOKUP_CTES
    + ",\n"
    + _resolved_sql("read_runs")
    + "\nSELECT country, country_code, matched_by FROM resolved"
)

_LABELLED_SOURCES = f"""{MERGED_ANALYSES_CTE},
labelled AS (
  SELECT 'read_runs' AS dataset, country FROM read_runs WHERE country <> 'country'
  UNION ALL SELECT 'merged_analyses', country FROM merged_analyses WHERE country <> 'country'
  UNION ALL SELECT 'sequence_records', country FROM sequence_records WHERE country <> 'country')"""

UNRESOLVED_COUNTRIES_SQL = (
    "WITH "
    + _LABELLED_SOURCES
    + ",\n"
    + LOOKUP_CTES
    + ",\n"
    + _resolved_sql("labelled", "dataset")
    + "\nSELECT dataset, country, count AS row_count FROM resolved WHERE country_code IS NULL"
)

COUNTRY_DATA_SOURCES_SQL = (
    "WITH "
    + _LABELLED_SOURCES
    + ",\n"
    + LOOKUP_CTES
    + ",\n"
    + _resolved_sql("labelled", "dataset")
    + """
SELECT country_code,
       CAST(coalesce(sum(count) FILTER (WHERE dataset = 'read_runs'), 0) AS BIGINT) AS read_rows,
       CAST(coalesce(sum(count) FILTER (WHERE dataset = 'sequence_records'), 0) AS BIGINT) AS sequence_rows,
       CAST(coalesce(sum(count) FILTER (WHERE dataset = 'merged_analyses'), 0) AS BIGINT) AS analysed_rows
FROM resolved WHERE country_code IS NOT NULL GROUP BY country_code"""
)

CONTINENT_COUNTS_SQL = (
    "WITH reads AS (SELECT * FROM read_runs WHERE country <> 'country'),\n"
    + LOOKUP_CTES
    + ",\n"
    + _resolved_sql("reads")
    + """
SELECT d.continent, count(DISTINCT r.country_code) AS code_count, CAST(sum(r.count) AS BIGINT) AS read_count
FROM resolved r LEFT JOIN country_codes d ON d.alpha_3 = r.country_code
WHERE r.country_code IS NOT NULL GROUP BY d.continent"""
)

CONTINENT_MONTH_COUNTS_SQL = (
    "WITH reads AS (SELECT *, substr(coalesce(first_public, ''), 1, 7) AS month FROM read_runs WHERE country <> 'country'),\n"
    + LOOKUP_CTES
    + ",\n"
    + _resolved_sql("reads", "month")
    + """
SELECT d.continent, r.month, CAST(sum(r.count) AS BIGINT) AS count
FROM resolved r LEFT JOIN country_codes d ON d.alpha_3 = r.country_code
WHERE r.country_code IS NOT NULL GROUP BY d.continent, r.month"""
)
