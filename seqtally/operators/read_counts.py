"""Aggregations over cleaned read runs: the report's statistics and series.

Every query here is one scan of ``read_runs`` (only the columns it needs are
read) followed by a hash aggregation with map-side partial aggregation, so a
hot country such as ``United Kingdom`` is pre-counted inside each task and the
shuffle carries one row per task and key. Windows only ever run above an
aggregate whose size is bounded by months, buckets or distinct lags, never on
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally.functions import (
    accession_prefix,
    count_rows,
    day_month,
    is_reported_country,
    iso_day,
    month_key,
    percent,
)
from seqtally import tables
from seqtally.operators.cleaning import clean_read_rows, read_runs_clean
from seqtally.operators.sqltext import (
    CLEANED_READS_CTE,
    day_sql,
    percent_sql,
    with_ctes,
)

# The report period used when none is given.
PERIOD_FROM = "2021-06-14"
PERIOD_TO = "2021-07-10"

PLATFORM_ORDER = ("TOTAL", "ILLUMINA", "OXFORD_NANOPORE", "OTHER")
EUROPEAN_ARCHIVE = ("ERX",)
OTHER_ARCHIVES = ("DRX", "SRX")


def _reported(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(is_reported_country("country"))


def _running_total(df: DataFrame, order_col: str, partition_cols=(), value="count") -> DataFrame:
    """Running sum over a bounded, already aggregated series."""
    w = Window.partitionBy(*partition_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn("cumulative", F.sum(value).over(w))


# -- country and month counts --------------------------------------------------


# Everything the report's counts, maps and headline figures depend on.
TALLY_KEYS = ("country", "first_public", "instrument_platform")


def tally(raw: DataFrame) -> DataFrame:
    """Read runs counted in ``rows`` per distinct combination of the values the report uses.

    The report's figures follow from this table, far smaller than the reads,
    so they need one scan of them. Of an experiment only the archive prefix stays.
    """
    return raw.groupBy(*TALLY_KEYS, accession_prefix("experiment_accession").alias("experiment_accession")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def country_counts(cleaned: DataFrame, rows_in: str | None = None) -> DataFrame:
    return _reported(cleaned).groupBy("country").agg(count_rows(rows_in).alias("count"))


def month_counts(cleaned: DataFrame, rows_in: str | None = None) -> DataFrame:
    return cleaned.groupBy(month_key("first_public").alias("month")).agg(count_rows(rows_in).alias("count"))


def cumulative_series(monthly: DataFrame) -> DataFrame:
    """Running total of monthly counts in month text order ('' first).

    The window has no partition key on purpose: it runs above the monthly
    aggregate, which holds one row per month present, never raw rows.
    """
    return _running_total(monthly, "month").select("month", "count", "cumulative")


def counts_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned read runs per reported country spelling."""
    return country_counts(read_runs_clean(spark, folder))


def counts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned read runs per publication month text, no filter."""
    return month_counts(read_runs_clean(spark, folder))


def cumulative_read_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts and their running total, the data of the growth chart."""
    return cumulative_series(month_counts(read_runs_clean(spark, folder)))


def monthly_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned read runs per reported country and publication month, with a running total per country.

    The per-country growth curve behind the report's cumulative chart; the
    window runs above the (country, month) aggregate, one partition per country
    of at most one row per month.
    """
    cleaned = _reported(read_runs_clean(spark, folder))
    monthly = cleaned.groupBy("country", month_key("first_public").alias("month")).count()
    return _running_total(monthly, "month", partition_cols=("country",)).select(
        "country", "month", "count", "cumulative"
    )


def distinct_country_count(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _reported(read_runs_clean(spark, folder))
    return cleaned.agg(F.count_distinct("country").alias("country_count"))


def data_freeze_date(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = read_runs_clean(spark, folder)
    return cleaned.agg(F.max(iso_day("first_public")).alias("data_freeze"))


# -- period growth ---------------------------------------------------------------


def _period_bounds(period_from: str, period_to: str):
    return F.lit(period_from).cast("date"), F.lit(period_to).cast("date")


def reads_published_within(
    spark: SparkSession, folder: str, lo: str | None = None, hi: str | None = None
) -> DataFrame:
    """Cleaned reads, with a text range on the raw publication date that Parquet can use.

    ``lo <= day(first_public) < hi`` implies ``lo <= first_public < hi`` as
    text (an ISO day is a prefix of the value and ISO days sort like dates), so
    the text range is a safe pre-filter: it drops no row the day test would
    keep, and it reaches the scan, where row-group statistics skip data
    published outside the period. The exact test on the parsed day still runs.
    """
    raw = tables.load(spark, folder, tables.READ_RUNS)
    c = F.col("first_public")
    if lo is not None:
        raw = raw.where(c >= F.lit(lo))
    if hi is not None:
        raw = raw.where(c < F.lit(hi))
    return clean_read_rows(raw)


def growth(cleaned: DataFrame, period_from: str, period_to: str, by=()) -> DataFrame:
    lo, hi = _period_bounds(period_from, period_to)
    day = iso_day("first_public")
    out = cleaned.groupBy(*by).agg(
        F.count_if(day < lo).alias("old_count"),
        F.count_if(day < hi).alias("all_count"),
    )
    return out.withColumn("pct_increase", percent("all_count", "old_count", offset=100))


def period_growth(
    spark: SparkSession, folder: str, period_from: str = PERIOD_FROM, period_to: str = PERIOD_TO
) -> DataFrame:
    """Reads published before the period start and end, and the increase in percent."""
    return growth(reads_published_within(spark, folder, hi=period_to), period_from, period_to)


def country_period_growth(
    spark: SparkSession, folder: str, period_from: str = PERIOD_FROM, period_to: str = PERIOD_TO
) -> DataFrame:
    """Period growth per reported country; countries with no read before the end have both counts 0."""
    cleaned = _reported(read_runs_clean(spark, folder))
    return growth(cleaned, period_from, period_to, by=("country",))


def new_countries_in_period(
    spark: SparkSession, folder: str, period_from: str = PERIOD_FROM, period_to: str = PERIOD_TO
) -> DataFrame:
    """Countries whose first published read run falls inside [from, to)."""
    lo, hi = _period_bounds(period_from, period_to)
    day = iso_day("first_public")
    per_country = (
        _reported(reads_published_within(spark, folder, hi=period_to))
        .groupBy("country")
        .agg(
            F.min(day).alias("first_day"),
            F.count_if((day >= lo) & (day < hi)).alias("period_count"),
        )
    )
    return per_country.where((F.col("first_day") >= lo) & (F.col("first_day") < hi))


def _top_k(counts: DataFrame, count_col: str, key_col: str, k: int) -> DataFrame:
    """First k rows by count descending, key ascending, ranked 1..k without ties.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of at most
    k rows per partition; the rank window then sees only those k rows.
    """
    order = [F.col(count_col).desc(), F.col(key_col).asc()]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", key_col, count_col)


def top_countries_in_period(
    spark: SparkSession,
    folder: str,
    period_from: str = PERIOD_FROM,
    period_to: str = PERIOD_TO,
    k: int = 10,
) -> DataFrame:
    """The k reported countries with most read runs published in [from, to)."""
    lo, hi = _period_bounds(period_from, period_to)
    day = iso_day("first_public")
    counts = (
        _reported(reads_published_within(spark, folder, lo=period_from, hi=period_to))
        .where((day >= lo) & (day < hi))
        .groupBy("country")
        .count()
    )
    return _top_k(counts, "count", "country", k)


# -- platforms and archives ---------------------------------------------------------


def platform_totals(cleaned: DataFrame) -> DataFrame:
    """TOTAL and the three buckets as four ordered rows, zero when absent.

    One global aggregate (always one row, even for no input) unpivoted by a
    generator, so no join and no rollup edge cases.
    """
    bucket = F.col("report_platform")
    one = cleaned.agg(
        F.count(F.lit(1)).alias("TOTAL"),
        F.count_if(bucket == "ILLUMINA").alias("ILLUMINA"),
        F.count_if(bucket == "OXFORD_NANOPORE").alias("OXFORD_NANOPORE"),
        F.count_if(bucket == "OTHER").alias("OTHER"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(name).alias("report_platform"),
                F.col(name).alias("count"),
            )
            for i, name in enumerate(PLATFORM_ORDER)
        ]
    )
    return one.select(F.inline(rows))


def platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read runs per platform bucket plus a total, in the report's fixed order."""
    return platform_totals(read_runs_clean(spark, folder))


def archive_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read runs per receiving archive (experiment accession prefix)."""
    cleaned = read_runs_clean(spark, folder)
    return cleaned.groupBy(accession_prefix("experiment_accession").alias("prefix")).count()


def archive_shares(cleaned: DataFrame, by=()) -> DataFrame:
    prefix = accession_prefix("experiment_accession")
    out = cleaned.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(prefix.isin(*EUROPEAN_ARCHIVE)).alias("erx_count"),
        F.count_if(prefix.isin(*OTHER_ARCHIVES)).alias("other_count"),
    )
    return out.withColumn("ena_pct", percent("erx_count", "total")).withColumn(
        "other_pct", percent("other_count", "total")
    )


def archive_share(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of ERX and of DRX+SRX in all cleaned reads; other prefixes only in the denominator."""
    return archive_shares(read_runs_clean(spark, folder)).select("ena_pct", "other_pct")


def monthly_archive_share(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = read_runs_clean(spark, folder)
    return archive_shares(cleaned, by=(month_key("first_public").alias("month"),))


def country_platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = _reported(read_runs_clean(spark, folder))
    return cleaned.groupBy("country", "report_platform").count()


def monthly_platform_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts per platform bucket and a running total per bucket."""
    cleaned = read_runs_clean(spark, folder)
    monthly = cleaned.groupBy(month_key("first_public").alias("month"), "report_platform").count()
    return _running_total(monthly, "month", partition_cols=("report_platform",)).select(
        "month", "report_platform", "count", "cumulative"
    )


def instrument_model_counts(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = read_runs_clean(spark, folder)
    return cleaned.groupBy("report_platform", "instrument_model").count()


# -- dates -----------------------------------------------------------------------------


def collection_publication_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Read runs per (collection month, publication month) of valid days."""
    cleaned = read_runs_clean(spark, folder)
    coll, pub = iso_day("collection_date"), iso_day("first_public")
    return (
        cleaned.where(coll.isNotNull() & pub.isNotNull())
        .groupBy(day_month(coll).alias("collection_month"), day_month(pub).alias("publication_month"))
        .count()
    )


def _lags(cleaned: DataFrame) -> DataFrame:
    coll, pub = iso_day("collection_date"), iso_day("first_public")
    return (
        _reported(cleaned)
        .where(coll.isNotNull() & pub.isNotNull())
        .select("country", F.datediff(pub, coll).alias("lag"))
    )


def lag_distribution(cleaned: DataFrame) -> DataFrame:
    """Exact lag order statistics per country from a (country, lag) histogram.

    Exact percentiles usually gather every value of a group into one task;
    the hot country would then hold a tenth of all rows. Lags are whole days
    with a small range, so the rows are first counted per (country, lag) with
    map-side partial aggregation, and the ranks are read off a running sum
    over that histogram, whose size is bounded by the distinct lags.
    """
    hist = _lags(cleaned).groupBy("country", "lag").count()
    by_country = Window.partitionBy("country")
    running = by_country.orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("count").over(running)).withColumn(
        "n", F.sum("count").over(by_country)
    )
    median_rank = F.floor((F.col("n") + 1) / 2)  # ceil(n / 2)
    p90_rank = F.floor((F.col("n") * 9 + 9) / 10)  # ceil(0.9 n)
    return hist.groupBy("country").agg(
        F.first("n").alias("n"),
        F.min("lag").alias("min_lag"),
        F.min(F.when(F.col("cum") >= median_rank, F.col("lag"))).alias("median_lag"),
        F.min(F.when(F.col("cum") >= p90_rank, F.col("lag"))).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") < 0, F.col("count"))), F.lit(0)).alias(
            "negative_count"
        ),
    )


def submission_lag_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Days from sample collection to publication per reported country."""
    return lag_distribution(read_runs_clean(spark, folder))


# -- samples -----------------------------------------------------------------------------


def sample_run_fanout(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Top k samples by distinct runs.

    The distinct count is planned as an aggregate on (sample, run) first, so
    the one sample holding a large share of runs is spread over many tasks
    before its partial counts are merged.
    """
    cleaned = read_runs_clean(spark, folder).where(F.col("sample_accession") != "")
    counts = cleaned.groupBy("sample_accession").agg(
        F.count_distinct("run_accession").alias("run_count")
    )
    return _top_k(counts, "run_count", "sample_accession", k)


# -- check SQL ------------------------------------------------------------------------

_CLEAN = with_ctes(CLEANED_READS_CTE)
_REPORTED = "country NOT IN ('not collected', '')"
_DAY = day_sql("first_public")

COUNTS_PER_COUNTRY_SQL = _CLEAN + f"SELECT country, count(*) AS count FROM cleaned_reads WHERE {_REPORTED} GROUP BY country"

COUNTS_PER_MONTH_SQL = _CLEAN + "SELECT substr(first_public, 1, 7) AS month, count(*) AS count FROM cleaned_reads GROUP BY 1"

CUMULATIVE_READ_SERIES_SQL = (
    _CLEAN
    + """SELECT month, count, CAST(sum(count) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM (SELECT substr(first_public, 1, 7) AS month, count(*) AS count FROM cleaned_reads GROUP BY 1) m"""
)

MONTHLY_COUNTRY_COUNTS_SQL = (
    _CLEAN
    + f"""SELECT country, month, count,
       CAST(sum(count) OVER (PARTITION BY country ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM (SELECT country, substr(first_public, 1, 7) AS month, count(*) AS count FROM cleaned_reads
      WHERE {_REPORTED} GROUP BY 1, 2) m"""
)

DISTINCT_COUNTRY_COUNT_SQL = _CLEAN + f"SELECT count(DISTINCT country) AS country_count FROM cleaned_reads WHERE {_REPORTED}"

DATA_FREEZE_DATE_SQL = _CLEAN + f"SELECT max({_DAY}) AS data_freeze FROM cleaned_reads"

PERIOD_GROWTH_SQL = (
    _CLEAN
    + f"""SELECT old_count, all_count, {percent_sql('all_count', 'old_count', 100)} AS pct_increase
FROM (SELECT count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_FROM}') AS old_count,
             count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_TO}') AS all_count
      FROM cleaned_reads) g"""
)

COUNTRY_PERIOD_GROWTH_SQL = (
    _CLEAN
    + f"""SELECT country, old_count, all_count, {percent_sql('all_count', 'old_count', 100)} AS pct_increase
FROM (SELECT country,
             count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_FROM}') AS old_count,
             count(*) FILTER (WHERE {_DAY} < DATE '{PERIOD_TO}') AS all_count
      FROM cleaned_reads WHERE {_REPORTED} GROUP BY country) g"""
)

NEW_COUNTRIES_IN_PERIOD_SQL = (
    _CLEAN
    + f"""SELECT country, first_day, period_count FROM (
  SELECT country, min({_DAY}) AS first_day,
         count(*) FILTER (WHERE {_DAY} >= DATE '{PERIOD_FROM}' AND {_DAY} < DATE '{PERIOD_TO}') AS period_count
  FROM cleaned_reads WHERE {_REPORTED} GROUP BY country) g
WHERE first_day >= DATE '{PERIOD_FROM}' AND first_day < DATE '{PERIOD_TO}'"""
)

TOP_COUNTRIES_IN_PERIOD_SQL = (
    _CLEAN
    + f"""SELECT CAST(rank AS INTEGER) AS rank, country, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, country ASC) AS rank, country, count FROM (
    SELECT country, count(*) AS count FROM cleaned_reads
    WHERE {_REPORTED} AND {_DAY} >= DATE '{PERIOD_FROM}' AND {_DAY} < DATE '{PERIOD_TO}'
    GROUP BY country) c) r
WHERE rank <= 10"""
)

PLATFORM_COUNTS_SQL = (
    _CLEAN
    + """SELECT CAST(p.position AS INTEGER) AS position, p.report_platform,
       CAST(CASE p.report_platform WHEN 'TOTAL' THEN (SELECT count(*) FROM cleaned_reads)
            ELSE (SELECT count(*) FROM cleaned_reads c WHERE c.report_platform = p.report_platform) END AS BIGINT) AS count
FROM (VALUES (1, 'TOTAL'), (2, 'ILLUMINA'), (3, 'OXFORD_NANOPORE'), (4, 'OTHER')) AS p(position, report_platform)"""
)

ARCHIVE_COUNTS_SQL = _CLEAN + "SELECT substr(experiment_accession, 1, 3) AS prefix, count(*) AS count FROM cleaned_reads GROUP BY 1"

ARCHIVE_SHARE_SQL = (
    _CLEAN
    + f"""SELECT {percent_sql('erx', 'total')} AS ena_pct, {percent_sql('other', 'total')} AS other_pct
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE substr(experiment_accession, 1, 3) = 'ERX') AS erx,
             count(*) FILTER (WHERE substr(experiment_accession, 1, 3) IN ('DRX', 'SRX')) AS other
      FROM cleaned_reads) s"""
)

MONTHLY_ARCHIVE_SHARE_SQL = (
    _CLEAN
    + f"""SELECT month, total, erx_count, other_count,
       {percent_sql('erx_count', 'total')} AS ena_pct, {percent_sql('other_count', 'total')} AS other_pct
FROM (SELECT substr(first_public, 1, 7) AS month, count(*) AS total,
             count(*) FILTER (WHERE substr(experiment_accession, 1, 3) = 'ERX') AS erx_count,
             count(*) FILTER (WHERE substr(experiment_accession, 1, 3) IN ('DRX', 'SRX')) AS other_count
      FROM cleaned_reads GROUP BY 1) s"""
)

COUNTRY_PLATFORM_COUNTS_SQL = _CLEAN + f"SELECT country, report_platform, count(*) AS count FROM cleaned_reads WHERE {_REPORTED} GROUP BY 1, 2"

MONTHLY_PLATFORM_COUNTS_SQL = (
    _CLEAN
    + """SELECT month, report_platform, count,
       CAST(sum(count) OVER (PARTITION BY report_platform ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM (SELECT substr(first_public, 1, 7) AS month, report_platform, count(*) AS count FROM cleaned_reads GROUP BY 1, 2) m"""
)

INSTRUMENT_MODEL_COUNTS_SQL = _CLEAN + "SELECT report_platform, instrument_model, count(*) AS count FROM cleaned_reads GROUP BY 1, 2"

COLLECTION_PUBLICATION_MATRIX_SQL = (
    _CLEAN
    + f"""SELECT strftime({day_sql('collection_date')}, '%Y-%m') AS collection_month,
       strftime({_DAY}, '%Y-%m') AS publication_month, count(*) AS count
FROM cleaned_reads WHERE {day_sql('collection_date')} IS NOT NULL AND {_DAY} IS NOT NULL
GROUP BY 1, 2"""
)

SUBMISSION_LAG_BY_COUNTRY_SQL = (
    _CLEAN
    + f"""SELECT country, n, min_lag, median_lag, p90_lag, max_lag, negative_count FROM (
  SELECT country, count(*) AS n, CAST(min(lag) AS INTEGER) AS min_lag,
         CAST(max(lag) FILTER (WHERE rk <= (n_all + 1) // 2) AS INTEGER) AS median_lag,
         CAST(max(lag) FILTER (WHERE rk <= (9 * n_all + 9) // 10) AS INTEGER) AS p90_lag,
         CAST(max(lag) AS INTEGER) AS max_lag,
         count(*) FILTER (WHERE lag < 0) AS negative_count
  FROM (SELECT country, lag, row_number() OVER (PARTITION BY country ORDER BY lag) AS rk,
               count(*) OVER (PARTITION BY country) AS n_all
        FROM (SELECT country, ({_DAY} - {day_sql('collection_date')}) AS lag FROM cleaned_reads
              WHERE {_REPORTED} AND {day_sql('collection_date')} IS NOT NULL AND {_DAY} IS NOT NULL) l) r
  GROUP BY country) s"""
)

SAMPLE_RUN_FANOUT_SQL = (
    _CLEAN
    + """SELECT CAST(rank AS INTEGER) AS rank, sample_accession, run_count FROM (
  SELECT row_number() OVER (ORDER BY run_count DESC, sample_accession ASC) AS rank, sample_accession, run_count
  FROM (SELECT sample_accession, count(DISTINCT run_accession) AS run_count FROM cleaned_reads
        WHERE sample_accession <> '' GROUP BY 1) c) r
WHERE rank <= 100"""
)
