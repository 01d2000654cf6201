"""When countries publish their runs: campaigns, unusual days, and runs near assembled sequences.

Runs are first reduced to the distinct days on which a country published or
collected them. Whatever compares days with each other then works on counts
per country and day, a table bounded by the calendar, never on pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally import tables
from seqtally.functions import iso_day
from seqtally.operators.geo import LOOKUP_CTES, CountryDimension, coded_sql, with_code
from seqtally.operators.sqltext import day_sql
from seqtally.sources import files

QUIET_DAYS = 14
COMPARED_DAYS = 28
NEARBY_DAYS = 3


def _run_days(reads: DataFrame, codes: DataFrame, date_column: str) -> DataFrame:
    """Distinct (code, day, run) of the rows that have a country code and a day."""
    days = with_code(reads, codes, "inner").select("code", iso_day(date_column).alias("day"), F.col("run_accession").alias("run"))
    return days.where("day IS NOT NULL").distinct()


def campaigns(run_days: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Stretches of days per country without ``quiet_days`` whole days between two publications."""
    run_days = files.stored(run_days, "run_days")
    by_day = Window.partitionBy("code").orderBy("day")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) > quiet_days, F.lit(True))
    days = run_days.select("code", "day").distinct().withColumn("begin", F.when(begins, F.col("day")))
    days = days.withColumn("first_day", F.last("begin", ignorenulls=True).over(by_day)).drop("begin")
    # A run published on several days of a campaign counts once.
    runs = run_days.join(days, ["code", "day"]).select("code", "first_day", "run").distinct().groupBy("code", "first_day").count()
    spans = days.groupBy("code", "first_day").agg(F.max("day").alias("last_day"), F.count("day").alias("active_days"))
    return spans.join(runs, ["code", "first_day"]).select(
        F.col("code").alias("country_code"), "first_day", "last_day", "active_days", F.col("count").alias("runs")
    )


def release_campaigns(spark: SparkSession, folder: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Each country's release campaigns, with their days and runs."""
    reads = tables.load(spark, folder, tables.READ_RUNS)
    codes = CountryDimension.load(spark, folder).spelling_codes(reads)
    return campaigns(_run_days(reads, codes, "first_public"), quiet_days)


def unusual_days(run_days: DataFrame, compared_days: int = COMPARED_DAYS) -> DataFrame:
    """Days on which a country published more or fewer runs than on any of the days before.

    Days without a publication are filled in up to the latest day of any country.
    """
    counts = files.stored(run_days.groupBy("code", "day").count(), "release_days")
    latest = F.lit(counts.agg(F.max("day")).first()[0]).cast("date")
    spans = counts.groupBy("code").agg(F.min("day").alias("first"))
    spans = spans.select("code", "first", F.explode(F.sequence("first", latest)).alias("day"))
    runs = F.coalesce("count", F.lit(0).cast("bigint"))
    before = Window.partitionBy("code").orderBy("day").rowsBetween(-compared_days, -1)
    compared = spans.join(counts, ["code", "day"], "left").select("code", "day", "first", runs.alias("runs"))
    compared = compared.withColumn("low", F.min("runs").over(before)).withColumn("high", F.max("runs").over(before))
    judged = compared.where((F.date_diff("day", "first") >= compared_days) & ~F.col("runs").between(F.col("low"), F.col("high")))
    return judged.select(F.col("code").alias("country_code"), "day", "runs", "low", "high")


def unusual_release_days(spark: SparkSession, folder: str, compared_days: int = COMPARED_DAYS) -> DataFrame:
    """Bulk uploads and sudden stops: days outside the range of the 28 days before."""
    reads = tables.load(spark, folder, tables.READ_RUNS)
    codes = CountryDimension.load(spark, folder).spelling_codes(reads)
    return unusual_days(_run_days(reads, codes, "first_public"), compared_days)


def nearby_run_counts(run_days: DataFrame, asked: DataFrame, days: int = NEARBY_DAYS) -> DataFrame:
    """(code, day, nearby) for each distinct (code, day) of ``asked``: distinct runs with a day at most ``days`` away.

    Every run covers the days around its own, without overlaps. Where a
    stretch begins it adds one, after its end it takes one away; the
    running sum over a country's days is the number of runs that cover each.
    """
    of_run = run_days.groupBy("code", "run").agg(F.array_sort(F.collect_set("day")).alias("days"))
    reach = F.lit(days)
    begins = F.transform(
        "days",
        lambda day, i: F.greatest(F.date_sub(day, reach), F.when(i > 0, F.date_add(F.get("days", i - 1), reach + 1))),
    )
    changes = F.concat(
        F.transform(begins, lambda day: F.struct(day.alias("day"), F.lit(1).alias("change"))),
        F.transform("days", lambda day: F.struct(F.date_add(day, reach + 1).alias("day"), F.lit(-1).alias("change"))),
    )
    changes = of_run.select("code", F.inline(changes)).groupBy("code", "day").agg(F.sum("change").alias("change"))
    queries = asked.select("code", "day").distinct().withColumn("change", F.lit(None).cast("bigint"))
    until = Window.partitionBy("code").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    covered = changes.withColumn("asked", F.lit(False)).unionByName(queries.withColumn("asked", F.lit(True)))
    covered = covered.withColumn("nearby", F.coalesce(F.sum("change").over(until), F.lit(0)))
    return covered.where("asked").select("code", "day", "nearby")


def sequence_nearby_reads(spark: SparkSession, folder: str, days: int = NEARBY_DAYS) -> DataFrame:
    """Per assembled sequence: read runs of its country collected within three days of it."""
    reads = tables.load(spark, folder, tables.READ_RUNS)
    sequences = tables.load(spark, folder, tables.SEQUENCE_RECORDS)
    codes = CountryDimension.load(spark, folder).spelling_codes(reads, sequences)
    dated = with_code(sequences, codes, "inner").select("accession", "code", iso_day("collection_date").alias("day"))
    dated = dated.where("day IS NOT NULL").distinct()
    nearby = nearby_run_counts(_run_days(reads, codes, "collection_date"), dated, days)
    return dated.join(nearby, ["code", "day"]).select(
        "accession", F.col("code").alias("country_code"), F.col("day").alias("collected"), F.col("nearby").alias("nearby_runs")
    )


# -- check SQL -------------------------------------------------------------------


def _run_days_sql(date_column: str) -> str:
    return f"""WITH {LOOKUP_CTES},
{coded_sql('coded_reads', 'read_runs')},
run_days AS (SELECT DISTINCT code, {day_sql(date_column)} AS day, run_accession AS run FROM coded_reads
             WHERE code IS NOT NULL AND {day_sql(date_column)} IS NOT NULL)"""


RELEASE_CAMPAIGNS_SQL = f"""{_run_days_sql('first_public')},
gaps AS (SELECT code, day, day - lag(day) OVER (PARTITION BY code ORDER BY day) > {QUIET_DAYS} AS late
         FROM (SELECT DISTINCT code, day FROM run_days)),
numbered AS (SELECT code, day, sum(CASE WHEN late THEN 1 ELSE 0 END) OVER (PARTITION BY code ORDER BY day) AS n FROM gaps)
SELECT code AS country_code, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(DISTINCT run) AS runs
FROM run_days JOIN numbered USING (code, day) GROUP BY code, n"""

UNUSUAL_RELEASE_DAYS_SQL = f"""{_run_days_sql('first_public')},
firsts AS (SELECT code, min(day) AS first FROM run_days GROUP BY code),
calendar AS (SELECT code, first, CAST(unnest(generate_series(first, (SELECT max(day) FROM run_days), INTERVAL 1 DAY)) AS DATE) AS day
             FROM firsts),
counts AS (SELECT c.code, c.first, c.day, count(r.run) AS runs FROM calendar c LEFT JOIN run_days r USING (code, day) GROUP BY ALL),
compared AS (SELECT *, min(runs) OVER w AS low, max(runs) OVER w AS high FROM counts
             WINDOW w AS (PARTITION BY code ORDER BY day ROWS BETWEEN {COMPARED_DAYS} PRECEDING AND 1 PRECEDING))
SELECT code AS country_code, day, runs, low, high FROM compared
WHERE day - first >= {COMPARED_DAYS} AND (runs < low OR runs > high)"""

SEQUENCE_NEARBY_READS_SQL = f"""{_run_days_sql('collection_date')},
{coded_sql('coded_sequences', 'sequence_records')},
sequences AS (SELECT DISTINCT accession, code, {day_sql('collection_date')} AS day FROM coded_sequences
              WHERE code IS NOT NULL AND {day_sql('collection_date')} IS NOT NULL)
SELECT s.accession, s.code AS country_code, s.day AS collected, count(DISTINCT r.run) AS nearby_runs
FROM sequences s LEFT JOIN run_days r ON r.code = s.code AND r.day BETWEEN s.day - {NEARBY_DAYS} AND s.day + {NEARBY_DAYS}
GROUP BY ALL"""
