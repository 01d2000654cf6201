"""What the analyses said about each run on given dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seqtally import tables
from seqtally.functions import iso_day
from seqtally.operators.cleaning import drop_header_rows, fill_text, history_as_analyses
from seqtally.operators.sqltext import MERGED_ANALYSES_CTE, day_sql, with_ctes

REPORT_DATES = ("2022-06-30", "2023-06-30", "2024-06-30")
# The state of a run; among equally late rows, the greatest values in this order count.
STATE = ("first_created", "country", "platform", "model", "first_public", "collection_date")


def states_at(history: DataFrame, fresh: DataFrame, report_dates) -> DataFrame:
    """Per report date and run: the values of the latest row known on that date.

    History rows are known on every date, fresh rows from their snapshot on.
    Each row goes to the first report date that knows it. One aggregate, combined
    before the shuffle, keeps the latest row of a run for each of these few dates;
    a date without rows of its own takes the state of the date before.
    """
    dates = sorted({str(d) for d in report_dates})
    if not dates:
        return states_at(history, fresh, REPORT_DATES).where("false")
    old = history_as_analyses(history).withColumn("day", F.lit(None).cast("date"))
    new = fill_text(fresh, tables.ANALYSIS_COLUMNS).withColumn("day", iso_day("snapshot_date")).where("day IS NOT NULL")
    rows = drop_header_rows(old.unionByName(new))
    days = [F.lit(d).cast("date") for d in dates]
    known = F.array(*days)
    first = F.when(F.col("day").isNull(), F.get(known, F.lit(0))).otherwise(F.get(F.filter(known, lambda d: d >= F.col("day")), F.lit(0)))
    # A missing day sorts before all others.
    latest = [F.max(F.when(F.col("since") == d, F.struct("day", *STATE))) for d in days]
    held = [F.struct(d.alias("report_date"), F.coalesce(*latest[i::-1]).alias("state")) for i, d in enumerate(days)]
    runs = rows.withColumn("since", first).where("since IS NOT NULL").groupBy("run_id").agg(F.array(*held).alias("held"))
    return runs.select("run_id", F.inline("held")).where("state IS NOT NULL").select("report_date", "run_id", "state.*").select(
        "report_date",
        "run_id",
        *[c for c in tables.ANALYSIS_COLUMNS if c in STATE],
        F.col("day").alias("snapshot_date"),
    )


def analyses_at_report_dates(spark: SparkSession, folder: str, report_dates=REPORT_DATES) -> DataFrame:
    """The state of every analysed run on each report date."""
    history = tables.load(spark, folder, tables.ANALYSED_HISTORY)
    return states_at(history, tables.load(spark, folder, tables.ANALYSED_RUNS), report_dates)


ANALYSES_AT_REPORT_DATES_SQL = (
    with_ctes(MERGED_ANALYSES_CTE)
    + f"""SELECT report_date, run_id, platform, model, country, first_public, first_created, collection_date, day AS snapshot_date
FROM (SELECT *, {day_sql('snapshot_date')} AS day FROM merged_analyses) m
JOIN (VALUES {', '.join(f"(DATE '{d}')" for d in REPORT_DATES)}) d(report_date) ON snapshot_date = '' OR day <= report_date
QUALIFY row_number() OVER (PARTITION BY report_date, run_id
  ORDER BY day DESC NULLS LAST, {', '.join(f'{c} DESC' for c in STATE)}) = 1"""
)
