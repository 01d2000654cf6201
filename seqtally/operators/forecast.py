"""Forecast of monthly published read runs, for capacity planning of later reports.

A least-squares trend is fitted to the most recent complete months of the
monthly series. The series is an aggregate (one row per month), and the fit
needs only its sums (n, Σt, Σc, Σt², Σtc, Σc²), so the whole forecast is two
small aggregates and a generator; no row leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from seqtally.functions import iso_day
from seqtally.operators.cleaning import read_runs_clean

HORIZON = 6
Z95 = 1.959963984540054


def monthly_actuals(cleaned: DataFrame, until: str | None = None) -> DataFrame:
    """Read runs per calendar month of a valid publication day, with a month index t.

    Days after ``until`` (today if not given) are taken for typing errors and left out.
    Months without reads between the first and the last one count 0.
    """
    day = iso_day("first_public")
    last = F.lit(until).cast("date") if until else F.current_date()
    monthly = (
        cleaned.where(day <= last)
        .groupBy(F.trunc(day, "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("count"), F.max(day).alias("last_day"))
    )
    months = monthly.agg(F.min("month_start").alias("a"), F.max("month_start").alias("b")).where("a IS NOT NULL")
    months = months.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return months.join(monthly, "month_start", "left").fillna(0, ["count"]).withColumn(
        "t", (F.year("month_start") * 12 + F.month("month_start") - 1).cast("long")
    )


def fit_trend(actuals: DataFrame, fit_months: int | None = None) -> DataFrame:
    """One row: the trend fitted on all complete months, or on the last ``fit_months`` of them.

    The latest month counts as complete only if it has a row on its last day;
    otherwise it is left out of the fit (a report usually freezes mid-month).
    """
    # Windows without keys run over the monthly aggregate only (one row per month).
    every = Window.partitionBy()
    marked = actuals.withColumn("t_last", F.max("t").over(every)).withColumn(
        "freeze", F.max_by("last_day", "t").over(every)
    )
    marked = marked.withColumn(
        "t_end",
        F.when(F.col("freeze") == F.last_day("freeze"), F.col("t_last")).otherwise(F.col("t_last") - 1),
    )
    window = marked.where(F.col("t") <= F.col("t_end"))
    if fit_months is not None:
        window = window.where(F.col("t") > F.col("t_end") - fit_months)
    c = F.col("count").cast("double")
    t = F.col("t").cast("double")
    sums = window.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).alias("st"),
        F.sum(c).alias("sc"),
        F.sum(t * t).alias("stt"),
        F.sum(t * c).alias("stc"),
        F.sum(c * c).alias("scc"),
        F.max("t_end").alias("t_end"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("stc") - F.col("st") * F.col("sc")) / den).otherwise(0.0)
    fit = sums.withColumn("slope", slope).withColumn(
        "intercept", F.try_divide(F.col("sc") - F.col("slope") * F.col("st"), F.col("n"))
    )
    sse = F.col("scc") - F.col("intercept") * F.col("sc") - F.col("slope") * F.col("stc")
    return fit.withColumn(
        "sigma",
        F.when(F.col("n") > 2, F.sqrt(F.greatest(sse, F.lit(0.0)) / (F.col("n") - 2))).otherwise(F.lit(None)),
    )


def forecast(actuals: DataFrame, horizon: int = HORIZON, fit_months: int | None = None) -> DataFrame:
    """Actual months followed by ``horizon`` forecast months with a 95% band.

    No complete month gives no forecast; fewer than three give no band.
    """
    fit = fit_trend(actuals, fit_months).where(F.col("n") > 0)
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    ).withColumn("t", F.col("t_end") + F.col("step"))
    mean = F.col("intercept") + F.col("slope") * F.col("t").cast("double")
    predicted = ahead.select(
        "t",
        F.lit("forecast").alias("kind"),
        F.greatest(mean, F.lit(0.0)).alias("count"),
        F.when(F.col("sigma").isNotNull(), F.greatest(mean - F.lit(Z95) * F.col("sigma"), F.lit(0.0))).alias("lower"),
        (mean + F.lit(Z95) * F.col("sigma")).alias("upper"),
    )
    observed = actuals.select(
        "t",
        F.lit("actual").alias("kind"),
        F.col("count").cast("double").alias("count"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    both = observed.unionByName(predicted)
    month = F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"))
    return both.select(month.alias("month"), "kind", "count", "lower", "upper")


def monthly_read_forecast(
    spark: SparkSession, folder: str, horizon: int = HORIZON, fit_months: int | None = None
) -> DataFrame:
    return forecast(monthly_actuals(read_runs_clean(spark, folder)), horizon, fit_months)
