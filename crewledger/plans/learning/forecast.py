"""Headcount forecasts: the last observed headcount plus a damped recent trend, shrunk according to its variance."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.domain import HISTORY_START
from crewledger.functions.dates import month_start
from crewledger.plans.inputs import SourceTables
from crewledger.plans.reports.headcount import headcount_by_day

# Half-life of the exponential decay used to weight monthly changes.
_HALF_LIFE_MONTHS = 24
# The fraction of the trend that carries over from one forecast month to the next.
_DAMPING = 0.95


def fit_trends(history: DataFrame, last_month_end: date) -> DataFrame:
    """Return each department's latest ``level`` and monthly ``trend`` from a series of month-end headcounts.

    The trend is the recency-weighted mean change, shrunk towards zero according to its variance. A small department
    with only random fluctuations gets a zero trend and a flat forecast.
    """
    change = F.col("headcount") - F.lag("headcount").over(
        Window.partitionBy("department_id").orderBy("month_end")
    )
    recency_weight = F.pow(
        0.5, F.months_between(F.lit(last_month_end), "month_end") / _HALF_LIFE_MONTHS
    )
    weight, drift = F.col("weight"), F.col("drift")
    drift_variance = (F.col("mean_square") - drift * drift) * F.col("concentration")
    shrinkage_factor = F.greatest(
        1 - F.try_divide(drift_variance, drift * drift), F.lit(0)
    )
    return (
        history.withColumn("change", change.cast("double"))
        .withColumn("weight", F.when(F.isnotnull("change"), recency_weight))
        .groupBy("department_id")
        .agg(
            F.max_by("headcount", "month_end").alias("level"),
            (F.sum(weight * F.col("change")) / F.sum(weight)).alias("drift"),
            (F.sum(weight * F.pow("change", 2)) / F.sum(weight)).alias("mean_square"),
            (F.sum(weight * weight) / F.pow(F.sum(weight), 2)).alias("concentration"),
        )
        .select(
            "department_id",
            "level",
            F.coalesce(drift * shrinkage_factor, F.lit(0)).alias("trend"),
        )
    )


def headcount_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_from: date = HISTORY_START,
    first_month: date = date(2026, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast each department's month-end headcount from prior months, and return it alongside the actuals."""
    inputs = SourceTables(spark, data_dir)
    cutoff, forecast_end = (
        month_start(first_month, offset) - timedelta(days=1) for offset in (0, months)
    )
    monthly_headcount = (
        headcount_by_day(
            inputs.employees, inputs.raw("departments"), learn_from, forecast_end
        )
        .filter(F.col("full_date") == F.last_day("full_date"))
        .withColumnRenamed("full_date", "month_end")
    )
    is_training = F.col("month_end") <= F.lit(cutoff)
    damped_months = (
        _DAMPING
        * (1 - F.pow(_DAMPING, F.months_between("month_end", F.lit(cutoff))))
        / (1 - _DAMPING)
    )
    forecast = F.greatest(F.col("level") + F.col("trend") * damped_months, F.lit(0))
    return (
        monthly_headcount.filter(~is_training)
        .join(
            fit_trends(monthly_headcount.filter(is_training), cutoff), "department_id"
        )
        .select(
            "department_id",
            "month_end",
            F.col("headcount").alias("actual"),
            forecast.alias("forecast"),
        )
    )
