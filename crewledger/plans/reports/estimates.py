"""Approximate aggregates for low-latency dashboards, using sketches whose size does not grow with the data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import HISTORY_START, OPEN_END_DATE, REPORT_DATE
from crewledger.functions.conditions import all_not_null
from crewledger.functions.dates import count_days_inclusive, month_start, month_sequence
from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import delivered_once
from crewledger.operators.timelines import clip
from crewledger.plans.inputs import SourceTables, as_periods
from crewledger.sources.warehouse import Warehouse

# 2^12 registers give a standard error of 1.6%; stored sketches use 2^14, for 0.8%.
_SKETCH_BITS, _STORED_SKETCH_BITS = 12, 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def build_monthly_sketches(
    periods: DataFrame, keys: Sequence[str], precision_bits: int, **sketch_columns: str
) -> DataFrame:
    """Build a HyperLogLog sketch of each given column per ``month`` and key, over the periods overlapping the month.

    Periods with the same start and end month are pre-aggregated, so the explode by month applies to sketches, whose
    count is bounded by the calendar, rather than to input rows.
    """
    return (
        periods.groupBy(
            *keys,
            F.trunc("start", "month").alias("start"),
            F.trunc("end", "month").alias("end"),
        )
        .agg(
            *(
                F.hll_sketch_agg(column, precision_bits).alias(name)
                for name, column in sketch_columns.items()
            )
        )
        .withColumn("month", F.explode(month_sequence("start", "end")))
        .groupBy("month", *keys)
        .agg(*(F.hll_union_agg(name).alias(name) for name in sketch_columns))
    )


def estimate_employees_between(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct ``employees`` per division over a range of months, using only the stored sketches."""
    sketches_in_range = sketches.filter(
        F.col("month").between(F.lit(month_start(first_month)), F.lit(last_month))
    )
    return sketches_in_range.groupBy("division").agg(
        F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("employees")
    )


def estimate_rolling_employees(
    sketches: DataFrame, window_months: int, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct ``employees`` per division over a rolling window ending with each ``month`` in the range."""
    return (
        sketches.withColumn(
            "month",
            F.explode(
                month_sequence("month", F.add_months("month", window_months - 1))
            ),
        )
        .filter(
            F.col("month").between(F.lit(month_start(first_month)), F.lit(last_month))
        )
        .groupBy("month", "division")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("employees")).alias("employees"))
    )


def approx_monthly_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Estimate distinct employees and occupied positions per department and month, directly from the raw feed."""
    allocations = SourceTables(spark, data_dir).allocations.filter(
        all_not_null("employee_id", "position_id")
    )
    periods = clip(as_periods(allocations), first_day, last_day)
    sketch_columns = {"employees": "employee_id", "positions": "position_id"}
    sketches = build_monthly_sketches(
        periods, ["department_id"], _SKETCH_BITS, **sketch_columns
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def approx_rolling_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    months: int = 12,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Store monthly employee sketches per division, and use them to estimate rolling distinct employee counts."""
    inputs = SourceTables(spark, data_dir)
    periods = clip(
        as_periods(inputs.allocations.filter(F.isnotnull("employee_id"))),
        first_day,
        last_day,
    )
    periods_with_division = lookup_join(
        periods,
        inputs.raw("departments").select("department_id", "division"),
        ["department_id"],
    )
    sketches = build_monthly_sketches(
        periods_with_division,
        ["division"],
        _STORED_SKETCH_BITS,
        employees="employee_id",
    )
    stored_sketches = (warehouse or Warehouse.scratch(spark)).replace(
        layout.DIVISION_SKETCHES, sketches
    )
    return estimate_rolling_employees(
        stored_sketches, months, month_start(first_day, months - 1), last_day
    )


def approx_assignment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of closed allocations per department and start year."""
    closed_allocations = clip(
        as_periods(SourceTables(spark, data_dir).allocations)
    ).filter(F.col("end") < F.lit(OPEN_END_DATE))
    days = count_days_inclusive("start", "end").alias("days")
    durations = delivered_once(
        closed_allocations, "department_id", F.year("start").alias("year"), days
    )
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], _RANK_ACCURACY)
    return durations.groupBy("department_id", "year").agg(
        F.count("*").alias("allocations"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50_days", "p90_days", "p99_days"])
        ),
    )
