"""Headcount and turnover reports. Hire and termination dates are both inclusive."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger.domain import (
    CONTRACTOR,
    EMPLOYEE_TYPES,
    FULL_TIME,
    HISTORY_START,
    INTERN,
    REPORT_DATE,
)
from crewledger.functions.conditions import holds
from crewledger.functions.dates import (
    period_contains,
    count_days_inclusive,
    month_start,
    month_sequence,
)
from crewledger.functions.text import is_not_blank
from crewledger.operators.distributions import (
    histogram,
    mean,
    observation_count,
    percentile,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.rows import stack
from crewledger.operators.skew import HotKeys
from crewledger.operators.timelines import clip, with_period_bounds, build_timeline
from crewledger.plans.inputs import (
    SourceTables,
    deduplicate_bookings,
    get_latest_requests,
)


def headcount_by_day(
    employees: DataFrame, departments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily ``headcount`` and ``full_time`` counts for each of the given departments.

    Each employee contributes only a start and an end boundary; only the aggregated timeline is exploded by day.
    """
    department_periods = with_period_bounds(
        departments.select("department_id", F.lit(1).alias("listed")).distinct(),
        first_day,
        last_day,
    )
    timeline = build_timeline(
        stack([department_periods, clip(employees, first_day, last_day)]),
        ["department_id"],
        listed=F.col("listed"),
        headcount=F.isnull("listed").cast("int"),
        full_time=(F.col("employee_type") == FULL_TIME).cast("int"),
    )
    days = F.explode(F.sequence("start", "end")).alias("full_date")
    return timeline.filter(F.col("listed") == 1).select(
        days, "department_id", "headcount", "full_time"
    )


def monthly_movements(
    employees: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute monthly ``opening``, ``hires``, ``exits`` and ``closing`` counts for each department with employees."""
    boundary_events = F.array(
        F.struct(
            F.trunc("start", "month").alias("month"),
            F.lit(1).alias("hires"),
            F.lit(0).alias("exits"),
        ),
        F.struct(
            F.trunc("end", "month").alias("month"),
            F.lit(0).alias("hires"),
            F.lit(1).alias("exits"),
        ),
    )
    movements = clip(employees).select("department_id", F.inline(boundary_events))
    month_spine = _explode_months(
        movements.select("department_id").distinct(), first_day, last_day
    )
    net_change = F.col("hires") - F.col("exits")
    return (
        stack([movements, month_spine])
        .fillna(0)
        .groupBy("month", "department_id")
        .agg(F.sum("hires").alias("hires"), F.sum("exits").alias("exits"))
        .withColumn("closing", _running_total(net_change))
        .filter(F.col("month").between(F.lit(month_start(first_day)), F.lit(last_day)))
        .select(
            "month",
            "department_id",
            (F.col("closing") - net_change).alias("opening"),
            "hires",
            "exits",
            "closing",
        )
    )


def monthly_workload(bookings: DataFrame, employee_hot_keys: HotKeys) -> DataFrame:
    """Compute ``factor_days``, ``fte`` and distinct ``employees`` per month and department from bounded bookings.

    A booking counts its employee only in months not covered by their earlier bookings in the department, which avoids
    a distinct count. Bookings that span the same months are pre-aggregated before being exploded by month.
    """
    periods = bookings.selectExpr(
        "department_id",
        "employee_id",
        "start",
        "`end`",
        "row_id",
        "int(ifnull(allocation_factor, 0) * 100) AS percent",
    )
    ordered_periods = OrderedGroups.of(
        periods,
        ["department_id", "employee_id"],
        ["start", "row_id"],
        employee_hot_keys,
    )
    span_totals = (
        ordered_periods.earlier_max("reached", "end")
        .rows.withColumns(
            {
                "first_month": F.trunc("start", "month"),
                "last_month": F.trunc("end", "month"),
            }
        )
        .withColumn(
            "counts_from", F.expr("greatest(first_month, last_day(reached) + 1)")
        )
        .groupBy("department_id", "first_month", "last_month", "counts_from")
        .agg(
            F.expr("count(*) AS people"),
            F.expr("sum(percent) AS percent"),
            F.expr("sum(percent * datediff(start, first_month)) AS before"),
            F.expr("sum(percent * datediff(last_day(last_month), `end`)) AS after"),
        )
    )
    percent_days = F.expr(
        "percent * day(last_day(month)) - if(month = first_month, before, 0) - if(month = last_month, after, 0)"
    )
    return (
        span_totals.withColumn(
            "month", F.explode(month_sequence("first_month", "last_month"))
        )
        .groupBy("month", "department_id")
        .agg(
            (F.sum(percent_days).cast("decimal(20,0)") / 100)
            .cast("decimal(18,2)")
            .alias("factor_days"),
            F.expr("sum(if(month >= counts_from, people, 0)) AS employees"),
        )
        .withColumn("fte", F.expr("double(factor_days) / day(last_day(month))"))
        .select("month", "department_id", "factor_days", "fte", "employees")
    )


def _explode_months(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    return df.withColumn(
        "month", F.explode(month_sequence(F.lit(first_day), F.lit(last_day)))
    )


def _running_total(amount: Column | str) -> Column:
    """Return the running total per department. Expects one row per department and month."""
    return F.sum(amount).over(
        Window.partitionBy("department_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE
) -> DataFrame:
    """Report each department's total and full-time headcount for every calendar day."""
    employees = SourceTables(spark, data_dir).employees
    return headcount_by_day(employees, employees, first_day, last_day)


def monthly_fte(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE
) -> DataFrame:
    """Convert bookings to full-time equivalents per department and month, weighted by days and allocation factor."""
    inputs = SourceTables(spark, data_dir)
    return monthly_workload(
        clip(deduplicate_bookings(inputs.allocations_by_person), first_day, last_day),
        inputs.busy_people,
    )


def monthly_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE
) -> DataFrame:
    """Reconcile each department's headcount from month to month, with the turnover rate (exits / mean headcount)."""
    movements = monthly_movements(
        SourceTables(spark, data_dir).employees, first_day, last_day
    )
    return movements.withColumn(
        "turnover_rate",
        F.try_divide("exits", (F.col("opening") + F.col("closing")) / 2),
    )


def hire_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    horizons: Sequence[int] = (90, 180, 365, 730)
) -> DataFrame:
    """Compute retention per quarterly hire cohort at each horizon in days, excluding hires too recent to observe."""
    horizon_date = F.date_add("start", F.col("horizon_days"))
    return (
        clip(SourceTables(spark, data_dir).employees)
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(horizon_date <= F.lit(as_of))
        .groupBy(
            F.trunc("start", "quarter").alias("cohort"), "employee_type", "horizon_days"
        )
        .agg(
            F.count("*").alias("observed"),
            F.count_if(F.col("end") >= horizon_date).alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("observed"))
    )


def tenure_percentiles(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute exact tenure percentiles by department, separately for active and terminated employees."""
    tenures = clip(SourceTables(spark, data_dir).employees, last_day=as_of).select(
        "department_id",
        (F.col("end") < F.lit(as_of)).alias("has_left"),
        count_days_inclusive("start", "end").alias("days"),
    )
    return histogram(tenures, ["department_id", "has_left"], "days").agg(
        observation_count().alias("employees"),
        mean("days").alias("mean_days"),
        percentile("days", 25).alias("p25_days"),
        percentile("days", 50).alias("median_days"),
        percentile("days", 90).alias("p90_days"),
    )


def division_headcount_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up headcount on ``as_of`` by employee type at the department, division and firm levels."""
    inputs = SourceTables(spark, data_dir)
    employee_type = F.col("employee_type")
    count_conditions = {
        "headcount": F.lit(True),
        "full_time": employee_type == FULL_TIME,
        "contractors": employee_type == CONTRACTOR,
        "interns": employee_type == INTERN,
        "other": ~holds(employee_type.isin(*EMPLOYEE_TYPES)),
    }
    department_counts = (
        inputs.employees.filter(period_contains("start", "end", as_of))
        .groupBy("department_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(
            inputs.raw("departments").select("department_id", "division"),
            "department_id",
            "left",
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_conditions
    ]
    counts_by_level = {
        "department": department_counts,
        "division": department_counts.groupBy("division").agg(*totals),
        "firm": department_counts.agg(*totals),
    }
    rollup = stack(
        counts.withColumn("level", F.lit(level))
        for level, counts in counts_by_level.items()
    )
    return rollup.select("level", "division", "department_id", *count_conditions)


def planned_headcount(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE, months: int = 6
) -> DataFrame:
    """Project each department's future month-end headcount from the approved hire and exit requests."""
    inputs = SourceTables(spark, data_dir)
    projection_start = as_of + timedelta(days=1)
    approved_requests = get_latest_requests(inputs.request_rows).filter(
        is_not_blank("approved_by") & (F.col("effective_date") > F.lit(as_of))
    )
    changes = (
        lookup_join(
            approved_requests.drop("department_id"),
            inputs.seats.select("position_id", "department_id"),
            ["position_id"],
        )
        .groupBy("department_id", F.trunc("effective_date", "month").alias("month"))
        .agg(
            F.count_if(F.col("change_type") == "NEW_HIRE").alias("hires"),
            F.count_if(F.col("change_type") == "EXIT").alias("exits"),
        )
    )
    current_headcount = (
        inputs.employees.filter(period_contains("start", "end", as_of))
        .groupBy("department_id")
        .count()
    )
    departments = (
        inputs.raw("departments")
        .select("department_id")
        .join(current_headcount, "department_id", "left")
    )
    return (
        _explode_months(
            departments, projection_start, month_start(projection_start, months - 1)
        )
        .join(changes, ["department_id", "month"], "left")
        .fillna(0)
        .select(
            "department_id",
            F.last_day("month").alias("month_end"),
            F.col("count").alias("current_headcount"),
            _running_total("hires").alias("planned_hires"),
            _running_total("exits").alias("planned_exits"),
        )
        .withColumn(
            "planned_headcount",
            F.expr("current_headcount + planned_hires - planned_exits"),
        )
    )
