"""Position occupancy reports: vacancies and double-filled positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import HISTORY_START, REPORT_DATE
from crewledger.functions.conditions import all_not_null
from crewledger.functions.dates import period_contains, count_days_inclusive
from crewledger.operators.distributions import (
    histogram,
    mean,
    observation_count,
    percentile,
)
from crewledger.operators.joins import disable_broadcast_if_large
from crewledger.operators.ordered import top_n_per_group
from crewledger.operators.overlaps import count_overlaps, count_shared_days
from crewledger.operators.rows import stack
from crewledger.operators.timelines import (
    clip,
    build_holder_timeline,
    uncovered,
    with_run_start,
)
from crewledger.plans.inputs import SourceTables


def seat_states(
    positions: DataFrame, bookings: DataFrame, engagements: DataFrame, as_of: date
) -> DataFrame:
    """Return each position's headcount, FTE and status on a date. Workers both booked and engaged count as employees."""
    assignments = stack(
        [
            bookings.withColumn("is_booked", F.lit(True)),
            engagements.withColumn("is_booked", F.lit(False)),
        ]
    )
    occupancy = (
        assignments.filter(
            period_contains("start", "end", as_of) & F.isnotnull("employee_id")
        )
        .groupBy("position_id", "employee_id")
        .agg(
            F.bool_or("is_booked").alias("is_booked"),
            F.sum("allocation_factor").alias("fte"),
        )
        .groupBy("position_id")
        .agg(
            F.count_if("is_booked").alias("employees"),
            F.count_if(~F.col("is_booked")).alias("contractors"),
            F.sum("fte").cast("decimal(18,2)").alias("fte"),
        )
    )
    headcount = F.col("employees") + F.col("contractors")
    status = (
        F.when(headcount == 0, "vacant")
        .when(headcount == 1, "filled")
        .otherwise("double_filled")
    )
    return (
        positions.select("position_id")
        .join(occupancy, "position_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def unbooked(bookings: DataFrame) -> DataFrame:
    """Return the gaps before, between and after each position's bookings."""
    return uncovered(bookings, ["position_id"])


def double_filled(bookings: DataFrame) -> DataFrame:
    """Return the periods in which a position has two or more ``holders``."""
    return build_holder_timeline(bookings, "position_id", "employee_id").filter(
        F.col("holders") > 1
    )


def double_filled_runs(bookings: DataFrame) -> DataFrame:
    """Return each position's contiguous double-filled periods, with the peak headcount and its first date."""
    return (
        with_run_start(double_filled(bookings), ["position_id"])
        .groupBy("position_id", F.col("run_start").alias("period_start"))
        .agg(
            F.max("end").alias("period_end"),
            F.max("holders").alias("peak_employees"),
            F.min_by("start", F.struct(-F.col("holders"), "start")).alias("peak_date"),
        )
    )


def seat_status_today(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify each position as vacant, filled or double-filled on ``as_of``, counting employees and contractors."""
    inputs = SourceTables(spark, data_dir)
    return seat_states(inputs.seats, inputs.bookings, inputs.engagements, as_of)


def vacancy_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    last_day: date = REPORT_DATE
) -> DataFrame:
    """Find all periods in the date range in which a position had no allocation."""
    inputs = SourceTables(spark, data_dir)
    # A position with no bookings gets a null start and end, which default to the full date range.
    vacancies = inputs.seats.join(
        inputs.per_seat(unbooked), "position_id", "left"
    ).withColumns(
        {
            "start": F.greatest("start", F.lit(first_day)),
            "end": F.least("end", F.lit(last_day)),
        }
    )
    return clip(vacancies).select(
        "position_id",
        F.col("start").alias("vacant_from"),
        F.col("end").alias("vacant_to"),
        count_days_inclusive("start", "end").alias("days"),
        (F.col("start") == F.lit(first_day)).alias("is_leading"),
        (F.col("end") == F.lit(last_day)).alias("is_ongoing"),
    )


def time_to_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vacancy durations between bookings, by department and the year in which the gap ends."""
    inputs = SourceTables(spark, data_dir)
    gaps = (
        inputs.per_seat(unbooked)
        .filter(all_not_null("start", "end"))
        .join(
            disable_broadcast_if_large(inputs.seats, inputs.busy_seats.size),
            "position_id",
        )
        .select(
            "department_id",
            F.year("end").alias("year"),
            count_days_inclusive("start", "end").alias("days"),
        )
    )
    return histogram(gaps, ["department_id", "year"], "days").agg(
        observation_count().alias("gaps"),
        mean("days").alias("mean_days"),
        percentile("days", 50).alias("median_days"),
        F.max("days").alias("max_days"),
    )


def double_fill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all contiguous periods in which two or more employees held a position, with the peak headcount."""
    return SourceTables(spark, data_dir).per_seat(double_filled_runs)


def most_contested_positions(
    spark: SparkSession, data_dir: str, *, year: int = 2025, top: int = 10
) -> DataFrame:
    """Return each department's top positions, ranked by the number of double-filled days in a year."""
    inputs = SourceTables(spark, data_dir)

    def count_double_filled_days(bookings: DataFrame) -> DataFrame:
        periods = double_filled(clip(bookings, date(year, 1, 1), date(year, 12, 31)))
        return periods.groupBy("position_id").agg(
            F.sum(count_days_inclusive("start", "end")).cast("int").alias("days")
        )

    day_counts = inputs.per_seat(count_double_filled_days).join(
        inputs.seats, "position_id"
    )
    ranked = top_n_per_group(
        day_counts, ["department_id"], [F.desc("days"), "position_id"], top
    )
    return ranked.selectExpr(
        "department_id", "place", "position_id", "days AS double_filled_days"
    )


def overlap_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each booking, other employees' bookings on the same position that overlap it by at least one day."""
    inputs = SourceTables(spark, data_dir)
    counts = count_overlaps(inputs.bookings, inputs.busy_seats, "employee_id")
    return counts.withColumnRenamed("overlaps", "overlapping_allocations")


def contractor_overlap_days(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the days of each engagement on which the contractor's position was also allocated to another worker."""
    inputs = SourceTables(spark, data_dir)
    engagements = inputs.engagements.filter(
        all_not_null("employee_id", "position_id", "start")
    )
    engagements = engagements.withColumn("end", F.least("end", F.lit(as_of)))
    overlaps = count_shared_days(
        engagements, clip(inputs.bookings, last_day=as_of), "position_id", "employee_id"
    )
    return engagements.join(overlaps, "row_id", "left").select(
        "row_id",
        F.col("employee_id").alias("contractor_id"),
        "position_id",
        F.greatest(count_days_inclusive("start", "end"), F.lit(0)).alias(
            "engaged_days"
        ),
        F.coalesce("shared_days", F.lit(0)).cast("int").alias("overlap_days"),
        F.col("first_shared").alias("first_overlap"),
    )
