"""Worker-level reports: workforce composition, tenure, workload and transfers."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import REPORT_DATE
from crewledger.functions.dates import period_contains, count_days_inclusive
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.rows import latest_per_key, stack
from crewledger.operators.timelines import clip, build_timeline, with_run_start
from crewledger.plans.inputs import SourceTables, deduplicate_bookings

FULL_LOAD = Decimal("1.00")
# A booking with an allocation factor above this threshold is a worker's main booking.
MAIN_BOOKING_ABOVE = Decimal("0.50")


def merge_workers(
    employees: DataFrame, engagements: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per worker id, taking attributes from the roster and falling back to the latest engagement."""
    attribute_cols = ["employee_name", "employee_type", "position_id", "start"]
    staff = employees.select(
        "employee_id",
        F.struct(*attribute_cols, F.col("termination_date").alias("end")).alias(
            "staff"
        ),
    )
    contractors = latest_per_key(
        engagements, ["employee_id"], ["start", "row_id"], engagements=F.count("*")
    ).select(
        "employee_id",
        F.struct(*attribute_cols, F.col("assignment_end").alias("end")).alias(
            "tracked"
        ),
        "engagements",
    )
    return (
        staff.join(contractors, "employee_id", "full")
        .withColumn("worker", F.coalesce("staff", "tracked"))
        .select(
            F.col("employee_id").alias("worker_id"),
            F.when(F.isnull("staff"), "tracking")
            .when(F.isnull("tracked"), "roster")
            .otherwise("both")
            .alias("source"),
            F.col("worker.employee_name").alias("worker_name"),
            "worker.employee_type",
            "worker.position_id",
            F.col("worker.start").alias("start_date"),
            F.col("worker.end").alias("end_date"),
            F.coalesce("engagements", F.lit(0)).alias("engagements"),
            period_contains("worker.start", "worker.end", as_of).alias("is_active"),
        )
    )


def build_service_spells(engagements: DataFrame) -> DataFrame:
    """Merge each worker's engagements into contiguous service periods, with engagement and position counts."""
    intervals = engagements.groupBy("employee_id", "start").agg(
        F.max("end").alias("end")
    )
    run_starts = with_run_start(intervals, ["employee_id"]).drop("end")
    return (
        lookup_join(engagements, run_starts, ["employee_id", "start"], "inner")
        .groupBy("employee_id", F.col("run_start").alias("spell_start"))
        .agg(
            F.max("end").alias("spell_end"),
            count_days_inclusive(F.min("start"), F.max("end")).alias("days"),
            F.count("*").alias("engagements"),
            F.count_distinct("position_id").alias("positions"),
        )
    )


def reconcile(employees: DataFrame, bookings: DataFrame, as_of: date) -> DataFrame:
    """Compare the roster with bookings and return a ``status`` for each worker employed or booked on ``as_of``."""
    roster = employees.select(
        "employee_id",
        "position_id",
        period_contains("start", "end", as_of).alias("is_employed"),
    )
    active_bookings = bookings.filter(period_contains("start", "end", as_of)).select(
        "employee_id", "position_id", F.lit(1).alias("booking")
    )
    is_on_roster = F.isnotnull("is_employed")
    status = (
        F.when(~is_on_roster, "not_on_roster")
        .when(~F.col("is_employed"), "not_employed")
        .when(F.col("allocations") == 0, "no_allocation")
        .when(F.col("is_matched"), "matched")
        .otherwise("other_position")
    )
    return (
        stack([roster, active_bookings])
        .groupBy("employee_id", "position_id")
        .agg(
            F.max("is_employed").alias("is_employed"),
            F.count("booking").alias("allocations"),
        )
        .groupBy("employee_id")
        .agg(
            F.max("is_employed").alias("is_employed"),
            F.max(F.when(is_on_roster, F.col("position_id"))).alias(
                "roster_position_id"
            ),
            F.sum("allocations").alias("allocations"),
            F.bool_or(is_on_roster & (F.col("allocations") > 0)).alias("is_matched"),
        )
        .filter("is_employed OR allocations > 0")
        .select(
            "employee_id", status.alias("status"), "roster_position_id", "allocations"
        )
    )


def unified_workforce(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Merge roster staff and tracked contractors into one row per worker id."""
    inputs = SourceTables(spark, data_dir)
    return merge_workers(inputs.employees, inputs.engagements, as_of)


def contractor_service_spells(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Merge each contractor's overlapping and adjacent engagements into service periods to measure tenure."""
    spells = build_service_spells(
        clip(SourceTables(spark, data_dir).engagements, last_day=as_of)
    )
    return spells.withColumnRenamed("employee_id", "contractor_id").withColumn(
        "is_ongoing", F.col("spell_end") == F.lit(as_of)
    )


def roster_allocation_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile the roster with the allocation feed for each worker on ``as_of``."""
    inputs = SourceTables(spark, data_dir)
    return reconcile(inputs.employees, inputs.bookings, as_of)


def overloaded_runs(allocations: DataFrame) -> DataFrame:
    """Return each worker's contiguous periods of allocation above ``FULL_LOAD``, with the peak load."""
    loads = build_timeline(
        deduplicate_bookings(allocations),
        ["employee_id"],
        load=F.col("allocation_factor"),
    )
    return (
        with_run_start(loads.filter(F.col("load") > FULL_LOAD), ["employee_id"])
        .groupBy("employee_id", F.col("run_start").alias("period_start"))
        .agg(
            F.max("end").alias("period_end"),
            F.max("load").cast("decimal(18,2)").alias("peak_load"),
        )
    )


def employee_overallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a worker's bookings total more than one FTE."""
    return SourceTables(spark, data_dir).per_person(overloaded_runs)


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly transfers between departments: consecutive main bookings that differ in position and department."""
    inputs = SourceTables(spark, data_dir)
    is_main = (F.col("allocation_factor") > MAIN_BOOKING_ABOVE) & F.isnotnull(
        "department_id"
    )
    bookings = deduplicate_bookings(inputs.allocations_by_person)
    main_bookings = bookings.filter(is_main).select(
        "employee_id", "start", "row_id", "position_id", "department_id"
    )
    bookings_by_employee = OrderedGroups.of(
        main_bookings, ["employee_id"], ["start", "row_id"], inputs.busy_people
    )
    return (
        bookings_by_employee.previous("before", "position_id", "department_id")
        .rows.filter(
            "before.position_id <> position_id AND before.department_id <> department_id"
        )
        .groupBy(
            F.year("start").alias("year"),
            F.col("before.department_id").alias("from_department"),
            F.col("department_id").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("employee_id").alias("employees"),
        )
    )
