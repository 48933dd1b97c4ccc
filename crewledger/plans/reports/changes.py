"""Reports on occupancy change events and position handovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.domain import OPEN_END_DATE
from crewledger.functions.dates import fiscal_period
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.rows import stack
from crewledger.operators.timelines import clip, with_run_start
from crewledger.plans.inputs import SourceTables, deduplicate_bookings
from crewledger.plans.models.events import build_hire_events
from crewledger.plans.requests.staffing_events import request_events


def merge_bookings_into_stays(bookings: DataFrame) -> DataFrame:
    """Merge bookings into continuous periods per position and employee, since the feed usually splits them up."""
    keys = ["position_id", "employee_id"]
    merged_periods = (
        with_run_start(clip(bookings), keys)
        .groupBy(*keys, "run_start")
        .agg(F.max("end").alias("end"))
    )
    return merged_periods.withColumnRenamed("run_start", "start")


def seat_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every position handover, with the overlap or gap in days between the two employees.

    A period's predecessor is the one with the latest end date among the position's earlier-starting periods, so
    temporary cover is never the source of a handover. ``shared_days`` is null while both periods are open-ended.
    """
    inputs = SourceTables(spark, data_dir)
    periods = merge_bookings_into_stays(
        deduplicate_bookings(inputs.allocations_by_person)
    )
    ordered_periods = OrderedGroups.of(
        periods, ["position_id"], ["start", "employee_id"], inputs.busy_seats
    )
    return (
        ordered_periods.earlier_max("before", F.struct("end", "start", "employee_id"))
        .rows.filter("before.employee_id <> employee_id")
        .withColumn("shared_until", F.least("before.end", "end"))
        .selectExpr(
            "position_id",
            "start AS handover_date",
            "before.employee_id AS from_employee_id",
            "employee_id AS to_employee_id",
            f"if(shared_until < '{OPEN_END_DATE}', greatest(datediff(shared_until, start) + 1, 0), NULL) AS shared_days",
            "greatest(datediff(start, before.`end`) - 1, 0) AS days_between",
        )
    )


def events_by_quarter(
    spark: SparkSession, data_dir: str, *, fiscal_start_month: int = 1
) -> DataFrame:
    """Count non-superseded occupancy events by fiscal quarter, origin, change type and reason."""
    inputs = SourceTables(spark, data_dir)
    events_by_origin = {
        "roster": build_hire_events(inputs.roster),
        "request": request_events(inputs.request_rows, inputs).filter(
            F.isnull("superseded_by")
        ),
    }
    group_keys = ["fiscal_year", "fiscal_quarter", "origin"]
    change_keys = ["change_type_sk", "change_reason_sk"]
    return (
        stack(
            events.withColumn("origin", F.lit(origin))
            for origin, events in events_by_origin.items()
        )
        .withColumns(fiscal_period("effective_date", fiscal_start_month))
        .groupBy(*group_keys, *change_keys)
        .agg(F.count("*").alias("events"))
        .join(inputs.raw("change_types"), "change_type_sk", "left")
        .select(*group_keys, "change_type_category", *change_keys, "events")
    )
