"""Streaming detection of double-filled seats.

A hot seat appears in every batch, so recomputing all of its bookings each time would be too expensive. Each batch
reprocesses only the (position, employee) pairs it contains, and logs the resulting deltas to the seat's holder count
per day. A seat's flag is then derived from its logged deltas, which aggregate to one row per calendar day.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import OPEN_END_DATE
from crewledger.functions.conditions import all_not_null
from crewledger.operators.rows import latest_per_key
from crewledger.operators.timelines import with_earlier_end
from crewledger.plans.cleaning import clean_allocations
from crewledger.plans.inputs import BOOKING_KEY, as_periods
from crewledger.sources.tables import stream_table
from crewledger.sources.warehouse import Table, Warehouse
from crewledger.streaming.runner import run_stream

_SEAT_EMPLOYEE_KEY = ("position_id", "employee_id")
_COUNTERS = ("holders", "allocations", "employees")

# Counter deltas for one booking: +1 holder over the days not covered by the employee's earlier bookings, plus a
# NULL-day row with +1 allocation and, if this is the employee's first booking, +1 employee.
_COUNTER_DELTAS_SQL = """stack(
    3,
    if(uncovered <= `end`, uncovered, NULL), 1, 0, 0,
    if(uncovered <= `end`, date_add(`end`, 1), NULL), -1, 0, 0,
    NULL, 0, 1, int(earlier_end IS NULL)
) AS (day, holders, allocations, employees)"""


def compute_seat_deltas(booking_log: DataFrame, batch_id: int) -> DataFrame:
    """Compute a batch's deltas per seat and day: the counters with the batch minus the counters without it."""
    signs = F.when(F.col("batch_id") < batch_id, F.lit([1, -1])).otherwise(F.lit([1]))
    bookings = as_periods(
        latest_per_key(
            booking_log.withColumn("sign", F.explode(signs)), ["sign", *BOOKING_KEY]
        )
    )
    return (
        with_earlier_end(bookings, ["sign", *_SEAT_EMPLOYEE_KEY])
        .withColumn("uncovered", F.greatest("start", F.date_add("earlier_end", 1)))
        .selectExpr("position_id", "sign", _COUNTER_DELTAS_SQL)
        .filter(F.isnull("day") | (F.col("day") <= OPEN_END_DATE))
        .groupBy("position_id", "day")
        .agg(*(F.expr(f"sum(sign * {counter}) AS {counter}") for counter in _COUNTERS))
        .filter("holders <> 0 OR allocations <> 0")
    )


def summarise_seats(deltas: DataFrame) -> DataFrame:
    """Aggregate each seat's full delta history into allocation and employee counts and its first overlap date."""
    cumulative_window = (
        Window.partitionBy("position_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_overlap = F.min(F.when(F.col("holders") > 1, F.col("day")))
    return (
        deltas.groupBy("position_id", "day")
        .agg(*(F.sum(counter).alias(counter) for counter in _COUNTERS))
        .withColumn("holders", F.sum("holders").over(cumulative_window))
        .groupBy("position_id")
        .agg(
            F.sum("allocations").alias("allocations"),
            F.sum("employees").alias("employees"),
            first_overlap.isNotNull().alias("is_double_filled"),
            first_overlap.alias("first_overlap"),
        )
    )


def update_seat_overlaps(
    warehouse: Warehouse, allocations: DataFrame, batch_id: int
) -> None:
    """Log one micro-batch of cleaned allocations and upsert the summaries of the affected seats."""

    def append_and_read_history(
        log_table: Table, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append rows to the log and return all logged rows for their keys. The first batch has no prior history."""
        appended = warehouse.append(log_table, df, once=f"batch{batch_id}")
        return (
            appended if batch_id <= 0 else warehouse.rows_of(log_table, appended, keys)
        )

    booking_history = append_and_read_history(
        layout.BOOKING_LOG,
        allocations.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        _SEAT_EMPLOYEE_KEY,
    )
    delta_history = append_and_read_history(
        layout.SEAT_CHANGE_LOG,
        compute_seat_deltas(booking_history, batch_id),
        ["position_id"],
    )
    warehouse.upsert(layout.SEAT_OVERLAPS, summarise_seats(delta_history))


def allocation_overlap_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each seat's double-filled flag up to date as allocations stream in; a correction can clear the flag."""
    warehouse = warehouse or Warehouse.scratch(spark)
    allocations = (
        clean_allocations(
            stream_table(spark, data_dir, "hr_allocations", files_per_batch)
        )
        .filter(all_not_null(*BOOKING_KEY))
        .select("row_id", *BOOKING_KEY, "assignment_end")
    )
    run_stream(
        allocations,
        warehouse,
        "seat_overlaps",
        partial(update_seat_overlaps, warehouse),
        watch,
    )
    return warehouse.read(layout.SEAT_OVERLAPS)
