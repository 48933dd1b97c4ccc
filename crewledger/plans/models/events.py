"""The occupancy event fact table and the hire events loaded into it from roster exports."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import FULL_TIME
from crewledger.functions.conditions import all_not_null
from crewledger.functions.keys import event_key, surrogate_key
from crewledger.operators import quality
from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import latest_per_key
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import EMPLOYEE, build_initial_employees
from crewledger.session import run_concurrently
from crewledger.sources.scratch import materialise_as_parquet
from crewledger.sources.warehouse import Warehouse

EVENT_COLUMNS = {
    "event_id": "string",
    "position_id": "string",
    "employee_sk": "string",
    "change_type_sk": "string",
    "requested_by": "string",
    "approved_by": "string",
    "effective_date": "date",
    "requested_date": "date",
    "change_reason_sk": "string",
    "change_notes": "string",
    "old_value": "string",
    "new_value": "string",
    "event_version": "int",
    "superseded_by": "string",
}
# Where an event came from and which run stored it.
LINEAGE_COLUMNS = {
    "employee_id": "string",
    "request_id": "string",
    "export_date": "date",
    "event_timestamp": "timestamp",
    "batch_id": "string",
}

HIRE_KEY = ("employee_id", "position_id", "hire_date")


def batch_audit_columns() -> dict[str, Column]:
    """Return the audit columns for one run: the event timestamp and a new batch id."""
    return {
        "event_timestamp": F.current_timestamp(),
        "batch_id": F.lit(uuid.uuid4().hex),
    }


def to_fact_schema(events: DataFrame) -> DataFrame:
    """Cast events to the fact table schema, filling missing columns with null."""
    existing_columns = set(events.columns)
    return events.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in {**EVENT_COLUMNS, **LINEAGE_COLUMNS}.items()
        )
    )


def build_hire_events(roster: DataFrame, *extra_keys: str) -> DataFrame:
    """Build one event per distinct combination of ``HIRE_KEY`` and ``extra_keys`` for full-time employees.

    The event id is derived deterministically from the hire key, so every later export yields the same event.
    """
    hires = (
        roster.filter((F.col("employee_type") == FULL_TIME) & all_not_null(*HIRE_KEY))
        .select(*HIRE_KEY, *extra_keys)
        .distinct()
    )
    return hires.withColumns(
        {
            "event_id": event_key(*HIRE_KEY),
            "change_type_sk": F.lit("NEW_HIRE"),
            "requested_by": F.lit("system"),
            "effective_date": F.col("hire_date"),
            "requested_date": F.col("hire_date"),
            "change_notes": F.lit("Initial load"),
            "new_value": F.to_json(F.struct("employee_id", "position_id")),
            "event_version": F.lit(1),
        }
    )


def build_export_hire_events(exports: DataFrame) -> DataFrame:
    """Build the hire events for each ``export_date``, with employee surrogate keys as of that export."""
    join_keys = ["employee_id", "snapshot_date"]
    employee_sk = surrogate_key("employee_id", "hire_date").alias("employee_sk")
    employees = latest_per_key(exports, join_keys).select(*join_keys, employee_sk)
    events = lookup_join(
        build_hire_events(exports, "snapshot_date"), employees, join_keys
    )
    return events.withColumnRenamed("snapshot_date", "export_date")


def event_quality_checks(events: DataFrame) -> dict[str, DataFrame]:
    """Return checks that ``event_id`` is unique and not null."""
    return {
        f"{layout.OCCUPANCY_EVENTS.name}.event_id_unique": quality.find_duplicate_values(
            events, "event_id"
        ),
        f"{layout.OCCUPANCY_EVENTS.name}.event_id_not_null": quality.find_null_rows(
            events, "event_id"
        ),
    }


def append_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append new events to the fact table as one batch, leaving existing events unchanged."""
    warehouse.append_new(
        layout.OCCUPANCY_EVENTS,
        to_fact_schema(events.withColumns(batch_audit_columns())),
    )


def record_hires(warehouse: Warehouse, roster: DataFrame, employees: DataFrame) -> None:
    """Append a roster's new hire events, and report full-time rows with an incomplete hire key."""
    incomplete_hires = roster.filter(
        (F.col("employee_type") == FULL_TIME) & ~all_not_null(*HIRE_KEY)
    )
    run_concurrently(
        warehouse.spark,
        lambda: append_events(
            warehouse, EMPLOYEE.with_current(build_hire_events(roster), employees)
        ),
        lambda: warehouse.replace(
            layout.HIRES_WITHOUT_EVENT, incomplete_hires.select("row_id", *HIRE_KEY)
        ),
    )


def fact_occupancy_event(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the event fact table from the roster: one hire event per full-time employee, position and hire date."""
    warehouse = warehouse or Warehouse.scratch(spark)
    roster = SourceTables(spark, data_dir).roster
    record_hires(warehouse, roster, build_initial_employees(roster))
    return warehouse.read(layout.OCCUPANCY_EVENTS).select(*EVENT_COLUMNS)


def fact_event_append(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    since: date | None = None,
) -> DataFrame:
    """Incrementally load archived exports into the event fact table in date order, appending only new hires.

    The load is idempotent, so ``since`` is only an optimisation that skips exports before that date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    exports = SourceTables(spark, data_dir).roster_archive
    if since:
        exports = exports.filter(F.col("snapshot_date") >= F.lit(since))
    events = materialise_as_parquet(build_export_hire_events(exports), "export_date")
    # There is at most one export per calendar day. If there are none, an empty batch still creates the table.
    for export_date in sorted(events.agg(F.collect_set("export_date")).first()[0]) or [
        None
    ]:
        append_events(
            warehouse, events.filter(F.col("export_date") == F.lit(export_date))
        )
    return (
        warehouse.read(layout.OCCUPANCY_EVENTS)
        .filter(F.isnotnull("export_date"))
        .select(
            "event_id",
            "employee_id",
            "position_id",
            "effective_date",
            "employee_sk",
            "export_date",
        )
        .withColumnRenamed("export_date", "first_loaded")
    )
