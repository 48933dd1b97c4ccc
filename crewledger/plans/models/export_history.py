"""Version history and change events derived from successive roster snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.functions.conditions import holds
from crewledger.functions.keys import surrogate_key
from crewledger.functions.text import proper_case
from crewledger.operators.joins import as_of_join
from crewledger.operators.rows import latest_per_key
from crewledger.operators.skew import HotKeys
from crewledger.operators.snapshots import (
    compare_adjacent_snapshots,
    snapshot_series,
    build_snapshot_versions,
)
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import POSITION
from crewledger.sources.warehouse import Warehouse, with_write_timestamp


def deduplicate_exports(exports: DataFrame, key: str) -> DataFrame:
    """Keep the last row per key and export, partitioned for window functions over the key."""
    return latest_per_key(
        HotKeys.of(exports, [key]).colocate(exports), [key, "snapshot_date"]
    )


def build_employee_versions(exports: DataFrame) -> DataFrame:
    """Build one employee version per run of consecutive exports with the same name, type, position and department."""
    attributes = ["employee_name", "employee_type", "position_id", "department_id"]
    versions = build_snapshot_versions(
        deduplicate_exports(exports, "employee_id"),
        snapshot_series(exports),
        "employee_id",
        attributes,
    )
    return versions.select(
        surrogate_key("employee_id", "effective_start_date").alias("employee_sk"), "*"
    )


def get_latest_closed_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest closed version of each key that has one, with ``closed_versions`` and ``has_current``."""
    closed_version_start = F.when(~F.col("is_current"), F.col("effective_start_date"))
    value_columns = [
        column for column in versions.columns if column not in (key, "is_current")
    ]
    return (
        versions.groupBy(key)
        .agg(
            *(
                F.max_by(column, closed_version_start).alias(column)
                for column in value_columns
            ),
            F.count_if(~F.col("is_current")).alias("closed_versions"),
            F.bool_or("is_current").alias("has_current"),
        )
        .filter(F.col("closed_versions") > 0)
    )


def detect_export_changes(exports: DataFrame) -> DataFrame:
    """Detect NEW_HIRE, EXIT, TRANSITION and TITLE_CHANGE events by comparing active staff in consecutive exports."""
    active_employees = (
        deduplicate_exports(exports, "employee_id")
        .filter(~holds(F.col("termination_date") < F.col("snapshot_date")))
        .select(
            "employee_id",
            "snapshot_date",
            "position_id",
            proper_case("position_title").alias("title"),
        )
    )
    snapshot_diff = compare_adjacent_snapshots(
        active_employees,
        snapshot_series(exports),
        "employee_id",
        ["position_id", "title"],
    )
    change_type = (
        F.when(F.isnull("previous_snapshot"), None)
        .when(~F.col("listed_before"), "NEW_HIRE")
        .when(
            ~F.col("position_id").eqNullSafe(F.col("last_listing.position_id")),
            "TRANSITION",
        )
        .when(~F.col("title").eqNullSafe(F.col("last_listing.title")), "TITLE_CHANGE")
    )
    hire_or_change_event = F.struct(
        "snapshot_date",
        "employee_id",
        change_type.alias("change_type"),
        F.when(F.col("listed_before"), F.col("last_listing.position_id")).alias(
            "old_position_id"
        ),
        F.col("position_id").alias("new_position_id"),
    )
    exit_event = F.struct(
        F.col("next_snapshot").alias("snapshot_date"),
        "employee_id",
        F.when(F.col("dropped_next"), "EXIT").alias("change_type"),
        F.col("position_id").alias("old_position_id"),
        F.lit(None).cast("string").alias("new_position_id"),
    )
    return snapshot_diff.select(
        F.inline(F.array(hire_or_change_event, exit_event))
    ).filter(F.isnotnull("change_type"))


def employee_history_from_exports(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the SCD2 employee history from the archived roster exports."""
    versions = with_write_timestamp(
        build_employee_versions(SourceTables(spark, data_dir).roster_archive)
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .replace(layout.DIM_EMPLOYEE_HISTORY, versions)
        .drop("_loaded_at")
    )


def inactive_position_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each position's most recently closed version in the archived exports, for the history browser."""
    exports = SourceTables(spark, data_dir).roster_archive
    positions = deduplicate_exports(exports, "position_id")
    versions = build_snapshot_versions(
        positions, snapshot_series(exports), "position_id", POSITION.exported
    )
    return get_latest_closed_versions(versions, "position_id")


def roster_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hires, exits, transfers and title changes between consecutive archived exports."""
    return detect_export_changes(SourceTables(spark, data_dir).roster_archive)


def allocation_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each allocation to its position's exported attributes as of the allocation start date."""
    inputs = SourceTables(spark, data_dir)
    snapshot_keys = ["position_id", "snapshot_date"]
    position_snapshots = latest_per_key(inputs.roster_archive, snapshot_keys).select(
        *snapshot_keys, *POSITION.exported
    )
    allocations = inputs.allocations.select("row_id", "position_id", "assignment_start")
    return as_of_join(
        allocations,
        position_snapshots,
        inputs.busy_seats,
        day="assignment_start",
        since="snapshot_date",
    )
