"""Maintain the position, employee and department dimensions in the warehouse.

An entity's rows are derived from its baseline and all of its requests in the stored history. Every job that ingests
a request recomputes the affected entities, so the result is independent of ingestion path, arrival order, reruns
and rebuilds from the roster. Every write of versions is audited before it is published.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import DEPARTMENT, ENTITY_TYPES, REPORT_DATE
from crewledger.operators.joins import anti_join, semi_join
from crewledger.operators.rows import stack
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import (
    EMPLOYEE,
    POSITION,
    AUDIT_COLUMNS,
    SCD2_DIMENSIONS,
    Dimension,
)
from crewledger.plans.requests import entity_history, request_history
from crewledger.plans.requests.departments import rewrite_departments
from crewledger.plans.requests.entity_lines import filter_dimension_lines
from crewledger.session import run_concurrently
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Table, Warehouse

_DIMENSIONS = {dimension.entity_type: dimension for dimension in SCD2_DIMENSIONS}
_TABLES = {DEPARTMENT: layout.DIM_DEPARTMENT} | {
    subject: dimension.table for subject, dimension in _DIMENSIONS.items()
}


def apply_loaded_requests(
    warehouse: Warehouse,
    inputs: SourceTables,
    lines: DataFrame,
    subjects: Sequence[str] = ENTITY_TYPES,
) -> None:
    """Apply the cleaned lines of the request table to the dimensions of the given entity types."""
    _apply_new_lines(
        warehouse,
        inputs,
        request_history.history_lines_from_table(lines, subjects),
        subjects,
    )


def take_dropped_requests(
    warehouse: Warehouse, inputs: SourceTables, deliveries: DataFrame
) -> None:
    """Validate and ingest the delivered request files, and apply the approved ones to the three dimensions."""
    _apply_new_lines(
        warehouse,
        inputs,
        request_history.ingest_request_files(warehouse, deliveries),
        ENTITY_TYPES,
    )


def rebuild_dimension(
    warehouse: Warehouse, dimension: Dimension, first_versions: DataFrame
) -> DataFrame:
    """Rebuild and return the gold table by replaying the stored requests on a roster's first versions."""
    baseline = first_versions
    if warehouse.exists(dimension.table):
        referencing_dfs = map(
            warehouse.read, filter(warehouse.exists, dimension.referred_by)
        )
        baseline = entity_history.refresh_baseline_versions(
            dimension, warehouse.read(dimension.table), baseline, referencing_dfs
        )
    if not warehouse.exists(layout.ENTITY_REQUEST_HISTORY):
        return dimension.publish(warehouse, baseline)
    lines = _filter_subject_lines(dimension, request_history.get_all_lines(warehouse))
    _write_versions_and_rejections(
        warehouse, dimension, [_replay_requests(dimension, baseline, lines)]
    )
    if warehouse.exists(dimension.exported_changes):
        warehouse.replace(
            dimension.exported_changes,
            warehouse.read(dimension.exported_changes).filter("false"),
        )
    return warehouse.read(dimension.table)


def merge_dimension(
    warehouse: Warehouse, dimension: Dimension, inputs: SourceTables, roster_date: date
) -> DataFrame:
    """Rebuild the gold table from all exports and requests, using ``roster_date`` as the roster's snapshot date.

    The exported changes are persisted so that later requests are merged with them too.
    """
    snapshot_date = F.lit(roster_date)
    archived_exports = inputs.roster_archive.filter(
        F.col("snapshot_date") != snapshot_date
    )
    exports = stack(
        [archived_exports, inputs.roster.withColumn("snapshot_date", snapshot_date)]
    )
    exported = warehouse.replace(
        dimension.exported_changes, entity_history.exported_changes(dimension, exports)
    )

    loaded_lines = request_history.history_lines_from_table(
        inputs.entity_lines, [dimension.entity_type]
    )
    new_lines = request_history.get_new_lines(warehouse, loaded_lines)
    lines = _filter_subject_lines(
        dimension, request_history.get_all_lines(warehouse, new_lines)
    )
    _write_versions_and_rejections(
        warehouse, dimension, [_merged(dimension, exported, lines)]
    )
    request_history.append_to_history(warehouse, new_lines)
    return warehouse.read(dimension.table).drop(*AUDIT_COLUMNS)


def _apply_new_lines(
    warehouse: Warehouse,
    inputs: SourceTables,
    lines: DataFrame,
    subjects: Sequence[str],
) -> None:
    new_lines = request_history.get_new_lines(warehouse, lines)
    if (
        all(
            map(
                warehouse.exists,
                [layout.ENTITY_REQUEST_HISTORY, *map(_TABLES.get, subjects)],
            )
        )
        and new_lines.isEmpty()
    ):
        return
    affected_entities, related_lines = request_history.find_affected_entities_and_lines(
        warehouse, new_lines
    )

    def update_dimension(subject: str) -> None:
        affected_keys = affected_entities.filter(
            F.col("subject") == subject
        ).selectExpr(f"entity_id AS {subject.lower()}_id")
        if warehouse.exists(_TABLES[subject]) and affected_keys.isEmpty():
            return
        if subject == DEPARTMENT:
            department_lines = related_lines.filter(F.col("subject") == subject)
            rewrite_departments(
                warehouse, affected_keys, inputs.raw("departments"), department_lines
            )
        else:
            _recompute_versions(
                warehouse,
                _DIMENSIONS[subject],
                affected_keys,
                inputs.roster,
                related_lines,
            )

    run_concurrently(
        warehouse.spark, *(partial(update_dimension, subject) for subject in subjects)
    )
    request_history.append_to_history(warehouse, new_lines)


def _recompute_versions(
    warehouse: Warehouse,
    dimension: Dimension,
    affected_keys: DataFrame,
    roster: DataFrame,
    related_lines: DataFrame,
) -> None:
    """Recompute the affected entities' versions. If the dimension does not exist yet, build it from the full roster."""
    join_keys = [dimension.key]
    lines = _filter_subject_lines(dimension, related_lines)
    if not warehouse.exists(dimension.table):
        _write_versions_and_rejections(
            warehouse,
            dimension,
            [_replay_requests(dimension, dimension.first_versions(roster), lines)],
        )
        return

    baseline = entity_history.get_baseline_versions(
        dimension, warehouse.rows_of(dimension.table, affected_keys)
    )
    lines = semi_join(lines, affected_keys, join_keys)
    merge_results = []
    if warehouse.exists(dimension.exported_changes):
        exported = checkpointed(
            warehouse.rows_of(dimension.exported_changes, affected_keys)
        )
        merge_results = [
            _merged(dimension, exported, semi_join(lines, exported, join_keys))
        ]
        baseline = anti_join(baseline, exported, join_keys)
        lines = anti_join(lines, exported, join_keys)
    _write_versions_and_rejections(
        warehouse,
        dimension,
        [_replay_requests(dimension, baseline, lines), *merge_results],
        affected_keys,
    )


def _filter_subject_lines(dimension: Dimension, lines: DataFrame) -> DataFrame:
    return filter_dimension_lines(
        dimension, lines.filter(F.col("subject") == dimension.entity_type)
    )


def _replay_requests(
    dimension: Dimension, baseline: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    ledger = checkpointed(
        entity_history.build_request_ledger(dimension, baseline, lines)
    )
    return entity_history.resulting_versions(
        dimension, ledger
    ), entity_history.get_change_outcomes(dimension, ledger)


def _merged(
    dimension: Dimension, exported: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    ledger = checkpointed(
        entity_history.build_merged_ledger(dimension, exported, lines)
    )
    return entity_history.build_merged_versions(
        dimension, ledger
    ), entity_history.get_change_outcomes(dimension, ledger)


def _write_versions_and_rejections(
    warehouse: Warehouse,
    dimension: Dimension,
    results: Sequence[tuple[DataFrame, DataFrame]],
    affected_keys: DataFrame | None = None,
) -> None:
    """Write versions and rejected changes, replacing the rows for ``affected_keys``, or all rows if it is None."""
    versions, outcomes = map(stack, zip(*results))
    rejections = entity_history.get_rejected_changes(outcomes)

    def write_table(table: Table, df: DataFrame, **options) -> None:
        if affected_keys is None:
            warehouse.replace(table, df, **options)
        else:
            warehouse.upsert(
                table, df, replacing=affected_keys.toDF(*table.key), **options
            )

    run_concurrently(
        warehouse.spark,
        lambda: write_table(dimension.table, versions, audit=dimension.audit_history),
        lambda: write_table(dimension.refusals, rejections),
    )


def _apply_requests_and_read(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, subject: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = SourceTables(spark, data_dir)
    apply_loaded_requests(warehouse, inputs, inputs.entity_lines, [subject])
    return warehouse.read(_TABLES[subject])


def apply_position_requests(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply create, update, deactivate and reactivate requests to the position dimension, keeping SCD2 history."""
    return _apply_requests_and_read(
        spark, data_dir, warehouse, POSITION.entity_type
    ).drop("manager_sk", *AUDIT_COLUMNS)


def apply_employee_requests(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply create, update, deactivate and reactivate requests to the employee dimension, keeping SCD2 history."""
    return _apply_requests_and_read(
        spark, data_dir, warehouse, EMPLOYEE.entity_type
    ).drop("source_system", *AUDIT_COLUMNS)


def apply_department_requests(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply requests to the department dimension in place, updating only the editable fields."""
    return _apply_requests_and_read(spark, data_dir, warehouse, DEPARTMENT)


def merge_exports_with_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    roster_date: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the employee dimension from all roster exports and all requests, preserving changes from both.

    ``source_system`` identifies which source created each version.
    """
    return merge_dimension(
        warehouse or Warehouse.scratch(spark),
        EMPLOYEE,
        SourceTables(spark, data_dir),
        roster_date,
    )


def merge_position_exports_with_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    roster_date: date = REPORT_DATE,
) -> DataFrame:
    """Rebuild the position dimension from all roster exports and all requests, preserving changes from both."""
    return merge_dimension(
        warehouse or Warehouse.scratch(spark),
        POSITION,
        SourceTables(spark, data_dir),
        roster_date,
    )
