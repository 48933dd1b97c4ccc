"""Derive SCD2 versions of positions and employees from the roster, its exports and master-data requests.

These transformations do not write the dimensions; ``master_data`` uses them to maintain the warehouse tables.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.domain import CREATE, DEACTIVATE, SOURCE_ERP, OPEN_END_DATE
from crewledger.functions.conditions import holds
from crewledger.operators import history
from crewledger.operators.rows import stack
from crewledger.operators.snapshots import compare_adjacent_snapshots, snapshot_series
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import SCD2_DIMENSIONS, Dimension
from crewledger.plans.models.export_history import deduplicate_exports
from crewledger.plans.requests.entity_lines import (
    daily_entity_changes,
    filter_dimension_lines,
)
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Warehouse


def build_request_ledger(
    dimension: Dimension, versions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a change ledger by validating the dimension's requested changes against the given versions."""
    return history.validate_changes(
        versions,
        daily_entity_changes(dimension, lines),
        [dimension.key],
        dimension.carried,
    )


def build_full_ledger(dimension: Dimension, inputs: SourceTables) -> DataFrame:
    """Build the change ledger for all roster entities and all requests."""
    return build_request_ledger(
        dimension,
        dimension.first_versions(inputs.roster),
        filter_dimension_lines(dimension, inputs.entity_lines),
    )


def get_change_outcomes(dimension: Dimension, ledger: DataFrame) -> DataFrame:
    """Return the outcome of each requested change in a ledger."""
    return ledger.filter(F.isnotnull("line_count")).select(
        F.lit(dimension.entity_type).alias("entity_type"),
        F.col(dimension.key).alias("entity_id"),
        *("effective_date", "operation", "outcome", "line_count", "first_row_id"),
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that were not applied; ``outcome`` holds the rejection reason."""
    return changes.filter(F.col("outcome") != history.APPLIED)


def resulting_versions(dimension: Dimension, ledger: DataFrame) -> DataFrame:
    """Build all SCD2 versions of a ledger's entities, ready to be written."""
    return dimension.finish(
        history.build_scd2_versions(ledger, [dimension.key], dimension.carried)
    )


def read_or_derive_dimension(
    dimension: Dimension, inputs: SourceTables, warehouse: Warehouse | None
) -> DataFrame:
    """Read the gold table if it exists; otherwise derive the versions from the roster and the request table."""
    if warehouse and warehouse.exists(dimension.table):
        return warehouse.read(dimension.table)
    return resulting_versions(dimension, build_full_ledger(dimension, inputs))


def get_baseline_versions(dimension: Dimension, versions: DataFrame) -> DataFrame:
    """Return each entity's first version as it was before any request, excluding entities created by a request."""
    earliest = F.min_by(
        F.struct(*versions.columns), F.struct("effective_start_date")
    ).alias("first")
    baseline = (
        versions.groupBy(dimension.key)
        .agg(earliest)
        .select("first.*")
        .filter(F.col("source_system") == SOURCE_ERP)
    )
    return baseline.withColumns(
        {"effective_end_date": F.lit(OPEN_END_DATE), "is_current": F.lit(True)}
    )


def refresh_baseline_versions(
    dimension: Dimension,
    stored: DataFrame,
    first_versions: DataFrame,
    referencing_dfs: Iterable[DataFrame],
) -> DataFrame:
    """Adjust a new roster's first versions so that stored requests apply as before and surrogate keys stay valid.

    An entity changed by requests or referenced in ``referencing_dfs`` takes the roster's values but keeps its start
    date, and is retained if the roster omits it. An entity created by a request gets no earlier version, even if it
    now appears in the roster.
    """
    join_keys = [dimension.key]
    changed = stored.filter(
        (F.col("source_system") != SOURCE_ERP) | ~F.col("is_current")
    )
    references = (df.filter(F.isnotnull(dimension.surrogate)) for df in referencing_dfs)
    preserved_keys = checkpointed(
        stack(df.select(*join_keys) for df in (changed, *references)).distinct()
    )
    preserved = stored.join(preserved_keys, join_keys, "left_semi")
    baseline = get_baseline_versions(dimension, preserved)
    refreshed = first_versions.drop("effective_start_date").join(
        baseline.select(*join_keys, "effective_start_date"), join_keys
    )
    omitted = baseline.join(first_versions, join_keys, "left_anti")
    unconstrained = first_versions.join(preserved, join_keys, "left_anti")
    return dimension.finish(stack([unconstrained, refreshed, omitted]))


def exported_changes(dimension: Dimension, exports: DataFrame) -> DataFrame:
    """Diff consecutive exports into change records; within a day, ``turn`` sorts upserts first and deactivations last.

    On an entity's first appearance, ``since`` is the start date its first version would have.
    """
    key = dimension.key
    tracked_cols = [name for name in dimension.attributes if name in exports.columns]
    snapshot_diff = compare_adjacent_snapshots(
        deduplicate_exports(exports, key), snapshot_series(exports), key, tracked_cols
    )
    is_new = F.isnull("last_listing")

    def build_change(
        sort_order: int, operation: Column, effective_date: Column
    ) -> Column:
        return F.struct(
            F.lit(sort_order).alias("turn"),
            operation.alias("operation"),
            effective_date.alias("effective_date"),
        )

    def assign_if_changed(name: str) -> Column:
        has_changed = is_new | ~F.col(name).eqNullSafe(F.col(f"last_listing.{name}"))
        return F.when(
            (F.col("operation") != DEACTIVATE) & has_changed,
            history.assignment(F.col(name)),
        ).alias(name)

    is_amended = ~F.col("last_listing").eqNullSafe(F.struct(*tracked_cols))
    upsert = build_change(
        -1,
        F.when(is_new, history.LISTED).when(is_amended, history.AMENDED),
        F.col("snapshot_date"),
    )
    deactivation = build_change(
        1,
        F.when(F.col("dropped_next") & ~F.col("listed_later"), DEACTIVATE),
        F.date_sub("next_snapshot", 1),
    )
    return (
        snapshot_diff.select("*", F.inline(F.array(upsert, deactivation)))
        .filter(F.isnotnull("operation"))
        .select(
            *(key, "effective_date", "turn", "operation"),
            F.least(F.expr(dimension.first_start), "snapshot_date").alias("since"),
            *map(assign_if_changed, tracked_cols),
            history.assignment(F.lit(SOURCE_ERP)).alias("source_system"),
        )
    )


def build_merged_ledger(
    dimension: Dimension, exported: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a ledger of exported and requested changes, using a three-way merge per field.

    An export sets a field only if it differs from the previous export. A requested value therefore persists until
    the HR system itself changes that field, and a deactivated entity stays inactive even if exports still include it.
    An entity starts on its first version's start date, unless a request created it before it appeared in an export;
    in that case its first appearance is an amendment. It is deactivated when it permanently disappears from the
    exports. A temporarily missing entity stays active, so that requests dated in the gap still apply.
    """
    requested = daily_entity_changes(dimension, lines).withColumn("turn", F.lit(0))
    create_requests = requested.filter(F.col("operation") == CREATE)
    creation_dates = create_requests.groupBy(dimension.key).agg(
        F.min("effective_date").alias("created")
    )
    is_first_export = F.col("operation") == history.LISTED
    already_created = holds(F.col("created") <= F.col("effective_date"))
    exported = exported.join(creation_dates, dimension.key, "left").withColumns(
        {
            "operation": F.when(
                is_first_export & already_created, history.AMENDED
            ).otherwise(F.col("operation")),
            "effective_date": F.when(
                is_first_export & ~already_created, F.col("since")
            ).otherwise(F.col("effective_date")),
            "inserted_at": history.assignment(F.current_timestamp()),
        }
    )
    return history.validate_changes(
        None, stack([exported, requested]), [dimension.key], dimension.carried, ["turn"]
    )


def build_merged_versions(dimension: Dimension, ledger: DataFrame) -> DataFrame:
    """Build all SCD2 versions of a merged ledger's entities, ready to be written."""
    versions = history.build_scd2_versions(
        ledger, [dimension.key], dimension.carried, ["turn"]
    ).withColumns(
        {
            name: F.coalesce(name, F.expr(attribute.default))
            for name, attribute in dimension.attributes.items()
            if name not in dimension.exported
        }
    )
    return dimension.finish(
        history.merge_unchanged_versions(
            versions, dimension.key, list(dimension.attributes)
        )
    )


def entity_change_outcomes(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the outcome of each position and employee change, and quarantine rejected changes with the reason."""
    inputs = SourceTables(spark, data_dir)
    changes = checkpointed(
        stack(
            get_change_outcomes(dimension, build_full_ledger(dimension, inputs))
            for dimension in SCD2_DIMENSIONS
        )
    )
    (warehouse or Warehouse.scratch(spark)).replace(
        layout.REJECTED_ENTITY_CHANGES, get_rejected_changes(changes)
    )
    return changes.drop("first_row_id")
