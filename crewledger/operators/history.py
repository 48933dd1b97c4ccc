"""Set-based maintenance of slowly changing dimensions (SCD).

A Type 2 dimension has ``effective_start_date``, ``effective_end_date`` and ``is_current`` in addition to its key and
attributes. A change has the key, ``effective_date``, ``operation`` and one *assignment* per attribute: a struct
wrapping the new value, or null if the change omits the attribute. This distinguishes "set to null" from "unchanged".

Changes have one row per entity and day, so even for a frequently changing entity the window size is bounded by the
number of calendar days.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewledger.domain import (
    CREATE,
    DEACTIVATE,
    OPEN_END_DATE,
    OPERATIONS,
    REACTIVATE,
    UPDATE,
)
from crewledger.functions.conditions import holds
from crewledger.operators.rows import stack

# Operations reported by a source system. They are authoritative, so they are never rejected based on entity state:
# LISTED opens the entity, and AMENDED sets values without opening or closing it. Both are lower-case so that they
# cannot collide with a requested operation.
LISTED, AMENDED = "listed", "amended"

APPLIED = "applied"

# Outcomes that do not depend on the entity's state; null for changes that still need the state checks.
_VALIDATION_SQL = f"""CASE
    WHEN NOT is_change THEN '{APPLIED}'
    WHEN (operation IN {(*OPERATIONS, LISTED, AMENDED)}) IS NOT TRUE THEN 'unknown_operation'
    WHEN effective_date <= settled_through THEN 'too_early'
END"""
# Whether the entity is open after a ledger row; null if the row leaves the state unchanged.
_OPEN_AFTER_SQL = f"""CASE
    WHEN NOT is_change THEN closed_on IS NULL
    WHEN outcome IS NOT NULL THEN NULL
    WHEN operation IN {CREATE, LISTED} OR (operation = '{REACTIVATE}' AND was_known) THEN true
    WHEN operation = '{DEACTIVATE}' THEN false
END"""
_OUTCOME_SQL = f"""CASE
    WHEN outcome IS NOT NULL THEN outcome
    WHEN operation IN {CREATE, REACTIVATE} AND was_open THEN 'already_open'
    WHEN operation IN {UPDATE, DEACTIVATE, REACTIVATE} AND NOT was_known THEN 'no_history'
    WHEN operation IN {UPDATE, DEACTIVATE} AND NOT was_open THEN 'not_open'
    ELSE '{APPLIED}'
END"""


def assignment(value: Column | str) -> Column:
    """Wrap a value, which may be null, in a struct that marks the attribute as explicitly set."""
    return F.named_struct(F.lit("value"), value)


def _change_order_window(keys: Sequence[str], tie_break: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("is_change", "effective_date", *tie_break)


def validate_changes(
    dimension: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return each entity's ledger: any existing versions, then its changes by date, each with an ``outcome``.

    The outcome is the first match among ``unknown_operation``, ``too_early`` (not after the existing history),
    ``already_open``, ``no_history``, ``not_open`` and ``applied``. ``is_change`` distinguishes changes from versions.

    The state before a change is derived without a sequential replay. A rejected CREATE means the entity is already
    open and a rejected DEACTIVATE means it is already closed, so the latest such operation determines the state.
    """
    entries = changes.withColumns(
        {"is_change": F.lit(True), "closed_on": F.lit(None).cast("date")}
    )
    if dimension is not None:
        existing_versions = dimension.withColumns(
            {name: assignment(name) for name in attributes}
        ).selectExpr(
            *keys,
            "false AS is_change",
            "effective_start_date AS effective_date",
            "if(is_current, NULL, effective_end_date) AS closed_on",
            *attributes,
        )
        entries = stack([existing_versions, entries])
    preceding = _change_order_window(keys, tie_break).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_state = {
        "settled_through": F.expr(
            "max(if(is_change, NULL, coalesce(closed_on, effective_date)))"
        ).over(preceding),
        "was_known": holds(
            F.expr(f"max(NOT is_change OR operation IN {CREATE, LISTED})").over(
                preceding
            )
        ),
    }
    return (
        entries.withColumns(prior_state)
        .withColumn("outcome", F.expr(_VALIDATION_SQL))
        .withColumn("leaves_open", F.expr(_OPEN_AFTER_SQL))
        .withColumn(
            "was_open", holds(F.last("leaves_open", ignorenulls=True).over(preceding))
        )
        .withColumns(
            {
                "is_open": F.coalesce("leaves_open", "was_open"),
                "outcome": F.expr(_OUTCOME_SQL),
            }
        )
        .drop(*prior_state, "leaves_open", "was_open")
    )


def build_scd2_versions(
    ledger: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Build the full SCD Type 2 history from the ledger's existing versions and applied changes.

    Attributes that a change omits are forward-filled. A version ends on the day of a DEACTIVATE, or the day before
    the next version starts. A version superseded on its first day never took effect and is dropped.
    """
    window = _change_order_window(keys, tie_break)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in attributes
    }
    is_deactivated = f"successor.operation <=> '{DEACTIVATE}'"
    is_superseded = (
        f"successor.effective_date = effective_date AND NOT {is_deactivated}"
    )
    return (
        ledger.filter(F.col("outcome") == APPLIED)
        .withColumns(
            {
                **forward_filled,
                "successor": F.lead(F.struct("effective_date", "operation")).over(
                    window
                ),
            }
        )
        .filter(f"(is_open OR NOT is_change) AND ({is_superseded}) IS NOT TRUE")
        .withColumn(
            "closed_on",
            F.expr(
                f"coalesce(closed_on, successor.effective_date - if({is_deactivated}, 0, 1))"
            ),
        )
        .selectExpr(
            *keys,
            *(f"{name}.value AS {name}" for name in attributes),
            "effective_date AS effective_start_date",
            f"coalesce(closed_on, DATE '{OPEN_END_DATE}') AS effective_end_date",
            "closed_on IS NULL AS is_current",
        )
    )


def versions_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the versions in effect on ``day``, at most one per entity. A null start date is treated as unbounded."""
    return versions.filter(
        ~holds(F.col("effective_start_date") > day)
        & (F.col("effective_end_date") >= day)
    )


def merge_unchanged_versions(
    versions: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions with equal attributes, keeping the first version's other columns."""
    window = Window.partitionBy(key).orderBy("effective_start_date")
    values = F.struct(*attributes)
    is_contiguous = (
        F.datediff("effective_start_date", F.lag("effective_end_date").over(window))
        == 1
    )
    is_unchanged = holds(is_contiguous & values.eqNullSafe(F.lag(values).over(window)))
    last_version_cols = ("effective_end_date", "is_current")
    return (
        versions.withColumn(
            "_run", F.when(~is_unchanged, F.col("effective_start_date"))
        )
        .withColumn(
            "_run", F.max("_run").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy(key, "_run")
        .agg(
            *(
                (F.max_by if column in last_version_cols else F.min_by)(
                    column, "effective_start_date"
                ).alias(column)
                for column in versions.columns
                if column != key
            )
        )
        .drop("_run")
    )


def apply_scd1_changes(
    dimension: DataFrame,
    changes: DataFrame,
    key: str,
    defaults: Mapping[str, Column],
    order: Sequence[str],
) -> DataFrame:
    """Upsert changes, sequenced by ``order``, into an SCD Type 1 dimension with an ``is_active`` flag.

    ``defaults`` maps each attribute to the value used when a CREATE omits it. For a new entity, only the first CREATE
    applies and earlier changes are ignored. Since later values overwrite earlier ones, only the latest change to each
    attribute matters, and a single aggregation finds them all.
    """
    sort_key = F.struct(*order)
    operation = F.col("operation")

    def get_latest_change(condition: Column, value: Column) -> Column:
        return F.max(
            F.when(condition, F.struct(sort_key.alias("turn"), value.alias("value")))
        )

    def resolve_attribute(name: str, initial_value: Column) -> Column:
        change = F.col(f"_last_{name}")
        applies = change.isNotNull() & (
            F.col("_stored") | (change["turn"] > F.col("_creation.turn"))
        )
        return (
            F.when(applies, change["value"])
            .when(F.col("_stored"), F.col(name))
            .otherwise(initial_value)
            .alias(name)
        )

    net_changes = changes.groupBy(key).agg(
        F.min(
            F.when(operation == CREATE, F.struct(sort_key.alias("turn"), *defaults))
        ).alias("_creation"),
        get_latest_change(
            operation.isin(DEACTIVATE, REACTIVATE), operation == REACTIVATE
        ).alias("_last_is_active"),
        *(
            get_latest_change(
                (operation == UPDATE) & F.isnotnull(name), F.col(name)["value"]
            ).alias(f"_last_{name}")
            for name in defaults
        ),
    )
    return (
        dimension.withColumn("_stored", F.lit(True))
        .join(net_changes, key, "full")
        .filter(F.col("_stored") | F.isnotnull("_creation"))
        .select(
            key,
            *(
                resolve_attribute(
                    name,
                    F.coalesce(F.col("_creation")[name], assignment(default))["value"],
                )
                for name, default in defaults.items()
            ),
            resolve_attribute("is_active", F.lit(True)),
        )
    )
