"""Deterministic sampling and assignment by employee ID hash, reproducible across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.keys import hash_bucket, zero_padded_label, weighted_choice
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.plans.inputs import SourceTables


def assign_to_targets(
    df: DataFrame, key: str, targets: DataFrame, target_key: str, namespace: str
) -> DataFrame:
    """Assign each row a target by hashing ``key``. Targets are numbered consecutively from 0 in ``<namespace>_index``.

    Returns an empty DataFrame if there are no targets.
    """
    index_col = f"{namespace}_index"
    ordered_targets = OrderedGroups.of(targets, [], [target_key])
    indexed_targets = ordered_targets.number(index_col).rows.withColumn(
        index_col, F.col(index_col) - 1
    )
    bucket = hash_bucket(key, max(ordered_targets.rows.count(), 1), namespace)
    return lookup_join(
        df.withColumn(index_col, bucket), indexed_targets, [index_col], "inner"
    )


def employee_audit_sample(
    spark: SparkSession, data_dir: str, *, percent: int = 15
) -> DataFrame:
    """Draw a deterministic sample of employees for audit. A larger sample is always a superset of a smaller one."""
    bucket = hash_bucket("employee_id", 100).cast("int").alias("bucket")
    employees = SourceTables(spark, data_dir).employees.select(
        "employee_id", bucket, "employee_type", "department_id"
    )
    return employees.filter(F.col("bucket") < percent)


def employee_bucket_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    waves: Sequence[str] = ("A", "A", "A", "B", "C"),
) -> DataFrame:
    """Deterministically assign employees to positions and weighted waves, e.g. for peer reviews."""
    sources = SourceTables(spark, data_dir)
    employees = sources.employees.select("employee_id")
    positions = sources.seats.select("position_id")
    return assign_to_targets(
        employees, "employee_id", positions, "position_id", "position"
    ).withColumns(
        {
            "position_label": zero_padded_label("SEAT-", F.col("position_index") + 1),
            "wave": weighted_choice("employee_id", waves, "wave"),
        }
    )
