"""Organisation structure reports: the reporting hierarchy and clusters of positions that share employees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.conditions import all_not_null
from crewledger.operators.components import connected_components
from crewledger.operators.hierarchy import measure_subtrees, find_roots
from crewledger.operators.joins import flag_matching, lookup_join
from crewledger.plans.inputs import SourceTables
from crewledger.sources.scratch import materialise_as_parquet


def build_reporting_edges(employees: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each employee as ``node`` and their position's manager as ``parent`` (null if not a known employee)."""
    managers = positions.select(
        "position_id", F.col("manager_employee_id").alias("parent")
    )
    edges = lookup_join(
        employees.select(F.col("employee_id").alias("node"), "position_id"),
        managers,
        ["position_id"],
    )
    flagged_edges = flag_matching(
        edges,
        employees.select(F.col("employee_id").alias("parent")),
        ["parent"],
        "is_employee",
    )
    return flagged_edges.select(
        "node", F.when(F.col("is_employee"), F.col("parent")).alias("parent")
    )


def position_clusters(allocations: DataFrame) -> DataFrame:
    """Return each position with its cluster's id (the lowest position id), position count and employee count.

    Each employee's positions are linked to an anchor, their lowest position id, to avoid generating every pair.
    """
    employee_positions = (
        allocations.filter(all_not_null("employee_id", "position_id"))
        .select("employee_id", "position_id")
        .distinct()
    )
    anchor_positions = employee_positions.groupBy("employee_id").agg(
        F.min("position_id").alias("home")
    )
    edges = materialise_as_parquet(
        lookup_join(employee_positions, anchor_positions, ["employee_id"], "inner")
        .groupBy("position_id", "home")
        .count()
    )
    components = connected_components(
        edges.select(F.col("position_id").alias("a"), F.col("home").alias("b"))
    )

    # Each employee has exactly one anchor position ("home"), so counting them there avoids double counting.
    employee_count = F.sum(
        F.when(F.col("position_id") == F.col("home"), F.col("count"))
    ).alias("employees")
    members = materialise_as_parquet(
        edges.groupBy("position_id")
        .agg(employee_count)
        .join(
            components.withColumnRenamed("node", "position_id"), "position_id", "left"
        )
        .withColumn("component", F.coalesce("component", "position_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("position_id").alias("cluster_id"),
        F.count("*").alias("positions"),
        F.sum("employees").alias("employees"),
    )
    return lookup_join(members.drop("employees"), clusters, ["component"]).drop(
        "component"
    )


def reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each employee's reporting chain to its root, at any depth, and flag cycles."""
    inputs = SourceTables(spark, data_dir)
    return find_roots(build_reporting_edges(inputs.employees, inputs.seats)).selectExpr(
        "node AS employee_id",
        "parent AS manager_id",
        "status",
        "top AS top_id",
        "CAST(depth AS int) AS depth",
    )


def manager_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manager's direct reports and total reports across all levels."""
    inputs = SourceTables(spark, data_dir)
    return measure_subtrees(
        build_reporting_edges(inputs.employees, inputs.seats)
    ).selectExpr(
        "node AS manager_id",
        "children AS direct_reports",
        "descendants AS total_reports",
        "CAST(levels AS int) AS levels_below",
    )


def shared_staff_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster positions connected by shared employees to assess the impact of a reorganisation."""
    return position_clusters(SourceTables(spark, data_dir).allocations)
