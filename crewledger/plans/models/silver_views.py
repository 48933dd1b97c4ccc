"""The silver layer as catalog views, so consumers can query a new export as soon as it is loaded."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.operators.rows import stack
from crewledger.plans import cleaning
from crewledger.plans.ingestion import exports
from crewledger.plans.models.build import build_missing
from crewledger.sources.catalog import create_database
from crewledger.sources.deliveries import EXPORT_FOLDER, read_deliveries
from crewledger.sources.scratch import checkpointed
from crewledger.sources.warehouse import Warehouse

# Maps each bronze table to its cleaning expressions and its end date column.
_VIEWS = {
    layout.ERP_ROSTER: (cleaning.CLEAN_ROSTER, "termination_date"),
    layout.HR_ALLOCATIONS: (cleaning.CLEAN_ALLOCATIONS, "assignment_end"),
    layout.CONTRACTOR_TRACKING: (cleaning.CLEAN_CONTRACTORS, "assignment_end"),
}


def define_silver_views(warehouse: Warehouse, database: str) -> None:
    """Register each bronze table in the database with a cleaned ``stg_<table>`` view, deduplicating allocations."""
    create_database(warehouse, database)
    for table, (columns, _) in _VIEWS.items():
        warehouse.publish(table, f"{database}.{table.name}")
        select_list = ", ".join(
            f"{expression} AS {name}" for name, expression in columns.items()
        )
        set_quantifier = "DISTINCT" if table == layout.HR_ALLOCATIONS else "ALL"
        query = f"SELECT {set_quantifier} {select_list} FROM {database}.{table.name}"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.stg_{table.name} AS {query}"
        )


def _compute_view_metrics(spark: SparkSession, database: str, stage: str) -> DataFrame:
    metrics = stack(
        spark.table(f"{database}.stg_{table.name}").agg(
            F.lit(f"stg_{table.name}").alias("view_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("workers"),
            F.count_distinct("position_id").alias("positions"),
            F.count_if(F.isnull(end_column)).alias("open_rows"),
        )
        for table, (_, end_column) in _VIEWS.items()
    )
    return checkpointed(metrics)


def publish_silver_views(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    drop_dir: str | None = None,
    database: str = "workforce",
) -> DataFrame:
    """Publish cleaned views over bronze, ingest pending exports, and return view metrics from before and after.

    Missing bronze tables are loaded from the sources first. If no warehouse is given, the database name gets a random
    suffix so that a trial run does not overwrite the production views.
    """
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        database = f"{database}_{uuid.uuid4().hex[:12]}"
    build_missing(warehouse, data_dir, _VIEWS)
    define_silver_views(warehouse, database)
    metrics_before = _compute_view_metrics(spark, database, "before")
    exports.ingest_all(
        warehouse, read_deliveries(spark, data_dir, EXPORT_FOLDER, drop_dir)
    )
    return stack([metrics_before, _compute_view_metrics(spark, database, "after")])
