"""Streaming ingestion of master-data request files from the inbox. Each file contains one request."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.functions.conditions import all_not_null, holds
from crewledger.operators.rows import stack
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import SCD2_DIMENSIONS
from crewledger.plans.requests.master_data import take_dropped_requests
from crewledger.plans.requests.request_history import get_all_lines
from crewledger.sources.deliveries import ENTITY_FOLDER
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import watch_folder


def requested_entities(warehouse: Warehouse) -> DataFrame:
    """Return each position and employee in the request files, with its version count and whether any is current."""
    requests = get_all_lines(warehouse).filter(
        all_not_null("file_id", "entity_id", "effective_date")
    )
    versions = stack(
        warehouse.read(dimension.table).select(
            F.lit(dimension.entity_type).alias("entity_type"),
            F.col(dimension.key).alias("entity_id"),
            "is_current",
        )
        for dimension in SCD2_DIMENSIONS
    )
    return (
        requests.filter(
            F.col("entity_type").isin(
                [dimension.entity_type for dimension in SCD2_DIMENSIONS]
            )
        )
        .select("entity_type", "entity_id")
        .distinct()
        .join(versions, ["entity_type", "entity_id"], "left")
        .groupBy("entity_type", "entity_id")
        .agg(
            F.count("is_current").alias("versions"),
            holds(F.bool_or("is_current")).alias("is_current"),
        )
    )


def entity_inbox_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    drop_dir: str | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate master-data request files, apply them to the dimensions, and return each requested entity's state."""
    warehouse = warehouse or Warehouse.scratch(spark)
    process_batch = partial(
        take_dropped_requests, warehouse, SourceTables(spark, data_dir)
    )
    watch_folder(
        warehouse,
        data_dir,
        ENTITY_FOLDER,
        process_batch,
        drop_dir,
        watch,
        files_per_batch,
    )
    return requested_entities(warehouse)
