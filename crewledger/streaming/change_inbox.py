"""Streaming ingestion of staffing request files from the inbox."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.functions.text import is_not_blank
from crewledger.operators.rows import latest_per_key
from crewledger.plans.inputs import SourceTables
from crewledger.plans.requests.staffing_events import with_surrogate_keys
from crewledger.plans.requests.staffing_intake import take_dropped_requests
from crewledger.sources.deliveries import CHANGE_FOLDER
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import watch_folder


def change_inbox_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    drop_dir: str | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate, stage and load staffing request files into the event fact. Return the requests with surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = SourceTables(spark, data_dir)
    process_batch = partial(take_dropped_requests, warehouse, inputs)
    watch_folder(
        warehouse,
        data_dir,
        CHANGE_FOLDER,
        process_batch,
        drop_dir,
        watch,
        files_per_batch,
    )

    file_requests = warehouse.read(layout.CHANGE_REQUEST_HISTORY).filter(
        F.isnotnull("file_id")
    )
    requests = latest_per_key(file_requests, ["request_id"]).select(
        "request_id",
        F.col("file_id").cast(
            warehouse.read(layout.CHANGE_FILES).schema["file_id"].dataType
        ),
        *("change_type", "position_id", "employee_id", "effective_date"),
        is_not_blank("approved_by").alias("is_approved"),
    )
    return with_surrogate_keys(requests, inputs, warehouse).drop("department_sk")
