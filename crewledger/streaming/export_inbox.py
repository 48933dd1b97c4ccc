"""Streaming ingestion of export files from the inbox."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewledger import layout
from crewledger.plans.ingestion import exports
from crewledger.sources.deliveries import EXPORT_FOLDER
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import watch_folder


def inbox_watch_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    drop_dir: str | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Watch the inbox, process each file once, and refresh the three bronze tables from their latest valid exports."""
    warehouse = warehouse or Warehouse.scratch(spark)
    process_batch = partial(exports.ingest_all, warehouse)
    watch_folder(
        warehouse,
        data_dir,
        EXPORT_FOLDER,
        process_batch,
        drop_dir,
        watch,
        files_per_batch,
    )
    return exports.export_status(warehouse.read(layout.EXPORT_FILES))
