"""Staffing request tables maintained by stateful streaming aggregations.

There is deliberately no watermark: rows can arrive weeks after their event time and must still be counted. The state
store therefore holds one small entry per row id. Its partition count is fixed by ``state_partitions`` on the first run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.functions.text import is_not_blank
from crewledger.plans.cleaning import clean_change_requests
from crewledger.plans.inputs import get_latest_requests
from crewledger.sources.tables import stream_table
from crewledger.sources.warehouse import Table, Warehouse
from crewledger.streaming.runner import run_stream


def request_states(requests: DataFrame) -> DataFrame:
    """Return the latest version of each request, with its ``versions`` count and first submission time."""
    rows = requests.select(
        *(
            "request_id",
            "row_id",
            "inserted_at",
            "change_type",
            "position_id",
            "employee_id",
            "effective_date",
        ),
        is_not_blank("approved_by").alias("is_approved"),
    )
    return get_latest_requests(
        rows.dropDuplicates(["row_id"]),
        versions=F.count("*"),
        first_inserted_at=F.min("inserted_at"),
    )


def daily_volume(requests: DataFrame) -> DataFrame:
    """Count total, pending and backdated submissions by event date and change type."""
    request_day = F.col("inserted_at").cast("date")
    return (
        requests.select(
            "row_id",
            request_day.alias("request_day"),
            "change_type",
            (~is_not_blank("approved_by")).alias("is_pending"),
            (F.col("effective_date") < request_day).alias("is_backdated"),
        )
        .dropDuplicates(["row_id"])
        .groupBy("request_day", "change_type")
        .agg(
            F.count("*").alias("submissions"),
            F.count_if("is_pending").alias("pending"),
            F.count_if("is_backdated").alias("backdated"),
        )
    )


def upsert_stream(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    watch: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregation's changed groups into a table, and return the table when the stream ends."""
    run_stream(
        updates,
        warehouse,
        table.name,
        lambda batch_df, _: warehouse.upsert(table, batch_df),
        watch,
        state_partitions,
    )
    return warehouse.read(table)


def change_request_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the current state of each staffing request as rows arrive, handling late and duplicate rows."""
    requests = clean_change_requests(
        stream_table(spark, data_dir, "change_requests", files_per_batch)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return upsert_stream(
        warehouse,
        layout.CHANGE_REQUEST_STATES,
        request_states(requests),
        watch,
        state_partitions,
    )


def request_volume_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain daily staffing request counts by change type; late rows count towards their event date."""
    requests = clean_change_requests(
        stream_table(spark, data_dir, "change_requests", files_per_batch)
    )
    warehouse = warehouse or Warehouse.scratch(spark)
    return upsert_stream(
        warehouse,
        layout.REQUEST_VOLUME,
        daily_volume(requests),
        watch,
        state_partitions,
    )
