"""Build position history from a stream of request lines, applying changes by effective date, not arrival order."""

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans.cleaning import clean_entity_lines
from crewledger.plans.inputs import SourceTables
from crewledger.plans.models.dimensions import POSITION
from crewledger.plans.requests.master_data import apply_loaded_requests
from crewledger.sources.tables import stream_table
from crewledger.sources.warehouse import Warehouse
from crewledger.streaming.runner import run_stream


def position_history_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    watch: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain SCD2 position history from streaming requests, rewriting it when a backdated request arrives."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_loaded_requests(
            warehouse, SourceTables(spark, data_dir), batch_df, [POSITION.entity_type]
        )

    request_stream = clean_entity_lines(
        stream_table(spark, data_dir, "entity_requests", files_per_batch)
    )
    run_stream(request_stream, warehouse, "position_history", process_batch, watch)
    return warehouse.read(POSITION.table).select(
        "position_id",
        "effective_start_date",
        "effective_end_date",
        "position_title",
        "is_current",
    )
