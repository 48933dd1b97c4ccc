"""Ingestion of the master lists, which are CSV files with a header row and are loaded unchanged."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger import layout
from crewledger.operators.profile import profile_columns
from crewledger.session import run_concurrently
from crewledger.sources.files import read_csv_with_header
from crewledger.sources.tables import SCHEMAS
from crewledger.sources.warehouse import Warehouse

MASTER_LISTS = {
    table.name: table
    for table in (
        layout.DEPARTMENTS,
        layout.POSITIONS,
        layout.CHANGE_TYPES,
        layout.CHANGE_REASONS,
    )
}


def load_master_lists(
    spark: SparkSession, paths: Mapping[str, str], *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite each named master list from its CSV file or directory, and return a profile of the stored columns."""
    warehouse = warehouse or Warehouse.scratch(spark)

    def load_table(name: str) -> DataFrame:
        return warehouse.replace(
            MASTER_LISTS[name], read_csv_with_header(spark, paths[name], SCHEMAS[name])
        )

    if unknown_names := set(paths) - set(MASTER_LISTS):
        raise ValueError(f"Unknown master lists: {', '.join(sorted(unknown_names))}.")
    warehouse.create_layers()
    loaded_tables = run_concurrently(
        spark, *(partial(load_table, name) for name in paths)
    )
    layer = F.coalesce(
        *(
            F.when(F.col("table_name") == name, MASTER_LISTS[name].layer)
            for name in paths
        )
    )
    return profile_columns(dict(zip(paths, loaded_tables))).select(
        "table_name",
        "column_name",
        layer.alias("layer"),
        F.col("total_rows").alias("row_count"),
        F.col("null_rows").alias("null_count"),
        F.col("distinct_values").alias("distinct_count"),
    )
