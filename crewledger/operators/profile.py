"""Exact column profiling with a single scan of each table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.operators.rows import stack


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, null, blank, padded and distinct values per ``table_name`` and ``column_name``.

    Values are pre-aggregated before the shuffle, and columns are identified by index to keep shuffled rows small.
    Columns of empty tables still appear in the result.
    """
    columns = [
        (table, column, dtype == "string")
        for table, df in tables.items()
        for column, dtype in df.dtypes
    ]
    table_names, column_names, is_string = map(list, zip(*columns))

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        values = F.array(*(F.col(column).cast("string") for column in df.columns))
        unpivoted = df.select(F.posexplode(values).alias("number", "value"))
        return unpivoted.withColumn(
            "number", F.col("number") + table_names.index(table_name)
        )

    def get_column_metadata(metadata: list) -> Column:
        return F.get(F.lit(metadata), "number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS int) AS number", "0L AS count"
    )
    value_counts = (
        stack(unpivot_table(name, df) for name, df in tables.items())
        .groupBy("number", "value")
        .count()
    )
    trimmed = F.when(get_column_metadata(is_string), F.trim("value"))
    return (
        stack([value_counts, zero_counts])
        .groupBy("number")
        .agg(
            get_column_metadata(table_names).alias("table_name"),
            get_column_metadata(column_names).alias("column_name"),
            F.sum("count").alias("total_rows"),
            count_rows_where(F.isnull("value")).alias("null_rows"),
            count_rows_where(trimmed == "").alias("blank_rows"),
            count_rows_where((trimmed != "") & (trimmed != F.col("value"))).alias(
                "padded_rows"
            ),
            F.count("value").alias("distinct_values"),
            (count_rows_where(F.isnotnull("value")) == F.count("value")).alias(
                "is_unique"
            ),
        )
        .drop("number")
    )
