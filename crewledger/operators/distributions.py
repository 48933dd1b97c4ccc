"""Exact quantiles of day counts, computed from a histogram to avoid sorting or collecting a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crewledger.operators.rows import alias_columns


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, **aggregates: Column
) -> GroupedData:
    """Build a histogram per group, ready for ``agg`` with ``observation_count``, ``mean`` and ``percentile``.

    ``aggregates`` are computed per distinct value and can be rolled up in the same ``agg``.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"), *alias_columns(aggregates))
        .withColumns(
            {
                "_rank": F.sum("_rows").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_total": F.sum("_rows").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .groupBy(*keys)
    )


def observation_count() -> Column:
    """Return the number of input rows that a histogram represents."""
    return F.sum("_rows")


def mean(value_col: str) -> Column:
    """Return the frequency-weighted mean of a histogram's values."""
    return F.sum(F.col(value_col) * F.col("_rows")) / observation_count()


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the value at ascending rank ``ceil(percent / 100 * n)``."""
    return F.min(
        F.when(F.col("_rank") * 100 >= F.col("_total") * percent, F.col(value_col))
    )
