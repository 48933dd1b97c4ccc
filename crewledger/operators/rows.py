"""Helpers for deduplicating and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.functions.conditions import all_not_null


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("row_id",),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key, including its null values, plus any ``aggregates`` over the key's rows.

    Rows with a null in any key column are dropped. Rows that tie on ``order`` must be exact duplicates.

    Uses an aggregation rather than a window so that hot keys are pre-aggregated before the shuffle. Each column
    has its own ``max_by`` so that unused columns can be pruned from the scan.
    """
    order_expr = (
        f"`{order[0]}`" if len(order) == 1 else f"struct(`{'`, `'.join(order)}`)"
    )
    latest_cols = [
        F.expr(f"max_by(`{column}`, {order_expr}) AS `{column}`")
        for column in rows.columns
        if column not in keys
    ]
    return (
        rows.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(*latest_cols, *alias_columns(aggregates))
    )


def delivered_once(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate redelivered rows, returning ``row_id`` and the given columns (all columns by default).

    Redelivered rows are exact duplicates, so only the selected columns need to be compared and shuffled.
    """
    return (rows.select("row_id", *columns) if columns else rows).distinct()


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
