"""Joins that keep partitions balanced when join keys are skewed.

None of them forces a broadcast: Spark broadcasts a side only if it estimates it small enough, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.functions.conditions import all_not_null
from crewledger.operators.skew import (
    HotKeys,
    rows_per_task,
    shuffle_partitions,
    repartition_by_size,
)


def disable_broadcast_if_large(df: DataFrame, row_count: float) -> DataFrame:
    """Hint a sort-merge join if ``row_count``, which the size of ``df`` scales with, exceeds the per-task target.

    Spark estimates the size of a Parquet projection from its share of the compressed files. It can therefore
    broadcast millions of ids, leaving every task holding a hash table of them.
    """
    return df.hint("merge") if row_count > rows_per_task(df.sparkSession) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition of ``df`` only if both sides come directly from the
    join's own shuffles and no downstream step relies on their partitioning. A plain equi-join to a table that was
    just grouped by the key does not qualify. The null-safe comparison used here hashes differently from any grouping,
    so the join always has its own shuffles and can always be split.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    candidates = lookup_df if match_nulls else lookup_df.filter(all_not_null(*keys))
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return df.join(candidates.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def salted_lookup_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Like ``lookup_join``, for rows already salted and partitioned by ``hot_keys``.

    Only the lookup table is shuffled, so ``salted_df`` keeps its partition sizes. With ``distinct``, the lookup table
    may contain duplicate rows, which are deduplicated within those partitions.
    """
    replicated = repartition_by_size(
        hot_keys.copy(
            hot_keys.without_hot_copies(lookup_df) if distinct else lookup_df
        ),
        hot_keys.piece_keys,
        hot_keys.size,
    )
    right = replicated.distinct() if distinct else replicated
    return salted_df.join(
        disable_broadcast_if_large(right, hot_keys.size), hot_keys.piece_keys, how
    ).drop(hot_keys.column)


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_semi", match_nulls=match_nulls
    )


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], *, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup_join(
        df, other.select(*keys).distinct(), keys, "left_anti", match_nulls=match_nulls
    )


def flag_matching(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    dealt_by: HotKeys | None = None,
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's key exists in ``other``.

    If ``df`` is already salted and partitioned on these keys, pass its ``HotKeys`` as ``dealt_by`` to avoid
    shuffling it again.
    """
    flags = other.select(*keys, F.lit(True).alias(flag_col))
    joined = (
        salted_lookup_join(df, flags, dealt_by, distinct=True)
        if dealt_by
        else lookup_join(df, flags.distinct(), keys)
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    hot_keys: HotKeys,
    *,
    day: str,
    since: str,
    id_col: str = "row_id",
) -> DataFrame:
    """Join each row to its key's latest version whose ``since`` is on or before the row's ``day``.

    ``versions`` has one row per key and date. Rows and versions are sorted in one window, so each row matches at most
    one version. Rows with the same ``id_col`` are treated as duplicates and returned once.
    """
    value_cols = [column for column in versions.columns if column not in hot_keys.keys]
    valid_versions = versions.filter(all_not_null(*hot_keys.keys, since)).select(
        *hot_keys.keys, F.col(since).alias(day), F.struct(*value_cols).alias("_version")
    )
    # Versions have a null id, so they sort before rows with the same date.
    window = Window.partitionBy(*hot_keys.piece_keys).orderBy(day, id_col)
    latest = F.last("_version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        hot_keys.gather(hot_keys.without_hot_copies(df), id_col, valid_versions)
        .withColumns(
            {
                "_version": latest,
                "_is_copy": F.equal_null(F.lag(id_col).over(window), id_col),
            }
        )
        .filter(F.isnotnull(id_col) & ~F.col("_is_copy"))
        .select(*df.columns, "_version.*")
    )


def salted_left_join(
    df: DataFrame, salted_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join ``df`` to rows salted by ``hot_keys``, since AQE cannot split the right side of a left join."""
    return _left_join_replicated(
        hot_keys.copy(df), salted_df, hot_keys.piece_keys, hot_keys
    )


def fan_out_join(
    df: DataFrame,
    other: DataFrame,
    hot_keys: tuple[HotKeys, HotKeys],
    *,
    row_id: str,
    other_id: str,
) -> DataFrame:
    """Run a salted left join that is expected to fan out, repeating each row once per match.

    The skew is in the join's output, which AQE cannot detect. ``hot_keys``, from ``HotKeys.of_join``, salts one side
    of each key with a large output; the other side is replicated to every salt bucket.
    """
    left_hot, right_hot = hot_keys
    join_keys = list(dict.fromkeys([*left_hot.piece_keys, *right_hot.piece_keys]))
    left = right_hot.copy(left_hot.split(df, row_id))
    if left_hot.pieces or right_hot.pieces:
        # An explicit partition count stops AQE from coalescing the salt buckets because their input is small.
        left = left.repartition(shuffle_partitions(df.sparkSession), *join_keys)
    return _left_join_replicated(
        left, left_hot.copy(right_hot.split(other, other_id)), join_keys, right_hot
    ).drop(left_hot.column)


def _left_join_replicated(
    replicated: DataFrame, salted_df: DataFrame, on: list[str], hot_keys: HotKeys
) -> DataFrame:
    """Left join replicated rows to salted rows, dropping the extra unmatched rows caused by replication.

    A hot key has matches by definition, so an unmatched replica only indicates an empty salt bucket. Null keys never
    match, so one replica of those rows is kept.
    """
    joined = replicated.join(salted_df.withColumn("_matched", F.lit(True)), on, "left")
    if hot_keys.pieces:
        has_matches = hot_keys.is_hot & all_not_null(*hot_keys.keys)
        joined = joined.filter(
            F.col("_matched") | (~has_matches & (F.col(hot_keys.column) == 0))
        )
    return joined.drop("_matched", hot_keys.column)
