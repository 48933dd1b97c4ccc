"""Handle data skew by detecting hot keys, which have too many rows for one task, and salting only those.

A window sends all rows of a key to one task, and adaptive query execution (AQE) cannot split it. Detecting hot keys
up front lets an operator handle them separately while all other keys need a single shuffle. This only affects
partitioning: results are the same regardless of which keys are classified as hot.

Detection also estimates the total row count, which determines the number of partitions.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crewledger.operators.rows import stack

# Keys with at most this many rows are never salted, regardless of their share of the data.
MIN_ROWS_SETTING = "spark.crewledger.hotKey.minRows"
_DEFAULT_MIN_ROWS = 50_000

# Target row count per task for stages that run multiple sorts and aggregations.
TASK_ROWS_SETTING = "spark.crewledger.rowsPerTask"
_DEFAULT_TASK_ROWS = 300_000

# A key is hot if it exceeds half the rows of an average shuffle partition. Each salt bucket targets a quarter of
# that threshold, so that the load balances when buckets are hashed to partitions.
_LIMITS_PER_PARTITION = 2
_SALT_BUCKETS_PER_LIMIT = 4
# Sizes are estimated from a sample containing about this many rows of the smallest hot key.
_SAMPLED_ROWS = 200
# Inspect at least this many of the largest keys, even when there are few shuffle partitions.
_CANDIDATE_KEYS = 1000


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never considered hot."""
    return int(spark.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task used by ``repartition_by_size``."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], estimated_rows: float
) -> DataFrame:
    """Repartition by key, scaling the partition count with ``estimated_rows`` to limit task size.

    AQE never adds partitions, and coalesces them based on compressed size. A task that holds a sort buffer or
    hash table for each of several operators needs many times that much memory.
    """
    spark = df.sparkSession
    if (num_tasks := estimated_rows / rows_per_task(spark)) <= 1:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


@dataclass(frozen=True)
class HotKeys:
    """Salting plan for the hot values of ``keys``. ``pieces`` maps each hot key's hash to its salt bucket count.

    ``size`` is the estimated total row count, and ``hot_size`` is the estimated row count of the hot keys.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int] = field(default_factory=dict)
    column: str = "_piece"
    size: float = 0
    hot_size: float = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys by sampling. This triggers a Spark job, so pass a plain scan rather than shuffled data."""
        fraction = min(1.0, _SAMPLED_ROWS / min_hot_rows(df.sparkSession))
        sizes = df.sample(fraction, seed=0).select(
            F.xxhash64(*keys).alias("key"), F.lit(1 / fraction).alias("size")
        )
        total_size, oversized = _find_oversized_keys(
            sizes, ceiling=rows_per_task(df.sparkSession)
        )
        hot_size = sum(row.size for row, _ in oversized)
        return cls(
            keys,
            {row.key: num_buckets for row, num_buckets in oversized},
            size=total_size,
            hot_size=hot_size,
        )

    @classmethod
    def of_join(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> tuple[Self, Self]:
        """Detect keys whose many-to-many join *output* is too large, assigning each to its larger side for salting."""

        def tag_join_side(df: DataFrame, marker_col: str) -> DataFrame:
            return df.select(F.xxhash64(*keys).alias("key"), F.lit(1).alias(marker_col))

        sizes = (
            stack([tag_join_side(left, "in_left"), tag_join_side(right, "in_right")])
            .groupBy("key")
            .agg(
                F.expr(
                    "double(greatest(count(in_left), 1)) * greatest(count(in_right), 1) AS size"
                ),
                F.expr("count(in_left) >= count(in_right) AS cut_left"),
            )
        )
        _, oversized = _find_oversized_keys(
            sizes, F.bool_or("cut_left").alias("cut_left")
        )
        return (
            cls(
                keys,
                {
                    row.key: num_buckets
                    for row, num_buckets in oversized
                    if row.cut_left
                },
                "_left_piece",
            ),
            cls(
                keys,
                {
                    row.key: num_buckets
                    for row, num_buckets in oversized
                    if not row.cut_left
                },
                "_right_piece",
            ),
        )

    @property
    def piece_keys(self) -> list[str]:
        """The columns that identify a salt bucket. Non-hot keys have a single bucket."""
        return [*self.keys, self.column] if self.pieces else list(self.keys)

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot key; never null."""
        return (
            F.expr(self._has_hash(list(self.pieces))) if self.pieces else F.lit(False)
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by key once, so that downstream aggregations on that key avoid further shuffles.

        If any key is hot, return the input unchanged so that each step pre-aggregates before its own shuffle.
        """
        return df if self.pieces else repartition_by_size(df, self.keys, self.size)

    def per_key(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        secondary_key: str | None = None,
    ) -> DataFrame:
        """Apply a per-key ``transform`` separately to colocated non-hot keys and to hot keys, and union the results.

        If its first steps also group by ``secondary_key``, that column is used to repartition the hot keys according
        to their row count. It must not be skewed within a key.
        """
        non_hot_result = transform(
            repartition_by_size(df.filter(~self.is_hot), self.keys, self.size)
        )
        if not self.pieces:
            return non_hot_result
        hot_df = df.filter(self.is_hot)
        return stack(
            [
                non_hot_result,
                transform(
                    repartition_by_size(
                        hot_df, [*self.keys, secondary_key], self.hot_size
                    )
                    if secondary_key
                    else hot_df
                ),
            ]
        )

    def split(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets. Rows with equal ``salt_by`` values share a bucket."""
        return (
            df.withColumn(self.column, F.pmod(F.hash(salt_by), self._piece_count()))
            if self.pieces
            else df
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        if not self.pieces:
            return df
        return df.withColumn(
            self.column, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def deal(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Salt the rows and repartition by the salted key."""
        return repartition_by_size(self.split(df, salt_by), self.piece_keys, self.size)

    def gather(self, df: DataFrame, salt_by: str, summary_df: DataFrame) -> DataFrame:
        """Salt and repartition the rows, replicating each key's ``summary_df`` rows to all of its buckets."""
        return repartition_by_size(
            stack([self.split(df, salt_by), self.copy(summary_df)]),
            self.piece_keys,
            self.size,
        )

    def shrink(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot-key rows with ``aggregate``, leaving all other rows unchanged."""
        return (
            stack([df.filter(~self.is_hot), aggregate(df.filter(self.is_hot))])
            if self.pieces
            else df
        )

    def without_hot_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows, since exact duplicates always hash to the same salt bucket."""
        return self.shrink(df, lambda hot_df: hot_df.distinct())

    def _has_hash(self, hashes: Sequence[int]) -> str:
        return f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{value:d}L' for value in hashes)})"

    def _piece_count(self) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, num_buckets in self.pieces.items():
            hashes_by_count[num_buckets].append(key_hash)
        cases = " ".join(
            f"WHEN {self._has_hash(hashes)} THEN {num_buckets:d}"
            for num_buckets, hashes in hashes_by_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END")


def _find_oversized_keys(
    sizes: DataFrame, *aggregates: Column, ceiling: float = math.inf
) -> tuple[float, list[tuple[Row, int]]]:
    """Return the total ``size`` and the keys above the skew threshold, each with its salt bucket count.

    The threshold is a fixed fraction of the total, capped at ``ceiling`` but never below ``min_hot_rows``. Only the
    largest keys are collected, so the result size is bounded for any input.
    """
    threshold_divisor = _LIMITS_PER_PARTITION * shuffle_partitions(sizes.sparkSession)
    size_rollup = sizes.rollup("key").agg(F.sum("size").alias("size"), *aggregates)
    top_rows = size_rollup.orderBy(F.isnotnull("key"), F.desc("size")).take(
        max(threshold_divisor, _CANDIDATE_KEYS) + 1
    )
    if not top_rows:
        return 0, []
    total, *key_rows = top_rows
    threshold = max(
        min_hot_rows(sizes.sparkSession), min(total.size / threshold_divisor, ceiling)
    )
    return total.size, [
        (row, math.ceil(_SALT_BUCKETS_PER_LIMIT * row.size / threshold))
        for row in key_rows
        if row.size > threshold
    ]
