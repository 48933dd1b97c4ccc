"""Window functions that scale to groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crewledger.operators.joins import lookup_join
from crewledger.operators.rows import stack
from crewledger.operators.skew import HotKeys
from crewledger.sources.scratch import checkpointed


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Applies window functions to ordered groups that may be too large for a single task.

    Regular groups use a plain window. Large ones are range-partitioned by group and sort order into equally sized
    slices. Each function is evaluated per slice and then combined with a single value carried over from the group's
    other slices::

        OrderedGroups.of(df, ["request_id"], ["inserted_at", "row_id"], hot_keys).number("version").rows

    Without keys the whole table is one group. ``order`` must uniquely identify each row within its group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> Self:
        """Range-partition the groups that match ``hot_keys`` on some or all keys, or every group if it is omitted."""

        def range_partition(large_df: DataFrame) -> DataFrame:
            # Range bounds are sampled, so checkpoint to keep the slice assignments stable.
            return checkpointed(
                large_df.repartitionByRange(*keys, *order).withColumn(
                    "_slice", F.spark_partition_id()
                )
            )

        if hot_keys is None:
            return cls(keys, order, None, range_partition(df))
        if not hot_keys.pieces:
            return cls(keys, order, df, None)
        return cls(
            keys,
            order,
            df.filter(~hot_keys.is_hot),
            range_partition(df.filter(hot_keys.is_hot)),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return stack(
            df.drop("_slice") for df in (self.ordinary, self.sliced) if df is not None
        )

    def number(self, name: str) -> Self:
        """Add a consecutive, 1-based row number within each group."""
        return self._add(
            name,
            within=lambda window: F.row_number().over(window).cast("bigint"),
            carry=lambda slice_window: F.sum(F.count("*")).over(
                _preceding_rows_window(slice_window)
            ),
            combine=lambda row_number, offset: row_number + F.zeroifnull(offset),
        )

    def previous(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the previous row (lag); null for a group's first row."""
        return self._neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def following(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the next row (lead); null for a group's last row."""
        return self._neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def earlier_max(self, name: str, value: Column | str) -> Self:
        """Add the running maximum over the group's preceding rows; null if none has a value."""
        return self._add(
            name,
            within=lambda window: F.max(value).over(_preceding_rows_window(window)),
            carry=lambda slice_window: F.max(F.max(value)).over(
                _preceding_rows_window(slice_window)
            ),
            combine=F.greatest,
        )

    def _neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> Self:
        return self._add(
            name,
            within=lambda window: offset_fn(value).over(window),
            carry=lambda slice_window: offset_fn(
                boundary_agg(value, F.struct(*self.order))
            ).over(slice_window),
            combine=F.coalesce,
        )

    def _add(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        carry: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add a window column to both the regular and the sliced groups.

        ``within`` runs over the rows of a group or slice, ``carry`` runs over one aggregate per slice of a group, and
        ``combine`` merges the two results.
        """
        ordinary, sliced = self.ordinary, self.sliced
        if ordinary is not None:
            ordinary = ordinary.withColumn(
                name, within(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        if sliced is not None:
            slice_keys = [*self.keys, "_slice"]
            carry_df = (
                sliced.groupBy(*slice_keys)
                .agg(
                    carry(Window.partitionBy(*self.keys).orderBy("_slice")).alias(
                        "_carried"
                    )
                )
                .filter(F.isnotnull("_carried"))
            )
            # Safe to broadcast: each slice boundary splits at most one group, so carry_df has fewer rows than slices.
            sliced = lookup_join(
                sliced, F.broadcast(carry_df), slice_keys, match_nulls=True
            )
            value = combine(
                within(Window.partitionBy(*slice_keys).orderBy(*self.order)),
                F.col("_carried"),
            )
            sliced = sliced.withColumn(name, value).drop("_carried")
        return replace(self, ordinary=ordinary, sliced=sliced)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in the ``place`` column.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the group limit within
    each task before the shuffle, so a skewed group is never shuffled in full.
    """
    numbered = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(F.col(place) <= limit)
