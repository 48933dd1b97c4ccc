"""Derive change history from a series of full snapshots.

The input has one row per key and ``snapshot_date``, so each window partition is bounded by the number of snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.functions.conditions import holds
from crewledger.functions.dates import coalesce_end_date


def snapshot_series(df: DataFrame) -> DataFrame:
    """Return each distinct ``snapshot_date`` with its ``previous_snapshot`` and ``next_snapshot``."""
    # The collected set stays small: at most one entry per calendar day.
    dates = df.agg(F.sort_array(F.collect_set("snapshot_date")).alias("days"))
    return dates.selectExpr("""inline(transform(days, (day, i) -> struct(
            day AS snapshot_date, get(days, i - 1) AS previous_snapshot, get(days, i + 1) AS next_snapshot
        )))""")


def compare_adjacent_snapshots(
    snapshots: DataFrame, snapshot_dates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Annotate each row with its key's previous attributes and presence in adjacent snapshots.

    Adds the ``snapshot_dates`` columns, ``last_listing`` (a struct of the previous attributes, even across gaps),
    ``listed_before`` (present in the previous snapshot), ``dropped_next`` (a next snapshot exists and lacks the key)
    and ``listed_later`` (present in any later snapshot).
    """
    date_window = Window.partitionBy(key).orderBy("snapshot_date")
    # Safe to broadcast: at most one row per calendar day.
    return snapshots.join(F.broadcast(snapshot_dates), "snapshot_date").withColumns(
        {
            "last_listing": F.lag(F.struct(*attributes)).over(date_window),
            "listed_before": holds(
                F.lag("snapshot_date").over(date_window) == F.col("previous_snapshot")
            ),
            "dropped_next": ~F.lead("snapshot_date")
            .over(date_window)
            .eqNullSafe(F.col("next_snapshot")),
            "listed_later": F.lead("snapshot_date").over(date_window).isNotNull(),
        }
    )


def build_snapshot_versions(
    snapshots: DataFrame, snapshot_dates: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions by merging consecutive snapshots in which a key has unchanged attributes.

    A version ends the day before the first snapshot in which the key changes or is missing; otherwise it is current.
    """
    is_unchanged = F.col("listed_before") & F.col("last_listing").eqNullSafe(
        F.struct(*attributes)
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy("snapshot_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    superseded_on = F.max_by("next_snapshot", "snapshot_date")
    return (
        compare_adjacent_snapshots(snapshots, snapshot_dates, key, attributes)
        .withColumn(
            "effective_start_date",
            F.max(F.when(~is_unchanged, F.col("snapshot_date"))).over(running_window),
        )
        .groupBy(key, *attributes, "effective_start_date")
        .agg(
            coalesce_end_date(F.date_sub(superseded_on, 1)).alias("effective_end_date"),
            superseded_on.isNull().alias("is_current"),
        )
    )
