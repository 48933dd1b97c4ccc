"""Build timelines from periods using a sweep line.

A period is a row with inclusive ``start`` and ``end`` date columns. Periods are aggregated per key and day before
sorting, so each window partition has at most one row per calendar day, regardless of the number of periods.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.operators.rows import alias_columns

_NON_EMPTY_PERIOD_SQL = "start <= `end`"


def clip(
    periods: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Clip periods to the given date range, dropping those that have null or reversed dates or fall outside it."""
    clipped = periods.filter(_NON_EMPTY_PERIOD_SQL)
    # Filter on each bound before clamping to it, so that the predicate can be pushed down to the scan.
    if last_day:
        clipped = clipped.filter(F.col("start") <= last_day).withColumn(
            "end", F.least("end", F.lit(last_day))
        )
    if first_day:
        clipped = clipped.filter(F.col("end") >= first_day).withColumn(
            "start", F.greatest("start", F.lit(first_day))
        )
    return clipped


def with_period_bounds(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Add constant ``start`` and ``end`` dates. Union the result with real periods to pad a timeline to that range."""
    return df.withColumns({"start": F.lit(first_day), "end": F.lit(last_day)})


def compute_daily_deltas(
    periods: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Compute the net change in each weight per key and ``day``. Null weights count as 0."""
    weighted = clip(periods).select(*keys, "start", "end", *alias_columns(weights))
    return (
        weighted.selectExpr(
            "*", "stack(2, start, 1, date_add(`end`, 1), -1) AS (day, _sign)"
        )
        .groupBy(*keys, "day")
        .agg(*(F.expr(f"sum(ifnull({name}, 0) * _sign) AS {name}") for name in weights))
    )


def accumulate_deltas(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Accumulate daily deltas into running totals, starting a new period whenever any measure changes."""
    day_window = Window.partitionBy(*keys).orderBy("day")
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        measure: F.sum(measure).over(running_window) for measure in measures
    }
    return (
        deltas.filter(" OR ".join(f"{measure} <> 0" for measure in measures))
        .withColumns(
            {"end": F.date_sub(F.lead("day").over(day_window), 1), **running_totals}
        )
        .filter(F.isnotnull("end"))
        .selectExpr(*keys, "day AS start", "`end`", *measures)
    )


def build_timeline(
    periods: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """Sum each weight per key over time, returning contiguous periods.

    The timeline runs from the key's first change to its last; gaps in between appear with sums of 0.
    """
    return accumulate_deltas(
        compute_daily_deltas(periods, keys, **weights), keys, list(weights)
    )


def with_earlier_end(
    periods: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest ``end`` per key and start date, plus ``earlier_end``, the latest end of any earlier start."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *alias_columns(aggregates))
        .withColumn("earlier_end", F.max("end").over(preceding_window))
    )


def remove_period_overlaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping periods that cover the same days for each key."""
    adjusted_start = F.greatest("start", F.date_add("earlier_end", 1))
    return clip(
        with_earlier_end(clip(periods), keys).select(
            *keys, adjusted_start.alias("start"), "end"
        )
    )


def uncovered(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps in each key's periods. The leading gap has a null start, and the trailing gap a null end."""
    gaps_expr = """stack(
        2,
        earlier_end + 1, start - 1, true,
        greatest(earlier_end, `end`) + 1, NULL, next_start IS NULL
    ) AS (start, `end`, applies)"""
    return (
        with_earlier_end(clip(periods), keys)
        .withColumn(
            "next_start",
            F.lead("start").over(Window.partitionBy(*keys).orderBy("start")),
        )
        .selectExpr(*keys, gaps_expr)
        .filter(f"applies AND ({_NON_EMPTY_PERIOD_SQL}) IS NOT FALSE")
        .drop("applies")
    )


def build_holder_timeline(
    periods: DataFrame, group_col: str, holder_col: str
) -> DataFrame:
    """Count distinct ``holders`` per group over time."""
    return build_timeline(
        remove_period_overlaps(periods, [group_col, holder_col]),
        [group_col],
        holders=F.lit(1),
    )


def with_run_start(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run_start``, the first day of the contiguous run containing each period (gaps and islands).

    Overlapping and adjacent periods share a run. Requires at most one period per key and start date.
    """
    start_window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(F.datediff("start", prev_max_end) <= 1, None).otherwise(
        F.col("start")
    )
    return periods.withColumn("run_start", new_run_start).withColumn(
        "run_start",
        F.max("run_start").over(start_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
