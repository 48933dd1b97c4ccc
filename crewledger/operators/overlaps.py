"""Detect overlapping periods of different holders within a group, such as employees on a position.

A naive self-join compares every pair of periods in a group. These operators use a sweep line instead, scanning
each group once in date order. Hot groups are salted, and each salt bucket receives a summary of the whole group
with at most two rows per calendar day.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.functions.bitsets import block_of, lowest_member, mask_of
from crewledger.functions.conditions import all_not_null, holds
from crewledger.operators.joins import semi_join, lookup_join
from crewledger.operators.ordered import top_n_per_group
from crewledger.operators.rows import stack
from crewledger.operators.skew import HotKeys
from crewledger.operators.timelines import clip, build_holder_timeline
from crewledger.sources.scratch import checkpointed


def claim(day_col: str, holder_col: str) -> Column:
    """Build a ``(day, holder)`` struct that sorts by the claim's end date, or null if either input is null."""
    return F.when(
        all_not_null(day_col, holder_col),
        F.expr(f"struct(`{day_col}` AS day, {holder_col} AS holder)"),
    )


def runner_up_end_date(claim_col: str, leader_col: str) -> Column:
    """Return the earlier end date of a claim and the leader (the latest-ending claim so far) if their holders differ.

    The running maximum of this value is the latest end date among all holders other than the leader's.
    """
    return F.expr(
        f"if({claim_col}.holder <> {leader_col}.holder, least({claim_col}.day, {leader_col}.day), NULL)"
    )


def other_holders_max_end_date(
    holder_col: str, leader_col: str, runner_up_col: str
) -> Column:
    """Return the latest end date among all other holders, or null if the holder is null."""
    return F.expr(
        f"CASE {leader_col}.holder = {holder_col} WHEN true THEN {runner_up_col} WHEN false THEN {leader_col}.day END"
    )


def flag_overlaps(
    periods: DataFrame, hot_keys: HotKeys, holder_col: str, id_col: str = "row_id"
) -> DataFrame:
    """Deduplicate periods by ``id_col`` and add an ``is_overlap`` flag.

    A period is flagged if another holder's period starts on or before its end and ends on or after its start.
    The same predicate applies to reversed periods. A null group, holder or date never matches. Rows with the same
    ID must be exact duplicates. The result stays partitioned by ``hot_keys.piece_keys`` for downstream reuse.

    Of the periods started by a given day, only two matter: the one that ends last, and the one that ends last among
    all other holders. Both are running maxima, evaluated when the sweep reaches each period's end date.
    """
    hot_periods = hot_keys.without_hot_copies(periods.filter(hot_keys.is_hot))
    if hot_keys.pieces:
        # Checkpoint because both the summary and the sweep read these rows, and filtering them requires a full scan.
        hot_periods = checkpointed(hot_periods)
    is_comparable = all_not_null(*hot_keys.keys, holder_col, "start", "end")
    max_ends = (
        hot_periods.filter(is_comparable)
        .groupBy(*hot_keys.keys, "start", holder_col)
        .agg(F.max("end").alias("end"))
    )
    hot_summary = top_n_per_group(
        max_ends, [*hot_keys.keys, "start"], [F.desc("end"), holder_col], 2
    ).drop("place")
    salted = hot_keys.gather(
        stack([periods.filter(~hot_keys.is_hot), hot_periods]), id_col, hot_summary
    )

    sweep_window = Window.partitionBy(*hot_keys.piece_keys).orderBy(
        "_day", "_closes", id_col
    )
    preceding_window = sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    end_event_id = F.when(F.col("_closes"), F.col(id_col))
    is_first_end_event = end_event_id.isNotNull() & ~end_event_id.eqNullSafe(
        F.lag(end_event_id).over(sweep_window)
    )
    has_overlap = other_holders_max_end_date(
        holder_col, "_leader", "_runner_up"
    ) >= F.col("start")
    return (
        salted.select("*", _explode_endpoints())
        .withColumn(
            "_claim",
            F.when(is_comparable & ~F.col("_closes"), claim("end", holder_col)),
        )
        .withColumns(
            {
                "_leader": F.max("_claim").over(preceding_window),
                "_is_answer": is_first_end_event,
            }
        )
        .withColumn(
            "_runner_up",
            F.max(runner_up_end_date("_claim", "_leader")).over(preceding_window),
        )
        .filter("_is_answer")
        .select(*salted.columns, holds(has_overlap).alias("is_overlap"))
    )


def count_overlaps(
    periods: DataFrame, hot_keys: HotKeys, holder_col: str, id_col: str = "row_id"
) -> DataFrame:
    """Count each non-empty period's ``overlaps`` with other holders' periods in the same group.

    The count is the number of periods started by its end, minus those ended before its start. The holder's own
    periods are counted the same way and subtracted. Requires at most one period per holder, group and start date.
    """
    endpoints = clip(periods).select(
        id_col, *hot_keys.keys, holder_col, _explode_endpoints()
    )
    daily_totals = (
        endpoints.filter(hot_keys.is_hot)
        .groupBy(*hot_keys.keys, "_day", "_closes")
        .agg(F.count("*").alias("_weight"))
    )
    weighted = endpoints.withColumn("_weight", (~hot_keys.is_hot).cast("bigint"))
    # Double the size estimate: ``hot_keys`` counted periods, and each period has two endpoints.
    salted = replace(hot_keys, size=2 * hot_keys.size).gather(
        weighted, holder_col, daily_totals
    )

    def signed_running_count(weight_expr: str, *keys: str) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy("_day", "_closes")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        started_count = F.expr(f"sum(if(_closes, 0, {weight_expr}))").over(
            running_window
        )
        ended_count = F.expr(f"sum(if(_closes, {weight_expr}, 0))").over(running_window)
        return F.when(F.col("_closes"), started_count).otherwise(-ended_count)

    return (
        salted.withColumn(
            "_anyone", signed_running_count("_weight", *hot_keys.piece_keys)
        )
        .filter(F.isnotnull(id_col))
        .withColumn("_own", signed_running_count("1", *hot_keys.piece_keys, holder_col))
        .groupBy(id_col, *hot_keys.piece_keys, holder_col)
        .agg(F.expr("sum(_anyone - _own)").alias("overlaps"))
        .drop(hot_keys.column)
    )


def count_shared_days(
    targets: DataFrame,
    periods: DataFrame,
    group_col: str,
    holder_col: str,
    id_col: str = "row_id",
) -> DataFrame:
    """Count the days that each non-empty period in ``targets`` shares with other holders' periods.

    Returns ``shared_days`` and the ``first_shared`` date. A day is shared if it is covered by multiple holders, or by
    one other than the target's. Days are encoded as bitmasks in blocks of about two months, which also partitions
    hot groups by time. Clip open-ended periods first, because each period expands to one row per block.
    """
    holder_counts = build_holder_timeline(
        semi_join(periods, targets, [group_col]), group_col, holder_col
    )
    group_masks = (
        _build_day_bitmasks(holder_counts.filter("holders > 0"))
        .groupBy(group_col, "block")
        .agg(
            F.expr("bit_or(mask) AS anyone"),
            F.expr("bit_or(if(holders > 1, mask, 0)) AS several"),
        )
    )
    holder_blocks = _build_day_bitmasks(
        semi_join(periods, targets, [group_col, holder_col])
    )
    holder_masks = holder_blocks.groupBy(group_col, holder_col, "block").agg(
        F.bit_or("mask").alias("own")
    )
    blocks = lookup_join(
        lookup_join(_build_day_bitmasks(targets), group_masks, [group_col, "block"]),
        holder_masks,
        [group_col, holder_col, "block"],
    )
    return (
        blocks.fillna(0, ["anyone", "several", "own"])
        .withColumn("shared", F.expr("mask & (several | (anyone & ~own))"))
        .groupBy(id_col)
        .agg(
            F.sum(F.bit_count("shared")).alias("shared_days"),
            F.date_from_unix_date(
                F.min(lowest_member(F.col("shared"), F.col("block")))
            ).alias("first_shared"),
        )
    )


def _explode_endpoints() -> Column:
    """Explode each period into a start and an end event, dated by ``_day``, with ``_closes`` true for the end."""
    return F.expr(
        "inline(array(struct(start AS _day, false AS _closes), struct(`end` AS _day, true AS _closes)))"
    )


def _build_day_bitmasks(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``block`` of days it spans, with the covered days as a bit ``mask``."""
    start_day = F.unix_date("start")
    end_day = F.unix_date("end")
    blocks = clip(periods).withColumn(
        "block", F.explode(F.sequence(block_of(start_day), block_of(end_day)))
    )
    return blocks.withColumn("mask", mask_of(start_day, end_day, F.col("block")))
