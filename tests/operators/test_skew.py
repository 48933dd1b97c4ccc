"""Tests for skew handling: partitions must stay balanced when one key holds a third of the rows."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from crewledger.operators.joins import fan_out_join, lookup_join
from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.overlaps import flag_overlaps
from crewledger.operators.skew import MIN_ROWS_SETTING, HotKeys
from crewledger.operators.timelines import build_holder_timeline

ROWS = 30_000


@pytest.fixture(scope="module")
def periods(spark):
    session = spark.newSession()
    for key, value in {
        MIN_ROWS_SETTING: "500",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(key, value)
    return session.range(ROWS, numPartitions=8).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 'pool', string(id % 2000)) AS seat",
        "id % 701 AS person",
        "date_add(DATE '2024-01-01', int(id % 365)) AS start",
        "DATE '9999-12-31' AS `end`",
    )


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_detects_only_the_hot_key(periods):
    hot_keys = HotKeys.of(periods, ["seat"])
    assert periods.filter(hot_keys.is_hot).select("seat").distinct().collect() == [
        ("pool",)
    ]
    assert HotKeys.of(periods, ["person"]).pieces == {}


def test_detects_null_as_hot_key(periods):
    null_key_df = periods.withColumn("seat", F.nullif("seat", F.lit("pool")))
    assert (
        null_key_df.filter(HotKeys.of(null_key_df, ["seat"]).is_hot).count()
        == ROWS // 3
    )


def test_flag_overlaps_partitions_are_balanced(periods):
    assert max_partition_fraction(periods.repartition("seat")) > 0.33
    assert (
        max_partition_fraction(
            flag_overlaps(periods, HotKeys.of(periods, ["seat"]), "person").filter(
                "is_overlap"
            )
        )
        < 0.15
    )


def test_ordered_groups_partitions_are_balanced(periods):
    groups = OrderedGroups.of(
        periods, ["seat"], ["row_id"], HotKeys.of(periods, ["seat"])
    )
    assert (
        max_partition_fraction(groups.number("place").rows.filter("place > 0")) < 0.15
    )


def test_chained_transformations_shuffle_unskewed_keys_once(periods):
    unskewed_df = periods.filter("seat <> 'pool'")
    timeline_df = HotKeys.of(unskewed_df, ["seat"]).per_key(
        unskewed_df, lambda df: build_holder_timeline(df, "seat", "person")
    )
    with redirect_stdout(StringIO()) as plan:
        timeline_df.explain()
    assert plan.getvalue().count("Exchange") == 1


def test_aqe_splits_skewed_lookup_join_against_aggregated_table(periods):
    joined_df = lookup_join(periods, periods.groupBy("seat").count(), ["seat"], "inner")
    # Spark measures skew in compressed bytes, so the shuffled rows must include more than the join key.
    assert max_partition_fraction(joined_df.filter("row_id + count > 0")) < 0.15


def test_fan_out_join_output_partitions_are_balanced(periods):
    left_df = periods.filter("seat <> 'pool' OR row_id < 1200").select("row_id", "seat")
    right_df = periods.filter("row_id < 900").selectExpr("row_id AS other_id", "seat")
    join_hot_keys = HotKeys.of_join(left_df, right_df, ["seat"])
    assert (
        max_partition_fraction(
            fan_out_join(
                left_df, right_df, join_hot_keys, row_id="row_id", other_id="other_id"
            )
        )
        < 0.15
    )
