import random

from pyspark.sql import functions as F

from crewledger.operators.joins import (
    anti_join,
    fan_out_join,
    semi_join,
    salted_left_join,
    as_of_join,
)
from crewledger.operators.skew import HotKeys
from tests.support.results import as_multiset, values


def test_null_safe_matching_is_opt_in_and_duplicate_keys_do_not_fan_out(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "b"), (4, "")], "row_id int, key string"
    )
    right_df = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert values(semi_join(left_df, right_df, ["key"]), "row_id") == [1]
    assert values(
        semi_join(left_df, right_df, ["key"], match_nulls=True), "row_id"
    ) == [1, 2]
    assert values(anti_join(left_df, right_df, ["key"]), "row_id") == [2, 3, 4]


def test_as_of_join_returns_latest_version_on_or_before_lookup_day(either_spark):
    rng = random.Random(4)
    keys = ["hot"] * 8 + [None, *"abcdefgh"]
    lookups = [
        (row_id, rng.choice(keys), rng.choice([None, *range(12)]))
        for row_id in range(200)
    ]
    versions = {
        (rng.choice(keys), rng.randrange(2, 10)): rng.choice([None, value])
        for value in range(40)
    }

    def get_latest_version(key, day):
        candidates = [
            (since, v)
            for (version_key, since), v in versions.items()
            if key and version_key == key and since <= (day or 0)
        ]
        return max(candidates, default=(None, None))

    lookups_df = either_spark.createDataFrame(
        lookups + lookups[:50], "row_id int, key string, day int"
    )
    versions_df = either_spark.createDataFrame(
        [(*composite_key, v) for composite_key, v in versions.items()],
        "key string, since int, v int",
    )
    actual_df = as_of_join(
        lookups_df,
        versions_df,
        HotKeys.of(lookups_df, ["key"]),
        day="day",
        since="since",
    )
    assert as_multiset(actual_df) == as_multiset(
        (*row, *get_latest_version(*row[1:])) for row in lookups
    )


def test_skew_joins_match_plain_left_join(either_spark):
    def make_skewed_df(key_counts, id_col):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return either_spark.createDataFrame(
            list(zip(keys, range(len(keys)))), f"key string, {id_col} int"
        )

    left_df = make_skewed_df(
        {"wide": 40, "deep": 2, "alone": 90, "few": 1, "unmatched": 1, None: 3},
        "row_id",
    )
    right_df = make_skewed_df(
        {"wide": 3, "deep": 50, "few": 2, "unwanted": 70, None: 2}, "other_id"
    )
    expected = as_multiset(left_df.join(right_df, "key", "left"))

    join_hot_keys = HotKeys.of_join(left_df, right_df, ["key"])
    assert (
        as_multiset(
            fan_out_join(
                left_df, right_df, join_hot_keys, row_id="row_id", other_id="other_id"
            )
        )
        == expected
    )
    right_hot_keys = HotKeys.of(right_df.filter(F.isnotnull("key")), ["key"])
    assert (
        as_multiset(
            salted_left_join(
                left_df, right_hot_keys.split(right_df, "other_id"), right_hot_keys
            )
        )
        == expected
    )


def test_skew_joins_preserve_null_key_rows_when_null_is_hot_on_right_side(
    splitting_spark,
):
    left_df = splitting_spark.createDataFrame([(None, 1)], "key string, row_id int")
    right_df = splitting_spark.range(50).selectExpr(
        "string(NULL) AS key", "id AS other_id"
    )
    join_hot_keys = HotKeys.of_join(left_df, right_df, ["key"])
    right_hot_keys = HotKeys.of(right_df, ["key"])
    assert fan_out_join(
        left_df, right_df, join_hot_keys, row_id="row_id", other_id="other_id"
    ).collect() == [(None, 1, None)]
    assert salted_left_join(
        left_df, right_hot_keys.split(right_df, "other_id"), right_hot_keys
    ).collect() == [(None, 1, None)]
