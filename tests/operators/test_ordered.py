import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crewledger.operators.ordered import OrderedGroups
from crewledger.operators.skew import HotKeys
from tests.support.results import as_multiset


@pytest.mark.parametrize(
    ("keys", "measured"), [(["key"], True), (["key"], False), ([], False)]
)
def test_ordered_groups_match_native_window_functions(either_spark, keys, measured):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{sort_key % 40}"]),
            sort_key,
            rng.choice([None, None, rng.randrange(500)]),
        )
        for sort_key in rng.sample(range(1000), 300)
    ]
    df = either_spark.createDataFrame(rows, "key string, turn int, value int")

    groups = OrderedGroups.of(
        df, keys, ["turn"], HotKeys.of(df, keys) if measured else None
    )
    actual = (
        groups.number("place")
        .previous("before", "value")
        .following("after", "value")
        .earlier_max("most", "value")
    )

    window_spec = Window.partitionBy(*keys).orderBy("turn")
    expected_df = df.select(
        "*",
        F.row_number().over(window_spec),
        F.lag(F.struct("value")).over(window_spec),
        F.lead(F.struct("value")).over(window_spec),
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert as_multiset(actual.rows) == as_multiset(expected_df)
