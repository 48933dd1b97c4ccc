import random
from collections import Counter, namedtuple
from datetime import date, timedelta

from pyspark.sql import functions as F

from crewledger.operators.overlaps import (
    count_overlaps,
    count_shared_days,
    flag_overlaps,
)
from crewledger.operators.skew import HotKeys
from crewledger.operators.timelines import build_holder_timeline, build_timeline
from tests.support.results import as_multiset

Period = namedtuple("Period", "row_id seat person start end")


def random_periods(seed, size=300, nulls=False):
    """Generate short periods around the Unix epoch, where day numbers change sign. Some end before they start."""
    rng = random.Random(seed)
    periods = {}
    for row_id in range(size):
        start = date(1969, 8, 1) + timedelta(rng.randrange(330))
        end = start + timedelta(
            rng.choice([-3, -1, 0, 1, 2, 6, 9, 70 * (row_id % 20 == 0)])
        )
        fields = [
            rng.choice(["pool", rng.choice("abcdefgh")]),
            rng.choice("xxyz"),
            start,
            end,
        ]
        if nulls and rng.random() < 0.15:
            fields[rng.randrange(4)] = None
        periods[tuple(fields[:3])] = Period(row_id, *fields)
    return list(periods.values())


def make_periods_df(spark, periods):
    return spark.createDataFrame(
        periods, "row_id int, seat string, person string, start date, end date"
    )


def days_of(period):
    return {
        period.start + timedelta(offset)
        for offset in range((period.end - period.start).days + 1)
    }


def find_conflicting_periods(period, periods):
    return [
        other
        for other in periods
        if None not in (*period, *other)
        and (other.seat == period.seat and other.person != period.person)
        and (other.start <= period.end and other.end >= period.start)
    ]


def test_overlap_flags_match_pairwise_comparison(either_spark):
    periods = random_periods(1, nulls=True)
    df = make_periods_df(either_spark, periods + periods[::3] + periods[:1] * 100)
    flagged_df = flag_overlaps(df, HotKeys.of(df, ["seat"]), "person")
    assert as_multiset(flagged_df.select("row_id", "is_overlap")) == as_multiset(
        (p.row_id, bool(find_conflicting_periods(p, periods))) for p in periods
    )


def test_longer_period_of_same_person_does_not_mask_overlap_with_another_person(
    either_spark,
):
    spans = [("x", 1, 28), ("y", 2, 10), ("x", 10, 11), ("x", 11, 12)]
    periods = [
        (row_id, "s", person, date(2025, 1, start), date(2025, 1, end))
        for row_id, (person, start, end) in enumerate(spans)
    ]
    df = make_periods_df(either_spark, periods)
    flagged_df = flag_overlaps(df, HotKeys.of(df, ["seat"]), "person").orderBy("row_id")
    assert [row.is_overlap for row in flagged_df.collect()] == [True, True, True, False]


def test_overlap_counts_match_pairwise_comparison(either_spark):
    periods = random_periods(2)
    valid_periods = [period for period in periods if days_of(period)]
    df = make_periods_df(either_spark, periods)
    counts_df = count_overlaps(df, HotKeys.of(df, ["seat"]), "person")
    assert as_multiset(counts_df.select("row_id", "overlaps")) == as_multiset(
        (p.row_id, len(find_conflicting_periods(p, valid_periods)))
        for p in valid_periods
    )


def test_shared_days_match_set_intersection(spark):
    visits = random_periods(3, 120)
    periods = random_periods(4)
    shared_days = {
        visit.row_id: days_of(visit)
        & set().union(*map(days_of, find_conflicting_periods(visit, periods)))
        for visit in visits
        if days_of(visit)
    }
    actual_df = count_shared_days(
        make_periods_df(spark, visits),
        make_periods_df(spark, periods),
        "seat",
        "person",
    )
    assert as_multiset(actual_df) == as_multiset(
        (row_id, len(days), min(days, default=None))
        for row_id, days in shared_days.items()
    )


def test_timelines_match_daily_counts(spark):
    periods = random_periods(5)
    daily_occupancy = [
        (period.seat, day, period.person)
        for period in periods
        for day in days_of(period)
    ]

    def expand_to_days(timeline_df):
        return {
            (row.seat, day): row[-1]
            for row in timeline_df.collect()
            for day in days_of(row)
            if row[-1]
        }

    df = make_periods_df(spark, periods)
    assert expand_to_days(build_timeline(df, ["seat"], booked=F.lit(1))) == Counter(
        entry[:2] for entry in daily_occupancy
    )
    assert expand_to_days(build_holder_timeline(df, "seat", "person")) == Counter(
        entry[:2] for entry in set(daily_occupancy)
    )
