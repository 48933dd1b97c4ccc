import hashlib
import random
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crewledger.functions import dates, keys, text


@pytest.fixture
def evaluate(spark):
    """Return a function that applies a column expression to each input and returns the results keyed by input."""

    def apply_expression(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return dict(df.select("value", expression("value")).collect())

    return apply_expression


def test_code_uppercases_and_trims_only_spaces(evaluate):
    cases = {
        " emp-1 ": "EMP-1",
        "a b": "A B",
        "\tx": "\tX",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(text.code, cases) == cases


def test_proper_case_capitalises_runs_of_ascii_letters_and_digits(evaluate):
    cases = {
        None: None,
        "": "",
        "---": "---",
        "  bob smith": "Bob Smith",
        "ai/ml": "Ai/Ml",
        "a.b!c?": "A.B!C?",
        "joséa": "JoséA",
        "ÉMILE": "ÉMile",
        " o'VEL-ka": "O'Vel-Ka",
        "2ND  shift\tII": "2nd  Shift\tIi",
    }
    assert evaluate(text.proper_case, cases) == cases


def test_proper_case_matches_reference_on_random_and_very_long_text(evaluate):
    rng = random.Random(0)
    inputs = [
        "".join(rng.choices("aZ9 -éÉßİ岚😀\n", k=rng.randrange(12))) for _ in range(500)
    ] + ["aB-é " * 50_000]
    expected = {
        value: re.sub(
            "[A-Za-z0-9]+", lambda match: match[0].capitalize(), value.strip(" ")
        )
        for value in inputs
    }
    assert evaluate(text.proper_case, inputs) == expected


def test_plain_decimal_rounds_half_away_from_zero_and_rejects_other_formats(evaluate):
    numbers = {
        "0.555": "0.56",
        "-0.555": "-0.56",
        ".25": "0.25",
        " +1. ": "1",
        "9.994": "9.99",
        "." + "3" * 60: "0.33",
    }
    cases = {raw: Decimal(number) for raw, number in numbers.items()}
    cases |= dict.fromkeys(
        ["12.5", "9.995", "50%", "1e0", ".", "", "1,0", "1\n", "9" * 60, None]
    )
    assert evaluate(text.plain_decimal, cases) == cases


def test_matches_term_supports_like_wildcards_without_escaping(evaluate):
    cases = {
        "Senior Planner": True,
        "senior Planner": False,
        "Senor Plan": False,
        None: None,
    }
    assert (
        evaluate(lambda value: text.matches_term(value, "Sen_or%Plan"), cases) == cases
    )
    assert evaluate(lambda value: text.matches_term(value, "a\\"), ["a\\b", "a%"]) == {
        "a\\b": True,
        "a%": False,
    }


def test_name_words_ignore_order_case_and_accents(evaluate):
    assert (
        list(evaluate(text.name_words, ["O'Brién, ANN", "ann obrien"]).values())
        == [["ann", "obrien"]] * 2
    )


def test_date_parsers_accept_only_valid_dates_in_exact_format(evaluate):
    cases = {" 2024-02-29 ": date(2024, 2, 29), "9999-12-31": date(9999, 12, 31)}
    cases |= dict.fromkeys(
        ["2024-02-30", "2025-1-5", "2025-01-05 10:00", "2025-01-05\n", "0000-01-01"]
    )
    cases |= dict.fromkeys(["TBD", "", None])
    assert evaluate(dates.valid_date, cases) == cases

    compact_cases = {
        "20240229": date(2024, 2, 29),
        "20250229": None,
        "2024-2-9": None,
        "2024022": None,
    }
    assert evaluate(dates.compact_date, compact_cases) == compact_cases


def test_sunday_week_counts_from_first_sunday(evaluate):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(2600)]
    assert evaluate(dates.sunday_week, days, "date") == {
        day: int(day.strftime("%U")) for day in days
    }


@pytest.mark.parametrize("grain", dates.GRAINS)
def test_period_start_matches_date_trunc(evaluate, grain):
    days = [date(1998, 12, 20) + timedelta(offset) for offset in range(0, 1500, 5)]
    period_starts = evaluate(
        lambda day: dates.period_start(dates.period_number(day, grain), grain),
        days,
        "date",
    )
    assert period_starts == evaluate(
        lambda day: F.date_trunc(grain, day).cast("date"), days, "date"
    )


def test_surrogate_key_is_null_safe_and_event_key_propagates_nulls(evaluate):
    days = [date(2025, 1, 1), None]
    digests = [
        hashlib.md5(value.encode()).hexdigest() for value in ("É1-2025-01-01", "É1-")
    ]
    assert evaluate(
        lambda day: keys.surrogate_key(F.lit("É1"), day), days, "date"
    ) == dict(zip(days, digests))
    assert evaluate(lambda day: keys.event_key(F.lit("É1"), day), days, "date") == {
        days[0]: digests[0],
        None: None,
    }


def test_weighted_choice_distribution_matches_weights(evaluate):
    choices = list(
        evaluate(
            lambda key: keys.weighted_choice(key, "AAAB", "wave"), map(str, range(4000))
        ).values()
    )
    assert choices.count("A") == pytest.approx(3000, abs=100)


def test_labels_are_zero_padded_but_never_truncated(evaluate):
    assert evaluate(
        lambda number: keys.zero_padded_label("S", number), [7, 12345], "int"
    ) == {7: "S0007", 12345: "S12345"}
