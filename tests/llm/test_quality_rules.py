import random
import re
from collections import Counter

import duckdb
import pytest

from crewledger.jobs import load_reference_sql
from crewledger.llm import quality_rules as rules
from crewledger.llm.queries import quality_ledger
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, prose, with_clashing_columns
from tests.support.results import as_multiset, values

RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(rules.RULES)}
FAILING_TEXTS = {
    "too_few_words": prose(1, 19),
    "repeated_passages": f"{prose(2, 16)} {prose(3, 68)} {prose(2, 16)}",
    "repeated_lines": "\n".join([prose(4, 100), *["read more"] * 4]),
    "symbols": prose(5).replace(" ", "# ", 9),
    "few_letters": prose(6).replace(" ", " 0123456789 "),
    "capitals": prose(7).upper(),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(prose(seed, 2).replace(" ", "") for seed in range(30)),
    "broken_characters": prose(8).replace(" ", "\ufffd ", 10),
    "bullet_lines": "\n".join(f"- {prose(seed, 5)}" for seed in range(10)),
    "ellipsis_lines": "...\n".join(prose(seed, 9) for seed in range(3)),
    "echoed_words": " ".join(f"{word} {word}" for word in prose(9).split()),
}


@pytest.fixture(scope="module")
def entries(spark):
    return rules.compute_quality_metrics(
        make_docs_df(
            spark, enumerate([*FAILING_TEXTS.values(), prose(0), prose(10, 10).upper()])
        )
    ).checkpoint()


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_duplicate_and_long_rows(spark):
    rng = random.Random(1)
    noisy_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<|> ", "\r\n"], k=length))
        for length in range(0, 240, 3)
    ]
    long_texts = [
        f"{prose(1, 60_000)}\n{prose(1, 500)}",
        "same " * 60_000,
        "line\n" * 30_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *noisy_texts, *long_texts, "a " * 8, "a " * 9]),
        (3, "one"),
        (None, "no id"),
    ]
    metrics_df = rules.compute_quality_metrics(
        with_clashing_columns(
            make_docs_df(spark, rows), "measured", "n_words", "failure_bits"
        )
    )
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert as_multiset(actual_df) == as_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(entries):
    bitmasks = [row.failure_bits for row in entries.orderBy("doc_id").collect()]
    assert bitmasks == [
        *(RULE_BITS[name] for name in FAILING_TEXTS),
        0,
        RULE_BITS["too_few_words"] | RULE_BITS["capitals"],
    ]


def test_policies_depend_only_on_failure_bits(entries):
    def get_passing_ids(policy):
        return values(
            rules.apply_policy(entries.select("doc_id", "failure_bits"), policy).filter(
                "kept"
            ),
            "doc_id",
        )

    assert get_passing_ids(rules.BASE_POLICY) == list(range(2, 13))
    assert get_passing_ids(rules.PROSE_POLICY) == [9, 10, 12]
    assert get_passing_ids(rules.WEB_POLICY) == [12]


def test_ablations_report_impact_of_toggling_each_rule(entries):
    report = {row.rule: row for row in rules.compute_ablations(entries).collect()}
    capitals = report["capitals"]
    bullets = report["bullet_lines"]
    assert capitals.in_policy and (
        capitals.failed_docs,
        capitals.docs_at_stake,
        capitals.words_at_stake,
    ) == (2, 1, 80)
    assert (capitals.always_with, capitals.ever_with) == (
        RULE_BITS["capitals"],
        RULE_BITS["capitals"] | RULE_BITS["too_few_words"],
    )
    assert (bullets.in_policy, bullets.docs_at_stake, bullets.words_at_stake) == (
        False,
        1,
        60,
    )


def test_filter_preserves_columns_and_ablations_handle_empty_input(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (2, None),
        (3, FAILING_TEXTS["symbols"]),
    ]
    filtered_df = rules.filter_by_policy(
        with_clashing_columns(make_docs_df(spark, rows), "kept")
    )
    assert as_multiset(filtered_df) == as_multiset(
        (*row, "theirs", "theirs") for row in rows[:3]
    )
    assert (
        rules.compute_ablations(
            rules.compute_quality_metrics(make_docs_df(spark, []))
        ).collect()
        == []
    )


def test_job_matches_reference_sql_without_python_udfs_or_shuffles(spark, samples):
    ledger_df = quality_ledger(spark, str(samples / "sf0.001"))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{samples / 'sf0.001' / 'documents.parquet'}'"
        )
        expected = connection.sql(load_reference_sql(quality_ledger))
        assert (ledger_df.columns, as_multiset(ledger_df)) == (
            expected.columns,
            as_multiset(expected.fetchall()),
        )
    assert not re.search(
        "Exchange|Python|Arrow",
        ledger_df._jdf.queryExecution().executedPlan().toString(),
    )
