import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, line_token_counts
from crewledger.llm.token_counts import (
    BOUNDARY_RULES,
    count_field_tokens,
    count_section_tokens,
    line_sections,
)
from crewledger.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_encode,
    library_tokenizer,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset

SECTIONED_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, length: int>>"


def reference_token_counts(tokenizer_name, text, sections, rule):
    """Return ``(section_no, n_tokens, n_crossing)`` tuples by comparing every token with every section."""
    token_counts = Counter()
    crossing_counts = Counter()
    for token_start, token_end in (
        library_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .offsets
    ):
        overlaps = [
            min(token_end, start + length) - max(token_start, start)
            for _, start, length in sections
        ]
        overlapping_sections = [
            section_no for section_no, overlap in enumerate(overlaps) if overlap > 0
        ] or [None]
        max_overlap_section = (
            overlaps.index(max(overlaps)) if overlapping_sections != [None] else None
        )
        assigned_section = {
            "first": overlapping_sections[0],
            "last": overlapping_sections[-1],
            "largest_overlap": max_overlap_section,
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += len(overlapping_sections) > 1
    return [
        (section_no, count, crossing_counts[section_no])
        for section_no, count in token_counts.items()
    ]


@pytest.mark.parametrize(
    ("name", "rule"),
    [*((BYTE_TOKENIZER, r) for r in BOUNDARY_RULES), (WORD_TOKENIZER, "last")],
)
def test_section_token_counts_match_brute_force(spark, name, rule):
    rng, rows = random.Random(3), []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(prose(seed, 12) for seed in range(20))]
    ):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=25))
        sections = [
            ("s", start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))

    docs_df = spark.createDataFrame(rows, SECTIONED_SCHEMA).coalesce(1)
    counts_df = count_section_tokens(
        docs_df, F.col("parts"), get_tokenizer_path(name), rule=rule
    )
    expected = [
        (doc_id, *count)
        for doc_id, text, sections in rows
        for count in reference_token_counts(name, text, sections, rule)
    ]
    assert as_multiset(
        counts_df.filter("n_tokens > 0").select(
            "doc_id", "section_no", "n_tokens", "n_crossing"
        )
    ) == as_multiset(expected)
    assert any(n_crossing for *_, n_crossing in expected)


def test_sections_are_clipped_to_text_bounds_and_do_not_overlap(spark):
    sections = [
        ("early", -3, 8),
        ("overlapping", 2, 7),
        None,
        ("following", None, 99),
        ("beyond", 50, None),
    ]
    docs_df = spark.createDataFrame(
        [(1, "hello big world", sections), (2, "hello", None), (3, None, [])],
        SECTIONED_SCHEMA,
    )
    counts_df = count_section_tokens(
        docs_df.coalesce(1), F.col("parts"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert as_multiset(
        counts_df.select("doc_id", "section_no", "name", "start", "end", "n_tokens")
    ) == as_multiset(
        [
            (1, 0, "early", 0, 5, 1),
            (1, 1, "overlapping", 5, 9, 1),
            (1, 2, None, 9, 9, 0),
            (1, 3, "following", 9, 15, 1),
            (1, 4, "beyond", 15, 15, 0),
            (2, None, None, None, None, 1),
            (3, None, None, None, None, 0),
        ]
    )


def test_fields_are_encoded_together_and_separators_counted_separately(spark):
    docs_df = make_docs_df(spark, [(1, "big world")]).selectExpr(
        "*", "'Hello' AS title", "string(NULL) AS lead"
    )
    counts_df = count_field_tokens(
        docs_df.coalesce(1),
        ["title", "lead", "text"],
        get_tokenizer_path(BYTE_TOKENIZER),
    )
    assert as_multiset(counts_df.select("name", "n_tokens")) == as_multiset(
        [("title", 1), ("lead", 0), ("text", 2), (None, 2)]
    )


def test_handles_duplicate_rows_long_text_and_empty_input(spark):
    long_text = "\n".join(prose(seed, 4) for seed in range(40_000))
    docs_df = with_clashing_columns(
        make_docs_df(spark, [(1, "a\nb"), (1, "a\nb"), (None, long_text)], 1),
        "sections",
        "name",
    )

    def compute_doc_totals(df):
        counts_df = count_section_tokens(
            df, line_sections(F.col("text")), get_tokenizer_path(BYTE_TOKENIZER)
        )
        return as_multiset(
            counts_df.groupBy("doc_id").agg(F.count("*"), F.sum("n_tokens"))
        )

    assert compute_doc_totals(docs_df) == as_multiset(
        [(1, 4, 6), (None, 40_000, len(reference_encode(BYTE_TOKENIZER, long_text)))]
    )
    assert not compute_doc_totals(make_docs_df(spark, []))
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(
            docs_df, F.col("sections"), get_tokenizer_path(BYTE_TOKENIZER), rule="both"
        )


def test_line_token_counts_sum_to_document_totals(spark, samples):
    counts_df = line_token_counts(spark, str(samples / "sf0.001"))
    totals_df = counts_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("n_tokens"), F.count_if(F.col("name") == "paragraph")
    )
    assert as_multiset(totals_df) == as_multiset(
        (
            doc_id,
            total := len(reference_encode(BYTE_TOKENIZER, text)),
            total,
            text.count("\n"),
        )
        for doc_id, text in sample_texts(samples).items()
    )
