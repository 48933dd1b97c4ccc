import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from crewledger.llm import columns
from crewledger.llm.line_templates import drop_recurring_lines, find_recurring_templates
from crewledger.llm.queries import documents_without_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset

FOOTER = "Thanks for reading our pages."


def words_of(line):
    return tuple(re.findall(r"\S+", line, re.ASCII))


def tokens_of(line):
    tokens = words_of(line)
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    return tuple(masked if re.search("[^<*>]", "".join(masked)) else tokens)


def is_long(tokens):
    return len(tokens) >= 6 or len(" ".join(tokens).encode()) >= 40


def template_branches(pattern, support):
    tail = tuple(enumerate(pattern[2:]))
    min_fields = max(1, (len(tail) + 1) // 2)
    segments = {
        2**n: segment
        for n in range(8)
        if (segment := tail[len(tail) * n // 8 : len(tail) * (n + 1) // 8])
    }
    branches = []
    for subset in (
        subset for size in range(1, 9) for subset in combinations(segments, size)
    ):
        fields = sum((segments[bit] for bit in subset), ())
        if len(fields) - len(segments[subset[-1]]) < min_fields <= len(fields):
            branches.append((sum(subset), fields))
    frequent = tuple(
        sorted(
            (field for field in tail if support[field] >= 5),
            key=lambda field: (support[field], field),
        )
    )
    return (
        [*branches, (-1, frequent[-min_fields:]), (-2, frequent[:min_fields])]
        if len(frequent) >= min_fields
        else []
    )


def reference_clean(texts):
    """Remove recurring lines in pure Python, using the default parse tree settings."""
    texts_by_pattern, leaves, recurring = defaultdict(set), defaultdict(set), set()
    for text in texts.values():
        for pattern in filter(None, map(tokens_of, text.split("\n"))):
            texts_by_pattern[pattern].add(text)
            leaves[len(pattern), pattern[:2]].add(pattern)
    for patterns in leaves.values():
        support = Counter(
            field for pattern in patterns for field in enumerate(pattern[2:])
        )
        constant_fields = {
            field
            for field, count in support.items()
            if count >= max(5, len(patterns) / 4)
        }
        main_cluster = {
            pattern
            for pattern in patterns
            if 0
            < len(pattern) - 2
            <= 2 * len(constant_fields & set(enumerate(pattern[2:])))
        }
        branches = {
            pattern: template_branches(pattern, support) if len(patterns) >= 5 else []
            for pattern in patterns
        }
        branch_sizes, other_clusters = Counter(
            branch for pattern in patterns for branch in branches[pattern]
        ), defaultdict(set)
        for pattern in patterns - main_cluster:
            candidates = [
                (branch_sizes[branch], branch)
                for branch in branches[pattern]
                if branch_sizes[branch] >= 5
            ]
            other_clusters[max(candidates, default=pattern)].add(pattern)
        for cluster in [main_cluster, *other_clusters.values()]:
            has_long_line = any(
                is_long([token for token in pattern if token != "<*>"])
                for pattern in cluster
            )
            if len(
                set().union(*(texts_by_pattern[pattern] for pattern in cluster))
            ) >= (2 if has_long_line else 5):
                recurring |= cluster
    verbatim_counts = Counter(
        words
        for text in set(texts.values())
        for words in set(map(words_of, text.split("\n")))
    )

    def should_keep(line):
        return tokens_of(line) not in recurring and not (
            verbatim_counts[words_of(line)] > 1 and is_long(words_of(line))
        )

    return {
        doc_id: "\n".join(filter(should_keep, text.split("\n")))
        for doc_id, text in texts.items()
    }


def test_masks_variable_fields_and_keeps_prose_with_same_prefix(spark):
    # Names and addresses are synthetic.
    bylines = [
        f"Posted by {prose(doc_id, 1)} on 2025-01-{doc_id + 1:02d} in the forum"
        for doc_id in range(6)
    ]
    contacts = [
        f"\tWrite  to user{doc_id}@example.com or see https://example.com/{'x' * doc_id}\r"
        for doc_id in range(6)
    ]
    bodies = [
        f"{prose(doc_id, 12)}\n\n{doc_id} 17 4.5\n"
        + "Seen in four documents only." * (doc_id < 4)
        for doc_id in range(6)
    ]
    rows = [
        (doc_id, f"{bylines[doc_id]}\n{bodies[doc_id]}\n{contacts[doc_id]}\n{FOOTER}")
        for doc_id in range(6)
    ]
    same_prefix_line = "Posted by hand, that letter arrived a century"

    docs = make_docs_df(spark, [*rows, (6, same_prefix_line)])
    cleaned = drop_recurring_lines(docs, count_as="dropped")
    assert as_multiset(cleaned) == as_multiset(
        [
            *((doc_id, body, 3) for doc_id, body in enumerate(bodies)),
            (6, same_prefix_line, 0),
        ]
    )
    templates = ["Posted by <*> on <*> in the forum", "Write to <*> or see <*>", FOOTER]
    assert as_multiset(find_recurring_templates(docs)) == as_multiset(
        (template, 6, 6) for template in templates
    )


def test_drops_long_lines_shared_by_two_documents_but_keeps_short_or_similar_lines(
    spark,
):
    shared_lines = [
        prose("paragraph", 51),
        "one two three four five six",
        "日本語の長い一行" * 3,
        "Total 10 20 30 40 50",
    ]
    bodies = [
        f"Good night.\nSum {i} 2 3 4 5 6\n{prose('similar', 20)} {'x' * i}"
        for i in (1, 2)
    ]
    texts = [
        "\n".join([*shared_lines, f"This copy was printed on day {doc_id}", body])
        for doc_id, body in enumerate(bodies)
    ]
    docs = make_docs_df(spark, enumerate(texts))
    assert as_multiset(drop_recurring_lines(docs)) == as_multiset(enumerate(bodies))
    assert as_multiset(drop_recurring_lines(docs, keep_first=True)) == as_multiset(
        [(0, texts[0]), (1, bodies[1])]
    )
    assert as_multiset(
        find_recurring_templates(docs).select("documents", "lines")
    ) == as_multiset([(2, 2)] * 5)


def test_matches_reference_on_random_lines_with_broadcast_disabled(
    splitting_spark, monkeypatch
):
    monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(6)

    def generate_line():
        tail = rng.choices(
            ["p", "q", "r", "s", "t", "u", "v7", prose(rng.random(), 1)],
            k=rng.randint(0, 4),
        )
        return " ".join([*rng.choices("abc", k=rng.choice([0, 1, 2, 2, 2, 2])), *tail])

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(8)) for doc_id in range(150)
    }
    expected = reference_clean(texts)
    assert (
        dict(
            drop_recurring_lines(make_docs_df(splitting_spark, texts.items())).collect()
        )
        == expected
        != texts
    )


def test_finds_templates_among_many_unrelated_lines_in_same_leaf(spark):
    templates = [
        "This page was last edited by {} from the main office",
        "This page {} belongs to our archive of {} notes",
    ]
    bodies = {
        doc_id: f"This page {prose(doc_id, 8 + doc_id % 2)}" for doc_id in range(400)
    }
    boilerplate = {
        doc_id: templates[doc_id % 2].format(*prose(-doc_id, 2).split())
        for doc_id in range(12)
    }
    docs = make_docs_df(
        spark,
        [
            (
                doc_id,
                f"{body}\n{boilerplate[doc_id]}" if doc_id in boilerplate else body,
            )
            for doc_id, body in bodies.items()
        ],
    )
    assert dict(drop_recurring_lines(docs).collect()) == bodies
    assert as_multiset(find_recurring_templates(docs)) == as_multiset(
        (template.format("<*>", "<*>"), 6, 6) for template in templates
    )


def test_finds_short_templates_and_scattered_variables_in_large_leaf(spark):
    # The names are synthetic.
    template_counts = {
        "Posted by {} on 2025-01-02": 1000,
        "Written by {} on 2025-01-02": 5,
        "This page by {} was edited by {} and approved by {}": 1000,
        "This note by {} was edited by {} and approved by {}": 5,
        "Crew list " + " ".join(f"{role}: {{}}" for role in "abcdefghij"): 5,
    }
    boilerplate, unrelated = [], []
    for template, count in template_counts.items():
        words = template.split()
        boilerplate += [
            template.format(*(prose((i, n), 2).replace(" ", "-") for n in range(10)))
            for i in range(count)
        ]
        unrelated += [
            " ".join([*words[:2], prose((template, i), len(words) - 2)])
            for i in range(4001)
        ]
    docs = make_docs_df(spark, enumerate([*boilerplate, *unrelated]))
    assert as_multiset(drop_recurring_lines(docs)) == as_multiset(
        enumerate([*[""] * len(boilerplate), *unrelated])
    )
    expected = [
        (re.sub("{}|2025-01-02", "<*>", template), count, count)
        for template, count in template_counts.items()
    ]
    assert as_multiset(find_recurring_templates(docs)) == as_multiset(expected)


def test_matches_reference_on_longer_random_lines_with_same_prefix(spark):
    rng = random.Random(7)
    texts = {
        doc_id: " ".join(["a", "b", *rng.choices("pqrstu", k=rng.randint(6, 9))])
        for doc_id in range(8000)
    }
    expected = reference_clean(texts)
    assert (
        dict(drop_recurring_lines(make_docs_df(spark, texts.items())).collect())
        == expected
        != texts
    )


def test_duplicate_documents_and_repeats_within_a_document_do_not_count_as_recurring(
    spark,
):
    rows = [
        *((doc_id, f"{prose(1)}\n{FOOTER}") for doc_id in range(9)),
        (9, "\n".join(f"step {n} done" for n in range(9))),
    ]
    assert as_multiset(drop_recurring_lines(make_docs_df(spark, rows))) == as_multiset(
        rows
    )


def test_keep_first_handles_edge_case_duplicate_and_long_rows(spark):
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{FOOTER}\nfirst"),
        (20, f"{FOOTER}\nfirst"),
    ]
    long_text = "\n".join(
        [prose(0, 100_000), *(prose(seed, 3) for seed in range(30_000))]
    )
    bodies = [(None, "no id"), (21, "same id"), (21, "other text"), (22, long_text)]
    rows = [
        *unchanged_rows,
        *((doc_id, f"{body}\n{FOOTER}") for doc_id, body in bodies),
        (23, FOOTER),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows), "row", "doc", "dropped")

    cleaned = drop_recurring_lines(docs, keep_first=True)
    assert cleaned.dtypes == docs.dtypes
    assert as_multiset(cleaned) == as_multiset(
        (*row, *["theirs"] * 4) for row in [*unchanged_rows, *bodies, (23, "")]
    )
    assert drop_recurring_lines(make_docs_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data(spark, samples):
    cleaned = documents_without_boilerplate(spark, str(samples / "sf0.01"))
    assert dict(cleaned.select("doc_id", "text").collect()) == reference_clean(
        sample_texts(samples, "sf0.01")
    )
