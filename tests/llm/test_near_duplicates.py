import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crewledger.llm import columns
from crewledger.llm.darts import NO_DART, dart_signatures
from crewledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_duplicates,
)
from crewledger.llm.queries import near_duplicate_classes
from crewledger.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_docs_df,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset


def brute_force_clusters(texts):
    """Map each document id to the lowest id in its connected component of near-duplicate pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = text.lower().encode().split()
        shingles[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    clusters = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles.items(), 2
    ):
        overlap = sum(
            min(left_shingles[shingle], right_shingles[shingle])
            for shingle in left_shingles.keys() & right_shingles.keys()
        )
        if 5 * overlap >= 4 * (
            left_shingles.total() + right_shingles.total() - overlap
        ):
            low, high = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def compute_signatures(*weight_vectors, size):
    set_indices, elements = np.nonzero(weights := np.array(weight_vectors))
    return dart_signatures(
        set_indices,
        mix64(elements.astype(np.uint64)),
        weights[set_indices, elements],
        len(weights),
        size,
    )


@pytest.mark.parametrize("elements", [2, 40, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    left_weights, right_weights = np.random.default_rng(elements).exponential(
        1.5, (2, elements)
    )
    left_signature, right_signature = compute_signatures(
        left_weights, right_weights, size=4096
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_signatures_are_complete_and_independent_of_batching():
    weight_vectors = [*np.random.default_rng(0).integers(0, 3, (40, 30)), np.zeros(30)]
    batch_signatures = compute_signatures(*weight_vectors, size=64)
    assert batch_signatures.tolist() == [
        compute_signatures(weights, size=64)[0].tolist() for weights in weight_vectors
    ]
    assert (batch_signatures == NO_DART).sum(axis=1).tolist() == [0] * 40 + [64]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=8, band_size=1)]
)
def test_matches_brute_force_on_chains_dense_clusters_and_shared_footers(
    spark, similarity, monkeypatch
):
    if similarity.band_size == 1:
        monkeypatch.setattr(columns, "MAX_BROADCAST_KEYS", 0)
    rng = random.Random(2)
    footer = prose("footer", 150)
    original = prose("original", 120)
    chain = [
        replace_words(prose("chain", 150), list(range(0, 12 * step, 6)))
        for step in range(12)
    ]
    variants = [
        replace_words(original, rng.sample(range(120), rng.randint(0, 4)), tag)
        for tag in range(70)
    ]
    pages = [f"{prose(seed, rng.randint(10, 60))} {footer}" for seed in range(50)]
    # Near-duplicate pairs whose shared LSH buckets all have a pivot that is similar to neither document.
    duplicate_pairs = [
        f"{prose(seed, 36)} {suffix} {footer}"
        for seed in range(50, 70)
        for suffix in ("a b c", "d e f")
    ]
    texts = dict(
        enumerate(
            rng.sample(
                all_texts := [*chain, *variants, *pages, *duplicate_pairs, footer],
                len(all_texts),
            )
        )
    )

    actual = cluster_duplicates(make_docs_df(spark, texts.items()), similarity)
    expected = brute_force_clusters(texts)
    sizes = Counter(expected.values())
    assert as_multiset(actual) == as_multiset(
        (doc_id, cluster_id, sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in expected.items()
    )


def test_threshold_is_exact_and_shingles_are_weighted_by_frequency(spark):
    # Replacing one word gives a Jaccard similarity of 40/50 with 45 shingles, but only 39/49 with 44.
    texts = [
        prose(1, 49),
        replace_words(prose(1, 49), [20]),
        prose(2, 48),
        replace_words(prose(2, 48), [20]),
        "a " * 50,
        "a " * 200,
    ]
    actual = (
        cluster_duplicates(make_docs_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in actual] == [0, 0, 2, 3, 4, 5]


def test_keeps_one_row_per_cluster_with_edge_case_duplicate_and_long_rows(spark):
    long_text = prose(1, 150_000)
    unique_rows = [
        *enumerate(EDGE_CASE_TEXTS[3:], 3),
        (20, long_text),
        (22, f"{prose(1, 100_000)} {prose(2, 50_000)}"),
    ]
    unique_rows += [(None, "no id at all"), (3, "another text under a used id")]
    duplicate_rows = [
        (1, ""),
        (2, " \n"),
        (3, "one"),
        (30, " ONE\n"),
        (None, "one"),
        (21, replace_words(long_text, [5, 149_000])),
    ]
    docs = with_clashing_columns(
        make_docs_df(spark, [*duplicate_rows, *unique_rows, (0, None)]),
        "row",
        "doc",
        "content",
    )
    assert as_multiset(drop_near_duplicates(docs)) == as_multiset(
        (*row, *["theirs"] * 4) for row in [*unique_rows, (0, None)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_duplicates(make_docs_df(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, samples):
    actual = near_duplicate_classes(spark, str(samples / "sf0.001")).select(
        "doc_id", "class_id"
    )
    assert dict(actual.collect()) == brute_force_clusters(sample_texts(samples))
