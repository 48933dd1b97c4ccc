import shutil
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewledger.llm import quality_classifier as classifier
from crewledger.llm.queries import quality_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, prose, with_clashing_columns
from tests.support.results import as_multiset

LABELS_SCHEMA = "doc_id bigint, label int"


def spam(seed, words=80):
    return prose(seed, words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [*map(prose, range(60)), *map(spam, range(60, 80))]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(80)]
    return classifier.fit(
        make_docs_df(spark, enumerate(texts)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_knn_vote_is_weighted_by_cosine_similarity_and_includes_ties(model):
    # Any text containing a word projects onto the first axis, so each example's cosine similarity is its first coordinate.
    similarities = np.array([0.9, 0.6, 0.6, 0.5, -0.8])
    model_2d = replace(
        model,
        projection=np.tile([1.0, 0.0], (len(model.projection), 1)),
        examples=np.column_stack([similarities, np.sqrt(1 - similarities**2)]),
        labels=np.array([1, 0, 1, 0, 1.0]),
    )
    votes = [
        replace(model_2d, neighbours=k).vote(pa.array(["word"]))[0]
        for k in (1, 2, 3, 99)
    ]
    assert votes == pytest.approx([1, 1.5 / 2.1, 1.5 / 2.1, 1.5 / 2.6])


def test_scores_full_text_of_edge_case_duplicate_and_long_rows(spark, model):
    spam_with_clean_prefix = f"{prose(1, 2000)} {spam(2, 150_000)}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(99)),
        (20, prose(99)),
        (None, spam(98)),
        (21, spam_with_clean_prefix),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows), "score", "predicted")
    scored_rows = classifier.score(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}

    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert [scores[doc_id] for doc_id in (0, 1, 2, 20, None, 21)] == [
        0.75,
        0.75,
        0.75,
        1,
        0,
        0,
    ]
    expected = [
        (*row, "theirs", "theirs", "theirs") for row in rows if scores[row[0]] >= 0.3
    ]
    assert as_multiset(
        classifier.filter_by_predicted_quality(docs_df, model)
    ) == as_multiset(expected)
    assert classifier.score(make_docs_df(spark, []), model).collect() == []


def test_fit_caps_sample_size_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = with_clashing_columns(
        make_docs_df(
            spark, [*enumerate(map(prose, range(30))), (1, None), (None, "a")]
        ),
        "label",
    )
    noisy_labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)], LABELS_SCHEMA
    )
    assert classifier.fit(docs_df, noisy_labels_df).labels.tolist() == [0.5]
    assert (
        len(
            classifier.fit(
                docs_df, docs_df.selectExpr("doc_id", "1 AS label"), max_examples=12
            ).examples
        )
        == 12
    )

    empty_model = classifier.fit(docs_df, noisy_labels_df.filter("false"))
    assert {row.score for row in classifier.score(docs_df, empty_model).collect()} == {
        0.5
    }


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, samples, tmp_path
):
    labels = pq.read_table(samples / "sf0.01" / "labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    predictions = {
        row.doc_id: row
        for row in quality_scores(spark, str(samples / "sf0.01")).collect()
    }
    assert all(predictions[doc_id].held_out for doc_id in held_out)
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == quality
                    for doc_id in held_out
                    if held_out[doc_id] == quality
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(samples / "sf0.01" / "documents.parquet", tmp_path)
    assert as_multiset(quality_scores(spark, str(tmp_path))) == as_multiset(
        predictions.values()
    )
