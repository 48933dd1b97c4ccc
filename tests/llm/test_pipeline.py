from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from crewledger.llm.queries import WORD_TOKENIZER
from crewledger.sources.scratch import materialise_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_docs_df,
    reference_encode,
    prose,
    with_clashing_columns,
)
from tests.support.results import as_multiset, values

FOOTER = "Thanks for reading our pages."


def low_quality_text(seed):
    """Generate text that passes the quality rules but is labelled as low quality."""
    return prose(seed).replace(" ", "? ")


CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(20, 40)} | {
    40: prose(40, 30_000),
    None: prose("no id"),
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, "buy now " * 50),
    *((doc_id, f"{text}\n{FOOTER}") for doc_id, text in CLEAN_DOCS.items()),
    *((doc_id, low_quality_text(doc_id)) for doc_id in range(50, 70)),
    *((doc_id, f"{CLEAN_DOCS[21]}\n{FOOTER}") for doc_id in (21, 80)),
    (81, replace_words(CLEAN_DOCS[22], [40])),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_docs_df(spark, ROWS).selectExpr(
        "*", "string(NULL) AS lang", "'web' AS source", "bigint(NULL) AS n_chars"
    )
    with_clashing_columns(docs_df, "row", "score", "kept", "ids").write.parquet(
        str(path / "documents.parquet")
    )
    labels_df = docs_df.filter("doc_id BETWEEN 20 AND 69").selectExpr(
        "doc_id", "int(doc_id < 50) AS quality"
    )
    labels_df.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialise_as_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(values(docs_df, "doc_id"))

    clean_ids = [None, 20, 21, *range(21, 41)]
    assert ids_by_stage == [
        [*clean_ids, *range(50, 70), 80, 81],
        [*clean_ids, 80, 81],
        [*clean_ids, 80, 81],
        [None, *range(20, 41)],
    ]
    expected_texts = CLEAN_DOCS | {20: f"{CLEAN_DOCS[20]}\n{FOOTER}"}
    expected = [
        (doc_id, text, len(text), "theirs") for doc_id, text in expected_texts.items()
    ]
    assert as_multiset(
        docs_df.select("doc_id", "text", "n_chars", "score")
    ) == as_multiset(expected)


def test_packed_token_ids_match_clean_documents(spark, folder):
    tokens_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected_texts = CLEAN_DOCS | {20: f"{CLEAN_DOCS[20]}\n{FOOTER}"}
    assert tokens_by_doc == {
        doc_id: [*reference_encode(WORD_TOKENIZER, text), 1]
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{folder}/{name}").filter("false").write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
