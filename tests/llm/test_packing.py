import zlib
from itertools import groupby

import numpy as np
import pytest

from crewledger.llm.packing import pack_documents, assemble_sequences
from crewledger.llm.queries import WORD_TOKENIZER, packed_pieces
from crewledger.llm.tokenizer import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    reference_encode,
    prose,
    sample_texts,
    with_clashing_columns,
)
from tests.support.results import as_multiset


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def reassemble_documents(pieces):
    """Rebuild ``(doc_id, token_ids)`` for each document from pieces sorted by sequence id and offset."""
    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (documents[-1][0], len(documents[-1][1]))
        documents[-1][1].extend(unpack_token_ids(piece.ids))
    return documents


def test_packs_edge_case_duplicate_and_long_rows_without_gaps(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, prose(1, 5000)),
        (21, " ".join(["a"] * 15)),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows, 3), "partition", "place", "ids", "start"
    )
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), end_id=1, sequence_length=16
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    assert as_multiset(reassemble_documents(pieces)) == as_multiset(
        (doc_id, [*reference_encode(WORD_TOKENIZER, text), 1]) for doc_id, text in rows
    )
    global_offsets = np.cumsum([0, *(piece.length for piece in pieces)])
    assert [(piece.sequence_id, piece.offset) for piece in pieces] == [
        divmod(offset, 16) for offset in global_offsets[:-1]
    ]
    assert all(
        0 < piece.length == len(piece.ids) // 4 <= 16 - piece.offset for piece in pieces
    )

    sequences = (
        assemble_sequences(packed_df, pad_id=7, sequence_length=16)
        .orderBy("sequence_id")
        .collect()
    )
    token_ids = unpack_token_ids(b"".join(piece.ids for piece in pieces))
    assert unpack_token_ids(
        b"".join(sequence.ids for sequence in sequences)
    ) == token_ids + [7] * (-len(token_ids) % 16)
    assert [
        [tuple(boundary) for boundary in sequence.boundaries] for sequence in sequences
    ] == [
        [
            (piece.offset, piece.doc_id, piece.start, piece.length)
            for piece in sequence_pieces
        ]
        for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id)
    ]


def test_handles_empty_input_and_rejects_zero_sequence_length(spark):
    assert (
        pack_documents(
            make_docs_df(spark, []), get_tokenizer_path(WORD_TOKENIZER), end_id=1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="sequence_length"):
        pack_documents(
            make_docs_df(spark, []),
            get_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
            sequence_length=0,
        )


def test_job_checksums_each_token_exactly_once(spark, samples):
    tokens_by_doc = {
        doc_id: [*reference_encode(WORD_TOKENIZER, text), 1]
        for doc_id, text in sample_texts(samples).items()
    }
    pieces = packed_pieces(spark, str(samples / "sf0.001")).collect()
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert {piece.sequence_id for piece in pieces} == set(
        range(-(-total_tokens // 2048))
    )
