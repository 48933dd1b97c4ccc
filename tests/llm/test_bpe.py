import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm import bpe
from crewledger.llm.batches import counts_to_offsets, to_list_array
from crewledger.llm.prefix_bpe import PrefixEncoder
from crewledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encoded_documents
from crewledger.llm.tokenizer import Tokenizer, get_tokenizer_path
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

BOTH_TOKENIZERS = pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u3000",
        "'s",
        "'LL",
        "<|endoftext|>",
        "Σ",
        "\u0301",
        "the",
        "7",
    ]
)


@cache
def own_tokenizer(name):
    return Tokenizer(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_decode(name, ids):
    return library_tokenizer(name).decode(ids, skip_special_tokens=False)


def reference_bpe_merge(word, merges):
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_prefix_encoder_matches_reference_bpe(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 25:
        if "".join(pair := tuple(rng.choices(tokens[:12], k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    words = [
        "".join(rng.choices("aaabbc", k=length))
        for length in [*range(1, 70), *[7] * 100]
    ]

    encoder = PrefixEncoder(merges)
    ids, offsets = encoder.encode(
        np.array(list("".join(words).encode())),
        counts_to_offsets([len(word) for word in words]),
    )
    actual = [
        [encoder.tokens[token_id] for token_id in word_token_ids]
        for word_token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [reference_bpe_merge(word, merges) for word in words]


@BOTH_TOKENIZERS
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=6)).map("".join), min_size=1, max_size=6
    )
)
def test_ids_and_spans_match_reference_for_arbitrary_text(name, texts):
    assert to_list_array(*own_tokenizer(name).encode(pa.array(texts))).to_pylist() == [
        reference_encode(name, t) for t in texts
    ]
    starts, ends, _ = own_tokenizer(name).spans(pa.array(texts[:1]))
    assert (
        list(zip(starts, ends))
        == library_tokenizer(name).encode(texts[0], add_special_tokens=False).offsets
    )


@BOTH_TOKENIZERS
def test_encoding_matches_reference_across_unicode_range(name):
    chars = [
        chr(code)
        for code in [*range(0x3100), *range(0x3100, 0x110000, 97)]
        if not 0xD800 <= code < 0xE000
    ]
    text = " ".join(f"A{char}b {char} " for char in chars)
    assert own_tokenizer(name).encode(pa.array([text]))[0].tolist() == reference_encode(
        name, text
    )


@BOTH_TOKENIZERS
def test_encodes_and_decodes_edge_case_duplicate_and_long_rows(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (20, prose(1, 150_000)),
        (21, "na" * 30_000),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows), "ids", "decoded")
    expected = [
        (doc_id, ids := reference_encode(name, text), reference_decode(name, ids))
        for doc_id, text in rows
    ]
    assert as_multiset(
        bpe.encode(docs, get_tokenizer_path(name), decoded=True)
    ) == as_multiset(expected)


def test_byte_level_round_trip_preserves_text(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(make_docs_df(spark, enumerate(EDGE_CASE_TEXTS), 1), path), path
    )
    assert as_multiset(decoded) == as_multiset(
        (doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    )
    assert bpe.decode(bpe.encode(make_docs_df(spark, []), path), path).collect() == []


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.encode(docs, get_tokenizer_path(BYTE_TOKENIZER), decoded=True)
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_decode_skips_unknown_ids_and_replaces_incomplete_characters(spark):
    partial_emoji_ids = reference_encode(BYTE_TOKENIZER, "🙂")[:1]
    encoded = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65]), (3, partial_emoji_ids)],
        ["doc_id", "ids"],
    )
    assert as_multiset(
        bpe.decode(encoded.coalesce(1), get_tokenizer_path(BYTE_TOKENIZER))
    ) == as_multiset([(1, ""), (2, "ab"), (3, "\ufffd")])


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="not supported"):
        Tokenizer(json.dumps(spec | {"normalizer": {"type": "NFKD"}}))


def test_job_hashes_token_ids_and_decoded_text(spark, samples):
    def compute_count_and_hashes(ids):
        texts = " ".join(map(str, ids)), reference_decode(WORD_TOKENIZER, ids)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *compute_count_and_hashes(reference_encode(WORD_TOKENIZER, text)))
        for doc_id, text in sample_texts(samples).items()
    ]
    assert as_multiset(
        encoded_documents(spark, str(samples / "sf0.001"))
    ) == as_multiset(expected)
