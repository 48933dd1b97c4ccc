"""Helpers for building small test corpora. All test texts are synthetic, and some are deliberately corrupted."""

import random
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import tokenizers

from crewledger.llm.tokenizer import get_tokenizer_path

_VOCABULARY = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "ren", "tu", "sé", "vo", "an"], repeat=4)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12345 o'clock,\n\n  isn't it?  ",
    "ΟΔΟΣ İstanbul Straße e\u0301 ﬁn 日本語 🙂👍🏽",
    "no\u00a0 break\u2003 space\u2028 \x85 \x1c\x00 end",
    "a<|endoftext|>b <|endoftext|> <|startoftext|>\n<|ENDOFTEXT|> <|endof",
    "text|> " + "a" * 301 + " " + "ab" * 40,
]


def prose(seed: object, words: int = 80) -> str:
    """Generate seeded random text that shares no long n-gram with text from another seed."""
    return " ".join(random.Random(str(seed)).choices(_VOCABULARY, k=words))


def replace_words(text: str, positions: list[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{tag}x{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_docs_df(spark, rows, num_partitions: int = 2):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(docs, *column_names: str):
    """Add string columns whose names collide with the columns an operator creates."""
    return docs.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*column_names, "odd. name"))
    )


def sample_texts(samples_dir, scale: str = "sf0.001") -> dict[int, str]:
    table = pq.read_table(samples_dir / scale / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def reference_encode(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
