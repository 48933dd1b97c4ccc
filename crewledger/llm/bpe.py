"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Rows are processed independently, with no shuffle. Duplicate rows and null ids are preserved, empty input gives empty
output, and other columns are dropped. Null text is treated as empty and produces no token ids. Text is never
truncated, and the time to encode a word depends only on its length. See ``prefix_bpe`` for the algorithm.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crewledger.llm.batches import (
    map_text_batches,
    add_package_to_worker_path,
    slice_by_size,
    to_list_array,
)
from crewledger.llm.tokenizer import broadcast_tokenizer


def encode(docs: DataFrame, tokenizer_path: str, *, decoded: bool = False) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    Special tokens are not added, but are recognised if they appear in the text. If ``decoded`` is true, also return
    a ``decoded`` column with the result of ``decode``, which avoids a second round trip to the Python workers.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids = to_list_array(*get_tokenizer().encode(batch["text"]))
            yield {"doc_id": batch["doc_id"], "ids": ids} | (
                {"decoded": get_tokenizer().decode(ids)} if decoded else {}
            )

    return map_text_batches(
        docs,
        encode_batches,
        "doc_id bigint, ids array<int>" + (", decoded string" if decoded else ""),
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ``ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null and unknown token ids are skipped; a null array decodes to an empty string.
    """
    get_tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in slice_by_size(batch["ids"].value_lengths())
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": get_tokenizer().decode(chunk["ids"]),
                    }
                )

    add_package_to_worker_path(df.sparkSession)
    input_df = df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<bigint>) AS ids"
    )
    return input_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")
