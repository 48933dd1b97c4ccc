"""Pack documents into training sequences by concatenating all tokens and splitting them into fixed-length windows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.batches import to_binary_array, map_text_batches
from crewledger.llm.tokenizer import BATCH_SIZE_MB, broadcast_tokenizer
from crewledger.sources.scratch import materialise_as_parquet

ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per chunk. All sequences but the last are full.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in that sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    Documents are concatenated in input order, each terminated by ``end_id``. The first pass encodes them and records
    their offsets within each partition. Prefix sums over the partition totals convert these to global offsets, and
    the second pass splits the documents. No tokens are shuffled, and because the first pass is materialised, a task
    retry cannot change a document's position.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as needed. Duplicate rows
    and rows with a null id are packed like any other. Empty input returns no rows; other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive.")
    encoded = materialise_as_parquet(_encode_with_offsets(docs, tokenizer_path, end_id))
    preceding_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per input partition.
    partition_offsets = encoded.groupBy("partition").agg(
        F.zeroifnull(F.sum(F.sum("doc_tokens")).over(preceding_window)).alias("base")
    )
    doc_spans = encoded.join(F.broadcast(partition_offsets), "partition").selectExpr(
        "doc_id",
        "doc_tokens",
        "ids",
        "base + place AS first",
        "base + place + doc_tokens AS after",
    )

    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (after - 1) div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest("first", sequence_start)
    offset_in_doc = chunk_start - F.col("first")
    length = F.least("after", sequence_start + sequence_length) - chunk_start
    return doc_spans.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        offset_in_doc.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        F.substring(
            "ids",
            (offset_in_doc * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Merge ``pack_documents`` chunks into one row per ``sequence_id``: padded ``ids``, ``n_tokens``, ``boundaries``.

    ``boundaries`` lists each chunk's ``offset``, ``doc_id``, ``start`` and ``length`` for building attention masks.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return grouped.select(
        "sequence_id",
        F.rpad(
            concatenated_ids,
            F.lit(sequence_length * ID_BYTES),
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_with_offsets(
    docs: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Return each document's token ids, partition id and token offset within that partition (``place``)."""
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batch_offset = 0
        for batch in batches:
            ids, offsets = get_tokenizer().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "partition": batch["partition"],
                "place": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
            batch_offset += len(ids)

    schema = "doc_id bigint, partition int, place bigint, doc_tokens bigint, ids binary"
    return map_text_batches(
        docs,
        encode_batches,
        schema,
        F.spark_partition_id().alias("partition"),
        megabytes=BATCH_SIZE_MB,
    )
