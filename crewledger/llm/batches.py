"""Helpers for processing size-bounded Arrow batches of text with NumPy inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.columns import valid_utf8_text

_ROWS_PER_MEGABYTE = 512


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's driver-side path to the workers' PYTHONPATH, so they can import it if it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_by_size(row_sizes: pa.Array, megabytes: int = 1) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``megabytes``. An oversized row gets its own slice."""
    offsets = counts_to_offsets(row_sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(row_sizes):
        end_by_size = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + (megabytes << 20), side="right"
                )
            )
            - 1
        )
        end = min(max(end_by_size, start + 1), start + megabytes * _ROWS_PER_MEGABYTE)
        yield slice(start, end)
        start = end


def map_text_batches(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
    *extra_cols: Column | str,
    megabytes: int = 1,
) -> DataFrame:
    """Apply ``func`` to each partition in size-bounded chunks of ``doc_id``, ``text`` (never null) and ``extra_cols``.

    ``func`` must yield dicts of arrays keyed by the column names in ``schema``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(pc.binary_length(batch["text"]), megabytes)
        )
        return map(pa.record_batch, func(chunks))

    add_package_to_worker_path(docs.sparkSession)
    input_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        valid_utf8_text().alias("text"),
        *extra_cols,
    )
    return input_df.mapInArrow(process_partition, schema)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_run_lengths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, along with their offsets."""
    _, offsets_buffer, data_buffer = (
        binary := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow string or binary array from flat values and their offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
