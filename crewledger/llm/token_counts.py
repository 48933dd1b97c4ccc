"""Count tokens per field or section by encoding the whole document once.

Encoding sections separately would change the tokens at their boundaries, so counts would not sum to the document total.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    map_text_batches,
    counts_to_offsets,
    expand_run_lengths,
)
from crewledger.llm.tokenizer import Tokenizer, broadcast_tokenizer

# How to assign a token that spans sections: to the first, the last, or the largest character overlap (earliest on ties).
BOUNDARY_RULES = ("first", "last", "largest_overlap")

_COUNTS_SCHEMA = (
    "doc_id bigint, section_no int, name string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def section(name: Column, length: Column, start: Column | None = None) -> Column:
    """Build a named character span. ``start`` is zero-based and defaults to the end of the previous section."""
    start_col = F.lit(None) if start is None else start
    return F.struct(
        name.alias("name"),
        start_col.cast("bigint").alias("start"),
        length.cast("bigint").alias("length"),
    )


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline: 'heading' for the first line and 'paragraph' for the rest."""
    return F.transform(
        F.split(text, "\n"),
        lambda line, line_no: section(
            F.when(line_no == 0, "heading").otherwise("paragraph"), F.length(line) + 1
        ),
    )


def count_field_tokens(
    df: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    *,
    separator: str = "\n",
    rule: str = "largest_overlap",
) -> DataFrame:
    """Run ``count_section_tokens`` on the fields concatenated with ``separator``, treating null fields as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        sections.append(section(F.lit(field), F.length(value), start))
        start = start + F.length(value) + len(separator)
    docs = df.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("sections"),
    )
    return count_section_tokens(docs, F.col("sections"), tokenizer_path, rule=rule)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    *,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Return one row per document and ``section``, with ``n_tokens`` summing to the document's ``doc_tokens``.

    ``sections`` is an array in text order. Each row has ``doc_id``, a zero-based ``section_no``, ``name``, and the
    character offsets ``start`` and ``end``, clipped to fit the text and avoid overlapping earlier sections.
    Token spans are joined to these intervals within each task, so no shuffle is needed. A token that overlaps
    several sections is assigned to one according to ``rule`` and is also counted in that section's ``n_crossing``.

    Tokens outside all sections are counted in a row with a null ``section_no``; a document without sections has only
    that row. Null texts, null sections and sections with a null length are treated as empty. Long texts are not
    truncated. Duplicate rows and null ids are counted like any other row, empty input produces no rows, and other
    columns are ignored.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {BOUNDARY_RULES}.")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from _count_partition_tokens(batch, get_tokenizer(), rule)

    typed_sections = sections.cast(
        "array<struct<name: string, start: bigint, length: bigint>>"
    )
    return map_text_batches(
        docs, count_tokens, _COUNTS_SCHEMA, typed_sections.alias("sections")
    )


def _count_partition_tokens(
    batch: pa.RecordBatch, tokenizer: Tokenizer, rule: str
) -> Iterator[dict]:
    """Yield the token counts per section, then the counts of tokens outside all sections."""
    text_lengths = pc.utf8_length(batch["text"]).to_numpy()
    n_sections = batch["sections"].value_lengths().fill_null(0).to_numpy()
    doc_idx, section_numbers = expand_run_lengths(n_sections)
    names, starts, lengths = batch["sections"].flatten().flatten()
    start, end = _clip_sections(section_numbers, starts, lengths, text_lengths[doc_idx])

    token_start, token_end, token_offsets = tokenizer.spans(batch["text"])
    non_empty = np.flatnonzero(end > start)
    doc_offset = counts_to_offsets(text_lengths)[doc_idx]
    section_idx, is_crossing = _assign_tokens_to_sections(
        token_start,
        token_end,
        (start + doc_offset)[non_empty],
        (end + doc_offset)[non_empty],
        rule,
    )
    n_tokens = np.bincount(non_empty[section_idx], minlength=len(doc_idx))
    doc_tokens = np.diff(token_offsets)
    yield {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section_no": section_numbers.astype(np.int32),
        "name": names,
        "start": start,
        "end": end,
        "n_tokens": n_tokens,
        "n_crossing": np.bincount(
            non_empty[section_idx[is_crossing]], minlength=len(doc_idx)
        ),
        "doc_tokens": doc_tokens[doc_idx],
    }

    n_unassigned = doc_tokens - np.diff(
        counts_to_offsets(n_tokens)[counts_to_offsets(n_sections)]
    )
    remainder_doc_idx = np.flatnonzero((n_unassigned > 0) | (n_sections == 0))
    yield {
        "doc_id": batch["doc_id"].take(remainder_doc_idx),
        "section_no": pa.nulls(len(remainder_doc_idx), pa.int32()),
        "name": pa.nulls(len(remainder_doc_idx), names.type),
        "start": pa.nulls(len(remainder_doc_idx), pa.int64()),
        "end": pa.nulls(len(remainder_doc_idx), pa.int64()),
        "n_tokens": n_unassigned[remainder_doc_idx],
        "n_crossing": np.zeros(len(remainder_doc_idx), np.int64),
        "doc_tokens": doc_tokens[remainder_doc_idx],
    }


def _clip_sections(
    section_numbers: np.ndarray,
    starts: pa.Array,
    lengths: pa.Array,
    text_lengths: np.ndarray,
) -> np.ndarray:
    """Return section start and end offsets, clipped to fit the text and avoid overlapping earlier sections."""
    bounds, cursor = [], 0
    sections = zip(
        section_numbers.tolist(),
        starts.to_pylist(),
        lengths.fill_null(0).to_pylist(),
        text_lengths.tolist(),
    )
    for section_no, start, length, text_length in sections:
        cursor = cursor if section_no else 0
        start = cursor if start is None else start
        clipped_start = min(max(start, cursor), text_length)
        cursor = min(max(start + length, clipped_start), text_length)
        bounds.append((clipped_start, cursor))
    return np.array(bounds, np.int64).reshape(-1, 2).T


def _assign_tokens_to_sections(
    token_start: np.ndarray,
    token_end: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """For each token that overlaps a section, return its assigned section and whether it spans multiple sections."""
    first_section = np.searchsorted(end, token_start, side="right")
    n_overlaps = np.searchsorted(start, token_end) - first_section
    section_idx = (
        first_section + n_overlaps - 1 if rule == "last" else first_section.copy()
    )
    if rule == "largest_overlap":
        crossing_idx = np.flatnonzero(n_overlaps > 1)
        run_idx, run_pos = expand_run_lengths(n_overlaps[crossing_idx])
        token_idx = crossing_idx[run_idx]
        candidate = first_section[crossing_idx][run_idx] + run_pos
        overlap = np.minimum(token_end[token_idx], end[candidate]) - np.maximum(
            token_start[token_idx], start[candidate]
        )
        section_idx[crossing_idx] = candidate[np.lexsort((run_pos, -overlap, run_idx))][
            run_pos == 0
        ]
    return section_idx[n_overlaps > 0], n_overlaps[n_overlaps > 0] > 1
