"""Quality scoring with a k-nearest-neighbours classifier in a latent semantic analysis (LSA) space.

Each text has two kinds of hashed features: lower-cased words and word shapes. Shape features encode the character
classes of a word and its predecessor, and whether the two are the same word. Features are weighted by TF-IDF and
projected onto the top singular vectors of the training texts.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.batches import (
    map_text_batches,
    counts_to_offsets,
    expand_run_lengths,
    add_package_to_worker_path,
    slice_by_size,
    to_list_array,
)
from crewledger.llm.columns import valid_utf8_text
from crewledger.llm.words import Words, combine_hashes, mix64
from crewledger.operators.joins import semi_join

WORD_TERMS, SHAPE_TERMS = 1024, 1024
THRESHOLD = 0.3

_TERMS = WORD_TERMS + SHAPE_TERMS
_BLOCK_ROWS = 64


def _character_classes() -> np.ndarray:
    """Map each byte to its character class bit: lowercase or non-ASCII, uppercase, digit, or one per punctuation mark."""
    lowercase = string.ascii_lowercase.encode() + bytes(range(128, 256))
    classes = [
        lowercase,
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        *map(str.encode, string.punctuation),
    ]
    bits = np.zeros(256, np.uint64)
    for bit_index, members in enumerate(classes):
        bits[list(members)] = 1 << bit_index
    return bits


_CHARACTER_CLASSES = _character_classes()


@dataclass(frozen=True)
class QualityModel:
    """Training ``examples`` as unit vectors, and the ``projection`` from square-root term counts into their space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the cosine-weighted mean label of each text's k nearest neighbours, including ties at rank k."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        vectors = _l2_normalise(np.sqrt(_term_counts(texts)) @ self.projection)
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            kth_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
            text_idx, example_idx = np.nonzero(
                similarities > np.maximum(kth_similarity - 1e-9, 1e-9)
            )
            weights = similarities[text_idx, example_idx]
            total_weight = np.bincount(text_idx, weights, len(similarities))
            weighted_votes = np.bincount(
                text_idx, weights * self.labels[example_idx], len(similarities)
            )
            np.divide(
                weighted_votes,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores.round(9)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` documents are sampled by id hash. This bounds the data that is collected and later
    broadcast, regardless of the number and length of the texts. Other label values and null ids are ignored. For
    duplicate ids, the labels are averaged and the lexicographically greatest text is used.
    """
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled_labels = (
        semi_join(mean_labels, docs, ["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    features, train_labels = _collect_training_data(deduplicated_docs)
    pa.default_memory_pool().release_unused()

    idf = 1 + np.log((1 + len(features)) / (1 + np.count_nonzero(features, axis=0)))
    features *= idf
    components = _top_singular_vectors(_l2_normalise(features), dimensions)
    examples = _l2_normalise((features @ components).astype(np.float64))
    return QualityModel(idf[:, None] * components, examples, train_labels, neighbours)


def score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold, else 0).

    The score depends only on the document's full text and needs no shuffle. A text with no similar examples, such as
    a null or empty one, gets the mean training label, or 0.5 if there are no labels. Duplicate rows and null ids each
    produce a row, empty input produces no rows, and other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_predicted_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which ``score`` predicts 1, preserving all columns."""
    return docs.filter(_quality_score(docs.sparkSession, model) >= threshold)


def _quality_score(spark: SparkSession, model: QualityModel) -> Column:
    add_package_to_worker_path(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def quality_vote(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.vote(texts[rows])
                    for rows in slice_by_size(pc.binary_length(texts))
                ]
            )
        )

    return quality_vote(valid_utf8_text())


def _collect_training_data(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the square-root term counts and labels of a bounded sample, ordered by ``doc_id``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            counts = _term_counts(batch["text"])
            text_idx, term_idx = np.nonzero(counts)
            offsets = counts_to_offsets(np.count_nonzero(counts, axis=1))
            yield {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "terms": to_list_array(term_idx.astype(np.int16), offsets),
                "counts": to_list_array(
                    counts[text_idx, term_idx].astype(np.float32), offsets
                ),
            }

    schema = "doc_id bigint, label double, terms array<smallint>, counts array<float>"
    table = (
        map_text_batches(sample, extract_features, schema, "label")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.zeros((len(table), _TERMS), np.float32)
    for row, terms, counts in zip(features, table["terms"], table["counts"]):
        row[terms.values.to_numpy()] = np.sqrt(counts.values.to_numpy())
    return features, np.array(table["label"])


def _term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix of hashed term counts."""
    words = Words.of(texts)
    text_idx, word_pos = expand_run_lengths(np.diff(words.offsets))
    word_hashes = Words.of(pc.utf8_lower(texts)).hashes()
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (word_pos > 0)
    shapes = combine_hashes(mix64(words.classes(_CHARACTER_CLASSES)), repeats_previous)
    shape_bigrams = combine_hashes(
        shapes, np.where(word_pos > 0, np.roll(shapes, 1), 0)
    )
    terms = np.stack(
        [
            word_hashes % WORD_TERMS + SHAPE_TERMS,
            shapes % SHAPE_TERMS,
            shape_bigrams % SHAPE_TERMS,
        ]
    )
    flat_idx = text_idx * _TERMS + terms.view(np.int64)
    return np.bincount(flat_idx.ravel(), minlength=len(texts) * _TERMS).reshape(
        len(texts), _TERMS
    )


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], n_components + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    return (
        basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:n_components].T
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in place, leaving zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)
