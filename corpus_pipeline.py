"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns. See the operator docstrings for how null, empty and duplicate rows are handled;
all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm.line_templates import drop_recurring_lines
from crewledger.llm.near_duplicates import drop_near_duplicates
from crewledger.llm.quality_classifier import filter_by_predicted_quality
from crewledger.llm.quality_rules import filter_by_policy
from crewledger.llm.queries import (
    pack_with_checksums,
    train_quality_model,
    read_corpus_table,
)
from crewledger.sources.scratch import materialise_as_parquet


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier predicts to be low quality.

    The model is trained on the raw documents, since the rule filter has already removed most negative examples.
    """
    return filter_by_predicted_quality(docs, train_quality_model(spark, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each recurring line template only in its first document and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = drop_recurring_lines(docs, keep_first=True)
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each segment with its token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents, storing each result as Parquet under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir))
    return docs
