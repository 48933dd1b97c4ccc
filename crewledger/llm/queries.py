"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm import bpe, packing, quality_classifier, quality_rules, sharding
from crewledger.llm.columns import text_or_empty
from crewledger.llm.licences import scan_licences
from crewledger.llm.line_templates import drop_recurring_lines, find_recurring_templates
from crewledger.llm.near_duplicates import cluster_duplicates
from crewledger.llm.neighbours import find_nearest_neighbours
from crewledger.llm.token_counts import count_section_tokens, line_sections
from crewledger.llm.tokenizer import get_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 hashes of the ids and decoded text."""
    path = tokenizer_path or get_tokenizer_path(WORD_TOKENIZER)
    return bpe.encode(read_corpus_table(spark, data_dir), path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_duplicates(read_corpus_table(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and rule failures, and evaluate the base and prose policies."""
    results_df = quality_rules.apply_policy(
        quality_rules.compute_quality_metrics(read_corpus_table(spark, data_dir))
    )
    results_df = results_df.withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results_df.select(*dict.fromkeys([*leading_cols, *results_df.columns]))


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that would be kept or dropped by disabling or enabling each quality rule."""
    return quality_rules.compute_ablations(
        quality_rules.compute_quality_metrics(read_corpus_table(spark, data_dir))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the chunks with a CRC-32 of their token ids."""
    return pack_with_checksums(read_corpus_table(spark, data_dir), tokenizer_path).drop(
        "ids"
    )


def pack_with_checksums(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the packed document chunks with an ``ids_crc32`` checksum so that a loader can verify their ``ids``."""
    chunks = packing.pack_documents(
        docs, tokenizer_path or get_tokenizer_path(WORD_TOKENIZER), end_id=END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the k-NN quality classifier. A fifth of the labels is held out for testing."""
    scored = quality_classifier.score(
        read_corpus_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on a data directory, excluding the held-out labels."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return quality_classifier.fit(read_corpus_table(spark, data_dir), labels)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_recurring_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        count_as="n_dropped_lines",
    )


def boilerplate_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line templates that recur across documents, to review what is dropped as boilerplate."""
    return find_recurring_templates(read_corpus_table(spark, data_dir))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned after adding one more shard."""
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key(F.col("doc_id"), n_shards + 1)
    return sharding.assign_shards(manifest, n_shards).withColumn(
        "grown_shard", new_shard
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that apply to each document."""
    return scan_licences(read_corpus_table(spark, data_dir))


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's heading and paragraphs."""
    path = tokenizer_path or get_tokenizer_path(BYTE_TOKENIZER)
    return count_section_tokens(
        read_corpus_table(spark, data_dir), line_sections(text_or_empty()), path
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
