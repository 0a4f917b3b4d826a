"""Jobs that run each operator with default settings on the full tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tabloom.llm.chat import as_text_parts, format_conversations
from tabloom.llm.decontamination import find_benchmark_text
from tabloom.llm.fingerprints import fingerprint_documents
from tabloom.llm.licenses import scan_licenses
from tabloom.llm.mixing import mix_sources
from tabloom.llm.near_duplicates import near_duplicate_groups
from tabloom.llm.quality import fit_quality_model
from tabloom.llm.repeats import find_repeats
from tabloom.llm.sharding import pack_into_shards
from tabloom.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from tabloom.llm.tasks import utf8
from tabloom.llm.tokens import Vocabulary
from tabloom.llm.toxicity import fit_toxicity_model
from tabloom.operators.sizing import spread

HELD_OUT_FOLDS = 5


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is a single file."""
    return spread(DOCUMENTS.read(spark, input_dir))


def shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot, including its size and checksum for verification."""
    docs = read_documents(spark, input_dir).select(
        "doc_id",
        "text",
        (length(utf8()) + 1).cast("bigint").alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    return pack_into_shards(docs, keep=["doc_id", "size", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interleave blocks from all sources, downweighting the largest sources."""
    return mix_sources(read_documents(spark, input_dir))


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the licences declared in each document."""
    return scan_licenses(read_documents(spark, input_dir))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Co-train the quality classifier and score every document."""
    docs = read_documents(spark, input_dir)
    return fit_quality_model(docs, LABELS.read(spark, input_dir)).score(docs)


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that match benchmark items, and hash the matched item ids."""
    hits_df = find_benchmark_text(
        read_documents(spark, input_dir), BENCHMARK.read(spark, input_dir)
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact and near duplicates, and flag one document to keep per group."""
    return near_duplicate_groups(read_documents(spark, input_dir))


def chat_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format every conversation as a training record with its loss mask."""
    turns = as_text_parts(CONVERSATIONS.read(spark, input_dir))
    return format_conversations(turns, Vocabulary.load(spark))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find passages of 50+ words duplicated across documents, keeping only the first occurrence."""
    return find_repeats(read_documents(spark, input_dir))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the toxicity tagger on an 80% split of the labels and score every document."""
    docs = read_documents(spark, input_dir)
    is_held_out = crc32(utf8("doc_id")) % HELD_OUT_FOLDS == 0
    model = fit_toxicity_model(docs, LABELS.read(spark, input_dir).filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "expected_toxic_tokens",
        "spans",
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint every document so that changed paragraphs can be detected in a later crawl."""
    return fingerprint_documents(read_documents(spark, input_dir))
