"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Every stage treats null text as empty, drops
rows with a null ``doc_id``, and deduplicates on ``doc_id`` by keeping the row whose text sorts last.
Texts are never truncated, and empty input produces empty output. All stages except the last preserve
every input column, regardless of its name, including its null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clinicflow.llm.decontamination import drop_contaminated
from clinicflow.llm.language_id import filter_identified_documents
from clinicflow.llm.language_model import train_language_model
from clinicflow.llm.near_dedup import drop_near_duplicates
from clinicflow.llm.queries import table, training_pieces
from clinicflow.llm.sanitising import sanitise, sensitive_spans
from clinicflow.scratch import release, stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or not confidently identified as a corpus language."""
    return filter_identified_documents(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that disclose it, then recompute ``n_chars``."""
    sanitised = sanitise(docs, sensitive_spans(docs))
    return sanitised.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into segments that pack into 2048-token sequences."""
    return training_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir))
        release(previous_docs)
    return docs
