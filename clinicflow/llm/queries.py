"""Corpus queries over a directory containing the ``documents``, ``pages`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    min_by,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from clinicflow.llm import warc
from clinicflow.llm.archive import Archive
from clinicflow.llm.corpus import prepare_texts
from clinicflow.llm.decontamination import leaked_items
from clinicflow.llm.language_id import detect_document_languages, detect_page_languages
from clinicflow.llm.language_model import train_language_model
from clinicflow.llm.near_dedup import Forest, near_duplicate_classes
from clinicflow.llm.packing import pack_documents
from clinicflow.llm.passage_dedup import remove_repeated_passages
from clinicflow.llm.personal_data import PII_TYPES
from clinicflow.llm.sanitising import TERM_KIND, sanitise, sensitive_spans
from clinicflow.llm.sharding import assign_shards
from clinicflow.llm.suffix_dedup import remove_repeated_windows
from clinicflow.llm.tokenizing import Encoder, vocabulary_path
from clinicflow.scratch import new_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1
# Pages have no crawl timestamp, so their records use the export date.
CRAWLED_AT = "2024-07-01T00:00:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words with an exact or near duplicate in an earlier document."""
    deduplicated = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        size("passages").cast("long").alias("n_passages"),
        to_json("passages").alias("passages"),
        "text",
    )


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal byte size, split by language, source and length."""
    docs = table(spark, data_dir, "documents")
    return assign_shards(docs, ["lang", "source", "n_chars"], shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 85% similarity and flag the document to keep in each cluster."""
    clusters = near_duplicate_classes(
        table(spark, data_dir, "documents"), Forest(threshold=0.85)
    )
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document and page using a model trained on the documents."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs)
    page_languages = detect_page_languages(table(spark, data_dir, "pages"), model)
    return detect_document_languages(docs, model).unionByName(
        page_languages, allowMissingColumns=True
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing all 50-byte substrings seen in earlier documents."""
    return remove_repeated_windows(
        table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return training_pieces(table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Run `pack_documents` with the production vocabulary and checksum each chunk's token ids."""
    encoder = Encoder(
        docs.sparkSession, vocabulary_path(VOCABULARY_FILE), by_words=True
    )
    return pack_documents(docs, encoder, END_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sanitised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's redacted text with the spans of its PII and disclosing terms."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    spans = sensitive_spans(docs)
    kind = col("kind")

    def format_spans(condition: Column) -> Column:
        rank = array_position(lit([*PII_TYPES, TERM_KIND]), kind)
        entry = struct(
            rank, "start", concat_ws(":", kind, "start", "end").alias("span")
        )
        return array_join(sort_array(collect_list(when(condition, entry)))["span"], ",")

    counts = {f"n_{name}": count_if(kind == name) for name in PII_TYPES}
    span_lists = {
        "base": format_spans(kind != TERM_KIND),
        "all_spans": format_spans(lit(True)),
    }
    sanitised = sanitise(docs, spans, **counts, **span_lists).withColumnRenamed(
        "all_spans", "spans"
    )
    return sanitised.fillna(
        {**dict.fromkeys(counts, 0), "base": "", "spans": ""}
    ).select("doc_id", *counts, sha2("base", 256).alias("base_sha256"), "spans", "text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every page as a WARC record in a content-addressed archive, and read them back."""
    archive = Archive(spark, new_folder(spark, "archive"))
    archive.write(warc.build_page_records(table(spark, data_dir, "pages"), CRAWLED_AT))
    return archive.records().select(
        warc.parse_page_id(warc.field("WARC-Record-ID")).alias("page_id"),
        length("content").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.field("WARC-Refers-To")).alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of leaked benchmark items and the item with the highest coverage."""
    docs = table(spark, data_dir, "documents")
    leaks = leaked_items(docs, table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
    )
    joined = prepare_texts(docs).select("doc_id").join(leak_stats, "doc_id", "left")
    return joined.fillna(0, ["n_items", "coverage"]).withColumn(
        "contaminated", col("n_items") > 0
    )
