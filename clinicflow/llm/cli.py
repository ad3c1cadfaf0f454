"""Prepare LLM training data. Each job reads Parquet or WARC files and writes to a new directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from clinicflow.llm import warc
from clinicflow.llm.archive import Archive
from clinicflow.llm.decontamination import Tiling, drop_contaminated
from clinicflow.llm.fingerprints import DEFAULT_SAMPLE_FRACTION, sketch
from clinicflow.llm.language_id import Fusion, filter_identified_documents
from clinicflow.llm.language_model import train_language_model
from clinicflow.llm.near_dedup import Forest, drop_near_duplicates
from clinicflow.llm.packing import assemble_sequences, pack_documents
from clinicflow.llm.passage_dedup import remove_repeated_passages
from clinicflow.llm.sanitising import Disclosure, sanitise, sensitive_spans
from clinicflow.llm.sharding import assign_shards, write_shards
from clinicflow.llm.suffix_dedup import remove_repeated_windows
from clinicflow.llm.tokenizing import Encoder
from clinicflow.scratch import scope
from clinicflow.session import build_session


def identify_language(
    spark: SparkSession,
    docs: str,
    out: str,
    min_confidence: float = Fusion.min_confidence,
) -> None:
    """Keep documents identified as one of the corpus languages with sufficient confidence."""
    docs_df = spark.read.parquet(docs)
    config = Fusion(min_confidence=min_confidence)
    filter_identified_documents(
        docs_df, train_language_model(docs_df), config
    ).write.parquet(out)


def deduplicate(
    spark: SparkSession, docs: str, out: str, threshold: float = Forest.threshold
) -> None:
    """Drop near-duplicate documents, keeping the first in each cluster."""
    drop_near_duplicates(spark.read.parquet(docs), Forest(threshold)).write.parquet(out)


def remove_passages(spark: SparkSession, docs: str, out: str) -> None:
    """Remove passages that are exact or near duplicates of text in an earlier document."""
    remove_repeated_passages(spark.read.parquet(docs)).write.parquet(out)


def remove_windows(spark: SparkSession, docs: str, out: str, window: int = 50) -> None:
    """Remove byte windows that appear verbatim in an earlier document."""
    remove_repeated_windows(spark.read.parquet(docs), window).write.parquet(out)


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    out: str,
    min_coverage: float = Tiling.min_coverage,
) -> None:
    """Drop documents that contain a benchmark item, even if its text is reordered."""
    docs_df = spark.read.parquet(docs)
    benchmark_df = spark.read.parquet(benchmark)
    drop_contaminated(
        docs_df, benchmark_df, Tiling(min_coverage=min_coverage)
    ).write.parquet(out)


def hide_personal_data(
    spark: SparkSession, docs: str, out: str, threshold: float = Disclosure.threshold
) -> None:
    """Redact personal data and the terms that disclose it."""
    docs_df = spark.read.parquet(docs)
    sanitise(docs_df, sensitive_spans(docs_df, Disclosure(threshold))).write.parquet(
        out
    )


def fingerprint(
    spark: SparkSession, docs: str, out: str, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> None:
    """Compute a sketch of each document for containment search against texts of any size."""
    sketches_df = spark.read.parquet(docs).select(
        "doc_id", sketch("text", fraction).alias("sketch")
    )
    sketches_df.write.parquet(out)


def shard(
    spark: SparkSession, docs: str, by: str, out: str, target_bytes: int = 1 << 30
) -> None:
    """Partition documents into shards of equal byte size by a comma-separated list of columns."""
    docs_df = spark.read.parquet(docs)
    write_shards(docs_df, assign_shards(docs_df, by.split(","), target_bytes), out)


def pack(
    spark: SparkSession,
    docs: str,
    vocabulary: str,
    end_id: int,
    pad_id: int,
    out: str,
    length: int = 2048,
) -> None:
    """Tokenise documents and pack them into fixed-length training sequences."""
    chunks_df = pack_documents(
        spark.read.parquet(docs), Encoder(spark, vocabulary), end_id, length
    )
    assemble_sequences(chunks_df, pad_id, length).write.parquet(out)


def store_crawl(spark: SparkSession, crawl: str, out: str) -> None:
    """Convert WARC files to an archive with deduplicated payloads."""
    Archive(spark, out).write(warc.read_warc_files(spark, crawl))


def restore_crawl(spark: SparkSession, archive: str, out: str) -> None:
    """Export an archive to WARC files, restoring each record byte for byte."""
    warc.write_warc_files(Archive(spark, archive).records(), out)


JOBS: Sequence[Callable[..., None]] = (
    identify_language,
    deduplicate,
    remove_passages,
    remove_windows,
    decontaminate,
    hide_personal_data,
    fingerprint,
    shard,
    pack,
    store_crawl,
    restore_crawl,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="python -m clinicflow.llm", description=__doc__
    )
    parser.add_argument("--master", help="leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *params = inspect.signature(job, eval_str=True).parameters.values()
        for param in params:
            optional_kwargs = {"default": param.default, "help": "default: %(default)s"}
            kwargs = (
                {"required": True} if param.default is param.empty else optional_kwargs
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(options.pop("master"))
    with scope():
        job(spark, **options)
