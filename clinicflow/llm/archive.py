"""A content-addressed WARC archive that deduplicates payloads and stores headers verbatim."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    sha2,
    when,
)

from clinicflow.llm.warc import field
from clinicflow.operators.joins import lookup_join

_HEADS_SCHEMA = "head binary, digest string, is_carried boolean"
_PAYLOADS_SCHEMA = "digest string, content binary"


@dataclass(frozen=True)
class Archive:
    """A directory with ``heads`` and ``payloads`` Parquet tables, joined on SHA-256 digest."""

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame) -> None:
        """Write records with ``head`` and ``payload`` columns to a new archive.

        Each record is keyed by its payload digest. A revisit record without a payload is keyed by
        its declared SHA-256 instead. A payload that does not match its declared digest is an error.

        Null heads and payloads are treated as empty, and payloads are never truncated. Duplicate
        records are preserved, other columns are ignored, and empty input produces an empty archive.
        """
        records = records.select(
            *[coalesce(c, lit(b"")).alias(c) for c in ("head", "payload")]
        )
        declared_digest = regexp_extract(
            lower(field("WARC-Payload-Digest")), "^sha-?256:([0-9a-f]{64})$", 1
        )
        parsed_df = records.withColumns(
            {"declared": nullif(declared_digest, lit("")), "type": field("WARC-Type")}
        )
        is_empty_revisit = col("type").eqNullSafe("revisit") & (length("payload") == 0)
        has_own_payload = ~is_empty_revisit | isnull("declared")
        digest = sha2("payload", 256)
        heads_df = parsed_df.withColumn("actual", when(has_own_payload, digest)).select(
            "head",
            _verify_digest(
                coalesce("actual", "declared"), col("actual"), col("declared")
            ).alias("digest"),
            has_own_payload.alias("is_carried"),
        )
        payloads_df = records.select(
            digest.alias("digest"), col("payload").alias("content")
        )
        # Write the heads table last so that its presence marks the archive as complete.
        payloads_df.dropDuplicates(["digest"]).write.parquet(
            f"{self.folder}/payloads", compression="zstd"
        )
        heads_df.write.parquet(f"{self.folder}/heads", compression="zstd")

    def heads(self) -> DataFrame:
        return self.spark.read.schema(_HEADS_SCHEMA).parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        """Return ``digest`` and ``content``. Reading content fails on a digest mismatch."""
        payloads_df = self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.folder}/payloads"
        )
        content = _verify_digest(col("content"), sha2("content", 256), col("digest"))
        return payloads_df.withColumn("content", content)

    def records(self) -> DataFrame:
        """Return each record's original ``head`` and ``payload``, plus its ``digest`` and ``content``.

        For a revisit record, ``content`` is the referenced payload, or null if it is not archived.
        """
        joined_df = lookup_join(
            self.heads(), self.payloads(), ["digest"], spread_by=["head"]
        )
        missing_error = raise_error(
            concat(lit("The archive lacks the payload "), "digest")
        )
        payload = when(col("is_carried"), coalesce("content", missing_error)).otherwise(
            lit(b"")
        )
        return joined_df.select("head", payload.alias("payload"), "digest", "content")


def _verify_digest(value: Column, actual: Column, expected: Column) -> Column:
    mismatch_error = raise_error(
        concat(lit("A payload does not have its digest "), expected)
    )
    return when(actual != expected, mismatch_error).otherwise(value)
