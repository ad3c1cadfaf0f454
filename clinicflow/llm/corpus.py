"""What the operators take a table of documents to mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from clinicflow.scratch import stage


def text_or_empty(column: Column | str = "text") -> Column:
    """The column as text, with null as the empty text."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(value.cast("string"), lit(""))


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """The rows that have an id, one per id: that with the greatest content.

    Only the ids are read to learn whether any repeats, so a sound table is not shuffled.
    """
    named = rows.filter(col(id_column).isNotNull())
    if named.groupBy(id_column).count().filter("count > 1").isEmpty():
        return named
    rank = struct(text_or_empty(content), to_json(struct("*")))
    return (
        named.groupBy(id_column)
        .agg(max_by(struct("*"), rank).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with no nulls and no id twice, by `one_per_id` and `text_of`."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def exclude_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``doc_id`` is not in ``unwanted``."""
    # Staged, the ids have a known size, and spare the texts a shuffle whenever they are few enough.
    ids = stage(unwanted.select(col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "left_anti")
