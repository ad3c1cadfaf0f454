"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences.

The first pass range-partitions documents by id, tokenises them and records each document's offset
within its partition. Prefix sums of the partition totals convert these to global offsets, so the
second pass can split each document independently, without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from clinicflow.llm import arrays
from clinicflow.llm.corpus import prepare_texts
from clinicflow.llm.tokenizing import ID_TYPE, Encoder
from clinicflow.scratch import materialized
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, length: int = 2048
) -> DataFrame:
    """Pack documents into sequences of ``length`` tokens, returning one row per document segment.

    Documents are concatenated in id order, each terminated by ``end_id``, so only the last sequence
    can be short. A segment has ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the maximum text. Identical texts
    are not deduplicated. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("Sequences must hold at least one token.")
    tokens = _tokenise_documents(prepare_texts(docs), encoder, end_id)
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition, which keeps both the window and the broadcast small.
    partition_offsets = (
        tokens.groupBy("part")
        .agg(F.sum("doc_tokens").alias("total"))
        .select(
            "part",
            coalesce(F.sum("total").over(preceding_window), lit(0)).alias("part_start"),
        )
    )
    doc_start = col("part_start") + col("in_part")
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *[call_function("div", pos, lit(length)) for pos in (doc_start, doc_end - 1)]
    )
    sequence_start = col("sequence_id") * length
    segment_start = greatest(doc_start, sequence_start)
    start_in_doc = segment_start - doc_start
    segment_length = least(doc_end, sequence_start + length) - segment_start
    byte_slice = [
        (start_in_doc * _ID_BYTES + 1).cast("int"),
        (segment_length * _ID_BYTES).cast("int"),
    ]
    return (
        tokens.join(broadcast(partition_offsets), "part")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            segment_length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
            substring("ids", *byte_slice).alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, length: int = 2048
) -> DataFrame:
    """Group segments into rows of ``sequence_id``, ``tokens``, padded ``ids`` and sorted ``boundaries``.

    Short sequences are padded to ``length``, except those whose token count is a power of two,
    which can be batched as is.
    """
    segment_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(segment_struct)).alias("pieces"),
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0).otherwise(length - col("tokens")).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    boundaries = transform("pieces", lambda segment: segment.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "tokens",
        concat(ids, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )


@materialized
def _tokenise_documents(texts: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Return each document's token ids and its offset within its partition (``in_part``).

    ``part`` identifies each partition by its first ``doc_id``.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, token_offset = None, 0
        for batch in arrays.slice_batches(batches, size=2 << 20):
            partition_id = batch["doc_id"][0] if partition_id is None else partition_id
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": pa.repeat(partition_id, len(batch)),
                    "in_part": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": arrays.pack_column(ids, bounds),
                }
            )
            token_offset += len(ids)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return sorted_texts.mapInArrow(
        encode_partition,
        "doc_id long, part long, in_part long, doc_tokens long, ids binary",
    )
