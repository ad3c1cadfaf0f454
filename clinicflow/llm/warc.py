"""Build, read and write WARC records as rows with binary ``head`` and ``payload`` columns.

A record consists of its head (the WARC fields and any HTTP header), its payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    when,
)

from clinicflow.llm import arrays
from clinicflow.llm.corpus import deduplicate_by_id, text_or_empty
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import materialized, stage
from clinicflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 8 << 20
# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def field(name: str, head: Column | str = "head") -> Column:
    """Extract a WARC field value from a record's head, or null if it is missing or empty."""
    head_col = col(head) if isinstance(head, str) else head
    fields = substring_index(make_valid_utf8(head_col.cast("string")), 2 * _LINE_END, 1)
    value = regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Parse the page id from a `build_page_records` record id, or null if it does not match."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def build_page_records(
    pages: DataFrame, crawled_at: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one ``head, payload`` record per page, with its UTF-8 encoded ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a
    response record, and the others get revisit records that refer to it and have no payload.

    Null ``html`` is treated as empty and a null ``url`` as ``about:blank``; payloads are never
    truncated. Rows with a null ``page_id`` are dropped, and duplicate ids keep the greatest ``html``.
    Other columns are ignored, and empty input gives empty output.
    """
    normalized_df = pages.select(
        col("page_id").cast("long"), "url", text_or_empty("html").alias("html")
    )
    captures = deduplicate_by_id(normalized_df, "page_id", "html").withColumn(
        "payload", col("html").cast("binary")
    )
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
    payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(crawled_at),
        "WARC-Target-URI": _target_uri(col("url").cast("string")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": _record_id("original"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_header) + length(payload)).cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    head = concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header)
    return (
        captures.join(_find_revisits(captures, min_revisit_bytes), "page_id", "left")
        .withColumn("digest", sha2("payload", 256))
        .select(head.cast("binary").alias("head"), payload.alias("payload"))
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write the records as gzipped WARC files to a new directory. Spark names them ``*.txt.gz``."""
    # The text writer passes bytes through unchanged, and its line separator terminates each record.
    lines = records.select(concat("head", "payload").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``head, payload`` rows. Corrupt files raise an error.

    Files named ``*.gz`` are streamed, so they can be any size. Others are each loaded into memory.
    """
    file_path = col("_metadata.file_path")
    # Gzip is not splittable, so a single task reads all lines of a file in order.
    lines = spark.read.text(path, lineSep="\n", pathGlobFilter="*.gz")
    gzip_chunks = lines.select(
        file_path, concat(col("value").cast("binary"), lit(b"\n"))
    )
    files = (
        spark.read.format("binaryFile").load(path).filter(~file_path.endswith(".gz"))
    )
    chunks = files.select(file_path, "content").union(gzip_chunks)
    return chunks.mapInArrow(_parse_files, "head binary, payload binary")


def _record_id(page_id: str) -> Column:
    return concat(lit("<urn:page:"), col(page_id).cast("string"), lit(">"))


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


@materialized
def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, original`` for pages that duplicate the payload of a smaller ``page_id``."""
    large_captures = captures.filter(length("payload") >= min_bytes)
    digests = stage(
        large_captures.select("page_id", sha2("payload", 256).alias("digest"))
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    duplicates = lookup_join(
        digests, duplicate_digests, ["digest"], spread_by=["page_id"], how="inner"
    )
    return duplicates.filter("page_id != original").select("page_id", "original")


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over consecutive chunks of a file."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if count := self._current.readinto(buffer):
            return count
        self._current = io.BytesIO(next(self._pieces, b""))
        return self._current.readinto(buffer)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        data, bounds = arrays.unpack_column(batch["content"])
        paths = batch["file_path"].dictionary_encode()
        for start, stop in pairwise(arrays.find_run_bounds(paths.indices.to_numpy())):
            yield paths[start].as_py(), data[bounds[start] : bounds[stop]].tobytes()


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    record_type = pa.struct([("head", pa.binary()), ("payload", pa.binary())])
    buffer, buffered_bytes = [], 0
    for path, chunks in groupby(_pieces(batches), itemgetter(0)):
        stream = io.BufferedReader(_ConcatenatedStream(chunk for _, chunk in chunks))
        is_gzipped = stream.peek().startswith(_GZIP_MAGIC)
        for head, payload in _parse_records(
            gzip.open(stream) if is_gzipped else stream, path
        ):
            buffer.append((head, payload))
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, record_type))
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, record_type))


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while fields := stream.readline():
        if not fields.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something other than WARC records.")
        while not fields.endswith(_BLANK_LINE) and (line := stream.readline()):
            fields += line
        length_match = _CONTENT_LENGTH_PATTERN.search(fields)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"{path} holds a record that is cut short or has a wrong length."
            )
        has_http_header = (
            _HTTP_CONTENT_TYPE_PATTERN.search(fields) and _BLANK_LINE in block
        )
        payload_start = (
            block.index(_BLANK_LINE) + len(_BLANK_LINE) if has_http_header else 0
        )
        yield fields + block[:payload_start], block[payload_start:]
