"""Read and write WARC archives on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.exchange import Batches, map_arrow_columns
from tallyloom.llm.rows import column, text_or_empty
from tallyloom.llm.warc_records import (
    CorruptArchiveError,
    Record,
    digest,
    encode_record,
    read_records,
)
from tallyloom.llm.words import CHUNK_BYTES, iter_text_chunks
from tallyloom.operators.joins import checkpoint_and_join
from tallyloom.session import spread
from tallyloom.sources import filesystem

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_record string, page_id bigint, "
    "url string, date string, payload_digest string, payload_bytes bigint, payload binary, damage string"
)

# The standard WARC-Profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ROW_BYTES = 512


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _target(url: str | None) -> str | None:
    """Percent-encode the characters in a URL that would break a header line."""
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    payload_digest = digest(payload)
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], payload_digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _target(original["url"])
    record = encode_record(fields, http_header if original else http_header + payload)
    if record[-1]:
        padding = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(fields["WARC-Record-ID"]),
            "WARC-Date": date,
        }
        record += encode_record(padding, b"")
    return record


def _serialize_records(batches: Batches, date: str) -> Iterator[Sequence]:
    """Serialize each page as a WARC record, omitting the trailing NUL byte.

    Spark has no raw binary writer, but its text writer passes bytes through and appends a configurable separator to
    each row. A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB;
    larger records are padded with an empty record. Using NUL as the separator restores the omitted byte, so the
    output files are valid archives and still go through Spark's commit protocol.
    """
    for batch in iter_text_chunks(batches, "payload"):
        yield (
            [_build_page_record(**page, date=date)[:-1] for page in batch.to_pylist()],
        )


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    revisit_from_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page, dated ``date`` (ISO 8601), to ``.warc.gz`` files in a folder that must not exist.

    The payload is the UTF-8 encoded HTML, or empty for NULL. Identical payloads of at least ``revisit_from_bytes``
    are deduplicated: the page with the largest (id, URL) is written as a response and the others as revisits of it.
    A NULL id or URL sorts first, and its header field is omitted. Rows with the same id, URL and HTML produce
    duplicate records.
    """
    payload = text_or_empty(html_col).cast("binary")
    pages = spread(pages).select(
        column(id_col).cast("bigint").alias("page_id"),
        column(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    page_key = F.struct("page_id", "url")
    by_content = pages.filter(F.length("payload") >= revisit_from_bytes).groupBy(
        "content"
    )
    originals = (
        by_content.agg(F.max(page_key).alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    pages = checkpoint_and_join(pages, originals, ["content"], "left")
    original = F.when(F.col("original") != page_key, F.col("original")).alias(
        "original"
    )
    pages = pages.select("page_id", "url", "payload", original)
    records = map_arrow_columns(
        pages, partial(_serialize_records, date=date), "record binary"
    )
    records.select(F.col("record").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    for name in filesystem.children(pages.sparkSession, folder):
        filesystem.rename(
            pages.sparkSession,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}.warc.gz",
        )


def _open_stream(path: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    fs, fs_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return fs.open_input_stream(fs_path, compression=None, buffer_size=CHUNK_BYTES)


def _row(path: str, record: Record) -> tuple:
    get_field = record.fields.get
    page_id = record.fields.get("page-id", "")
    return (
        unquote(path),
        record.offset,
        *map(get_field, ("warc-type", "warc-record-id", "warc-refers-to")),
        (
            int(page_id)
            if re.fullmatch(r"-?\d{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
            else None
        ),
        *map(get_field, ("warc-target-uri", "warc-date", "warc-payload-digest")),
        None if record.payload is None else len(record.payload),
        record.payload,
        record.damage,
    )


def _read_files(batches: Batches, strict: bool) -> Iterator[Sequence]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            with _open_stream(path, content) as stream:
                for record in read_records(stream):
                    if strict and record.damage:
                        raise CorruptArchiveError(
                            f"{path}, offset {record.offset}: {record.damage}"
                        )
                    rows.append(_row(path, record))
                    if (
                        buffered_bytes := buffered_bytes
                        + _ROW_BYTES
                        + len(record.payload or b"")
                    ) > CHUNK_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
            yield list(zip(*rows))


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    stream_from_bytes: int = 2**26,
) -> DataFrame:
    """Read the ``.warc.gz`` files in a folder as ``RECORD_SCHEMA`` rows. Each file is read sequentially by one task.

    Lengths and digests are validated. A corrupt record fails the job if ``strict`` is set, and otherwise produces a
    row with the error in ``damage`` and no payload. Revisits also have no payload, and missing fields are NULL.
    Spark loads small files fully into memory. Files of at least ``stream_from_bytes`` are streamed through PyArrow,
    which must be able to access them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    path = F.col("_metadata.file_path").alias("path")
    small_files = files.filter(F.col("length") < stream_from_bytes).select(
        path, "content"
    )
    large_files = files.filter(F.col("length") >= stream_from_bytes).select(
        path, F.lit(None).cast("binary")
    )
    return map_arrow_columns(
        small_files.union(large_files),
        partial(_read_files, strict=strict),
        RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, fill_cols: Sequence[str] = ("payload_bytes", "payload")
) -> DataFrame:
    """Fill each revisit's ``fill_cols`` from the response it references, and add that page id as ``refers_to``.

    Revisits whose response is missing keep their NULLs. ``records`` is scanned several times, so persist it first.
    """
    referenced_ids = (
        records.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    responses = records.filter("record_type = 'response'").join(
        referenced_ids, "record_id", "left_semi"
    )
    responses = responses.groupBy("record_id").agg(
        F.first(F.struct("page_id", *fill_cols))
    )
    joined = checkpoint_and_join(
        records,
        responses.toDF("refers_to_record", "response"),
        ["refers_to_record"],
        "left",
    )
    filled = {name: F.coalesce(name, f"response.{name}") for name in fill_cols}
    return joined.withColumns({**filled, "refers_to": F.col("response.page_id")}).drop(
        "response"
    )
