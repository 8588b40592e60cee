"""Write web pages to ``.warc.zst`` archives and read them back, with one stream per task.

Archives can be stored on any file system that PyArrow can access from the executors. Hadoop URI schemes
are accepted too.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.llm import warc_format
from touchline.llm.batches import SLICE_BYTES, map_slices
from touchline.llm.corpus import deduplicate_by_key
from touchline.operators.skew import broadcast_if_small, repartition_by_keys
from touchline.storage import qualify_path, saved, scratch_tables

# The standard WARC profile for revisit records that omit a payload already stored in an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_PLACEHOLDER_URL = "about:blank"
# Maps each supported Hadoop URI scheme to its PyArrow equivalent.
_HADOOP_TO_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    scheme: scheme for scheme in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}


class WarcRecord(NamedTuple):
    """An output row of ``read_archives``."""

    path: str
    offset: int
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    url: str | None = None
    date: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None


_RECORD_SCHEMA = (
    "path string, offset bigint, record_type string, record_id string, refers_to string, url string, date string, "
    "payload binary, payload_bytes bigint, payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return each archive's ``path`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as
    a response record and the others as revisit records. An archive rolls over once it reaches
    ``archive_bytes``. It becomes visible only when complete and is named after its first page, so task
    retries do not create duplicates.

    Null html is treated as empty, a null url becomes ``about:blank``, and invalid URI characters are
    percent-encoded. Rows with a null id are dropped; rows are deduplicated by id, keeping the greatest
    html. Other columns are ignored, and empty input writes no archive. A ``folder`` with an unsupported
    file system scheme is rejected before any work is done.
    """
    folder, timestamp = (
        qualify_path(pages.sparkSession, folder),
        f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    to_arrow_uri(folder)
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = deduplicate_by_key(pages, "page_id", "html").select(
        "page_id", "url", *alias_columns(payload=payload, digest=F.sha2(payload, 256))
    )
    originals = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(original=F.min("page_id"), copies=F.count("*")))
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        remaining_batches = (
            [_format_page_record(date=timestamp, **page) for page in batch.to_pylist()]
            for batch in batches
        )
        for first_batch in batches:
            path = f"{folder}/pages-{first_batch['page_id'][0]}.warc.zst"
            records = [
                _format_page_record(date=timestamp, **page)
                for page in first_batch.to_pylist()
            ]
            yield [
                [path],
                [_write_archive(path, records, remaining_batches, archive_bytes)],
            ]

    with scratch_tables(pages.sparkSession) as save:
        pages_with_originals = pages.join(
            broadcast_if_small(save(originals)), "digest", "left"
        ).sortWithinPartitions("page_id")
        return saved(
            map_slices(
                pages_with_originals,
                write_partition,
                "path string, records bigint",
                "payload",
            )
        )


def _format_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    def format_record_id(target_page_id: int) -> str:
        return f"<urn:x-page:{digest[:16]}:{target_page_id}>"

    is_revisit = original not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **(
            {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": format_record_id(original),
            }
            if is_revisit
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.format_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return warc_format.format_record(headers, block)


def _write_archive(
    path: str,
    first_batch: list[bytes],
    remaining_batches: Iterator[list[bytes]],
    archive_bytes: int,
) -> int:
    """Write batches of records until the archive reaches ``archive_bytes``, and return the record count."""
    file_system, target_path = _resolve_filesystem(path)
    parent_dir = target_path.rpartition("/")[0]
    record_count = 0
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as file:
        compressor = warc_format.begin_archive(file, first_batch)
        for records in chain([first_batch], remaining_batches):
            file.write(b"".join(map(compressor.compress, records)))
            record_count += len(records)
            if file.tell() >= archive_bytes:
                break
    file_system.move(temp_path, target_path)
    return record_count


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Return null for any other id."""
    return F.regexp_extract(
        record_id, r"^<urn:x-page:[0-9a-f]+:(-?[0-9]+)>$", 1
    ).try_cast("bigint")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``folder``."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    ).select("path")


def read_archives(archives: DataFrame, most_record_bytes: int = 1 << 30) -> DataFrame:
    """Read the archives listed in the ``path`` column and return one ``WarcRecord`` row per frame.

    The ``payload`` is the body for HTTP records and the whole block for other records. Revisit records
    have no payload, but report the size and SHA-256 of the referenced payload if they declare them.
    A frame that is corrupt, malformed or larger than ``most_record_bytes`` produces a row with only
    ``path``, ``offset`` and ``error``, and reading continues with the next frame.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, source_path = _resolve_filesystem(path)
            with io.BufferedReader(
                file_system.open_input_file(source_path), SLICE_BYTES
            ) as file:
                for offset, content in warc_format.read_frames(file, most_record_bytes):
                    buffer.append(_decode_record(path, offset, content))
                    buffered_bytes += len(buffer[-1].payload or b"") + 1024
                    if buffered_bytes >= SLICE_BYTES:
                        yield list(zip(*buffer))
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_slices(
        repartition_by_keys(archives.select("path").dropna(), "path").distinct(),
        read_partition,
        _RECORD_SCHEMA,
        "path",
    )


def _decode_record(
    path: str, offset: int, content: bytes | warc_format.WarcFormatError
) -> WarcRecord:
    if isinstance(content, warc_format.WarcFormatError):
        return WarcRecord(path, offset, error=str(content))
    try:
        headers, payload = warc_format.parse_record(content)
        http_headers, declared_digest = {}, headers.get("warc-payload-digest", "")
        if payload and headers.get("content-type", "").startswith("application/http"):
            _, http_headers, payload = warc_format.parse_message(payload)
        if headers["warc-type"] == "revisit":
            payload_fields = (
                None,
                warc_format.parse_content_length(http_headers),
                warc_format.parse_hex_digest(declared_digest),
            )
        else:
            payload_fields = (
                payload,
                len(payload),
                warc_format.check_digest(payload, declared_digest),
            )
    except warc_format.WarcFormatError as error:
        return WarcRecord(path, offset, error=str(error))
    header_fields = (
        headers.get(f"warc-{name}")
        for name in ("type", "record-id", "refers-to", "target-uri", "date")
    )
    return WarcRecord(path, offset, *header_fields, *payload_fields)


def to_arrow_uri(path: str) -> str:
    """Convert a Hadoop ``path`` to a PyArrow URI. Raise ``ValueError`` if the scheme is unsupported."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return path
    if scheme not in _HADOOP_TO_ARROW_SCHEMES:
        raise ValueError(
            f"archives cannot be kept on {scheme}; use one of {', '.join(_HADOOP_TO_ARROW_SCHEMES)}"
        )
    return f"{_HADOOP_TO_ARROW_SCHEMES[scheme]}:/{quote(rest, ':/@')}"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(path))
