"""WARC 1.1 archives, compressed record by record with a shared Zstandard dictionary.

A `.warc.zst` file starts with a skippable frame that holds the dictionary, followed by one frame
per record. This allows random access to any record by offset, while the dictionary recovers the
compression that small frames lose by not sharing their headers and boilerplate.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, nullif, substring, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelearn.llm.batches import (
    MAX_SLICE_BYTES,
    chunk_by_size,
    split_batches_by_bytes,
)
from tablelearn.llm.frames import SaltedGroups, bounded_sample
from tablelearn.llm.text import text_or_empty
from tablelearn.storage import VersionedFolder, join, qualify_path, get_task_filesystem

# Constants defined by the WARC and Zstandard specifications.
VERSION_LINE = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER_FORMAT = "<II"

# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
SUFFIX, INDEX_FOLDER = ".warc.zst", "_index"

# The dictionary trainer needs a minimum number of samples, so smaller sets are repeated.
MIN_DICTIONARY_SAMPLES = 32

INDEX_SCHEMA = "page_id long, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string, offset long"
)


class WarcSettings(NamedTuple):
    """Options for writing archives.

    The dictionary is trained on the first `sample_bytes` of up to `sample_records` records. Files
    roll over at `archive_bytes`. Payloads under `min_revisit_bytes` are never deduplicated.
    """

    dictionary_bytes: int = 110 << 10
    sample_records: int = 1024
    sample_bytes: int = 16 << 10
    level: int = 3
    archive_bytes: int = 64 << 20
    min_revisit_bytes: int = 0


class Page(NamedTuple):
    """A page to archive. For a duplicate, `first_id` and `first_url` identify the original."""

    page_id: int | None
    url: str | None
    payload: bytes
    sha1: str
    first_id: int | None = None
    first_url: str | None = None


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _target_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join([VERSION_LINE, *field_lines, f"Content-Length: {len(block)}"])
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: tablelearn\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Page, date: str) -> bytes:
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page.payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, page.page_id, page.url, page.sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url),
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(page.sha1)),
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page.page_id,
    }
    if page.first_id is None:
        return _serialize_record(fields, http_header + page.payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, page.first_id, page.first_url, page.sha1),
        "WARC-Refers-To-Target-URI": _target_uri(page.first_url),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        REFERS_TO_PAGE_FIELD: page.first_id,
    }
    return _serialize_record(fields | revisit_fields, http_header)


def _build_dictionary(pages: DataFrame, date: str, settings: WarcSettings) -> bytes:
    truncated_df = pages.withColumn(
        "payload", substring("payload", 1, settings.sample_bytes)
    )
    sample = bounded_sample(truncated_df, settings.sample_records, "page_id").collect()
    records = [
        _build_warcinfo_record(SUFFIX, date),
        *(_build_page_record(Page(*row), date) for row in sample),
    ]
    records *= -(-MIN_DICTIONARY_SAMPLES // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8
    ).as_bytes()


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the id and URL of each page's original; `first_id` is null for pages stored in full."""
    digest_groups = SaltedGroups(pages, "sha1", "page_id")
    is_eligible = col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    first_id = F.min(when(is_eligible, col("page_id"))).alias("first_id")
    joined_df = digest_groups.attach(
        digest_groups.agg(first_id, min_by("url", "page_id").alias("first_url"))
    )
    return joined_df.withColumn("first_id", nullif("first_id", "page_id")).select(
        *Page._fields
    )


def _write_archives(
    pages: Iterator[Page],
    folder: str,
    dictionary: bytes,
    date: str,
    settings: WarcSettings,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's pages and yield the index entries of each completed file.

    Each file is written to a temporary path and renamed when complete. A task retry writes the same
    bytes under the same names, so executor failures leave no partial or duplicate records.
    """
    filesystem, root = get_task_filesystem(folder)
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(settings.level)
    compressor = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    for file_number, first_page in enumerate(pages):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_number:04d}{SUFFIX}"
        )
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        page_ids = []
        offsets = []
        lengths = []
        with filesystem.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            stream.write(
                struct.pack(
                    SKIPPABLE_HEADER_FORMAT,
                    DICTIONARY_FRAME_MAGIC,
                    len(compressed_dict),
                )
            )
            stream.write(compressed_dict)
            stream.write(compressor.compress(_build_warcinfo_record(file_name, date)))
            for page in chain([first_page], pages):
                page_ids.append(page.page_id)
                offsets.append(stream.tell())
                lengths.append(
                    stream.write(compressor.compress(_build_page_record(page, date)))
                )
                if stream.tell() >= settings.archive_bytes:
                    break
        filesystem.move(temp_path, f"{root}/{file_name}")
        index_columns = [
            pa.array(page_ids, pa.int64()),
            [file_name] * len(offsets),
            offsets,
            lengths,
        ]
        yield pa.record_batch(index_columns, ["page_id", "file", "offset", "length"])


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    settings: WarcSettings = WarcSettings(),
) -> DataFrame:
    """Write one WARC record per page, overwriting the folder, and return the record index.

    The payload is the page's text in UTF-8. Identical payloads are deduplicated: the page with the
    smallest integer id becomes a `response`, and the rest become `revisit` records with no payload.
    The index maps each `page_id` to its `file` and the `offset` and `length` of its frame.

    Null text becomes an empty payload, and a null or empty URL becomes `about:blank`; characters
    not allowed in a URI are percent-encoded. A page with a null id is archived but is never a
    revisit target. Duplicate rows produce identical records. Other columns are ignored. An empty
    DataFrame produces a folder with no archives.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    dictionary = _build_dictionary(payloads_df, date, settings)
    records_df = _with_revisit_targets(payloads_df, settings.min_revisit_bytes)
    with VersionedFolder(spark, folder).new_version() as path:
        output_path = qualify_path(spark, path)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = split_batches_by_bytes(batches, "payload")
            page_iter = (Page(**row) for chunk in chunks for row in chunk.to_pylist())
            return _write_archives(page_iter, output_path, dictionary, date, settings)

        sorted_df = records_df.sortWithinPartitions("sha1", "page_id", "url")
        sorted_df.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
            join(path, INDEX_FOLDER)
        )
    return spark.read.schema(INDEX_SCHEMA).parquet(
        join(path, INDEX_FOLDER, "*.parquet")
    )


def _frame_length(frame: memoryview) -> int:
    """Compute the length of the leading Zstandard frame from its block headers (RFC 8878)."""
    length = zstandard.frame_header_size(frame)
    is_last_block = False
    while not is_last_block:
        if length + 3 > len(frame):
            raise ValueError("the archive ends inside a record")
        header = int.from_bytes(frame[length : length + 3], "little")
        is_last_block = header & 1
        is_rle = header >> 1 & 3 == 1
        block_size = header >> 3
        length += 3 + (1 if is_rle else block_size)
    return length + 4 * zstandard.get_frame_parameters(frame).has_checksum


def _iter_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each record."""
    magic, dict_size = struct.unpack_from(SKIPPABLE_HEADER_FORMAT, archive)
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    offset = struct.calcsize(SKIPPABLE_HEADER_FORMAT) + dict_size
    dictionary = zstandard.decompress(archive[offset - dict_size : offset])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while offset < len(archive):
        end = offset + _frame_length(archive[offset:])
        yield offset, decompressor.decompress(archive[offset:end])
        offset = end


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its header fields and body."""
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _iter_page_rows(file_name: str, archive: memoryview) -> Iterator[dict]:
    for offset, record in _iter_records(archive):
        fields, body = _parse_headers(record)
        if fields["WARC-Type"] == "warcinfo":
            continue
        http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        has_payload = fields["WARC-Type"] == "response"
        if has_payload and _base32(hashlib.sha1(payload).digest()) != digest:
            raise ValueError(
                f"the record at {offset} of {file_name} does not match its digest"
            )
        page_id = fields.get(PAGE_FIELD)
        refers_to = fields.get(REFERS_TO_PAGE_FIELD)
        yield {
            "page_id": page_id and int(page_id),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": (
                len(payload) if has_payload else int(http_headers["Content-Length"])
            ),
            "payload_digest": digest,
            "payload": payload if has_payload else None,
            "file": file_name,
            "offset": offset,
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest archives that `write_warc` wrote to a folder, one row per page.

    The result follows `RECORD_SCHEMA`. A revisit record has a null `payload` but keeps the size and
    base32 SHA-1 digest of the original payload. A corrupt archive raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                rows = _iter_page_rows(file_name, memoryview(content.as_buffer()))
                for chunk in chunk_by_size(
                    rows, lambda row: 256 + row["payload_bytes"], MAX_SLICE_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    path = VersionedFolder(spark, folder).current_path()
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*" + SUFFIX)
        .load(path)
    )
    return files_df.select("_metadata.file_name", "content").mapInArrow(
        parse_archives, RECORD_SCHEMA
    )
