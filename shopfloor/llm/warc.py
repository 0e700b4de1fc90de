"""Read and write web pages as WARC archives, with one gzip member per record.

Each archive is read sequentially by a single task, which decompresses it incrementally, delimits records by
Content-Length and verifies their digests. Parallelism depends on the archive count, so the writer limits their size.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopfloor.llm.columns import align_key_type, normalize_text
from shopfloor.llm.files import create_output_dir, new_file, open_file
from shopfloor.llm.ranking import with_duplicate_index
from shopfloor.llm.warc_format import (
    Record,
    WarcError,
    compress_record,
    format_headers,
    read_records,
    parse_int64,
)
from shopfloor.llm.workers import (
    SLICE_SIZE,
    map_batches,
    slice_batches,
    get_shuffle_partitions,
)
from shopfloor.workspace import materialize

RECORD_COLUMNS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "captured_at": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "content_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "fault": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_ROW_OVERHEAD_BYTES = 512


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each ``archive`` with its ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is stored as a
    response, and the rest as revisits that refer to it. Null IDs sort last, and a duplicate row is a revisit of its
    first copy. Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Other columns are ignored. Empty input produces no archives. ``path`` must be new
    or empty.

    Pages are partitioned by ID, URL and digest, and duplicate rows are salted, so neither a widely shared payload nor
    a heavily duplicated row causes skew. The writer rolls over to a new archive once ``archive_bytes`` is reached.
    """
    spark = pages.sparkSession
    output_dir = create_output_dir(spark, path)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        *[normalize_text(name).alias(name) for name in ("url", "html")],
    )
    # A struct join key makes the join null-safe for null IDs.
    key = F.struct("page_id", "url", F.sha2("html", 256).alias("digest"))
    keyed_pages = pages.select(
        key.alias("key"), F.col("html").cast("binary").alias("payload")
    )
    page_keys = materialize(
        keyed_pages.select("key", F.octet_length("payload").alias("bytes"))
    )
    num_salts = get_shuffle_partitions(spark)
    first_captures = _find_first_captures(
        page_keys.where(F.col("bytes") >= min_revisit_bytes), num_salts
    )
    is_first = (F.col("repeat") == 0) & (F.col("key") == F.col("first"))
    pages_to_write = (
        with_duplicate_index(
            align_key_type(keyed_pages, page_keys, "key"), "key", keys=page_keys
        )
        .fillna({"repeat": 0})
        .withColumn("salt", F.col("repeat") % num_salts)
        .repartition("key", "salt")
        .join(first_captures, ["key", "salt"], "left")
        .sortWithinPartitions("key", "salt", "repeat")
        .select(
            "key.*",
            "repeat",
            "payload",
            F.when(~is_first, F.col("first")).alias("original"),
        )
    )
    manifest = map_batches(
        pages_to_write,
        lambda batches: _write_archives(batches, output_dir, warc_date, archive_bytes),
        "archive STRING, records BIGINT",
    )
    return materialize(manifest)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Recursively read the ``*.warc.gz`` files at ``path`` into one ``RECORD_COLUMNS`` row per record.

    ``offset`` is the byte offset of the record's gzip member. A revisit has a null ``payload``, but carries the size
    and digest of the original. Missing headers are null. A truncated or malformed record, or a digest mismatch, raises
    WarcError. If ``strict`` is false, it produces a row with ``fault`` set instead, and reading continues.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    schema = from_arrow_schema(RECORD_COLUMNS).toDDL()
    return map_batches(
        files.select("path"), lambda batches: _read_archives(batches, strict), schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if present in the given ``read_warc`` output."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialize(records.where(is_revisit).drop("payload"))
    non_revisits = records.where(~is_revisit)
    payloads = non_revisits.select(
        F.col("record_id").alias("refers_to_record"), "payload"
    )
    referenced_payloads = payloads.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    originals = materialize(referenced_payloads.dropDuplicates(["refers_to_record"]))
    return non_revisits.unionByName(
        revisits.join(originals, "refers_to_record", "left")
    )


def _find_first_captures(page_keys: DataFrame, num_salts: int) -> DataFrame:
    """Map each ``key`` and ``salt`` with a duplicated payload to the key of the ``first`` page with that payload."""
    page_keys = page_keys.select("key", "key.digest")
    first_key = F.min(F.struct(F.col("key.page_id").isNull(), "key"))["key"]
    duplicate_digests = (
        page_keys.groupBy("digest")
        .agg(first_key.alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    key_counts = (
        page_keys.join(materialize(duplicate_digests), "digest")
        .groupBy("key", "first")
        .count()
    )
    salt = F.explode(F.expr(f"sequence(0L, least(count, {num_salts}) - 1)"))
    return materialize(key_counts.select("key", salt.alias("salt"), "first"))


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    output_dir: str,
    warc_date: str,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_page_record(page, warc_date)
        for pages in slice_batches(batches, "payload")
        for page in pages.to_pylist()
    )
    for archive_index, first_member in enumerate(members):
        filename = (
            f"part-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
        )
        record_count = bytes_written = 0
        with new_file(f"{output_dir}/{filename}") as sink:
            sink.write(_build_warcinfo_record(filename, warc_date))
            for member in chain([first_member], members):
                sink.write(member)
                record_count, bytes_written = record_count + 1, bytes_written + len(
                    member
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [f"{output_dir}/{filename}"], "records": [record_count]}
        )


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _derive_record_id(warc_date, filename),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        headers, b"software: shopfloor\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict[str, Any], warc_date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    http_header_block = format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _derive_record_id(
            warc_date, digest, page["page_id"], page["url"], page["repeat"]
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _to_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return compress_record(headers, http_header_block + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _derive_record_id(
            warc_date, digest, original["page_id"], original["url"], 0
        ),
        "WARC-Refers-To-Target-URI": _to_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
        "WARC-Truncated": "length",
    }
    return compress_record(headers | revisit_headers, http_header_block)


def _derive_record_id(*fields: object) -> str:
    """Return a deterministic record ID, so that a revisit can reference a response written by another task."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(repr(fields).encode()).digest()[:16], version=5).urn}>"


def _to_uri(url: str) -> str:
    return quote(url, safe=_URI_PUNCTUATION) or "about:blank"


def _read_archives(
    batches: Iterator[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    for archive_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        rows, buffered_bytes = [], 0
        with open_file(archive_path) as source:
            for record in read_records(io.BufferedReader(source, SLICE_SIZE)):
                if strict and record.fault:
                    raise WarcError(
                        f"{archive_path}, at byte {record.offset}: {record.fault}"
                    )
                rows.append(_record_to_row(archive_path, record))
                buffered_bytes += len(record.payload) + _ROW_OVERHEAD_BYTES
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_COLUMNS)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_COLUMNS)


def _record_to_row(archive_path: str, record: Record) -> dict[str, Any]:
    headers = record.headers
    has_payload = not record.fault and headers.get("warc-type") != "revisit"
    content_length = parse_int64(record.http_headers.get("content-length"))
    return {
        "archive": archive_path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "captured_at": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("warc-page-id")),
        "content_type": (record.http_headers or headers).get("content-type"),
        "payload": record.payload if has_payload else None,
        "payload_bytes": len(record.payload) if has_payload else content_length,
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": parse_int64(headers.get("warc-refers-to-page-id")),
        "fault": record.fault,
    }
