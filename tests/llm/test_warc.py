"""Tests for WARC round trips, revisit records, hand-built archives and corrupt input. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from shopfloor.llm.warc import read_warc, resolve_revisits, write_warc
from shopfloor.llm.warc_format import compress_record, read_records
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_dicts, with_conflicting_columns

LARGE, SMALL = "é" * 50, "é" * 49 + "e"
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING")


def read_page_records(spark, path):
    return read_warc(spark, str(path)).filter("record_type != 'warcinfo'")


def build_raw_warc_record(block, **headers):
    fields = {"WARC-Type": "resource", "Content-Length": len(block)} | headers
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        RECORD_LIKE_PAYLOAD,
        random.Random(0).randbytes(1_500_000).hex(),
        LARGE,
        LARGE,
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(texts)]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "key", "digest", "first", "repeat"
    )
    archives = collect_rows(
        write_warc(pages_df, f"{tmp_path}/my archives", archive_bytes=2000)
    )
    assert len(archives) > 3 and sum(
        record_count for _, record_count in archives
    ) == len(rows)

    records_df = resolve_revisits(read_page_records(spark, tmp_path / "my archives"))
    payloads = [(html or "").encode() for html in texts]
    assert collect_sorted_rows(
        records_df, "page_id", "url", "payload", "payload_bytes", "payload_digest"
    ) == [
        (n, url, payload, len(payload), f"sha256:{hashlib.sha256(payload).hexdigest()}")
        for (n, url, _), payload in zip(rows, payloads)
    ]
    for archive, offset in collect_rows(records_df, "archive", "offset"):
        with open(archive.removeprefix("file:"), "rb") as file:
            file.seek(offset)
            assert gzip.GzipFile(fileobj=file).read(10) == b"WARC/1.1\r\n"


def test_duplicate_large_payloads_become_revisits_of_lowest_page_id(
    strained_spark, tmp_path
):
    rows = [
        (9, "u9", LARGE),
        (4, "u4", LARGE),
        (4, "u4", LARGE),
        (None, None, LARGE),
        (4, "u4", LARGE + "!"),
    ]
    rows += [(1, "a b\r\nWARC-Type: x", SMALL), (2, "", SMALL), (2, "", SMALL)]
    write_warc(make_pages_df(strained_spark, rows), str(tmp_path))
    records = collect_dicts(read_page_records(strained_spark, tmp_path))
    assert Counter(
        (r["page_id"], r["url"], r["record_type"], r["refers_to_page"]) for r in records
    ) == {
        (4, "u4", "response", None): 2,
        (4, "u4", "revisit", 4): 1,
        (9, "u9", "revisit", 4): 1,
        (None, "about:blank", "revisit", 4): 1,
        (1, "a%20b%0D%0AWARC-Type:%20x", "response", None): 1,
        (2, "about:blank", "response", None): 2,
    }
    payloads = {record["record_id"]: record["payload"] for record in records}
    assert len(payloads) == len(rows)
    assert {
        payloads[record["refers_to_record"]]
        for record in records
        if record["refers_to_page"]
    } == {LARGE.encode()}


def test_empty_input_produces_no_records(spark, tmp_path):
    assert collect_rows(write_warc(make_pages_df(spark, []), str(tmp_path))) == []
    assert collect_rows(read_warc(spark, str(tmp_path))) == []


def test_parses_base32_digests_and_folded_headers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    headers = {
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;\r\n msgtype=response",
    }
    (record,) = read_records(
        io.BytesIO(
            build_raw_warc_record(
                b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\nbody", **headers
            )
        )
    )
    assert (record.payload, record.http_headers, record.fault) == (
        b"body",
        {"server": "test"},
        None,
    )


# Deliberately corrupted gzip members.
@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (
            build_raw_warc_record(b"body", **{"WARC-Block-Digest": "sha256:00"}),
            "warc-block-digest",
        ),
        (
            build_raw_warc_record(b"body", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "warc-payload-digest",
        ),
        (build_raw_warc_record(b"body", **{"Content-Length": 3}), "Content-Length"),
        (
            build_raw_warc_record(b"body", **{"Content-Length": 10**12}),
            "Content-Length",
        ),
        (
            build_raw_warc_record(b"body", **{"Content-Length": "many"}),
            "Content-Length",
        ),
        (gzip.compress(b"no headers"), "headers do not end"),
        (build_raw_warc_record(b"body")[:-6] + b"\0" * 6, "incorrect"),
        (b"noise" * 9000, "header check"),
    ],
    ids=[
        "block",
        "payload",
        "short",
        "long",
        "no length",
        "no headers",
        "gzip trailer",
        "noise",
    ],
)
def test_reports_corrupt_record_and_continues_reading(damaged, fault):
    valid_member = compress_record({"WARC-Type": "resource"}, b"sound")
    before, corrupt, after = read_records(
        io.BytesIO(valid_member + damaged + valid_member)
    )
    assert (before.payload, after.payload, after.offset) == (
        b"sound",
        b"sound",
        len(valid_member + damaged),
    )
    assert corrupt.offset == len(valid_member) and fault in corrupt.fault


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        build_raw_warc_record(b"whole")
        + build_raw_warc_record(b"cut short for the test")[:-20]
    )
    with pytest.raises(PythonException, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()
    lenient_df = read_warc(spark, str(tmp_path), strict=False)
    assert collect_rows(lenient_df, "payload", "fault") == [
        (b"whole", None),
        (None, "The file ends within a record"),
    ]
