"""Binary token records: their bytes, their order, their index and their checks."""

import random
import struct
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shopfloor.llm.checksums import crc32c
from shopfloor.llm.files import new_file
from shopfloor.llm.pre_tokens import resolve_tokenizer_path
from shopfloor.llm.token_records import (
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.builders import Stop, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER = "byte_bpe_50k.json"
ROWS = make_edge_case_rows() + [(1000 - n, generate_text(n, n)) for n in range(60)]


def bitwise_crc32c(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (0x82F63B78 if register & 1 else 0)
    return register ^ 0xFFFFFFFF


def masked_crc32c(message):
    crc = bitwise_crc32c(message)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = tmp_path_factory.mktemp("token records")
    write_token_records(
        with_conflicting_columns(make_documents_df(session, ROWS), "tie"),
        str(path),
        resolve_tokenizer_path(TOKENIZER),
        end_id=2,
    )
    assert len(list(path.glob("*.tfrecord"))) > 1
    return str(path)


def test_crc32c_matches_bitwise_reference():
    rng = random.Random(3)
    messages = [
        rng.randbytes(size) for size in [*range(140), 1019, 1020, 1021, 20_000]
    ] + [bytes(32)]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_records_contain_all_token_ids_ordered_by_doc_id(spark, stored):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    starts, doc_ids, sequences = zip(
        *collect_sorted_rows(
            read_token_records(spark, stored), "start", "doc_id", "ids"
        )
    )
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in ROWS
    ]
    assert Counter(zip(doc_ids, map(tuple, sequences))) == Counter(expected)
    assert list(doc_ids) == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert list(starts) == list(accumulate(map(len, sequences), initial=0))[:-1]


def test_shuffled_read_is_a_permutation_determined_by_seed(spark, stored):
    baseline, same_seed_rows, other_seed_rows = (
        collect_rows(read_shuffled(spark, stored, seed), "start", "ids")
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
    assert (
        baseline
        != sorted(baseline)
        == collect_sorted_rows(read_token_records(spark, stored), "start", "ids")
    )


def test_index_supports_single_record_lookup(spark, stored):
    index_entry_df = read_index(spark, stored).filter("doc_id = 4")
    assert collect_rows(read_token_records(spark, stored, index_entry_df), "ids") == [
        ([64, 2],)
    ]


@pytest.mark.parametrize(("end_id", "layout"), [(2, "<q?BHH"), (70_000, "<q?BII")])
def test_record_byte_layout(spark, tmp_path, end_id, layout):
    write_token_records(
        make_documents_df(spark, [(7, "a")]),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        end_id,
    )
    payload = struct.pack(layout, 7, True, struct.calcsize(layout[-1]), 64, end_id)
    length = struct.pack("<Q", len(payload))
    (file,) = tmp_path.glob("*.tfrecord")
    assert file.read_bytes() == length + masked_crc32c(
        length
    ) + payload + masked_crc32c(payload)
    assert collect_rows(read_token_records(spark, str(tmp_path))) == [
        (7, 0, [64, end_id])
    ]


def test_detects_corruption_and_rejects_existing_output(spark, tmp_path):
    docs = make_documents_df(spark, [(7, "some words")])
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    write_token_records(docs, str(tmp_path), tokenizer_path, 2)
    with pytest.raises(FileExistsError):
        write_token_records(docs, str(tmp_path), tokenizer_path, 2)
    (file,) = tmp_path.glob("*.tfrecord")
    original = file.read_bytes()
    # Corrupt the length header, corrupt a token ID, and truncate the file.
    for corrupted in (
        b"\xff" + original[1:],
        original[:22] + b"\xff" + original[23:],
        original[:-3],
        b"",
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="at byte 0 .* is damaged"):
            read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_records(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(TOKENIZER),
        2,
    )
    assert collect_rows(read_token_records(spark, str(tmp_path))) == []


def test_failed_write_leaves_no_visible_file_and_retry_succeeds(tmp_path):
    file = tmp_path / "part"
    with pytest.raises(Stop), new_file(f"file://{file}") as sink:
        sink.write(b"half")
        raise Stop
    assert not file.exists()
    for _ in range(2):
        with new_file(f"file:{file}") as sink:
            sink.write(b"whole")
    assert file.read_bytes() == b"whole"
