"""Token ids stored as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a directory of ``part-NNNNNN.tfrecord`` files and a Parquet table, ``index``. Records use TFRecord
framing, with all numbers little-endian::

    length uint64 | masked CRC-32C of the length | payload | masked CRC-32C of the payload
    payload: doc_id int64 | doc_id presence flag, one byte | bytes per id (2 or 4), one byte | token ids, unsigned

The index is committed last, so its presence means the dataset is complete.
"""

import struct
from collections.abc import Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.checksums import masked_crc32c
from shopfloor.llm.columns import normalize_text
from shopfloor.llm.files import create_output_dir, new_file, open_file
from shopfloor.llm.libraries import HuggingFaceEncoder, library_encoder
from shopfloor.llm.texts import as_list, from_byte_buffer, lengths_to_offsets
from shopfloor.llm.workers import (
    map_batches,
    get_value_sizes,
    slice_bounds,
    slice_batches,
    get_shuffle_partitions,
)
from shopfloor.sources.folder import Folder

INDEX_SCHEMA = "part INT, offset BIGINT, length BIGINT, doc_id BIGINT, n_tokens BIGINT, start_in_part BIGINT"

_LENGTH_STRUCT = struct.Struct("<Q")
_CHECKSUM_STRUCT = struct.Struct("<I")
_PAYLOAD_HEADER_STRUCT = struct.Struct("<q?B")
_PAYLOAD_START = _LENGTH_STRUCT.size + _CHECKSUM_STRUCT.size
_CHUNK_BYTES = 4 << 20


class CorruptRecordError(ValueError):
    """Raised when a record's length or checksums do not match its contents."""


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each full text with the ``tokenizers`` library, append ``end_id``, and write one record per row.

    Records are sorted across all files by the integer ``id_col``, ascending with nulls last, and ties are broken by a
    hash of the text. Duplicate rows each get a record, and a null or empty text is stored as just ``end_id``. Other
    columns are ignored. Empty input produces an empty index. ``path`` must be new or empty.

    Texts are shuffled once, by range partitioning, and each task streams its partition into one file.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())
    output_dir = create_output_dir(spark, path)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("tie")]
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        normalize_text(text_col).alias("text"),
    )
    # Include the input partition id in the range key so that heavily duplicated rows do not skew one partition.
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    index = map_batches(
        sorted_df,
        lambda batches: _write_part(
            batches, output_dir, library_encoder(tokenizer_bc.value), end_id
        ),
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{output_dir}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's location (``part``, ``offset``, ``length``), ``doc_id``, ``n_tokens`` and ``start``,
    the total number of tokens in all preceding records."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    part_totals = index.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    part_start = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    return (
        index.join(part_totals.select("part", part_start.alias("before")), "part")
        .withColumn("start", F.col("before") + F.col("start_in_part"))
        .drop("before", "start_in_part")
    )


def read_token_records(
    spark: SparkSession,
    path: str,
    index: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all records, or for the given ``index`` rows in their order.

    With ``as_bytes``, ``ids`` is a binary of little-endian 32-bit integers instead of an array, which is much cheaper
    to pass downstream. Every length and checksum is verified, and a mismatch raises CorruptRecordError in the task.
    """
    if index is None:
        # Repartition explicitly, or Spark would size the read tasks by the small index rather than by the records.
        chunk_id = F.expr(f"offset DIV {_CHUNK_BYTES}")
        partitioned_index = read_index(spark, path).repartition(
            get_shuffle_partitions(spark), "part", chunk_id
        )
        index = partitioned_index.sortWithinPartitions("part", "offset")
    locations_df = index.select("part", "offset", "length", "start")
    dataset_dir = Folder(spark, path).address()
    schema = (
        f"doc_id BIGINT, start BIGINT, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
    )
    return map_batches(
        locations_df,
        lambda batches: _read_records(batches, dataset_dir, as_bytes),
        schema,
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a shuffled order determined by ``seed``, e.g. one seed per epoch. Only the index is sorted."""
    sort_key = F.xxhash64(F.lit(seed), "start")
    index = (
        read_index(spark, path)
        .repartitionByRange(get_shuffle_partitions(spark), sort_key)
        .sortWithinPartitions(sort_key)
    )
    return read_token_records(spark, path, index)


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Wrap each payload in TFRecord framing: length, length checksum, payload, payload checksum."""
    lengths = [_LENGTH_STRUCT.pack(len(payload)) for payload in payloads]
    fields = zip(
        lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads), strict=True
    )
    return [
        length
        + _CHECKSUM_STRUCT.pack(length_crc)
        + payload
        + _CHECKSUM_STRUCT.pack(payload_crc)
        for length, length_crc, payload, payload_crc in fields
    ]


def _part_path(dataset_dir: str, part: int) -> str:
    return f"{dataset_dir}/part-{part:06d}.tfrecord"


def _serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        _PAYLOAD_HEADER_STRUCT.pack(doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = _PAYLOAD_HEADER_STRUCT.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_PAYLOAD_HEADER_STRUCT.size
    )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    output_dir: str,
    encoder: HuggingFaceEncoder,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to its part file and yield their index rows."""
    slices = slice_batches(batches, "text")
    if (first_slice := next(slices, None)) is None:
        return
    part = TaskContext.get().partitionId()
    bytes_written = 0
    tokens_written = 0
    with new_file(_part_path(output_dir, part)) as sink:
        for docs in chain([first_slice], slices):
            encoded = encoder.encode(docs["text"])
            sequences = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            doc_sequences = zip(docs["doc_id"].to_pylist(), sequences, strict=True)
            records = frame_records(
                [
                    _serialize(doc_id, np.append(ids, end_id))
                    for doc_id, ids in doc_sequences
                ]
            )
            sink.write(b"".join(records))
            byte_offsets = bytes_written + lengths_to_offsets(
                np.array([len(record) for record in records])
            )
            token_offsets = tokens_written + lengths_to_offsets(
                get_value_sizes(encoded) + 1
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "part": np.full(len(records), part, np.int32),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "doc_id": docs["doc_id"],
                    "n_tokens": np.diff(token_offsets),
                    "start_in_part": token_offsets[:-1],
                }
            )


def _read_records(
    batches: Iterator[pa.RecordBatch], dataset_dir: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(batch["length"].to_numpy()):
            index_rows = batch[start:end]
            byte_ranges = list(
                zip(
                    *(
                        as_list(index_rows[name])
                        for name in ("part", "offset", "length")
                    ),
                    strict=True,
                )
            )
            records = _read_byte_ranges(dataset_dir, byte_ranges)
            payloads = [
                record[_PAYLOAD_START : -_CHECKSUM_STRUCT.size] for record in records
            ]
            for (part, offset, _), actual, expected in zip(
                byte_ranges, records, frame_records(payloads), strict=True
            ):
                if actual != expected:
                    raise CorruptRecordError(
                        f"The record at byte {offset} of {_part_path(dataset_dir, part)} is damaged"
                    )
            doc_ids, sequences = zip(*map(_deserialize, payloads), strict=True)
            offsets = lengths_to_offsets(np.array([len(ids) for ids in sequences]))
            flat_ids = np.concatenate(sequences).astype("<i4")
            if as_bytes:
                ids = from_byte_buffer(flat_ids.view(np.uint8), 4 * offsets).cast(
                    pa.binary()
                )
            else:
                ids = pa.ListArray.from_arrays(offsets.astype(np.int32), flat_ids)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": index_rows["start"],
                    "ids": ids,
                }
            )


def _read_byte_ranges(
    dataset_dir: str, byte_ranges: list[tuple[int, int, int]]
) -> list[bytes]:
    """Read each (part, offset, length) range, opening each file once and coalescing adjacent ranges into one request."""
    records = {}
    for part, part_ranges in groupby(
        sorted(set(byte_ranges)), key=lambda byte_range: byte_range[0]
    ):
        _, offsets, lengths = np.array(list(part_ranges)).T
        ends = offsets + lengths
        with open_file(_part_path(dataset_dir, part)) as source:
            for run in np.split(
                np.stack([offsets, ends], axis=1),
                np.flatnonzero(offsets[1:] != ends[:-1]) + 1,
            ):
                run_start = int(run[0, 0])
                content = source.read_at(int(run[-1, 1]) - run_start, run_start)
                records |= {
                    (part, start): content[start - run_start : end - run_start]
                    for start, end in run.tolist()
                }
    return [records[part, offset] for part, offset, _ in byte_ranges]
