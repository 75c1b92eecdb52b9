"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder contains ``parts/<part>.records``, ``parts/<part>.index`` and a ``manifest`` table,
which lists the parts and is written last. All numbers are little-endian.

    record   payload length (u64), length checksum (u32), payload, payload checksum (u32)
    payload  doc_id (i64), doc_id non-null flag (u8), bytes per token id (u8), token ids
    index    per record: byte offset (i64) and token offset (i64) within the file

Checksums are masked CRC-32s (rotated and offset), so they stay reliable for data containing CRCs.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.corpus import doc_id, text_or_empty
from pricewright.llm.tasks import materialise, split_text_batches
from pricewright.llm.tokenizing import ID_TYPE, RUN_BYTES, Encoder, broadcast_encoder
from pricewright.operators.common.arrays import Batches
from pricewright.operators.common.ordering import with_running_totals
from pricewright.sources import storage
from pricewright.sources.tables import compute_num_partitions
from pricewright.sources.task_files import SharedFolder

FILE_BYTES = 256 * 2**20

_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_PAYLOAD_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_FORMAT = "<qq"
_CRC_MASK_DELTA = 0xA282EAD8
_PART_SCHEMA = "part string, n_records bigint, n_tokens bigint, n_bytes bigint"
_SEQUENCE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a file is truncated, fails a checksum or does not match its index."""


class _TokenSequence(NamedTuple):
    doc_id: int | None
    start: int
    n_tokens: int
    ids: bytes


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _frame_payload(payload: bytes) -> bytes:
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def _read_checked(file: pa.NativeFile, size: int, part: str) -> bytes:
    data = file.read(size)
    if len(data) < size or file.read(struct.calcsize(_CHECKSUM_FORMAT)) != _checksum(
        data
    ):
        raise CorruptRecordError(f"{part}.records is cut short or fails a checksum")
    return data


def _read_record(file: pa.NativeFile, part: str, start: int) -> _TokenSequence:
    """Read and verify the record at the file's current position."""
    (length,) = struct.unpack(
        _LENGTH_FORMAT, _read_checked(file, struct.calcsize(_LENGTH_FORMAT), part)
    )
    payload = _read_checked(file, length, part)
    document_id, has_doc_id, bytes_per_id = struct.unpack_from(
        _PAYLOAD_HEADER_FORMAT, payload
    )
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return _TokenSequence(
        document_id if has_doc_id else None,
        start,
        len(ids),
        ids.astype(ID_TYPE).tobytes(),
    )


def _encode_records(batches: Batches, encoder: Encoder) -> Iterator[tuple[bytes, int]]:
    """Yield the serialised record and token count of each document."""
    bytes_per_id = 2 if encoder.largest_id < 2**16 else 4
    for chunk in split_text_batches(batches, RUN_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = ids.astype(f"<u{bytes_per_id}")
        for document_id, (start, end) in zip(
            chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            header = struct.pack(
                _PAYLOAD_HEADER_FORMAT,
                document_id or 0,
                document_id is not None,
                bytes_per_id,
            )
            yield _frame_payload(header + ids[start:end].tobytes()), end - start


def _write_part(
    folder: SharedFolder,
    part: str,
    records: Iterable[tuple[bytes, int]],
    file_bytes: int,
) -> pa.RecordBatch:
    """Write records until the file reaches ``file_bytes``, and return the part's statistics."""
    n_records = n_tokens = n_bytes = 0
    with folder.create(f"{part}.index") as index_file, folder.create(
        f"{part}.records"
    ) as records_file:
        for record, token_count in records:
            index_file.write(struct.pack(_INDEX_ENTRY_FORMAT, n_bytes, n_tokens))
            records_file.write(record)
            n_records, n_tokens, n_bytes = (
                n_records + 1,
                n_tokens + token_count,
                n_bytes + len(record),
            )
            if n_bytes >= file_bytes:
                break
    return pa.record_batch(
        {
            "part": [part],
            "n_records": [n_records],
            "n_tokens": [n_tokens],
            "n_bytes": [n_bytes],
        }
    )


def write_records(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize documents and write one record per row, sorted by doc_id, to an empty folder.

    Null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with the same
    id are ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest. Task retries are idempotent: they rewrite the same files.
    """
    spark = docs.sparkSession
    if storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(spark, f"{folder}/parts")
    parts_folder = storage.qualify_path(spark, f"{folder}/parts")
    encoder = broadcast_encoder(spark, tokenizer, end_id)

    def write_partition(batches: Batches) -> Batches:
        shared_folder = SharedFolder(parts_folder)
        records = _encode_records(batches, encoder.get())
        for part_number, first_record in enumerate(records):
            part = f"{TaskContext.get().partitionId():08d}-{part_number:06d}"
            yield _write_part(
                shared_folder, part, chain([first_record], records), file_bytes
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts_df = docs.select(doc_id(), text_or_empty())
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts_df = materialise(sorted_df.mapInArrow(write_partition, _PART_SCHEMA)).rows
    running_totals_df = with_running_totals(parts_df, [], ["part"], ["n_tokens"])
    first_token = (F.col("n_tokens_through") - F.col("n_tokens")).alias("first_token")
    running_totals_df.select(*parts_df.columns, first_token).write.parquet(
        f"{folder}/manifest"
    )


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and repartition it based on the total size of the listed files."""
    manifest_df = spark.read.schema(f"{_PART_SCHEMA}, first_token bigint").parquet(
        f"{folder}/manifest"
    )
    n_bytes = manifest_df.agg(F.sum("n_bytes")).first()[0] or 0
    return manifest_df.repartitionByRange(
        compute_num_partitions(spark, n_bytes, RUN_BYTES, FILE_BYTES), "part"
    )


def _read_index(folder: SharedFolder, part: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and corpus-wide token offset of each record in a part."""
    with folder.stream(f"{part['part']}.index") as file:
        data = file.read()
    if len(data) != part["n_records"] * struct.calcsize(_INDEX_ENTRY_FORMAT):
        raise CorruptRecordError(f"{part['part']}.index does not match the manifest")
    byte_offsets, token_offsets = np.frombuffer(data, "<i8").reshape(-1, 2).T
    return byte_offsets, token_offsets + part["first_token"]


def _batch_sequences(sequences: Iterator[_TokenSequence]) -> Batches:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    for first_row in sequences:
        rows = [first_row]
        batch_bytes = len(first_row.ids)
        while batch_bytes < RUN_BYTES and (row := next(sequences, None)):
            rows.append(row)
            batch_bytes += len(row.ids)
        yield pa.record_batch(
            list(map(pa.array, zip(*rows), types)), names=_TokenSequence._fields
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify all records, returning doc_id, start (token offset), n_tokens and 32-bit ids."""
    parts_folder = storage.qualify_path(spark, f"{folder}/parts")

    def scan_parts(batches: Batches) -> Iterator[_TokenSequence]:
        shared_folder = SharedFolder(parts_folder)
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            expected_start = part["first_token"]
            with shared_folder.stream(f"{part['part']}.records") as file:
                for start in _read_index(shared_folder, part)[1].tolist():
                    if start != expected_start:
                        raise CorruptRecordError(
                            f"{part['part']}.index does not match its records"
                        )
                    sequence = _read_record(file, part["part"], start)
                    expected_start += sequence.n_tokens
                    yield sequence

    return _parts(spark, folder).mapInArrow(
        lambda batches: _batch_sequences(scan_parts(batches)), _SEQUENCE_SCHEMA
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the rows of ``read_records`` in seeded random order. Only the index is shuffled."""
    parts_folder = storage.qualify_path(spark, f"{folder}/parts")

    def read_index_entries(batches: Batches) -> Batches:
        shared_folder = SharedFolder(parts_folder)
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets, starts = _read_index(shared_folder, part)
            part_names = pa.repeat(part["part"], len(offsets))
            yield pa.record_batch(
                {"part": part_names, "offset": offsets, "start": starts}
            )

    def fetch_records(batches: Batches) -> Iterator[_TokenSequence]:
        shared_folder = SharedFolder(parts_folder)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with shared_folder.open(f"{entry['part']}.records") as file:
                file.seek(entry["offset"])
                yield _read_record(file, entry["part"], entry["start"])

    index_df = _parts(spark, folder).mapInArrow(
        read_index_entries, "part string, offset bigint, start bigint"
    )
    shuffled_df = index_df.orderBy(F.xxhash64("start", F.lit(seed)), "start")
    return shuffled_df.mapInArrow(
        lambda batches: _batch_sequences(fetch_records(batches)), _SEQUENCE_SCHEMA
    )
