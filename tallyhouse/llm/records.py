"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

All integers are little-endian. A `.records` file is a sequence of frames, one per document:

    payload length (u64) | length checksum (u32) | payload | payload checksum (u32)
    payload: doc_id (i64) | doc_id non-null flag (u8) | bytes per token id, 2 or 4 (u8) | token ids

Checksums are CRC-32, masked so that they stay reliable for data with embedded checksums. The
matching `.index` file stores two u64 values for each record and for the end of the file: the byte
offset and the number of preceding tokens. The `manifest` Parquet table lists the files in order.
It is committed last, so readers never see a partial write.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from struct import calcsize, pack, unpack, unpack_from

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.filesystem import qualified_uri
from tallyhouse.llm.batches import SLICE_BYTES, slice_batches
from tallyhouse.llm.frames import KEY, select_keyed_texts, spread
from tallyhouse.llm.tokens import ENCODING_BYTES, TOKEN_ID_DTYPE, load_encoder

_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<q?B"
_INDEX_ENTRY = "<QQ"
# Standard CRC masking constant, added to the rotated checksum.
_CRC_MASK_DELTA = 0xA282EAD8

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "tokens": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)

Record = tuple[int | None, np.ndarray]


def write_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Write each text's token ids, followed by `end_id`, in ascending `doc_id` order.

    Files roll over after the record that reaches `file_bytes`. Executors write through PyArrow, so
    `output_dir` must be on a shared file system that PyArrow supports. The write fails if a
    manifest already exists. Null and empty texts are encoded as just `end_id`. Every row produces
    a record: null ids sort first, and rows with the same id are ordered deterministically by their
    text. Records have no size limit. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    encoder = load_encoder(tokenizer_path)
    uri = qualified_uri(docs.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _resolve_filesystem(uri)
        system.create_dir(root)
        records = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"], end_id))
            for batch in slice_batches(batches, ENCODING_BYTES)
        )
        for file_index, first_record in enumerate(records):
            file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}"
            counts = _write_file(
                system,
                f"{root}/{file_name}",
                chain([first_record], records),
                file_bytes,
            )
            yield pa.record_batch(
                [[value] for value in (file_name, *counts)], schema=_MANIFEST_SCHEMA
            )

    # Duplicate rows produce identical records, so salting by source partition can safely spread them.
    texts_df = select_keyed_texts(docs).withColumn("origin", spark_partition_id())
    sorted_df = texts_df.repartitionByRange(*KEY, "origin").sortWithinPartitions(KEY)
    sorted_df.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{output_dir}/manifest")


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file sequentially. A corrupt or truncated record fails the read.

    Returns one row per record with `doc_id`, `start` (the total tokens in all preceding records),
    `n_tokens`, and `token_ids` as little-endian unsigned 32-bit integers.
    """
    files_df = _read_manifest(spark, input_dir).withColumn("first", lit(0))
    return _fetch_records(spread(files_df, "file"), input_dir)


def read_shuffled(spark: SparkSession, input_dir: str, seed: int) -> DataFrame:
    """Read the same rows as `read_records` in seeded random order, seeking to each via the index.

    Only record indices are shuffled, never token ids.
    """
    shuffle_key = xxhash64(lit(seed), "file", "first")
    requests_df = (
        spread(_read_manifest(spark, input_dir), "file")
        .withColumn("first", explode(sequence(lit(0), col("records") - 1)))
        .withColumn("records", lit(1))
    )
    return _fetch_records(
        spread(requests_df, shuffle_key).sortWithinPartitions(shuffle_key), input_dir
    )


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a length-prefixed, checksummed frame."""
    bytes_per_id = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    header = pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, bytes_per_id)
    payload = header + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    length_prefix = pack(_LENGTH, len(payload))
    return b"".join(
        [
            length_prefix,
            _masked_checksum(length_prefix),
            payload,
            _masked_checksum(payload),
        ]
    )


def read_record(stream: pa.NativeFile) -> Record:
    """Read the frame at the current stream position and verify its checksums."""
    (length,) = unpack(_LENGTH, _read_checked(stream, calcsize(_LENGTH)))
    payload = _read_checked(stream, length)
    doc_id, has_id, bytes_per_id = unpack_from(_PAYLOAD_HEAD, payload)
    token_ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=calcsize(_PAYLOAD_HEAD)
    )
    return doc_id if has_id else None, token_ids.astype(TOKEN_ID_DTYPE)


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def _read_checked(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(calcsize(_CHECKSUM)) != _masked_checksum(data):
        raise OSError("A record is damaged or cut off.")
    return data


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _open_atomic_output(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temp file, then rename. Task retries are safe, as they write the same bytes."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    with system.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as stream:
        yield stream
    system.move(temp_path, path)


def _write_file(
    system: FileSystem, base_path: str, records: Iterable[Record], file_bytes: int
) -> tuple[int, int]:
    num_records = num_bytes = num_tokens = 0
    with _open_atomic_output(
        system, f"{base_path}.records"
    ) as records_file, _open_atomic_output(system, f"{base_path}.index") as index_file:
        index_file.write(pack(_INDEX_ENTRY, num_bytes, num_tokens))
        for doc_id, token_ids in records:
            num_bytes += records_file.write(serialize_record(doc_id, token_ids))
            num_records, num_tokens = num_records + 1, num_tokens + len(token_ids)
            index_file.write(pack(_INDEX_ENTRY, num_bytes, num_tokens))
            if num_bytes >= file_bytes:
                break
    return num_records, num_tokens


def _read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the manifest and add `tokens_before`. The window runs in one task, over one row per file."""
    manifest_df = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{input_dir}/manifest"
    )
    cumulative_tokens = F.sum("tokens").over(Window.orderBy("file"))
    return manifest_df.withColumn("tokens_before", cumulative_tokens - col("tokens"))


def _fetch_records(requests_df: DataFrame, input_dir: str) -> DataFrame:
    read_partition = partial(
        _read_batches, qualified_uri(requests_df.sparkSession, input_dir)
    )
    requests_df = requests_df.select("file", "tokens_before", "first", "records")
    return requests_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = _resolve_filesystem(uri)
    rows, buffered_bytes = [], 0
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_range(system, root, **request):
            rows.append(row)
            buffered_bytes += len(row["token_ids"])
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_range(
    system: FileSystem,
    root: str,
    file: str,
    tokens_before: int,
    first: int,
    records: int,
) -> Iterator[dict]:
    entry_size = calcsize(_INDEX_ENTRY)
    with system.open_input_file(f"{root}/{file}.index") as index_file:
        entries = index_file.read_at((records + 1) * entry_size, first * entry_size)
    start_byte, token_offset = unpack_from(_INDEX_ENTRY, entries)
    end_byte, _ = unpack_from(_INDEX_ENTRY, entries, records * entry_size)
    start_token = tokens_before + token_offset
    with system.open_input_file(f"{root}/{file}.records") as records_file:
        stream = pa.BufferedInputStream(
            records_file.get_stream(start_byte, end_byte - start_byte), SLICE_BYTES
        )
        for _ in range(records):
            doc_id, token_ids = read_record(stream)
            yield dict(
                doc_id=doc_id,
                start=start_token,
                n_tokens=len(token_ids),
                token_ids=token_ids.tobytes(),
            )
            start_token += len(token_ids)
