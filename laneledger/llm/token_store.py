"""Storage for a tokenized corpus, with random access to individual documents.

A store is a directory of seekable token files plus a `manifest` table, which Spark commits last.
Each task attempt writes to unique file names, and only files listed in the manifest are read, so
executor loss and task retries cannot corrupt a store. Tasks access the directory through PyArrow,
which supports HDFS, common object stores and mounted file systems.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laneledger.llm.batches import unpack_ids, create_worker_cache
from laneledger.llm.columns import text_or_empty
from laneledger.llm.seekable import StoredDocument, TokenFileReader, TokenFileWriter
from laneledger.llm.text_encoder import Encoded, TextEncoder

FRAME_BYTES = 128 * 2**10
FILE_BYTES = 256 * 2**20
FILE_DOCUMENTS = 500_000

_BATCH_BYTES = 2 * 2**20
_MANIFEST_SCHEMA = (
    "part int, sequence int, file string, n_tokens long, doc_ids array<long>"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>, ids_crc32 long, file string"


def _folder_uri(spark: SparkSession, store_dir: str) -> str:
    """Resolve a directory to a fully qualified URI for PyArrow using Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(store_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().toASCIIString()


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    frame_bytes: int = FRAME_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids in ascending `doc_id` order.

    Each task writes one `doc_id` range and rolls over to a new file after `file_bytes` of token ids.
    Reading a document back requires one frame of about `frame_bytes`. Fails if the directory
    already contains a store.

    A null or empty text is stored as just `end_id`, and a long text in a single oversized frame.
    Every row is stored: null ids sort first, and rows with the same id are ordered by text hash.
    Empty input produces a store with no token files.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    cache = create_worker_cache(docs.sparkSession)
    uri = _folder_uri(docs.sparkSession, store_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["part"][0].as_py()
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        encoder = TextEncoder(tokenizer_json, end_id)
        encoded_docs = encoder.documents(chain([first_batch], batches), cache.value)
        for sequence, first_doc in enumerate(encoded_docs):
            file_name = (
                f"tokens-{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.zst"
            )
            with fs.open_output_stream(f"{root}/{file_name}", compression=None) as file:
                writer = TokenFileWriter(file, encoder.dtype, frame_bytes)
                doc_ids, num_bytes = _write_until_full(
                    writer, chain([first_doc], encoded_docs), file_bytes
                )
            yield pa.record_batch(
                {
                    "part": pa.array([partition_id], pa.int32()),
                    "sequence": pa.array([sequence], pa.int32()),
                    "file": [file_name],
                    "n_tokens": [num_bytes // encoder.dtype.itemsize],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # The hash spreads a skewed id across range partitions without having to sample full texts.
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = texts.orderBy(*sort_keys).withColumn("part", F.spark_partition_id())
    partitioned.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{store_dir}/manifest"
    )


def _write_until_full(
    writer: TokenFileWriter, documents: Iterator[Encoded], file_bytes: int
) -> tuple[list[int | None], int]:
    """Write documents until the file is full, and return their ids and uncompressed byte size."""
    doc_ids, num_bytes = [], 0
    for doc_id, packed_ids in documents:
        writer.add(doc_id, packed_ids)
        doc_ids.append(doc_id)
        num_bytes += len(packed_ids)
        if num_bytes >= file_bytes or len(doc_ids) >= FILE_DOCUMENTS:
            break
    writer.finish()
    return doc_ids, num_bytes


def read_tokens(
    spark: SparkSession, store_dir: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose `doc_id` is in `requested_ids`.

    Returns `doc_id`, `start` (the document's token offset within the store), `n_tokens`, `ids`,
    `ids_crc32` (computed over the ids as little-endian 32-bit integers) and `file`. Only files and
    frames containing a requested document are read, and a frame checksum mismatch raises an error.
    Null, duplicate or unknown ids in `requested_ids` produce no additional rows.
    """
    uri = _folder_uri(spark, store_dir)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")
    # An unpartitioned window is safe here: there is only one small row per file.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part", "sequence"))
    requests = manifest.select(
        "file", (cumulative_tokens - F.col("n_tokens")).alias("start")
    )
    if requested_ids is not None:
        stored_ids = manifest.select("file", F.explode("doc_ids").alias("doc_id"))
        matched_ids = stored_ids.join(
            requested_ids.select("doc_id").distinct(), "doc_id"
        )
        ids_by_file = matched_ids.groupBy("file").agg(
            F.collect_set("doc_id").alias("wanted")
        )
        requests = requests.join(ids_by_file, "file")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{request['file']}") as file:
                reader = TokenFileReader(file, file.size())
                doc_ids = set(request["wanted"]) if "wanted" in request else None
                for documents in _batch_documents(reader.documents(doc_ids)):
                    yield _to_record_batch(
                        documents, reader.dtype, request["file"], request["start"]
                    )

    num_partitions = max(len(manifest.inputFiles()), 1)
    return requests.repartition(num_partitions).mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )


def _batch_documents(
    documents: Iterator[StoredDocument],
) -> Iterator[list[StoredDocument]]:
    batch, num_bytes = [], 0
    for document in documents:
        batch.append(document)
        num_bytes += len(document.packed_ids)
        if num_bytes >= _BATCH_BYTES:
            yield batch
            batch, num_bytes = [], 0
    if batch:
        yield batch


def _to_record_batch(
    documents: list[StoredDocument], dtype: np.dtype, file: str, offset: int
) -> pa.RecordBatch:
    doc_ids, doc_offsets, packed = zip(*documents)
    ids = unpack_ids(packed, dtype)
    ids_per_doc = np.split(
        ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()[1:-1]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": np.array(doc_offsets, np.int64) + offset,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids": ids,
            "ids_crc32": pa.array(map(zlib.crc32, ids_per_doc), pa.int64()),
            "file": [file] * len(documents),
        }
    )
