"""Helpers for tokenizing a task's texts in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Maximum total size of the text pieces in a token cache (about one million words).
MEMO_BYTES = 14 * 2**20

_PIECES_PER_CALL = 10_000

EncodeFn = Callable[[list[str]], list[bytes]]
TokenCache = dict[str, pa.Array]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with at most `max_bytes` of text.

    A row that exceeds the limit is yielded as its own batch.
    """
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            limit = (end_offsets[start - 1] if start else 0) + max_bytes
            stop = max(
                int(np.searchsorted(end_offsets, limit, side="right")), start + 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def concat_by_row(parts: pa.Array, offsets: pa.Array) -> pa.Array:
    """Concatenate `parts` into one binary value per row, using `offsets` as row boundaries."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b""))


def unpack_ids(packed_ids: list[bytes], dtype: np.dtype) -> pa.ListArray:
    """Unpack each row's byte string of `dtype` values into a list of token ids."""
    offsets = np.cumsum([0, *map(len, packed_ids)]) // dtype.itemsize
    ids = np.frombuffer(b"".join(packed_ids), dtype).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def create_worker_cache(spark: SparkSession) -> Broadcast[TokenCache]:
    """Broadcast an empty cache so that each Python worker reuses its own copy across tasks.

    A worker loads a broadcast value once and releases it when its tasks no longer reference it.
    """
    return spark.sparkContext.broadcast({})


def encode_rows(
    rows: pa.ListArray, encode_fn: EncodeFn, cache: TokenCache
) -> list[bytes]:
    """Encode each row of independent text pieces into packed token ids.

    Each distinct piece is passed to `encode_fn` once, unless its ids are already in `cache`.
    """
    cached_pieces = cache.get("pieces", pa.array([], pa.string()))
    # Dictionary indices follow order of first appearance, so cached pieces keep their indices.
    dict_encoded = pa.concat_arrays([cached_pieces, rows.flatten()]).dictionary_encode()
    pieces = dict_encoded.dictionary
    new_ids = [
        pa.array(
            encode_fn(pieces.slice(start, _PIECES_PER_CALL).to_pylist()), pa.binary()
        )
        for start in range(len(cached_pieces), len(pieces), _PIECES_PER_CALL)
    ]
    ids = pa.concat_arrays([cache.get("ids", pa.array([], pa.binary())), *new_ids])
    num_to_cache = len(pieces)
    # Evict the newest entries, since the most frequent pieces tend to appear first.
    while pieces[:num_to_cache].nbytes > MEMO_BYTES:
        num_to_cache = num_to_cache * 3 // 4
    cache.update(pieces=pieces[:num_to_cache], ids=ids[:num_to_cache])
    return concat_by_row(
        ids.take(dict_encoded.indices[len(cached_pieces) :]), rows.offsets
    ).to_pylist()
