"""Byte-level BPE encoding and decoding based on a token rank file.

Text is split into pre-tokens, which are encoded in two stages. A minimal perfect hash resolves
pre-tokens that match a single token. The rest are represented as a linked list of bytes, and a heap
is used to repeatedly merge the lowest-ranked adjacent pair, in O(n log n) for any pre-token length.
Each worker caches the results to avoid re-encoding repeated pre-tokens.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.batches import (
    encode_rows,
    concat_by_row,
    split_batches_by_size,
    unpack_ids,
    create_worker_cache,
)
from laneledger.llm.columns import text_or_empty
from laneledger.llm.perfect_hash import PerfectHash

# Pre-tokens: contractions; letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 6 * 2**20
_ID_DTYPE = np.dtype("i")
_MERGED_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its lookup tables. Each token's id is also its merge rank."""

    tokens: list[bytes | None]
    pattern: str
    whole: PerfectHash
    id_by_slot: np.ndarray
    id_by_byte: list[int]
    id_by_pair: dict[tuple[int, int], int]

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from `ranks`, which must contain all 256 single-byte tokens."""
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        perfect_hash = PerfectHash.build(list(ranks))
        id_by_slot = np.empty(len(ranks), _ID_DTYPE)
        id_by_slot[perfect_hash.slots(list(ranks))] = list(ranks.values())
        id_by_byte = [ranks[bytes([byte])] for byte in range(256)]
        id_by_pair = {
            (ranks[token[:split_idx]], ranks[token[split_idx:]]): rank
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        }
        return cls(tokens, pattern, perfect_hash, id_by_slot, id_by_byte, id_by_pair)

    def find_whole(self, pieces: Sequence[bytes]) -> list[int | None]:
        """Return the token id of each piece, or None if the piece is not a single token."""
        candidate_ids = self.id_by_slot[self.whole.slots(pieces)].tolist()
        return [
            id_ if self.tokens[id_] == piece else None
            for id_, piece in zip(candidate_ids, pieces)
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges until no adjacent pair forms a token, and return the token ids."""
        get_merged_id = self.id_by_pair.get
        # The sentinel terminates both ends of the linked list, since it is also at index -1.
        ids = [*map(self.id_by_byte.__getitem__, piece), _MERGED_SENTINEL]
        next_idx = list(range(1, len(ids) + 1))
        prev_idx = list(range(-1, len(ids)))
        ranks = enumerate(map(get_merged_id, zip(ids, ids[1:])))
        heap = [(rank, left) for left, rank in ranks if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_merged_id((ids[left], ids[right])) != rank:
                continue
            ids[left], ids[right] = rank, _MERGED_SENTINEL
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for first, second in (prev_idx[left], left), (left, next_idx[left]):
                if (rank := get_merged_id((ids[first], ids[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [id_ for id_ in ids if id_ != _MERGED_SENTINEL]

    def encode_pieces(self, pieces: Sequence[str]) -> list[bytes]:
        """Encode each pre-token as packed ids by direct lookup, falling back to BPE merges."""
        byte_pieces = [piece.encode() for piece in pieces]
        return [
            array(
                _ID_DTYPE.char, self.merge(byte_piece) if id_ is None else [id_]
            ).tobytes()
            for byte_piece, id_ in zip(byte_pieces, self.find_whole(byte_pieces))
        ]

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens."""
        find_all = regex.compile(self.pattern).findall
        rows = [pa.array(find_all(text), pa.string()) for text in texts.to_pylist()]
        offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(rows))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        tokens = pa.array(self.tokens, pa.binary()).take(ids.flatten())
        if tokens.null_count:
            raise ValueError(
                "Cannot decode an id that is null or not in the vocabulary."
            )
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        return concat_by_row(tokens, pa.array(offsets, pa.int32()))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text and return `doc_id` and `ids`, without special tokens.

    Null or empty text yields an empty array. Rows are encoded independently, without a shuffle, so
    duplicate rows and null document ids are preserved. With `and_decode`, the same tasks also
    decode the ids into a binary `decoded` column, saving a pass when validating a vocabulary.
    """
    schema = "doc_id long, ids array<int>" + (", decoded binary" if and_decode else "")
    cache = create_worker_cache(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            pieces = vocabulary.split(batch["text"])
            packed_ids = encode_rows(pieces, vocabulary.encode_pieces, cache.value)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": unpack_ids(packed_ids, _ID_DTYPE),
            }
            if and_decode:
                columns["decoded"] = vocabulary.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to binary. Cast the result to string to get the text.

    A null or empty array yields empty bytes. An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return vocabulary.decode(batch)

    return decode_batch(ids)
