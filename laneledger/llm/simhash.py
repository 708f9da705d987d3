"""Near-duplicate detection using SimHash fingerprints and a range join on their bit counts.

Each fingerprint is split into segments whose popcounts define a point on a grid. Flipping one bit
changes one popcount by one, so the Manhattan distance between two points is a lower bound on the
fingerprints' Hamming distance. Points within the threshold are joined on a grid cell midway between
them, and these candidate pairs are verified by exact Hamming distance. No matching pair is missed.

Fingerprints are deduplicated before the join. The number of edges per fingerprint is bounded by the
number of 64-bit values within the threshold, regardless of how many documents are similar.

Both sides of every join grow with the corpus, so broadcast joins are avoided: a hash table of such
narrow rows takes several times Spark's size estimate.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.columns import document_key, unique_column_name, text_or_empty
from laneledger.llm.components import find_component_roots
from laneledger.operators.frames import hint_sort_merge_join
from laneledger.operators.ordering import top_k_per_group
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# More segments mean more cells per fingerprint, but far fewer false-positive candidates.
# At distance 2, about 1 in 5,000 random pairs collides with 8 segments, and 1 in 10^10 with 32.
SEGMENTS = 32

_BITS = 64
_MOVE_BITS = 6
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace and A to Z are lowercased. A text shorter than `shingle_words` forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digest, join = xxhash.xxh64_digest, b" ".join
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while hashes := [
        digest(join(shingle), _SEED)
        for shingle in islice(shingles, _SHINGLE_BATCH_SIZE)
    ]:
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, _BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for every row.

    Fingerprints are connected if they differ in at most `max_distance` bits, and `component_id` is
    the minimum `doc_id` in the row's connected component. Null and empty texts have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. A row with a null id still belongs
    to its component, and `component_id` is null only if every id in the component is null.
    """
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance, segments)
    component_ids = clustered.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), _BITS // 4, "0"))
    return join_lookup(clustered, hint_sort_merge_join(component_ids), ["root"]).select(
        "key.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep exactly one row per group of near duplicates, preserving all columns.

    The row with the lowest `doc_id` is kept, with nulls ordered last. Ties are broken by the hash
    of the text.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    clustered = _cluster_by_fingerprint(docs, shingle_words, max_distance, segments)
    min_key = F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
    keys_to_keep = clustered.groupBy("root").agg(min_key.alias(key_col)).select(key_col)
    # Match the join key types exactly to avoid shuffling the texts a second time.
    keyed = docs.withColumn(
        key_col, document_key().cast(keys_to_keep.schema[key_col].dataType)
    )
    deduplicated = top_k_per_group(keyed, [key_col], [key_col], 1, rank_col)
    return deduplicated.join(
        hint_sort_merge_join(keys_to_keep), key_col, "left_semi"
    ).drop(key_col, rank_col)


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root` (its component's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    simhash = compute_fingerprints(text_or_empty().cast("binary"))
    fingerprinted = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(fingerprinted, max_distance, segments)
    )
    joined = fingerprinted.join(
        hint_sort_merge_join(roots), F.col("fingerprint") == F.col("node"), "left"
    )
    return joined.select(
        "key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Return unique `fingerprint` pairs (`high` > `low`) within Hamming distance `max_distance`.

    To avoid duplicate pairs, only one shortest path between two grid points is followed: the one
    that changes the popcounts in segment order. The higher fingerprint covers the first half of
    that path, rounded up.
    """
    if segments not in (4, 8, 16, 32) or max_distance < 0:
        raise ValueError("Choose 4, 8, 16 or 32 segments and a distance of 0 or more.")
    # Repartition explicitly: Spark would size partitions by fingerprints, not their exploded cells.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    cells = hint_sort_merge_join(
        _explode_neighbor_cells(distinct, (max_distance + 1) // 2, segments)
    )
    high = cells.alias("high")
    low = cells.alias("low")
    is_midpoint = (F.col("high.steps") - F.col("low.steps")).between(0, 1)
    # The lower fingerprint traverses its half of the path in reverse, so its moves are inverted.
    first_move = F.expr(
        f"shiftright(low.moves, {_MOVE_BITS} * (low.steps - 1))"
    ).bitwiseXOR(1)
    in_order = (F.col("low.steps") == 0) | _is_valid_next_move(
        F.col("high.moves"), first_move
    )
    in_range = F.col("high.steps") + F.col("low.steps") <= max_distance
    high_hash = F.col("high.fingerprint")
    low_hash = F.col("low.fingerprint")
    candidates = high.join(low, "cell").filter(
        (high_hash > low_hash) & is_midpoint & in_order & in_range
    )
    verified = candidates.filter(
        F.bit_count(high_hash.bitwiseXOR(low_hash)) <= max_distance
    )
    return verified.select(high_hash.alias("high"), low_hash.alias("low"))


def _bit_counts(value: Column, width: int) -> Column:
    """Map a fingerprint to its grid point by replacing each segment with its popcount."""

    def count_segment_bits(shift: int) -> Column:
        segment = F.shiftrightunsigned(value, shift).bitwiseAND(2**width - 1)
        return F.shiftleft(F.bit_count(segment).cast("long"), shift)

    counts = map(count_segment_bits, range(0, _BITS, width))
    return reduce(lambda acc, count: acc.bitwiseOR(count), counts)


def _is_valid_next_move(moves: Column, move: Column) -> Column:
    """Check whether `move` repeats the last move in `moves` or advances to a later segment."""
    last_move = moves % 2**_MOVE_BITS
    return (move == last_move) | (F.shiftright(move, 1) > F.shiftright(last_move, 1))


def _explode_neighbor_cells(
    fingerprints: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Return one row per `cell` within `radius` `steps` of each fingerprint's grid point.

    Move 2s decrements the popcount of segment s, move 2s + 1 increments it, and move -1 is a no-op.
    `moves` packs the path into a single integer, so that both sides of the join need the same
    columns and reuse one shuffle.
    """
    width = _BITS // segments
    cell, steps, moves, move = map(F.col, ("cell", "steps", "moves", "move"))
    is_noop = move < 0
    shift = F.shiftright(move, 1) * width
    count = F.call_function("shiftrightunsigned", cell, shift).bitwiseAND(2**width - 1)
    next_count = count + 2 * move.bitwiseAND(1) - 1
    next_cell = cell.bitwiseXOR(
        F.call_function("shiftleft", count.bitwiseXOR(next_count), shift)
    )

    initial_state = {"steps": F.lit(0), "moves": F.lit(0).cast("long")}
    paths = fingerprints.withColumns(
        {"cell": _bit_counts(F.col("fingerprint"), width), **initial_state}
    )
    all_moves = F.sequence(F.lit(-1), F.lit(2 * segments - 1))
    is_valid_move = (
        (steps == 0) | _is_valid_next_move(moves, move)
    ) & next_count.between(0, width)
    for depth in range(radius):
        candidates = paths.withColumn("move", F.explode(all_moves))
        paths = candidates.filter(is_noop | (is_valid_move & (steps == depth))).select(
            "fingerprint",
            F.when(is_noop, cell).otherwise(next_cell).alias("cell"),
            F.when(is_noop, steps).otherwise(steps + 1).alias("steps"),
            F.when(is_noop, moves)
            .otherwise(moves * 2**_MOVE_BITS + move)
            .alias("moves"),
        )
    return paths
