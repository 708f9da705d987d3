"""Sharding by consistent hashing with virtual nodes and bounded loads.

Each shard has many virtual nodes on a 64-bit hash ring, and a key maps to the first node at or
after its hash. Shards never exceed their capacity: if a shard is full, the key overflows clockwise
to the next node whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Rows are assigned per arc, the hash range that ends at a node. All rows in an arc follow the same
probe sequence, so row counts are enough to determine how many go to each shard. Spark counts and
ranks the rows in each arc, then joins them to the resulting small allocation table.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.columns import literal_table

VIRTUAL_NODES = 128
# Limits the size of the ring lookup tables, which are broadcast.
MAX_RING_POINTS = 2**18
# Arcs with more rows than this are split into slices so multiple tasks can rank them.
SLICE_ROWS = 20_000

_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring: virtual node positions in ascending order and their owning shards."""

    shards: int
    points: list[int]
    owners: list[int]

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> HashRing:
        """Build a ring. A shard's nodes depend only on its ID, so new shards do not move them."""
        if (
            min(n_shards, virtual_nodes) < 1
            or n_shards * virtual_nodes > MAX_RING_POINTS
        ):
            raise ValueError(f"A ring needs between 1 and {MAX_RING_POINTS} points.")
        nodes = sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) + _SMALLEST, shard)
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        return cls(
            n_shards, [point for point, _ in nodes], [shard for _, shard in nodes]
        )

    def capacities(self, n_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. With zero slack, capacities sum to exactly `n_rows`."""
        if slack < 0:
            raise ValueError("The slack cannot be negative.")
        capacity, remainder = divmod(
            math.ceil(n_rows * (1 + Fraction(str(slack)))), self.shards
        )
        return [capacity + (shard < remainder) for shard in range(self.shards)]

    def shares(
        self, arc_counts: Mapping[int, int], slack: float
    ) -> Iterator[tuple[int, ...]]:
        """Yield (arc, first rank, row count, shard, first slot) for each allocated row range."""
        capacities = self.capacities(sum(arc_counts.values()), slack)
        loads = [0] * self.shards
        node_index = 0
        for arc, n_rows in sorted(arc_counts.items()):
            # Resume probing where the previous arc stopped; the shards it skipped are still full.
            n_assigned, node_index = 0, max(node_index, arc)
            while n_assigned < n_rows:
                shard = self.owners[node_index % len(self.owners)]
                if range_size := min(
                    n_rows - n_assigned, capacities[shard] - loads[shard]
                ):
                    yield arc, n_assigned, range_size, shard, loads[shard]
                    n_assigned += range_size
                    loads[shard] += range_size
                else:
                    node_index += 1

    def with_arc(self, df: DataFrame) -> DataFrame:
        """Add the `arc` for each row's `position` using a hash join on equal-width ring sectors."""
        shift = 64 - len(self.points).bit_length()
        sector_ends = range(_SMALLEST + 2**shift - 1, _LARGEST + 1, 2**shift)
        upper_bounds = sorted({*self.points, *sector_ends})
        ranges = (
            (
                end >> shift,
                prev_end + 1,
                end,
                bisect_left(self.points, end) % len(self.points),
            )
            for prev_end, end in zip([_SMALLEST - 1, *upper_bounds], upper_bounds)
        )
        arcs = literal_table(
            df.sparkSession, ranges, "sector long, low long, high long, arc int"
        )
        position = F.col("position")
        in_sector = F.shiftright(position, shift) == arcs.sector
        joined_df = df.join(
            F.broadcast(arcs), in_sector & position.between(arcs.low, arcs.high)
        )
        return joined_df.select(*df.columns, "arc")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based index within the shard.

    No shard exceeds `1 + slack` times the mean row count, rounded up; with zero slack, counts
    differ by at most one. Adding a shard moves only the rows it takes over and rows that overflow.
    Rows with the same `key` are co-located as far as capacity allows, and a hot key is still
    distributed across tasks by `doc_id`.

    Null keys are treated like any other key. Duplicate rows each get a slot, and rows with the same
    key and ID are ordered arbitrarily. Text does not affect assignment. Existing `shard` and `slot`
    columns are overwritten. `docs` is scanned three times (twice for only the key and ID) and must
    not change between scans.
    """
    spark = docs.sparkSession
    ring = HashRing.of(n_shards, virtual_nodes)
    row_struct = F.struct("*").alias("row")
    hashed_df = ring.with_arc(
        docs.select(row_struct, "doc_id", F.xxhash64(key).alias("position"))
    )
    arc_counts = dict(hashed_df.groupBy("arc").count().collect())

    slice_counts = (
        (arc, -(-n_rows // slice_rows)) for arc, n_rows in arc_counts.items()
    )
    sliced_df = hashed_df.join(
        F.broadcast(literal_table(spark, slice_counts, "arc int, slices long")), "arc"
    )
    ranked_df = _rank_in_arc(
        sliced_df.withColumn("slice", F.pmod(F.hash("doc_id"), F.col("slices")))
    )

    schema = "arc int, first_rank long, rows long, shard int, first_slot long"
    allocations_df = literal_table(spark, ring.shares(arc_counts, slack), schema)
    offset = F.col("rank") - F.col("first_rank")
    assigned_df = ranked_df.join(F.broadcast(allocations_df), "arc").filter(
        offset.between(0, F.col("rows") - 1)
    )
    slot = F.col("first_slot") + offset
    output_row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return assigned_df.select(output_row.alias("row")).select("row.*")


def _rank_in_arc(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each arc: the slice offset plus the row's index in it."""
    counts_df = df.groupBy("arc", "slice").count()
    offset = F.sum("count").over(Window.partitionBy("arc").orderBy("slice")) - F.col(
        "count"
    )
    offsets_df = counts_df.select("arc", "slice", offset.alias("earlier"))
    row_num = F.row_number().over(
        Window.partitionBy("arc", "slice").orderBy("position", "doc_id")
    )
    return df.join(offsets_df, ["arc", "slice"]).withColumn(
        "rank", F.col("earlier") + row_num - 1
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by `shard`, and read them back."""
    assigned_df.write.parquet(path, partitionBy="shard")
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(path)
