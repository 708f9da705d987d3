from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laneledger.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    runs_python,
    with_conflicting_columns,
)


def make_doc_ids(spark, row_count):
    return spark.range(row_count).toDF("doc_id")


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def reference_assign_shards(ring, positions, slack):
    """Assign keys sequentially, probing clockwise on the hash ring for a shard with capacity."""
    capacities = ring.capacities(len(positions), slack)
    loads = Counter()
    assignments = {}
    point_count = len(ring.points)
    sorted_keys = sorted(
        (bisect_left(ring.points, key_hash) % point_count, key_hash, doc_id)
        for doc_id, key_hash in positions
    )
    for point_index, _, doc_id in sorted_keys:
        while (
            loads[shard := ring.owners[point_index % point_count]] >= capacities[shard]
        ):
            point_index += 1
        assignments[doc_id] = (shard, loads[shard])
        loads[shard] += 1
    return assignments


@pytest.mark.parametrize(
    ("shards", "nodes", "slack"), [(7, 3, 0.0), (16, 128, 0.05), (1, 1, 0.0)]
)
def test_assignment_matches_sequential_reference(spark, shards, nodes, slack):
    docs = make_doc_ids(spark, 3001)
    positions = docs.select("doc_id", F.xxhash64("doc_id")).collect()
    rows = assign_shards(docs, shards, slack=slack, virtual_nodes=nodes).collect()
    expected = reference_assign_shards(HashRing.of(shards, nodes), positions, slack)
    assert {row.doc_id: (row.shard, row.slot) for row in rows} == expected


def test_adding_shard_reassigns_few_rows(spark):
    docs = make_doc_ids(spark, 20_000)
    before, after = (
        dict(assign_shards(docs, n).drop("slot").collect()) for n in (16, 17)
    )
    assert set(Counter(after.values()).values()) == {1176, 1177}
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.14 * len(
        before
    )


def test_sliced_hot_key_yields_balanced_shards_and_contiguous_slots(spark):
    docs = make_doc_ids(spark, 5000).withColumn(
        "host", F.expr("if(doc_id % 2 = 0, doc_id, NULL)")
    )
    rows = assign_shards(docs, 8, key="host", slice_rows=100).collect()
    assert sorted(row.doc_id for row in rows) == list(range(5000))
    assert set(Counter(row.shard for row in rows).values()) == {625}
    assert_contiguous_slots(rows)


def test_assigns_slots_to_edge_case_rows_without_python_udfs(awkward_docs, tmp_path):
    docs = with_conflicting_columns(
        awkward_docs, "row", "arc", "rank", "position", "slot", "shard"
    )
    assigned_df = assign_shards(docs, 16)
    assert not runs_python(assigned_df)
    rows = write_shards(assigned_df, str(tmp_path / "shards")).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    assert {(row.row, row.arc, row.rank, row["a.b"]) for row in rows} == {("mine",) * 4}
    assert set(Counter(row.shard for row in rows).values()) == {1, 2}
    assert_contiguous_slots(rows)


def test_handles_empty_input(no_docs, tmp_path):
    assert (
        write_shards(assign_shards(no_docs, 4), str(tmp_path / "shards")).collect()
        == []
    )


@pytest.mark.parametrize(("shards", "nodes"), [(0, 8), (8, 0), (10_000, 128)])
def test_rejects_out_of_range_ring_size(shards, nodes):
    with pytest.raises(ValueError, match="points"):
        HashRing.of(shards, nodes)
