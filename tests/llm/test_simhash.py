import random
import re
from itertools import combinations

import pytest
import xxhash

from laneledger.llm.components import find_component_roots
from laneledger.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import explained_actions, final_plan
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    broadcasts_column,
    documents,
    sort_rows,
    prose,
    count_shuffles_with_column,
    with_conflicting_columns,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("limit", "segments"), [(2, 32), (2, 8), (0, 32), (1, 16), (3, 8), (4, 4)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(spark, limit, segments):
    rng, fingerprints = random.Random(limit), set()
    for base_fingerprint in (
        0,
        2**64 - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(3)),
    ):
        candidate_bits = [0, 1, 2, 3, 62, 63, *rng.sample(range(64), 3)]
        for _ in range(50):
            flipped_bits = set(rng.choices(candidate_bits, k=rng.randint(0, 5)))
            fingerprints.add(
                ((base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) + 2**63)
                % 2**64
                - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints] * 2, "fingerprint long"
    )
    expected = [
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if distance(a, b) <= limit
    ]
    assert sort_rows(
        find_near_duplicate_pairs(fingerprints_df, limit, segments).collect()
    ) == sort_rows(expected)


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = {*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 300))}
    edges |= {tuple(rng.sample(range(400, 600), 2)) for _ in range(110)}
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = {node: root for node, root in roots.items() if node != root}
    assert dict(find_component_roots(edges_df).collect()) == expected


def test_grouping_matches_brute_force_on_edge_cases_and_near_duplicates(spark):
    base_words = prose(7, 400).split(" ")
    edited_texts = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 300, 10)
    ]
    rows = [
        *make_edge_case_rows(70_000),
        *enumerate([*edited_texts, prose(3).upper()], 100),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "fingerprint", "root"
    )

    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= 2],
    )
    assert len(set(roots.values())) < len(roots)
    members = [
        (roots[fp], doc_id)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_doc_id_by_root = dict(sorted(members, reverse=True))
    expected = [
        (row[0], f"{fp:016x}", min_doc_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    ]
    assert sort_rows(near_duplicate_groups(docs).collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    expected_rows = [(1, text_a), (1, text_b), (None, text_c), (9, text_d), (4, None)]
    duplicate_rows = [(1, text_a), (None, text_c), (None, text_d), (5, "")]
    duplicate_rows += [(doc_id, text_a.upper()) for doc_id in range(10, 500)]
    docs = with_conflicting_columns(
        spark.createDataFrame(duplicate_rows + expected_rows, DOCUMENT_SCHEMA),
        "key",
        "copy",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected_rows
    )


def test_deduplication_shuffles_text_column_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        count_shuffles_with_column(
            drop_near_duplicates(documents(spark, map(prose, range(4)))), "text"
        )
        == 1
    )


def test_grouping_does_not_broadcast_grid_cells(spark):
    docs = spark.createDataFrame(
        [(doc_id, prose(doc_id % 2)) for doc_id in range(4)], DOCUMENT_SCHEMA
    )
    with explained_actions() as plans:
        groups = near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    assert dict(groups) == {0: 0, 1: 1, 2: 0, 3: 1}
    assert "cell#" in "".join(plans) and not broadcasts_column(plans, "cell")


@pytest.mark.parametrize(
    ("operator", "column", "expected"),
    [
        (near_duplicate_groups, "component_id", [0, 0, 0, 3]),
        (drop_near_duplicates, "doc_id", [0, 3]),
    ],
)
def test_does_not_broadcast_documents_edges_or_groups(
    spark, operator, column, expected
):
    text = prose(7, 2000)
    near_duplicate = f"{text} and four more words"
    assert 0 < distance(reference_simhash(text), reference_simhash(near_duplicate)) <= 2
    docs = spark.createDataFrame(
        list(enumerate([text, near_duplicate, text, prose(3)])), DOCUMENT_SCHEMA
    )
    with explained_actions() as plans:
        result_df = operator(docs)
    # AQE can still switch to a broadcast join at runtime, which only shows in the final plan.
    assert "BroadcastExchange" not in "".join([*plans, final_plan(result_df)])
    assert sorted(row[column] for row in result_df.collect()) == expected


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
