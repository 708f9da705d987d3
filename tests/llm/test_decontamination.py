import random
import re

import pytest

from laneledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_doc_id,
    documents,
    sort_rows,
    physical_plan,
    prose,
    runs_python,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
TEN_WORDS = "one two three four five six seven eight nine ten"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_ngram_overlap(text, items, ngram_size=10):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_hashes", [10**6, 0])
def test_edge_cases_match_brute_force(spark, awkward_docs, broadcast_hashes):
    items = [
        (1, prose(1)[100:300].upper()),
        (2, "two WORDS!"),
        (3, ""),
        (4, None),
        (5, "a a"),
    ]
    items += [
        items[0],
        (6, prose(1)[150:400]),
        (None, prose(51)),
        (7, prose(99, 30_000)[-200:]),
    ]
    items += [(8, "école"), (9, "ÉCOLE")]
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEM_SCHEMA), "doc_id", "words"
    )
    docs = with_conflicting_columns(awkward_docs, "key", "item_id", "window", "n_words")
    result = find_contamination(docs, benchmark, broadcast_hashes=broadcast_hashes)
    expected = [
        (doc_id, *reference_ngram_overlap(text, items))
        for doc_id, text in make_edge_case_rows()
    ]
    assert not runs_python(result) and ("LeftSemi" in physical_plan(result)) == bool(
        broadcast_hashes
    )
    rows = result.collect()
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)


def test_overlapping_ngrams_match_brute_force(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(120)]
    items = list(
        enumerate(" ".join(rng.choices("abc", k=size)) for size in (3, 4, 5, 9, 12))
    )
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    result = collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark, 5)
    )
    assert [result[i][1:4] for i in range(len(texts))] == [
        reference_ngram_overlap(t, items, 5) for t in texts
    ]


def test_removes_contaminated_spans_and_documents(spark):
    nine_words = TEN_WORDS.removesuffix(" ten")
    texts = [
        f"  Before: {TEN_WORDS.title()}. Between, {TEN_WORDS}\nAfter!",
        TEN_WORDS,
        f"{nine_words} eleven",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "key", "spans")
    benchmark = spark.createDataFrame([(1, TEN_WORDS)], ITEM_SCHEMA)

    cleaned = remove_spans(docs, benchmark)
    assert cleaned.columns == docs.columns
    expected = ["  Before: Between, After!", "", *texts[2:]]
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == expected

    uncontaminated = drop_contaminated(docs.union(docs), benchmark)
    assert uncontaminated.columns == docs.columns
    assert sorted(row.doc_id for row in uncontaminated.collect()) == [2, 2, 3, 3]


def test_handles_empty_documents_or_benchmark(spark, no_docs):
    docs = documents(spark, [TEN_WORDS])
    benchmark = spark.createDataFrame([(1, TEN_WORDS)], ITEM_SCHEMA)
    assert find_contamination(no_docs, benchmark).collect() == []
    assert tuple(find_contamination(docs, benchmark.limit(0)).first()) == (
        0,
        10,
        0,
        [],
        [],
        False,
    )
