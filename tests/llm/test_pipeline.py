import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from laneledger.llm import bpe, queries
from laneledger.llm.queries_sql import BENCHMARK_OVERLAP
from laneledger.runtime import materialize
from tests.comparing import explained_actions
from tests.llm.corpora import (
    make_edge_case_rows,
    broadcasts_column,
    collect_by_doc_id,
    sort_rows,
    prose,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_data(spark, data_dir, document_rows, benchmark_texts=()):
    docs = spark.createDataFrame(document_rows, DOCUMENT_SCHEMA)
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return collect_by_doc_id(queries.read(spark, small_dir, "documents"))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = prose(900, 20)
    injected_texts = {
        100: f"Home | News | Contact\n{prose(100)}",
        101: prose(101, 10),
        102: prose(102, language="east"),
        103: prose(3).upper(),
        104: f"{prose(104)} {benchmark_text}",
    }
    rows = [(doc_id, prose(doc_id), "north", "web", None) for doc_id in range(40)]
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    data_dir = write_input_data(spark, tmp_path, rows, [benchmark_text])

    docs = queries.read(spark, data_dir, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            collect_by_doc_id(docs).keys() - collect_by_doc_id(filtered_df).keys()
        )
        docs = filtered_df
    assert removed_ids == [{101}, {102}, {103}, {104}]

    vocabulary = bpe.Vocabulary.load(queries.vocabulary_file(queries.BYTE_RANKS))
    tokens_df = corpus_pipeline.tokenize(spark, docs, data_dir)
    decoded_texts = dict(
        tokens_df.select(
            "doc_id", bpe.decode("ids", vocabulary).cast("string")
        ).collect()
    )
    assert decoded_texts == {doc_id: prose(doc_id) for doc_id in (*range(40), 100)}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (i, text, "north" if i else None, None, None)
        for i, text in make_edge_case_rows()
    ]
    data_dir = write_input_data(spark, tmp_path, rows, [None, ""])
    docs = with_conflicting_columns(
        queries.read(spark, data_dir, "documents"), "key", "verdict", "ids"
    )
    result_df = stage(spark, docs, data_dir)
    assert set(range(13, 22)) <= collect_by_doc_id(result_df).keys()
    assert name == "byte_level_bpe" or result_df.dtypes == docs.dtypes


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).collect()
        == []
    )


def test_bpe_round_trip_preserves_stored_documents(spark, small_dir, stored):
    results = collect_by_doc_id(queries.bpe_round_trip(spark, small_dir))
    expected = {
        i: hashlib.sha256(row.text.encode()).hexdigest() for i, row in stored.items()
    }
    assert {doc_id: row.decoded_sha256 for doc_id, row in results.items()} == expected


def test_assigns_all_stored_documents_to_balanced_shards(spark, small_dir, stored):
    results = collect_by_doc_id(queries.document_shards(spark, small_dir))
    encoded_texts = {doc_id: row.text.encode() for doc_id, row in stored.items()}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in results.items()
    } == expected
    shard_sizes = Counter(row.shard for row in results.values())
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_language_accuracy_on_held_out_documents(spark, small_dir, stored):
    predictions = collect_by_doc_id(queries.document_languages(spark, small_dir))
    held_out_ids = {
        doc_id for doc_id in stored if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert sum(
        predictions[i].lang_pred == stored[i].lang for i in held_out_ids
    ) >= 0.95 * len(held_out_ids)


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = connection.sql(BENCHMARK_OVERLAP).fetchall()
    actual = queries.benchmark_overlap(spark, small_dir).collect()
    assert sort_rows(actual) == sort_rows(expected) and any(row.n_hit for row in actual)


def test_extracts_article_text_from_stored_pages(spark, small_dir):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, small_dir).collect()
    }
    for page in queries.read(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert texts[page.page_id] == "\n\n".join(filter(None, blocks))


def test_deduplication_does_not_broadcast_grid_cells(spark, tmp_path):
    rows = [(doc_id, prose(doc_id % 3), "north", "web", None) for doc_id in range(6)]
    data_dir = write_input_data(spark, tmp_path, rows)
    with explained_actions() as plans:
        deduplicated_df = corpus_pipeline.deduplicate(
            spark, queries.read(spark, data_dir, "documents"), data_dir
        )
        assert sorted(collect_by_doc_id(deduplicated_df)) == [0, 1, 2]
    assert "cell#" in "".join(plans) and not broadcasts_column(plans, "cell")
