import base64
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.llm import batches, bpe
from laneledger.llm.perfect_hash import PerfectHash
from laneledger.llm.queries import BYTE_RANKS, vocabulary_file
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    sort_rows,
    physical_plan,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(vocabulary_file(BYTE_RANKS))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(vocabulary_file(BYTE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200))
def test_hash_is_minimal_and_perfect(keys):
    keys = list(keys)
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert 0 <= table.slots([b"not one of them"])[0] < len(keys)


def test_find_whole_matches_only_vocabulary_tokens(vocabulary):
    assert vocabulary.find_whole(vocabulary.tokens) == list(
        range(len(vocabulary.tokens))
    )
    assert vocabulary.find_whole([b" zqxzqx", b"\xff\xfe\xfd"]) == [None, None]


@settings(deadline=None, max_examples=300)
@given(
    st.text("aeinrst", min_size=1, max_size=60)
    | st.text("aé字", min_size=1, max_size=60)
)
def test_merge_prefers_lowest_rank_then_leftmost_pair(vocabulary, library, word):
    piece = word.encode()
    if vocabulary.find_whole([piece]) == [None]:
        assert vocabulary.merge(piece) == library.encode_ordinary(word)


def test_edge_cases_match_tiktoken_and_round_trip(awkward_docs, vocabulary, library):
    docs = with_conflicting_columns(awkward_docs, "ids", "decoded")
    encoded = bpe.encode(docs, vocabulary, and_decode=True)
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert sort_rows(encoded.collect()) == sort_rows(expected)
    assert "Exchange" not in physical_plan(encoded)


def test_unicode_tokenization_matches_tiktoken(spark, vocabulary, library):
    code_points = [*range(0x800), *range(0x2000, 0x3100), *range(0xFE00, 0x10000)]
    text = "".join(
        f"a{chr(code_point)} {chr(code_point) * 2}1" for code_point in code_points
    )
    encoded = bpe.encode(documents(spark, [text]), vocabulary)
    assert encoded.first().ids == library.encode_ordinary(text)


def test_merge_scales_to_very_long_pre_token(vocabulary):
    piece = b"ab" * 150_000
    assert (
        b"".join(vocabulary.tokens[token_id] for token_id in vocabulary.merge(piece))
        == piece
    )


def test_decodes_stored_token_ids(spark, vocabulary, library):
    rows = [(library.encode_ordinary("héllo wörld"),), ([],), (None,)]
    encoded = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    texts = encoded.select(bpe.decode("ids", vocabulary).cast("string")).collect()
    assert [text for (text,) in texts] == ["héllo wörld", "", ""]


def test_encode_handles_empty_input(no_docs, vocabulary):
    assert bpe.encode(no_docs, vocabulary).collect() == []


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 15)
    cache, cache_misses = {}, []

    def encode_uppercase(pieces):
        cache_misses.extend(pieces)
        return [piece.upper().encode() for piece in pieces]

    for rows in (["aba", ""], ["cad", "e"], ["eb"]):
        encoded = batches.encode_rows(
            pa.array(map(list, rows)), encode_uppercase, cache
        )
        assert encoded == [row.upper().encode() for row in rows]
    assert cache_misses == list("abcdee")
