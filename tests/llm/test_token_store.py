import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from laneledger.llm.queries import WORD_TOKENIZER, vocabulary_file
from laneledger.llm.seekable import CorruptTokenFile, TokenFileReader, TokenFileWriter
from laneledger.llm.text_encoder import TextEncoder
from laneledger.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    sort_rows,
    prose,
    with_conflicting_columns,
)

UINT32_DTYPE = np.dtype("<u4")
DOCUMENT_TOKEN_BYTES = [
    np.arange(70_000 + doc_id, 70_100 + 2 * doc_id, dtype=UINT32_DTYPE).tobytes()
    for doc_id in range(10)
]


def make_token_file() -> bytearray:
    buffer = io.BytesIO()
    writer = TokenFileWriter(buffer, UINT32_DTYPE, frame_bytes=700)
    for doc_id, token_bytes in enumerate(DOCUMENT_TOKEN_BYTES):
        writer.add(doc_id, token_bytes)
    writer.finish()
    return bytearray(buffer.getvalue())


def make_reader(content) -> TokenFileReader:
    return TokenFileReader(io.BytesIO(content), len(content))


def test_standard_zstd_reader_returns_only_token_ids():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_token_file(), read_across_frames=True
    )
    assert stream.readall() == b"".join(DOCUMENT_TOKEN_BYTES)


def test_corruption_raises_only_for_affected_frame():
    # Simulate corruption by flipping a bit in the first frame.
    content = make_token_file()
    content[60] ^= 1
    assert [
        doc.packed_ids for doc in make_reader(content).documents({4, 9})
    ] == DOCUMENT_TOKEN_BYTES[4::5]
    with pytest.raises(CorruptTokenFile, match="Frame 0"):
        list(make_reader(content).documents({0}))


@pytest.mark.parametrize("length", [0, 5, 400, -1])
def test_rejects_truncated_file(length):
    with pytest.raises(CorruptTokenFile):
        make_reader(make_token_file()[:length])


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(vocabulary_file(WORD_TOKENIZER)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json, end_id=1), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aZsté'İß.,!1 \n\N{COMBINING ACUTE ACCENT}"))
@example(" ".join(f"{char} x{char}, {char}y{char}." for char in map(chr, range(0x400))))
@example("an <|endoftext|> or <|ENDOFTEXT|>.")
def test_encoder_fast_paths_match_reference_tokenizer(encoders, text):
    encoder, reference_tokenizer = encoders
    ((_, packed_ids),) = encoder.documents(
        [pa.record_batch({"doc_id": [1], "text": [text]})], {}
    )
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids + [1]
    assert np.frombuffer(packed_ids, encoder.dtype).tolist() == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, awkward_docs, tmp_path, name):
    store_dir = str(tmp_path / "token store")
    docs = with_conflicting_columns(awkward_docs, "part", "ids", "start")
    write_tokens(
        docs,
        store_dir,
        vocabulary_file(name),
        end_id=1,
        frame_bytes=500,
        file_bytes=3000,
    )
    stored_rows = sorted(
        read_tokens(spark, store_dir).collect(), key=lambda row: row.start
    )

    encode = Tokenizer.from_file(vocabulary_file(name)).encode
    expected = [
        (doc_id, encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(np.array(row.ids, UINT32_DTYPE))
        for row in stored_rows
    )
    assert len({row.file for row in stored_rows}) > 2


def test_reads_only_requested_documents_and_ignores_orphan_files(spark, tmp_path):
    store_dir = str(tmp_path)
    tokenizer_path = vocabulary_file(WORD_TOKENIZER)
    write_tokens(
        documents(spark, map(prose, range(30))),
        store_dir,
        tokenizer_path,
        1,
        file_bytes=4000,
    )
    rows_by_doc_id = {
        row.doc_id: row for row in read_tokens(spark, store_dir).collect()
    }
    # Simulate a partial write from a failed task, and corrupt a file with no requested documents.
    Path(store_dir, "tokens-000000-0000-lost.zst").write_bytes(b"half")
    Path(store_dir, rows_by_doc_id[15].file).write_bytes(b"")

    requested_df = spark.createDataFrame(
        [(2,), (2,), (29,), (77,), (None,)], "doc_id long"
    )
    actual = read_tokens(spark, store_dir, requested_df).collect()
    assert sort_rows(actual) == sort_rows([rows_by_doc_id[2], rows_by_doc_id[29]])


def test_handles_empty_input_and_rejects_overwrite(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), vocabulary_file(WORD_TOKENIZER), 1)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(no_docs, str(tmp_path), vocabulary_file(WORD_TOKENIZER), 1)
