"""Text processing queries over the tables in a data directory. Each takes (spark, data_dir).

Vocabulary files are read from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
variable. Output is written to `output_dir`, which defaults to a new shared scratch directory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm import (
    bpe,
    html_extraction,
    language,
    quality,
    sharding,
    simhash,
    token_store,
)
from laneledger.llm.columns import text_or_empty
from laneledger.llm.decontamination import find_contamination
from laneledger.llm.licenses import scan_licenses
from laneledger.runtime import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
SHARDS = 16
HELD_OUT_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sha256_of_list(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token IDs and read back their offsets, token counts and checksums."""
    path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        read(spark, data_dir, "documents"), path, tokenizer_path, END_ID
    )
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards whose row counts differ by at most one; return the assignments."""
    assigned_df = sharding.assign_shards(read(spark, data_dir, "documents"), SHARDS)
    written_df = sharding.write_shards(
        assigned_df, output_dir or new_scratch_path(spark, "shards")
    )
    text_bytes = text_or_empty().cast("binary")
    return written_df.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    vocabulary = bpe.Vocabulary.load(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    return bpe.encode(
        read(spark, data_dir, "documents"), vocabulary, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256_of_list(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding rows marked `held_out` from training."""
    docs = read(spark, data_dir, "documents")
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    )
    predictions_df = language.identify(docs, language.train(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    return quality.assess_quality(read(spark, data_dir, "documents")).drop("clean_text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list(item_ids).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on bundled and markup-labeled pages."""
    pages = read(spark, data_dir, "pages")
    train_df = html_extraction.bundled_pages(spark).union(
        html_extraction.label_by_markup(pages)
    )
    extracted_df = html_extraction.extract(pages, html_extraction.train(train_df))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
