"""Clean, deduplicate, decontaminate and tokenize a corpus of raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage
except the last returns the filtered documents. Cheap filters run first to reduce the data shuffled
by later stages.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm import bpe, decontamination, language, quality, simhash
from laneledger.llm.queries import BYTE_RANKS, read, vocabulary_file
from laneledger.runtime import build_session, materialize


def clean_and_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop null, short, repetitive or low-quality documents."""
    return quality.filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified documents.

    Unlabelled documents are classified too. If no document has a label, only texts that contain no
    letters are dropped.
    """
    return language.keep_identified(docs, language.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item.

    Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, byte-level BPE `ids` and `n_tokens`. Null or empty texts have no tokens."""
    encoded = bpe.encode(docs, bpe.Vocabulary.load(vocabulary_file(BYTE_RANKS)))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", clean_and_filter),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a text corpus."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
