"""Extract the main text of web pages by labelling their DOM leaf blocks with a CRF.

Parsing and feature extraction run in Spark for both training and inference. Only the features of a
bounded training sample are collected to the driver, to fit the model's few hundred weights.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm import crf
from laneledger.llm.columns import text_or_empty
from laneledger.llm.html_blocks import HEADING_TAGS, parse_page
from laneledger.llm.html_features import NUM_LINK_KINDS, extract_features
from laneledger.llm.html_layouts import compose_page
from laneledger.runtime import materialize

BLOCK_SEPARATOR = "\n\n"
BUNDLED_PAGES = 600
MARKUP_PAGES = 200
TRAINING_PAGES = 1_000
# Larger pages are excluded from training to bound the sample size. Extraction has no such limit.
TRAINING_PAGE_BYTES = 200_000
TRAINING_PAGE_BLOCKS = 500

_SEQUENCE_SCHEMA = (
    "features array<array<string>>, links array<int>, labels array<boolean>"
)


def bundled_pages(spark: SparkSession, num_pages: int = BUNDLED_PAGES) -> DataFrame:
    """Generate labelled pages (`html`, `main_text`) in common layouts to augment training data."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, main_text = zip(*map(compose_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": list(html), "main_text": list(main_text)})

    return spark.range(num_pages).mapInArrow(
        generate_pages, "html string, main_text string"
    )


def label_by_markup(pages: DataFrame, sample_size: int = MARKUP_PAGES) -> DataFrame:
    """Sample `sample_size` pages and return `html` and `main_text` where the markup is unambiguous.

    A page qualifies if it has exactly one `article`, containing an `h1` and only plain headings and
    paragraphs. Training on these pages teaches the model to recognize a crawl's boilerplate.
    """

    @F.arrow_udf("string")
    def extract_article_text(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_unambiguous_article(page.as_py()) for page in html], pa.string()
        )

    sample = _sample_pages(
        pages.select("html").filter(F.col("html").contains("<article")), sample_size
    )
    labelled_pages = materialize(
        sample.withColumn("main_text", extract_article_text("html"))
    )
    return labelled_pages.filter(F.col("main_text").isNotNull())


def _extract_unambiguous_article(html: str) -> str | None:
    page = parse_page(html)
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) != 1:
        return None
    article_elements = {
        element for element in page.elements if element.parent is articles[0]
    }
    tags = {element.tag for element in article_elements}
    if (
        "h1" not in tags
        or tags - HEADING_TAGS - {"p"}
        or any(element.names for element in article_elements)
    ):
        return None
    article_elements.add(articles[0])
    return BLOCK_SEPARATOR.join(
        block.text for block in page.blocks if block.element in article_elements
    )


def _sample_pages(pages: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows by hash, deduplicated on `html`. Only the hashes are sorted."""
    eligible = pages.filter(F.octet_length("html") <= TRAINING_PAGE_BYTES)
    hashed = eligible.withColumn("draw", F.xxhash64("html"))
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(limit)
    return (
        hashed.join(F.broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .drop("draw")
    )


def train(
    labelled_pages: DataFrame, sample_size: int = TRAINING_PAGES
) -> crf.ChainModel:
    """Fit the model on up to `sample_size` rows of `html` and `main_text`.

    Blocks in `main_text` are separated by a blank line, as returned by `extract`. Rows with nulls
    are dropped and pages are deduplicated. With no training rows, the model extracts no text.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            features, links, labels = zip(
                *(
                    _build_labelled_sequence(row["html"], row["main_text"])
                    for row in rows
                )
            )
            yield pa.record_batch(
                {
                    "features": pa.array(features, pa.list_(pa.list_(pa.string()))),
                    "links": pa.array(links, pa.list_(pa.int32())),
                    "labels": pa.array(labels, pa.list_(pa.bool_())),
                }
            )

    sample = _sample_pages(
        labelled_pages.select("html", "main_text").dropna(), sample_size
    )
    featurized = sample.mapInArrow(featurize_batches, _SEQUENCE_SCHEMA).filter(
        F.size("labels") <= TRAINING_PAGE_BLOCKS
    )
    sequences = []
    for features, links, labels in zip(*featurized.toArrow().columns):
        interned_features = [list(map(sys.intern, names)) for names in features.as_py()]
        sequences.append(
            crf.LabelledSequence(interned_features, links.as_py(), labels.as_py())
        )
    return crf.fit(sorted(sequences), NUM_LINK_KINDS)


def _build_labelled_sequence(html: str, main_text: str) -> crf.LabelledSequence:
    page = parse_page(html)
    texts = [block.text for block in page.blocks]
    target_texts = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    labels = [False] * len(texts)
    for start, _, size in SequenceMatcher(
        None, texts, target_texts, False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return crf.LabelledSequence(*extract_features(page), labels)


def main_text(html: str, model: crf.ChainModel) -> str:
    """Return the text of the blocks the model classifies as main content, in document order."""
    page = parse_page(html)
    labels = model.decode(*extract_features(page))
    return BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(page.blocks, labels) if is_main
    )


def extract(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Null or empty HTML, or a page with no main text, yields an empty
    string. Malformed markup is parsed best-effort, with no length or depth limit. Rows are
    processed independently, so duplicate rows and null ids or URLs are preserved.
    """

    @F.arrow_udf("string")
    def extract_main_text(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), model) for page in html], pa.string())

    return pages.select(
        "page_id", "url", extract_main_text(text_or_empty("html")).alias("text")
    )
