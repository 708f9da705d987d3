"""License detection using digests of normalized text.

Texts are normalized following the SPDX matching guidelines and hashed. A hash join against the
digests of known licenses then finds exact matches regardless of formatting. Passing mentions of a
license and licenses with modified terms do not match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.llm.columns import document_key, let, literal_table, once, text_or_empty
from laneledger.llm.license_catalog import known_licenses
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize

# Catalogs with more digests than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 500_000

# Maps spelling variants to their canonical form. Variants match at the start of a word.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches lines like "Copyright (c) 2020 Someone", plus any "All rights reserved" line after them.
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+"
    r"(?:©|\(c\) *+\d{4}|copyright:? *+(?:©|\(c\)|\d{4}|[<\[{](?:year|yyyy)))[^\n]*+"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)
_LIST_NUMBER_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n]*+(?:\d{1,2}[.)]|(?:[a-z]|[ivx]{2,4})\))(?=[ \t])"
)
# Matches word separators, skipping the common case of a single space, which needs no replacement.
_SEPARATOR_PATTERN = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}\n]++"


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return `license` and `text` for common short licenses, file headers and one-line notices."""
    return literal_table(spark, known_licenses(), "license string, text string")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read `license` and `text` from a directory with one file per license, e.g. `MIT.txt`."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(license_id.alias("license"), F.col("value").alias("text"))


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against `catalog`.

    Matching ignores case, punctuation, whitespace, comment markers, list numbers, copyright lines
    and spelling variants. Returns `doc_id`, the hex `digest` of the full normalized text,
    `licenses` (sorted and deduplicated) and `scope`. The scope is `document` if the full text
    matches (partial matches are then omitted), `notice` if only parts match, and `none` otherwise.

    Null or empty text matches nothing, and catalog rows with a null value or no words are ignored.
    Text listed under several identifiers in the catalog matches all of them. Duplicate rows and
    rows with a null ID each get the result for their own text.
    """
    if catalog is None:
        catalog = builtin_catalog(docs.sparkSession)
    lookup_df = materialize(_catalog_digests(catalog))
    if lookup_df.count() <= broadcast_digests:
        lookup_df = F.broadcast(lookup_df)

    digests_df = materialize(_document_digests(docs))
    candidates_df = digests_df.select(
        "key", F.posexplode("digests").alias("place", "digest")
    )
    is_full_text = F.col("place") == 0
    matches_df = (
        candidates_df.join(lookup_df, "digest")
        .groupBy("key")
        .agg(
            F.collect_set(F.when(is_full_text, F.col("license"))).alias("whole"),
            F.collect_set("license").alias("any"),
        )
    )
    has_full_match = F.size("whole") > 0
    licenses = F.when(has_full_match, F.col("whole")).otherwise(
        F.coalesce("any", F.array())
    )
    scope = (
        F.when(has_full_match, "document")
        .when(F.size("any") > 0, "notice")
        .otherwise("none")
    )
    full_digests_df = digests_df.select(
        "key", F.lower(F.hex(F.col("digests")[0])).alias("digest")
    )
    return join_lookup(full_digests_df, matches_df, ["key"], "left").select(
        "key.doc_id",
        "digest",
        F.sort_array(licenses).alias("licenses"),
        scope.alias("scope"),
    )


def _catalog_digests(catalog: DataFrame) -> DataFrame:
    normalized_df = catalog.select(
        "license", once(_normalize_lines(F.col("text"))).alias("plain")
    )
    valid_df = normalized_df.filter(
        F.col("license").isNotNull() & F.col("plain").rlike(r"\S")
    )
    return valid_df.select(
        "license", _digest(F.col("plain")).alias("digest")
    ).distinct()


def _document_digests(docs: DataFrame) -> DataFrame:
    """Return `key` and `digests`: the full-text digest first, then paragraph and line digests."""
    text = F.col("plain")
    segments = F.concat(F.array(text), F.split(text, r"\n ?\n"), F.split(text, "\n"))
    normalized_text = once(_normalize_lines(text_or_empty())).alias("plain")
    keyed_df = docs.select(document_key().alias("key"), normalized_text)
    return keyed_df.select(
        "key", F.transform(F.array_distinct(segments), _digest).alias("digests")
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce text to lowercase words and line breaks, removing copyright lines and list numbers."""
    text = F.replace(F.lower(text), F.lit(" & "), F.lit(" and "))
    text = F.regexp_replace(
        text, f"{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN}", ""
    )
    return F.regexp_replace(text, _SEPARATOR_PATTERN, " ")


def _digest(plain: Column) -> Column:
    """Return the SHA-256 of normalized lines after standardizing whitespace and spelling."""

    def replace_variant(text: Column, replacement: tuple[str, str]) -> Column:
        return F.replace(text, *(F.lit(f" {form}") for form in replacement))

    def normalize_spelling(text: Column) -> Column:
        has_variant = text.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)})")
        normalized = reduce(replace_variant, EQUIVALENT_SPELLINGS.items(), text)
        return F.when(has_variant, normalized).otherwise(text)

    single_line = F.regexp_replace(F.concat(F.lit(" "), plain), r"[ \n]{2,}|\n", " ")
    return F.unhex(F.sha2(F.trim(let(single_line, normalize_spelling)), 256))
