"""Finding benchmark text in training documents, and removing it.

The benchmark's word n-grams are hashed into a set that is broadcast. Each task slides a window over
its documents' words and probes that set. Only the hits leave the task; they are verified against
the n-grams' words, so a hash collision never marks a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.columns import (
    ascii_lower,
    document_key,
    let,
    once,
    unique_column_name,
    text_or_empty,
    total,
    with_text,
)
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize

WINDOW_WORDS = 10
# A set of more hashes than this is not broadcast; the windows are then shuffled to it.
MAX_BROADCAST_HASHES = 5_000_000

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Say for every row which of its words lie in a window of `benchmark` (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole of a shorter item. The
    case of A to Z and all ASCII punctuation are ignored. Returns `doc_id`, `n_words`, `n_hit`,
    `item_ids` (sorted), `spans` (runs of hit words as `start` and `stop`, counted from 0 and
    without the stop) and `contaminated`.

    A null or empty text has no words, on either side. Repeated items count once, and an item
    without an id marks words but is not listed. Repeated rows and rows without an id each get the
    result for their own text. Against an empty benchmark, every document is clean.
    """
    sizes = docs.select(
        "doc_id",
        document_key().alias("key"),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    findings = _findings(docs, benchmark, window_words, broadcast_hashes)
    spans = F.coalesce("spans", F.array())
    return join_lookup(sizes, findings, ["key"], "left").select(
        "doc_id",
        "n_words",
        total(F.transform(spans, lambda span: span.stop - span.start)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        spans.alias("spans"),
        F.col("spans").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """The rows in which `find_contamination` finds nothing, with all their columns."""
    key = unique_column_name(docs, "key")
    hits = _find_verified_matches(docs, benchmark, window_words, broadcast_hashes)
    # Stored, the keys have a known size; if they are few, the texts need not be shuffled to them.
    contaminated = materialize(hits.select(F.col("key").alias(key)).distinct())
    return docs.join(contaminated, document_key() == F.col(key), "left_anti")


def remove_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """All rows with all their columns, less each hit word and the separators that follow it.

    The rest of a text stays as it is, null included. A cut joins words that were apart, and those
    are not searched again.
    """
    key = unique_column_name(docs, "key")
    spans = unique_column_name(docs, "spans")
    findings = _findings(docs, benchmark, window_words, broadcast_hashes)
    cuts = materialize(
        findings.select(F.col("key").alias(key), F.col("spans").alias(spans))
    )
    marked = docs.join(cuts, document_key() == F.col(key), "left")
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        _remove_text_spans(F.col("text"), F.col(spans))
    )
    return with_text(marked, text).drop(key, spans)


def _words() -> Column:
    return once(
        F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    )


def _explode_windows(sized: DataFrame) -> DataFrame:
    """Add `start`, `window` and `hash` for each run of `width` consecutive `words`."""
    words, width = F.col("words"), F.col("width")
    long_enough = sized.filter(width.between(1, F.size(words)))
    starts = long_enough.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size(words) - width))
    )
    run = F.slice(words, F.col("start") + 1, width)
    return starts.withColumns(
        {"window": F.concat_ws(" ", run), "hash": F.xxhash64(run)}
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_hashes: int
) -> DataFrame:
    """`key`, `start`, `width` and `item_ids` of each occurrence of a benchmark window."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", _words().alias("words"))
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window_words)))
    item_ids = F.collect_set("item_id").alias("item_ids")
    known = materialize(
        _explode_windows(items).groupBy("hash", "width", "window").agg(item_ids)
    )
    size, widths = known.agg(F.count("*"), F.collect_set("width")).first()

    scanned = docs.select(document_key().alias("key"), _words().alias("words"))
    scanned = scanned.withColumn(
        "width", F.explode(F.lit(sorted(widths)).cast("array<int>"))
    )
    windows = _explode_windows(scanned).drop("words")
    if size <= broadcast_hashes:
        windows = windows.join(F.broadcast(known.select("hash")), "hash", "left_semi")
    verified = windows.join(known, ["hash", "width", "window"])
    return verified.select("key", "start", "width", "item_ids")


def _findings(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_hashes: int
) -> DataFrame:
    """`key`, `spans` and `item_ids` per contaminated document. Its length bounds its hits."""
    hits = _find_verified_matches(docs, benchmark, window_words, broadcast_hashes)
    gathered = hits.groupBy("key").agg(
        F.collect_set(F.struct("start", "width")).alias("hits"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    covered = F.transform(
        "hits", lambda hit: F.sequence(hit.start, hit.start + hit.width - 1)
    )
    return gathered.select(
        "key",
        let(_sorted_union(covered), _consecutive_spans).alias("spans"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _consecutive_spans(places: Column) -> Column:
    """The runs of consecutive numbers in a sorted array."""
    firsts = F.filter(
        places, lambda place, i: ~F.get(places, i - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(
        places, lambda place, i: ~F.get(places, i + 1).eqNullSafe(place + 1)
    )
    return F.zip_with(
        firsts,
        lasts,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("stop")),
    )


def _remove_text_spans(text: Column, spans: Column) -> Column:
    def between_spans(pieces: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(pieces))
        gaps = F.zip_with(
            starts, stops, lambda at, stop: F.slice(pieces, at + 1, stop - at)
        )
        return F.concat_ws("", F.flatten(gaps))

    lead = F.regexp_extract(text, rf"\A[{_SEPARATORS}]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    return F.concat(lead, let(pieces, between_spans))
