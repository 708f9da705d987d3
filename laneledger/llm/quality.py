"""Quality filtering: remove non-prose lines, then drop documents with too much text removed.

All metrics are computed per row with Spark SQL functions, in O(n log n) of the document length.
There is no shuffle, so duplicate documents and frequent lines cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.columns import (
    let,
    once,
    unique_column_name,
    text_or_empty,
    total,
    with_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Menu and button labels, matched when they appear on their own line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Phrases from legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here to",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_TERMINATORS = ".!?…。！？؟।"
# Both patterns start with a single character class, which scans much faster than an alternation.
# ">" and "/" are menu separators only between spaces; "!" and "?" are noise only when repeated.
_MENU_SEPARATOR_PATTERN = r"[|»›•·>/](?:(?<![>/])|(?<= .)(?= ))"
_NOISE_PATTERN = rf"[{SYMBOLS}{{}}!?](?:(?<![!?])|(?<=[!?].))"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A removed line is counted under the first of these rules that it fails.

    navigation: the line is only a navigation label, or has two or more menu separators and
        averages at most `menu_entry_words` words per entry.
    boilerplate: the line contains a boilerplate phrase and has at most `notice_chars` characters.
    punctuation: more than `unfinished_share` of the line follows its last sentence terminator, or
        more than `noise_share` of it is symbols, braces and repeated exclamation or question marks.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3
    menu_entry_words: int = 4
    notice_chars: int = 300
    unfinished_share: float = 0.5
    noise_share: float = 0.1
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics on each document's full text and clean it. Returns `doc_id` and:

    n_words, word_chars: number of words (split on ASCII whitespace) and their total code points.
    n_symbols: number of characters that are in `SYMBOLS`.
    n_dup_lines: number of non-blank lines that duplicate an earlier line.
    n_repeat_words: number of words covered by a repeated trigram.
    base_failed: whether the text has too few words or too many repeated words.
    kept: whether the text passed the base checks and `lost_share` is at most `max_lost_share`.
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines: lines removed by each rule.
    lost_share, clean_text: fraction of non-blank lines' characters removed, and the remaining text.

    Blank lines are preserved. Null text is treated as empty, has all counts 0 and is rejected.
    Rows are evaluated independently, so duplicate rows and null IDs pass through.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_evaluate_text(text_or_empty(), rules)))
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all input columns and cleaned text."""
    result_col = unique_column_name(docs, "verdict")
    df = docs.withColumn(result_col, once(_evaluate_text(text_or_empty(), rules)))
    return with_text(
        df.filter(F.col(result_col).kept), F.col(result_col).clean_text
    ).drop(result_col)


def _evaluate_text(text: Column, rules: QualityRules) -> Column:
    word_stats = let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _word_metrics)
    line_stats = let(
        F.transform(F.split(text, "\n"), lambda line: _evaluate_line(line, rules)),
        _line_metrics,
    )

    def apply_thresholds(metrics: Column) -> Column:
        words, lines = metrics.words, metrics.lines
        too_repetitive = (
            100 * words.n_repeat_words > rules.max_repeat_percent * words.n_words
        )
        base_failed = (words.n_words < rules.min_words) | too_repetitive
        return F.struct(
            words.n_words.alias("n_words"),
            words.word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            lines.n_dup_lines.alias("n_dup_lines"),
            words.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lines.lost_share <= rules.max_lost_share)).alias("kept"),
            *(lines[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
            lines.lost_share.alias("lost_share"),
            lines.clean_text.alias("clean_text"),
        )

    return let(
        F.struct(word_stats.alias("words"), line_stats.alias("lines")), apply_thresholds
    )


def _count(items: Column) -> Column:
    return F.size(items).cast("long")


def _word_metrics(words: Column) -> Column:
    return F.struct(
        _count(words).alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.when(F.size(words) > 3, _count_repeated_trigram_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicates adjacent. All trigrams are first sorted by hash, packed into one long
    with their position. Only candidates that share a hash are then sorted by their text.
    """

    def pack_trigram(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32)
            + pos
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, pos + 1, 3)).alias("run"), pos.alias("at")
        )

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = _keep_duplicates_by_key(
        trigrams, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda x: x.run
    )
    word_positions = F.transform(
        duplicates, lambda x: F.array(x.at, x.at + 1, x.at + 2)
    )
    return _count(F.array_distinct(F.flatten(word_positions)))


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose `key` occurs more than once. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    is_blank = ~line.rlike(WORD_PATTERN)
    failed_rule = (
        F.when(is_blank, None)
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )
    return F.struct(
        line.alias("line"), is_blank.alias("blank"), failed_rule.alias("failed")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex matching any of `phrases` literally. It never matches if `phrases` is empty."""
    return "(?:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def is_menu(n_separators: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))
        return (n_separators >= 2) & (
            n_words <= rules.menu_entry_words * (n_separators + 1)
        )

    is_label = line.rlike(
        rf"(?iu)\A\P{{L}}*+{_build_phrase_pattern(rules.navigation_labels)}[\s>»›→]*+\z"
    )
    return is_label | let(F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)), is_menu)


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    has_phrase = line.rlike(
        rf"(?iu)\b{_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    return (F.length(line) <= rules.notice_chars) & has_phrase


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    length = F.length(F.rtrim(line))
    sentence_end = F.length(
        F.regexp_extract(line, rf"(?s)\A.*[{_SENTENCE_TERMINATORS}](?![a-z0-9])", 0)
    )
    is_fragment = sentence_end < (1 - rules.unfinished_share) * length
    return is_fragment | (
        F.regexp_count(line, F.lit(_NOISE_PATTERN)) > rules.noise_share * length
    )


def _line_metrics(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return _count(F.filter(lines, lambda result: result.failed == rule)).alias(rule)

    def count_chars(results: Column) -> Column:
        return total(F.transform(results, lambda result: F.length(result.line)))

    non_blank = F.filter(lines, lambda result: ~result.blank)
    passed = F.filter(lines, lambda result: result.failed.isNull())
    failed = F.filter(lines, lambda result: result.failed.isNotNull())
    lost_share = F.coalesce(
        F.try_divide(count_chars(failed), count_chars(non_blank)), F.lit(0.0)
    )
    return F.struct(
        (_count(non_blank) - _count(F.array_distinct(non_blank.line))).alias(
            "n_dup_lines"
        ),
        *map(count_failures, LINE_RULES),
        lost_share.alias("lost_share"),
        F.concat_ws("\n", passed.line).alias("clean_text"),
    )
