import random
import re
from collections import Counter

import pytest

from laneledger.llm.quality import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from laneledger.llm.queries import read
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

# Maps each synthetic line to the rule it fails, or None if it passes all rules.
LINE_LABELS = {
    "Home | Products | About us | Contact": "navigation",
    "News > World > Europe": "navigation",
    "  « Previous page": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "© 2031 Nobody Ltd. All Rights Reserved.": "boilerplate",
    "a heading without a full stop": "punctuation",
    "See example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win### big$$$ today***.": "punctuation",
    "She went home.": None,
    'He said: "Is it so?"  ': None,
    "A whole sentence that is followed by one stray word. stray": None,
    "If a > b, then the first of the two is larger, and if b > c it is the largest of all.": None,
    "これは文です。": None,
    "": None,
}


def base_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_computes_edge_case_metrics_without_python_udfs_or_shuffle(awkward_docs):
    assessed_df = assess_quality(
        with_conflicting_columns(awkward_docs, "n_words", "kept")
    )
    expected = [
        (doc_id, *base_figures(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    rows = assessed_df.collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(expected)
    assert all(row.kept != row.base_failed for row in rows)
    assert not runs_python(assessed_df) and "Exchange" not in physical_plan(assessed_df)


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc  \n", k=rng.randint(0, 400))) for _ in range(200)]
    results = collect_by_doc_id(assess_quality(documents(spark, texts)))
    assert [results[i][1:7] for i in range(len(texts))] == list(
        map(base_figures, texts)
    )


def test_line_rules_count_and_remove_failing_lines(spark):
    body = prose(1, 200)
    results = collect_by_doc_id(
        assess_quality(documents(spark, [f"{line}\n{body}" for line in LINE_LABELS]))
    )
    for doc_id, (line, rule) in enumerate(LINE_LABELS.items()):
        row = results[doc_id]
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == [rule] * bool(
            rule
        ), line
        assert row.kept and row.clean_text == (body if rule else f"{line}\n{body}")


@pytest.mark.parametrize(("junk_chars", "kept"), [(30, True), (31, False)])
def test_removed_fraction_threshold_is_inclusive(spark, junk_chars, kept):
    text = "g" * 69 + ".\n" + "j" * junk_chars
    assert (
        assess_quality(documents(spark, [text]), QualityRules(min_words=1)).first().kept
        is kept
    )


def test_filter_preserves_input_columns_and_returns_clean_text(spark):
    clean_text = prose(2)
    docs = documents(
        spark,
        [f"Menu\n{clean_text}", "Too short.", None, clean_text.replace(" ", " | ")],
    )
    docs = with_conflicting_columns(
        docs.selectExpr("*", "-1L AS n_chars"), "verdict", "kept"
    )
    filtered_df = filter_by_quality(docs.union(docs))
    assert filtered_df.columns == docs.columns
    assert (
        sort_rows(filtered_df.collect())
        == [(0, clean_text, len(clean_text), "mine", "mine", "mine")] * 2
    )


def test_filter_decisions_match_quality_labels(spark, medium_dir):
    docs = read(spark, medium_dir, "documents")
    labels = read(spark, medium_dir, "labels")
    rows = assess_quality(docs).join(labels, "doc_id").filter("n_words >= 50").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.98 * len(rows)


def test_handles_empty_input(no_docs):
    assert (
        assess_quality(no_docs).collect() == filter_by_quality(no_docs).collect() == []
    )
