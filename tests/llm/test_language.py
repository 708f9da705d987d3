import random
import string
from collections import Counter

import numpy as np
import pytest

from laneledger.llm import language
from laneledger.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from laneledger.llm.language import identify, keep_identified, train
from tests.llm.corpora import (
    make_edge_case_rows,
    collect_by_doc_id,
    documents,
    physical_plan,
    prose,
    with_conflicting_columns,
)

LANGUAGES = ("east", "north", "south")
LABELLED_TEXT_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 150, lang), lang)
        for seed in range(1000, 1060)
        for lang in LANGUAGES
    ]
    rows += [(None, "north"), ("12 34", "digits"), (prose(1), None), *[rows[0]] * 200]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_TEXT_SCHEMA), "place", "draw"
    )
    return train(labelled_df, sample_docs=40)


def reference_kneser_ney_probability(counts, ngram):
    """Compute the interpolated Kneser-Ney probability directly from its definition."""
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_kneser_ney_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_freqs = Counter(counts.values())
    discount = (
        count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        if count_freqs[1] and count_freqs[2]
        else 0.75
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_probabilities_match_reference_and_sum_to_one():
    text = prose(1, 300)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.estimate(
        to_code_points(counts), np.array(list(counts.values()))
    )
    query_ngrams = [*list(counts)[:40], "kaz", "zka", "zzz", "z a", "ho字"]
    expected = [
        reference_kneser_ney_probability(counts, ngram) for ngram in query_ngrams
    ]
    assert 2 ** -model.bits(to_code_points(query_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    for context in ("ka", "zk", "zz"):
        all_continuations = to_code_points(
            context + chr(code) for code in range(ALPHABET_SIZE)
        )
        assert (2 ** -model.bits(all_continuations)).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_and_accepts_unseen_texts(spark, model):
    cases = [
        (lang, word_count)
        for lang in LANGUAGES
        for word_count in (6, 20, 100, 2000)
        for _ in range(10)
    ]
    texts = [
        prose(seed, word_count, lang) for seed, (lang, word_count) in enumerate(cases)
    ]
    predictions = collect_by_doc_id(identify(documents(spark, texts), model))
    assert model.languages == LANGUAGES
    assert [predictions[i].lang_pred for i in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(
        0.9 < row.score <= 1 and not row.rejected for row in predictions.values()
    )


def test_rejects_unknown_languages_and_noise(spark, model):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "    ", k=400))
    texts = [
        prose(1),
        noise,
        "Ο γρήγορος σκύλος τρέχει στο δάσος " * 5,
        "1234 !?",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "found", "rejected")
    assert keep_identified(docs.union(docs), model).collect() == [docs.first()] * 2
    assert [
        row.lang_pred in LANGUAGES for row in identify(docs, model).collect()[:3]
    ] == [True] * 3


def test_handles_edge_case_rows_without_shuffle(awkward_docs, model):
    identified_df = identify(
        with_conflicting_columns(awkward_docs, "found", "score"), model
    )
    rows = identified_df.collect()
    expected = Counter(
        (i, any(map(str.isalpha, text or ""))) for i, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.lang_pred != "und") for row in rows) == expected
    assert all(
        row[2:4] == (0, None) and row.rejected for row in rows if row.lang_pred == "und"
    )
    assert "Exchange" not in physical_plan(identified_df)


def test_scores_full_text_regardless_of_block_size_and_batching(model, monkeypatch):
    text = prose(1, 100, "south") + prose(2, 900, "north")
    single_result = model.predict([text])
    monkeypatch.setattr(language, "_BLOCK_CHARS", 97)
    batch_result = model.predict(["", prose(3), "?", text, ""])
    assert single_result["lang_pred"][0].as_py() == "north"
    assert batch_result["cross_entropy"][3].as_py() == pytest.approx(
        single_result["cross_entropy"][0].as_py()
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = train(
        spark.createDataFrame([(prose(1), "b"), (prose(1), "a")], LABELLED_TEXT_SCHEMA)
    )
    row = identify(documents(spark, [prose(2)]), tied_model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_handles_empty_training_set_and_empty_input(spark, no_docs, model):
    empty_model = train(spark.createDataFrame([], LABELLED_TEXT_SCHEMA))
    rows = identify(documents(spark, ["word", "1"]), empty_model).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
    assert identify(no_docs, model).collect() == []
