"""Language identification by one Kneser-Ney character model per language.

A text is given the language whose model needs the fewest bits per character for it. It is rejected
if even that model needs more than it did for almost all labelled texts that it had not seen.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.batches import split_batches_by_size
from laneledger.llm.columns import text_or_empty
from laneledger.llm.kneser_ney import CharacterModel, hash_ngrams
from laneledger.operators.ordering import top_k_per_group
from laneledger.runtime import materialize

UNDETERMINED = "und"
ORDER = 4
SAMPLE_DOCS = 1_000
MAX_NGRAMS = 2_000_000
MAX_LANGUAGES = 1_000
FALSE_REJECTION_RATE = 0.001

# Every so-manieth text of the sample is held back to calibrate the rejection.
_CALIBRATION_EVERY = 5
# Texts shorter than this differ in cross-entropy mostly by chance, and longer ones by topic.
_CHANCE_CHARS = 200
# However alike the calibration texts are, a long text may need this many more bits per character.
_LEAST_TOLERANCE = 1.0
_RUN_BYTES = 4 * 2**20
_BLOCK_CHARS = 2**20
_SPACE = ord(" ")
_PREDICTIONS = "lang_pred string, score double, cross_entropy double, scored_chars long, rejected boolean"


class _NormalizedTexts:
    """Some texts as one array of lower-case letters, with a space in place of all else."""

    def __init__(self, texts: list[str], order: int) -> None:
        self._order = order
        ended = [unicodedata.normalize("NFC", text).lower() + " " for text in texts]
        codes = np.frombuffer("".join(ended).encode("utf-32-le"), np.uint32)
        starts = np.cumsum([0, *map(len, ended[:-1])])
        kinds = np.zeros(codes.max() + 1, "S1")
        for code in pd.unique(codes):
            kinds[code] = unicodedata.category(chr(code))[0]
        self.has_letter = np.logical_or.reduceat((kinds == b"L")[codes], starts)
        in_word = np.isin(kinds, [b"L", b"M"])[codes]
        # Of each gap between words only the first character stays.
        stays = in_word | np.roll(in_word, 1)
        self.lengths = np.add.reduceat(stays, starts, dtype=np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._codes = np.where(in_word, codes, np.uint32(_SPACE))[stays]

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of characters: its distinct n-grams, and each character's n-gram and text."""
        context = self._order - 1
        padded = np.insert(self._codes, np.repeat(self._starts, context), _SPACE)
        for first in range(0, len(self._codes), _BLOCK_CHARS):
            places = np.arange(first, min(first + _BLOCK_CHARS, len(self._codes)))
            bounds = np.append(self._starts, len(self._codes)).clip(
                first, places[-1] + 1
            )
            text_of = np.repeat(np.arange(len(self._starts)), np.diff(bounds))
            places += text_of * context
            grams = sliding_window_view(
                padded[places[0] : places[-1] + self._order], self._order
            )
            places -= places[0]
            gram_of, distinct = pd.factorize(hash_ngrams(grams)[places])
            examples = np.empty(len(distinct), np.int64)
            examples[gram_of] = places
            yield grams[examples], gram_of, text_of


@dataclass(frozen=True)
class LanguageModel:
    """The character models, the bits per character that each usually needs, and the leeway."""

    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    usual_bits: tuple[float, ...]
    tolerance: float

    def predict(self, texts: list[str]) -> dict[str, pa.Array]:
        characters = _NormalizedTexts(texts, self.order)
        bits = np.zeros((len(texts), max(len(self.models), 1)))
        for grams, gram_of, text_of in characters.blocks():
            for column, model in enumerate(self.models):
                bits[:, column] += np.bincount(
                    text_of, model.bits(grams)[gram_of], len(texts)
                )
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        posterior = 1 / np.exp2(least[:, None] - bits).sum(axis=1)
        lengths = characters.lengths.clip(min=1)
        entropy = least / lengths
        known = characters.has_letter & bool(self.models)
        names = np.array(self.languages or [UNDETERMINED])[best]
        excess = entropy - np.array(self.usual_bits or [np.inf])[best]
        unusual = excess > self.tolerance * _length_spread_factor(lengths)
        return {
            "lang_pred": pa.array(np.where(known, names, UNDETERMINED), pa.string()),
            "score": pa.array(np.where(known, posterior, 0.0)),
            "cross_entropy": pa.array(entropy, mask=~known),
            "scored_chars": pa.array(characters.lengths),
            "rejected": pa.array(~characters.has_letter | unusual),
        }


def _length_spread_factor(chars: np.ndarray | Column) -> np.ndarray | Column:
    """How much more the cross-entropy varies for a text of this length than for a long one."""
    return (1 + _CHANCE_CHARS / chars) ** 0.5


def train(
    labelled: DataFrame,
    order: int = ORDER,
    sample_docs: int = SAMPLE_DOCS,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Learn the languages of rows with a `text` and a `lang`.

    At most `sample_docs` distinct whole texts per language are used, drawn evenly by a hash. Four
    in five are counted. The model keeps at most `max_ngrams` n-grams, the commonest of each
    language. The other texts set the rejection so that about `false_rejection_rate` of such texts
    fail it, or fewer; a language with too few texts to spare any is never rejected.

    Rows without a language or without a letter teach nothing, and a repeated text counts once.
    Without any usable row, the model knows no language.
    """
    sample = materialize(_sample_per_language(labelled, sample_docs))
    held_back = F.col("place") % _CALIBRATION_EVERY == 0
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    counts = _count_ngrams(sample.where(~held_back), order)
    limit = max(max_ngrams // max(len(languages), 1), 1)
    commonest = top_k_per_group(
        counts, ["lang"], [F.desc("count"), "gram"], limit, "rank"
    )
    by_language = commonest.drop("rank").toArrow()
    models = tuple(
        _estimate(by_language.filter(pc.field("lang") == name), order)
        for name in languages
    )
    unlimited = LanguageModel(
        order, tuple(languages), models, (np.inf,) * len(models), 0.0
    )
    return _calibrate(unlimited, sample.where(held_back), false_rejection_rate)


def _sample_per_language(labelled: DataFrame, sample_docs: int) -> DataFrame:
    """`lang`, `text` and `place`. Tasks thin their rows out first, so few texts are shuffled."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    drawn = usable.select(F.col("lang").cast("string"), "text", draw)
    sizes = materialize(
        drawn.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    if sizes.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    share = 1.5 * sample_docs / F.col("texts")
    thinned = drawn.join(F.broadcast(sizes), "lang").where(
        F.col("draw") / 2.0**63 <= share
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    placed = thinned.distinct().select("lang", "text", place.alias("place"))
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    return placed.where(F.col("place") <= sample_docs).repartition(tasks)


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """`lang`, `gram` and `count`. Each task sends on only its counts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in split_batches_by_size(batches, _RUN_BYTES):
            for lang, texts in run.to_pandas().groupby("lang")["text"]:
                for grams, gram_of, _ in _NormalizedTexts(list(texts), order).blocks():
                    offsets = np.arange(0, grams.size + 1, order, dtype=np.int32)
                    codes = grams.ravel().astype(np.int32)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": pa.ListArray.from_arrays(offsets, codes),
                            "count": np.bincount(gram_of),
                        }
                    )

    counts = sample.mapInArrow(
        count_batches, "lang string, gram array<int>, count long"
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _estimate(counts: pa.Table, order: int) -> CharacterModel:
    codes = pc.list_flatten(counts["gram"]).to_numpy().astype(np.uint32)
    return CharacterModel.estimate(codes.reshape(-1, order), counts["count"].to_numpy())


def _calibrate(model: LanguageModel, unseen: DataFrame, rate: float) -> LanguageModel:
    right = _predict_languages(unseen, "lang", model).where(
        F.col("lang") == F.col("lang_pred")
    )
    scores = right.select("lang", "cross_entropy", "scored_chars").toArrow().to_pandas()
    if scores.empty:
        return model
    usual = scores.groupby("lang")["cross_entropy"].median()
    excess = (
        scores["cross_entropy"] - scores["lang"].map(usual)
    ) / _length_spread_factor(scores["scored_chars"])
    return replace(
        model,
        usual_bits=tuple(float(usual.get(name, np.inf)) for name in model.languages),
        tolerance=max(
            float(excess.quantile(1 - rate, interpolation="higher")), _LEAST_TOLERANCE
        ),
    )


def _prediction_column(model: LanguageModel) -> Column:
    @F.arrow_udf(_PREDICTIONS)
    def predict(texts: pa.Array) -> pa.Array:
        runs = split_batches_by_size([pa.record_batch({"text": texts})], _RUN_BYTES)
        parts = [
            pa.record_batch(model.predict(run["text"].to_pylist())) for run in runs
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Marked so, it is not run once for a filter and again for the result.
    return predict.asNondeterministic()(text_or_empty())


def _predict_languages(
    rows: DataFrame, carried: str, model: LanguageModel
) -> DataFrame:
    return rows.select(carried, _prediction_column(model).alias("found")).select(
        carried, "found.*"
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every row's whole text, from nothing else. Returns `doc_id` and:

    lang_pred: the language with the least cross-entropy; on a tie, the first by name.
    score: its probability among the model's languages, all being equally likely beforehand.
    cross_entropy, scored_chars: its bits per character, over that many letters and word ends.
    rejected: the text has no letter, or fits that language too badly to be taken for it.

    A text that is null or has no letter is `und`, with score 0 and no cross-entropy. So is every
    text if the model knows no language, but only those without a letter are then rejected. Rows are
    judged on their own, without a shuffle, so repeated rows and null ids just pass through.
    """
    return _predict_languages(docs, "doc_id", model)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows that `identify` does not reject, unchanged and with all their columns."""
    return docs.where(~_prediction_column(model).rejected)
