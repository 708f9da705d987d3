"""Encoding many texts with a tokenizer of the `tokenizers` library, without repeating work.

The ids are those of the library's `encode`. Two shortcuts are taken where trials show that the
tokenizer allows them. If it discards white space, each distinct word is encoded only once. And a
word of Latin letters that it leaves in one piece goes straight to its model.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laneledger.llm.batches import TokenCache, encode_rows, split_batches_by_size

_BATCH_BYTES = 9 * 2**20
# No letter below this code point changes with its neighbours when it is normalized.
_LATIN_END = 0x250
_TRAILING_PUNCTUATION = ".,:;!?"

Encoded = tuple[int | None, bytes]


class TextEncoder:
    """Turns texts into packed ids of `dtype`, each text's followed by the end id."""

    def __init__(self, definition: str, end_id: int) -> None:
        # A task has one core; the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        largest = max(end_id, *self._tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if largest < 2**16 else "<u4")
        self._end = self._pack([end_id])
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._by_word = self._drops_white_space() and all(
            len(t.split()) == 1 for t in added
        )
        # An added token that looks like a word must be left to the whole tokenizer.
        has_added_words = any(
            token.strip(_TRAILING_PUNCTUATION).isalpha() for token in added
        )
        self._letters = (
            self._model_letters() if self._by_word and not has_added_words else {}
        )
        self._closers = self._separate_signs() if self._letters else {}

    def documents(
        self, batches: Iterable[pa.RecordBatch], memo: TokenCache
    ) -> Iterator[Encoded]:
        """The `doc_id` of each row, with the ids of its `text`."""
        for run in split_batches_by_size(batches, _BATCH_BYTES):
            if self._by_word:
                words = pc.ascii_split_whitespace(run["text"])
                packed = encode_rows(words, self._encode_words, memo)
            else:
                packed = map(self._encode, run["text"].to_pylist())
            yield from zip(
                run["doc_id"].to_pylist(), (ids + self._end for ids in packed)
            )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        spelling = str.maketrans(self._letters)
        is_plain = frozenset(self._letters).issuperset

        def encode_word(word: str) -> bytes:
            closer = self._closers.get(word[-1:], b"")
            stem = word[:-1] if closer else word
            if not stem or not is_plain(stem):
                return self._encode(word)
            return (
                self._pack([token.id for token in tokenize(stem.translate(spelling))])
                + closer
            )

        return list(map(encode_word, words))

    def _encode(self, text: str) -> bytes:
        return self._pack(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer hands to its model for a text."""
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _drops_white_space(self) -> bool:
        words = ("of", "The", "12", "'s", "?", "\N{COMBINING ACUTE ACCENT}", "字")
        gaps = (" ", "  ", "\t", "\n", "\r\n", "\v", "\f")
        return self._tokenizer.pre_tokenizer is not None and all(
            self._encode(gap + left + gap + right + gap)
            == self._encode(left) + self._encode(right)
            for left, gap, right in product(words, gaps, words)
        )

    def _model_letters(self) -> dict[str, str]:
        """How the model spells each Latin letter that never parts a word."""
        letters = filter(str.isalpha, map(chr, range(_LATIN_END)))
        spelt = {letter: "".join(self._pieces(letter)) for letter in letters}
        return {
            letter: image
            for letter, image in spelt.items()
            if image and self._pieces(f"a{letter}{letter}a") == [f"a{image}{image}a"]
        }

    def _separate_signs(self) -> dict[str, bytes]:
        """The ids of each closing sign that is a piece of its own after a word."""
        separate = (
            sign
            for sign in _TRAILING_PUNCTUATION
            if self._pieces(f"a{sign}") == ["a", sign]
        )
        return {sign: self._encode(sign) for sign in separate}
