"""Subword tokenization from a ``tokenizers`` vocabulary file, with per-word caching."""

from __future__ import annotations

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fundlake.llm.words import WordCache, WordBatch

# The fast paths below are enabled only if they reproduce the tokenizer's ids for this text.
_PROBE_TEXT = "The  naïve Éclair, HeLLo!! it's\n12 straße?\tx-y (ok) wORDs$$$ end."
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class SubwordEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    If the tokenizer discards whitespace, texts are encoded word by word and the results are cached.
    The file is read at construction time, so executors do not need a copy of it.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.size = Tokenizer.from_str(self._definition).get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        if self._cache is None:
            ids = pa.array(
                [self._encode(text.as_py()) for text in texts], pa.list_(pa.int32())
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = WordBatch.split(texts)
        ids = self._cache.apply(words.flat)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[words.bounds].astype(
            np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        for encode in (self._encode_word, self._encode):
            if [
                token for word in _PROBE_TEXT.split() for token in encode(word)
            ] == self._encode(_PROBE_TEXT):
                return WordCache(encode, pa.list_(pa.int32()))
        return None

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word, with a fast path for Latin letters and optional trailing punctuation.

        The fast path calls the subword model directly. It replaces normalization and
        pre-tokenization, which dominate the runtime, with a table lookup.
        """
        pattern, translation_table, tokenize = self._plain_words
        if not (match := pattern.fullmatch(word)):
            return self._encode(word)
        parts = filter(None, match.groups())
        return [
            token.id
            for part in parts
            for token in tokenize(part.translate(translation_table))
        ]

    @cached_property
    def _plain_words(self) -> tuple:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        punctuation, translation_table = ".,;:!?#$%&*", {}
        for character in (*_LATIN_LETTERS, *punctuation):
            normalized = (
                normalizer.normalize_str(character) if normalizer else character
            )
            parts = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            if len(parts) == 1:
                translation_table[ord(character)] = parts[0][0]
        letters = "".join(
            letter for letter in _LATIN_LETTERS if ord(letter) in translation_table
        )
        return (
            re.compile(f"([{letters}]+)([{punctuation}]*)"),
            translation_table,
            self._tokenizer.model.tokenize,
        )
