"""Tests for the executor-side text helpers against plain Python reference implementations."""

import os

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundlake.llm import batches
from fundlake.llm.queries import get_tokenizer_path
from fundlake.llm.subwords import SubwordEncoder
from fundlake.llm.words import WordCache, WordBatch, simhash
from tests.llm.texts import split_words

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,!?#$'sStaBé1İſßµªǅΣ\u0301😀",
    "<|endoftext|>",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.path.dirname(get_tokenizer_path()), request.param)
    return SubwordEncoder(path), Tokenizer.from_file(path)


def split_at_bounds(values, bounds):
    return [list(values[start:end]) for start, end in zip(bounds, bounds[1:])]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_of_sliced_array_match_reference(texts, width):
    def hash_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return [
            xxhash.xxh64_intdigest(" ".join(words[i : i + width]), 42) for i in starts
        ]

    actual = WordBatch.split(pa.array(["skipped", *texts])[1:]).shingle_hashes(width)
    assert split_at_bounds(*actual) == [
        hash_shingles(split_words(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_cached_subword_ids_match_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert split_at_bounds(*encoder.encode(pa.array(texts))) == expected


def test_fast_path_matches_tokenizer_for_all_latin_letters(encoders):
    encoder, tokenizer = encoders
    text = " ".join(
        f"{letter} a{letter}b, {letter}{letter}." for letter in map(chr, range(0x250))
    )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert split_at_bounds(*encoder.encode(pa.array([text]))) == [expected]


def test_simhash_sets_bit_only_on_strict_majority():
    hashes = np.array([1 << 63 | 0b011, 1 << 63 | 0b110, 0b100], np.uint64)
    actual = simhash(hashes, np.array([0, 0, 1, 2]), np.array([2, 3, 3, 2]))
    assert actual.tolist() == [1 << 63 | 0b010, 1 << 63 | 0b110, 0b100, 0]


@pytest.mark.parametrize(("max_bytes", "n_calls"), [(1000, 3), (0, 4)])
def test_full_cache_recomputes_without_changing_results(max_bytes, n_calls):
    calls = []
    cache = WordCache(
        lambda word: calls.append(word) or len(word), pa.int32(), max_bytes
    )
    assert cache.apply(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache.apply(pa.array([], pa.string())).to_pylist() == []
    assert cache.apply(pa.array(["ccc", "bb"])).to_pylist() == [3, 2]
    assert len(calls) == n_calls


def test_repeats_previous_does_not_cross_text_boundaries():
    words = WordBatch.split(pa.array(["", "a a b", "b b", ""]))
    assert words.repeats_previous().tolist() == [False, True, False, False, True]
    assert WordBatch.split(pa.array([""])).repeats_previous().tolist() == []


def test_iter_chunks_does_not_split_values():
    chunks = batches.iter_chunks(pa.array(["aa", "", "b", "too long", "c"]), 3)
    assert [chunk.to_pylist() for chunk in chunks] == [
        ["aa", "", "b"],
        ["too long"],
        ["c"],
    ]
