import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, reference_split_words
from tillstream.llm import tokenizing
from tillstream.llm.batches import (
    pack_binary_array,
    concat_ranges,
    slice_by_size,
    unpack_binary_array,
)
from tillstream.llm.tokenizing import load_encoder, get_tokenizer_path
from tillstream.llm.words import END_TOKEN, tokenize_words

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000<'.|1alBé漢😀\x00",
    "'s",
    "\n\n",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def split(values, offsets):
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


def test_slices_cover_all_items_and_stay_near_target_size():
    sizes = np.array([3, 3, 50, 0, 2, 2, 2, 9])
    batch_slices = list(slice_by_size(sizes, 5))
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in batch_slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][:-1].sum() < 5 for batch_slice in batch_slices)
    assert list(slice_by_size(sizes[:0], 5)) == []


def test_binary_packing_round_trips_for_sliced_array():
    packed = pack_binary_array(np.arange(6, dtype="<u2"), np.array([0, 1, 1, 4, 6]))
    assert split(*unpack_binary_array(packed[1:3], "<u2")) == [[], [1, 2, 3]]
    assert concat_ranges(np.array([5, 0, 2]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        2,
        3,
        4,
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokenize_words_matches_reference_regex(texts):
    words, offsets = tokenize_words(pa.array(texts, pa.string()))
    assert split(words.to_pylist(), offsets) == [
        [*reference_split_words(text), END_TOKEN] for text in texts
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, load_encoder(tokenizer.to_str())


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_encoder_matches_tokenizer_ids(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert split(*encoder.encode(pa.array(texts, pa.string()))) == expected


def test_word_cache_eviction_does_not_change_token_ids(
    tokenizer_and_encoder, monkeypatch
):
    _, encoder = tokenizer_and_encoder
    expected = split(*encoder.encode(pa.array(EDGE_CASE_TEXTS)))
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_WORDS", 1)
    assert split(*encoder.encode(pa.array(EDGE_CASE_TEXTS))) == expected
