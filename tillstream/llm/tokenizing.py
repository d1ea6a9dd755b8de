"""Encode text to token ids using a `tokenizers` JSON file."""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillstream.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    concat_ranges,
    unpack_binary_array,
)

# Bytes of text to encode at once.
CHUNK_BYTES = 1 << 21

_MAX_REMEMBERED_WORDS = 500_000
_WORDS_PER_STRING = 128
_STRINGS_PER_CALL = 64

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` env variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json")


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that loads its encoder on executors.

    The file only needs to exist on the driver.
    """
    json_broadcast = spark.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    return lambda: load_encoder(json_broadcast.value)


@lru_cache(maxsize=2)
def load_encoder(tokenizer_json: str) -> "Encoder":
    """Return the fastest encoder that produces exactly the same ids as the given tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    can_cache_words = (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, _BPE_VARIANT_OPTIONS))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_plain_word_token, config["added_tokens"]))
    )
    return (_WordCachingEncoder if can_cache_words else Encoder)(
        Tokenizer.from_str(tokenizer_json)
    )


_BPE_VARIANT_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)


def _is_plain_word_token(token: dict) -> bool:
    content = token["content"]
    strips_whitespace = token["lstrip"] or token["rstrip"]
    return content.isascii() and content.split() == [content] and not strips_whitespace


class Encoder:
    """Encodes texts without truncation or padding.

    Special tokens are emitted only where they appear literally in the text.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        # A Spark task has one core, and each extra thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Nulls are treated as empty."""
        strings = texts.fill_null("").to_pylist()
        ids = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.extend(np.array(encoding.ids, np.uint32) for encoding in encodings)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(
            lengths
        )


class _WordCachingEncoder(Encoder):
    """Byte-level BPE encoder that tokenizes each distinct word once and caches its token ids.

    The pre-tokenizer regex always splits before the last whitespace character preceding a word,
    and between a letter and punctuation. It has no lookbehind, so a text's ids are the
    concatenated ids of the words between those boundaries.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # An added token terminates the preceding whitespace, just like the end of the text.
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        is_word_start = np.ones(256, bool)
        is_word_start[
            [*_WHITESPACE_LEAD_BYTES, *(ord(token[0]) for token in added_tokens)]
        ] = False
        punctuation_bytes = [
            ord(char)
            for char in string.punctuation
            if char not in "".join(added_tokens)
        ]
        self._cuts_between = np.zeros((256, 256), bool)
        self._cuts_between[list(b" \n")] = is_word_start
        self._cuts_between[
            np.ix_(list(string.ascii_letters.encode()), punctuation_bytes)
        ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _MAX_REMEMBERED_WORDS
            or self._words.nbytes > 8 * CHUNK_BYTES
        ):
            self._forget()
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = self._safe_cuts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._numbers_of(words.dictionary)[words.indices.to_numpy()]
        starts = self._id_offsets[cache_indices]
        lengths = self._id_offsets[cache_indices + 1] - starts
        id_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return self._ids[concat_ranges(starts, lengths)], id_offsets

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        # Build the hash table from this chunk's words, which is cheaper than from the whole cache.
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(distinct_words.take(cache_misses))
        return cache_indices

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where splitting does not change the tokenization.

        These lie before the whitespace preceding a word, or between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        pair_starts = np.flatnonzero(
            self._cuts_between.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        is_whitespace = data[pair_starts] <= ord(" ")
        is_boundary[pair_starts[is_whitespace]] = True
        # Trailing whitespace is not a boundary, since the word after it belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[pair_starts[~is_whitespace] + 1] = True
        return is_boundary

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words, packing many per string and splitting ids by byte length."""
        data, offsets = unpack_binary_array(words)
        is_string_start = ~self._safe_cuts(data, offsets)[offsets]
        is_string_start[::_WORDS_PER_STRING] = True
        ids, _ = super().encode(
            pack_binary_array(data, offsets[is_string_start]).cast(pa.string())
        )
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._id_offsets = np.concatenate([self._id_offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])
