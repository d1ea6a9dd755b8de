"""Vectorised conversion of text batches to words or code points. Nulls are treated as empty."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.batches import lengths_to_offsets

# Sentinel token appended after the last word of every text. It cannot collide with a real word.
END_TOKEN = ""

# An odd constant with well-mixed bits (2^64 over the golden ratio), for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of each text's words followed by `END_TOKEN`, and per-text offsets.

    ASCII letters are lower-cased, and words are split on ASCII whitespace.
    """
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowered, END_TOKEN, " ")
    )
    token_lists = pc.ascii_split_whitespace(padded)
    return token_lists.values, token_lists.offsets.to_numpy().astype(np.int64)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the code points of all texts, and per-text offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_case_table() -> np.ndarray:
    """Return a lookup table that maps each code point to its lower-case form."""
    characters = all_characters()
    is_upper = np.char.isupper(characters)
    characters[is_upper] = np.char.lower(characters[is_upper])
    return characters.view(np.uint32)
