"""Greedy string tiling of two texts with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
# Sentinel for a word that cannot match or is already covered by a tile. Word ids start at 1.
_MARKED_WORD = 0


class Tile(NamedTuple):
    """A match of `length` words, starting at `item_word` in the item and `text_word` in the text."""

    item_word: int
    text_word: int
    length: int


def find_greedy_tiles(
    item: Sequence[str], text: Sequence[str | None], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of at least `min_match` unmarked words.

    Tiles never overlap and may appear in a different order in each text. Ties are broken by the
    earliest start in the item, then in the text. `None` in the text never matches.
    """
    word_ids = {word: word_id for word_id, word in enumerate(dict.fromkeys(item), 1)}
    pattern = [word_ids[word] for word in item]
    subject = [word_ids.get(word, _MARKED_WORD) for word in text]
    tiles = []
    length = len(pattern) + 1
    while length := _find_longest_match_length(pattern, subject, min_match, length - 1):
        for item_start, text_start in _find_matches(pattern, subject, length):
            pattern[item_start : item_start + length] = [_MARKED_WORD] * length
            subject[text_start : text_start + length] = [_MARKED_WORD] * length
            tiles.append(Tile(item_start, text_start, length))
    return tiles


def _find_longest_match_length(
    pattern: list[int], subject: list[int], low: int, high: int
) -> int:
    """Binary search for the longest match length in [`low`, `high`]. Return 0 if there is none."""
    longest, length = 0, low
    while low <= high:
        if next(_find_matches(pattern, subject, length), None):
            longest, low = length, length + 1
        else:
            high = length - 1
        length = (low + high + 1) // 2
    return longest


def _find_matches(
    pattern: list[int], subject: list[int], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start of each pattern window and of its first unmarked match in the subject."""
    pattern_windows = list(_rolling_hashes(pattern, length))
    pattern_hashes = {window_hash for _, window_hash in pattern_windows}
    starts_by_hash = defaultdict(list)
    for start, window_hash in (
        _rolling_hashes(subject, length) if pattern_windows else ()
    ):
        if window_hash in pattern_hashes:
            starts_by_hash[window_hash].append(start)
    for start, window_hash in pattern_windows:
        if window_hash in starts_by_hash and _MARKED_WORD not in (
            window := pattern[start : start + length]
        ):
            for subject_start in starts_by_hash[window_hash]:
                if subject[subject_start : subject_start + length] == window:
                    yield start, subject_start
                    break


def _rolling_hashes(words: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window that contains no marked word."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = run_length = 0
    for position, word in enumerate(words):
        if word == _MARKED_WORD:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            words[position - length] * outgoing_weight if run_length > length else 0
        )
        window_hash = (window_hash * _HASH_BASE + word - outgoing_term) % _HASH_MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash
