"""Parse plain-text chat transcripts into turns and render them as ChatML.

Each line is modelled by a hidden Markov model (HMM) as either starting or continuing a turn of some
role. The observations are the line's speaker marker, if any, and a few layout features. Viterbi
decoding combines them with the role transition probabilities, so the parser can recover turns with
missing markers, ignore quoted markers, and assign roles to unseen speaker names.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    format_string,
    lit,
    replace,
    transform,
)

from tillstream.llm.batches import (
    BatchIterator,
    map_batches,
    lengths_to_offsets,
    ship_package_to_executors,
    slice_by_text_bytes,
)

ROLES = ("system", "user", "assistant", "tool")

# Common speaker names for each role. Others can be learned from labelled data.
_ROLE_ALIASES = (
    ("system", "user", "assistant", "tool"),
    ("instructions", "human", "ai", "function"),
    ("context", "customer", "agent", "observation"),
    ("system prompt", "q", "a", "result"),
    ("sys", "question", "answer", "output"),
    ("developer", "you", "bot", "tool output"),
)

# Supported speaker marker styles. Each pattern has one capture group, for the speaker name.
_SPEAKER_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,20})?)"
_MARKER_PATTERNS = (
    rf"<\|im_start\|>{_SPEAKER_PATTERN}",
    rf"<start_of_turn>{_SPEAKER_PATTERN}",
    rf"<\|{_SPEAKER_PATTERN}\|>",
    rf"<{_SPEAKER_PATTERN}>",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|\s*$)",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"{_SPEAKER_PATTERN}:(?!\S)",
)
_MARKER_REGEX = re.compile(
    rf"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:{'|'.join(_MARKER_PATTERNS)}) ?"
)
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"
# End-of-turn tokens used by common chat templates.
_END_TOKENS = (_TURN_END, "<|end|>", "<end_of_turn>", "</s>")

# State 2 * role starts a turn, and state 2 * role + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_NAME_HASH_BUCKETS = 1 << 13
# Cardinality of each line feature.
_FEATURE_SIZES = {
    "style": 3,  # no marker, the transcript's dominant marker style, or another style
    "gap": 6,  # type of the previous line, and whether blank lines usually precede markers
    "shape": 5,  # blank, question, statement, other, or code
    "length": 4,
    "last": 2,
    "echo": 4,  # whether the speaker matches the previous marker, recurs elsewhere, or is unique
    "name": _NAME_HASH_BUCKETS,
}
# For these features, 0 means "not applicable" and does not affect the likelihood.
_OPTIONAL_FEATURES = ("gap", "echo", "name")
_FEATURE_OFFSETS = lengths_to_offsets(np.array(list(_FEATURE_SIZES.values())))
# The count matrix has one row per state: feature value counts, then previous-state counts.
_NUM_COUNT_COLUMNS = _FEATURE_OFFSETS[-1] + _NUM_STATES + 1

_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("content", pa.string())]))


@dataclass(frozen=True)
class RoleModel:
    """HMM log probabilities for transitions (including from the start state) and emissions."""

    transitions: np.ndarray
    emissions: np.ndarray

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's (role, content), stripped of markers and surrounding whitespace."""
        if not transcript.strip():
            return []
        lines = transcript.strip().split("\n")
        features, content_starts = _extract_line_features(lines)
        turns = []
        states = viterbi(self.transitions, self.emissions[features].sum(axis=1))
        for line, content_start, state in zip(lines, content_starts, states):
            if state % 2:
                turns[-1][1].append(line)
            else:
                turns.append((ROLES[state // 2], [line[content_start:]]))
        contents = (_strip_end_token("\n".join(lines).strip()) for _, lines in turns)
        return [(role, content.rstrip()) for (role, _), content in zip(turns, contents)]


def fit_role_model(labelled_df: DataFrame) -> RoleModel:
    """Fit the HMM on (`transcript`, `turn_starts`) rows, combined with built-in prior counts.

    `turn_starts` lists the zero-based `line` and the `role` of each turn's start. Rows with a null,
    a role outside `ROLES` or no turn at line 0 are skipped. Empty input gives a model based on the
    prior alone, which recognises the common markers.
    """

    def count_partition(batches: BatchIterator) -> BatchIterator:
        counts = np.zeros(_NUM_STATES * _NUM_COUNT_COLUMNS, np.int64)
        for batch in batches:
            for transcript, turn_starts in zip(*batch.columns):
                role_by_line = {
                    start["line"]: start["role"]
                    for start in turn_starts.as_py()
                    if start
                }
                if 0 in role_by_line and set(role_by_line.values()) <= set(ROLES):
                    np.add.at(
                        counts, _get_count_indices(transcript.as_py(), role_by_line), 1
                    )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    training_df = labelled_df.selectExpr("string(transcript)", "turn_starts").dropna()
    totals_df = (
        map_batches(training_df, count_partition, "cell BIGINT, count BIGINT")
        .groupBy("cell")
        .sum("count")
    )
    counts = _build_prior_counts()
    for cell, total in totals_df.collect():
        counts[cell] += total
    return _estimate_role_model(counts.reshape(_NUM_STATES, _NUM_COUNT_COLUMNS))


def parse_transcripts(df: DataFrame, model: RoleModel) -> DataFrame:
    """Parse each full `transcript`, adding its `turns` (`role`, `content`) and rendered `text`.

    A null or blank transcript gives no turns and an empty text. Otherwise every line is assigned to
    a turn, in linear time. Ties are broken in favour of the earlier role in `ROLES`. Duplicate rows
    are preserved, empty input gives empty output, and existing output columns are overwritten.
    """
    ship_package_to_executors(df.sparkSession)

    @arrow_udf("ARRAY<STRUCT<role: STRING, content: STRING>>")
    def parse_turns_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch, 1 << 22):
                yield pa.array(
                    [model.turns(text or "") for text in batch[row_slice].to_pylist()],
                    _TURNS_TYPE,
                )

    parsed_df = df.withColumn(
        "turns", parse_turns_udf(col("transcript").cast("string"))
    )
    return parsed_df.withColumn("text", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping control tokens in the content by inserting a space."""

    def render_turn(turn: Column) -> Column:
        content = replace(turn["content"], lit("<|im_"), lit("<| im_"))
        return format_string(f"{_TURN_START}%s\n%s{_TURN_END}\n", turn["role"], content)

    return array_join(transform(turns, render_turn), "")


def viterbi(transitions: np.ndarray, log_likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence. The last transition row is the start state."""
    scores = transitions[-1] + log_likelihoods[0]
    backpointers = np.zeros(log_likelihoods.shape, np.int8)
    for step in range(1, len(log_likelihoods)):
        path_scores = scores[:, None] + transitions[:-1]
        backpointers[step] = path_scores.argmax(axis=0)
        scores = path_scores.max(axis=0) + log_likelihoods[step]
    states = [int(scores.argmax())]
    for prev_states in backpointers[:0:-1].tolist():
        states.append(prev_states[states[-1]])
    return states[::-1]


def _extract_line_features(lines: Sequence[str]) -> tuple[np.ndarray, list[int]]:
    """Return each line's emission matrix row indices, and its content offset if it starts a turn."""
    markers, in_code = _find_markers(lines)
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_style = style_counts.most_common(1)[0][0] if style_counts else None
    follows_blank = [False, *(not line.strip() for line in lines)]
    marker_follows_blank = [
        blank for marker, blank in zip(markers[1:], follows_blank[1:]) if marker
    ]
    turns_are_spaced = 2 * sum(marker_follows_blank) >= len(marker_follows_blank)
    speakers = [marker and marker[marker.lastindex].lower() for marker in markers]
    speaker_counts = Counter(speakers)
    content_starts = [marker.end() if marker else 0 for marker in markers]
    features, prev_speaker, gap = [], None, 0
    for line_idx, (line, marker, speaker) in enumerate(zip(lines, markers, speakers)):
        style = recurrence = name_bucket = 0
        if marker:
            style = 1 if marker.lastindex == dominant_style else 2
            recurrence = (
                1
                if speaker == prev_speaker
                else 2 if speaker_counts[speaker] > 1 else 3
            )
            name_bucket = 1 + zlib.crc32(speaker.encode()) % (_NAME_HASH_BUCKETS - 1)
            prev_speaker = speaker
        content = _strip_end_token(line[content_starts[line_idx] :].rstrip())
        shape = 4 if in_code[line_idx] else {"": 0, "?": 1, ".": 2}.get(content[-1:], 3)
        length_bucket = min(len(content).bit_length() // 3, 3)
        features.append(
            (
                style,
                gap,
                shape,
                length_bucket,
                line_idx == len(lines) - 1,
                recurrence,
                name_bucket,
            )
        )
        gap = 5 if marker and not content else 1 + (not content) + 2 * turns_are_spaced
    return np.array(features) + _FEATURE_OFFSETS[:-1], content_starts


def _strip_end_token(content: str) -> str:
    return content.rpartition("<")[0] if content.endswith(_END_TOKENS) else content


def _find_markers(lines: Sequence[str]) -> tuple[list[re.Match | None], list[bool]]:
    """Return each line's marker and whether it is in a fenced code block, where none are matched."""
    fence_indices = [
        line_idx for line_idx, line in enumerate(lines) if line.count("```") % 2
    ]
    in_code = [False] * len(lines)
    for start, end in zip(fence_indices[::2], fence_indices[1::2]):
        in_code[start + 1 : end + 1] = [True] * (end - start)
    skip_flags = (
        is_code or line.startswith(_END_TOKENS) for line, is_code in zip(lines, in_code)
    )
    return [
        None if skip else _MARKER_REGEX.match(line)
        for line, skip in zip(lines, skip_flags)
    ], in_code


def _get_count_indices(transcript: str, role_by_line: Mapping[int, str]) -> np.ndarray:
    """Return the flat count matrix indices to increment for a labelled transcript."""
    features, _ = _extract_line_features(transcript.split("\n"))
    states = [_NUM_STATES]
    for line_idx in range(len(features)):
        states.append(
            2 * ROLES.index(role_by_line[line_idx])
            if line_idx in role_by_line
            else states[-1] | 1
        )
    columns = np.column_stack([features, _FEATURE_OFFSETS[-1] + np.array(states[:-1])])
    return (np.array(states[1:])[:, None] * _NUM_COUNT_COLUMNS + columns).ravel()


def _build_prior_counts() -> np.ndarray:
    """Build prior counts from synthetic dialogues, some with a missing or spurious marker."""
    role_sequences = ((1,), (1, 2), (1, 2, 1, 2), (0, 1, 2, 1, 2), (1, 2, 3, 2, 1, 2))
    bodies = ("a", "a?\nb.", "\na.", "a.\n", "a\nb?\n", "\na\n\nb.\n")
    count_indices = []
    for aliases, role_sequence, body in product(_ROLE_ALIASES, role_sequences, bodies):
        lines_per_turn = body.count("\n") + 1
        role_by_line = {
            turn_idx * lines_per_turn: ROLES[role]
            for turn_idx, role in enumerate(role_sequence)
        }
        turns = [f"{aliases[role]}: {body}" for role in role_sequence]
        if body == "a.\n":
            turns[len(role_sequence) // 2] = body
        turns[-1] = turns[-1].replace("\nb", "\nexample: b")
        count_indices.append(_get_count_indices("\n".join(turns), role_by_line))
    return np.bincount(
        np.concatenate(count_indices), minlength=_NUM_STATES * _NUM_COUNT_COLUMNS
    )


def _estimate_role_model(counts: np.ndarray) -> RoleModel:
    *emission_counts, transition_counts = np.split(
        counts.astype(float), _FEATURE_OFFSETS[1:], axis=1
    )
    emissions = []
    for feature, value_counts in zip(_FEATURE_SIZES, emission_counts):
        # Unseen values are ignored. Rare states are smoothed toward the marginal distribution.
        value_counts[:, 0] *= feature not in _OPTIONAL_FEATURES
        is_observed = value_counts.any(axis=0)
        smoothed = value_counts + value_counts.sum(axis=0) / value_counts.sum()
        emissions.append(
            np.log(np.where(is_observed, smoothed / smoothed.sum(axis=1)[:, None], 1))
        )
    from_state, to_state = np.indices((_NUM_STATES + 1, _NUM_STATES))
    is_allowed = (to_state % 2 == 0) | (to_state == from_state | 1)
    transitions = (transition_counts.T + 0.5) * is_allowed
    with np.errstate(divide="ignore"):
        log_transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
    return RoleModel(log_transitions, np.ascontiguousarray(np.hstack(emissions).T))
