"""Segment raw chat transcripts into turns with a hidden Markov model.

Each non-blank line has a hidden state: its role, and whether it starts or continues a turn. Its
observed features are the speaker marker (if any), length, end punctuation and whether a blank line
precedes it. Viterbi decoding combines these with role transition probabilities, so it handles
transcripts with unknown speakers or no markers, as well as markers quoted inside a turn.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, udf

from salesflow.llm.rows import evaluate_once, pack_row, unpack_row

# Speaker names commonly used for each role.
ROLE_ALIASES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "agent", "response", "answer", "a"),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
TURNS_SCHEMA = "ARRAY<STRUCT<role: STRING, text: STRING>>"

_ROLE_INDEX_BY_ALIAS = {
    alias: i for i, aliases in enumerate(ROLE_ALIASES.values()) for alias in aliases
}
_SPEAKER_NAME_PATTERN = r"([^\W\d][\w.-]{0,23}(?: \w{1,12})?)"
# One capture group per style: "### Name:", "**Name:**", "[Name]", "<Name>" or "<|name|>", "Name:".
_SPEAKER_MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d:\d\d(?::\d\d)?\]? )?"
    rf"(?:#{{1,4}} {_SPEAKER_NAME_PATTERN}(?::|\s*$)|\*\*{_SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)|\[{_SPEAKER_NAME_PATTERN}\]:?|<\|?{_SPEAKER_NAME_PATTERN}\|?>"
    rf"|{_SPEAKER_NAME_PATTERN}:(?!\S)) ?"
)
# Marker types other than a known role: unknown speaker, a style other than the transcript's, no
# marker on the line, line inside a code fence, and transcript without markers.
_STRANGER, _OTHER_STYLE, _MISSING, _FENCED, _UNMARKED = range(
    len(ROLES), len(ROLES) + 5
)
_END_PUNCTUATION = ".?!:"
_LENGTH_CLASSES = 12
# Each feature has a contiguous range of emission symbols: marker, spacing, punctuation and length.
_SYMBOL_OFFSETS = np.cumsum(
    [0, _UNMARKED + 1, 4, len(_END_PUNCTUATION) + 1, _LENGTH_CLASSES]
)
# State 2 * role starts a turn, and state 2 * role + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES


class TranscriptModel(NamedTuple):
    """HMM log probabilities for transitions (including from the start state) and emissions."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | int = 0) -> "TranscriptModel":
        """Estimate a model from observed counts plus the prior.

        Without counts, the model relies on markers, blank lines and alternating roles.
        """
        transitions, *features = np.hsplit(
            _prior_counts() + counts, _NUM_STATES + _SYMBOL_OFFSETS[:-1]
        )
        with np.errstate(divide="ignore"):
            log_probs = [
                np.log(table / table.sum(axis=1, keepdims=True))
                for table in (transitions, *features)
            ]
        return cls(log_probs[0], np.hstack(log_probs[1:])[:_NUM_STATES])

    def viterbi(self, symbols: np.ndarray) -> list[int]:
        """Return the most likely state sequence, given one row of observed symbols per line."""
        emission_scores = self.emissions.T[symbols].sum(axis=1)
        best_scores = self.transitions[_START_STATE] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int8)
        for t in range(1, len(emission_scores)):
            scores = best_scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[t], best_scores = (
                scores.argmax(axis=0),
                scores.max(axis=0) + emission_scores[t],
            )
        states = [int(best_scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            states.append(int(prev_states[states[-1]]))
        return states[::-1]


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the model by counting transitions and emissions in transcripts with labelled ``turns``.

    Each turn's text must be as it appears in the transcript, including its marker, and turns are
    separated by a newline. Null transcripts, null turns and roles not in ``ROLES`` are not counted.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_prior_counts().shape, np.int64)
        for batch in batches:
            for turns in batch["turns"]:
                _accumulate_transcript_counts(
                    [turn for turn in turns.as_py() or [] if turn], counts
                )
        yield pa.record_batch({"cell": np.arange(counts.size), "seen": counts.ravel()})

    partial_counts = labelled.select("turns").mapInArrow(
        count_partition, "cell BIGINT, seen BIGINT"
    )
    counts = np.zeros(_prior_counts().shape)
    for cell, total in partial_counts.groupBy("cell").sum("seen").collect():
        counts.flat[cell] = total
    return TranscriptModel.from_counts(counts)


def parse_transcripts(df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add a ``turns`` column with the role and text of each turn in ``transcript``.

    Speaker markers and surrounding whitespace are stripped. A null transcript gives null, and a
    blank one gives an empty array. Ties between roles are broken by their order in ``ROLES``. Each
    row is parsed independently in time linear in its length, so duplicates get the same result.
    """

    def parse(transcript: str | None) -> list[dict] | None:
        if transcript is None:
            return None
        lines = transcript.split("\n")
        line_indices, symbols, marker_ends = _extract_observations(lines)
        states = model.viterbi(symbols) if line_indices else []
        turn_starts = [
            entry
            for entry in zip(line_indices, states, marker_ends)
            if entry[1] % 2 == 0
        ]
        turn_ends = [start for start, _, _ in turn_starts[1:]] + [len(lines)]
        return [
            {
                "role": ROLES[state // 2],
                "text": "\n".join(lines[start:end])[marker_end:].strip(),
            }
            for (start, state, marker_end), end in zip(turn_starts, turn_ends)
        ]

    turns = udf(parse, TURNS_SCHEMA, useArrow=True)(make_valid_utf8("transcript"))
    return unpack_row(pack_row(df, turns=evaluate_once(turns)), "turns")


def _extract_observations(lines: list[str]) -> tuple[list[int], np.ndarray, list[int]]:
    """Return the indices, observed symbols and marker end offsets of the non-blank lines."""
    line_indices = [i for i, line in enumerate(lines) if line.strip()]
    fence_counts = np.array([lines[i].count("```") for i in line_indices], int)
    fences_before = fence_counts.cumsum() - fence_counts
    # Lines after an unclosed fence are not treated as code.
    fence_mask = (fences_before % 2 == 1) & (fences_before < fence_counts.sum())
    markers = [
        None if in_fence else _SPEAKER_MARKER_PATTERN.match(lines[i])
        for i, in_fence in zip(line_indices, fence_mask)
    ]
    style = _detect_marker_style(markers)

    symbols, marker_ends = [], []
    for i, marker, in_fence in zip(line_indices, markers, fence_mask):
        matches_style = marker and marker.lastindex == style
        if matches_style:
            marker_type = _ROLE_INDEX_BY_ALIAS.get(marker[style].lower(), _STRANGER)
        elif in_fence or not style:
            marker_type = _FENCED if in_fence else _UNMARKED
        else:
            marker_type = _OTHER_STYLE if marker else _MISSING
        marker_ends.append(marker.end() if matches_style else 0)
        content = lines[i][marker_ends[-1] :].strip()
        spacing = 2 * bool(style) + (i == 0 or not lines[i - 1].strip())
        punctuation = _END_PUNCTUATION.find(content[-1:] or " ") + 1
        symbols.append(
            (
                marker_type,
                spacing,
                punctuation,
                min(len(content).bit_length(), _LENGTH_CLASSES - 1),
            )
        )
    return (
        line_indices,
        np.array(symbols, int).reshape(-1, 4) + _SYMBOL_OFFSETS[:-1],
        marker_ends,
    )


def _detect_marker_style(markers: list[re.Match | None]) -> int | None:
    """Return the transcript's most frequent marker style, or None if there is too little evidence.

    The first line's style counts all its markers and wins ties. Other styles count only markers
    with a known role alias, and need at least two.
    """
    style_counts = Counter(
        m.lastindex
        for m in markers
        if m and m[m.lastindex].lower() in _ROLE_INDEX_BY_ALIAS
    )
    if markers and markers[0]:
        first_style = markers[0].lastindex
        style_counts[first_style] = (
            sum(m.lastindex == first_style for m in markers if m) + 0.5
        )
    return next(
        (style for style, count in style_counts.most_common(1) if count > 1), None
    )


def _accumulate_transcript_counts(turns: list[dict], counts: np.ndarray) -> None:
    turn_lines = [
        (turn, line) for turn in turns for line in (turn["text"] or "").split("\n")
    ]
    line_indices, symbols, _ = _extract_observations([line for _, line in turn_lines])
    prev_turn, prev_state = None, _START_STATE
    for i, line_symbols in zip(line_indices, symbols):
        turn, state = turn_lines[i][0], None
        if turn["role"] in ROLES:
            state = 2 * ROLES.index(turn["role"]) + (turn is prev_turn)
            counts[state, _NUM_STATES + line_symbols] += 1
            if prev_state is not None:
                counts[prev_state, state] += 1
        prev_turn, prev_state = turn, state


def _prior_counts() -> np.ndarray:
    """Return transition and emission pseudo-counts, one row per state including the start state."""
    system, user, assistant, tool = range(0, _NUM_STATES, 2)
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    transitions[:, ::2] = 0.2
    transitions[_START_STATE, [system, user]] = 2, 8
    emissions = np.full((_NUM_STATES + 1, _SYMBOL_OFFSETS[-1]), 1.0)
    markers, spacing = np.hsplit(emissions, _SYMBOL_OFFSETS[1:])[:2]
    markers[:] = 0.001
    for state, reply_state in {
        system: user,
        user: assistant,
        assistant: user,
        tool: assistant,
    }.items():
        transitions[state : state + 2, [state + 1, reply_state]] = 5
        markers[state, [state // 2, _STRANGER, _UNMARKED]] = 6, 2, 2
        markers[state + 1, _STRANGER:] = 0.1, 0.5, 6, 1, 2
        spacing[state], spacing[state + 1] = (0.02, 2, 4, 4), (1.8, 0.2, 6, 2)
    return np.hstack([transitions, emissions])
