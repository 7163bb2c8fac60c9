"""Parse raw chat transcripts into canonical turns using a line-level hidden Markov model (HMM).

Each line's hidden state is its speaker's role and whether it starts or continues a turn. The observed features are
its speaker marker, preceding gap, length and final punctuation. Viterbi decoding finds the most likely state
sequence for the whole transcript. As a result, roles are inferred from neighbouring turns when a marker is missing
and from speaker order when names are unknown, and neither "Note: ..." nor a marker quoted in a different style
starts a new turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    map_texts,
    lengths_to_offsets,
    iter_text_slices,
    sanitize_text,
)

ROLES = ("system", "user", "assistant")
TURNS_TYPE = "array<struct<role: string, text: string>>"

# Common names for each role in speaker markers.
ROLE_ALIASES = {
    "system": ("system", "instructions", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "question",
        "q",
        "prompt",
        "instruction",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}

_ROLE_INDEX_BY_ALIAS = {
    alias: ROLES.index(role)
    for role, aliases in ROLE_ALIASES.items()
    for alias in aliases
}
_SPEAKER_NAME = r"([^\W\d_][\w.-]{0,23}(?: \d{1,2})?)"
# One capture group per marker style: "Name:", "**Name:**", "### Name", "[Name]", and "<Name>" or "<|Name|>".
_SPEAKER_MARKER = re.compile(
    r"(?:[\[(]?\d{1,2}:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:{_SPEAKER_NAME}:|\*\*{_SPEAKER_NAME}(?::\*\*|\*\*:)|#{{2,4}} {_SPEAKER_NAME}(?::|$)|\[{_SPEAKER_NAME}\]:?|<\|?{_SPEAKER_NAME}\|?>)(?: |$)"
)
_NO_MARKER, _FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _OTHER_STYLE = range(
    len(ROLES), len(ROLES) + 5
)
_FIRST_LINE, _AFTER_BLANK, _AFTER_TEXT = range(3)
_END_PUNCTUATION = "?.!:"
_FEATURE_CARDINALITIES = (_OTHER_STYLE + 1, 3, 12, len(_END_PUNCTUATION) + 1)
_FEATURE_OFFSETS = lengths_to_offsets(_FEATURE_CARDINALITIES)
_NUM_STATES = 2 * len(
    ROLES
)  # State 2r starts a turn for role r; state 2r + 1 continues it.
_TURNS_ARROW_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition counts (`steps`, with initial-state counts in the last row) and emission counts (`seen`)."""

    steps: np.ndarray
    seen: np.ndarray

    @classmethod
    def prior(cls) -> TranscriptModel:
        """Build a model from pseudocounts for typical chats. It parses well-marked transcripts without training."""
        role_transitions = np.array([[0.5, 9, 0.5], [0.1, 0.5, 9], [0.1, 9, 0.5]])
        transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
        transitions[:, ::2] = np.vstack(
            [np.repeat(role_transitions, 2, axis=0), [3, 9, 0.5]]
        )
        transitions[np.arange(_NUM_STATES), np.arange(_NUM_STATES) | 1] = 10

        emissions = np.ones((_NUM_STATES, _FEATURE_OFFSETS[-1]))
        markers = emissions[:, : _FEATURE_OFFSETS[1]]
        gaps = emissions[:, _FEATURE_OFFSETS[1] : _FEATURE_OFFSETS[2]]
        markers[:, : len(ROLES)] = 0.001
        markers[2 * np.arange(len(ROLES)), np.arange(len(ROLES))] = 20
        markers[::2, _NO_MARKER:] = [
            [2, 0.02, 0.02, 0.02, 0.02],
            [1, 5, 0.1, 0.2, 0.2],
            [1, 0.1, 5, 0.2, 0.2],
        ]
        markers[1::2, _NO_MARKER:] = [24, 0.02, 0.02, 1, 1]
        gaps[::2], gaps[1::2] = [2, 5, 3], [0.1, 2, 8]
        return cls(transitions, emissions)

    def fitted_to(self, transcripts: DataFrame) -> TranscriptModel:
        """Return a new model with the counts from all labelled transcripts added.

        `transcripts` has columns `transcript, openings`, where `openings` lists each turn's zero-based start `line`
        and `role`. Transcripts with no openings, a null opening or an unknown role are skipped.
        """

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.steps.size + self.seen.size)
            for batch in batches:
                for text_slice in iter_text_slices(batch["transcript"]):
                    totals += _count_transitions_and_emissions(
                        batch["transcript"][text_slice].to_pylist(),
                        batch["openings"][text_slice].to_pylist(),
                    )
            yield pa.record_batch({"cell": np.arange(len(totals)), "count": totals})

        has_valid_openings = F.forall(
            "openings",
            lambda turn: turn["line"].isNotNull() & turn["role"].isin(*ROLES),
        )
        labelled_df = transcripts.filter(has_valid_openings & (F.size("openings") > 0))
        train_df = labelled_df.select(
            sanitize_text("transcript"), F.sort_array("openings")
        ).toDF("transcript", "openings")
        totals = np.concatenate([self.steps, self.seen], axis=None)
        for cell, total in (
            train_df.mapInArrow(count_partition, "cell long, count double")
            .groupBy("cell")
            .sum("count")
            .collect()
        ):
            totals[cell] += total
        transitions, emissions = np.split(totals, [self.steps.size])
        return TranscriptModel(
            transitions.reshape(self.steps.shape), emissions.reshape(self.seen.shape)
        )

    def parse(self, transcript: Column | str) -> Column:
        """Parse the full transcript into turns, stripping markers and surrounding whitespace. Does not shuffle.

        Every non-blank line is assigned to a turn. A null or blank transcript has no turns.
        """
        return map_texts(transcript, self._parse, TURNS_TYPE)

    def _parse(self, transcripts: pa.Array) -> pa.Array:
        transcript_lines = [_split_lines(text) for text in transcripts.to_pylist()]
        sequences = [_extract_line_features(lines) for lines in transcript_lines]
        rows = np.array(
            [row for sequence in sequences for row in sequence], np.int64
        ).reshape(-1, 2 + len(_FEATURE_CARDINALITIES))
        totals = np.repeat(
            np.add.reduceat(self.seen, _FEATURE_OFFSETS[:-1], axis=1),
            _FEATURE_CARDINALITIES,
            axis=1,
        )
        log_emissions = (
            np.log(self.seen / totals)
            .T[rows[:, 2:] + _FEATURE_OFFSETS[:-1]]
            .sum(axis=1)
        )
        with np.errstate(divide="ignore"):
            log_transitions = np.log(self.steps / self.steps.sum(axis=1, keepdims=True))
        states = iter(
            viterbi(
                log_transitions[-1],
                log_transitions[:-1],
                log_emissions,
                np.array(list(map(len, sequences))),
            ).tolist()
        )

        parsed = []
        for lines, sequence in zip(transcript_lines, sequences):
            turn_starts = [
                (row[0], row[1], state)
                for row, state in zip(sequence, states)
                if state % 2 == 0
            ]
            turn_ends = [start for start, _, _ in turn_starts[1:]] + [len(lines)]
            turn_texts = [
                "\n".join(lines[start:end])[marker_len:].strip()
                for (start, marker_len, _), end in zip(turn_starts, turn_ends)
            ]
            parsed.append(
                [
                    (ROLES[state // 2], text)
                    for (_, _, state), text in zip(turn_starts, turn_texts)
                ]
            )
        return pa.array(parsed, _TURNS_ARROW_TYPE)


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, or "" if there are none. Control tokens in the text are escaped with a space."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(?=\|im_(start|end)\|>)", "< ")
        return F.concat_ws(
            "",
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def viterbi(
    log_initial: np.ndarray,
    log_transitions: np.ndarray,
    log_emissions: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Batch-decode the most likely states for concatenated sequences of the given `lengths`, from log probabilities."""
    longest_first = np.argsort(-lengths, kind="stable")
    start_offsets = lengths_to_offsets(lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    scores = log_emissions + log_initial
    backpointers = np.zeros(log_emissions.shape, np.int8)
    for timestep in range(1, len(active_counts)):
        rows = start_offsets[: active_counts[timestep]] + timestep
        path_scores = scores[rows - 1, :, None] + log_transitions
        backpointers[rows], scores[rows] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + log_emissions[rows],
        )
    states = scores.argmax(axis=1)
    for timestep in range(len(active_counts) - 1, 0, -1):
        rows = start_offsets[: active_counts[timestep]] + timestep
        states[rows - 1] = backpointers[rows, states[rows]]
    return states


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _extract_line_features(lines: list[str]) -> list[tuple[int, ...]]:
    """Return the line number, marker length and four features of each non-blank line."""
    markers = list(map(_SPEAKER_MARKER.match, lines))
    parsed_markers = [
        (marker.lastindex, marker[marker.lastindex].lower())
        for marker in markers
        if marker
    ]
    role_markers = [
        (style, name) for style, name in parsed_markers if name in _ROLE_INDEX_BY_ALIAS
    ]
    primary_style = (role_markers or parsed_markers or [(0, "")])[0][0]
    # Fall back to name order only if role aliases do not already identify both the user and the assistant.
    known_roles = {
        _ROLE_INDEX_BY_ALIAS[name]
        for style, name in role_markers
        if style == primary_style
    } - {0}
    names = dict.fromkeys(
        name
        for style, name in parsed_markers
        if style == primary_style and _ROLE_INDEX_BY_ALIAS.get(name) != 0
    )
    type_by_name = (
        {} if len(known_roles) == 2 else dict(zip(names, (_FIRST_NAME, _SECOND_NAME)))
    ) | _ROLE_INDEX_BY_ALIAS

    features, gap = [], _FIRST_LINE
    for line_number, (line, marker) in enumerate(zip(lines, markers)):
        if not (line := line.rstrip()):
            gap = _AFTER_BLANK if features else _FIRST_LINE
            continue
        marker_type, marker_len = _NO_MARKER, 0
        if marker:
            name_type = type_by_name.get(marker[marker.lastindex].lower(), _OTHER_NAME)
            marker_type = (
                name_type if marker.lastindex == primary_style else _OTHER_STYLE
            )
            marker_len = marker.end()
        features.append(
            (
                line_number,
                marker_len,
                marker_type,
                gap,
                min(len(line).bit_length(), 11),
                _END_PUNCTUATION.find(line[-1]) + 1,
            )
        )
        gap = _AFTER_TEXT
    return features


def _count_transitions_and_emissions(
    transcripts: list[str], openings: list[list[dict]]
) -> np.ndarray:
    """Return flattened counts for labelled transcripts: `TranscriptModel.steps`, then `TranscriptModel.seen`."""
    rows = []
    for transcript, turns in zip(transcripts, openings):
        pending_turns = [
            (turn["line"], ROLES.index(turn["role"])) for turn in reversed(turns)
        ]
        prev_state = _NUM_STATES
        for line_number, _, *features in _extract_line_features(
            _split_lines(transcript)
        ):
            state = prev_state | 1
            while pending_turns and pending_turns[-1][0] <= line_number:
                state = 2 * pending_turns.pop()[1]
            if state < _NUM_STATES:
                rows.append((prev_state, state, *features))
                prev_state = state
    rows = np.array(rows, np.int64).reshape(-1, 2 + len(_FEATURE_CARDINALITIES))
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    emissions = np.zeros((_NUM_STATES, _FEATURE_OFFSETS[-1]))
    np.add.at(transitions, (rows[:, 0], rows[:, 1]), 1)
    np.add.at(emissions, (rows[:, 1:2], rows[:, 2:] + _FEATURE_OFFSETS[:-1]), 1)
    return np.concatenate([transitions, emissions], axis=None)
