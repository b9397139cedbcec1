"""Byte-level BPE compiled into two vectorized deterministic transducers.

The first splits text into pieces (pre-tokens), matching the standard split pattern. The second reads
a piece byte by byte and outputs the number of tokens emitted at each step. Neither needs a sequential
pass: each input chunk maps entry states to exit states, and a prefix scan composes these maps.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np

from starload.llm.batches import concat_ranges

# Character classes. Letters that form the contractions 's 't 'm 'd 're 've 'll get dedicated classes.
LETTER, STMD, RV, E, L, NUMBER, SYMBOL, APOSTROPHE, SPACE, BLANK, END = _CLASSES = (
    range(11)
)
SPECIAL_CLASSES = (
    dict.fromkeys("stmd", STMD)
    | dict.fromkeys("rv", RV)
    | {"e": E, "l": L, "'": APOSTROPHE, " ": SPACE}
)

_START, _LETTERS, _NUMBERS, _SYMBOLS, _QUOTE, _QUOTE_RV, _QUOTE_L, _SPACES, _BLANKS = (
    _STATES
) = range(9)
_INITIAL_STATE_BY_CLASS = dict.fromkeys((LETTER, STMD, RV, E, L), _LETTERS)
_INITIAL_STATE_BY_CLASS |= {
    NUMBER: _NUMBERS,
    SYMBOL: _SYMBOLS,
    APOSTROPHE: _QUOTE,
    SPACE: _SPACES,
    BLANK: _BLANKS,
    END: _START,
}
_CONTRACTIONS = {(_QUOTE, STMD): _START, (_QUOTE, RV): _QUOTE_RV, (_QUOTE, L): _QUOTE_L}
_CONTRACTIONS |= {(_QUOTE_RV, E): _START, (_QUOTE_L, L): _START}
_CUT_HERE, _CUT_BEFORE = 1, 2

CHUNK_BYTES = 256


def prefix_scan(
    maps: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the inclusive prefix scan of `maps` under `compose`, with O(n) work in O(log n) parallel steps."""
    if len(maps) < 2:
        return maps
    scanned = maps.copy()
    scanned[1::2] = scanned_pairs = prefix_scan(
        compose(maps[:-1:2], maps[1::2]), compose
    )
    scanned[2::2] = compose(scanned_pairs[: (len(maps) - 1) // 2], maps[2::2])
    return scanned


def _split_transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and flags for whether a piece starts at the current or previous character."""
    initial_state = _INITIAL_STATE_BY_CLASS[char_class]
    continuation_state = _SYMBOLS if char_class == APOSTROPHE else initial_state
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (_QUOTE_RV, _QUOTE_L):
        next_state, split_flags = _split_transition(_LETTERS, char_class)
        return next_state, split_flags | _CUT_BEFORE
    if state == _QUOTE:
        return _split_transition(_SYMBOLS, char_class)
    if state in (_SPACES, _BLANKS) and char_class != END:
        if char_class in (SPACE, BLANK):
            return initial_state, 0
        return (
            (continuation_state, _CUT_BEFORE)
            if state == _SPACES
            else (initial_state, _CUT_BEFORE | _CUT_HERE)
        )
    return (
        (state, 0)
        if state == continuation_state != _START
        else (initial_state, _CUT_HERE)
    )


class PreTokenizer:
    """Finds piece boundaries. There are only a few dozen distinct state maps, so composition is a table lookup."""

    def __init__(self):
        transitions = np.array(
            [
                [_split_transition(state, char_class) for state in _STATES]
                for char_class in _CLASSES
            ]
        )
        char_maps = [
            tuple(exit_states) for exit_states in transitions[:, :, 0].tolist()
        ]
        maps = [tuple(_STATES)]
        for state_map in maps:
            maps += sorted(
                {
                    tuple(char_map[state] for state in state_map)
                    for char_map in char_maps
                }
                - set(maps)
            )
        map_ids = {exit_states: index for index, exit_states in enumerate(maps)}
        self._map_of = np.array([map_ids[char_map] for char_map in char_maps])
        self._composed = np.array(
            [
                [map_ids[tuple(second[state] for state in first)] for second in maps]
                for first in maps
            ]
        )
        self._cuts = transitions[
            :, [exit_states[_START] for exit_states in maps], 1
        ].T.astype(np.uint8)

    def piece_starts(self, char_classes: np.ndarray) -> np.ndarray:
        prev_map_ids = np.concatenate([[0], self._map_of[char_classes[:-1]]])
        split_flags = self._cuts[
            prefix_scan(
                prev_map_ids, lambda first, second: self._composed[first, second]
            ),
            char_classes,
        ]
        start_mask = split_flags & _CUT_HERE
        start_mask[:-1] |= split_flags[1:] & _CUT_BEFORE
        return np.flatnonzero(start_mask)


class BpeMerger:
    """Counts the BPE tokens in each piece.

    Removing the last token of an encoding gives the encoding of the remaining prefix. The state
    therefore stores the last token of each recent prefix and its token count relative to the current
    position, looking back as far as the maximum token length. A transition starts a token from the
    input byte and merges it with preceding tokens while a rule applies; it emits 1 minus the number
    of tokens replaced. There are too many states to enumerate, so transitions are compiled to ranges:
    with tokens ordered by the tree of their right halves, each merge applies to one contiguous range
    of preceding tokens.
    """

    def __init__(self, merges: Sequence[tuple[int, int]]):
        """Compile the merge rules. Token IDs 0-255 are raw bytes, and each merge of two earlier tokens gets the next ID."""
        self._none = 256 + len(merges)
        rules = list(enumerate(merges, 256))
        lengths = [1] * self._none
        subtree_sizes = [1] * self._none
        widths, offsets = {}, {}
        for token, (left, right) in reversed(rules):
            widths[token], offsets[token] = subtree_sizes[left], subtree_sizes[right]
            subtree_sizes[right] += subtree_sizes[token]
        positions = np.cumsum([0, *subtree_sizes[:255]]).tolist()
        for token, (left, right) in rules:
            positions.append(positions[right] + offsets[token])
            lengths[token] = lengths[left] + lengths[right]
        lower_bounds = {
            token: right * (self._none + 1) + positions[left]
            for token, (left, right) in rules
        }
        ranges = np.array(
            sorted(
                [
                    (-1, -1, 0),
                    *(
                        (low, low + widths[token], token)
                        for token, low in lower_bounds.items()
                    ),
                ]
            )
        )
        # Drop nested ranges: an earlier merge always takes priority over them.
        is_outermost = np.diff(np.maximum.accumulate(ranges[:, 1]), prepend=-2) > 0
        self._lows, self._highs, self._merged = ranges[is_outermost].T.copy()
        self._places = np.array([*positions, self._none])
        self._lengths = np.array(lengths)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each piece, where piece i is `data[offsets[i]:offsets[i + 1]]`."""
        lengths = np.diff(offsets)
        long_indices = np.flatnonzero(lengths > CHUNK_BYTES)
        lengths[long_indices] = 0
        starts = np.cumsum(lengths + 1) - lengths
        buffer = np.zeros((2, len(lengths) + lengths.sum()), np.int64)
        buffer[0] = self._none
        buffer[0, concat_ranges(starts, lengths)] = data[
            concat_ranges(offsets[:-1], lengths)
        ]
        counts = self._run(buffer, starts, lengths)
        counts[long_indices] = self._count_in_chunks(
            [data[offsets[i] : offsets[i + 1]].tobytes() for i in long_indices]
        )
        return counts

    def _run(
        self, buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run all lanes of `buffer` in lockstep and return their token counts. A lane is an entry state followed by input bytes."""
        last_tokens, prefix_counts = buffer
        emitted = np.zeros(len(starts), np.int64)
        active_lanes = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active_lanes = active_lanes[lengths[active_lanes] > step]
            positions = merge_positions = starts[active_lanes] + step
            while len(merge_positions):
                token = last_tokens[merge_positions]
                key = (
                    token * (self._none + 1)
                    + self._places[last_tokens[merge_positions - self._lengths[token]]]
                )
                rule = np.searchsorted(self._lows, key, "right") - 1
                can_merge = key < self._highs[rule]
                merge_positions = merge_positions[can_merge]
                last_tokens[merge_positions] = self._merged[rule[can_merge]]
            prefix_counts[positions] = (
                prefix_counts[positions - self._lengths[last_tokens[positions]]] + 1
            )
            emitted[active_lanes] += (
                prefix_counts[positions] - prefix_counts[positions - 1]
            )
        return emitted

    def _count_in_chunks(self, pieces: list[bytes]) -> list[int]:
        """Count tokens by running each chunk from every exit state of its predecessors, then composing the maps per piece."""
        chunked_pieces = [
            [piece[i : i + CHUNK_BYTES] for i in range(0, len(piece), CHUNK_BYTES)]
            for piece in pieces
        ]
        successors = defaultdict(set)
        maps = defaultdict(dict)
        for chunk, next_chunk in (
            pair for chunks in chunked_pieces for pair in pairwise(chunks)
        ):
            successors[chunk].add(next_chunk)
        initial_state = np.array([self._none, 0], np.int32).tobytes()
        pending = {
            (initial_state, chunk) for chunks in chunked_pieces for chunk in chunks
        }
        while batch := [
            (state, chunk) for state, chunk in pending if state not in maps[chunk]
        ]:
            pending = set()
            for (state, chunk), (exit_state, emitted) in zip(batch, self._move(batch)):
                maps[chunk][state] = exit_state, emitted
                pending.update(
                    (exit_state, next_chunk) for next_chunk in successors[chunk]
                )
        compose = np.frompyfunc(_compose_with_counts, 2, 1)
        return [
            prefix_scan(np.array([maps[chunk] for chunk in chunks]), compose)[-1][
                initial_state
            ][1]
            for chunks in chunked_pieces
        ]

    def _move(self, batch: list[tuple[bytes, bytes]]) -> list[tuple[bytes, int]]:
        """Return the exit state and emitted token count for each (entry state, chunk) pair."""
        lanes = [
            np.hstack(
                [
                    np.frombuffer(state, np.int32).reshape(2, -1),
                    np.tile(np.frombuffer(chunk, np.uint8), (2, 1)),
                ]
            )
            for state, chunk in batch
        ]
        ends = np.cumsum([lane.shape[1] for lane in lanes])
        lengths = np.array([len(chunk) for _, chunk in batch])
        buffer = np.hstack(lanes).astype(np.int64)
        emitted = self._run(buffer, ends - lengths, lengths).tolist()
        lookback = self._lengths.max()
        exit_states = (
            lane[:, -lookback:] - [[0], [lane[1, -1]]]
            for lane in np.hsplit(buffer, ends[:-1])
        )
        return [
            (state.astype(np.int32).tobytes(), count)
            for state, count in zip(exit_states, emitted)
        ]


def _compose_with_counts(first: dict, second: dict) -> dict:
    return {
        entry_state: (second[mid_state][0], emitted + second[mid_state][1])
        for entry_state, (mid_state, emitted) in first.items()
    }
