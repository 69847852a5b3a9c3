"""Build a suffix automaton (Blumer et al., 1985) from a reference text and parse batches of texts against it."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tabfit.llm.tokens import expand_ranges

PADDING = 0


class Lanes:
    """Texts split into fixed-size lanes (the columns of `bytes`) for vectorised parsing.

    Each lane is prefixed with the preceding `run_up` bytes to warm up the parser state, and short lanes are
    right-padded with `PADDING`. `size` and `run_up` affect performance only.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, size: int = 512, run_up: int = 64
    ) -> None:
        self.texts, self.run_up = len(offsets) - 1, run_up
        self.owners, chunk_idx = expand_ranges(
            np.zeros(self.texts, np.int64), -(-np.diff(offsets) // size)
        )
        starts = offsets[self.owners] + chunk_idx * size
        positions = np.arange(-run_up, size)
        chunks = sliding_window_view(np.pad(data, (run_up, size)), len(positions))[
            starts
        ]
        chunks[
            (positions < -size * chunk_idx[:, None])
            | (positions >= (offsets[self.owners + 1] - starts)[:, None])
        ] = PADDING
        self.bytes = np.ascontiguousarray(chunks.T)
        self.continues = chunk_idx > 0


def build_automaton(reference: bytes) -> np.ndarray:
    """Return the suffix automaton of `reference` as (state, byte, next state) rows, with initial state 0."""
    transitions: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = links[state]
        if state < 0:
            continue
        links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            links[last] = links[target] = add_state(
                dict(transitions[target]), links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = links[last]
                state = links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Count the phrases in a greedy longest-match parse of each text against the reference.

    A byte missing from the reference counts as one phrase. Greedy parses converge quickly, so a lane's state
    after warm-up almost always matches the previous lane's final state. If it does not, the lane is reparsed.
    """
    states, symbols, targets = automaton.T
    alphabet = np.append(PADDING, symbols[states == 0])
    width = len(alphabet) + 1
    codes = np.full(256, width - 1)
    codes[alphabet] = np.arange(len(alphabet))

    # Each entry is 2 * the next state's row offset, with the low bit set if a new match begins.
    restart_row = np.ones(width, np.int32)
    restart_row[: len(alphabet)] = np.append(0, 2 * width * targets[states == 0] + 1)
    table = np.tile(restart_row, targets.max(initial=0) + 1)
    table[(states * width + codes[symbols])[states > 0]] = (
        2 * width * targets[states > 0]
    )

    encoded = np.frombuffer(
        lanes.bytes.tobytes().translate(codes.astype(np.uint8).tobytes()), np.uint8
    )
    warmup, body = np.split(encoded.reshape(lanes.bytes.shape), [lanes.run_up])
    start_states, _ = _parse_vectorised(
        table, warmup, np.zeros(len(lanes.owners), np.int32)
    )
    end_states, phrase_counts = _parse_vectorised(table, body, start_states)
    for lane in np.flatnonzero(
        lanes.continues & (start_states != np.roll(end_states, 1))
    ):
        while (
            lane < len(end_states)
            and lanes.continues[lane]
            and start_states[lane] != end_states[lane - 1]
        ):
            start_states[lane] = end_states[lane - 1]
            end_states[lane], phrase_counts[lane] = _parse_scalar(
                memoryview(table), body[:, lane].tolist(), int(start_states[lane])
            )
            lane += 1
    return np.bincount(lanes.owners, phrase_counts, lanes.texts)


def _parse_vectorised(
    table: np.ndarray, codes: np.ndarray, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    phrase_counts = np.zeros_like(row_offsets)
    for step_codes in codes:
        entries = table.take(row_offsets + step_codes)
        phrase_counts += entries & 1
        row_offsets = entries >> 1
    return row_offsets, phrase_counts


def _parse_scalar(
    table: memoryview, codes: list[int], row_offset: int
) -> tuple[int, int]:
    phrase_count = 0
    for code in codes:
        row_offset, is_new_phrase = divmod(table[row_offset + code], 2)
        phrase_count += is_new_phrase
    return row_offset, phrase_count
