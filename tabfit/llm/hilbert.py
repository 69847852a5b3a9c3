"""The Hilbert curve as a SQL expression, based on the state machine in Hamilton's "Compact Hilbert Indices" (2006)."""

from __future__ import annotations

from collections.abc import Sequence

from tabfit.functions.sql import array

MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[str], bits: int) -> str:
    """Build a SQL expression for the Hilbert index of the given integer coordinates, each below `2 ** bits`.

    Levels are processed from coarsest to finest. A single accumulator encodes both the partial index and the
    curve's orientation within the current cell.
    """
    if (
        not 1 <= len(coordinates) <= MAX_DIMENSIONS
        or not 1 <= len(coordinates) * bits <= 54
    ):
        raise ValueError(
            f"a curve needs 1 to {MAX_DIMENSIONS} dimensions, and 1 to 54 bits in all"
        )
    n_corners, (transitions, n_states) = 1 << len(coordinates), _build_transition_table(
        len(coordinates)
    )
    corner = " + ".join(
        f"{1 << axis} * getbit({coordinate}, level)"
        for axis, coordinate in enumerate(coordinates)
    )
    step_expr = f"path DIV {n_states} * {n_states * n_corners} + {array(transitions)}[int(path % {n_states}) * {n_corners} + {corner}]"
    return f"aggregate(sequence({bits - 1}, 0, -1), 0L, (path, level) -> {step_expr}) DIV {n_states}"


def _build_transition_table(dimensions: int) -> tuple[list[int], int]:
    """Return the transition table and state count. Each (state, corner) maps to `position * n_states + next_state`.

    `position` is the corner's index along the curve. A state encodes the curve's entry corner and exit axis in a cell.
    """
    n_corners = 1 << dimensions
    n_states = n_corners * dimensions
    transitions = [0] * (n_states * n_corners)

    def to_rotated_gray_code(position: int, axis: int) -> int:
        shifted = (position ^ position >> 1) << (axis + 1)
        return (shifted | shifted >> dimensions) % n_corners

    for state in range(n_states):
        entry, axis = divmod(state, dimensions)
        for position in range(n_corners):
            odd_position = (position - 1) | 1 if position else 0
            next_axis = (
                axis + (odd_position ^ (odd_position + 1)).bit_length()
            ) % dimensions
            next_state = (
                entry ^ to_rotated_gray_code(odd_position & ~1, axis)
            ) * dimensions + next_axis
            transitions[
                state * n_corners + (entry ^ to_rotated_gray_code(position, axis))
            ] = (position * n_states + next_state)
    return transitions, n_states
