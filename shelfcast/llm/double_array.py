"""A double-array trie (Aoe, 1989), with construction and traversal vectorised over keys and positions in NumPy.

The child of ``state`` for ``digit`` is the cell ``base[state] + digit``, provided that cell's ``check`` equals
``state``. Symbols are split into small-radix digits, which keeps the arrays dense regardless of alphabet size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm import arrays

DIGIT_BITS = 5
RADIX = 1 << DIGIT_BITS
DEAD, ROOT = 0, 1
_FREE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie where ``shifts`` are the bit offsets of a symbol's digits and ``accepting`` is each key's final state."""

    base: np.ndarray
    check: np.ndarray
    shifts: range
    accepting: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, offsets: np.ndarray, alphabet_size: int
    ) -> DoubleArray:
        """Build a trie of the keys in ``symbols`` delimited by ``offsets``, for any symbols below ``alphabet_size``."""
        shifts = range(0, max(alphabet_size - 1, 1).bit_length(), DIGIT_BITS)[::-1]
        lengths = np.diff(offsets)
        states = np.full(len(offsets) - 1, ROOT)
        levels, size = [], RADIX
        for pos in range(lengths.max(initial=0)):
            active_keys = np.flatnonzero(lengths > pos)
            for shift in shifts:
                digits = symbols[offsets[active_keys] + pos] >> shift & RADIX - 1
                edges, edge_indices = np.unique(
                    states[active_keys] * RADIX + digits, return_inverse=True
                )
                parents, digits = (
                    part.astype(np.int32) for part in np.divmod(edges, RADIX)
                )
                cells = size + _place(parents, digits)
                levels.append((parents, digits, cells))
                states[active_keys], size = cells[edge_indices], int(cells.max()) + 1
        base = np.zeros(size + RADIX, np.int32)
        check = np.full(size + RADIX, _FREE, np.int32)
        for parents, digits, cells in levels:
            base[parents], check[cells] = cells - digits, parents
        return cls(base, check, shifts, states.astype(np.int32))

    def __len__(self) -> int:
        return len(self.base)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, or ``DEAD`` where there is no transition."""
        for shift in self.shifts:
            cells = self.base.take(states) + (symbols >> shift & RADIX - 1)
            states = cells * (self.check.take(cells) == states)
        return states


def _place(parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Allocate cells for one level's sorted edges. Siblings keep their relative offsets; single children fill gaps."""
    bounds = arrays.run_offsets(parents)
    num_children = np.diff(bounds)
    min_digits = digits[bounds[:-1]]
    max_digits = digits[bounds[1:] - 1]
    spans = arrays.lengths_to_offsets(
        np.where(num_children > 1, max_digits - min_digits + 1, 0)
    )
    cells = np.repeat(spans[:-1] - min_digits, num_children) + digits
    is_single = np.repeat(num_children == 1, num_children)
    is_free = np.ones(spans[-1] + is_single.sum(), bool)
    is_free[cells[~is_single]] = False
    cells[is_single] = np.flatnonzero(is_free)[: is_single.sum()]
    return cells.astype(np.int32)
