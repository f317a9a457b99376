"""A trie of number sequences in two arrays, walked by many sequences at once.

The child of state s by number c is slot ``base[s] + c``, if ``check`` names s
there. State 0 is dead: every number leads back to it. A sequence of one
number is the state of that number.
"""

from __future__ import annotations

import numpy as np

#: Slots tried at once for the children of a state.
_TRIED = 4096


class Trie:
    """Sequences of the numbers 1 to ``width``; longer ones are added level by level."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.base = np.zeros(2 * width + 2, np.int32)
        self.check = np.full(2 * width + 2, -1, np.int32)
        self._free = np.arange(2 * width + 2) > width
        self._used = width + 1  # slots below are all taken

    def step(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states that the numbers lead to."""
        slots = self.base[states] + numbers
        return np.where(self.check[slots] == states, slots, 0)

    def walk(self, numbers: np.ndarray, length: int) -> np.ndarray:
        """The state of the ``length`` numbers from each position on, 0 where they are not in the trie."""
        states = numbers
        for i in range(1, length):
            states = self.step(states[:-1], numbers[i:])
        return states

    def _reserve(self, slots: int) -> None:
        """Have at least so many slots, and room for a family of any width behind them."""
        more = max(slots + self.width + _TRIED, len(self.check) * 3 // 2) - len(self.check)
        if slots + self.width + _TRIED > len(self.check):
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
            self._free = np.concatenate([self._free, np.ones(more, bool)])

    def _place(self, numbers: np.ndarray, start: int) -> int:
        """The first slot from ``start`` on where the smallest of the numbers can go and all others fit behind it."""
        offsets = (numbers[1:] - numbers[0]).tolist()
        while True:
            self._reserve(start + _TRIED)
            fits = self._free[start:start + _TRIED].copy()
            for i, c in enumerate(offsets):
                fits &= self._free[start + c:start + c + _TRIED]
                if i % 16 == 0 and not fits.any():
                    break
            if fits.any():
                return start + int(fits.argmax())
            start += _TRIED

    def add(self, parents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Give states that have no children yet all their children; returns the new states in the order given."""
        order = np.lexsort((numbers, parents))
        sorted_parents, sorted_numbers = parents[order], numbers[order]
        heads = np.flatnonzero(np.diff(sorted_parents, prepend=-1))
        sizes = np.diff(heads, append=len(order))
        # Large families first: the small ones then fill the gaps. Families of about the same size go on where the last one fitted.
        start, reset_at = self._used, 0
        for family in sorted(np.flatnonzero(sizes > 1).tolist(), key=lambda f: -sizes[f]):
            if 2 * sizes[family] <= reset_at or not reset_at:
                start, reset_at = self._used, sizes[family]
            mine = sorted_numbers[heads[family]:heads[family] + sizes[family]]
            start = self._place(mine, start)
            slots = start + mine - mine[0]
            self.base[sorted_parents[heads[family]]] = start - mine[0]
            self.check[slots] = sorted_parents[heads[family]]
            self._free[slots] = False
        single = heads[sizes == 1]
        self._reserve(len(self.check) - np.count_nonzero(self._free) + len(single) + self.width)
        slots = np.flatnonzero(self._free[self._used:])[:len(single)] + self._used
        self._reserve(int(slots.max(initial=0)))
        self.base[sorted_parents[single]] = slots - sorted_numbers[single]
        self.check[slots] = sorted_parents[single]
        self._free[slots] = False
        self._used += int(self._free[self._used:].argmax())
        return self.base[parents] + numbers

    def remove(self, states: np.ndarray) -> None:
        """Take out states without children."""
        self.check[states] = -1
        self._free[states] = True
        if len(states):
            self._used = min(self._used, int(states.min()))
