"""Words of text blocks: runs of ASCII letters, digits and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from depletion.llm.textbytes import mix, prefix_hash, range_hash

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[~_WORD] = 32
_STEP = 0xD6E8FEB86659FD93


class Words:
    """The words of a block of whole texts.

    ``text`` has one space between the words of a text. ``starts`` and ``ends``
    are places in it, ``raw_starts`` and ``raw_ends`` places in the block.
    """

    def __init__(self, block: np.ndarray, bounds: np.ndarray):
        inside = np.zeros(len(block) + 2, bool)
        inside[1:-1] = _WORD[block]
        edge = np.zeros(len(block) + 1, bool)
        edge[bounds] = True
        self.raw_starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.raw_ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        kept = inside[1:-1] | inside[:-2]
        place = np.append(0, np.cumsum(kept))
        self.text = _LOWER[block[kept]]
        self.starts, self.ends = place[self.raw_starts], place[self.raw_ends]
        self.owner = np.searchsorted(bounds, self.raw_starts, "right") - 1

        self._values = None

    @property
    def values(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        if self._values is None:
            self._values = range_hash(prefix_hash(self.text), self.starts, self.ends)
        return self._values

    def windows(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``: (length, first words, fingerprints)."""
        word = self.values
        total = np.zeros(len(word), np.uint64)
        for n in range(1, min(longest, len(word)) + 1):
            total = total[:len(word) - n + 1] + word[n - 1:] * np.uint64(pow(_STEP, n, 1 << 64))
            first = np.flatnonzero(self.owner[:len(word) - n + 1] == self.owner[n - 1:])
            yield n, first, mix(total[first])
