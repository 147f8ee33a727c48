"""Text columns as UTF-8 byte arrays, for numpy code inside Arrow UDFs.

Arrow keeps a text column as one byte buffer with offsets. The helpers here
view that buffer without copying, cut it into blocks of bounded size and give
byte ranges 64-bit fingerprints, so that work on words and windows runs over
whole blocks at once and its memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
# The six ASCII characters that count as white space: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's start; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_blocks(data: np.ndarray, offsets: np.ndarray,
                size: int = BLOCK_BYTES, whole: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of about ``size`` bytes as (bytes, piece starts and end, text of each piece).

    A text longer than a block is cut before a white-space byte, so no word is
    split; a single word longer than a block stays whole. With ``whole`` no text
    is cut. Empty texts are in no block.
    """
    pos, end = 0, int(offsets[-1])
    while pos < end:
        stop = min(pos + size, end)
        if stop < end:
            start = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            if start > pos:
                stop = start
            else:
                text_end = int(offsets[np.searchsorted(offsets, pos, "right")])
                stop = text_end if whole else stop
                while stop < text_end and not SPACE[data[stop]]:
                    near = np.flatnonzero(SPACE[data[stop:min(stop + size, text_end)]])
                    stop = stop + int(near[0]) if len(near) else min(stop + size, text_end)
        inner = np.unique(offsets[(offsets > pos) & (offsets < stop)])
        bounds = np.concatenate(([pos], inner, [stop]))
        yield data[pos:stop], bounds - pos, np.searchsorted(offsets, bounds[:-1], "right") - 1
        pos = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            full = np.full(max(n, 1 << 16), base, np.uint64)
            full[0] = 1
            _POWERS[k] = np.multiply.accumulate(full)
    return _POWERS[0][:n], _POWERS[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``range_hash`` gets the fingerprint of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges; equal bytes give equal values wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one range after the other."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - first, lengths)


class NumberTable:
    """Numbers by 64-bit fingerprint, in flat arrays that take 12 bytes a slot.

    A fingerprint takes the first free slot from its own on. At most half the slots may be filled.
    """

    def __init__(self, slots: int):
        self.keys, self.numbers = np.zeros(slots, np.uint64), np.full(slots, -1, np.int32)
        self.size = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys % np.uint64(len(self.keys))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slot, out, rest = self._slots(keys), np.full(len(keys), -1, np.int64), np.arange(len(keys))
        while len(rest):
            number = self.numbers[slot]
            here = self.keys[slot] == keys[rest]
            out[rest[here]] = number[here]
            on = ~here & (number >= 0)
            rest, slot = rest[on], (slot[on] + 1) % len(self.keys)
        return out

    def add(self, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Store keys that are not there yet, each given once."""
        slot, rest = self._slots(keys), np.arange(len(keys))
        self.size += len(keys)
        while len(rest):
            free = self.numbers[slot] < 0
            self.keys[slot[free]], self.numbers[slot[free]] = keys[rest[free]], numbers[rest[free]]
            on = (self.keys[slot] != keys[rest]) | ~free
            rest, slot = rest[on], (slot[on] + 1) % len(self.keys)
