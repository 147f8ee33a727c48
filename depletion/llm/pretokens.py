"""Pre-tokens of a lower-casing word-level byte-pair tokenizer.

The tokenizer normalises text (composed characters, lower case), drops white
space and splits the rest into English contractions, letter runs, single digits
and runs of other characters. Text in ASCII and the accented Latin letters
U+00C0 to U+00FF is split by array operations; any other text takes the path
that applies the rules character by character.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import regex

from depletion.llm.textbytes import SPACE

_LETTER, _DIGIT, _OTHER, _WIDE = 1, 2, 3, 4
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[SPACE] = 0
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[128:] = _WIDE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def split_block(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-case bytes, pre-token starts, ends, pieces that need ``split_text``).

    Pre-tokens of the pieces named last are left out.
    """
    n = len(data)
    low, kind = _LOWER[data], _KIND[data]
    lead = np.flatnonzero(data == 0xC3)
    if len(lead):
        second = data[lead + 1]
        sign = (second == 0x97) | (second == 0xB7)
        kind[lead] = kind[lead + 1] = np.where(sign, _OTHER, _LETTER)
        low[lead + 1] = second + np.where((second <= 0x9E) & ~sign, 32, 0).astype(np.uint8)
    wide = np.flatnonzero((kind == _WIDE) | (data == 124))
    # A bar may belong to a special token such as <|endoftext|>.
    wide = wide[(data[wide] != 124) | ((data[np.maximum(wide - 1, 0)] == 60) & (wide > 0))]
    hard = np.unique(np.searchsorted(bounds, wide, "right") - 1)

    new = np.ones(n + 3, bool)
    new[1:n] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    # Second bytes of a sign follow a byte of the same kind and never start a run.
    new[bounds[:-1]] = True
    quote = np.flatnonzero((data == 39) & new[:n] & new[1:n + 1])
    if len(quote):
        stop = bounds[np.searchsorted(bounds, quote, "right")]
        a, b = (np.where(quote + k < stop, low[np.minimum(quote + k, n - 1)], 0) for k in (1, 2))
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        for hit, size in ((quote[one], 1), (quote[two], 2)):
            new[hit + 1] = False
            new[hit + 1 + size] = True
    at = np.flatnonzero(new[:n])
    ends = np.append(at[1:], n)
    keep = kind[at] != 0
    if len(hard):
        keep &= ~np.isin(np.searchsorted(bounds, at, "right") - 1, hard)
    return low, at[keep], ends[keep], hard


def split_text(text: str) -> list[str]:
    """The pre-tokens of any text without special tokens."""
    text = unicodedata.normalize("NFC", text)
    # Lower case by character: a final capital sigma has no form of its own.
    return _SPLIT.findall("".join(map(str.lower, text)))
