"""Distinct word shingles of whole texts as 64-bit hashes, computed on bytes with numpy."""

from __future__ import annotations

import numpy as np

# Powers of an odd number modulo 2**64; extended when a longer word turns up.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word of the text, in order; A-Z count as a-z.

    Words are runs of anything but the six ASCII blanks. Each byte is mixed with its
    place in the word, and the mixed bytes of a word are added up.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    kept = data[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = (np.arange(len(kept)) - np.repeat(first, lengths)).astype(np.uint64)
    mixed = mix(_LOWER[kept] + (place + np.uint64(1)) * _BASE)
    return mix(np.add.reduceat(mixed, first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, as sorted hashes.

    A text with fewer words has its whole word sequence as its only shingle; a text
    without words, or no text, has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(width, len(words))
    rolled = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        rolled = mix(rolled + _BASE) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(rolled + np.uint64(width)))
