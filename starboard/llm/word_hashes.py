"""Hashes of all words and word sequences of a text, computed on its bytes at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _up_to(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64 and their inverses, kept between calls."""
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, 2 * len(_powers), 1 << 16)
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers[:length], _inverses[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each run of non-blank characters, in lower case, in order."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    blank = data <= 32
    borders = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = borders[::2], borders[1::2]
    powers, inverses = _up_to(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)
    return mix((sums[ends - 1] - sums[starts - 1]) * inverses[starts])


def stem_hashes(text: str, lengths: tuple[int, ...]) -> np.ndarray:
    """A hash for each run of letters, in lower case, cut to each of ``lengths`` bytes.

    Only letters count: digits, blanks, signs and symbols end a run.  A shorter run
    stays whole, and equal beginnings have equal hashes whatever follows them.
    """
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 128)
    borders = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    starts, ends = borders[::2], borders[1::2]
    powers, inverses = _up_to(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)
    cuts = [np.minimum(starts + length, ends) for length in lengths]
    return np.concatenate([mix((sums[cut - 1] - sums[starts - 1]) * inverses[starts]) for cut in cuts])


def shingle_hashes(text: str, words: int = 5) -> np.ndarray:
    """A hash for each sequence of ``words`` words; a shorter text is one sequence."""
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)
