"""Word shingles of a text as sorted 64-bit hashes, and their similarity sketch."""

from __future__ import annotations

import functools

import numpy as np

SHINGLE_WORDS = 5

#: Coordinates of a sketch; ``BANDS`` groups of ``ROWS`` make its band keys. Two
#: sets that share 85 % agree in at least one band but for 3 in 10 million cases.
BANDS, ROWS = 48, 8
BINS = BANDS * ROWS

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_ROUNDS_AT_ONCE = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to 2**bits - 1 of the base and of its inverse."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def byte_sums(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any part of ``line`` follows.

    ``(sums[end] - sums[start]) * inverse[start]`` is equal for equal parts.
    """
    power, inverse = _powers(max(12, len(line).bit_length()))
    sums = np.cumsum((line + np.uint64(1)) * power[:len(line)])
    return np.concatenate([np.zeros(1, np.uint64), sums]), inverse


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct shingles of five words; the whole text if it has fewer; none without words.

    A-Z count as lower case, and words are what ASCII white space separates.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    spaces = np.flatnonzero(line == 32)
    last = max(len(words) - SHINGLE_WORDS, 0)
    starts = np.concatenate([[0], spaces + 1])[:last + 1]
    ends = np.concatenate([spaces, [len(line)]])[-(last + 1):]
    sums, inverse = byte_sums(line)
    return np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]))


def sketch(elements: np.ndarray) -> np.ndarray:
    """A fast similarity sketch of a set that is not empty.

    In each round every element throws a value into a bin of its choice; a bin
    keeps the smallest value of the earliest round. Rounds go on until no bin is
    empty, and from round ``BINS`` on the round itself names the bin, so each
    bin is filled after twice as many at the latest.
    """
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, _ROUNDS_AT_ONCE // len(elements))
    for first in range(0, 2 * BINS, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * BINS), dtype=np.uint64)[:, None]
        thrown = mix(elements[None, :] + (rounds + np.uint64(1)) * np.uint64(_BASE))
        chosen = (thrown >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
        target = np.where(rounds < BINS, chosen, rounds - np.minimum(rounds, np.uint64(BINS)))
        value = (rounds << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, target.astype(np.int64).ravel(), value.ravel())
        if bins.max() < np.iinfo(np.uint64).max:
            break
    return bins


def band_keys(stored: np.ndarray) -> np.ndarray:
    """One key for each band of a sketch of one byte for each coordinate.

    The eight bytes of a band are one number, so keys are equal if, and only if,
    all bytes of the band are.
    """
    return mix(stored.view(np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_BASE)).view(np.int64)
