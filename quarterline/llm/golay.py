"""Keys that similar bit strings share, from the perfect binary Golay code.

The code has 4096 words of 23 bits, and every 23-bit string lies within three
bits of exactly one of them.  A string three bits away lies four bits away from
five more.  Taking all six as its neighbours gives two properties:

* strings that differ in one bit: the nearest code word of either is a
  neighbour of the other;
* strings that differ in two bits share a neighbour.

A 64-bit fingerprint is cut into segments A and B of 23 bits and C of 18 bits.
Three flipped bits fall on the segments in one of these ways, and each has a
key made of unharmed parts and code-word indices:

* none in C: A or B has one at most, so C with the index of A or of B agrees;
* none in A (or B): A agrees and B has two at most;
* one in each: the index of A agrees with one half of B and one half of C.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011
SEGMENT = 23


def syndrome(x: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit string on division by the generator polynomial."""
    x = x.astype(np.int64, copy=True)
    for bit in range(SEGMENT - 1, 10, -1):
        x ^= ((x >> bit) & 1) * (GENERATOR << (bit - 11))
    return x


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """Per syndrome the flips that lead to a neighbour code word, nearest first, padded with -1."""
    table = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, np.int64)
    for weight in range(5):
        flips = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), weight)], np.int64)
        for s, e in zip(syndrome(flips).tolist(), flips.tolist()):
            if weight < 4 or table[s, 0].item().bit_count() == 3:
                table[s, filled[s]] = e
                filled[s] += 1
    return table


def neighbours(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and code-word indices of all neighbours of the strings ``x``."""
    flips = error_patterns()[syndrome(x)]
    row, k = np.nonzero(flips >= 0)
    return row, (x[row] ^ flips[row, k]) >> 11


def keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys of 64-bit fingerprints.

    A fingerprint's probing keys (``probe``) meet an indexing key of every
    fingerprint that differs from it in three bits or fewer.
    """
    x = prints.view(np.uint64)
    a = (x & np.uint64(0x7FFFFF)).astype(np.int64)
    b = ((x >> np.uint64(23)) & np.uint64(0x7FFFFF)).astype(np.int64)
    c = (x >> np.uint64(46)).astype(np.int64)
    every = np.arange(len(x))
    near_a, near_b = neighbours(a), neighbours(b)
    if probe:
        one_a, one_b = near_a, near_b
    else:
        nearest = error_patterns()[:, 0]
        one_a, one_b = ((every, (s ^ nearest[syndrome(s)]) >> 11) for s in (a, b))
    found = [
        (one_a[0], 0, c[one_a[0]] << 12 | one_a[1]),
        (one_b[0], 1, c[one_b[0]] << 12 | one_b[1]),
        (near_b[0], 2, a[near_b[0]] << 12 | near_b[1]),
        (near_a[0], 3, b[near_a[0]] << 12 | near_a[1]),
    ]
    halves = [(b & 0x7FF, b >> 11), (c & 0x1FF, c >> 9)]
    for i, half_b in enumerate(halves[0]):
        for j, half_c in enumerate(halves[1]):
            row = one_a[0]
            found.append((row, 4 + 2 * i + j, (half_b[row] << 9 | half_c[row]) << 12 | one_a[1]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[2] | f[1] << 56 for f in found])
