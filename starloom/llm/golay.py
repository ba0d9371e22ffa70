"""The perfect binary Golay code: every 23-bit word lies within three bits of exactly one of 4,096 codewords."""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
CHECK_BITS = 11


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each word divided by the generator; zero for codewords."""
    rest = np.array(words, np.int64)
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return rest


def _patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error pattern of up to three bits, and all patterns of up to four bits (padded with -1)."""
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    near: list[list[int]] = [[] for _ in nearest]
    for n in range(5):
        flips = np.array([sum(1 << i for i in c) for c in combinations(range(BITS), n)], np.int64)
        for s, flip in zip(syndrome(flips), flips, strict=True):
            near[s].append(flip)
            if n < 4:
                nearest[s] = flip
    width = max(map(len, near))
    return nearest, np.array([x + [-1] * (width - len(x)) for x in near], np.int64)


_NEAREST, _NEAR = _patterns()


def home_codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the codeword within three bits of each word."""
    return (words ^ _NEAREST[syndrome(words)]) >> CHECK_BITS


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of the one to six codewords within four bits of each word, padded with -1.

    They are the home codewords of the word and of all words that differ from it in one bit.
    """
    flips = _NEAR[syndrome(words)]
    return np.where(flips < 0, -1, (words[:, None] ^ flips) >> CHECK_BITS)
