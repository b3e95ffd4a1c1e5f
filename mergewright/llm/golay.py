"""Fuzzy hashing of 23-bit words using the binary Golay code.

The code has 4,096 codewords and is perfect: every word is within Hamming distance 3 of exactly one. A word
at distance 3 from its nearest codeword also has five codewords at distance 4. The indices of these nearby
codewords serve as hash keys shared by similar words (Berkovich and El-Qawasmeh, 2000).
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
NO_KEY = -1

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_KEYS = 6


def fuzzy_keys(words: np.ndarray, tolerance: int) -> np.ndarray:
    """Return six keys per word, padded with `NO_KEY`, so words within `tolerance` (1 or 2) bits share a key.

    For words 2 bits apart, the codeword nearest their midpoint is within 4 bits of both. For words 1 bit
    apart, one has odd parity and its nearest codeword is within 4 bits of the other, so at tolerance 1
    odd-parity words need only their nearest codeword.
    """
    errors = _build_syndrome_table()[_compute_syndromes(words)]
    keys = np.where(errors == NO_KEY, NO_KEY, (words[:, None] ^ errors) >> _CHECK_BITS)
    if tolerance == 1:
        keys[np.bitwise_count(words) % 2 == 1, 1:] = NO_KEY
    return keys


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, in order of Hamming weight."""
    patterns = [
        sum(1 << bit for bit in bits)
        for n in range(5)
        for bits in combinations(range(WORD_BITS), n)
    ]
    table = np.full((2**_CHECK_BITS, _MAX_KEYS), NO_KEY)
    counts = [0] * 2**_CHECK_BITS
    for pattern, syndrome in zip(
        patterns, _compute_syndromes(np.array(patterns)).tolist()
    ):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table
