"""Word tokenization that ignores case and punctuation, with constant-time hashing of word substrings."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from mergewright.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)

# Scripts written without spaces, where each character counts as a word: kana and Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_UNCACHED = sys.maxunicode + 1


class Words:
    """A batch of texts tokenized, in order, into runs of Unicode letters, marks and digits.

    The words of text i have indices ``bounds[i]:bounds[i + 1]``, and ``texts`` maps each word to the index of
    its source text.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = _fold_case(
            np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
        )
        self._starts, self._ends = _find_word_boundaries(code_points)
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        # Prefix sums for a polynomial rolling hash, modulo 2**64.
        powers = np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(code_points) + 1))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.multiply(powers[:-1], code_points, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._shifts = powers[::-1][self._starts] * np.uint64(
            pow(int(GOLDEN_RATIO_64), -len(code_points), 2**64)
        )

    def __len__(self) -> int:
        return len(self._starts)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix` characters."""
        ends = (
            self._ends
            if prefix is None
            else np.minimum(self._ends, self._starts + prefix)
        )
        return mix64((self._sums[ends] - self._sums[self._starts]) * self._shifts)

    def starts(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the start offset of each given word within its source text, in code points."""
        return self._starts[word_indices] - self._text_starts[self.texts[word_indices]]

    def ends(self, word_indices: np.ndarray) -> np.ndarray:
        return self._ends[word_indices] - self._text_starts[self.texts[word_indices]]


def iter_overlapping_pieces(
    text: str, chunk_size: int, overlap: int
) -> Iterator[tuple[int, Words, slice]]:
    """Split `text` into overlapping chunks of about `chunk_size` characters.

    Yields each chunk's offset, its words, and a slice that excludes the words included only as context. Every
    word falls in exactly one slice, with `overlap` words of context on either side where the text has them.
    """
    offset, start, size = 0, 0, chunk_size
    while offset + size < len(text):
        words = Words([text[offset : offset + size]])
        # The last word may be truncated.
        end = len(words) - 1 - overlap
        if end <= max(start, overlap):
            size *= 2
            continue
        yield offset, words, slice(start, end)
        offset = offset + int(words.starts(np.array([end - overlap]))[0])
        start = overlap
        size = chunk_size
    yield offset, Words([text[offset:]]), slice(start, None)


def _find_word_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if code_points.max(initial=0) < _UNSPACED_SCRIPT_RANGES[0][0]:
        return find_true_runs(code_points > 0)
    is_unspaced = np.any(
        [
            (code_points >= low) & (code_points <= high)
            for low, high in _UNSPACED_SCRIPT_RANGES
        ],
        axis=0,
    )
    starts, ends = find_true_runs((code_points > 0) & ~is_unspaced)
    unspaced_indices = np.flatnonzero(is_unspaced)
    return np.sort(np.append(starts, unspaced_indices)), np.sort(
        np.append(ends, unspaced_indices + 1)
    )


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase each code point, mapping non-word characters to 0."""
    table = _case_folding_table()
    folded = table[code_points]
    cache_misses = np.flatnonzero(folded == _UNCACHED)
    for code_point in np.unique(code_points[cache_misses]).tolist():
        character = chr(code_point)
        table[code_point] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LMN"
            else 0
        )
    folded[cache_misses] = table[code_points[cache_misses]]
    return folded


@cache
def _case_folding_table() -> np.ndarray:
    """Return the per-process lookup table, which has one lazily populated entry per code point."""
    return np.full(sys.maxunicode + 1, _UNCACHED, np.uint32)
