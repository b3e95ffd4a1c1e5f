"""Batch-encode texts with a `tokenizers` file, caching token ids to avoid re-encoding repeated words."""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mergewright.llm.arrays import to_binary_array, lengths_to_offsets

# Split pattern for word-level vocabularies that separate letters, single digits and symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that use no context across whitespace, full stops or commas.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Matches a UTF-8 ideographic comma or full stop that follows an ideograph from U+5000 to U+8FFF.
_IDEOGRAPHIC_STOP = re.compile(rb"\xe3\x80[\x81\x82](?<=[\xe5-\xe8].....)")
_REMEMBERED_BYTES = 2**24
_WORD_BATCH_SIZE = 1000


class Encoder:
    """A broadcastable tokenizer wrapper that does not add special tokens, truncate or pad."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.splits_words = _has_word_local_splits(json.loads(self._definition))
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. The ids match encoding each text in full."""
        byte_strings = [text.encode() for text in texts]
        data = b"".join(byte_strings)
        bounds = lengths_to_offsets([len(byte_string) for byte_string in byte_strings])
        is_boundary = (
            _word_boundary_mask(data)
            if self.splits_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, bounds)],
        )

    def pieces(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Yield chunks of about `chunk_chars` characters, splitting only where tokenization is unaffected."""
        start, size = 0, chunk_chars
        while self.splits_words and start + size < len(text):
            data = text[start : start + size].encode()
            if len(boundaries := np.flatnonzero(_word_boundary_mask(data))):
                yield (chunk := data[: boundaries[-1]].decode())
                start, size = start + len(chunk), chunk_chars
            else:
                size *= 2
        yield text[start:]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct `words`, encoding only cache misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._forget(keep=len(self._words) * 3 // 4)
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        texts = (
            uncached_words.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_arrays = [self._ids]
        for batch_start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = self.tokenizer.encode_batch_fast(
                texts[batch_start : batch_start + _WORD_BATCH_SIZE],
                add_special_tokens=False,
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in batch], self._ids.type)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached_words]
        ), pa.concat_arrays(id_arrays)
        return self._ids.take(cache_indices)

    def _forget(self, keep: int = 0) -> None:
        self._words = self._words[:keep] if keep else pa.array([], pa.large_binary())
        self._ids = (
            self._ids[:keep] if keep else pa.array([], pa.large_list(pa.uint32()))
        )


def _has_word_local_splits(config: dict) -> bool:
    """Return whether the tokenizer's split pattern is known to use only lookahead, and never past a word.

    The byte-level pattern and `_WORD_PATTERN` qualify. All other tokenizers receive unsplit texts.
    """

    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalizers
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            is_supported = pattern == {"Regex": _WORD_PATTERN} and all(
                step in _LOCAL_NORMALIZERS for step in normalizers
            )
        case _:
            is_supported = False
    return is_supported and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask of byte offsets where a tokenizer passing `_has_word_local_splits` splits in any context.

    Boundaries fall before a space or line feed that follows a visible character, before a full stop or
    comma that follows a letter or an ideograph, and after a line feed between two visible characters.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)

    def in_range(low: int, high: int) -> np.ndarray:
        return (byte_values >= low) & (byte_values <= high)

    is_visible = in_range(0x21, 0x7E)
    is_line_feed = byte_values == ord("\n")
    # Classify by UTF-8 lead byte: U+00C0 to U+07FF and U+4000 to U+FFFF contain no whitespace.
    is_visible_end = is_visible.copy()
    is_visible_end[1:] |= in_range(0xC3, 0xDF)[:-1]
    is_visible_end[2:] |= in_range(0xE4, 0xEF)[:-2]
    is_boundary[1:-1] = (
        is_visible_end[:-1] & (is_line_feed | (byte_values == ord(" ")))[1:]
    )
    is_boundary[2:-1] |= is_visible_end[:-2] & is_line_feed[1:-1] & is_visible[2:]
    is_letter = in_range(*b"az") | in_range(*b"AZ")
    is_punctuation = (byte_values == ord(".")) | (byte_values == ord(","))
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[[match.start() for match in _IDEOGRAPHIC_STOP.finditer(data)]] = True
    return is_boundary
