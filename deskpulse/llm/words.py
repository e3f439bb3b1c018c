"""Dictionary encoding of the words in a batch of texts, so that expensive operations run once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskpulse.llm.arrays import (
    ArrowColumn,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    combine_chunks,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words, stored as binary. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_numpy(False)), np.uint64
        )[self.codes]

    def spelled(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, given the token ids of each distinct word."""
        ids_per_word = ids.take(self.codes)
        return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.cast(pa.binary()).dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_on_whitespace(texts: ArrowColumn) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(combine_chunks(pc.fill_null(texts, "")))
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    return _dictionary_encode(
        parts.values.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def split_preserving_whitespace(texts: ArrowColumn) -> Words:
    """Split texts losslessly before each space that follows a non-whitespace character.

    Multi-byte UTF-8 whitespace has a leading byte of C2 or E1 to E3, so no split follows any character with those.
    """
    data, offsets = flatten_bytes(texts)
    space_indices = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data.take(space_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[(prev1 > 0x20) & ~maybe_whitespace]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and their count per text. A text under `n` words has one n-gram, or none if empty."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], n - 1), 0)
    num_windows = len(padded) - n + 1
    window_hashes = padded[:num_windows]
    for shift in range(1, n):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER + padded[shift : shift + num_windows]
        )
    starts = offsets[:-1] + np.arange(len(lengths)) * (n - 1)
    return mix_hashes(window_hashes[concat_ranges(starts, counts)]), counts
