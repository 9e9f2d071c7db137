"""Vectorised word tokenisation and hashing with numpy."""

import numpy as np
import pyarrow as pa

from lanewise.llm.batches import (
    get_byte_buffer,
    lengths_to_offsets,
    get_offsets,
    expand_ranges,
)

IS_NON_WHITESPACE_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The increment and the two multipliers of SplitMix64.
_INCREMENT, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer; each seed gives a different bijection."""
    mixed = values.view(np.uint64) + np.uint64(int(_INCREMENT) * (seed + 1) % (1 << 64))
    for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """Combine each sequence of hashes into one hash. The input holds one array per sequence position."""
    factors = mix64(np.arange(len(hashes))) | np.uint64(1)
    return mix64(sum(values * factor for values, factor in zip(hashes, factors)))


class Words:
    """The words (maximal runs of word bytes) in a batch of texts; ``offsets`` delimits the words of each text."""

    def __init__(
        self, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> None:
        in_word = np.concatenate(([False], is_word_byte.take(data), [False]))
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self.starts
        self.offsets = np.searchsorted(self.starts, text_offsets)
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self._eight_bytes_at = np.ndarray(len(data), "<u8", padded, strides=(1,))

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE_BYTE
    ) -> "Words":
        """Split an Arrow string column into words."""
        return cls(get_byte_buffer(texts), get_offsets(texts), is_word_byte)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        chunk_counts = (self.lengths + 7) // 8
        positions = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunks = self._eight_bytes_at[
            np.repeat(self.starts, chunk_counts) + 8 * positions
        ]
        chunk_offsets = lengths_to_offsets(chunk_counts)
        chunks[chunk_offsets[1:] - 1] &= _LOW_BYTE_MASKS[
            self.lengths - 8 * (chunk_counts - 1)
        ]
        chunk_hashes = mix64(mix64(chunks) + positions.view(np.uint64))
        return mix64(
            np.add.reduceat(chunk_hashes, chunk_offsets[:-1])
            + self.lengths.view(np.uint64)
        )

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` bytes (max 8) and their ``length``-byte prefix hashes."""
        indices = np.flatnonzero(self.lengths > length)
        return indices, mix64(
            self._eight_bytes_at[self.starts[indices]] & _LOW_BYTE_MASKS[length],
            seed=length,
        )
