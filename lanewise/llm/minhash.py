"""Shingle sets, and their one-permutation MinHash signatures cut into bands.

One hash function orders all shingles. Its range is cut into equal bins, and a signature holds the least shingle
of each bin (Li, Owen and Zhang, 2012). An empty bin probes the others in a random order of its own and copies
the first filled one (optimal densification, Shrivastava, 2017). Two signatures then agree in a bin with a
probability equal to the Jaccard similarity of their sets.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lanewise.llm.batches import Kernel, list_array, apply_text_kernel, struct_array
from lanewise.llm.words import Words, combine_hashes, mix64


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near copies, and the bands that find them.

    With the defaults, a pair exactly at the threshold shares no bucket about twice in a million times.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"{self} is out of range")

    def reached_by(self, shared, union):
        """Whether sets with these sizes of intersection and union are linked; works on arrays and columns."""
        return 100 * shared >= self.percent * union


def hash_shingles(text: Column | str, rule: SimilarityConfig) -> Column:
    """The text's set of shingles, each as a 64-bit hash."""

    def kernel(texts: pa.Array) -> pa.Array:
        return list_array(
            [
                hashes.view(np.int64)
                for hashes in shingle_sets(texts, rule.shingle_words)
            ]
        )

    return apply_text_kernel(text, lambda: kernel, "array<bigint>")


def compute_sketch(text: Column | str, rule: SimilarityConfig) -> Column:
    """A struct of the set's ``size``, its 128-bit ``set_digest``, and its ``buckets``, one for each band."""

    def make_kernel() -> Kernel:
        hasher = OnePermutationHasher(rule.bands * rule.band_rows)

        def kernel(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, rule.shingle_words)
            signatures = np.stack([hasher.signature(hashes) for hashes in sets])
            buckets = combine_hashes(
                [
                    *np.split(signatures, rule.band_rows, axis=1),
                    mix64(np.arange(rule.bands)),
                ]
            )
            return struct_array(
                size=np.array([len(hashes) for hashes in sets], np.int64),
                set_digest=pa.array(
                    [
                        hashlib.blake2b(hashes, digest_size=16).digest()
                        for hashes in sets
                    ]
                ),
                buckets=list_array(list(buckets.view(np.int64))),
            )

        return kernel

    return apply_text_kernel(
        text,
        make_kernel,
        "struct<size: bigint, set_digest: binary, buckets: array<bigint>>",
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words.

    Words are split at ASCII white space, with A-Z in lower case. Fewer words make one shingle, and none make none.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zeros after each text keep shingles from reaching into the next, and fill up the shingle of a short text.
    spaced = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    spaced[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
    runs = combine_hashes(
        [spaced[place : len(spaced) - width + place] for place in range(width)]
    )
    sets = []
    for number, (first, stop) in enumerate(pairwise(words.offsets.tolist())):
        count = max(stop - first - width + 1, min(stop - first, 1))
        ordered = np.sort(runs[first + width * number :][:count])
        sets.append(
            np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
        )
    return sets


class OnePermutationHasher:
    """Makes densified signatures of a fixed length."""

    def __init__(self, bins: int) -> None:
        self._bin_floors = np.array(
            [(number << 64) // bins for number in range(bins)], np.uint64
        )
        # Row i gives the attempt at which bin i probes each other bin.
        draws = mix64(np.arange(bins * bins)).reshape(bins, bins)
        self._attempts = draws.argsort(axis=1).astype(np.min_scalar_type(bins))

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The signature of a sorted set of hashes; zeros for the empty set."""
        if not len(hashes):
            return np.zeros_like(self._bin_floors)
        least = np.searchsorted(hashes, self._bin_floors)
        is_filled = least != np.append(least[1:], len(hashes))
        filled = np.flatnonzero(is_filled)
        empty = np.flatnonzero(~is_filled)
        least[empty] = least[
            filled[self._attempts[empty].take(filled, axis=1).argmin(axis=1)]
        ]
        return hashes[least]
