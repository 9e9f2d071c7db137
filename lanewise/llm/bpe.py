"""Byte-level BPE encoding by divide and conquer, and decoding.

Text is recursively split in half at character boundaries, ignoring word boundaries, until the leaves are small
enough. The leaves are encoded in parallel and merged bottom-up. At each merge, a window around the split point is
re-encoded and doubled in size until it shares a token (same ID and byte range) with the encoding on each side.
The left, window and right encodings are then spliced at those tokens.

The result is identical to encoding the whole text at once: a token sequence is a valid BPE encoding if every
adjacent pair is, and every pair in the spliced sequence comes from one of the three encodings. A split can also
affect pre-tokenization, but only within a few characters, so shared tokens that close to a split are ignored.
"""

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce

from lanewise.functions.columns import column
from lanewise.llm.batches import (
    Kernel,
    get_byte_buffer,
    list_array,
    lengths_to_offsets,
    get_offsets,
    apply_text_kernel,
    make_sliced_udf,
    struct_array,
)

LEAF_BYTES = 8192
THREADS = 2

# Byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. Long
# whitespace runs are consumed in blocks, which gives the same matches and keeps the regex engine's stack small.
_PRE_TOKEN = r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
_PRE_TOKEN_CONTEXT_BYTES = 16
# Bytes that map to their own code point in a tokenizer file; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary in which non-special token IDs are also the merge ranks."""

    ranks: dict[bytes, int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a Hugging Face ``tokenizers`` JSON file, rejecting configs that would encode differently here."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"'{path}' is not a plain byte-level BPE tokenizer with ids in merge order"
            )
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        code_point_to_byte = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(code_point_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_ids
        }
        return cls(ranks, special_ids)

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token ID."""
        by_id = {token_id: token for token, token_id in self.ranks.items()}
        by_id |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)],
            pa.large_binary(),
        )


def encode(
    text: Column | str,
    vocabulary: Vocabulary,
    leaf_bytes: int = LEAF_BYTES,
    threads: int = THREADS,
) -> Column:
    """Encode each text as an ``array<int>`` of token IDs, without truncation; null or empty text gives an empty array.

    No extra tokens are added, but special token strings in the text map to their IDs. Rows are encoded independently
    of duplicates and other columns. ``leaf_bytes`` and ``threads`` (per task) do not affect the result.
    """
    return apply_text_kernel(
        text, lambda: _make_encode_kernel(vocabulary, leaf_bytes, threads), "array<int>"
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token IDs to text, including special tokens.

    Null arrays are treated as empty, null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return make_sliced_udf(lambda: _make_decode_kernel(vocabulary), "string")(
        coalesce(ids, array().cast("array<int>"))
    )


def with_round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and their ``decoded`` text to each row, overwriting existing columns with those names.

    Equivalent to :func:`encode` followed by :func:`decode`, but avoids sending the IDs to a second Python worker.
    """

    def make_kernel() -> Kernel:
        encoder = _make_encode_kernel(vocabulary, LEAF_BYTES, THREADS)
        decoder = _make_decode_kernel(vocabulary)

        def kernel(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return struct_array(token_ids=ids, decoded=decoder(ids))

        return kernel

    round_trip = apply_text_kernel(
        column(text_col), make_kernel, "struct<token_ids: array<int>, decoded: string>"
    )
    return docs_df.withColumns(
        {name: round_trip[name] for name in ("token_ids", "decoded")}
    )


def _make_encode_kernel(
    vocabulary: Vocabulary, leaf_bytes: int, threads: int
) -> Kernel:
    encoder = TreeEncoder(vocabulary, leaf_bytes)

    def kernel(texts: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(threads) as pool:
            return list_array(
                [
                    encoder.encode(data, pool.map)
                    for data in texts.cast("binary").to_pylist()
                ]
            )

    return kernel


def _make_decode_kernel(vocabulary: Vocabulary) -> Kernel:
    tokens = pa.concat_arrays(
        [vocabulary.token_bytes(), pa.array([b""], pa.large_binary())]
    )
    unknown_id = len(tokens) - 1

    def kernel(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        pieces = tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        data = get_byte_buffer(pieces).tobytes()
        offsets = get_offsets(pieces)[get_offsets(id_lists)].tolist()
        return pa.array(
            [
                data[start:stop].decode(errors="replace")
                for start, stop in pairwise(offsets)
            ]
        )

    return kernel


@dataclass(frozen=True)
class _Encoding:
    """The token IDs of a text span and the byte offsets of the token boundaries."""

    ids: np.ndarray
    edges: np.ndarray

    def shared_token(
        self, other: "_Encoding", start: int, stop: int
    ) -> tuple[int, int] | None:
        """Return the indices in ``self`` and ``other`` of the first shared token in a byte range, or None."""
        idx = np.arange(
            np.searchsorted(self.edges, start),
            np.searchsorted(self.edges, stop, "right") - 1,
        )
        other_idx = np.searchsorted(other.edges, self.edges[idx]).clip(
            max=len(other.ids) - 1
        )
        matches = np.flatnonzero(
            (other.edges[other_idx] == self.edges[idx])
            & (other.ids[other_idx] == self.ids[idx])
        )
        return (idx[matches[0]], other_idx[matches[0]]) if len(matches) else None


class TreeEncoder:
    """Encodes UTF-8 text of any length by recursively splitting it and merging the encoded halves."""

    def __init__(self, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES) -> None:
        if leaf_bytes < 8:
            raise ValueError(
                "a leaf must have room for two characters, which is 8 bytes"
            )
        self._leaf_bytes = leaf_bytes
        self._merger = tiktoken.Encoding(
            "leaves",
            pat_str=_PRE_TOKEN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.special_ids,
        )
        self._lengths = np.diff(get_offsets(vocabulary.token_bytes()))
        max_special_bytes = max(
            (len(token.encode()) for token in vocabulary.special_ids), default=0
        )
        self._margin = _PRE_TOKEN_CONTEXT_BYTES + max_special_bytes

    def encode(
        self, data: bytes, parallel_map: Callable[..., Iterable[_Encoding]] = map
    ) -> np.ndarray:
        """Return the token IDs of the text, using ``parallel_map`` to encode the leaves."""
        leaf_offsets = [*self._leaf_starts(data, 0, len(data)), len(data)]
        if len(leaf_offsets) == 2:
            return self._ids(data)
        level = list(
            parallel_map(
                lambda leaf: self._stretch(data, *leaf), pairwise(leaf_offsets)
            )
        )
        while len(level) > 1:
            merged = [
                self._join(data, left, right)
                for left, right in zip(level[::2], level[1::2])
            ]
            level = merged + level[2 * len(merged) :]
        return level[0].ids

    def _leaf_starts(self, data: bytes, start: int, stop: int) -> list[int]:
        if stop - start <= self._leaf_bytes:
            return [start]
        middle = _find_char_start(data, (start + stop) // 2)
        return self._leaf_starts(data, start, middle) + self._leaf_starts(
            data, middle, stop
        )

    def _ids(self, data: bytes) -> np.ndarray:
        return self._merger.encode_to_numpy(data.decode(), allowed_special="all").view(
            np.int32
        )

    def _stretch(self, data: bytes, start: int, stop: int) -> _Encoding:
        ids = self._ids(data[start:stop])
        return _Encoding(ids, start + lengths_to_offsets(self._lengths[ids]))

    def _join(self, data: bytes, left: _Encoding, right: _Encoding) -> _Encoding:
        lo = left.edges[0]
        split = right.edges[0]
        hi = right.edges[-1]
        margin = self._margin
        radius, left_match, right_match = 2 * margin, None, None
        while not (left_match and right_match):
            radius *= 2
            start, stop = (
                _find_char_start(data, pos)
                for pos in (max(lo, split - radius), min(hi, split + radius))
            )
            window = self._stretch(data, start, stop)
            # If the window covers an entire side, it replaces that side's encoding.
            left_match = (
                (0, 0)
                if start == lo
                else window.shared_token(left, start + margin, split - margin)
            )
            end_indices = (len(window.ids), len(right.ids))
            right_match = (
                end_indices
                if stop == hi
                else window.shared_token(right, split + margin, stop - margin)
            )
        (window_start, left_stop), (window_stop, right_start) = left_match, right_match
        return _Encoding(
            np.concatenate(
                (
                    left.ids[:left_stop],
                    window.ids[window_start:window_stop],
                    right.ids[right_start:],
                )
            ),
            np.concatenate(
                (
                    left.edges[:left_stop],
                    window.edges[window_start:window_stop],
                    right.edges[right_start:],
                )
            ),
        )


def _find_char_start(data: bytes, position: int) -> int:
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position -= 1
    return position


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported_options) and all(
        prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
    )
