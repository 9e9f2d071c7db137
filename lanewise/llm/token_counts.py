"""Token counting for a unigram model, using the Viterbi algorithm over a shared prefix trie.

A unigram model segments a pre-token into the pieces with the highest total score. The forward score of a prefix (the
score of its best segmentation) does not depend on what follows. The distinct pre-tokens in a few megabytes of text are
therefore inserted into a trie, the forward score is computed once per node, and every occurrence of a pre-token reuses
the count at its terminal node. The trie is stored in numpy arrays, and no shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from sentencepiece import SentencePieceProcessor

from lanewise.functions.columns import column
from lanewise.llm.batches import (
    Kernel,
    get_byte_buffer,
    lengths_to_offsets,
    get_offsets,
    apply_text_kernel,
    expand_ranges,
)

# Bytes of text per trie. Larger values share more prefixes and use more memory, but do not affect the counts.
BYTES_PER_TRIE = 4 << 20

_SPACE = "▁"
_PRE_TOKEN = re.compile(f"{_SPACE}*[^{_SPACE}]*")
# An out-of-vocabulary character scores this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Piece log-probabilities, plus the serialized SentencePiece model used to normalise text."""

    scores: dict[str, float]
    has_byte_pieces: bool
    serialized: bytes

    @classmethod
    def from_file(cls, path: str) -> "UnigramModel":
        """Load a SentencePiece model whose pieces do not span words.

        Unigram scores are used unchanged, so counts match SentencePiece. A BPE model stores only piece ranks,
        which are converted to probabilities using Zipf's law, so its counts are approximate.
        """
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_unused,
            processor.is_byte,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if not all(map(_PRE_TOKEN.fullmatch, scores)):
            raise ValueError(f"'{path}' has pieces that span words")
        if all(score.is_integer() for score in scores.values()):
            freqs = 1 / np.arange(1, len(scores) + 1)
            scores = dict(
                zip(
                    sorted(scores, key=scores.get, reverse=True),
                    np.log(freqs / freqs.sum()).tolist(),
                )
            )
        return cls(scores, any(map(processor.is_byte, piece_ids)), serialized)


def token_count(text: Column | str, model: UnigramModel) -> Column:
    """Return the number of tokens in the best segmentation of the full text, or 0 for null or empty text.

    Ties are broken in favour of the longest final piece. With byte fallback, an out-of-vocabulary character counts
    as one token per byte; otherwise each run of such characters within a word counts as one token.
    """

    def make_kernel() -> Kernel:
        normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        scorer = PieceScorer(model)

        def kernel(texts: pa.Array) -> pa.Array:
            normalized = pa.array(
                map(normalize, texts.cast("binary").to_pylist()), pa.large_binary()
            )
            pre_tokens, offsets = _pre_tokenize(normalized)
            encoded = pre_tokens.dictionary_encode()
            counts = scorer.counts(encoded.dictionary)[encoded.indices.to_numpy()]
            return pa.array(np.diff(lengths_to_offsets(counts)[offsets]))

        return kernel

    return apply_text_kernel(text, make_kernel, "bigint", BYTES_PER_TRIE)


def with_token_counts(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``n_tokens`` column, keeping all rows including duplicates."""
    return docs.withColumn("n_tokens", token_count(column(text_col), model))


def aggregate_token_counts(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``documents`` count and total ``tokens`` per group. Null keys form their own group."""
    return docs.groupBy(*map(column, group_cols)).agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )


class Trie:
    """An array-backed trie with one node per distinct prefix, indexed in level order from the root at 0.

    ``parent``, ``character`` and ``depth`` are indexed by node; ``terminals`` maps each word to its terminal node.
    """

    def __init__(self, words: pa.Array) -> None:
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        characters = np.frombuffer(
            get_byte_buffer(sorted_words).tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(sorted_words).to_numpy().astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        previous_lengths = np.append(0, lengths)[:-1]

        # In sorted order, each word adds nodes starting at its first mismatch with the previous word.
        positions = expand_ranges(np.zeros_like(lengths), lengths)
        lags = np.repeat(previous_lengths, lengths)
        mismatch_counts = lengths_to_offsets(
            (positions >= lags)
            | (characters != characters[np.arange(len(positions)) - lags])
        )
        inserted = np.flatnonzero(
            mismatch_counts[1:] > np.repeat(mismatch_counts[starts], lengths)
        )

        # A word's node at a given depth is the last node inserted at that depth by that word or an earlier one.
        level_stride = len(characters) + 1
        keys = np.append(
            0, np.sort((positions[inserted] + 1) * level_stride + inserted)
        )
        self.depth = keys // level_stride
        self.character = np.append(0, characters[keys[1:] % level_stride])
        self.parent = np.maximum(np.searchsorted(keys, keys - level_stride) - 1, 0)
        self.terminals = np.zeros(len(words), np.int64)
        self.terminals[order] = np.maximum(
            np.searchsorted(keys, lengths * level_stride + starts + lengths) - 1, 0
        )


class PieceScorer:
    """Vectorised Viterbi segmentation for batches of pre-tokens."""

    def __init__(self, model: UnigramModel) -> None:
        self._has_byte_pieces = model.has_byte_pieces
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        # Index the pieces in reverse, so that walking from a node to the root finds every piece ending at that node.
        reversed_trie = Trie(pa.array([piece[::-1] for piece in model.scores]))
        self._steps = pa.array(
            (reversed_trie.parent << 21 | reversed_trie.character)[1:]
        )
        self._scores = np.full(len(reversed_trie.parent), -np.inf)
        self._scores[reversed_trie.terminals] = list(model.scores.values())

    def counts(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        if not len(pre_tokens):
            return np.zeros(0, np.int64)
        trie = Trie(pre_tokens)
        nodes, prev_nodes, scores = self._last_pieces(trie)
        piece_offsets = np.searchsorted(nodes, np.arange(len(trie.parent) + 1))
        forward = np.zeros(len(trie.parent))
        for start, stop in pairwise(np.cumsum(np.bincount(trie.depth))):
            level = slice(piece_offsets[start], piece_offsets[stop])
            path_scores = forward[prev_nodes[level]] + scores[level]
            forward[start:stop] = np.maximum.reduceat(
                path_scores, piece_offsets[start:stop] - level.start
            )

        is_best = forward[prev_nodes] + scores == forward[nodes]
        best_pieces = np.maximum.reduceat(
            np.arange(len(nodes)) * is_best, piece_offsets[1:-1]
        )
        prev_nodes = np.append(0, prev_nodes[best_pieces])
        is_unknown = np.append(False, scores[best_pieces] == self._unknown_score)
        byte_counts = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], trie.character, "right"
        )
        token_counts = np.where(
            is_unknown,
            byte_counts if self._has_byte_pieces else ~is_unknown[prev_nodes],
            1,
        )
        # Use pointer jumping to sum the token counts along each best path.
        while prev_nodes.any():
            token_counts = token_counts + token_counts[prev_nodes] * (prev_nodes > 0)
            prev_nodes = prev_nodes[prev_nodes]
        return token_counts[trie.terminals]

    def _last_pieces(self, trie: Trie) -> list[np.ndarray]:
        """Return the end node, preceding node and score of each matching piece, sorted by end node and length."""
        nodes = prev_nodes = np.arange(1, len(trie.parent))
        suffix_nodes, matches = np.zeros_like(nodes), []
        while len(nodes):
            transitions = pc.index_in(
                suffix_nodes << 21 | trie.character[prev_nodes], self._steps
            )
            suffix_nodes, prev_nodes = (
                transitions.fill_null(-1).to_numpy().astype(np.int64) + 1,
                trie.parent[prev_nodes],
            )
            scores = (
                self._scores[suffix_nodes]
                if matches
                else np.maximum(self._scores[suffix_nodes], self._unknown_score)
            )
            matches.append(
                [values[np.isfinite(scores)] for values in (nodes, prev_nodes, scores)]
            )
            active = np.flatnonzero((suffix_nodes > 0) & (prev_nodes > 0))
            nodes, prev_nodes, suffix_nodes = (
                nodes[active],
                prev_nodes[active],
                suffix_nodes[active],
            )
        columns = [np.concatenate(values) for values in zip(*matches)]
        order = np.argsort(columns[0], kind="stable")
        return [values[order] for values in columns]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces (zero-copy); return the pre-tokens and each text's offset into them."""
    data = get_byte_buffer(texts)
    text_offsets = get_offsets(texts)
    space = _SPACE.encode()
    spaces = np.flatnonzero(
        (data[:-2] == space[0]) & (data[1:-1] == space[1]) & (data[2:] == space[2])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[np.diff(spaces, prepend=0) != len(space)]] = is_boundary[
        spaces[:1]
    ] = is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens, np.searchsorted(boundaries, text_offsets)
