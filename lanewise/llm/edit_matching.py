"""Approximate multi-pattern string matching with a maximum edit distance per pattern.

A pattern that allows k edits is split into k + 1 pieces. By the pigeonhole principle, any match within that
distance contains at least one piece unchanged, so a single Aho-Corasick pass for all pieces has no false negatives.
Each candidate is verified with the bit-parallel edit distance algorithm of Myers (1999).

The same principle applies to groups of pieces: in any match, some group of p pieces has fewer than p edits,
recursively down to the unchanged piece (hierarchical verification; Navarro and Baeza-Yates, 1999). Candidates are
therefore checked against their small enclosing groups first, which rejects a false positive after about twenty
characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick

# Each size divides the next, so that the groups nest.
_GROUP_SIZES = (2, 8)


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between a non-empty pattern and any substring of the text."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    # Bit vectors, one bit per row of the DP matrix, marking the +1 and -1 vertical deltas in the current column.
    vert_pos, vert_neg = all_rows_mask, 0
    distance = min_distance = len(pattern)
    for character in text:
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_rows_mask
        vert_neg = horiz_pos & diag_zero & all_rows_mask
    return min_distance


@dataclass(frozen=True)
class Pattern:
    """A search string and its maximum edit distance, ``budget``, which must be less than the string's length."""

    text: str
    budget: int

    def cut(self, piece_idx: int) -> int:
        """Return the start offset of a piece within the pattern."""
        return piece_idx * len(self.text) // (self.budget + 1)

    def is_plausible(self, text: str, match_start: int, piece_idx: int) -> bool:
        """Check whether the small groups enclosing a piece match, for a candidate starting near ``match_start``."""
        groups = (
            (piece_idx - piece_idx % size, size)
            for size in _GROUP_SIZES
            if size <= self.budget
        )
        return all(
            self.distance_at(text, match_start, first_piece, size) is not None
            for first_piece, size in groups
        )

    def distance_at(
        self, text: str, match_start: int, first_piece: int, num_pieces: int
    ) -> int | None:
        """Return a piece group's edit distance at the candidate position, or None if not below its piece count."""
        num_pieces = min(num_pieces, self.budget + 1 - first_piece)
        start = self.cut(first_piece)
        stop = self.cut(first_piece + num_pieces)
        max_edits = num_pieces - 1
        group = self.text[start:stop]
        window = text[
            max(0, match_start + start - max_edits) : match_start + stop + max_edits
        ]
        distance = 0 if group in window else substring_distance(group, window)
        return distance if distance <= max_edits else None


class PatternSet:
    """One or more patterns, indexed by their pieces in an Aho-Corasick automaton."""

    def __init__(self, patterns: Sequence[Pattern]) -> None:
        self._patterns = patterns
        self._pieces = ahocorasick.Automaton()
        for pattern_idx, pattern in enumerate(patterns):
            for piece_idx in range(pattern.budget + 1):
                stop = pattern.cut(piece_idx + 1)
                piece = pattern.text[pattern.cut(piece_idx) : stop]
                if piece not in self._pieces:
                    self._pieces.add_word(piece, [])
                self._pieces.get(piece).append((pattern_idx, piece_idx, stop - 1))
        self._pieces.make_automaton()

    def distances(self, text: str) -> dict[int, int]:
        """Map the index of each pattern that matches within its budget to its minimum edit distance."""
        min_distances: dict[int, int] = {}
        verified = set()
        for hit_end, postings in self._pieces.iter(text):
            for pattern_idx, piece_idx, piece_end in postings:
                pattern = self._patterns[pattern_idx]
                match_start = hit_end - piece_end
                can_skip = (
                    min_distances.get(pattern_idx) == 0
                    or (pattern_idx, match_start) in verified
                )
                if not can_skip and pattern.is_plausible(text, match_start, piece_idx):
                    verified.add((pattern_idx, match_start))
                    if (
                        distance := pattern.distance_at(
                            text, match_start, 0, pattern.budget + 1
                        )
                    ) is not None:
                        min_distances[pattern_idx] = min(
                            distance, min_distances.get(pattern_idx, distance)
                        )
        return min_distances
