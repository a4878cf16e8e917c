"""Shingle sets and the adaptive prefix filter of Wang, Li and Feng (2012), run within one task.

Sort all shingles in a global order, rarest first. For a set of n shingles to reach similarity t
with another, their overlap must be at least ceil(t * n), so their prefixes of n - ceil(t * n) + m
shingles share at least m. The standard prefix filter uses m = 1. Here each set chooses the m that
minimizes the combined cost of scanning posting lists and verifying candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.llm.words import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    window_hashes,
)

MAX_MATCHES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of `width`-word shingles have Jaccard similarity >= `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that pairs exactly on it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A short text is a single shingle."""
        words = Words.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.width)
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start >= self.width:
                shingles = np.sort(windows[start : end - self.width + 1])
            else:
                shingles = window_hashes(hashes[start:end], max(end - start, 1))
            sets.append(shingles[run_start_mask(shingles)])
        return sets


def base_prefix_length(size: int, ratio: tuple[int, int]) -> int:
    """Return the prefix length that guarantees a shared shingle with every similar set."""
    return size * (ratio[1] - ratio[0]) // ratio[1] + 1


def choose_required_matches(frequencies: np.ndarray, prefix: int) -> int:
    """Choose the prefix overlap m to require, given a set's ascending shingle `frequencies`.

    Filtering scans the other entries in the prefix's posting lists. Each candidate needs m of
    them, so at most postings / m candidates remain, and verifying one costs the size of the set.
    """
    n_postings = np.cumsum(frequencies[: prefix + MAX_MATCHES - 1] - 1.0)[prefix - 1 :]
    max_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return int(np.argmin(n_postings + max_candidates * len(frequencies))) + 1


class Tile:
    """A bounded batch of shingle sets, with an inverted index of their prefixes.

    Each row has `n_shingles`, `matches`, `shared` (the shingles that may occur in other sets,
    rarest first) and `prefix` (how many of those are in the base prefix).
    """

    def __init__(self, sets: pa.Table, ratio: tuple[int, int]):
        shared = sets["shared"].combine_chunks()
        encoded = shared.flatten().dictionary_encode()
        self._ratio = ratio
        self._sizes = sets["n_shingles"].to_numpy()
        self._matches = sets["matches"].to_numpy()
        self._prefixes = sets["prefix"].to_numpy() + self._matches - 1
        self._shingles = encoded.indices.to_numpy()
        self._lengths = pc.list_value_length(shared).to_numpy().astype(np.int64)
        self._begins = sizes_to_offsets(self._lengths)[:-1]
        self._marks = np.zeros(len(encoded.dictionary), bool)

        prefix_shingles = self._shingles[concat_ranges(self._begins, self._prefixes)]
        self._postings = np.repeat(np.arange(len(sets)), self._prefixes)[
            np.argsort(prefix_shingles)
        ]
        self._list_sizes = np.bincount(prefix_shingles)
        self._list_begins = sizes_to_offsets(self._list_sizes)

    def links(
        self, sides: np.ndarray, components: np.ndarray, merge: bool
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the later similar rows from a different join side and component.

        With `merge`, linked components are merged, so only enough links to connect them are
        verified.
        """
        components = components.copy()
        for row in range(len(components) - 1):
            eligible = (sides != sides[row]) & (components != components[row])
            eligible[:row] = False
            if not eligible.any():
                continue
            neighbours = self._verified(row, self.candidates(row, eligible))
            if merge and len(neighbours):
                linked_components, first_indices = np.unique(
                    components[neighbours], return_index=True
                )
                components[np.isin(components, linked_components)] = components[row]
                neighbours = neighbours[first_indices]
            yield row, neighbours

    def candidates(self, row: int, eligible: np.ndarray) -> np.ndarray:
        """Return the `eligible` rows that pass both the prefix filter and the size filter."""
        prefix = self._of(row)[: self._prefixes[row]]
        postings = self._postings[
            concat_ranges(self._list_begins[prefix], self._list_sizes[prefix])
        ]
        prefix_overlaps = np.bincount(postings, minlength=len(eligible))
        candidates = np.flatnonzero(
            eligible
            & (prefix_overlaps >= np.minimum(self._matches, self._matches[row]))
        )
        max_overlaps = np.minimum(self._lengths[candidates], self._lengths[row])
        return candidates[self._suffices(max_overlaps, row, candidates)]

    def _verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self._lengths[candidates]
        self._marks[self._of(row)] = True
        hits = self._marks[
            self._shingles[concat_ranges(self._begins[candidates], lengths)]
        ]
        self._marks[self._of(row)] = False
        return candidates[
            self._suffices(
                np.diff(sizes_to_offsets(hits)[sizes_to_offsets(lengths)]),
                row,
                candidates,
            )
        ]

    def _suffices(
        self, overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[row] + self._sizes[candidates] - overlaps
        return overlaps * self._ratio[1] >= union_sizes * self._ratio[0]

    def _of(self, row: int) -> np.ndarray:
        return self._shingles[
            self._begins[row] : self._begins[row] + self._lengths[row]
        ]
