"""Vectorised tokenisation and n-gram hashing for batches of texts, using flat arrays."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Flat, dictionary-encoded tokens. Text `t` is `vocabulary[ids[offsets[t]:offsets[t + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Build from one token list per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_nonempty = ids != pc.index(encoded.dictionary, "").as_py()
        offsets = sizes_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(
            encoded.dictionary, ids[is_nonempty], sizes_to_offsets(is_nonempty)[offsets]
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase runs of Unicode letters, marks and digits."""
        raw = cls.split(texts)
        lowered = pc.utf8_lower(raw.vocabulary)
        subtokens = cls.split(
            pc.replace_substring_regex(lowered, r"[^\pL\pM\pN]+", " ")
        )
        sizes = subtokens.counts[raw.ids]
        ids = subtokens.ids[concat_ranges(subtokens.offsets[raw.ids], sizes)]
        return cls(subtokens.vocabulary, ids, sizes_to_offsets(sizes)[raw.offsets])

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across processes."""
        return hash_strings(self.vocabulary, seed)[self.ids]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start of every window of `window_size` words that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def covered(self, starts: np.ndarray, window_size: int) -> np.ndarray:
        """Return a mask of the words covered by any window beginning at `starts`."""
        deltas = np.zeros(len(self.ids) + 1, np.int32)
        deltas[starts] = 1
        deltas[starts + window_size] -= 1
        return np.cumsum(deltas[:-1]) > 0


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded, repeat(seed)), np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two sequence hashes into an order-sensitive hash of their concatenation."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SPREAD
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` words, by doubling in log(window_size) passes.

    Windows can cross text boundaries; `Words.window_starts` selects those that do not.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one word")
    windows, span = hashes, 1
    for bit in f"{window_size:b}"[1:]:
        windows = combine_hashes(windows[:-span], windows[span:])
        span = 2 * span
        if bit == "1":
            windows = combine_hashes(windows[:-1], hashes[span:])
            span = span + 1
    return windows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each start offset, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + size) for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
