"""Text statistics for the quality rules, and the ratio features derived from them."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringfence.llm.words import Words, combine_hashes, run_start_mask, window_hashes

# Characters typical of markup and spam.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_DESCRIPTIONS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that occur twice or more",
    "n_lines": "lines with a word",
    "n_symbol_words": "words with a character out of SYMBOLS",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_noisy_words": "words that end in two or more signs",
    "n_irregular_words": "words other than letters, mostly small, with at most a closing sign",
    "n_short_words": "regular words of up to three characters, which most function words are",
    "n_echo_words": "words that equal the one before",
}
RATIO_FEATURES = tuple(
    name for name in COUNT_DESCRIPTIONS if name not in ("word_chars", "n_lines")
)

_RATIO_SMOOTHING = 10
_REGULAR_WORD = r"^\pL[\p{Ll}\p{Lo}\p{Lm}\pM'’-]*\pP?$"


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts in COUNT_DESCRIPTIONS for each text."""
    words = Words.split(texts)
    vocabulary = words.vocabulary
    text_indices = words.owners

    def sum_per_text(vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.totals(np.asarray(vocab_values)[words.ids])

    def matches_regex(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(vocabulary, pattern))

    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_regular = matches_regex(_REGULAR_WORD)
    symbol_counts = pc.count_substring_regex(vocabulary, f"[{SYMBOLS}]").to_numpy()
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths),
        "n_symbols": sum_per_text(symbol_counts),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.totals(_in_repeated_windows(words, text_indices)),
        "n_lines": n_lines,
        "n_symbol_words": sum_per_text(symbol_counts > 0),
        "n_letterless_words": sum_per_text(~matches_regex(r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_noisy_words": sum_per_text(matches_regex(r"[[:punct:]]{2}$")),
        "n_irregular_words": sum_per_text(~is_regular),
        "n_short_words": sum_per_text(is_regular & (lengths <= 3)),
        "n_echo_words": words.totals(~run_start_mask(words.ids, text_indices)),
    }


def compute_ratios(
    counts: Mapping[str, np.ndarray] | pa.Table,
    feature_names: Iterable[str] = RATIO_FEATURES,
) -> np.ndarray:
    """Normalize the counts in `feature_names` to ratios from 0 to 1, with one row per text.

    Denominators are smoothed so that a very short text does not get an extreme ratio by chance.
    """
    denominators = {
        "n_words": "word_chars",
        "n_symbols": "word_chars",
        "n_dup_lines": "n_lines",
    }
    pairs = (
        (counts[name], counts[denominators.get(name, "n_words")])
        for name in feature_names
    )
    return np.column_stack(
        [
            np.divide(numerator, np.add(denominator, _RATIO_SMOOTHING))
            for numerator, denominator in pairs
        ]
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    non_blank = ~np.asarray(pc.ascii_is_space(lines.vocabulary))[lines.ids]
    pairs = np.sort(lines.owners[non_blank] << 32 | lines.ids[non_blank])
    return lines.totals(non_blank), np.bincount(
        pairs[run_start_mask(pairs)] >> 32, minlength=len(texts)
    )


def _in_repeated_windows(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in windows that repeat within the same text.

    Sorting by hash makes equal windows adjacent. Comparing their words rules out hash collisions.
    """
    starts = words.window_starts(REPEAT_WINDOW)
    word_hashes = combine_hashes(
        text_indices.astype(np.uint64), words.ids.astype(np.uint64)
    )
    hashes = window_hashes(word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~run_start_mask(hashes[order]))
    left = starts[order[duplicate_indices - 1]]
    right = starts[order[duplicate_indices]]
    equal = text_indices[left] == text_indices[right]
    for offset in range(REPEAT_WINDOW):
        equal &= words.ids[left + offset] == words.ids[right + offset]
    return words.covered(np.append(left[equal], right[equal]), REPEAT_WINDOW)
