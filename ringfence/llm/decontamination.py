"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed is the hash of the words selected by a fixed mask, so substitutions at ignored
positions do not change it. Documents and benchmark items are joined on their seeds, and the
context of each hit is then verified position by position. The masks are lossless (Kucherov, Noé
and Roytberg, 2005): wherever the substitutions fall in a window, at least one mask avoids them all.

A Bloom filter of the benchmark's seeds prunes nearly all of the corpus before the join. Its size
is capped; an oversized benchmark only lets more seeds through to the join. Hot seeds shared by
many items, such as part of a question template, are joined on a more selective key to limit join
fan-out. Passages shared by several items are deduplicated before the join, and matches are
expanded back to all of their items afterwards.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    expr,
    from_json,
    greatest,
    lit,
    replace,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    sum_distinct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ringfence.llm.corpus import (
    join_results,
    chunks,
    select_keyed_text,
    sanitize_text,
    exclude_rows,
)
from ringfence.llm.spans import let
from ringfence.llm.words import Words, combine_hashes, list_array
from ringfence.operators.joins import join_lookup
from ringfence.operators.ranking import first_per_key
from ringfence.storage import materialize

MAX_FILTER_BITS = 1 << 29
# A seed is hot if it has more than this many distinct contexts in the benchmark.
HOT_SEED_THRESHOLD = 500

_BITS_PER_SEED = 64
_BLOOM_NUM_HASHES = 6
_ROWS_PER_BATCH = 20_000


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds and seed masks ("#" selects a word, "-" ignores it).

    A document overlaps an item if `window` consecutive words of each differ in at most
    `substitutions` positions. Shorter items must match exactly and in full. Items with fewer than
    `min_words` words are indistinguishable from ordinary prose and never match.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("#######", "###-#-###", "###-#----###")

    def __post_init__(self):
        worst_cases = combinations(range(self.window), self.substitutions)
        cases = [
            (self.min_words, ()),
            *((self.window, substituted) for substituted in worst_cases),
        ]
        for length, substituted in cases:
            if not any(
                all(shift + offset not in substituted for offset in _mask_offsets(mask))
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ):
                raise ValueError(
                    f"no mask finds {length} words with substitutions at {substituted}"
                )

    @property
    def reach(self) -> int:
        """The maximum distance, in words, from the start of a window to a seed inside it."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_filter_bits: int = MAX_FILTER_BITS,
    crowd: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Add contaminated, n_leaked_words and item_ids, given benchmark rows of (item_id, text).

    Words are lowercased runs of letters and digits. Every item that a document overlaps is listed,
    however many share the passage; items with null ids count as matches but are not listed.
    Null, empty and short texts never match on either side. Documents without a match get false, 0
    and an empty list, as do all documents if the benchmark is empty.
    """
    windows, members = _find_leaked_windows(
        docs, benchmark, config, max_filter_bits, crowd
    )
    matches = windows.groupBy("doc_id", "row_key").agg(
        _count_covered_words(collect_set(struct("start", "length"))).alias(
            "n_leaked_words"
        ),
        collect_set("item_set").alias("item_set"),
    )
    leaks = (
        join_lookup(
            matches.withColumn("item_set", explode("item_set")),
            members,
            ["item_set"],
            "inner",
        )
        .groupBy("doc_id", "row_key", "n_leaked_words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return join_results(docs, leaks).withColumns(
        {
            "contaminated": col("n_leaked_words").isNotNull(),
            "n_leaked_words": coalesce("n_leaked_words", lit(0)),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving the input schema."""
    windows, _ = _find_leaked_windows(
        docs, benchmark, config, MAX_FILTER_BITS, HOT_SEED_THRESHOLD
    )
    contaminated_keys = materialize(windows.select("doc_id", "row_key").distinct())
    return exclude_rows(docs, contaminated_keys)


def _find_leaked_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    max_filter_bits: int,
    crowd: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the verified windows (possibly with duplicates) and the members of each `item_set`.

    Each window row has the document key, start, length and the `item_set` the document overlaps.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    item_seeds = materialize(
        _extract_seeds(items, config, lambda seeds: np.arange(len(seeds)))
        .filter(col("length") >= config.min_words)
        .select("seed", col("around").alias("original"), "length", "item_id")
        .distinct()
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, max_filter_bits)
    )
    doc_seeds = _extract_seeds(
        select_keyed_text(docs),
        config,
        lambda seeds: _probe_bloom_filter(bloom.value, seeds),
    )
    hits, members = _join_on_seeds(doc_seeds.drop("length"), item_seeds, config, crowd)

    start = explode(_matching_window_starts(config)).alias("start")
    return hits.select("doc_id", "row_key", "item_set", "length", start), members


def _join_on_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: OverlapConfig, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Join on seed, adding a secondary join key for hot seeds: the words of each match pattern.

    Rows that share this key are guaranteed to overlap, so one row is verified on behalf of its
    whole `item_set`. Returns the hits and the members of each set.
    """
    context_hash = xxhash64("length", col("original").cast("string"))
    context_counts = item_seeds.groupBy("seed").agg(
        count_distinct(context_hash).alias("count")
    )
    hot_seeds = context_counts.filter(col("count") > crowd)
    if hot_seeds.isEmpty():
        passages, members = _deduplicate_passages(item_seeds, context_hash)
        return join_lookup(doc_seeds, passages, ["seed"], "inner"), members

    pattern = col("way")

    def add_secondary_key(df: DataFrame, context: Column) -> DataFrame:
        patterns = F.filter(
            _window_match_patterns(config),
            lambda p: context[p.shift].isNotNull()
            & context[p.shift + p.length - 1].isNotNull(),
        )
        words = transform(pattern.equal, lambda offset: context[pattern.shift + offset])
        return (
            join_lookup(df, hot_seeds, ["seed"])
            .withColumn("way", explode_outer(when(col("count").isNotNull(), patterns)))
            .withColumn("detail", when(pattern.isNotNull(), xxhash64(pattern, words)))
        )

    doc_seeds = add_secondary_key(doc_seeds, col("around"))
    item_seeds = add_secondary_key(item_seeds, col("original"))
    valid_seeds = item_seeds.filter(
        pattern.isNull() | (pattern.length == col("length"))
    ).drop("count", "way")
    passages, members = _deduplicate_passages(
        valid_seeds, coalesce("detail", context_hash)
    )
    # Avoid a broadcast join: Spark's size estimates ignore the hundreds of patterns per hot seed.
    doc_seeds = doc_seeds.drop("count", "way")
    passages = passages.hint("merge")
    return (
        join_lookup(doc_seeds, passages, ["seed", "detail"], "inner", match_nulls=True),
        members,
    )


def _deduplicate_passages(
    item_seeds: DataFrame, passage_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Return one row per seed and `passage_key` with its `item_set`, and the members of each set.

    A set is identified by a hash of its item ids, so a long passage shared by many items lists
    them once rather than once per seed.
    """
    keys = ["seed", "passage"]
    keyed_seeds = item_seeds.withColumn("passage", passage_key)
    id_hash_sum = sum_distinct(xxhash64("item_id").cast("decimal(38, 0)"))
    passages = keyed_seeds.groupBy(*keys).agg(
        xxhash64(id_hash_sum).alias("item_set"),
        F.min(struct(*item_seeds.drop("seed", "item_id").columns)).alias("example"),
    )
    item_sets = passages.drop("example").hint("merge")
    members = (
        join_lookup(keyed_seeds, item_sets, keys, "inner")
        .select("item_set", "item_id")
        .distinct()
    )
    return passages.select("seed", "example.*", "item_set"), members


def _window_match_patterns(config: OverlapConfig) -> Column:
    """Enumerate each window around a seed with each minimal set of positions that must match."""
    sizes = [(length, length) for length in range(config.min_words, config.window)]
    patterns = [
        {"shift": shift, "length": length, "equal": positions}
        for shift in range(config.reach + 1)
        for length, min_matches in (
            *sizes,
            (config.window, config.window - config.substitutions),
        )
        for positions in combinations(range(length), min_matches)
    ]
    fields = "shift: int, length: int, equal: array<int>"
    return from_json(lit(json.dumps(patterns)), f"array<struct<{fields}>>")


def _extract_seeds(
    df: DataFrame,
    config: OverlapConfig,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per seed chosen by `select_indices`, keeping all input columns except text.

    `around` holds the word hashes starting `reach` words before the seed, padded with nulls outside
    the text. `length` is the window size, or the text's word count if that is smaller.
    """
    context_offsets = np.arange(-config.reach, config.window)

    def process_chunk(
        keys: pa.RecordBatch, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        words = Words.folded(texts)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, config.window)
        for mask_index, mask in enumerate(config.masks):
            starts = words.window_starts(len(mask))
            seeds = _masked_hashes(hashes, mask, mask_index)[starts]
            selected = select_indices(seeds)
            for batch_start in range(0, len(selected), _ROWS_PER_BATCH):
                indices = selected[batch_start : batch_start + _ROWS_PER_BATCH]
                row_ids = np.searchsorted(words.offsets, starts[indices], "right") - 1
                row_starts = words.offsets[row_ids]
                row_ends = words.offsets[row_ids + 1]
                positions = starts[indices, None] + context_offsets
                out_of_bounds = (positions < row_starts[:, None]) | (
                    positions >= row_ends[:, None]
                )
                context = hashes.take(positions.ravel(), mode="clip").view(np.int64)
                offsets = np.arange(len(indices) + 1) * len(context_offsets)
                columns = {
                    "seed": seeds[indices].view(np.int64),
                    "position": starts[indices] - row_starts,
                    "length": lengths[row_ids],
                    "around": list_array(
                        offsets, pa.array(context, mask=out_of_bounds.ravel())
                    ),
                }
                yield pa.record_batch(
                    dict(zip(keys.schema.names, keys.take(row_ids))) | columns
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("text")
            for texts in chunks(batch["text"]):
                yield from process_chunk(keys, texts)
                keys = keys[len(texts) :]

    seed_schema = "seed long, position long, length long, around array<long>"
    return df.mapInArrow(
        process_batches, f"{df.drop('text').schema.toDDL()}, {seed_schema}"
    )


def _masked_hashes(hashes: np.ndarray, mask: str, salt: int) -> np.ndarray:
    seeds = np.full(max(len(hashes) - len(mask) + 1, 0), salt, np.uint64)
    for offset in _mask_offsets(mask):
        seeds *= np.uint64(0x100000001B3)
        seeds += hashes[offset : offset + len(seeds)]
    return combine_hashes(seeds, np.uint64(salt))


def _build_bloom_filter(item_seeds: DataFrame, max_bits: int) -> np.ndarray:
    """Build the filter as 64-bit words. Executors set the bits, so only the filter is collected."""
    size = max(min(item_seeds.count() * _BITS_PER_SEED, max_bits) // 64, 1)
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("seed", 32)
    bit_indices = array(
        *((low + i * high) % (64 * size) for i in range(_BLOOM_NUM_HASHES))
    )
    words = (
        item_seeds.select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6).cast("int").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(size, "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _probe_bloom_filter(bits: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    candidates = np.arange(len(seeds))
    for i in range(_BLOOM_NUM_HASHES):
        bit = (((seeds & 0xFFFFFFFF) + i * (seeds >> 32)) % (64 * len(bits))).view(
            np.int64
        )
        hits = np.flatnonzero(bits[bit >> 6] >> (bit & 63) & 1)
        candidates, seeds = candidates[hits], seeds[hits]
    return candidates


def _matching_window_starts(config: OverlapConfig) -> Column:
    """Return the document start positions of the windows around a hit that match the item."""
    length = col("length").cast("int")
    max_diffs = when(length == config.window, config.substitutions).otherwise(0)
    # One marker per position: "=" for a match, "x" for a mismatch, "." if outside either text.
    markers = zip_with(
        "around", "original", lambda a, b: when(a == b, "=").when(a != b, "x")
    )

    def find_matching_shifts(alignment: Column) -> Column:
        def is_match(shift: Column) -> Column:
            window = substring(alignment, shift + 1, length)
            return ~window.contains(".") & (
                F.length(replace(window, lit("="))) <= max_diffs
            )

        return F.filter(lit(list(range(config.reach + 1))), is_match)

    shifts = let(array_join(markers, "", "."), find_matching_shifts)
    return transform(shifts, lambda shift: col("position") - config.reach + shift)


def _count_covered_words(windows: Column) -> Column:
    def merge_window(acc: Column, window: Column) -> Column:
        end = greatest(acc.end, window.start + window.length)
        covered = acc.covered + end - greatest(acc.end, window.start)
        return struct(covered.alias("covered"), end.alias("end"))

    initial = expr("named_struct('covered', 0L, 'end', 0L)")
    return aggregate(sort_array(windows), initial, merge_window).covered
