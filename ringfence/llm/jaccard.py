"""Exact document self-join on the Jaccard similarity of word shingles.

1. Count shingles across the corpus, sort each set by ascending frequency and choose its adaptive
   prefix (see `prefix_filter`). Sets whose prefix shingles occur nowhere else are pruned here.
2. Deduplicate identical sets.
3. Assign all sets that share a prefix shingle to one bucket, keyed by its leader: the set with the
   lowest fraction of unique shingles. Near-duplicates have the same leader for most shingles, so
   each set belongs to only a few buckets.
4. Split buckets into slices of bounded size. Each task joins a slice with itself or with one other
   slice. Candidate pairs are never materialized as rows.

Shingles are compared by 64-bit hash. For two texts of n words, a collision makes the overlap off
by one with probability of about n * n / 2**64.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ringfence.llm import count_min
from ringfence.llm.blocks import BLOCK_BYTES, Blocks, get_block_id
from ringfence.llm.corpus import (
    join_results,
    row_identifier,
    select_keyed_text,
    settle,
    unique_temp_name,
)
from ringfence.llm.prefix_filter import (
    SimilarityConfig,
    Tile,
    choose_required_matches,
    base_prefix_length,
)
from ringfence.llm.words import list_array, sizes_to_offsets
from ringfence.operators.components import connected_components
from ringfence.operators.joins import join_lookup
from ringfence.storage import repartition_by_key

# Target number of shingles per slice. A fixed overhead per set also bounds the sets per slice.
SLICE_WEIGHT = 1 << 20
_SET_WEIGHT = 1 << 12

_SET_COLUMNS = ("n_shingles", "shared", "prefix", "matches")
_PROFILE_SCHEMA = (
    "doc_id long, row_key long, node long, digest binary, "
    "n_shingles long, shared array<long>, prefix long, matches long"
)


class JaccardJoin:
    """Find similar document pairs in a corpus and their connected components.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size forms a single shingle. Null or blank texts have no shingles and match nothing, not even
    their own duplicates. Rows with duplicate or null ids are matched on text alone.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_bytes: int = BLOCK_BYTES,
        slice_weight: int = SLICE_WEIGHT,
    ):
        self._docs = docs
        self._ratio = similarity.ratio
        self._slice_weight = slice_weight
        blocks = Blocks(select_keyed_text(docs), block_bytes)
        counts = count_min.build_sketch(
            blocks, lambda texts: np.hstack(similarity.shingle_sets(texts))
        )
        build_profiles = partial(_build_prefix_profiles, similarity, blocks.count)
        self._rows = settle(blocks.rescan(counts, build_profiles, _PROFILE_SCHEMA))
        self._sets = settle(
            self._rows.filter(col("prefix") > 0)
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                *(first(name).alias(name) for name in _SET_COLUMNS),
            )
        )
        self._members = settle(_assign_buckets(self._sets))

    def groups(self) -> DataFrame:
        """Add n_shingles and component_id, the smallest id in each document's connected component.

        component_id may be the document's own id. It is null only if every id in the group is null.
        """
        results = self._grouped_rows().withColumn("component_id", col("first.doc_id"))
        return join_results(self._docs, results.drop("first"))

    def survivors(self) -> DataFrame:
        """Return the row with the smallest id in each group, preserving the input schema."""
        representatives = self._grouped_rows().filter(col("first") == _doc_sort_key())
        # Number duplicate rows first so the join can reuse the window's shuffle of the texts.
        key_col = unique_temp_name()
        row_num_col = unique_temp_name()
        row_num = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        rows = self._docs.withColumn(key_col, row_identifier()).withColumn(
            row_num_col, row_num
        )
        survivor_keys = representatives.select(
            struct("doc_id", "row_key").alias(key_col)
        )
        return (
            rows.filter(col(row_num_col) == 1)
            .join(survivor_keys, key_col)
            .drop(key_col, row_num_col)
        )

    def membership(self) -> DataFrame:
        """Add n_shingles and set_id, the smallest id among documents with the same shingle set."""
        results = join_lookup(self._rows, self._set_ids().drop("node"), ["digest"])
        set_id = coalesce("set_id", "doc_id").alias("set_id")
        results = results.select("doc_id", "row_key", "n_shingles", set_id)
        return join_results(self._docs, results.distinct())

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as (set_id, other_set_id); see `membership`.

        Unlike the cost of `groups`, the number of pairs grows quadratically with group size.
        """
        singletons = self._members.withColumns(
            {"class": col("node"), "core": lit(False)}
        )
        pairs = self._join(self._slice_pairs(singletons), merge=False).distinct()
        for endpoint in ("a", "b"):
            ids = (
                self._set_ids()
                .select("node", "set_id")
                .toDF(endpoint, f"{endpoint}_id")
            )
            pairs = join_lookup(pairs, ids, [endpoint])
        sorted_ids = array_sort(array("a_id", "b_id"))
        return pairs.select(
            sorted_ids[0].alias("set_id"), sorted_ids[1].alias("other_set_id")
        )

    def _set_ids(self) -> DataFrame:
        by_set = self._rows.filter(col("prefix") > 0).groupBy("digest")
        return by_set.agg(F.min("node").alias("node"), F.min("doc_id").alias("set_id"))

    def _grouped_rows(self) -> DataFrame:
        """Return each distinct row with `first`, the minimum sort key in its group."""
        classes = _with_component_class(
            self._sets.select("digest", "node"), self._components()
        )
        rows = join_lookup(self._rows, classes.drop("node"), ["digest"])
        min_keys = (
            rows.dropna(subset="class")
            .groupBy("class")
            .agg(F.min(_doc_sort_key()).alias("first"))
        )
        first_key = coalesce("first", _doc_sort_key()).alias("first")
        joined = join_lookup(rows, min_keys, ["class"])
        return joined.select("doc_id", "row_key", "n_shingles", first_key).distinct()

    def _components(self) -> DataFrame:
        """Compute connected components, skipping comparisons between already connected sets.

        The first pass joins each slice with itself and its bucket's leader. This fully resolves
        small buckets and merges a large group of near-duplicates into one class in linear time.
        Only sets outside their bucket's largest class then need comparing with the other slices.
        """
        members = self._sliced(self._members, "bucket")
        all_slices = sequence(lit(0).cast("long"), col("slices") - 1)
        slice_ids = when(col("node") == col("bucket"), all_slices).otherwise(
            array("slice")
        )
        tiles = transform(slice_ids, lambda slice_id: _tile_key(slice_id, slice_id))
        tiled_members = members.withColumns({"class": col("node"), "tiles": tiles})
        edges = settle(self._join(tiled_members, merge=True))
        components = settle(connected_components(edges))

        large_buckets = members.filter(col("slices") > 1).select(*self._members.columns)
        if large_buckets.isEmpty():
            return components
        large_buckets = _with_component_class(large_buckets, components)
        class_sizes = large_buckets.groupBy("bucket", "class").count()
        cores = class_sizes.groupBy("bucket").agg(
            F.max(struct("count", "class")).alias("largest")
        )
        flagged = join_lookup(large_buckets, cores, ["bucket"])
        flagged = settle(
            flagged.withColumn("core", col("class") == col("largest.class"))
        )
        extra_edges = self._join(self._slice_pairs(flagged), merge=True)
        return settle(connected_components(edges.union(extra_edges)))

    def _sliced(self, members: DataFrame, *keys: str) -> DataFrame:
        """Add `slices`, the slice count per key, and `slice`, each member's hash-assigned slice."""
        num_slices = ceil(F.sum("weight") / self._slice_weight).alias("slices")
        sliced = join_lookup(
            members, members.groupBy(*keys).agg(num_slices), keys, "inner"
        )
        return sliced.withColumn("slice", pmod(xxhash64("node"), col("slices")))

    def _slice_pairs(self, members: DataFrame) -> DataFrame:
        """Add `tiles` covering every pair of members in a bucket, except pairs within its `core`.

        Core slices are assigned negative ids.
        """
        is_core = col("core")
        sliced = self._sliced(members, "bucket", "core")
        slice_bounds = sliced.groupBy("bucket").agg(
            F.min(when(is_core, -col("slices")).otherwise(0)).alias("lowest"),
            F.max(when(~is_core, col("slices") - 1)).alias("highest"),
        )
        slice_id = when(is_core, -1 - col("slice")).otherwise(col("slice"))
        paired_ids = sequence(when(is_core, 0).otherwise(col("lowest")), "highest")
        tiles = transform(paired_ids, lambda paired_id: _tile_key(slice_id, paired_id))
        unresolved = join_lookup(sliced, slice_bounds.dropna(), ["bucket"], "inner")
        return unresolved.withColumns({"tiles": tiles, "slice": slice_id})

    def _join(self, members: DataFrame, merge: bool) -> DataFrame:
        """Run the similarity join within each tile and return the edges (a, b)."""
        rows = members.select("bucket", "node", "class", "slice", "tiles").join(
            self._sets, "node"
        )
        tile = explode(
            transform("tiles", lambda key: key.withField("bucket", col("bucket")))
        )
        rows = rows.select(tile.alias("tile"), "node", "class", "slice", *_SET_COLUMNS)
        ratio = self._ratio
        by_tile = repartition_by_key(rows, "tile").groupBy("tile")
        return by_tile.applyInArrow(
            lambda sets: _join_tile(sets, ratio, merge), "a long, b long"
        )


def _doc_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


def _tile_key(left: Column, right: Column) -> Column:
    return struct(least(left, right).alias("low"), greatest(left, right).alias("high"))


def _with_component_class(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(nodes, components, ["node"])
    return joined.withColumn("class", coalesce("component", "node")).drop("component")


def _build_prefix_profiles(
    similarity: SimilarityConfig, shards: int, rows: pa.Table, inbox: pa.Table
) -> pa.Table:
    """Sort each shingle set in a block by ascending frequency and choose its prefix."""
    sets = similarity.shingle_sets(rows["text"].combine_chunks())
    ratio = similarity.ratio
    sizes = np.fromiter(map(len, sets), np.int64)
    estimates = count_min.estimate_counts(np.concatenate(sets), inbox, shards)
    shared = [np.empty(0, np.uint64)] * len(sets)
    prefix_lengths = np.zeros_like(sizes)
    required_matches = np.zeros_like(sizes)
    for row, frequencies in enumerate(
        np.split(estimates, sizes_to_offsets(sizes)[1:-1])
    ):
        prefix_length = base_prefix_length(len(frequencies), ratio)
        num_unique = np.count_nonzero(frequencies == 1)
        if num_unique < min(prefix_length, len(frequencies)):
            order = np.argsort(frequencies, kind="stable")
            shared[row] = sets[row][order[num_unique:]]
            prefix_lengths[row] = prefix_length - num_unique
            required_matches[row] = choose_required_matches(
                frequencies[order], prefix_length
            )
    offsets = sizes_to_offsets(np.fromiter(map(len, shared), np.int64))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "row_key": rows["row_key"],
            "node": (get_block_id(rows) << 32) + np.arange(len(sets)),
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "n_shingles": sizes,
            "shared": list_array(offsets, np.concatenate(shared).view(np.int64)),
            "prefix": prefix_lengths,
            "matches": required_matches,
        }
    )


def _assign_buckets(sets: DataFrame) -> DataFrame:
    """Return (bucket, node, weight) rows such that any two similar sets share a bucket."""
    unique_fraction = 1 - size("shared") / col("n_shingles")
    postings = sets.select(
        explode(F.slice("shared", 1, col("prefix").cast("int"))).alias("shingle"),
        "node",
        unique_fraction.alias("oddness"),
        (size("shared") + _SET_WEIGHT).alias("weight"),
    )
    leaders = postings.groupBy("shingle").agg(
        F.min(struct("oddness", "node"))["node"].alias("bucket"),
        count("*").alias("sets"),
    )
    bucketed = join_lookup(
        postings, leaders.filter(col("sets") > 1), ["shingle"], "inner"
    )
    return bucketed.select("bucket", "node", "weight").distinct()


def _join_tile(sets: pa.Table, ratio: tuple[int, int], merge: bool) -> pa.Table:
    tile = sets["tile"][0].as_py()
    nodes = sets["node"].to_numpy()
    # Sort the bucket leader first, since it is the most likely to connect the other sets.
    sets = sets.take(np.lexsort([nodes, nodes != tile["bucket"]]))
    nodes = sets["node"].to_numpy()
    classes = sets["class"].to_numpy()
    sides = nodes if tile["low"] == tile["high"] else sets["slice"].to_numpy()
    pairs = [np.empty((2, 0), np.int64)]
    for row, matched_rows in Tile(sets, ratio).links(sides, classes, merge):
        pairs.append(nodes[[np.full_like(matched_rows, row), matched_rows]])
    return pa.table(list(np.sort(np.hstack(pairs), axis=0)), ["a", "b"])
