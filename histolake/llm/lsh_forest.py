"""Near-duplicate document detection using an LSH forest over MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. For each tree, rotate the signatures by a different offset and sort them. A *region* is a run
   sharing a prefix of the minimum depth. Within it, the depth grows until at most ``leaf_size``
   documents share the prefix. These are candidates, as is each document's longest-common-prefix
   neighbour.
3. Verify candidates on their full shingle sets, best first. The rest are verified only if they
   would merge two components, which avoids all-pairs comparison within a duplicate cluster.
4. A *crowded* region is one whose depth had to grow, which may have separated similar documents.
   Compare its members with its hub (the most representative member), then run an exact prefix
   filter to find any remaining edges between components.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import from_string_array, spans, to_list_array
from histolake.llm.components import connected_components
from histolake.llm.prefix_filter import find_cross_component_candidates
from histolake.llm.shingles import SIGNATURE_DTYPE, minhash_sketch, shingle_set
from histolake.llm.tasks import Batches, id_and_text, rebatch_by_key
from histolake.operators.frames import stored, store_with_count
from histolake.operators.joins import broadcast_if_small, join_key_counts, salted_join

# Shingle sets are far larger than typical rows, so a document with more candidates is a hot key.
_CANDIDATES_PER_SALT = 500


@dataclass(frozen=True)
class LshForest:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate exactly at the threshold is below 1 in 10,000.
    """

    percent: int = 75
    """Minimum Jaccard similarity, as a percentage, for two shingle sets to match."""
    shingle_words: int = 5
    trees: int = 32
    least_depth: int = 4
    leaf_size: int = 32
    slice_rows: int = 2_000
    """Larger regions are split into slices of about this size, each sorted in its own task."""
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.trees,
            self.least_depth,
            self.leaf_size,
            self.slice_rows,
        )
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and all sizes be positive"
            )

    @property
    def hashes(self) -> int:
        """Signature length, chosen so that the trees' minimum-depth prefixes do not overlap."""
        return self.trees * self.least_depth

    @property
    def least_agreement(self) -> float:
        """Minimum matching hashes for a candidate: four sigma below the mean at the threshold."""
        threshold = self.percent / 100
        return self.hashes * threshold - 4 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )


def find_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    id_column: ColumnOrName = "doc_id",
    text_column: ColumnOrName = "text",
) -> DataFrame:
    """Cluster near duplicates, returning (doc_id, n_shingles, component_id, kept) per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Full
    texts are compared, and the threshold is inclusive. Texts that are null or have no words never
    match. Rows with a null id never match and are kept. Rows that share an id are treated as one
    document with several texts. Empty input returns no rows; other columns are ignored.
    """
    texts = documents.select(*id_and_text(id_column, text_column))
    sketch = minhash_sketch("text", forest.shingle_words, forest.hashes, forest.seed)
    sketches = stored(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("size") > 0))
    representatives = stored(
        valid_sketches.groupBy("fingerprint", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    duplicate_groups = representatives.filter(col("copies") > 1)
    exact_edges = salted_join(
        valid_sketches.select("doc_id", "fingerprint"),
        duplicate_groups.select("fingerprint", col("doc_id").alias("original")),
        "fingerprint",
        ["doc_id"],
        duplicate_groups.select("fingerprint", "copies"),
    ).select("doc_id", "original")
    components = connected_components(
        _find_duplicate_edges(texts, representatives, forest).union(exact_edges)
    )
    component_id = coalesce("component", "doc_id")
    return sketches.join(
        components.hint("merge"), col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    id_column: ColumnOrName = "doc_id",
    text_column: ColumnOrName = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns.

    Rows that share a kept id are deduplicated to the one with the smallest text hash.
    """
    assignments = find_near_duplicates(documents, forest, id_column, text_column)
    id_counts = (
        assignments.filter(isnotnull("doc_id")).groupBy("doc_id", "kept").count()
    )
    duplicate_ids, count = store_with_count(
        id_counts.filter(~col("kept") | (col("count") > 1))
    )
    keyed_df = documents.select(
        struct("*").alias("row"),
        as_column(id_column).cast("bigint").alias("doc_id"),
        xxhash64(as_column(text_column)).alias("hash"),
    )
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_ids, count), "doc_id", "anti"
    ).select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        repeated_df = keyed_df.join(
            broadcast_if_small(duplicate_ids.filter("kept"), count), "doc_id", "semi"
        )
        deduped_df = deduped_df.union(
            repeated_df.groupBy("doc_id").agg(min_by("row", "hash")).drop("doc_id")
        )
    return deduped_df.select("row.*")


def _find_duplicate_edges(
    texts: DataFrame, signatures: DataFrame, forest: LshForest
) -> DataFrame:
    """Return enough verified edges between distinct shingle sets to connect each component."""
    entries = stored(_build_forest_entries(signatures, forest))
    neighbour_pairs = entries.select(
        col("doc_id").alias("a"), "is_crowded", inline("neighbours")
    )
    candidates = stored(
        neighbour_pairs.groupBy(*_canonical_pair("a", "b")).agg(
            F.max("agreement").alias("agreement"),
            bool_or("is_crowded").alias("is_crowded"),
        )
    )
    crowded_entries = entries.filter("is_crowded")
    required_ids = candidates.select(explode(array("a", "b"))).union(
        crowded_entries.select("doc_id")
    )
    shingles = shingle_set("text", forest.shingle_words).alias("shingles")
    shingle_sets = stored(
        _filter_by_doc_ids(texts, required_ids).select("doc_id", shingles)
    )

    best_candidates = _select_best_candidates(candidates, "agreement").union(
        _pair_with_hubs(crowded_entries)
    )
    components = connected_components(
        _verify_pairs(best_candidates, shingle_sets, forest)
    )
    # In crowded regions, the prefix filter finds every edge with far fewer pairs than the forest.
    remaining_pairs = candidates.filter("NOT is_crowded").select("a", "b")
    if not crowded_entries.isEmpty():
        members = _filter_by_doc_ids(shingle_sets, crowded_entries.select("doc_id"))
        members = stored(_add_component_ids(members, "doc_id", components, "component"))
        prefix_candidates = find_cross_component_candidates(members, forest.percent)
        prefix_pairs = stored(
            prefix_candidates.select(
                *_canonical_pair("doc_id", "other"), "room"
            ).distinct()
        )
        edges = _verify_pairs(
            _select_best_candidates(prefix_pairs, "room"), shingle_sets, forest
        )
        components = connected_components(components.union(edges))
        remaining_pairs = remaining_pairs.union(prefix_pairs.drop("room"))
    return components.union(
        _verify_pairs(
            _filter_cross_component_pairs(remaining_pairs, components),
            shingle_sets,
            forest,
        )
    )


def _select_best_candidates(pairs: DataFrame, score_column: str) -> DataFrame:
    symmetric_pairs = pairs.select("a", "b", score_column).union(
        pairs.select("b", "a", score_column)
    )
    return symmetric_pairs.groupBy("a").agg(
        max_by("b", struct(score_column, "b")).alias("b")
    )


def _canonical_pair(left: str, right: str) -> list[Column]:
    return [least(left, right).alias("a"), greatest(left, right).alias("b")]


def _filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    distinct_ids, count = store_with_count(doc_ids.toDF("doc_id").distinct())
    return df.join(broadcast_if_small(distinct_ids, count), "doc_id", "semi")


def _build_forest_entries(signatures: DataFrame, forest: LshForest) -> DataFrame:
    """Return the depth and neighbours per tree and document, skipping single-document regions."""
    prefix_bytes = forest.least_depth * SIGNATURE_DTYPE.itemsize
    trees = explode(sequence(lit(0), lit(forest.trees - 1))).alias("tree")
    prefix = substring("signature", col("tree") * prefix_bytes + 1, prefix_bytes)
    entries = signatures.select("doc_id", "signature", trees)
    entries = entries.withColumn("region", xxhash64("tree", prefix))
    regions, count = store_with_count(
        entries.groupBy("region").count().filter(col("count") > 1)
    )
    entries_with_counts = join_key_counts(
        entries.drop("signature"), regions, count, "region", ["doc_id"]
    )
    salt = pmod(xxhash64("doc_id", "tree"), ceil(col("count") / forest.slice_rows))
    return (
        entries_with_counts.join(
            signatures.select("doc_id", "signature").hint("merge"), "doc_id"
        )
        .filter(col("region") == xxhash64("tree", prefix))
        .withColumn("slice", xxhash64("region", salt))
        .repartition("slice")
        .sortWithinPartitions("slice", "doc_id")
        .mapInArrow(
            lambda batches: _find_sorted_neighbours(batches, forest),
            "doc_id bigint, region bigint, is_crowded boolean, depth bigint,"
            " neighbours array<struct<b: bigint, agreement: bigint>>",
        )
    )


def _find_sorted_neighbours(batches: Batches, forest: LshForest) -> Batches:
    for batch in rebatch_by_key(batches, "slice"):
        signatures = (
            from_string_array(batch["signature"])[1]
            .view(SIGNATURE_DTYPE)
            .reshape(len(batch), -1)
        )
        starts = batch["tree"].to_numpy() * forest.least_depth
        rotations = sliding_window_view(
            np.hstack([signatures, signatures]), forest.hashes, axis=1
        )
        keys = np.ascontiguousarray(
            rotations[np.arange(len(batch)), starts], SIGNATURE_DTYPE
        )
        order = np.lexsort(
            (keys.view(f"S{keys[0].nbytes}").ravel(), batch["slice"].to_numpy())
        )
        batch, keys = batch.take(order), keys[order]

        slices = batch["slice"].to_numpy()
        doc_ids = batch["doc_id"].to_numpy()
        lcp_lengths = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(
            axis=1
        )
        lcp_lengths[slices[1:] != slices[:-1]] = 0
        depths = adaptive_depths(lcp_lengths, forest.least_depth, forest.leaf_size)
        left, right = prefix_neighbours(lcp_lengths, depths, forest.least_depth)
        agreements = np.count_nonzero(keys[left] == keys[right], axis=1)
        is_candidate = (agreements >= forest.least_agreement) & (
            doc_ids[left] != doc_ids[right]
        )
        neighbours = pa.StructArray.from_arrays(
            [doc_ids[right], agreements], ["b", "agreement"]
        )
        offsets = np.searchsorted(left[is_candidate], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "region": batch["region"],
                "is_crowded": batch["count"].to_numpy()
                > min(forest.leaf_size, forest.slice_rows),
                "depth": depths,
                "neighbours": to_list_array(offsets, neighbours.filter(is_candidate)),
            }
        )


def adaptive_depths(
    lcp_lengths: np.ndarray, least_depth: int, leaf_size: int
) -> np.ndarray:
    """Return each sorted key's minimum depth at which at most ``leaf_size`` keys share its prefix.

    ``lcp_lengths`` holds the longest common prefix (LCP) length of each key and the next.
    """
    padded = np.pad(lcp_lengths, leaf_size)
    window_lcp = sliding_window_view(padded, leaf_size).min(axis=1)
    return np.maximum(
        sliding_window_view(window_lcp, leaf_size + 1).max(axis=1) + 1, least_depth
    )


def prefix_neighbours(
    lcp_lengths: np.ndarray, depths: np.ndarray, least_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of keys that are adjacent in a region or belong to the same leaf."""
    left = np.flatnonzero(lcp_lengths >= least_depth)
    leaf_ids = np.cumsum(np.append(0, lcp_lengths < depths[1:]))
    remaining_in_leaf = (
        np.searchsorted(leaf_ids, leaf_ids[left], side="right") - left - 1
    )
    counts = np.maximum(remaining_in_leaf, 1)
    return np.repeat(left, counts), spans(left + 1, counts)


def _pair_with_hubs(crowded_entries: DataFrame) -> DataFrame:
    """Pair each document with the member of its crowded regions that has the highest total depth.

    If many documents are edits of one original, this hub is the original.
    """
    total_depth = F.sum("depth").over(Window.partitionBy("doc_id"))
    hubs = stored(
        crowded_entries.withColumn("typicality", total_depth)
        .groupBy("region")
        .agg(
            F.count("*").alias("members"),
            F.max(struct("typicality", "doc_id")).alias("hub"),
        )
    )
    members = crowded_entries.select("doc_id", "region")
    region_sizes = hubs.select("region", "members")
    pairs = salted_join(members, hubs, "region", ["doc_id"], region_sizes)
    return (
        pairs.groupBy("doc_id")
        .agg(F.max("hub").doc_id.alias("hub"))
        .filter("doc_id != hub")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs, count = store_with_count(pairs.select(*_canonical_pair("a", "b")).distinct())
    if not count:
        return pairs
    joined_df = pairs
    for side, other_side in ("ab", "ba"):
        side_sets = _filter_by_doc_ids(shingle_sets, pairs.select(side)).toDF(
            side, f"set_{side}"
        )
        key_counts = pairs.groupBy(side).count()
        joined_df = salted_join(
            joined_df, side_sets, side, [other_side], key_counts, _CANDIDATES_PER_SALT
        )
    overlap = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return joined_df.filter(
        (100 + forest.percent) * overlap >= forest.percent * total_size
    ).select("a", "b")


def _add_component_ids(
    df: DataFrame, id_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    lookup_df = components.toDF(id_column, output_column).hint("merge")
    return df.join(lookup_df, id_column, "left").withColumn(
        output_column, coalesce(output_column, id_column)
    )


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs whose documents belong to different components."""
    labelled = _add_component_ids(
        _add_component_ids(pairs, "a", components, "of_a"), "b", components, "of_b"
    )
    return labelled.filter(col("of_a") != col("of_b")).select("a", "b")
