"""Near-duplicate embedding detection using a forest of random projection spill trees.

Each tree node splits its vectors by the sign of their projection onto a random direction, and
vectors near the boundary go to both children. The direction is derived from the node's hash, so
the trees are never stored and each task routes its vectors independently.

Leaves are prefiltered using 32-byte sketches, regardless of vector dimension. A full vector is
shuffled only to the leaves where its sketch has a candidate match. Exact cosine similarities are
then computed per tile, and tasks emit only counts and one spanning edge per vector.

Two kinds of duplicates avoid all-pairs comparison. Identical vectors are deduplicated up front.
Members of a dense cluster (the ``crowd`` column), a large fraction of the vectors within half the
threshold angle of one centre, match by the triangle inequality, so they are compared only with
vectors outside the cluster.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    equal_null,
    exists,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import (
    chained_hash,
    from_list_array,
    from_string_array,
    offsets_to_row_indices,
    to_list_array,
    to_string_array,
)
from histolake.llm.components import connected_components, local_connected_components
from histolake.llm.tasks import Batches, worker_singleton, runs
from histolake.operators.blocks import lists_to_matrix
from histolake.operators.frames import stored, store_with_count
from histolake.operators.joins import broadcast_if_small, join_key_counts, salted_join
from histolake.operators.sampling import sample_uniformly

# Sample size for cluster detection, and the minimum number of sampled vectors per cluster. Sampling
# is only an optimisation and does not affect which vectors are linked.
CLUSTER_SAMPLE_SIZE = 2_000
MIN_CLUSTER_SIZE = 8
# Number of random projection sign bits per sketch.
SKETCH_BITS = 256

_DIRECTIONS_PER_LEVEL = 16
_NO_CLUSTER = -1
_Centres = dict[int, tuple[int, np.ndarray]]


@dataclass(frozen=True)
class ProjectionForest:
    """Similarity threshold and search parameters for near-duplicate detection."""

    least_cosine: float = 0.93
    leaf_size: int = 256
    """Target leaf size, assuming evenly distributed vectors. Determines the tree depth."""
    spill: float = 0.1
    """Vectors within this many standard deviations of a split go to both children."""
    miss_rate: float = 1e-4
    """Target false negative rate for pairs exactly at the threshold. Determines the tree count."""
    tile_rows: int = 1_024
    """Larger leaves are split into blocks of about this size; each pair of blocks forms a tile."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.least_cosine < 1 and 0 < self.miss_rate < 1):
            raise ValueError("least_cosine and miss_rate must lie between 0 and 1")
        if min(self.leaf_size, self.tile_rows) < 1 or self.spill < 0:
            raise ValueError("sizes must be positive, and the spill not negative")

    def depth(self, rows: int) -> int:
        """Return the tree depth for a group of ``rows`` vectors."""
        return max(math.ceil(math.log2(rows / self.leaf_size)), 1)

    def trees(self, depth: int) -> int:
        """Return the number of trees of the given depth needed to meet ``miss_rate``."""
        # The two projections are jointly normal; integrate over where they exceed opposite margins.
        half_angle = math.acos(self.least_cosine) / 2
        angles = (np.arange(256) + 0.5) / 256 * half_angle
        p_split = (
            2
            * half_angle
            / math.pi
            * np.exp(-0.5 * (self.spill / np.sin(angles)) ** 2).mean()
        )
        p_miss = max(1 - (1 - p_split) ** depth, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(p_miss))

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return packed sign bits per vector. A pair's bits differ with probability angle / pi."""
        rng = np.random.default_rng(self.seed).spawn(1)[0]
        return np.packbits(
            unit_vectors @ rng.normal(size=(unit_vectors.shape[1], SKETCH_BITS)) > 0,
            axis=1,
        )

    def most_differing_bits(self) -> int:
        """Return the Hamming distance threshold for sketches.

        A matching pair exceeds it with probability at most ``miss_rate / 10``.
        """
        p_differ = math.acos(self.least_cosine) / math.pi
        pmf = [
            math.comb(SKETCH_BITS, n_equal)
            * (1 - p_differ) ** n_equal
            * p_differ ** (SKETCH_BITS - n_equal)
            for n_equal in range(SKETCH_BITS + 1)
        ]
        return SKETCH_BITS - int(np.searchsorted(np.cumsum(pmf), self.miss_rate / 10))

    def leaves(
        self, unit_vectors: np.ndarray, group: int, rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and sorted hashes of each unit vector's leaves across all trees."""
        depth = self.depth(rows)
        row_indices, leaves = [], []
        for tree in range(self.trees(depth)):
            indices = np.arange(len(unit_vectors))
            nodes = chained_hash(
                np.full(len(unit_vectors), group).view(np.uint64), np.uint64(tree)
            )
            for level in range(depth):
                # Each node selects its direction from a pool seeded by tree and level.
                rng = np.random.default_rng([self.seed, tree, level])
                directions = rng.normal(
                    size=(_DIRECTIONS_PER_LEVEL, unit_vectors.shape[1])
                )
                projections = (unit_vectors @ directions.T)[
                    indices, nodes % np.uint64(len(directions))
                ]
                parents, sides = np.nonzero(
                    np.outer(projections, [-1, 1]) >= -self.spill
                )
                indices = indices[parents]
                nodes = chained_hash(nodes[parents], sides.astype(np.uint64))
            row_indices.append(indices)
            leaves.append(nodes.view(np.int64))
        row_indices = np.concatenate(row_indices)
        leaves = np.concatenate(leaves)
        order = np.lexsort((leaves, row_indices))
        return (
            np.searchsorted(row_indices[order], np.arange(len(unit_vectors) + 1)),
            leaves[order],
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    forest: ProjectionForest = ProjectionForest(),
    id_column: ColumnOrName = "vec_id",
    vector_column: ColumnOrName = "embedding",
    label_column: ColumnOrName | None = None,
) -> DataFrame:
    """Group near-duplicate vectors, returning (vec_id, n_links, component_id, kept) per input row.

    Two vectors with the same label and dimension are linked if their double-precision cosine
    similarity meets the threshold. ``n_links`` counts directly linked rows, including exact
    duplicates. ``component_id`` is the smallest id in the connected component, and that vector is
    marked ``kept``. A row has no links if its id, label or vector is null, or if its vector is zero
    or contains a null or non-finite element. Rows with the same id belong to the same component.
    Empty input returns no rows. Other columns are ignored.
    """
    label = lit(0) if label_column is None else as_column(label_column)
    df = vectors.select(
        as_column(id_column).cast("bigint").alias("vec_id"),
        as_column(vector_column).alias("vector"),
        label.alias("label"),
    )
    if df.schema["vector"].dataType.simpleString() != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    group = xxhash64("label", size("vector"))
    content_hash = struct(
        *(xxhash64(lit(salt), "label", "vector") for salt in range(2))
    )
    df = df.withColumns({"group": group, "content": when(is_valid, content_hash)})
    distinct_vectors = stored(
        df.filter(is_valid)
        .groupBy("group", "content", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    matches = stored(_find_vector_matches(distinct_vectors, forest))
    link_counts = matches.groupBy("node", "content").agg(
        F.sum("n_links").alias("n_links")
    )
    key_counts = distinct_vectors.select("content", "copies")
    with_link_counts = stored(
        salted_join(
            df.filter(is_valid),
            link_counts,
            "content",
            ["vec_id"],
            key_counts,
            how="left",
        )
        .unionByName(df.filter(isnull("content")), allowMissingColumns=True)
        .select("vec_id", "node", coalesce("n_links", lit(0)).alias("n_links"))
    )
    edges = matches.select("node", "root").union(
        with_link_counts.select("vec_id", "node")
    )
    components = connected_components(edges).toDF("vec_id", "component").hint("merge")
    component_id = coalesce("component", "vec_id")
    return with_link_counts.join(components, "vec_id", "left").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def _find_vector_matches(
    distinct_vectors: DataFrame, forest: ProjectionForest
) -> DataFrame:
    """Return (node, content, n_links, root) rows whose counts sum to each vector's link count."""
    centres = _find_cluster_centres(distinct_vectors, forest)
    shared_centres = worker_singleton(distinct_vectors.sparkSession, lambda: centres)
    group_counts, num_groups = store_with_count(
        distinct_vectors.groupBy("group").count()
    )
    members = distinct_vectors.select("node", "content", "copies", "vector")
    routed = stored(
        join_key_counts(
            distinct_vectors, group_counts, num_groups, "group", ["node"]
        ).mapInArrow(
            lambda batches: _route_vectors(batches, forest, shared_centres()),
            f"{members.schema.toDDL()}, crowd bigint, leaves array<bigint>, sketch binary",
        )
    )
    tiles = _build_tiles(
        _prefilter_entries(routed, forest),
        forest.tile_rows,
        *members.columns,
        F.slice("leaves", 1, col("place")).alias("earlier"),
    )
    tile_matches = tiles.mapInArrow(
        lambda batches: _compare_vectors(batches, forest.least_cosine),
        f"{members.select('node', 'content').schema.toDDL()}, n_links bigint, root bigint",
    )
    clustered = routed.filter(col("crowd") != _NO_CLUSTER)
    # Safe to broadcast: there are at most CLUSTER_SAMPLE_SIZE / MIN_CLUSTER_SIZE clusters.
    clusters = clustered.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    cluster_matches = clustered.join(broadcast(clusters), "crowd").select(
        "node", "content", col("size") - col("copies"), "root"
    )
    exact_duplicates = distinct_vectors.filter(col("copies") > 1).select(
        "node", "content", col("copies") - 1, col("node").alias("root")
    )
    return tile_matches.union(cluster_matches).union(exact_duplicates)


def _normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, avoiding overflow and underflow."""
    matrix = lists_to_matrix(vectors, len(vectors[0])).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_by_group(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    return (
        (group, next(rows)) for group, rows in runs([batch.sort_by("group")], "group")
    )


def _cluster_cosine_threshold(forest: ProjectionForest) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + forest.least_cosine) / 2) + 1e-9


def _find_cluster_centres(
    distinct_vectors: DataFrame, forest: ProjectionForest
) -> _Centres:
    """Return a mapping from group to its first cluster id and its cluster centres."""
    sample = sample_uniformly(
        distinct_vectors, "content", CLUSTER_SAMPLE_SIZE, forest.seed
    ).toArrow()
    centres, next_id = {}, 0
    for batch in sample.combine_chunks().to_batches():
        for group, rows in _split_by_group(batch):
            unit_vectors = _normalise_vectors(rows["vector"])
            group_centres = []
            is_similar = unit_vectors @ unit_vectors.T >= forest.least_cosine
            while (
                members := is_similar[is_similar.sum(axis=1).argmax()].copy()
            ).sum() >= MIN_CLUSTER_SIZE:
                mean = unit_vectors[members].mean(axis=0)
                group_centres.append(mean / np.linalg.norm(mean))
                is_similar[:, members] = False
            if group_centres:
                centres[group], next_id = (
                    next_id,
                    np.array(group_centres),
                ), next_id + len(group_centres)
    return centres


def _route_vectors(
    batches: Batches, forest: ProjectionForest, centres: _Centres
) -> Batches:
    for batch in batches:
        for group, rows in _split_by_group(batch):
            unit_vectors = _normalise_vectors(rows["vector"])
            cluster_ids = np.full(len(rows), _NO_CLUSTER)
            if group in centres:
                first_id, group_centres = centres[group]
                is_member = unit_vectors @ group_centres.T >= _cluster_cosine_threshold(
                    forest
                )
                cluster_ids = np.where(
                    is_member.any(axis=1),
                    first_id + is_member.argmax(axis=1),
                    cluster_ids,
                )
            leaves = to_list_array(
                *forest.leaves(unit_vectors, group, rows["count"][0].as_py())
            )
            signs = forest.sketches(unit_vectors)
            sketches = to_string_array(
                np.arange(len(rows) + 1) * signs.shape[1], signs.ravel()
            )
            new_columns = {
                "crowd": cluster_ids,
                "leaves": leaves,
                "sketch": sketches.view(pa.binary()),
            }
            input_columns = {
                name: rows[name] for name in ("node", "content", "copies", "vector")
            }
            yield pa.record_batch(input_columns | new_columns)


def _prefilter_entries(routed: DataFrame, forest: ProjectionForest) -> DataFrame:
    """Return a row per vector and ``leaf`` with a sketch match; ``place`` indexes ``leaves``."""
    entries = routed.select("*", posexplode("leaves").alias("place", "leaf"))
    sketch_matches = _build_tiles(
        entries, forest.tile_rows, "node", "place", "sketch"
    ).mapInArrow(
        lambda batches: _filter_by_sketch(batches, forest.most_differing_bits()),
        "node bigint, place int",
    )
    # Each set is bounded by the vector's leaf count. Vectors with the same id just share one set.
    positions = sketch_matches.groupBy("node").agg(collect_set("place").alias("places"))
    positions, num_nodes = store_with_count(positions)
    candidates = routed.join(
        broadcast_if_small(positions.select("node"), num_nodes), "node", "semi"
    )
    return (
        stored(candidates.drop("sketch").join(positions.hint("merge"), "node"))
        .withColumn("place", explode("places"))
        .withColumn("leaf", get("leaves", "place"))
        .filter(isnotnull("leaf"))
    )


def _build_tiles(
    entries: DataFrame, tile_rows: int, *columns: ColumnOrName
) -> DataFrame:
    """Replicate each leaf entry's ``columns`` to its tiles, partitioned and sorted by tile.

    A leaf is normally a single ``block``. In an oversized leaf, the members of the largest cluster
    form the last blocks, which are paired only with blocks outside that cluster.
    """
    is_clustered = col("crowd") != _NO_CLUSTER
    largest_cluster = F.max(when(is_clustered, struct("count", "crowd")))
    cluster_size = coalesce(largest_cluster["count"], lit(0))
    oversized, num_oversized = store_with_count(
        entries.groupBy("leaf", "crowd")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("size"),
            largest_cluster["crowd"].alias("its_crowd"),
            ceil((F.sum("count") - cluster_size) / tile_rows).alias("loose_blocks"),
            ceil(cluster_size / tile_rows).alias("crowd_blocks"),
        )
        .filter(col("size") > tile_rows)
    )
    regular_blocks = coalesce("loose_blocks", lit(1))
    cluster_blocks = coalesce("crowd_blocks", lit(0))
    is_regular = ~equal_null("crowd", "its_crowd")
    salt = xxhash64("content", "leaf")
    block = when(is_regular, pmod(salt, regular_blocks)).otherwise(
        regular_blocks + pmod(salt, cluster_blocks)
    )
    num_partners = when(is_regular, regular_blocks + cluster_blocks).otherwise(
        regular_blocks
    )
    tile = xxhash64("leaf", least("block", "partner"), greatest("block", "partner"))
    return (
        entries.join(broadcast_if_small(oversized, num_oversized), "leaf", "left")
        .filter(num_partners > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(*columns, "crowd", "block", "partner", tile.alias("tile"))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _find_similar_rows(
    batches: Batches,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    threshold: float,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each tile's matching rows (inner product >= threshold) and their adjacency matrix."""
    for _, tile_batches in runs(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        points = to_matrix(tile)
        block, partner, cluster = (
            tile[name].to_numpy() for name in ("block", "partner", "crowd")
        )
        is_similar = np.triu(points @ points.T >= threshold, 1)
        is_similar &= partner[:, None] == block
        is_similar &= (cluster[:, None] != cluster) | (cluster == _NO_CLUSTER)
        is_similar |= is_similar.T
        if len(matched := np.flatnonzero(is_similar.any(axis=1))):
            yield tile.take(matched), is_similar[np.ix_(matched, matched)]


def _filter_by_sketch(batches: Batches, max_hamming_distance: int) -> Batches:
    def unpack_signs(tile: pa.RecordBatch) -> np.ndarray:
        bits = np.unpackbits(from_string_array(tile["sketch"])[1]).reshape(
            len(tile), SKETCH_BITS
        )
        return 2 * bits.astype(np.float32) - 1

    for tile, _ in _find_similar_rows(
        batches, unpack_signs, SKETCH_BITS - 2 * max_hamming_distance
    ):
        yield tile.select(["node", "place"])


def _compare_vectors(batches: Batches, min_cosine: float) -> Batches:
    """Yield link counts and roots per tile, counting each pair only in its first shared leaf."""
    for tile, is_link in _find_similar_rows(
        batches, lambda tile: _normalise_vectors(tile["vector"]), min_cosine
    ):
        offsets, earlier_leaves = from_list_array(tile["earlier"])
        leaves, leaf_indices = np.unique(earlier_leaves, return_inverse=True)
        visited = np.zeros((len(tile), len(leaves)), np.float32)
        visited[offsets_to_row_indices(offsets), leaf_indices] = 1
        is_link &= visited @ visited.T == 0
        link_counts = is_link @ tile["copies"].to_numpy()
        roots = tile["node"].take(
            local_connected_components(len(tile), *np.nonzero(np.triu(is_link)))
        )
        matches = tile.select(["node", "content"]).append_column("n_links", link_counts)
        yield matches.append_column("root", roots).filter(link_counts > 0)
