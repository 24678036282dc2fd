"""Exact maximum inner product search using branch and bound over one ball tree per shard.

Vectors are partitioned into shards of bounded size. Each query searches one shard first, then the
rest in progressively larger waves. Its current k-th best score serves as a lower bound for pruning
tree nodes, so a wave returns roughly the same number of hits regardless of how many shards it
covers. Queries are streamed through each shard in blocks, so neither side has to be broadcast or
fit in a single task.
"""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import from_list_array
from histolake.llm.tasks import Batches, runs
from histolake.operators.frames import stored

SHARD_ROWS = 32_768
LEAF_ROWS = 256
QUERIES_PER_BLOCK = 2_048
# Each wave multiplies the total number of shards searched per query by this factor.
WAVE_GROWTH = 32

_MIN_SCORE = np.iinfo(np.int64).min
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Relative margin added to bounds to cover floating-point error.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: ColumnOrName = "vec_id",
    vector_column: ColumnOrName = "vector",
    exclude_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    leaf_rows: int = LEAF_ROWS,
    wave_growth: int = WAVE_GROWTH,
) -> DataFrame:
    """Return up to ``k`` top vectors per query by inner product: (query_id, rank, vec_id, score).

    Both inputs hold integer arrays, so scores are exact; ties go to the smaller id. With
    ``exclude_own``, a query never matches its own id. Rows with a null id, vector or element are
    dropped, and shorter vectors are zero-padded. Duplicate vectors are returned once per row. If
    queries share an id, only the minimum array is searched. The result is empty if either input is
    empty. Other columns are ignored. Raises an error if scores could overflow 64 bits.
    """
    if min(k, shard_rows, leaf_rows) < 1 or wave_growth < 2:
        raise ValueError(
            "k and the sizes of shards and leaves must be positive, and waves grow"
        )
    vector_df = _select_valid_vectors(vectors, id_column, vector_column).withColumn(
        "is_query", lit(False)
    )
    query_df = _select_valid_vectors(queries, id_column, vector_column).withColumn(
        "is_query", lit(True)
    )
    num_vectors, array_type = _count_and_narrowest_type(vector_df.union(query_df))
    num_shards = max(
        math.ceil(num_vectors / shard_rows),
        vector_df.sparkSession.sparkContext.defaultParallelism,
    )
    base_shard = pmod(xxhash64("id", "vector"), lit(num_shards))
    min_score = lit(_MIN_SCORE)
    indexed = vector_df.withColumn("vector", col("vector").cast(array_type))
    indexed = indexed.withColumns({"shard": base_shard, "floor": min_score})
    query_df = query_df.groupBy("id", "is_query").agg(
        F.min("vector").cast(array_type).alias("vector")
    )

    def search_wave(wave_queries: DataFrame, shard_offsets: range) -> DataFrame:
        """Search the shards at the given offsets from each query's base shard."""
        offset = explode(sequence(lit(shard_offsets[0]), lit(shard_offsets[-1])))
        probes = wave_queries.withColumn("step", offset)
        probes = probes.withColumn(
            "shard", (base_shard + col("step")) % num_shards
        ).drop("step")
        return (
            indexed.unionByName(probes)
            .repartition(num_shards, "shard")
            .sortWithinPartitions("shard", "is_query")
            .mapInArrow(
                lambda batches: _search_shards(batches, k, exclude_own, leaf_rows),
                _HIT_SCHEMA,
            )
        )

    top_k = _rank_top_k(
        search_wave(query_df.withColumn("floor", min_score), range(1)), k
    )
    for shard_offsets in _remaining_shard_ranges(num_shards, wave_growth):
        top_k = stored(top_k)
        thresholds = (
            top_k.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("id", "floor")
        )
        wave_queries = query_df.join(thresholds.hint("merge"), "id", "left")
        hits = search_wave(
            wave_queries.withColumn("floor", coalesce("floor", min_score)),
            shard_offsets,
        )
        top_k = _rank_top_k(top_k.drop("rank").union(hits), k)
    return top_k


class Ball:
    """A ball tree node whose vectors all lie within ``radius`` of ``centre``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        points = vectors.astype(np.float64)
        self.centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self.centre, axis=1)
        self.radius = distances.max()
        self.longest = np.linalg.norm(points, axis=1).max()
        self.children = []
        if len(ids) <= leaf_rows:
            self.ids, self.vectors = ids, vectors
            return
        # A median split between two distant pivots terminates even if all vectors are equal.
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        for indices in np.array_split(np.argsort(points @ (pivot_a - pivot_b)), 2):
            self.children.append(Ball(ids[indices], vectors[indices], leaf_rows))

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score against the vectors in this node."""
        bounds = np.minimum(
            queries @ self.centre + norms * self.radius, norms * self.longest
        )
        return bounds + _TOLERANCE * norms * self.longest


def search_tree(
    root: Ball,
    queries: np.ndarray,
    thresholds: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find each query's top ``k`` hits that meet its score threshold.

    Returns the ids, the scores and the number of scores computed. Nodes are visited best-first by
    upper bound, and pruned for queries whose current k-th score they cannot reach. Unfilled result
    slots hold the minimum int64 score.
    """
    points = queries.astype(np.float64)
    norms = np.linalg.norm(points, axis=1)
    max_score = norms.max() * root.longest * (1 + _TOLERANCE)
    if max_score >= 2**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    exact_queries = points if max_score < 2**53 else queries
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), _MIN_SCORE)
    thresholds = thresholds.copy()
    num_scored = 0
    tiebreaker = itertools.count()
    heap = [
        (
            0.0,
            next(tiebreaker),
            root,
            np.arange(len(queries)),
            root.upper_bounds(points, norms),
        )
    ]
    while heap:
        *_, ball, active, bounds = heapq.heappop(heap)
        active = active[bounds >= thresholds[active]]
        if not len(active):
            continue
        for child in ball.children:
            bounds = child.upper_bounds(points[active], norms[active])
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
            )
        if ball.children:
            continue
        leaf_scores = (
            exact_queries[active] @ ball.vectors.astype(exact_queries.dtype).T
        ).astype(np.int64)
        num_scored += leaf_scores.size
        if exclude_ids is not None:
            leaf_scores[exclude_ids[active, None] == ball.ids] = _MIN_SCORE
        rows, columns = np.nonzero(leaf_scores >= thresholds[active, None])
        _merge_top_k(
            ids, scores, active[rows], ball.ids[columns], leaf_scores[rows, columns]
        )
        thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
    return ids, scores, num_scored


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    query_indices: np.ndarray,
    new_ids: np.ndarray,
    new_scores: np.ndarray,
) -> None:
    """Merge new hits in place into the rows of ``ids`` and ``scores`` at ``query_indices``."""
    k = ids.shape[1]
    updated_rows = np.unique(query_indices)
    all_rows = np.concatenate([np.repeat(updated_rows, k), query_indices])
    all_ids = np.concatenate([ids[updated_rows].ravel(), new_ids])
    all_scores = np.concatenate([scores[updated_rows].ravel(), new_scores])
    order = np.lexsort((all_ids, ~all_scores, all_rows))
    top_k = order[
        np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
    ]
    ids[updated_rows], scores[updated_rows] = all_ids[top_k], all_scores[top_k]


def _select_valid_vectors(
    df: DataFrame, id_column: ColumnOrName, vector_column: ColumnOrName
) -> DataFrame:
    vectors = df.select(
        as_column(id_column).cast("bigint").alias("id"),
        as_column(vector_column).cast("array<bigint>").alias("vector"),
    )
    return vectors.filter(isnotnull("id") & forall("vector", isnotnull))


def _count_and_narrowest_type(df: DataFrame) -> tuple[int, str]:
    """Return the number of non-query rows and the narrowest array type that fits all rows."""
    count, *extremes = df.agg(
        count_if(~col("is_query")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    ).first()
    min_value, max_value = (extreme or 0 for extreme in extremes)
    required_bits = max(~min_value, max_value, 0).bit_length() + 1
    return count, next(
        f"array<{name}>"
        for name, bits in _INTEGER_BITS.items()
        if bits >= required_bits
    )


def _remaining_shard_ranges(num_shards: int, growth: int) -> Iterator[range]:
    num_searched = 1
    while num_searched < num_shards:
        yield range(num_searched, min(num_searched * growth, num_shards))
        num_searched *= growth


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shards(
    batches: Batches, k: int, exclude_own: bool, leaf_rows: int
) -> Batches:
    for _, shard in runs(batches, "shard"):
        root = None
        for is_query, group_batches in runs(shard, "is_query"):
            if not is_query:
                rows = pa.concat_batches(list(group_batches))
                root = Ball(
                    rows["id"].to_numpy(), _to_padded_matrix(rows["vector"]), leaf_rows
                )
            elif root:
                yield from _search_query_batches(root, group_batches, k, exclude_own)


def _search_query_batches(
    root: Ball, batches: Iterable[pa.RecordBatch], k: int, exclude_own: bool
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), QUERIES_PER_BLOCK):
            block = batch[start : start + QUERIES_PER_BLOCK]
            query_ids = block["id"].to_numpy()
            queries = _to_padded_matrix(block["vector"], len(root.centre))
            thresholds = block["floor"].to_numpy()
            ids, scores, _ = search_tree(
                root, queries, thresholds, k, query_ids if exclude_own else None
            )
            hits = np.nonzero(scores != _MIN_SCORE)
            columns = [query_ids[hits[0]], ids[hits], scores[hits]]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: maximum length)."""
    offsets, values = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
