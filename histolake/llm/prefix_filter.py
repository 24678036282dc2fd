"""Exact prefix filtering to find missing edges between components of similar shingle sets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    floor,
    least,
    xxhash64,
)

from histolake.llm.shingles import PARITY_COLUMNS, parity_bits
from histolake.operators.frames import stored, store_with_count
from histolake.operators.joins import join_key_counts, salted_join


def find_cross_component_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (doc_id, other, room) covering every edge between components.

    ``members`` has doc_id, component and shingles; an edge requires a Jaccard similarity of at
    least ``percent``. Matching runs by component first, then by document, so pairs within a
    component are never enumerated. A pair is kept only if ``room``, the slack in the similarity
    bound given by its parity bits, is non-negative.
    """
    probes = stored(_build_prefix_probes(members, percent))
    # In a matching pair, the smaller set's reach (maximum match size) is at least its own size.
    prefix_index = probes.filter(col("reach") >= col("size"))
    prefix_index = prefix_index.toDF(
        "shingle", "other", *(f"its_{name}" for name in probes.columns[2:])
    )
    groups = prefix_index.groupBy("shingle", "its_component").agg(
        F.min("its_size").alias("its_size"),
        F.max("its_reach").alias("its_reach"),
        (F.count("*") > 1).alias("has_several"),
        *(first(f"its_{name}").alias(f"its_{name}") for name in PARITY_COLUMNS),
    )
    size = col("size")
    other_size = col("its_size")
    hamming_distance = expr(
        " + ".join(f"bit_count({name} ^ its_{name})" for name in PARITY_COLUMNS)
    )
    slack = (100 - percent) * (size + other_size) - (100 + percent) * hamming_distance
    is_eligible = (
        (col("component") != col("its_component"))
        & (other_size <= least(size, "reach"))
        & (size <= col("its_reach"))
    )
    group_matches = salted_join(
        probes, groups, "shingle", ["doc_id"], probes.groupBy("shingle").count()
    )
    group_candidates = group_matches.filter(
        is_eligible & (col("has_several") | (slack >= 0))
    )

    group_key = xxhash64("shingle", "its_component").alias("group")
    group_probes = group_candidates.select(group_key, *probes.columns[1:])
    group_sizes = prefix_index.groupBy(group_key).count()
    pairs = salted_join(
        prefix_index.select(group_key, "*"),
        group_probes,
        "group",
        ["other"],
        group_sizes,
    )
    return pairs.filter(is_eligible & (slack >= 0)).select(
        "doc_id", "other", slack.alias("room")
    )


def _build_prefix_probes(members: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles, with the maximum size of a set that can match at each.

    Only shingles found in multiple components are considered, ordered rarest first. Starting at
    their first shared shingle, both sets must have enough shingles left for the overlap their
    sizes require. ``reach`` is the maximum size of the other set for which this holds.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    postings = members.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    shared_shingles, count = store_with_count(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("count"),
            (F.min("component") < F.max("component")).alias("spans"),
        )
        .filter("spans")
        .drop("spans")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    suffix_length = dense_rank().over(frequency_window).cast("bigint")
    parities = members.select("doc_id", parity_bits("shingles").alias("parity"))
    return (
        join_key_counts(postings, shared_shingles, count, "shingle", ["doc_id"])
        .withColumn(
            "reach", floor(suffix_length * (100 + percent) / percent) - col("size")
        )
        .filter(100 * col("reach") >= percent * col("size"))
        .join(parities.hint("merge"), "doc_id")
        .select("shingle", "doc_id", "component", "size", "reach", "parity.*")
    )
