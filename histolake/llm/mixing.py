"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

A source's target size consists of full passes over it plus a remainder. The remainder is filled by
documents whose hash is below a threshold. Histograms of size by source and hash bucket locate the
bucket containing the threshold, and only that bucket is subdivided. Documents are never sorted,
and sizes are partially aggregated within each task, however large the source.

A document's hash doesn't depend on the budget, so the samples for different budgets are nested:
a smaller mix is a subset of every larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from histolake.functions.columns import ColumnOrName, as_column, literal_array
from histolake.llm.words import WORD_PATTERN
from histolake.operators import joins
from histolake.operators.frames import stored, store_with_count
from histolake.operators.ordered import with_running_totals

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]
# Joins a DataFrame with ``source`` and ``hash`` to a lookup table with a few rows per source.
_SourceJoin = Callable[[DataFrame, DataFrame], DataFrame]

HASH_BITS = 60
# Each histogram divides a bucket into 2 ** BUCKET_BITS sub-buckets.
BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(as_column(text).cast("string"), lit(WORD_PATTERN))
    return coalesce(num_words, lit(0)).cast("bigint")


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weights:
    """Assign weights by source name. The key None matches the null source."""
    names = [name for name in weights if name is not None]
    values = literal_array((weights[name] for name in names), "double")
    mapped_weight = map_from_arrays(literal_array(names, "string"), values)[
        col("source")
    ]
    weight = when(isnull("source"), weights.get(None)).otherwise(mapped_weight)
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight, lit(otherwise))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_running_totals(
            sources, [], [asc_nulls_last("source")], place=lit(1)
        )
        weight = literal_array(cycle, "double")[
            ((col("place") - 1) % len(cycle)).cast("int")
        ]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float],
    max_passes: float,
    size: ColumnOrName,
    source: ColumnOrName = "source",
    key: ColumnOrName = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix for each budget.

    A budget is a multiple of the total corpus size. It is allocated to sources by weight, capped
    at ``max_passes`` times each source's size; the excess is redistributed to the other sources by
    weight. Returns one row per input row: the struct ``document`` (all input columns, nested to
    avoid name collisions), ``size``, ``source_size``, and the arrays ``targets`` (the source's
    target sizes) and ``copies``, with one entry per budget.

    Documents are never split, so a source misses its target by at most half a document. Rows with
    the same key (null included) and size count as one such document and get the same copy count.
    Null is a valid source, a null or negative size is treated as 0, and empty input returns no
    rows. The result depends on the seed, but not on partitioning or retries.
    """
    if not budgets or min(*budgets, max_passes) < 0:
        raise ValueError(
            "there must be a budget, and neither it nor most_passes may be negative"
        )
    hashed_df = documents.select(
        struct("*").alias("document"),
        as_column(source).cast("string").alias("source"),
        greatest(as_column(size).cast("bigint"), lit(0)).alias("size"),
        xxhash64(lit(seed), as_column(key)).alias("hash"),
    ).withColumn("hash", shiftrightunsigned(xxhash64("hash", "size"), 64 - HASH_BITS))
    doc_sizes = stored(hashed_df.drop("document"))
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, num_sources = store_with_count(weights(source_sizes))
    join_fn = _choose_source_join(doc_sizes, num_sources * len(budgets))
    thresholds = _find_hash_thresholds(
        doc_sizes, _targets(sources, budgets, max_passes), join_fn
    )
    rule_struct = struct("budget", "target", "passes", "threshold")
    rules = thresholds.groupBy("source", "source_size").agg(
        sort_array(collect_list(rule_struct)).alias("rules")
    )
    copies = transform(
        "rules", lambda rule: rule.passes + (col("hash") < rule.threshold).cast("int")
    )
    return join_fn(hashed_df, rules).select(
        "document",
        "size",
        "source_size",
        col("rules.target").alias("targets"),
        copies.alias("copies"),
    )


def apply_mix_plan(plan: DataFrame, budget_index: int = 0) -> DataFrame:
    """Return the original document rows, each repeated by its copy count for the given budget."""
    repeats = explode(array_repeat(lit(True), col("copies")[budget_index]))
    return plan.select("document", repeats).select("document.*")


def _targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the target, full ``passes`` and remainder (``missing``) per source and budget."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_passes)
    total_size = sources.agg(F.sum(size)).first()[0] or 0
    levels = [
        _solve_water_filling(sources, weight, cap, budget * total_size)
        for budget in budgets
    ]
    target = least(col("level") * weight, cap)
    passes = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    exploded_levels = posexplode(literal_array(levels, "double")).alias(
        "budget", "level"
    )
    return sources.select("*", exploded_levels).select(
        "source",
        "source_size",
        "budget",
        target.alias("target"),
        passes.alias("passes"),
        (target - passes * size).alias("missing"),
    )


def _solve_water_filling(
    sources: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Return the size per unit of weight that allocates the budget, subject to per-source caps."""
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_hash_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, join_fn: _SourceJoin
) -> DataFrame:
    """Add to each target the hash threshold whose sampled size is closest to its remainder."""
    search_state = targets.withColumns(
        {"threshold": lit(0).cast("bigint"), "is_open": col("missing") > 0}
    )
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        refined_state = _refine_thresholds(
            doc_sizes, search_state.filter("is_open"), shift, join_fn
        )
        search_state = stored(
            search_state.filter("NOT is_open").unionByName(refined_state)
        )
        if search_state.filter("is_open").isEmpty():
            break
    return search_state


def _refine_thresholds(
    doc_sizes: DataFrame, search_state: DataFrame, shift: int, join_fn: _SourceJoin
) -> DataFrame:
    """Advance each threshold from its bucket's start to the sub-bucket that fills the remainder.

    If that sub-bucket holds several hashes, the search continues. Otherwise it is included unless
    that would increase the distance from the target.
    """
    offset = col("hash") - col("threshold")
    histogram = (
        join_fn(doc_sizes, search_state)
        .filter((offset >= 0) & (offset < 1 << shift + BUCKET_BITS))
        .groupBy(
            *search_state.columns,
            shiftleft(shiftright("hash", shift), shift).alias("start")
        )
        .agg(
            F.sum("size").alias("own"),
            (F.min("hash") < F.max("hash")).alias("is_divisible"),
        )
    )
    running_total = F.sum("own").over(
        Window.partitionBy("source", "budget").orderBy("start")
    )
    remainder = col("missing")
    bucket_size = col("own")
    is_included = ~col("is_divisible") & (2 * remainder >= bucket_size)
    return (
        histogram.withColumn("missing", remainder - (running_total - bucket_size))
        .filter((remainder > 0) & (remainder <= bucket_size))
        .withColumn(
            "threshold", col("start") + when(is_included, 1 << shift).otherwise(0)
        )
        .withColumn("is_open", col("is_divisible"))
        .select(*search_state.columns)
    )


def _choose_source_join(doc_sizes: DataFrame, max_lookup_rows: int) -> _SourceJoin:
    """Choose a null-safe join on source for lookup tables of at most ``max_lookup_rows`` rows.

    Tables too large to broadcast use a salted join: the rows of a large source are salted by
    their hash, and its lookup rows are replicated to each salt bucket.
    """
    if max_lookup_rows <= joins.BROADCAST_ROWS:
        return lambda df, lookup_df: _join_on_source(df, broadcast(lookup_df))

    required_salts = least(
        ceil(count("*") / joins.ROWS_PER_SHARE), lit(joins.MAX_SALT_BUCKETS)
    )
    hot_keys = (
        doc_sizes.groupBy("source")
        .agg(required_salts.alias("shares"))
        .filter(col("shares") > 1)
    )
    hot_keys = broadcast(
        stored(hot_keys.sort(desc("shares")).limit(joins.MAX_HOT_KEYS))
    )
    num_salts = coalesce("shares", lit(1))

    def join_with_salt(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        salted_df = _join_on_source(df, hot_keys, how="left").withColumn(
            "share", col("hash") % num_salts
        )
        exploded_salts = explode(sequence(lit(0), num_salts - 1))
        replicated_df = _join_on_source(lookup_df, hot_keys, how="left").withColumn(
            "its_share", exploded_salts
        )
        joined_df = _join_on_source(
            salted_df, replicated_df.hint("merge"), col("share") == col("its_share")
        )
        return joined_df.drop("shares", "share", "its_share")

    return join_with_salt


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, *conditions: Column, how: str = "inner"
) -> DataFrame:
    right_df = lookup_df.withColumnRenamed("source", "its_source")
    return df.join(
        right_df, [equal_null("source", "its_source"), *conditions], how
    ).drop("its_source")
