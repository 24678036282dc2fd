"""Tests for skew-handling operators, with limits lowered so that small inputs are split."""

from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from histolake.operators import ordered, tabulation
from histolake.operators.dedup import copies, deduplicate_by_key, row_digest
from histolake.operators.frames import TableTooLarge, collect_small, create_local_df
from histolake.operators.joins import salted_join
from histolake.operators.sampling import sample_uniformly
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows

# Half of the rows have the key 0.
SKEWED_ROWS = [
    (number, 0 if number % 2 else number % 7, number % 5) for number in range(400)
]


@pytest.fixture
def rows(spark):
    return create_local_df(
        spark, SKEWED_ROWS, "number bigint, key bigint, amount bigint"
    )


@pytest.mark.parametrize("rows_per_slice", [45, 1_000])
def test_running_totals_across_slice_boundaries(rows, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    expected = []
    for group in group_rows(reversed(SKEWED_ROWS), lambda row: row[1]).values():
        sums = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*row, running_total, sums[-1]) for row, running_total in zip(group, sums)
        ]
    actual = ordered.with_running_totals(
        rows, ["key"], [desc("number")], so_far="amount"
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows_per_slice", [45, 1_000])
def test_lag_across_slice_boundaries(rows, rows_per_slice):
    groups = group_rows(SKEWED_ROWS, lambda row: row[1]).values()
    expected = [
        (*row, prev[0]) for group in groups for prev, row in pairwise([(None,), *group])
    ]
    actual = ordered.with_lag(rows, "key", ["number"], col("number"), rows_per_slice)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("most_listed", [1, 2])
def test_crosstab_includes_all_cells_regardless_of_column_count(
    spark, monkeypatch, most_listed
):
    monkeypatch.setattr(tabulation, "MOST_LISTED_COLUMNS", most_listed)
    df = create_local_df(spark, ["ax", "ax", "ay", "by"], "line string, heading string")
    expected = [
        ("a", "x", 2, 3, 2),
        ("a", "y", 1, 3, 2),
        ("b", "x", 0, 1, 2),
        ("b", "y", 1, 1, 2),
    ]
    assert_same_rows(tabulation.compute_crosstab(df, "line", "heading"), expected)


def test_salted_join_spreads_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = create_local_df(
        session,
        [*SKEWED_ROWS, (400, None, 0)],
        "number bigint, key bigint, amount bigint",
    )
    names = {0: "hot", 3: "cold", 99: "unused", None: "nobody"}
    lookup_df = create_local_df(session, names.items(), "key bigint, name string")

    joined_df = salted_join(
        df, lookup_df, "key", ["number"], df.groupBy("key").count(), 30
    )
    actual = joined_df.select("number", "name", spark_partition_id()).collect()
    expected = [(number, names[key]) for number, key, _ in SKEWED_ROWS if key in names]
    assert_same_rows([row[:2] for row in actual], expected)
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 2


def test_deduplicate_by_key_keeps_first_row_and_counts_duplicates(spark):
    rows = [
        (2, "a", "late"),
        (1, "a", None),
        (3, None, "x"),
        (4, None, "x"),
        (4, None, "x"),
    ]
    df = create_local_df(spark, rows, "number int, key string, note string")
    deduplicated_df = deduplicate_by_key(df, "key", ["number"], copies())
    assert_same_rows(
        deduplicated_df, [(1, "a", None, 2), (3, None, "x", 1), (4, None, "x", 2)]
    )


def test_sample_has_requested_size_and_is_deterministic_despite_duplicates(spark):
    distinct_df = spark.range(500)
    duplicated_df = distinct_df.union(spark.range(20_000).select(lit(7))).repartition(3)
    sample = sample_uniformly(duplicated_df, "id", 50, seed=1).collect()
    assert len(set(sample)) == 50
    assert sample == sample_uniformly(distinct_df, "id", 50, seed=1).collect()


def test_row_digest_depends_on_values_not_schema_layout(spark):
    def compute_digests(rows, schema):
        df = create_local_df(spark, rows, schema)
        return [row[0] for row in df.select(row_digest(dict(df.dtypes))).collect()]

    digests = compute_digests(
        [(1, "x"), (None, "1"), (1, None), (1, "")], "a int, b string"
    )
    assert len(set(digests)) == 4
    assert (
        compute_digests([("x", None, 1.0)], "b string, c date, a double") == digests[:1]
    )


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), most_rows=5)) == 5
    with pytest.raises(TableTooLarge):
        collect_small(spark.range(6), most_rows=5)
