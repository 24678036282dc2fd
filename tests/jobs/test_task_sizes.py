"""Test task sizes for the wide genomics table, using low limits so small inputs are split."""

import pytest
from pyspark.sql.functions import count, count_distinct, least, lit, spark_partition_id

from histolake.operators import dedup
from histolake.plans.genomics import geography
from histolake.plans.genomics.samples import Cohort


@pytest.fixture
def samples(spark):
    """Return 2,000 synthetic samples: half in one lab batch, the rest in 100 batches of ten."""
    return spark.range(2_000, numPartitions=1).selectExpr(
        "id AS sample_id",
        "'a' AS country",
        "'b' AS population",
        "'c' AS molecular_subtype",
        "if(id < 1000, 'pool', string(id % 100)) AS batch",
        "double(id) AS gene_expr",
    )


def get_max_per_task(df, agg_expr):
    per_task_df = (
        df.withColumn("task", spark_partition_id()).groupBy("task").agg(agg_expr)
    )
    return max(value for _, value in per_task_df.collect())


def test_bias_screen_bounds_batches_and_rows_per_task(
    spark, samples, tmp_path, monkeypatch
):
    captured_dfs = []
    original_summarise = geography.summarise

    def summarise_spy(values, by):
        captured_dfs.append(values.filter("factor = 'batch'"))
        return original_summarise(values, by)

    monkeypatch.setattr(geography, "SAMPLES_PER_TASK", 200)
    monkeypatch.setattr(geography, "summarise", summarise_spy)
    samples.write.parquet(str(tmp_path / "genomics_raw.parquet"))
    bias_df = geography.genomics_bias_screen(spark, str(tmp_path))
    assert bias_df.filter("factor = 'batch'").select("n", "group_count").collect() == [
        (2_000, 101)
    ]
    assert get_max_per_task(captured_dfs[0], count_distinct("group")) <= 30
    assert get_max_per_task(captured_dfs[0], count("*")) <= 300


def test_dedup_bounds_rows_per_task(samples, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 400)
    deduplicated_df = Cohort.of_raw(samples.union(samples)).select("features")
    assert sorted(deduplicated_df.collect()) == [(i, [i]) for i in range(2_000)]
    assert get_max_per_task(deduplicated_df, count("*")) <= 300


def test_dedup_spreads_skewed_key_across_tasks(samples, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 200)
    skewed_df = samples.select(least("sample_id", lit(999)).alias("sample_id"))
    repartitioned_df = dedup.repartition_for_dedup(skewed_df, ["sample_id"])
    assert get_max_per_task(repartitioned_df, count("*")) <= 200
    counts_by_id = dict(dedup.distinct_rows(repartitioned_df, ["sample_id"]).collect())
    assert counts_by_id == dict.fromkeys(range(999), 1) | {999: 1_001}
