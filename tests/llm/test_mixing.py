import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from histolake.llm.mixing import (
    apply_mix_plan,
    named_weights,
    plan_mix,
    cyclic_weights,
    word_count,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table, tokenize
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id bigint, source string, words bigint"


def test_word_count_matches_reference_tokenizer(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    result_df = documents(spark, enumerate(texts)).select("doc_id", word_count("text"))
    assert_same_rows(
        result_df, [(n, len(tokenize(text))) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"], indirect=True)
def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, joins):
    sizes = {"B": 10, "a": 140, "～": 400, "😀": 350, None: 300}
    rows = [(n, source, size) for n, (source, size) in enumerate(sizes.items())]
    plan_df = plan_mix(
        table(spark, rows, SCHEMA), cyclic_weights([5, 2, 1]), [1.25, 9], 2, "words"
    )
    expected_targets = {"B": 20, "a": 280, "～": 500 / 3, "😀": 700, None: 1_000 / 3}
    actual = plan_df.select("document.source", "targets", "copies").collect()
    for source, (target, max_target), copies in actual:
        assert (target, max_target) == pytest.approx(
            (expected_targets[source], 2 * sizes[source])
        )
        assert copies == [round(target / sizes[source]), 2]


def test_nested_budgets_are_met_within_half_a_document_for_any_partitioning(spark):
    df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "string(least(id % 6, 3)) AS source",
        "pmod(hash(id), 41) AS words",
    )
    weights = named_weights({"0": 3, "1": 0, "3": 2}, otherwise=1)
    plans = [
        plan_mix(df.repartition(n), weights, [0.1, 0.5, 1.2], 2.5, "words")
        for n in (1, 7)
    ]
    assert plans[0].exceptAll(plans[1]).isEmpty()
    assert (
        plans[0]
        .filter("copies != sort_array(copies) OR array_max(copies) > 3")
        .isEmpty()
    )
    for budget_idx, fraction in enumerate([0.1, 0.5, 1.2]):
        targets_df = plans[0].select("document.source", col("targets")[budget_idx])
        targets = dict(targets_df.distinct().collect())
        actual = dict(
            apply_mix_plan(plans[0], budget_idx)
            .groupBy("source")
            .sum("words")
            .collect()
        )
        assert sum(targets.values()) == pytest.approx(
            fraction * df.agg(F.sum("words")).first()[0]
        )
        assert "1" not in actual and all(
            abs(actual[src] - targets[src]) <= 20 for src in "023"
        )


def test_skewed_sources_are_salted_when_broadcast_limit_is_exceeded(spark, monkeypatch):
    source_expr = (
        "CASE id % 3 WHEN 0 THEN 'web' WHEN 1 THEN string(id % 100) END AS source"
    )
    df = spark.range(900).selectExpr(
        "id AS doc_id", source_expr, "pmod(hash(id), 41) AS words"
    )

    def build_mix():
        return apply_mix_plan(
            plan_mix(df, named_weights({None: 60}, 1), [1], 2, "words")
        )

    expected = build_mix().collect()
    monkeypatch.setattr("histolake.operators.joins.BROADCAST_ROWS", 10)
    monkeypatch.setattr("histolake.operators.joins.ROWS_PER_SHARE", 50)
    mixed_df = build_mix()
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "SortMergeJoin" in line and "share" in line
        for line in physical_plan.splitlines()
    )
    assert "Python" not in physical_plan and "Arrow" not in physical_plan
    assert_same_rows(mixed_df, expected)


def test_mixing_edge_case_rows_preserves_schema_without_python_udfs(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, None, 4),
        (4, "b", -2),
    ]
    input_df = table(spark, rows, SCHEMA)
    mixed_df = apply_mix_plan(
        plan_mix(input_df, named_weights({None: 1}, 1), [2], 2, "words")
    )
    assert mixed_df.dtypes == input_df.dtypes
    assert_same_rows(mixed_df.select("doc_id", "source", "words"), rows[:5] * 2)
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in physical_plan for node in ("Python", "Arrow", "SortMergeJoin")
    )


def test_empty_table(spark):
    assert (
        plan_mix(table(spark, [], SCHEMA), cyclic_weights([1]), [1], 2, "words").count()
        == 0
    )
