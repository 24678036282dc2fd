import numpy as np
import pytest
from pyspark.sql.functions import col

from histolake.llm import block_sums
from histolake.llm.automaton import (
    END,
    BackoffAutomaton,
    NgramCounts,
    build_ngram_levels,
)
from histolake.llm.language_model import NgramSettings, score_with_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    compute_ngram_scores,
    generate_prose,
    table,
)
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id bigint, text string, learn boolean"


@pytest.mark.parametrize(
    "order, least_count, receivers", [(2, 1, 3), (3, 2, 2), (4, 3, 100)]
)
def test_distributed_scores_match_reference_implementation(
    spark, order, least_count, receivers
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n % 40, 60) for n in range(60)),
    ]
    rows = [
        (n, text, [True, True, False, True, None][n % 5])
        for n, text in enumerate(texts)
    ]
    rows += [(None, "ka ko ri", True), rows[-4], rows[-4]]
    small_block_settings = NgramSettings(
        order, 0.75, least_count, 1e-12, 3_000, 4_000, receivers
    )
    scores_df = score_with_ngrams(
        table(spark, rows, SCHEMA), col("learn"), small_block_settings
    )
    assert_same_rows(scores_df, compute_ngram_scores(rows, order, least_count))


def test_scores_match_hand_computed_values(spark):
    rows = [(1, "A b", True), (2, "a B", True), (3, "a c", False)]
    scores_df = score_with_ngrams(table(spark, rows, SCHEMA), col("learn")).filter(
        "doc_id = 3"
    )
    p_known = 2.5 / 8
    p_unknown = 0.5 / 8
    arc_weight = 1.25 / 2
    backoff = 0.75 / 2
    p_unigram = p_known * p_unknown * p_known
    p_ngram = (
        (arc_weight + backoff * p_known) * (backoff * backoff * p_unknown) * p_known
    )
    assert_same_rows(
        scores_df, [(3, False, 3, 2, 6, *np.log10([p_unigram, p_ngram]).tolist())]
    )


@pytest.mark.parametrize("rows", [[], [(1, "never learned", False), (2, None, None)]])
def test_empty_training_set(spark, rows):
    scores_df = score_with_ngrams(table(spark, rows, SCHEMA), col("learn"))
    assert_same_rows(scores_df, compute_ngram_scores(rows))
    assert spark.catalog.listTables() == []


def test_scoring_plan_uses_bucketed_scan_and_single_shuffle(spark):
    scores_df = score_with_ngrams(
        table(spark, [(1, "a b", True)], SCHEMA), col("learn")
    )
    physical_plan = scores_df._jdf.queryExecution().executedPlan().toString()
    assert physical_plan.count("Exchange") == 1 and "Bucketed: true" in physical_plan


def test_state_probabilities_sum_to_one_and_vectorized_scores_match_sequential():
    tokens = np.append(np.random.default_rng(0).integers(0, 7, 700), END).astype(
        np.int32
    )
    levels = build_ngram_levels(tokens, np.ones(len(tokens), bool), 4)
    counts = []
    for level, next_level in zip(levels, levels[1:]):
        frequent, arcs = np.flatnonzero(level.counts >= 2), next_level.counts * (
            next_level.counts >= 2
        )
        totals = (
            np.bincount(next_level.contexts, x, len(level.words))
            for x in (arcs > 0, arcs)
        )
        counts.append(
            NgramCounts(
                frequent, level.counts[frequent], *(x[frequent] for x in totals)
            )
        )
    automaton = BackoffAutomaton(
        levels[:3], counts, levels[0].counts / len(tokens), 0.75
    )
    state, log_probs = np.array([automaton.start]), []
    for token in tokens:
        assert (
            10 ** automaton.step(state.repeat(7), np.arange(7))[1]
        ).sum() == pytest.approx(1)
        state, log_prob = automaton.step(state, np.array([token]))
        log_probs.extend(log_prob)
    assert automaton.log_probabilities(tokens).tolist() == log_probs


def test_fallback_sort_builds_same_ngrams_as_packed_sort(monkeypatch):
    tokens = np.append(np.random.default_rng(0).integers(0, 7, 700), END).astype(
        np.int32
    )
    packed_levels = build_ngram_levels(tokens, tokens != 3, 3)
    monkeypatch.setattr("histolake.llm.automaton._PACKED_BITS", 0)
    assert all(
        map(np.array_equal, build_ngram_levels(tokens, tokens != 3, 3), packed_levels)
    )


def test_packed_columns_round_trip():
    columns = [
        np.array(x, np.uint64) for x in ([0, 0, 0], [1, 2**64 - 1, 256], [255, 3, 9])
    ]
    assert np.array_equal(
        block_sums.unpack_columns(block_sums.pack_columns(columns)), columns
    )
