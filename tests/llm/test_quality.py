import math

import numpy as np
import pyarrow as pa
import pytest

from histolake.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_quality_model,
    fit_isotonic,
)
from histolake.llm.text_statistics import measure, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate prose degraded with pipe separators, uppercase exclamations or repeated words."""
    words = generate_prose(seed, num_words).split()
    repetitive_text = " ".join(
        word for word in words[: num_words // 6] for _ in range(6)
    )
    return [" | ".join(words), "!! ".join(words).upper(), repetitive_text][seed % 3]


def fitted(spark, rows: list[tuple]) -> QualityModel:
    train_df = table(spark, rows, "text string, quality int")
    return fit_quality_model(train_df, text_statistics("text"))


def scores(spark, model: QualityModel, texts: list) -> list[float]:
    df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(text_statistics("text"))
    )
    return [score for _, score in sorted(df.collect())]


def test_text_statistics_match_hand_computed_values():
    stats = measure(pa.array(["Go go go 42 | done.\nsame\nsame", " \n "]))
    assert {name: values[0] for name, values in stats.items()} == pytest.approx(
        {
            "log_words": math.log(9),
            "log_word_length": math.log(1 + 22 / 8),
            "log_words_per_line": math.log(1 + 8 / 3),
            "letter_share": 18 / 22,
            "capital_share": 1 / 22,
            "digit_share": 2 / 22,
            "punctuation_share": 1 / 22,
            "symbol_share": 1 / 22,
            "letterless_word_share": 2 / 8,
            "short_word_share": 5 / 8,
            "stutter_share": 2 / 8,
            "repeated_word_share": 2 / 8,
            "top_word_share": 1 / 8,
            "repeated_line_share": 1 / 3,
            "unfinished_line_share": 2 / 3,
        }
    )
    assert not any(values[1] for values in stats.values())


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 20_000))).of(points)[
        :, :-1
    ]
    kernel = np.exp(-0.5 * ((points[:, None] - points) ** 2).sum(axis=2))
    assert np.allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    knots, rates = fit_isotonic(
        np.arange(5.0), np.array([2, 1, 0, 3, 2]), np.array([0, 1, 0, 1, 2])
    )
    assert (knots.tolist(), rates.tolist()) == ([0, 1, 3, 4], [0, 0.5, 0.5, 1])


def test_model_separates_unseen_texts_by_quality_and_scores_edge_cases(spark):
    rows = [(generate_prose(n, 30 + 9 * n), 1) for n in range(90)]
    rows += [(generate_low_quality_text(n, 30 + 20 * n), 0) for n in range(45)]
    model = fitted(
        spark, [*rows, rows[0], (None, 0), ("unlabelled", None), ("mislabelled", 7)]
    )
    high_quality = [generate_prose(seed, seed) for seed in range(200, 220)]
    low_quality = [generate_low_quality_text(seed, seed) for seed in range(200, 220)]
    actual = scores(
        spark,
        model,
        [*high_quality, *low_quality, *EDGE_CASE_TEXTS, generate_prose(0, 100_000)],
    )
    assert min(actual[:20]) > 0.7 and max(actual[20:40]) < 0.3
    assert all(0 <= score <= 1 for score in actual) and actual[40] == actual[41]
    assert scores(spark, model, []) == []


@pytest.mark.parametrize(
    "rows, expected", [([], 0.5), ([("a", 1), ("c", 1)], 1), ([("a", 0)], 0)]
)
def test_empty_or_single_class_training_set_gives_constant_score(spark, rows, expected):
    assert scores(spark, fitted(spark, rows), ["any text", None]) == [
        expected,
        expected,
    ]
