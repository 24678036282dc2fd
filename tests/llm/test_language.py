import random

import numpy as np
import pyarrow as pa
import pytest

from histolake.llm.language import NUM_HASHES, LanguageFilters, fit_language_filters
from histolake.operators.frames import TableTooLarge
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    table,
)

SCHEMA = "lang string, text string"


def detect_languages(
    spark, filters: LanguageFilters, texts: list
) -> list[tuple[str, float]]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", filters.identify("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rows = [
        (lang, generate_prose(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    rows += [rows[0], (None, "qqq www"), ("ka", None), ("digits", "123 456")]
    return fit_language_filters(table(spark, rows, SCHEMA))


def test_detects_language_of_unseen_texts_regardless_of_length_and_case(spark, filters):
    cases = [
        (lang, generate_prose(99, size, lang))
        for lang in SYLLABLES
        for size in (2, 30, 50_000)
    ]
    cases.append(("zh", generate_prose(98, 30, "zh").upper()))
    cases.append(
        ("vo", generate_prose(97, 3_000, "ka") + generate_prose(97, 9_000, "vo"))
    )
    predictions = detect_languages(spark, filters, [text for _, text in cases])
    assert filters.languages == ("ka", "vo", "zh")
    assert [lang for lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.7 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, detect_languages(spark, filters, EDGE_CASE_TEXTS)
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and score < 0.25)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    letters = "abcdefghijk"
    rows = [(letter, f"{letter * 3} {letter * 5}") for letter in letters] + [
        ("twin", "kkk kkkkk")
    ]
    model = fit_language_filters(table(spark, rows, SCHEMA))
    assert model.masks.shape[0] == 2
    assert detect_languages(spark, model, [c * 3 for c in letters]) == [
        (c, 1) for c in letters
    ]


def test_foreign_quotations_are_excluded_from_language_filter(spark):
    rows = [("ka", generate_prose(0, 2_000) + " жило" * 20), ("zh", "жило " * 500)]
    model = fit_language_filters(table(spark, rows, SCHEMA))
    assert detect_languages(spark, model, ["жило"]) == [("zh", 1)]


def test_score_corrects_for_false_positives_in_saturated_filter():
    bits = np.random.default_rng(0).random(1 << 16) < 0.8
    model = LanguageFilters(
        ("xx",), bits[None].astype(np.uint8), np.array([0.8**NUM_HASHES]), (3, 4)
    )
    text = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=50_000))
    assert model.decide(pa.array([text]))[0]["score"].as_py() < 0.03


def test_small_filter_has_bounded_false_positive_rate(spark):
    rows = [("ka", generate_prose(seed, 500)) for seed in range(5)]
    model = fit_language_filters(table(spark, rows, SCHEMA), slots=1_024)
    assert 0.01 < model.false_positive_rates[0] < 0.04


def test_empty_tables(spark, filters):
    untrained_model = fit_language_filters(table(spark, [], SCHEMA))
    assert detect_languages(spark, untrained_model, ["kako", None]) == [
        ("und", 0),
        ("und", 0),
    ]
    assert detect_languages(spark, filters, []) == []


def test_raises_when_filters_are_too_large_to_broadcast(spark):
    train_df = table(
        spark, [(lang, generate_prose(0, 9, lang)) for lang in SYLLABLES], SCHEMA
    )
    with pytest.raises(TableTooLarge):
        fit_language_filters(train_df, slots=1 << 29)
