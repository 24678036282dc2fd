import random

import numpy as np
import pytest

from histolake.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table

# Nonsense words used as placeholders for real insults.
INSULTS = ["blarghwit", "grimbledork", "snivelquax"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_prose(seed, 120).split()
    for _ in range(rng.randint(2, 5)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def scores(spark, model: ToxicityModel, texts: list) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_prose(n, 120))
        for n in range(240)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(240)]
    rows += [rows[0], (None, "no id"), (300, None), (301, "kako")]
    labels += [labels[0], (None, 1), (300, 0), (301, None), (999, 1)]
    return documents(spark, rows), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled) -> ToxicityModel:
    return fit_toxicity_model(*labelled)


def test_classifies_unseen_texts_and_scores_edge_cases_as_clean(spark, model):
    toxic = [generate_toxic_text(seed) for seed in range(500, 520)]
    clean = [
        *(generate_prose(seed, 120) for seed in range(500, 520)),
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
    ]
    actual = scores(spark, model, [*toxic, toxic[0].upper(), *clean])
    assert min(actual[:21]) > 0.7 and max(actual[21:]) < 0.3
    assert actual[20] == actual[0]


def test_detects_unseen_misspellings_via_shared_embeddings(spark, model):
    misspelled = [
        "blarghw1t blaarghwit",
        "grimbledorkk grimbled0rk",
        "snivelqu*x snivellquax",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [generate_toxic_text(seed, misspelled) for seed in range(10)],
            )
        )
        > 0.7
    )


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    assert (
        scores(
            spark, model, [f"{generate_prose(0, 100_000)} {generate_toxic_text(777)}"]
        )[0]
        > 0.7
    )


def test_bounded_training_sample_is_independent_of_partitioning(spark, labelled, model):
    docs_df, labels_df = labelled
    config = TrainingConfig(sample_bytes=25_000)
    model_a, model_b = (
        fit_toxicity_model(docs_df.repartition(n), labels_df, config) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)
    assert not np.array_equal(model_a.biases, model.biases)
    assert scores(spark, model_a, [generate_toxic_text(500)])[0] > 0.7


def test_empty_tables(spark, model):
    untrained = fit_toxicity_model(documents(spark, []), table(spark, [], LABEL_SCHEMA))
    assert scores(spark, untrained, ["any text", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []
