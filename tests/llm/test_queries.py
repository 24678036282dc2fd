"""Tests for the LLM queries and the corpus pipeline on generated and empty tables."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from histolake.llm import queries
from histolake.operators.frames import stored
from histolake.plans.sql_statements import sql_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_duplicate_groups,
    replace_random_words,
    compute_ngram_scores,
    generate_prose,
    public_encoding,
    table,
    tokenize,
)
from tests.support.compare import assert_same_rows, assert_same_table, run_sql


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def corpus(data_dir) -> dict[int, dict]:
    """Return the documents joined with their labels, keyed by doc_id in ascending order."""
    docs = pq.read_table(f"{data_dir}/documents.parquet")
    labelled = docs.join(pq.read_table(f"{data_dir}/labels.parquet"), "doc_id").sort_by(
        "doc_id"
    )
    return {row["doc_id"]: row for row in labelled.to_pylist()}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
    ],
)
def test_query_matches_sql(spark, data_dir, query):
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(sql_statement(query), data_dir)
    )


def test_packed_token_ids(spark, data_dir, corpus):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER_FILE))
    expected, offset = [], 0
    for doc_id, row in corpus.items():
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        offset += len(ids)
    assert_same_rows(queries.packed_token_ids(spark, data_dir), expected)


def test_byte_bpe_round_trip(spark, data_dir, corpus):
    expected = []
    for doc_id, row in corpus.items():
        ids = public_encoding().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)


def test_ngram_scores_beat_unigram_baseline_on_held_out_texts(spark, data_dir, corpus):
    actual = queries.ngram_scores(spark, data_dir).collect()
    rows = [
        (doc_id, row["text"], assign_fold(doc_id, 5) != 1)
        for doc_id, row in corpus.items()
    ]
    expected = [
        (doc_id, not is_train, *rest)
        for doc_id, is_train, *rest in compute_ngram_scores(rows)
    ]
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    scores = [row.score for row in sorted(actual)]
    assert scores == pytest.approx([row[-1] for row in expected], rel=0.01)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize(
    "query, fold, folds, predicted, truth, floor",
    [
        (queries.document_languages, 0, 5, "lang_pred", "lang", 0.98),
        (queries.quality_scores, 0, 5, "predicted", "quality", 0.95),
        (queries.toxicity_scores, 1, 3, "predicted", "toxic", 0.95),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, corpus, query, fold, folds, predicted, truth, floor
):
    actual = query(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == list(corpus)
    assert all(
        row.held_out == (assign_fold(row.doc_id, folds) == fold) for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    pairs = [
        (row[predicted], corpus[row.doc_id][truth]) for row in actual if row.held_out
    ]
    assert (
        np.mean([pred == label for pred, label in pairs if label is not None]) >= floor
    )


def test_source_mix(spark, data_dir, corpus):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    source_stats = {}
    for row in queries.source_mix(spark, data_dir).collect():
        source = corpus[row.doc_id]["source"]
        assert row.size == len(tokenize(corpus[row.doc_id]["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source], source_stats[source] = (
            max(max_doc_sizes[source], row.size),
            row,
        )
    assert sum(row.target for row in source_stats.values()) == pytest.approx(
        1.5 * sizes.total()
    )
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    scale = max(row.target / weights[source] for source, row in source_stats.items())
    for source, row in source_stats.items():
        assert row.source_size == sizes[source]
        assert row.target == pytest.approx(
            min(scale * weights[source], 2 * sizes[source])
        )
        assert abs(sampled_sizes[source] - row.target) <= max_doc_sizes[source] / 2


def test_pipeline_filters_toxic_texts_deduplicates_and_tokenizes(
    spark, data_dir, corpus
):
    actual = corpus_pipeline.run(spark, data_dir).collect()
    doc_counts = Counter(row.doc_id for row in actual)
    assert set(doc_counts.values()) == {1, 2} and len(doc_counts) > 0.6 * len(corpus)
    toxic_ids = {doc_id for doc_id, row in corpus.items() if row["toxic"]}
    assert len(toxic_ids & doc_counts.keys()) < 0.1 * len(toxic_ids)
    assert all(
        is_kept
        for *_, is_kept in find_duplicate_groups(
            [(doc_id, corpus[doc_id]["text"]) for doc_id in doc_counts]
        )
    )
    for row in actual:
        assert row.ids == public_encoding().encode_ordinary(corpus[row.doc_id]["text"])
        assert row.is_lossless and row.n_tokens == len(row.ids)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    texts = [
        generate_prose(n, 100) + " blarghwit" * 3 * (n % 4 == 0) for n in range(80)
    ]
    rows = [(n, text, "ka", "web") for n, text in enumerate(texts)]
    rows += [(100 + n, text, None, "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[1], (200, replace_random_words(texts[2], 1, 0), "ka", "web")]
    rows += [
        (201, generate_prose(201, 50_000), None, None),
        (None, generate_prose(202, 50), "ka", "web"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(60)] + [(None, 1), (61, None)]
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    clean_ids = [n for n in range(80) if n % 4]
    mixed_ids = [*clean_ids, *clean_ids, 201, None, None]
    expected = [
        [*range(80), 1, 200, 201, None],
        [*clean_ids, 1, 200, 201, None],
        [*clean_ids, 201, None],
    ]
    docs_df = input_df = table(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    for (name, stage), doc_ids in zip(
        corpus_pipeline.STAGES, [*expected, mixed_ids, mixed_ids]
    ):
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        assert Counter(row.doc_id for row in docs_df.collect()) == Counter(
            doc_ids
        ), name


def test_pipeline_on_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
