"""Toxicity classifier: a linear softmax over mean-pooled subword embeddings.

Each word is a bag of character n-grams hashed to rows of an embedding table, so an unseen
misspelling shares most of its vectors with the known word. A passage is represented by the mean of
its n-gram embeddings and classified by a linear softmax. A document's score is its maximum passage
score, so toxic content isn't diluted by a long, otherwise clean text.

The embeddings and softmax are trained jointly in numpy on a bounded sample of whole documents.
"""

import pickle
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import lengths_to_offsets, offsets_to_row_indices, spans
from histolake.llm.tasks import (
    ROW_BYTES,
    id_and_text,
    apply_text_udf,
    worker_singleton,
    chunk_by_size,
    release_memory,
)
from histolake.llm.words import Words, character_ngrams, split_words
from histolake.operators.frames import stored

SUBWORD_SIZES = (3, 4, 5, 6)
NUM_BUCKETS = 1 << 22
# Passage length in words. Consecutive passages overlap by half.
PASSAGE_WORDS = 200
# Bags are zero-padded to this size so a single n-gram can't get a short text classified as toxic.
MIN_BAG_SIZE = 1_000
# An n-gram's evidence score is its log odds ratio minus this many standard errors.
STANDARD_ERRORS = 2.0

# Chunk size for n-gram expansion, in bytes or words.
_CHUNK_SIZE = 1 << 16
# A two-class softmax depends only on the difference between the logits.
_MARGIN = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters."""

    sample_bytes: int = 6 << 20
    """Maximum bytes of text sampled from each of the two classes."""
    vocabulary: int = 8_192
    """Maximum number of n-grams to embed, ranked by association with toxicity. Others stay 0."""
    dimensions: int = 16
    epochs: int = 120
    learning_rate: float = 0.05
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model parameters, bounded in size by ``TrainingConfig``."""

    buckets: np.ndarray
    """The hash bucket of each embedding row."""
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that each full text is toxic, using no other columns.

        A text that is null or has no known n-grams gets the score of the zero vector.
        """
        get_model = worker_singleton(
            SparkSession.active(), lambda: (self, _rows_by_bucket(self.buckets))
        )

        def predict(texts: pa.Array) -> pa.Array:
            model, rows_by_bucket = get_model()
            bags = _EmbeddingBags(_words(texts), rows_by_bucket)
            _, margins = bags.worst_passages(
                model.embeddings @ (model.weights @ _MARGIN)
            )
            return pa.array(_toxic_probability(margins + model.biases @ _MARGIN))

        return apply_text_udf(predict, "double", text)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: ColumnOrName = "doc_id",
    text_column: ColumnOrName = "text",
    label_column: ColumnOrName = "toxic",
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1 in ``labels``.

    Null ids and null or other labels are ignored, and null texts are treated as empty. Examples
    are deduplicated by text and label. Texts larger than ``config.sample_bytes`` are skipped. Each
    class is sampled deterministically by hash and weighted by its share of all labelled texts.
    With no training examples, every score is 0.5. Other columns are ignored.
    """
    texts_df = documents.select(*id_and_text(id_column, text_column))
    texts_df = texts_df.withColumn("key", xxhash64(lit(config.seed), "text"))
    valid_labels_df = labels.select(
        as_column(id_column).cast("bigint").alias("doc_id"),
        as_column(label_column).cast("int").alias("label"),
    ).filter(col("label").isin(0, 1))
    sizes_df = texts_df.select(
        "doc_id", "key", (octet_length("text") + ROW_BYTES).alias("bytes")
    )
    labelled_df = (
        sizes_df.join(valid_labels_df.distinct().hint("merge"), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sampled_keys = _sample_by_class(stored(labelled_df), config.sample_bytes)

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("label", "ascending"), ("key", "ascending")])
        labels = sample["label"].to_numpy()
        weights = sample["weight"].to_numpy()
        model = train(
            sample["text"].combine_chunks().cast(pa.string()), labels, weights, config
        )
        return pa.table({"model": [pickle.dumps(astuple(model))]})

    # The sample size limit bounds both the broadcast keys and the texts shuffled to a single task.
    sample_df = texts_df.join(
        broadcast(documents.sparkSession.createDataFrame(sampled_keys)), "key"
    )
    model_df = (
        sample_df.drop("doc_id").distinct().groupBy().applyInArrow(fit, "model binary")
    )
    result = (
        model_df.toArrow() if len(sampled_keys) else fit(sample_df.limit(0).toArrow())
    )
    return ToxicityModel(*pickle.loads(result["model"][0].as_py()))


def train(
    texts: pa.StringArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the weighted cross-entropy of each text's highest-scoring passage using Adam.

    A few hundred examples can't separate a predictive n-gram from thousands of spurious ones, so
    each embedding row is scaled by its evidence score, which acts as the scale of its prior.
    """
    words = _words(texts)
    buckets, evidence = _select_informative_buckets(words, labels, config.vocabulary)
    bags = _EmbeddingBags(words, _rows_by_bucket(buckets))
    scales = MIN_BAG_SIZE * evidence[:, None]
    rng = np.random.default_rng(config.seed)
    embeddings = rng.normal(0, 0.001, (len(buckets), config.dimensions))
    output_weights = rng.normal(
        0, 1 / np.sqrt(config.dimensions), (config.dimensions, 2)
    )
    biases = np.log(np.bincount(labels, sample_weights, 2) + 1.0)
    params = (embeddings, output_weights, biases)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for epoch in range(1, config.epochs + 1):
        passages, margins = bags.worst_passages(
            (scales * embeddings) @ (output_weights @ _MARGIN)
        )
        errors = sample_weights * (
            _toxic_probability(margins + biases @ _MARGIN) - labels
        )
        row_grads = scales * np.outer(
            bags.pull_back(passages, errors, len(buckets)), _MARGIN
        )
        grads = (
            row_grads @ output_weights.T + config.weight_decay * embeddings,
            embeddings.T @ row_grads + config.weight_decay * output_weights,
            errors.sum() * _MARGIN,
        )
        learning_rate = config.learning_rate * (1 - (epoch - 1) / config.epochs)
        for param, grad, exp_avg, exp_avg_sq in zip(
            params, grads, exp_avgs, exp_avg_sqs
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.1 * (grad**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (np.sqrt(exp_avg_sq * (1 - 0.9**epoch)) + 1e-9)
            )
    return ToxicityModel(buckets, scales * embeddings, output_weights, biases)


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class _EmbeddingBags:
    """The passages in a batch of texts, represented as bags of embedding rows.

    Mean pooling and the output projection are both linear, so each row is projected first and the
    passage means are computed from prefix sums.
    """

    def __init__(self, words: Words, rows_by_bucket: np.ndarray):
        self._words = words
        ngram_counts = np.zeros(len(words.distinct), np.int64)
        word_indices = []
        rows = []
        for offsets, buckets in _hash_subwords(words.distinct):
            ngram_counts += np.diff(offsets)
            ngram_rows = rows_by_bucket[buckets]
            known_indices = np.flatnonzero(ngram_rows >= 0)
            word_indices.append(
                np.searchsorted(offsets, known_indices, side="right") - 1
            )
            rows.append(ngram_rows[known_indices])
        self._owners = np.concatenate(word_indices)
        self._rows = np.concatenate(rows)

        lengths = np.diff(words.offsets)
        stride = PASSAGE_WORDS // 2
        max_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        self._offsets = lengths_to_offsets(1 + (max_starts + stride - 1) // stride)
        self._texts = offsets_to_row_indices(self._offsets)
        local_starts = stride * (
            np.arange(self._offsets[-1]) - self._offsets[self._texts]
        )
        self._starts = words.offsets[self._texts] + np.minimum(
            local_starts, max_starts[self._texts]
        )
        self._stops = self._starts + np.minimum(lengths, PASSAGE_WORDS)[self._texts]
        self._sizes = np.maximum(self._passage_sums(ngram_counts), MIN_BAG_SIZE)

    def worst_passages(self, row_margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and mean margin of each text's highest-scoring passage."""
        word_margins = np.bincount(
            self._owners, row_margins[self._rows], len(self._words.distinct)
        )
        # Fixed-point prefix sums keep each text's result independent of the preceding texts.
        margins = (
            self._passage_sums(np.rint(word_margins * 1024).astype(np.int64))
            / 1024
            / self._sizes
        )
        top_passages = np.lexsort((-margins, self._texts))[self._offsets[:-1]]
        return top_passages, margins[top_passages]

    def pull_back(
        self, passages: np.ndarray, passage_grads: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Backpropagate gradients from one passage per text to the embedding row margins."""
        lengths = self._stops[passages] - self._starts[passages]
        codes = self._words.codes[spans(self._starts[passages], lengths)]
        occurrence_grads = np.repeat(passage_grads / self._sizes[passages], lengths)
        word_grads = np.bincount(codes, occurrence_grads, len(self._words.distinct))
        return np.bincount(self._rows, word_grads[self._owners], n_rows)

    def _passage_sums(self, word_values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(word_values[self._words.codes])
        return prefix_sums[self._stops] - prefix_sums[self._starts]


def _words(texts: pa.StringArray) -> Words:
    """Split texts into lowercase words with surrounding punctuation stripped."""
    words = split_words(texts)
    cleaned = pc.utf8_trim(
        pc.utf8_lower(words.distinct), ".,;:!?\"'()[]"
    ).dictionary_encode()
    release_memory()
    return Words(
        words.offsets, cleaned.indices.to_numpy()[words.codes], cleaned.dictionary
    )


def _hash_subwords(words: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the offsets and hash buckets of the words' n-grams for each n-gram size.

    Words are hashed in chunks, so only counts and buckets are held in memory for the full input.
    """
    counts, buckets = ([[] for _ in SUBWORD_SIZES] for _ in range(2))
    for chunk in chunk_by_size(pc.binary_length(words).to_numpy(), _CHUNK_SIZE):
        for i, (offsets, hashes) in enumerate(
            character_ngrams(words[chunk], SUBWORD_SIZES)
        ):
            counts[i].append(np.diff(offsets))
            buckets[i].append((hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32))
    while counts:
        yield lengths_to_offsets(np.concatenate(counts.pop(0))), np.concatenate(
            buckets.pop(0)
        )


def _rows_by_bucket(buckets: np.ndarray) -> np.ndarray:
    rows = np.full(NUM_BUCKETS, -1, np.int32)
    rows[buckets] = np.arange(len(buckets))
    return rows


def _select_informative_buckets(
    words: Words, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets overrepresented in toxic texts, along with their evidence scores."""
    doc_freqs = np.zeros((2, NUM_BUCKETS), np.int32)
    text_indices = offsets_to_row_indices(words.offsets)
    for offsets, buckets in _hash_subwords(words.distinct):
        for chunk in chunk_by_size(np.diff(words.offsets), _CHUNK_SIZE):
            word_slice = slice(words.offsets[chunk.start], words.offsets[chunk.stop])
            starts = offsets[words.codes[word_slice]]
            stops = offsets[words.codes[word_slice] + 1]
            pairs = np.repeat(text_indices[word_slice] * NUM_BUCKETS, stops - starts)
            pairs = np.sort(pairs + buckets[spans(starts, stops - starts)])
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            flat_indices = (
                labels[pairs // NUM_BUCKETS] * NUM_BUCKETS + pairs % NUM_BUCKETS
            )
            np.add.at(doc_freqs.ravel(), flat_indices, np.int32(1))
    candidates = np.flatnonzero(doc_freqs[1])
    (clean, toxic), (total_clean, total_toxic) = (
        doc_freqs[:, candidates] + 0.5,
        doc_freqs.sum(axis=1) + 1.0,
    )
    log_odds = np.log(toxic / total_toxic) - np.log(clean / total_clean)
    evidence = log_odds - STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / clean)
    top_indices = np.argsort(-evidence, kind="stable")[:max_buckets]
    top_indices = top_indices[evidence[top_indices] > 0]
    return candidates[top_indices], evidence[top_indices]


def _sample_by_class(labelled_df: DataFrame, max_bytes: int) -> pa.Table:
    """Sample up to ``max_bytes`` per class in key order and return (key, label, weight) rows."""
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    max_rows = max_bytes // ROW_BYTES
    keys, labels, weights = [], [], []
    for label in (0, 1):
        class_count = class_counts.get(label, 0)
        class_df = labelled_df.filter(
            (col("label") == label) & (col("bytes") <= max_bytes)
        )
        # Keys are uniformly distributed, so prefilter to the range that holds the smallest ones.
        in_key_range = col("key") <= 2.0**64 * (
            4 * max_rows / max(class_count, 1) - 0.5
        )
        candidates = class_df.filter(in_key_range).sort("key").limit(max_rows).toArrow()
        keys.append(
            candidates["key"].to_numpy()[
                candidates["bytes"].to_numpy().cumsum() <= max_bytes
            ]
        )
        labels.append(np.full(len(keys[-1]), label))
        weights.append(np.full(len(keys[-1]), class_count / max(len(keys[-1]), 1)))
    weights = np.concatenate(weights)
    weights *= len(weights) / max(weights.sum(), 1)
    columns = [np.concatenate(keys), np.concatenate(labels), weights]
    return pa.table(columns, ["key", "label", "weight"])
