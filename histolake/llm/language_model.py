"""Score documents with an n-gram model of the corpus, represented as a weighted backoff automaton.

The model grows with the corpus, so it is never collected on one machine. The corpus is written
once, as bucketed blocks of encoded tokens, and is never shuffled. For each n-gram length, longest
first, the blocks send their distinct n-grams to shards that aggregate the counts across all blocks.
Each block then builds and traverses only the part of the automaton reachable from its own texts.
"""

import math
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from histolake.functions.columns import ColumnOrName
from histolake.functions.numbers import total
from histolake.llm.arrays import lengths_to_offsets, row_sums, to_list_array
from histolake.llm.automaton import (
    END,
    BackoffAutomaton,
    NgramCounts,
    Ngrams,
    ngram_hashes,
    build_ngram_levels,
)
from histolake.llm.block_sums import (
    MESSAGE_SCHEMA,
    Routing,
    process_requests,
    make_requests,
    pack_columns,
    read_responses,
    unpack_columns,
)
from histolake.llm.tasks import (
    Batches,
    id_and_text,
    release_memory,
    rebatch_by_text_size,
)
from histolake.llm.words import split_words, word_hashes
from histolake.operators.frames import stored
from histolake.session import new_scratch_path

# Additive smoothing constant, applied to every word and to a single unknown word.
PSEUDO_COUNT = 0.5

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>, words binary,"
    " tokens binary, n_tokens bigint, train_tokens bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramSettings:
    """Model hyperparameters and partition sizing."""

    order: int = 3
    discount: float = 0.75
    least_count: int = 2
    """Multi-word n-grams below this count are pruned; their probability goes to the failure arc."""
    collision_rate: float = 1e-6
    """Target hash collision rate for multi-word n-grams, which determines the hash width."""
    block_bytes: int = 14 << 20
    tokens_per_shard: int = 2_000_000
    most_receivers: int = 1_024
    """Maximum fan-out per block. With more shards than this, requests are routed through relays."""

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or not 0 < self.discount < 1
            or not 0 < self.collision_rate < 1
        ):
            raise ValueError(
                "order must be at least 2; discount and collision_rate lie in (0, 1)"
            )
        if min(self.least_count, self.block_bytes, self.tokens_per_shard) < 1:
            raise ValueError("least_count and all sizes must be positive")
        if self.most_receivers < 2:
            raise ValueError("a block must be allowed at least two receivers")


def score_with_ngrams(
    documents: DataFrame,
    is_training: Column,
    settings: NgramSettings = NgramSettings(),
    id_column: ColumnOrName = "doc_id",
    text_column: ColumnOrName = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true (null counts as false) and score every row.

    Each text is tokenised into ASCII-lowercased words plus an end token, so null or empty text has
    one token. Returns doc_id, is_training, n_tokens, n_known (tokens seen in training),
    train_tokens, and two log10 probabilities: ``unigram_score`` from the root state alone and
    ``score`` from the full automaton. Duplicate rows are counted and scored each time, and ids may
    be null. With no training rows, every token is unknown and all scores are 0. Empty input yields
    no rows; other columns are ignored.
    """
    input_df = documents.select(
        *id_and_text(id_column, text_column),
        coalesce(is_training, lit(False)).alias("is_training"),
    )
    encoded_df = input_df.mapInArrow(
        lambda batches: _encode_blocks(batches, settings.block_bytes), _BLOCK_SCHEMA
    )
    blocks = _store_bucketed(
        encoded_df.withColumn("block", monotonically_increasing_id()), input_df
    )
    total_tokens, train_tokens = blocks.agg(
        total("n_tokens"), total("train_tokens")
    ).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(total_tokens / settings.tokens_per_shard), parallelism)
    exchange = _ExchangeConfig(
        settings.order,
        Routing.to(num_shards, settings.most_receivers),
        min(math.ceil(math.log2(max(total_tokens, 1) / settings.collision_rate)), 64),
    )

    response_dfs = []
    for length in range(settings.order, 0, -1):
        requests_df = _build_count_requests(
            blocks, response_dfs[-1] if response_dfs else None, length, exchange
        )
        min_count = settings.least_count if length > 1 else 1
        responses_df = process_requests(
            requests_df, min_count, exchange.key_bits(length), exchange.routing
        )
        response_dfs.append(stored(responses_df.withColumn("length", lit(length))))
    vocab_size = response_dfs[-1].agg(total("n_owned")).first()[0]

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score(
            block, responses, exchange, settings.discount, train_tokens, vocab_size
        )

    responses_by_block = reduce(DataFrame.union, response_dfs).groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(responses_by_block)
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


class _Block(NamedTuple):
    tokens: np.ndarray
    word_hashes: np.ndarray
    levels: list[Ngrams]


class _ExchangeConfig(NamedTuple):
    """Settings that all blocks must share to aggregate their n-gram counts."""

    order: int
    routing: Routing
    ngram_bits: int

    def key_bits(self, length: int) -> int:
        return self.ngram_bits if length > 1 else 64

    def keys(self, block: _Block, length: int) -> np.ndarray:
        hashes = ngram_hashes(block.levels[:length], block.word_hashes)
        return hashes >> np.uint64(64 - self.key_bits(length))

    def received(
        self, block: _Block, length: int, responses: pa.Table
    ) -> tuple[np.ndarray, NgramCounts]:
        """Return the ownership mask and corpus-wide counts of a block's retained n-grams."""
        matching_responses = responses.filter(pc.equal(responses["length"], length))
        num_columns = 1 if length == self.order else 3
        retained_indices, is_owned, sums = read_responses(
            self.keys(block, length), matching_responses, num_columns
        )
        return is_owned, NgramCounts(retained_indices, *sums)


def _store_bucketed(blocks: DataFrame, input_df: DataFrame) -> DataFrame:
    """Write the blocks bucketed by block id, so grouping and joining on it needs no shuffle."""
    spark = blocks.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    num_buckets = min(max(input_df.rdd.getNumPartitions(), 1), _MAX_BUCKETS)
    writer = blocks.write.format("parquet").bucketBy(num_buckets, "block")
    writer.option("path", new_scratch_path(spark, "blocks")).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    # The table is external and ``bucketed_df`` is resolved, so this only drops the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _encode_blocks(batches: Batches, block_bytes: int) -> Batches:
    for block in map(_encode_block, rebatch_by_text_size(batches, block_bytes)):
        release_memory()
        yield block


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    # Frequent words get small codes, which compress well.
    by_frequency = np.argsort(-np.bincount(words.codes, minlength=len(words.distinct)))
    codes = (END + 1 + np.argsort(by_frequency)).astype(np.int32)
    tokens = np.insert(codes[words.codes], words.offsets[1:], END)
    # Words are never empty, so the empty string can represent the end token.
    vocabulary = pa.concat_arrays([pa.array([""]), words.distinct.take(by_frequency)])
    lengths = np.diff(words.offsets) + 1
    block_offsets = np.array([0, len(batch)])
    is_training = batch["is_training"].to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "doc_ids": to_list_array(block_offsets, batch["doc_id"]),
            "is_training": to_list_array(block_offsets, is_training),
            "lengths": to_list_array(block_offsets, lengths),
            "words": [word_hashes(vocabulary).astype("<u8").tobytes()],
            "tokens": [pack_columns([tokens])],
            "n_tokens": [len(tokens)],
            "train_tokens": [lengths[is_training].sum()],
        }
    )


def _decode_block(row: pa.Table, max_order: int) -> _Block:
    tokens = unpack_columns(row["tokens"][0].as_py())[0].astype(np.int32)
    is_training_token = np.repeat(
        row["is_training"][0].as_py(), row["lengths"][0].as_py()
    )
    levels = build_ngram_levels(tokens, is_training_token, max_order)
    release_memory()
    return _Block(tokens, np.frombuffer(row["words"][0].as_py(), "<u8"), levels)


def _build_count_requests(
    blocks: DataFrame,
    higher_order_responses: DataFrame | None,
    length: int,
    exchange: _ExchangeConfig,
) -> DataFrame:
    """Build per-block count requests for n-grams of one length and their retained successors."""

    def count_successors(block: _Block, responses: pa.Table) -> list[np.ndarray]:
        # Only the owning block adds a retained n-gram to its context, so it counts once globally.
        is_owned, higher_order_counts = exchange.received(block, length + 1, responses)
        contexts = block.levels[length].contexts[higher_order_counts.kept[is_owned]]
        num_contexts = len(block.levels[length - 1].words)
        return [
            np.bincount(contexts, weights, num_contexts)
            for weights in (None, higher_order_counts.occurrences[is_owned])
        ]

    def build_block_requests(row: pa.Table, responses: pa.Table | None) -> pa.Table:
        block = _decode_block(row, min(length + 1, exchange.order))
        counts = [block.levels[length - 1].counts]
        if responses is not None:
            counts += count_successors(block, responses)
            block.levels.pop()
        keys = exchange.keys(block, length)
        block_id = row["block"][0].as_py()
        key_bits = exchange.key_bits(length)
        num_shards = exchange.routing.fan_out
        return make_requests(block_id, keys, counts, key_bits, num_shards)

    by_block = blocks.groupBy("block")
    if higher_order_responses is None:
        return by_block.applyInArrow(
            lambda row: build_block_requests(row, None), MESSAGE_SCHEMA
        )
    return by_block.cogroup(higher_order_responses.groupBy("block")).applyInArrow(
        build_block_requests, MESSAGE_SCHEMA
    )


def _score(
    row: pa.Table,
    responses: pa.Table,
    exchange: _ExchangeConfig,
    discount: float,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    block = _decode_block(row, exchange.order)
    counts = [
        exchange.received(block, n, responses)[1] for n in range(exchange.order, 0, -1)
    ][::-1]
    unigram_counts = np.bincount(
        counts[0].kept, counts[0].occurrences, len(block.word_hashes)
    )
    unigram_probs = (unigram_counts + PSEUDO_COUNT) / (
        train_tokens + PSEUDO_COUNT * (vocab_size + 1)
    )
    automaton = BackoffAutomaton(block.levels, counts, unigram_probs, discount)
    tokens = block.tokens
    del block, counts
    lengths = row["lengths"][0].values.to_numpy()
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "is_training": row["is_training"][0].values,
            "n_tokens": lengths,
            "n_known": row_sums((unigram_counts > 0)[tokens], offsets),
            "train_tokens": np.full(len(lengths), train_tokens),
            "unigram_score": row_sums(np.log10(unigram_probs)[tokens], offsets),
            "score": row_sums(automaton.log_probabilities(tokens), offsets),
        }
    )
