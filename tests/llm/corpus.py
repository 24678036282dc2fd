"""Synthetic corpora and plain Python reference implementations of the corpus operators."""

import functools
import itertools
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from histolake.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from histolake.llm.queries import BYTE_RANKS_FILE, tokenizer_file
from histolake.operators.frames import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ko", "ri", "mu", "ten", "sho", "na", "yu"],
    "vo": ["vö", "schl", "ber", "ung", "pf", "ei", "ßa", "tz"],
    "zh": ["жи", "ло", "ва", "тре", "ны", "щу", "ом", "ка"],
}
# Edge cases: null and blank texts, unusual whitespace and special characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS \n",
    "12345 !!! 67.8",
    "no break space   　x \x85 \x1c y",
    "it's we'LL  'd'x <|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul é ́ É ß 漢字かな 😀👩‍👩‍👧 \x00 �",
    "x" * 5_000,
    "-" * 300 + " " * 300 + "\n" * 50,
]
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score size count hash row document label features key block shard portion component node"
    " kept signature copies group content id floor tie_break found coded is_training weight"
).split()


def generate_prose(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate sentences with a long-tailed word frequency distribution, as in real text."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(parts).rstrip(" ,.\n") + "."


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).repartition(3)
    extras = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extras)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a test DataFrame from (doc_id, text) rows using ``table``."""
    return table(spark, rows, "doc_id bigint, text string")


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@functools.cache
def public_encoding() -> tiktoken.Encoding:
    ranks = read_ranks(tokenizer_file(BYTE_RANKS_FILE))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_duplicate_groups(rows: Sequence[tuple[int, str | None]]) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = (
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a] & shingles[b]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    )
    return [
        (a, len(shingles[a]), root, a == root)
        for a, root in find_connected_components(shingles, edges).items()
    ]


def find_vector_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return (vec_id, n_links, component_id, kept) using all-pairs cosines; IDs are row indices."""
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), root, row == root)
        for row, root in roots.items()
    ]


def compute_ngram_scores(
    rows: Sequence[tuple], order: int = 3, min_count: int = 2
) -> list[tuple]:
    """Score (doc_id, text, is_training) rows using the n-gram model's recursive formula."""

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = ["start", *tokenize(text), "end"]
        return [
            tuple(tokens[max(end - order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    train_ngrams = [
        ngram
        for _, text, is_training in rows
        if is_training
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_totals = Counter()
    discounted_counts = defaultdict(dict)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        if count >= min_count:
            discounted_counts[ngram[:-1]][ngram[-1]] = count - 0.75
    discounted_totals = {
        context: sum(arcs.values()) for context, arcs in discounted_counts.items()
    }
    unigram_denominator = len(train_ngrams) + 0.5 * (
        sum(len(ngram) == 1 for ngram in counts) + 1
    )

    def probability(ngram: tuple) -> float:
        context = ngram[:-1]
        if not context:
            return (counts[ngram] + 0.5) / unigram_denominator
        if context not in discounted_totals:
            return probability(ngram[1:])
        backoff = (context_totals[context] - discounted_totals[context]) * probability(
            ngram[1:]
        )
        return (
            discounted_counts[context].get(ngram[-1], 0) + backoff
        ) / context_totals[context]

    return [
        (
            doc_id,
            bool(is_training),
            len(extract_ngrams(text)),
            sum(counts[ngram[-1:]] > 0 for ngram in extract_ngrams(text)),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in extract_ngrams(text)),
            sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text)),
        )
        for doc_id, text, is_training in rows
    ]
