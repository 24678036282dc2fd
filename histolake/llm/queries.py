"""Queries that run each operator on a full input table and return a result small enough to inspect.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label). Queries that train a model hold out one fold of the
documents, so their output can also be used to evaluate the model.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    equal_null,
    floor,
    forall,
    lit,
    sha2,
    size,
    transform,
    when,
)

from histolake.llm.byte_bpe import ByteBpe
from histolake.llm.language import fit_language_filters
from histolake.llm.language_model import score_with_ngrams
from histolake.llm.lsh_forest import find_near_duplicates
from histolake.llm.mixing import plan_mix, cyclic_weights, word_count
from histolake.llm.projection_forest import find_near_duplicate_vectors
from histolake.llm.quality import fit_quality_model
from histolake.llm.search import top_inner_products
from histolake.llm.text_statistics import text_statistics
from histolake.llm.token_files import read_token_files, write_token_files
from histolake.llm.toxicity import fit_toxicity_model
from histolake.operators.frames import stored
from histolake.session import new_scratch_path
from histolake.sources.tables import read_input_table

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 2

# Minimum scores for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Find the top 5 neighbours of every 50th vector, with elements quantised in steps of 1/256.
QUERY_EVERY, NEIGHBOURS, VECTOR_SCALE = 50, 5, 256

# The mix targets 1.5 times the corpus word count and uses each document at most twice.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MOST_PASSES = 2


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_input_table(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, tokenizer_file(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline."""
    scores = score_with_ngrams(
        read_input_table(spark, data_dir, "documents"), ~in_fold(1, 5)
    )
    return scores.select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by the fraction of its n-grams in that language."""
    documents = read_input_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = fit_language_filters(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_input_table(spark, data_dir, "embeddings")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    quantised = transform(
        "embedding", lambda value: floor(VECTOR_SCALE * value.cast("double"))
    )
    vectors = embeddings.select("vec_id", when(is_finite, quantised).alias("vector"))
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being high quality."""
    documents = read_input_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    doc_stats = stored(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )
    labels = (
        read_input_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    model = fit_quality_model(doc_stats.join(labels.distinct().hint("merge"), "doc_id"))
    return _classify_rows(
        doc_stats, held_out, model.score("statistics"), QUALITY_THRESHOLD
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_input_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component within its label, at cosine >= 0.93."""
    return find_near_duplicate_vectors(
        read_input_table(spark, data_dir, "embeddings"), label_column="label"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    documents = read_input_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        documents, read_input_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _classify_rows(documents, held_out, model.score("text"), TOXICITY_THRESHOLD)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded text."""
    round_trip = ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE)).round_trip("text")
    tokenized = read_input_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    ids_string = array_join(col("coded.ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    documents = read_input_table(spark, data_dir, "documents")
    sizes = stored(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(
        sizes, cyclic_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MOST_PASSES, "size"
    )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        (col("copies")[0] * col("size")).alias("taken"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its doc_id string; false if null."""
    return equal_null(crc32(col("doc_id").cast("string")) % num_folds, lit(fold))


def tokenizer_file(name: str) -> str:
    """Resolve a vocabulary file name against the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _classify_rows(
    df: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = df.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
