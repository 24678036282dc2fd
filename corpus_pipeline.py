"""Filter, deduplicate, mix and tokenise raw documents to build a training corpus.

Each stage takes a Spark session, the previous stage's output and the input table directory.
``run`` materialises each stage's output so that executor loss never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from histolake.llm.byte_bpe import ByteBpe
from histolake.llm.language import fit_language_filters
from histolake.llm.lsh_forest import drop_near_duplicates
from histolake.llm.mixing import apply_mix_plan, plan_mix, cyclic_weights, word_count
from histolake.llm.queries import (
    BYTE_RANKS_FILE,
    MIX_BUDGET,
    MOST_PASSES,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    tokenizer_file,
)
from histolake.llm.toxicity import fit_toxicity_model
from histolake.operators.frames import stored
from histolake.session import build_session
from histolake.sources.tables import read_input_table

# Minimum fraction of a document's character n-grams that must match a single language.
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Texts that are null or contain no letters are dropped. Documents with a null ``lang`` are still
    scored on their text. If every ``lang`` is null, no language matches and all rows are dropped.
    """
    prediction = fit_language_filters(docs).identify("text")
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop the documents it flags as toxic.

    Null text is scored as an empty string. If no document is labelled, all rows are kept.
    """
    model = fit_toxicity_model(docs, read_input_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Documents with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that per-source word counts match the source weights.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    weights = cyclic_weights(SOURCE_WEIGHTS)
    return apply_mix_plan(
        plan_mix(docs, weights, [MIX_BUDGET], MOST_PASSES, word_count("text"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, source, token ids, token count and lossless round-trip flag.

    Null or empty text produces no token ids. All other columns are dropped.
    """
    round_trip = ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE)).round_trip("text")
    return docs.select("doc_id", "source", "text", round_trip.alias("coded")).select(
        "doc_id",
        "source",
        "coded.ids",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Every stage except the last preserves all input columns, including extra ones. Texts are never
    truncated, and an empty table produces an empty result.
    """
    docs = read_input_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
