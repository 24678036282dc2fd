"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. All filters use the same size and hash
functions and are stored slot by slot, one bit per language, so ANDing an n-gram's slots gives the
bitmask of languages that contain it. A text is assigned the language with the most hits, after
correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, log2, pmod, row_number

from histolake.functions.columns import ColumnOrName, as_column
from histolake.llm.arrays import row_sums
from histolake.llm.tasks import (
    Batches,
    apply_text_udf,
    worker_singleton,
    chunk_by_size,
    release_memory,
    text_or_empty,
    rebatch_by_text_size,
    configure_arrow_batch_size,
)
from histolake.llm.words import Words, character_ngrams, split_words
from histolake.operators.frames import broadcast_join_params, collect_small, stored

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4, 5)
# Bloom filter size in bits per language, independent of corpus size.
FILTER_SLOTS = 1 << 19
# The filters are broadcast, so their total size is capped. This allows 2,048 languages.
MAX_FILTER_BYTES = 128 << 20
NUM_HASHES = 3
# Minimum number of filter slots per n-gram, which gives a 3% false positive rate.
SLOTS_PER_NGRAM = 8
# A language's profile holds its most frequent n-grams, up to this fraction of all occurrences. The
# long tail is mostly names and noise.
PROFILE_COVERAGE = 0.99
# An n-gram that is this many times as frequent in another language is treated as quoted from it.
QUOTATION_RATIO = 20

_BYTES_PER_CHUNK = 16 << 20
_LETTERS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, sorted alphabetically by language."""

    languages: tuple[str, ...]
    masks: np.ndarray
    """Bitmasks indexed by (group of eight languages, slot). Bit i of group g is language 8g + i."""
    false_positive_rates: np.ndarray
    sizes: tuple[int, ...]

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang`` and ``score`` for each full text, affecting no other column.

        The score, from 0 to 1, is the fraction of the text's n-grams found in the language's
        filter, corrected for false positives, so it is low for languages not seen in training. Ties
        resolve to the first language. Text that is null or has no letters yields 'und' with score
        0, as does all text if no languages were fitted.
        """
        get_filters = worker_singleton(SparkSession.active(), lambda: self)
        return_type = "struct<lang: string, score: double>"
        return apply_text_udf(
            lambda texts: get_filters().decide(texts), return_type, text
        )

    def decide(self, texts: pa.StringArray) -> pa.StructArray:
        """Predict the language and score for one batch of texts. See ``identify``."""
        # The last row is a sentinel for 'und' that ranks below every language.
        hit_rates = np.vstack(
            [self._corrected_shares(texts), np.full(len(texts), -np.inf)]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.where(
            has_letter, hit_rates.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        scores = hit_rates[best_indices, np.arange(len(texts))].clip(0, 1)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    def _corrected_shares(self, texts: pa.StringArray) -> np.ndarray:
        words = split_words(texts)
        ngram_counts = np.zeros(len(words.distinct), np.int32)
        hits = np.zeros((len(self.languages), len(words.distinct)), np.int32)
        for offsets, hashes in character_ngrams(
            _normalise_letters(words.distinct), self.sizes
        ):
            ngram_counts += np.diff(offsets)
            slots = [
                slot.astype(np.intp)
                for slot in _hash_to_slots(hashes, self.masks.shape[1])
            ]
            for group, masks in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce([masks[slot] for slot in slots])
                for bit, language_hits in enumerate(hits[8 * group : 8 * group + 8]):
                    language_hits += row_sums(match_masks >> bit & 1, offsets)
        totals = np.maximum(row_sums(ngram_counts[words.codes], words.offsets), 1)
        hit_rates = [
            (row_sums(language_hits[words.codes], words.offsets) / totals - fp_rate)
            / (1 - fp_rate)
            for language_hits, fp_rate in zip(hits, self.false_positive_rates)
        ]
        return np.reshape(hit_rates, (len(hits), len(texts)))


def fit_language_filters(
    documents: DataFrame,
    language_column: ColumnOrName = "lang",
    text_column: ColumnOrName = "text",
    sizes: Sequence[int] = NGRAM_SIZES,
    slots: int = FILTER_SLOTS,
    coverage: float = PROFILE_COVERAGE,
) -> LanguageFilters:
    """Build per-language Bloom filters from n-gram counts over the full labelled texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Empty input yields filters with no languages. Counts are pre-aggregated within each task before
    the shuffle, and only the filters are collected. Raises ``TableTooLarge`` if there are too many
    languages to fit in ``MAX_FILTER_BYTES``.
    """
    configure_arrow_batch_size(documents.sparkSession)
    language = as_column(language_column).cast("string")
    labelled = documents.filter(language.isNotNull()).select(
        language.alias("lang"), text_or_empty(text_column).alias("text")
    )
    counts = stored(
        labelled.mapInArrow(
            lambda batches: _count_ngrams_by_language(batches, sizes),
            "lang string, ngram bigint, n bigint",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    cutoffs = _compute_cutoffs(counts, slots // SLOTS_PER_NGRAM, coverage)
    cutoffs = sorted(collect_small(cutoffs, 8 * MAX_FILTER_BYTES // slots))
    indexed_cutoffs = [
        (*row, language_index) for language_index, row in enumerate(cutoffs)
    ]
    relative_frequency = col("n") / col("total")
    profile_ngrams = (
        broadcast_join_params(
            counts, ["lang"], indexed_cutoffs, "cutoff bigint, total bigint, number int"
        )
        .filter(_frequency_class() >= col("cutoff"))
        .withColumn(
            "highest_rate", F.max(relative_frequency).over(Window.partitionBy("ngram"))
        )
        .filter(relative_frequency * QUOTATION_RATIO > col("highest_rate"))
        .select("number", "ngram")
    )

    def build_bloom_filter(profile: pa.Table) -> pa.Table:
        bits = np.zeros(slots, bool)
        bits[
            np.concatenate(
                _hash_to_slots(profile["ngram"].to_numpy().view(np.uint64), slots)
            )
        ] = True
        return pa.table(
            {"number": profile["number"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    masks = np.zeros(((len(cutoffs) + 7) // 8, slots), np.uint8)
    fp_rates = np.zeros(len(cutoffs))
    filters = profile_ngrams.groupBy("number").applyInArrow(
        build_bloom_filter, "number int, bits binary"
    )
    for language_index, packed_bits in filters.collect():
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8), count=slots)
        masks[language_index // 8] |= bits << language_index % 8
        fp_rates[language_index] = bits.mean() ** NUM_HASHES
    return LanguageFilters(
        tuple(row.lang for row in cutoffs), masks, fp_rates, tuple(sizes)
    )


def _normalise_letters(words: pa.StringArray) -> pa.StringArray:
    """Lowercase each word, replace runs of non-letters with a space, and trim the result."""
    return pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " "), " "
    )


def _hash_to_slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """Map each n-gram hash to its Bloom filter slots using double hashing."""
    base = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    return [(base + i * step) % slots for i in range(NUM_HASHES)]


def _count_ngrams_by_language(batches: Batches, sizes: Sequence[int]) -> Batches:
    """Yield partial counts per language and n-gram, pre-aggregated over large batches of rows."""
    for batch in rebatch_by_text_size(batches, _BYTES_PER_CHUNK):
        for language in batch["lang"].unique():
            words = split_words(batch["text"].filter(pc.equal(batch["lang"], language)))
            release_memory()
            for ngrams, counts in _count_ngrams(words, sizes):
                columns = [
                    pa.repeat(language, len(counts)),
                    ngrams,
                    counts.astype(np.int64),
                ]
                yield pa.record_batch(columns, ["lang", "ngram", "n"])


def _count_ngrams(
    words: Words, sizes: Sequence[int]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    normalised_words = _normalise_letters(words.distinct)
    word_counts = np.bincount(words.codes, minlength=len(normalised_words))
    for chunk in chunk_by_size(
        pc.binary_length(normalised_words).to_numpy(), _LETTERS_PER_CHUNK
    ):
        for offsets, hashes in character_ngrams(normalised_words[chunk], sizes):
            ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
            yield ngrams.dictionary, np.bincount(
                ngrams.indices, word_counts[chunk].repeat(np.diff(offsets))
            )


def _frequency_class() -> Column:
    """Bucket n-grams into a few ordered classes by count, in 4% steps, breaking ties by hash."""
    return floor(16 * log2("n")) * 64 + pmod("ngram", lit(64))


def _compute_cutoffs(counts: DataFrame, capacity: int, coverage: float) -> DataFrame:
    """Return each language's cutoff class and the total n-gram occurrences in its profile.

    The cutoff is the lowest frequency class that is needed for ``coverage`` and fits ``capacity``.
    """
    histogram = counts.groupBy("lang", _frequency_class().alias("class")).agg(
        count("*").alias("ngrams"), F.sum("n").alias("n")
    )
    language_window = Window.partitionBy("lang")
    running_window = language_window.orderBy(desc("class"))
    is_needed = F.sum("n").over(running_window) - col("n") < coverage * F.sum("n").over(
        language_window
    )
    fits_capacity = (F.sum("ngrams").over(running_window) <= capacity) | (
        row_number().over(running_window) == 1
    )
    retained_classes = histogram.withColumn(
        "is_kept", is_needed & fits_capacity
    ).filter("is_kept")
    return retained_classes.groupBy("lang").agg(F.min("class"), F.sum("n"))
