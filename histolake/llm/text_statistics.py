"""Statistics of whole texts that tell prose from junk in any language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from histolake.functions.columns import ColumnOrName
from histolake.llm.arrays import matrix_to_list_array, offsets_to_row_indices, row_sums
from histolake.llm.tasks import apply_text_udf
from histolake.llm.words import Words, code_points, coded, split_words

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "letterless_word_share",
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_line_share",
    "unfinished_line_share",
)

# Marks that prose has, as opposed to other symbols; and the longest word that counts as short.
_PUNCTUATION = [ord(mark) for mark in ".,;:'\"()-"]
_SHORT_WORD_LENGTH = 3


def text_statistics(text: ColumnOrName) -> Column:
    """The ``STATISTICS`` of each text as an array; all are 0 if it is null or has no words."""

    def compute(texts: pa.Array) -> pa.Array:
        found = measure(texts)
        return matrix_to_list_array(
            np.column_stack([found[name] for name in STATISTICS])
        )

    return apply_text_udf(compute, "array<double>", text)


def measure(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Inside a task: the statistics of some texts, by name."""
    words = split_words(texts)
    lines = coded(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    offsets, points = code_points(words.distinct)
    characters = points.view("<U1")

    def per_word(values: np.ndarray) -> np.ndarray:
        return row_sums(values[words.codes], words.offsets) / np.maximum(n_words, 1)

    def per_character(flags: np.ndarray) -> np.ndarray:
        return per_word(row_sums(flags, offsets)) / np.maximum(word_length, 1)

    word_length = per_word(np.diff(offsets))
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isdigit(characters)
    is_punctuation = np.isin(points, _PUNCTUATION)
    is_stutter = np.diff(words.codes, prepend=-1) == 0
    is_stutter[words.offsets[:-1][n_words > 0]] = False
    is_unfinished = pc.match_substring_regex(lines.distinct, r"""[^.!?"')\s]\s*$""")
    unfinished = row_sums(
        is_unfinished.to_numpy(zero_copy_only=False)[lines.codes], lines.offsets
    )
    repeated_words, top_word = _repetition_ratios(words)
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(word_length),
        "log_words_per_line": np.log1p(n_words / np.maximum(n_lines, 1)),
        "letter_share": per_character(is_letter),
        "capital_share": per_character(np.strings.isupper(characters)),
        "digit_share": per_character(is_digit),
        "punctuation_share": per_character(is_punctuation),
        "symbol_share": per_character(~(is_letter | is_digit | is_punctuation)),
        "letterless_word_share": per_word(row_sums(is_letter, offsets) == 0),
        "short_word_share": per_word(np.diff(offsets) <= _SHORT_WORD_LENGTH),
        "stutter_share": row_sums(is_stutter, words.offsets) / np.maximum(n_words, 1),
        "repeated_word_share": repeated_words,
        "top_word_share": top_word,
        "repeated_line_share": _repetition_ratios(lines)[0] * (n_words > 0),
        "unfinished_line_share": unfinished / np.maximum(n_lines, 1) * (n_words > 0),
    }


def _repetition_ratios(items: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of items that repeat an earlier one, and that repeat its commonest."""
    lengths = np.diff(items.offsets)
    kinds = max(len(items.distinct), 1)
    keys, counts = np.unique(
        offsets_to_row_indices(items.offsets) * kinds + items.codes, return_counts=True
    )
    repeats = np.bincount(keys // kinds, counts - 1, len(lengths))
    most = np.zeros(len(lengths), np.int64)
    np.maximum.at(most, keys // kinds, counts - 1)
    return repeats / np.maximum(lengths, 1), most / np.maximum(lengths, 1)
